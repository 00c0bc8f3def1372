"""Put the small files of many monthly loads together into few large ones."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridegrid.jobs.loads import CURATED, LOG, MERGED, SCHEMAS, SOURCES, UPKEEP_LOG, finished, load_monthly_files, saved_folders
from ridegrid.session import fresh_dir, prepare
from ridegrid.sources.sinks import DAY_PARTITIONS
from ridegrid.sources.tables import table_path

FILE_BYTES = 128 << 20
REPORT = ("saved_table", "rows", "files_before", "files_after")


def read_saved(spark: SparkSession, folders: list[str], table: str) -> DataFrame:
    """All rows of a saved table, with the data file of each in ``_file``."""
    reads = [spark.read.schema(SCHEMAS[table]).parquet(folder).withColumn("_file", F.col("_metadata.file_path")) for folder in folders]
    # Partition columns come last in a read, so the order is set here.
    return reduce(DataFrame.unionByName, reads).select(*StructType.fromDDL(SCHEMAS[table]).names, "_file")


def _contents(rows: DataFrame, table: str) -> dict[str, tuple]:
    """Rows, data files and a checksum that ignores the rows' order, for each category or the merged table."""
    name = F.concat(F.lit("curated_"), F.lower("Category")) if table == CURATED else F.lit(MERGED)
    columns = sorted(c for c in rows.columns if c != "_file")
    # Null flags are hashed too, as the hash of a row passes over nulls.
    row_hash = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    # Half a hash at a time, a file's sum fits a long, which is much faster to add up than a decimal.
    halves = {"high": F.shiftright(row_hash, 32), "low": row_hash.bitwiseAND(F.lit(0xFFFFFFFF))}
    groups = ["Category", "_file"] if table == CURATED else ["_file"]
    files = rows.groupBy(*groups).agg(F.count("*").alias("n"), *[F.sum(half).alias(h) for h, half in halves.items()])
    found = files.groupBy(name.alias("name")).agg(F.sum("n").alias("n"), F.count("*").alias("files"), *[F.sum(F.col(h).cast("decimal(28,0)")).alias(h) for h in halves])
    return {r["name"]: (r["n"], r["files"], (r["high"], r["low"])) for r in found.collect()}


def _bytes(spark: SparkSession, folders: list[str]) -> int:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    return files.load(folders).agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]


def compact_saved_tables(spark: SparkSession, target: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite the saved tables of ``load_monthly_files`` as few, large files; returns one row per table.

    Each category's curated trips go into files of about ``file_bytes``, in order of pickup, and each
    day of the merged pickups into one. The new version has folders of its own. Readers that ask
    ``saved_folders`` see it once its log entry is written, which happens only after its rows were found to
    be the old ones. So a stop at any point leaves the old version in use and whole.

    Defined cases: without loads since the last upkeep nothing is rewritten; without any loads the
    result is empty. Replaced folders stay, as readers may still use them; they are those
    below ``target`` that ``saved_folders`` no longer names.
    """
    loads, done = finished(spark, f"{target}/{LOG}"), finished(spark, f"{target}/{UPKEEP_LOG}")
    schema = "saved_table string, rows bigint, files_before bigint, files_after bigint, loads int, version string"
    if not loads:
        return spark.createDataFrame([], schema).select(*REPORT)
    if done:
        last = spark.read.parquet(table_path(f"{target}/{UPKEEP_LOG}", str(done - 1)))
        if last.first()["loads"] == loads:
            return last.withColumn("files_before", F.col("files_after")).select(*REPORT)

    version, report = f"compacted-{uuid4().hex}", []
    for table in (CURATED, MERGED):
        folders, new = saved_folders(spark, target, table), f"{target}/{table}/{version}"
        rows = read_saved(spark, folders, table)
        before = _contents(rows, table)
        rows = rows.drop("_file")
        if table == MERGED:
            rows.repartition(*DAY_PARTITIONS).write.partitionBy(*DAY_PARTITIONS).parquet(new)
        else:
            row_bytes = _bytes(spark, folders) / max(1, sum(n for n, _, _ in before.values()))

            def write(category: str) -> None:
                n = before.get(f"curated_{category.lower()}", (0,))[0]
                own = rows.where(F.col("Category") == category).drop("Category")
                # The later keys let a second with very many pickups be cut.
                own = own.repartitionByRange(max(1, int(n * row_bytes / file_bytes)), "pickup_datetime", "dropoff_datetime", "pulocationid", "dolocationid")
                own.sortWithinPartitions("pickup_datetime").write.parquet(f"{new}/Category={category}")

            # Large files mean few tasks for each category, so all categories are written at the same time.
            with ThreadPoolExecutor(len(SOURCES)) as pool:
                list(pool.map(write, SOURCES))
        after = _contents(read_saved(spark, [new], table), table)
        if {k: (v[0], v[2]) for k, v in before.items()} != {k: (v[0], v[2]) for k, v in after.items()}:
            raise RuntimeError(f"The compacted rows of {table} differ from the saved ones; {new} is not used")
        names = [f"curated_{category.lower()}" for category in SOURCES] if table == CURATED else [MERGED]
        report += [(name, before.get(name, (0, 0))[0], before.get(name, (0, 0))[1], after.get(name, (0, 0))[1], loads, version) for name in names]
    log = table_path(f"{target}/{UPKEEP_LOG}", str(done))
    spark.createDataFrame(report, schema).coalesce(1).write.parquet(log)
    return spark.read.parquet(log).select(*REPORT)


def curated_table_upkeep(spark: SparkSession, source_dir: str, target: str | None = None, months_per_load: int = 12) -> DataFrame:
    """Load all file months, some at a time, and compact the tables that this leaves."""
    prepare(spark)
    target = target or fresh_dir(spark, "table-upkeep")
    load_monthly_files(spark, source_dir, target, months_per_load)
    return compact_saved_tables(spark, target)
