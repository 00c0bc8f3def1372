"""Catalog registration and SQL over named frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_parquet_table(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Register the Parquet folder or file at ``path`` as ``database.name``, inferring its schema.

    The table is external: dropping it later leaves the data in place. Registering again
    replaces the definition, so a rerun points the name at the newest location. A managed table
    of that name holds data of its own and is never replaced.
    """
    if spark.catalog.tableExists(f"{database}.{name}") and spark.catalog.getTable(f"{database}.{name}").tableType == "MANAGED":
        raise ValueError(f"{database}.{name} is a managed table and is not replaced")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Name each frame as a temporary view and run ``sql`` over them.

    Catalyst plans the SQL together with the frames' own plans, so filters and column pruning
    reach the underlying scans exactly as with the DataFrame API.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
