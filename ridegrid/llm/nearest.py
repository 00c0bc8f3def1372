"""Nearest vectors by cosine, found through cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard transform) is applied to
every vector. Its bucket is the signed axis it then lies nearest to. Several independent tables are
kept; a query looks into the buckets of its few nearest axes in each table, and everything found
there is ranked by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.llm.tables import written

TABLES = 10
PROBES = 8
# Buckets with more vectors are split, so that no task holds more of one bucket.
BUCKET_ROWS = 20_000
SEED = 11

FOUND = "query_id bigint, vec_id bigint, score double"


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row; the row length is a power of two."""
    rows, n = x.shape
    half = 1
    while half < n:
        pairs = x.reshape(rows, n // (2 * half), 2, half)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(rows, n)
        half *= 2
    return x / np.sqrt(n)


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """For each vector its ``probes`` nearest signed axes after the table's rotation, nearest first."""
    rng = np.random.default_rng([SEED, table])
    width = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), width))
    x[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for _ in range(3):
        x = hadamard(x * rng.choice([-1.0, 1.0], width))
    return np.argsort(np.concatenate((-x, x), axis=1), axis=1, kind="stable")[:, :probes]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _buckets(tables: int, probes: int):
    """Task function: one row for each table and probed bucket of each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in batch.column("size").unique().to_pylist():
                part = batch.filter(pa.array(batch.column("size").to_numpy() == size))
                vectors = _matrix(part.column("vector"), size)
                for table in range(tables):
                    axes = nearest_axes(vectors, table, probes)
                    rows = part.take(pa.array(np.repeat(np.arange(part.num_rows), axes.shape[1])))
                    yield rows.append_column("table", pa.array(np.full(rows.num_rows, table))).append_column("bucket", pa.array(axes.ravel()))

    return run


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``."""
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _rank(wanted: int):
    """Task function: exact cosines of one bucket's vectors; the best for each query."""

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not vectors.num_rows or not queries.num_rows:
            return schema.empty_table()
        size = vectors.column("size")[0].as_py()
        ids = vectors.column("id").to_numpy()
        held = _matrix(vectors.column("vector").combine_chunks(), size)
        norms = np.sqrt(np.einsum("ij,ij->i", held, held))
        found = []
        for start in range(0, queries.num_rows, 256):
            block = queries.slice(start, 256)
            asked = _matrix(block.column("vector").combine_chunks(), size)
            own = block.column("id").to_numpy()
            scores = asked @ held.T / (np.sqrt(np.einsum("ij,ij->i", asked, asked))[:, None] * norms)
            scores[own[:, None] == ids] = -np.inf
            # The product finds the best up to rounding; pairs near the limit are computed one by
            # one, so that equal vectors get equal scores.
            limit = np.partition(scores, -min(wanted, len(ids)), axis=1)[:, -min(wanted, len(ids))]
            rows, columns = np.nonzero((scores >= limit[:, None] - 1e-9) & (scores > -np.inf))
            exact = _cosines(asked[rows], held[columns])
            order = np.lexsort((ids[columns], -exact, rows))
            rows, columns, exact = rows[order], columns[order], exact[order]
            keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < wanted
            found.append(pa.table([own[rows[keep]], ids[columns[keep]], exact[keep]], schema=schema))
        return pa.concat_tables(found)

    return run


def _usable(vector: str) -> Column:
    """Not null or zero, and all components finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search(vectors: DataFrame, queries: DataFrame, wanted: int) -> DataFrame:
    """Rank each query among the vectors that share its table, bucket and vector size."""
    keys = ["size", "table", "bucket"]
    sizes = vectors.groupBy(*keys).agg(F.ceil(F.count("*") / BUCKET_ROWS).cast("int").alias("parts"))
    parts = F.broadcast(written(sizes, "bucket-parts"))
    vectors = vectors.join(parts, keys).withColumn("part", F.expr("cast(pmod(xxhash64(id), parts) as int)")).drop("parts")
    queries = queries.join(parts, keys).withColumn("part", F.expr("explode(sequence(0, parts - 1))")).drop("parts")
    grouped = vectors.groupBy(*keys, "part").cogroup(queries.groupBy(*keys, "part"))
    return written(grouped.applyInArrow(_rank(wanted), FOUND), "found")


def nearest_vectors(
    embeddings: DataFrame, is_query: Column, id_column: str = "vec_id", vector_column: str = "embedding", wanted: int = 5
) -> DataFrame:
    """For each query row its ``wanted`` nearest other rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties go to the smaller id. Null and zero vectors and those with null or non-finite components
    neither ask nor answer; vectors are compared with those of their own length only. A query that
    the tables give too few answers is compared with every vector. Ids are unique integers.
    """
    rows = embeddings.where(_usable(vector_column)).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.size(vector_column).alias("size"), is_query.alias("asks")
    )
    queries = written(rows.where("asks").drop("asks"), "queries")
    # Of equal vectors only the smallest ids can be among the nearest, besides the query itself.
    copies = Window.partitionBy("vector").orderBy("id")
    vectors = written(rows.drop("asks").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= wanted + 1).drop("copy"), "vectors")

    schema = f"id bigint, vector {dict(vectors.dtypes)['vector']}, size int, table bigint, bucket bigint"
    asked = queries.mapInArrow(_buckets(TABLES, PROBES), schema)
    found = _search(vectors.mapInArrow(_buckets(TABLES, 1), schema), asked, wanted).distinct()

    others = vectors.groupBy("size").agg((F.count("*") - 1).alias("others"))
    counts = found.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("answers"))
    short = queries.join(counts, "id", "left").join(F.broadcast(others), "size")
    short = written(short.where(F.coalesce("answers", F.lit(0)) < F.least(F.lit(wanted), "others")).select(*queries.columns), "short-queries")
    if not short.isEmpty():
        everywhere = [df.withColumns({"table": F.lit(-1), "bucket": F.lit(0)}) for df in (vectors, short)]
        found = found.union(_search(*everywhere, wanted)).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")
