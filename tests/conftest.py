"""Shared fixtures: one local Spark session, DuckDB over the source tables, result comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

SOURCE_TABLES = (
    "zone_shapes",
    "feed_files",
    "yellow_zone_trips",
    "yellow_coord_trips",
    "green_zone_trips",
    "green_coord_trips",
    "fhv_zone_trips",
    "fhv_base_trips",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ridegrid-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("ridegrid-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
    return con


def _normal(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if hasattr(value, "isoformat"):
        return value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    if hasattr(value, "item"):
        return _normal(value.item())
    return value


def rows_of(records) -> list[tuple]:
    out = [tuple(_normal(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(df, con, sql: str) -> None:
    """The Spark result equals the DuckDB result as a bag of rows (floats to 6 places)."""
    got = rows_of([tuple(r) for r in df.collect()])
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want = rows_of(rel.fetchall())
    assert [c.lower() for c in df.columns] == [n.lower() for n in names]
    assert len(got) == len(want)
    assert got == want
