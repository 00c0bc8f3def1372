"""Hand-built inputs for the rules that decide results. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridegrid.functions.geo import lat_lon
from ridegrid.functions.timeparse import bucket_start, parse_trip_time
from ridegrid.jobs import curation, demand, ingest, streams, trips
from ridegrid.operators.series import ewma_at, ewma_forecast
from ridegrid.plans import gap, ingest as ingest_plan, zones
from ridegrid.sources.tables import RAW_TRIP_TABLES

from .conftest import data_dir

SHAPE = "objectid bigint, shape_leng double, shape_area double, zone string, locationid bigint, borough string, xmin double, ymin double, xmax double, ymax double"


def fresh(prefix="edge-"):
    return tempfile.mkdtemp(prefix=f"ridegrid-{prefix}")


def write_source(spark, folder, shapes=None, **tables):
    """A source folder: the given rows, and empty tables (real schemas) for the rest."""
    real = data_dir("sf0.001")
    for name in RAW_TRIP_TABLES:
        schema = spark.read.parquet(f"{real}/{name}.parquet").schema
        rows = tables.get(name, [])
        full = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    shape_rows = shapes or [(1, 1.0, 1.0, "Alpha", 1, "North", 980000.0, 190000.0, 990000.0, 200000.0)]
    spark.createDataFrame(shape_rows, SHAPE).coalesce(1).write.parquet(f"{folder}/zone_shapes.parquet")
    return folder


def test_time_parsing_is_strict(spark):
    texts = ["2019-01-01 00:00:00", "junk", "", "2019-02-30 00:00:00", "2019-01-01 00:00:00.0", "2019-01-01T00:00:00",
             " 2019-01-01 00:00:00", "2019-1-01 00:00:00", None, "2019-03-10 02:30:00"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_trip_time("t")).collect()]
    assert got[0] == dt.datetime(2019, 1, 1)
    assert got[1:9] == [None] * 8
    assert got[9] == dt.datetime(2019, 3, 10, 2, 30)  # inside the daylight-saving gap, unchanged


def test_bucket_edges(spark):
    df = spark.createDataFrame([("2019-01-01 00:09:59",), ("2019-01-01 00:10:00",)], "t string")
    got = [r[0] for r in df.select(bucket_start(parse_trip_time("t"))).collect()]
    assert got == [dt.datetime(2019, 1, 1, 0, 0), dt.datetime(2019, 1, 1, 0, 10)]


@pytest.mark.parametrize(
    "x,y,lat,lon",
    [(984250, 0, 40.16666667, -74.0), (984250, 200000, 40.71563050, -74.0),
     (968000, 168000, 40.62778277, -74.05854144), (1032000, 232000, 40.80333327, -73.82752447)],
)
def test_projection_values(spark, x, y, lat, lon):
    la, lo = lat_lon(F.col("x"), F.col("y"))
    got = spark.createDataFrame([(float(x), float(y))], "x double, y double").select(la, lo).first()
    assert abs(got[0] - lat) < 1e-7 and abs(got[1] - lon) < 1e-7


def test_repeated_zone_id_and_look_alike_trips(spark):
    shapes = [
        (1, 1.0, 1.0, "Alpha", 7, "North", 980000.0, 190000.0, 990000.0, 200000.0),
        (2, 1.0, 1.0, "Alpha", 7, "North", 990000.0, 190000.0, 1000000.0, 200000.0),
    ]
    base = [
        {"dispatching_base_num": "B1", "pickup_date": "2019-05-01 10:00:00", "locationid": 7, "src_file": "f"},
        {"dispatching_base_num": "B2", "pickup_date": "2019-05-01 10:00:00", "locationid": 7, "src_file": "f"},
        {"dispatching_base_num": "B3", "pickup_date": "2019-05-01 11:00:00", "locationid": 999, "src_file": "f"},
        {"dispatching_base_num": "B3", "pickup_date": "2019-05-01 12:00:00", "locationid": None, "src_file": "f"},
    ]
    folder = write_source(spark, fresh(), shapes=shapes, fhv_base_trips=base)
    assert zones.build_zone_table(spark.read.parquet(f"{folder}/zone_shapes.parquet")).count() == 4
    curated = curation.curate_fhv(spark, folder, target=fresh() + "/fhv").collect()
    at7 = [r for r in curated if r.pulocationid == 7]
    assert len(at7) == 2 and {r.pickup_zone for r in at7} == {"Alpha"}
    unknown = [r for r in curated if r.pulocationid in (999, None)]
    assert len(unknown) == 2 and all(r.pickup_zone is None and r.pickup_latitude is None for r in unknown)
    unique = zones.build_zone_table(spark.read.parquet(f"{folder}/zone_shapes.parquet"), unique_ids=True)
    assert unique.count() == 1


def test_merge_keeps_look_alike_pickups(spark):
    green = [
        {"lpep_pickup_datetime": "2019-05-01 10:00:00", "lpep_dropoff_datetime": "2019-05-01 10:20:00", "pulocationid": 1, "dolocationid": 1, "trip_distance": 1.0, "src_file": "f"},
        {"lpep_pickup_datetime": "2019-05-01 10:00:00", "lpep_dropoff_datetime": "2019-05-01 10:30:00", "pulocationid": 1, "dolocationid": 1, "trip_distance": 1.0, "src_file": "f"},
        {"lpep_pickup_datetime": "2014-12-31 23:59:59", "lpep_dropoff_datetime": None, "pulocationid": 1, "dolocationid": 1, "trip_distance": 1.0, "src_file": "f"},
        {"lpep_pickup_datetime": "2021-01-01 00:00:00", "lpep_dropoff_datetime": None, "pulocationid": 1, "dolocationid": 1, "trip_distance": 1.0, "src_file": "f"},
    ]
    folder = write_source(spark, fresh(), green_zone_trips=green)
    rows = curation.merge_pickups(spark, folder, target=fresh() + "/merged").collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert (rows[0].year, rows[0].month, rows[0].day) == ("2019", "05", "01")


def test_outlier_edges(spark):
    def trip(seconds, miles):
        start = dt.datetime(2019, 6, 1, 12, 0, 0)
        return {"tpep_pickup_datetime": start.strftime("%Y-%m-%d %H:%M:%S"),
                "tpep_dropoff_datetime": (start + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S"),
                "pulocationid": 1, "dolocationid": 1, "trip_distance": miles, "src_file": "f"}

    yellow = [trip(-5, 0.1), trip(0, 0.1), trip(60, 0.1), trip(61, 0.1), trip(360, 5.0), trip(360, 5.01)]
    fhv = [{"dispatching_base_num": "B", "pickup_date": "2019-06-01 12:00:00", "locationid": 1, "src_file": "f"}]
    folder = write_source(spark, fresh(), yellow_zone_trips=yellow, fhv_base_trips=fhv)
    kept = trips.clean_trips(spark, folder).collect()
    secs = sorted((r.Category, int((r.dropoff_datetime - r.pickup_datetime).total_seconds()) if r.dropoff_datetime else None, r.trip_distance) for r in kept if r.Category == "Yellow")
    assert secs == [("Yellow", 61, 0.1), ("Yellow", 360, 5.0)]
    assert [r.Category for r in kept if r.Category == "FHV"] == ["FHV"]
    summary = {(r.Category, r.reason): r.rows for r in trips.outlier_summary(spark, folder).collect()}
    assert summary[("Yellow", "too_short")] == 3 and summary[("Yellow", "too_fast")] == 1 and summary[("Yellow", "kept")] == 2


def test_gap_change_fills_empty_buckets(spark):
    t0 = dt.datetime(2019, 1, 1, 0, 0)
    rows = [(5, t0, 2), (5, t0 + dt.timedelta(minutes=20), -2)]
    g = spark.createDataFrame(rows, "locationid bigint, bucket_start timestamp, gap bigint")
    got = sorted((r.bucket_start, r.gap, r.change) for r in gap.zone_gap_change(g).collect())
    assert [(x[1], x[2]) for x in got] == [(2, None), (0, -2), (-2, -2)]


def test_ewma_matches_dense_recurrence(spark):
    rng = np.random.default_rng(3)
    rows = []
    for key in (1, 2):
        buckets = np.sort(rng.choice(400, size=40, replace=False)) + 1000
        rows += [(key, int(b), int(rng.integers(1, 9))) for b in buckets]
    series = spark.createDataFrame(rows, "k bigint, b bigint, x bigint")
    got = {(r.k, r.b): (r.forecast, r.actual) for r in ewma_forecast(series, "k", "x", 0.3).collect()}
    for key in (1, 2):
        sub = {b: x for k, b, x in rows if k == key}
        lo, hi = min(sub), max(sub)
        dense = pd.Series([sub.get(b, 0) for b in range(lo, hi + 1)], dtype=float)
        s = dense.ewm(alpha=0.3, adjust=False).mean().to_numpy()
        for i, b in enumerate(range(lo + 1, hi + 2)):
            f, a = got[(key, b)]
            assert math.isclose(f, s[i], rel_tol=1e-9, abs_tol=1e-12)
            assert a == sub.get(b, 0)
        assert len([1 for (k, _b) in got if k == key]) == hi - lo + 1


def test_ewma_at_single_buckets_matches_the_whole_series(spark):
    rows = [(1, 10, 4), (1, 13, 1), (1, 14, 2), (2, 5, 3)]
    series = spark.createDataFrame(rows, "k bigint, b bigint, x bigint")
    targets = spark.createDataFrame([(k, b) for k in (1, 2, 3) for b in range(4, 20)], "k bigint, b bigint")
    got = {(r.k, r.b): r.ewma for r in ewma_at(series, targets, "k", "x").collect()}
    want = {(r.k, r.b): r.forecast for r in ewma_forecast(series, "k", "x").collect()}
    assert set(got) == set(want) and all(math.isclose(got[i], want[i]) for i in want)


def _versions(spark, headers):
    rows = [(f"trip data/green_tripdata_2019-{i + 1:02d}.csv", "green", f"2019-{i + 1:02d}", h, 0 if h is None else 10, dt.datetime(2020, 1, 1))
            for i, h in enumerate(headers) if h != "MISSING"]
    files = spark.createDataFrame(rows, "path string, feed string, file_month string, header string, size_bytes bigint, last_modified timestamp")
    return [r.schema_version for r in ingest_plan.assign_schema_versions(files).orderBy("month").collect()]


def test_schema_versions_count_runs(spark):
    assert _versions(spark, ["a,b", "a,b", "c", "a,b"]) == [1, 1, 2, 3]
    assert _versions(spark, ["a,b", "MISSING", "a,b"]) == [1, 1]
    assert _versions(spark, ["a,b", "", "", "a,b"]) == [1, 2, 3, 4]
    assert _versions(spark, ["a,b", None, "a,b"]) == [1, 1]
    assert _versions(spark, ["a,b", "a,b\t\r\n", "A,b", "A, b"]) == [1, 1, 2, 3]


def test_stream_in_batches_and_restart_match_batch(spark):
    real = data_dir("sf0.001")
    src = fresh("stream-src-")
    # Three arrivals per table, oldest source files first, each a separate append.
    for name in RAW_TRIP_TABLES:
        df = spark.read.parquet(f"{real}/{name}.parquet")
        files = sorted(r.src_file for r in df.select("src_file").distinct().collect())
        cuts = [files[: len(files) // 3], files[len(files) // 3 : 2 * len(files) // 3], files[2 * len(files) // 3 :]]
        for part in cuts:
            df.where(F.col("src_file").isin(part)).coalesce(1).write.mode("append").parquet(f"{src}/{name}.parquet")
            time.sleep(1.1)
    work = fresh("stream-work-")
    first = streams.stream_category_daily(spark, src, work_dir=work, max_files_per_trigger=1)
    got = {(r.Category, r.pickup_date): r.pickups for r in first.collect()}
    again = {(r.Category, r.pickup_date): r.pickups for r in streams.stream_category_daily(spark, src, work_dir=work).collect()}
    assert again == got
    raw_counts = {}
    for name in RAW_TRIP_TABLES:
        col = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}.get(name.split("_")[0], "pickup_date" if name == "fhv_base_trips" else "pickup_datetime")
        df = spark.read.parquet(f"{real}/{name}.parquet").select(parse_trip_time(col).alias("t")).where("t >= '2015-01-01' and t < '2021-01-01'")
        cat = {"yellow": "Yellow", "green": "Green", "fhv": "FHV"}[name.split("_")[0]]
        for r in df.groupBy(F.to_date("t").alias("d")).count().collect():
            raw_counts[(cat, r.d)] = raw_counts.get((cat, r.d), 0) + r["count"]
    # Rows more than a day behind earlier batches may be dropped; nothing may be counted twice.
    assert all(got.get(k, 0) <= v for k, v in raw_counts.items())
    assert sum(got.values()) >= 0.95 * sum(raw_counts.values())


def test_curation_plan_is_jvm_side_with_broadcast_joins(spark):
    from ridegrid.jobs.common import TripSources

    plan = TripSources(spark, data_dir("sf0.001")).curated_green._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_approximate_answers_within_tolerance(spark):
    folder = data_dir("sf0.001")
    exact = trips.trip_features(spark, folder)
    clean = trips.clean_trips(spark, folder).count()
    q = trips.approx_trip_duration_quantiles(spark, folder).collect()
    assert sum(r.trips for r in q) <= clean
    feats = {}
    from ridegrid.jobs.common import TripSources
    from ridegrid.plans.trips import drop_outliers, with_trip_features
    from ridegrid.functions.timeparse import month_text

    rows = with_trip_features(drop_outliers(TripSources(spark, folder).trips)).where("travel_seconds is not null").select(
        "Category", month_text("pickup_datetime").alias("m"), "travel_seconds").collect()
    for r in rows:
        feats.setdefault((r.Category, r.m), []).append(r.travel_seconds)
    for r in q:
        values = sorted(feats[(r.Category, r.month)])
        n = len(values)
        for qq, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(1 for x in values if x <= v) >= (qq - 0.01) * n
            assert sum(1 for x in values if x < v) <= (qq + 0.01) * n
    assert exact.count() > 0


def test_trip_sample_is_a_bounded_subset(spark):
    folder = data_dir("sf0.01")
    sample = trips.trip_sample(spark, folder)
    clean = trips.clean_trips(spark, folder)
    assert sample.exceptAll(clean).count() == 0
    strata = clean.groupBy("Category", F.year("pickup_datetime").alias("y")).count().collect()
    kept = {(r.Category, r.y): r["count"] for r in sample.groupBy("Category", F.year("pickup_datetime").alias("y")).count().collect()}
    for r in strata:
        n = r["count"]
        assert abs(kept.get((r.Category, r.y), 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, trips.trip_sample(spark, folder).collect()))


def test_stage_raw_trips_lands_every_row(spark):
    folder = data_dir("sf0.001")
    landed = ingest.stage_raw_trips(spark, folder, target=fresh() + "/staged")
    total = sum(spark.read.parquet(f"{folder}/{n}.parquet").count() for n in RAW_TRIP_TABLES)
    assert landed.agg(F.sum("rows")).first()[0] == total


def test_file_row_counts_cover_listing(spark):
    folder = data_dir("sf0.001")
    counts = ingest.file_row_counts(spark, folder)
    assert counts.count() == spark.read.parquet(f"{folder}/feed_files.parquet").count()


def test_demand_sums_to_merged_rows(spark):
    folder = data_dir("sf0.001")
    total = demand.daily_zone_demand(spark, folder).agg(F.sum("pickups")).first()[0]
    from ridegrid.jobs.common import TripSources

    assert total == TripSources(spark, folder).pickups.count()
