"""Jobs that keep saved tables: reruns, new files and stops must neither lose nor double rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from ridegrid.functions.timeparse import parse_trip_time
from ridegrid.jobs import catalog, curation, demand, fleet, forecast, gap, ingest, loads, quality, streams, trips
from ridegrid.jobs.common import TripSources
from ridegrid.plans.trips import trip_sample
from ridegrid.sources.catalog import register_parquet_table
from ridegrid.sources.tables import RAW_TRIP_TABLES

from .conftest import data_dir
from .test_edge_cases import fresh, write_source


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_years_with_a_sign_are_not_times(spark):
    assert spark.createDataFrame([("+12019-01-01 00:00:00",)], "t string").select(parse_trip_time("t")).first()[0] is None


def test_incremental_merge_takes_only_new_files(spark):
    folder, work = data_dir("sf0.001"), fresh("incremental-")
    whole = curation.merge_pickups(spark, folder, target=fresh() + "/merged")
    assert same(streams.merge_pickups_incremental(spark, folder, work), whole)
    assert same(streams.merge_pickups_incremental(spark, folder, work), whole)
    green = spark.read.parquet(f"{work}/curated/curated_green.parquet")
    added = green.where("pickup_datetime >= '2019-01-01' and pickup_datetime < '2019-02-01'")
    n = added.count()
    added.write.mode("append").parquet(f"{work}/curated/curated_green.parquet")
    assert n and streams.merge_pickups_incremental(spark, folder, work).count() == whole.count() + n


def test_reports_agree_over_raw_and_curated_tables(spark):
    folder = data_dir("sf0.001")
    saved = curation.save_curated(spark, folder)
    for report in (demand.daily_zone_demand, trips.outlier_summary, gap.zone_gap_10min):
        assert same(report(spark, folder), report(spark, saved))
    plan = demand.daily_zone_demand(spark, saved)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_sample_does_not_depend_on_partitions(spark):
    clean = TripSources(spark, data_dir("sf0.001")).trips
    first = trip_sample(clean, 0.1)
    assert first.count() and same(first, trip_sample(clean.repartition(13), 0.1))
    assert not same(first, trip_sample(clean, 0.1, seed=8))


def listing(spark, folder, months):
    rows = [(f"trip data/green_tripdata_{m}.csv", "green", m, header, 10, dt.datetime(2021, 1, 1)) for m, header in months]
    schema = "path string, feed string, file_month string, header string, size_bytes bigint, last_modified timestamp"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/feed_files.parquet")


def test_renumbered_versions_do_not_double_a_month(spark):
    header = "lpep_pickup_datetime,PULocationID,DOLocationID"
    rows = [{"lpep_pickup_datetime": f"2019-02-01 10:00:{i:02d}", "pulocationid": 1, "dolocationid": 1, "src_file": "trip data/green_tripdata_2019-02.csv"} for i in range(17)]
    folder, target = write_source(spark, fresh(), green_zone_trips=rows), fresh() + "/staged"
    listing(spark, folder, [("2019-02", header)])
    assert [(r.schema_version, r.rows) for r in ingest.stage_raw_trips(spark, folder, target).collect()] == [(1, 17)]
    listing(spark, folder, [("2019-01", "older"), ("2019-02", header)])
    assert [(r.schema_version, r.rows) for r in ingest.stage_raw_trips(spark, folder, target).collect()] == [(2, 17)]


def test_staged_versions_give_the_curated_tables(spark):
    folder = data_dir("sf0.001")
    assert same(ingest.curate_staged_versions(spark, folder), TripSources(spark, folder).trips)
    assert ingest.curate_staged_versions(spark, folder, feeds={"green": (2019, 2019)}).select("Category").distinct().collect()[0][0] == "Green"


def test_accepted_rows_are_a_source(spark):
    folder, target = data_dir("sf0.001"), fresh() + "/validated"
    bad = quality.quarantine_bad_trips(spark, folder, target).count()
    raw, accepted = TripSources(spark, folder), TripSources(spark, target)
    counts = [sum(src.table(t).count() for t in RAW_TRIP_TABLES) for src in (raw, accepted)]
    assert bad and counts[0] == counts[1] + bad
    assert same(demand.daily_zone_demand(spark, folder), demand.daily_zone_demand(spark, target))


def test_monthly_loads_match_curation(spark):
    folder, target = data_dir("sf0.001"), fresh("loads-")
    log = loads.load_monthly_files(spark, folder, target, months_per_load=30)
    sums = log.groupBy("Category").agg(*[F.sum(c).alias(c) for c in ("raw_rows", "curated_rows", "merged_rows")])
    assert same(sums, quality.curation_row_counts(spark, folder))
    files = sorted(glob.glob(f"{target}/**/*.parquet", recursive=True))
    assert loads.load_monthly_files(spark, folder, target).count() == log.count()
    assert sorted(glob.glob(f"{target}/**/*.parquet", recursive=True)) == files


def test_a_load_skips_other_files_and_joins_no_saved_trips(spark, monkeypatch):
    def trip(month, minute):
        return {"lpep_pickup_datetime": f"2019-01-01 10:{minute:02d}:00", "lpep_dropoff_datetime": "2019-01-01 11:00:00", "pulocationid": 1, "src_file": f"green_tripdata_2019-{month:02d}.csv"}

    folder = write_source(spark, fresh(), green_zone_trips=[trip(1, 0), trip(1, 1), trip(2, 1), trip(2, 2), trip(3, 0), trip(3, 2)])
    files = {f"2019-{m:02d}": [("green_zone_trips", f"green_tripdata_2019-{m:02d}.csv")] for m in (1, 2)}
    plan = loads._rows_of_months(TripSources(spark, folder), files)._jdf.queryExecution().executedPlan().toString()
    assert "In(src_file" in plan
    assert "regexp_extract" not in plan  # the month of each file is known, so no row's file name is parsed
    monkeypatch.setattr(type(spark.range(0)), "join", lambda self, other, on=None, how=None, join=type(spark.range(0)).join: pytest.fail("joined") if how == "left_anti" else join(self, other, on, how))
    log = loads.load_monthly_files(spark, folder, months_per_load=1).orderBy("file_month").collect()
    assert [(r.raw_rows, r.curated_rows) for r in log] == [(2, 2), (2, 1), (2, 0)]


def test_far_future_dropoff_does_not_make_trips_late(spark):
    def trip(month, dropoff=None):
        return {"lpep_pickup_datetime": f"2019-{month:02d}-01 10:00:00", "lpep_dropoff_datetime": dropoff or f"2019-{month:02d}-01 10:20:00", "pulocationid": 1, "dolocationid": 1, "src_file": "f"}

    folder = write_source(spark, fresh(), green_zone_trips=[trip(1), trip(1, "2088-01-01 00:00:00")])
    schema = spark.read.parquet(f"{folder}/green_zone_trips.parquet").schema
    for month in (2, 3, 4):
        time.sleep(1.1)  # arrivals are told apart by their files' times
        row = {f.name: trip(month).get(f.name) for f in schema.fields}
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{folder}/green_zone_trips.parquet")
    rows = streams.stream_zone_gap(spark, folder, max_files_per_trigger=1).collect()
    assert sum(r.pickups for r in rows) == sum(r.dropoffs for r in rows) == 5


def test_batch_view_accounts_for_every_pickup(spark):
    folder = data_dir("sf0.001")
    view = streams.stream_zone_demand_batches(spark, folder)
    total = view.groupBy("pulocationid", "bucket_start").agg((F.sum("pickups") + F.sum("late")).alias("pickups"))
    assert same(total, streams.stream_zone_demand(spark, folder).select("pulocationid", "bucket_start", "pickups"))
    assert view.where("late > 0").count() > 0 and view.where("pickups > 0").count() > 0


def test_validation_stream_leaves_the_other_rows(spark):
    folder, work = data_dir("sf0.001"), fresh("validate-")
    bad = streams.stream_validate_trips(spark, folder, work).count()
    kept = sum(TripSources(spark, f"{work}/validated").table(t).count() for t in RAW_TRIP_TABLES)
    assert kept + bad == sum(TripSources(spark, folder).table(t).count() for t in RAW_TRIP_TABLES)


def test_approximate_medians_and_pairs(spark):
    folder = data_dir("sf0.001")
    clean = trips.clean_trips(spark, folder)
    speeds = {}
    seconds = F.unix_seconds("dropoff_datetime") - F.unix_seconds("pickup_datetime")
    for r in clean.where(seconds > 0).where("trip_distance is not null and pulocationid is not null").select("pulocationid", (F.col("trip_distance") * 3600 / seconds).alias("v")).collect():
        speeds.setdefault(r.pulocationid, []).append(r.v)
    for r in trips.approx_median_speed_by_zone(spark, folder).collect():
        own = speeds.pop(r.pulocationid)
        assert r.trips == len(own) and sum(v < r.median_speed_mph for v in own) <= len(own) / 2 <= sum(v <= r.median_speed_mph for v in own)
    assert not speeds
    pairs = TripSources(spark, folder).trips.where("pulocationid is not null and dolocationid is not null and pickup_datetime between '2015-01-01' and '2020-12-31 23:59:59'")
    exact = {r[0]: r[1] for r in pairs.groupBy(F.date_format("pickup_datetime", "yyyy-MM")).agg(F.countDistinct("pulocationid", "dolocationid")).collect()}
    found = {r.month: r.approx_pairs for r in trips.approx_distinct_od_pairs(spark, folder).collect()}
    assert set(found) == set(exact) and all(abs(found[m] - n) <= max(1, 0.05 * n) for m, n in exact.items())


def test_trained_forecast_beats_the_trailing_mean(spark):
    folder, target = data_dir("sf0.001"), fresh("trained-") + "/out"
    predictions = forecast.trained_demand_forecast(spark, folder, target)
    errors = predictions.agg(F.avg(F.abs(F.col("predicted") - F.col("actual")))).first()[0]
    mean = forecast.zone_demand_forecast(spark, folder).where("bucket_start >= '2020-07-01'")
    assert errors < mean.agg(F.avg(F.abs(F.col("forecast") - F.col("actual")))).first()[0]


def test_registered_tables_are_external(spark):
    tables = catalog.register_tables(spark, data_dir("sf0.001"), database="registered_trips")
    assert {r.table_name for r in tables.collect()} >= {*RAW_TRIP_TABLES, "curated_green"}
    assert spark.table("registered_trips.green_zone_trips").count() == spark.read.parquet(f"{data_dir('sf0.001')}/green_zone_trips.parquet").count()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS held LOCATION '{os.path.join(fresh(), 'held')}'")
    spark.range(3).write.mode("overwrite").saveAsTable("held.own")
    with pytest.raises(ValueError):
        register_parquet_table(spark, "held", "own", f"{data_dir('sf0.001')}/zone_shapes.parquet")
    assert spark.table("held.own").count() == 3


def test_one_alert_per_episode_also_after_a_restart(spark):
    def day(month, day, pickups, hour=10):
        # Vehicles leave location 1 for location 2.
        return [{"lpep_pickup_datetime": f"2019-{month:02d}-{day:02d} {hour}:00:{i:02d}", "lpep_dropoff_datetime": f"2019-{month:02d}-{day:02d} {hour}:30:00", "pulocationid": 1, "dolocationid": 2, "src_file": "f"} for i in range(pickups)]

    folder, work = write_source(spark, fresh(), green_zone_trips=day(1, 1, 2) + day(1, 2, 1)), fresh("alerts-")
    schema = spark.read.parquet(f"{folder}/green_zone_trips.parquet").schema

    def alerts():
        return [(str(r.first_day), str(r.last_day), r.days, r.vehicles) for r in streams.stream_gap_alerts(spark, folder, work).orderBy("first_day").collect()]

    def arrive(rows):
        time.sleep(1.1)  # arrivals are told apart by their files' times
        spark.createDataFrame([{f.name: r.get(f.name) for f in schema.fields} for r in rows], schema).coalesce(1).write.mode("append").parquet(f"{folder}/green_zone_trips.parquet")

    assert alerts() == []
    arrive(day(1, 3, 3))
    assert alerts() == [("2019-01-01", "2019-01-03", 3, 6)]
    arrive(day(1, 4, 1) + day(2, 1, 1))
    assert alerts() == alerts() == [("2019-01-01", "2019-01-04", 4, 7)]
    arrive(day(2, 2, 1) + day(2, 3, 1))
    assert alerts() == [("2019-01-01", "2019-01-04", 4, 7), ("2019-02-01", "2019-02-03", 3, 3)]


def test_jobs_without_trips(spark):
    folder = write_source(spark, fresh())
    assert loads.load_monthly_files(spark, folder).collect() == []
    assert streams.stream_validate_trips(spark, folder).collect() == []
    for job in (fleet.trips_under_way, fleet.vehicle_rebalancing, fleet.zone_communities, fleet.demand_change_points, forecast.reconciled_demand_forecast):
        assert job(spark, folder).count() == 0


def test_forecast_without_earlier_trips_is_the_baseline(spark):
    rows = [{"lpep_pickup_datetime": f"2020-08-01 10:{i:02d}:00", "lpep_dropoff_datetime": "2020-08-01 11:00:00", "pulocationid": 1, "dolocationid": 1, "src_file": "f"} for i in range(6)]
    folder = write_source(spark, fresh(), green_zone_trips=rows)
    predicted = {str(r.bucket_start): r.predicted for r in forecast.trained_demand_forecast(spark, folder).collect()}
    assert predicted["2020-08-01 10:10:00"] == 1.0
