"""Compaction of the saved tables: same rows, fewer files, and nothing lost by a stop."""

from __future__ import annotations

import glob
import threading

import pytest

from ridegrid.jobs import curation, loads, upkeep
from ridegrid.plans.trips import TAGGED_COLUMNS

from .conftest import data_dir
from .test_edge_cases import fresh, write_source
from .test_reruns import same


def saved(spark, target, table):
    return upkeep.read_saved(spark, loads.saved_folders(spark, target, table), table).drop("_file")


def test_upkeep_between_loads(spark, monkeypatch):
    folder, target = data_dir("sf0.001"), fresh("upkeep-")
    load = loads._load

    def stop_at_third(src, months, number, to):
        if number == 2:
            raise InterruptedError
        load(src, months, number, to)

    monkeypatch.setattr(loads, "_load", stop_at_third)
    with pytest.raises(InterruptedError):
        loads.load_monthly_files(spark, folder, target, months_per_load=24)
    monkeypatch.setattr(loads, "_load", load)
    old = {table: saved(spark, target, table) for table in upkeep.SCHEMAS}

    # Stopped before its switch, an upkeep changes nothing that readers see.
    before = {table: loads.saved_folders(spark, target, table) for table in upkeep.SCHEMAS}
    contents, calls = upkeep._contents, []

    def stop_at_last_check(rows, table):
        calls.append(table)
        if len(calls) == 4:
            raise InterruptedError
        return contents(rows, table)

    monkeypatch.setattr(upkeep, "_contents", stop_at_last_check)
    with pytest.raises(InterruptedError):
        upkeep.compact_saved_tables(spark, target)
    monkeypatch.setattr(upkeep, "_contents", contents)
    assert before == {table: loads.saved_folders(spark, target, table) for table in upkeep.SCHEMAS}

    report = {r.saved_table: r for r in upkeep.compact_saved_tables(spark, target).collect()}
    assert len(report) == 4 and all(r.files_after <= r.files_before for r in report.values())
    assert all(report[t].files_after <= 1 for t in report if t != "merged")
    assert all(same(saved(spark, target, table), rows) for table, rows in old.items())

    files = sorted(glob.glob(f"{target}/**/*.parquet", recursive=True))
    again = upkeep.compact_saved_tables(spark, target).collect()
    assert {r.saved_table: r.files_after for r in again} == {t: r.files_after for t, r in report.items()}
    assert sorted(glob.glob(f"{target}/**/*.parquet", recursive=True)) == files

    # Later months are compared with the compacted rows.
    loads.load_monthly_files(spark, folder, target, months_per_load=200)
    merged = saved(spark, target, loads.MERGED)
    assert same(merged, curation.merge_pickups(spark, folder).select(*merged.columns))
    curated = saved(spark, target, loads.CURATED).where("Category = 'Green'")
    green = curation.curate_green(spark, folder)
    assert same(curated.select(*green.columns), green)


def test_large_tables_are_cut_into_several_files(spark):
    folder, target = data_dir("sf0.001"), fresh("upkeep-")
    loads.load_monthly_files(spark, folder, target, months_per_load=200)
    report = {r.saved_table: r for r in upkeep.compact_saved_tables(spark, target, file_bytes=20_000).collect()}
    assert report["curated_yellow"].files_after > 1
    assert saved(spark, target, loads.CURATED).select(*TAGGED_COLUMNS).count() == sum(r.rows for t, r in report.items() if t != "merged")


def test_categories_are_written_at_the_same_time(spark, monkeypatch):
    def trip(prefix, minute):
        return {f"{prefix}pickup_datetime": f"2019-01-01 10:0{minute}:00", "pulocationid": 1, "src_file": "green_tripdata_2019-01.csv"}

    tables = {"green_zone_trips": [trip("lpep_", 1)], "yellow_zone_trips": [trip("tpep_", 1), trip("tpep_", 2)], "fhv_zone_trips": [trip("", 1)]}
    folder, target = write_source(spark, fresh(), **tables), fresh("upkeep-")
    loads.load_monthly_files(spark, folder, target)
    writer = type(spark.range(0).write)
    together, parquet = threading.Barrier(3, timeout=60), writer.parquet

    def wait_for_others(self, path, *args, **options):
        if "/Category=" in path:
            together.wait()
        parquet(self, path, *args, **options)

    monkeypatch.setattr(writer, "parquet", wait_for_others)
    report = {r.saved_table: r.rows for r in upkeep.compact_saved_tables(spark, target).collect()}
    assert report == {"curated_fhv": 1, "curated_green": 1, "curated_yellow": 2, "merged": 4}


def test_upkeep_without_trips(spark):
    assert upkeep.curated_table_upkeep(spark, write_source(spark, fresh())).collect() == []
