"""Columns of undescribed layouts, with names changed for the test, find their trip columns."""

from __future__ import annotations

from ridegrid.jobs.ingest import match_unknown_layouts
from ridegrid.sources.tables import read_table

from .conftest import data_dir


def test_each_table_is_matched_by_the_others(spark):
    rows = match_unknown_layouts(spark, data_dir("sf0.01")).collect()
    found = {(r.raw_table, r.trip_column): r.raw_column for r in rows if r.trip_column}
    for feed, prefix in (("yellow", "tpep"), ("green", "lpep")):
        for table, pairs in (("zone", {"pulocationid": "pulocationid", "dolocationid": "dolocationid"}), ("coord", {c: c for c in ("pickup_longitude", "dropoff_latitude")})):
            pairs |= {"pickup_datetime": f"{prefix}_pickup_datetime", "dropoff_datetime": f"{prefix}_dropoff_datetime", "trip_distance": "trip_distance"}
            for trip, raw in pairs.items():
                assert found[f"{feed}_{table}_trips", trip] == raw
    assert found["fhv_base_trips", "pickup_datetime"] == "pickup_date"
    # A single location id may be that of the pickup or of the drop-off.
    assert [r.doubtful for r in rows if r.raw_table == "fhv_base_trips" and r.raw_column == "locationid"] == [True]


def test_renamed_columns_are_matched_by_their_values(spark):
    folder = data_dir("sf0.01")
    names = {"lpep_pickup_datetime": "began", "lpep_dropoff_datetime": "ended", "pulocationid": "from_place", "dolocationid": "to_place", "trip_distance": "miles"}
    renamed = read_table(spark, folder, "green_zone_trips").withColumnsRenamed(names)
    rows = match_unknown_layouts(spark, folder, {"new": renamed}).collect()
    got = {r.raw_column: r for r in rows if r.trip_column}
    want = {"began": "pickup_datetime", "ended": "dropoff_datetime", "from_place": "pulocationid", "to_place": "dolocationid", "miles": "trip_distance"}
    assert {raw: got[raw].trip_column for raw in want if raw in got} == want
    assert got["began"].doubtful and got["from_place"].doubtful
    assert "store_and_fwd_flag" not in got
