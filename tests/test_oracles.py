"""Each job against its reference SQL in DuckDB, over the smallest tables and the odd tables."""

from __future__ import annotations

import pytest

from ridegrid.jobs import catalog, curation, forecast, gap, streams, trips
from ridegrid.plans import merge as merge_sql

from .conftest import assert_same, data_dir, duck

# Day-partitioned writes create one folder per day; run them on the smallest tables only.
WRITING = {
    "merge_pickups": (curation.merge_pickups, merge_sql.MERGE_PICKUPS_SQL),
    "merge_pickups_incremental": (streams.merge_pickups_incremental, merge_sql.MERGE_PICKUPS_SQL),
}


@pytest.mark.parametrize("name", sorted(WRITING))
def test_writing_jobs_match_reference_sql(spark, name):
    job, sql = WRITING[name]
    assert_same(job(spark, data_dir("sf0.001")), duck("sf0.001"), sql)


ODD = ("curate_fhv", "curate_green", "curate_yellow", "daily_zone_demand", "outlier_summary", "zone_gap_10min",
       "trip_time_quality", "ingest_raw_versions", "version_layouts", "unknown_zone_ids", "late_file_rows")
