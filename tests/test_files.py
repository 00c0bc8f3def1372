"""Raw monthly CSV files: listing, header lines, versions and reading by name.

The files are made up for the test, in a fresh folder whose name holds a space, a plus and a percent sign.
"""

from __future__ import annotations

import os
import tempfile

from ridegrid.jobs.ingest import curate_csv_files
from ridegrid.plans.ingest import assign_schema_versions
from ridegrid.sources.files import file_listing, read_headers, read_raw

from .conftest import data_dir


def test_listing_headers_versions_and_reordered_columns(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="ridegrid-files-"), "trip+data 1%")
    os.makedirs(root)
    files = {
        "green_tripdata_2019-01.csv": "a,b\n1,2\n",
        "green_tripdata_2019-02.csv": "a,b\t\r\n3,4\r\n",
        "green_tripdata_2019-03.csv": "",
        "green_tripdata_2019-05.csv": "b,a\n20,10\n",
    }
    for name, text in files.items():
        with open(os.path.join(root, name), "w", newline="") as fh:
            fh.write(text)
    listing = file_listing(spark, root)
    assert file_listing(spark, root, {"green": (2018, 2018)}).count() == 0
    rows = {os.path.basename(r.path): r for r in listing.collect()}
    # Spark's file sources skip zero-byte files, so the empty month is not listed.
    assert set(rows) == set(files) - {"green_tripdata_2019-03.csv"}
    assert rows["green_tripdata_2019-02.csv"].header == "a,b\t"
    versions = {r.month: r.schema_version for r in assign_schema_versions(listing).collect()}
    assert versions == {"2019-01": 1, "2019-02": 1, "2019-05": 2}
    first = read_raw(spark, os.path.join(root, "green_tripdata_2019-01.csv"), "a int, b int").first()
    swapped = read_raw(spark, os.path.join(root, "green_tripdata_2019-05.csv")).select("a", "b").first()
    assert (first.a, first.b) == (1, 2)
    assert (swapped.a, swapped.b) == ("10", "20")


def write_files(root, files):
    os.makedirs(root, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(root, name), "w", newline="") as fh:
            fh.write(text)


def test_header_of_a_file_in_many_splits(spark):
    root = tempfile.mkdtemp(prefix="ridegrid-splits-")
    write_files(root, {"green_tripdata_2019-01.csv": "first,line\n" + "".join(f"{i},x\n" for i in range(50_000))})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    try:
        path = f"{root}/green_tripdata_2019-01.csv"
        assert spark.read.text(path).rdd.getNumPartitions() > 20
        assert [r.header for r in read_headers(spark, [path]).collect()] == ["first,line"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_from_csv_files_to_curated_trips(spark):
    root, target = tempfile.mkdtemp(prefix="ridegrid-csv-"), tempfile.mkdtemp(prefix="ridegrid-csv-out-")
    files = {
        "yellow_tripdata_2019-01.csv": "note,tpep_pickup_datetime,tpep_dropoff_datetime,PULocationID,DOLocationID,trip_distance\r\n"
        '"two\nlines, ""quoted""",2019-01-01 10:00:00,2019-01-01 10:20:00,1,1,0.1\r\n'
        ", 2019-01-01 10:00:00,,1,,\r\n",
        "yellow_tripdata_2019-03.csv": "tpep_pickup_datetime,tpep_dropoff_datetime,trip_distance \n2019-03-01 10:00:00,,3\n",
        "fhv_tripdata_2016-02.csv": "Dispatching_base_num,Pickup_date,locationID\nB1,2016-02-01 00:00:00,\nB2,2016-02-01 00:00:00,\n",
        "fhv_tripdata_2016-03.csv": "Dispatching_base_num,Pickup_date,locationID\n",
        "notes_tripdata_all.csv": "no month\n",
    }
    write_files(root, files)
    for _ in range(2):
        trips = curate_csv_files(spark, root, data_dir("sf0.001"), target)
        got = sorted((r.Category, str(r.pickup_datetime), r.pulocationid, r.trip_distance) for r in trips.collect())
        assert got == [
            ("FHV", "2016-02-01 00:00:00", None, None),
            ("Yellow", "2019-01-01 10:00:00", 1, 0.1),
            ("Yellow", "2019-03-01 10:00:00", None, 3.0),
            ("Yellow", "None", 1, None),
        ]
        places = {os.path.relpath(folder, f"{target}/landed") for folder, _, names in os.walk(f"{target}/landed") if "_SUCCESS" in names}
        assert places == {"yellow_tripdata_1/2019-01", "yellow_tripdata_2/2019-03", "fhv_tripdata_1/2016-02", "fhv_tripdata_1/2016-03"}
        assert spark.read.parquet(f"{target}/schema_changes").count() == 3
        parts = [name for _, _, names in os.walk(f"{target}/landed") for name in names if name.startswith("part-")]
        assert parts and all(name.endswith(".csv.gz") for name in parts)
