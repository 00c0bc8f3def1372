"""ridegrid: Spark-native curation and demand analytics for taxi and for-hire trip records.

The package is organised by the role of each piece:

* ``functions``  column expressions (time parsing, projections, trip features)
* ``operators``  DataFrame -> DataFrame building blocks (conform, enrich, unions, series)
* ``sources``    readers and writers (Parquet tables, raw CSV, zone archives, catalog)
* ``plans``      the curation, merge and analytics plans over DataFrames
* ``streaming``  Structured Streaming versions of the live views and the incremental merge
* ``jobs``       runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame
"""

__version__ = "0.1.0"
