"""Operators that prepare training text: archives, deduplication, language and quality scoring,
sharding, mixing and packing.

Each module holds one operator: functions from DataFrames to DataFrames. ``jobs`` applies them
to the tables of a source folder. Python tasks import this package, so it must be installed on
the workers or shipped with ``--py-files``.
"""
