"""Text helpers for monthly source files and their header lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monthly trip files are named <feed>_tripdata_YYYY-MM.csv.
_FILE_PATTERN = r"([a-z]+)_tripdata_(\d{4}-\d{2})\.csv$"


def file_feed(path: Column | str) -> Column:
    c = F.col(path) if isinstance(path, str) else path
    return F.nullif(F.regexp_extract(c, _FILE_PATTERN, 1), F.lit(""))


def file_month(path: Column | str) -> Column:
    """``YYYY-MM`` taken from a monthly file name, NULL if the name has none."""
    c = F.col(path) if isinstance(path, str) else path
    return F.nullif(F.regexp_extract(c, _FILE_PATTERN, 2), F.lit(""))


def versioned_key(feed: Column | str, version: Column | str, month: Column | str) -> Column:
    """``<feed>_tripdata_<version>/YYYY-MM``, where a monthly file is landed."""
    return F.format_string("%s_tripdata_%s/%s", *[F.col(c) if isinstance(c, str) else c for c in (feed, version, month)])


def strip_header(header: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds.

    ``trim`` alone removes only spaces, so a regular expression covers the other characters.
    """
    c = F.col(header) if isinstance(header, str) else header
    return F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
