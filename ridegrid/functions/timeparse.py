"""Parsing raw trip times and deriving calendar fields and buckets from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegrid.settings import BUCKET_SECONDS, FIRST_YEAR, LAST_YEAR, TRIP_TIME_PATTERN


def parse_trip_time(text: Column | str) -> Column:
    """Text -> timestamp, or NULL unless it is exactly ``yyyy-MM-dd HH:mm:ss`` with a real date.

    NULL, empty text, surrounding spaces, unpadded fields, a ``T`` separator and fractions all
    give NULL instead of an error, so a bad value never fails a job and its row is kept.
    """
    c = F.col(text) if isinstance(text, str) else text
    # The pattern alone would also take years with a sign and more digits.
    return F.when(F.length(c) == len(TRIP_TIME_PATTERN), F.try_to_timestamp(c, F.lit(TRIP_TIME_PATTERN)))


def year_start(year: int) -> Column:
    return F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp")


def in_years(ts: Column | str, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> Column:
    """True when ``ts`` lies in the inclusive year range; NULL times are not in it.

    Written as a half-open timestamp range so that, on a stored timestamp column, it reaches
    the Parquet scan as a pushed filter.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.isNotNull() & (c >= year_start(first)) & (c < year_start(last + 1))


def date_parts(ts: Column | str) -> list[Column]:
    """Zero-padded ``year``, ``month`` and ``day`` text, as used for day partitions."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return [
        F.date_format(c, "yyyy").alias("year"),
        F.date_format(c, "MM").alias("month"),
        F.date_format(c, "dd").alias("day"),
    ]


def month_text(ts: Column | str) -> Column:
    """``YYYY-MM`` of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM")


def bucket_start(ts: Column | str, seconds: int = BUCKET_SECONDS) -> Column:
    """Start of the half-open bucket of ``seconds`` holding ``ts`` (00:09:59 -> 00:00)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / F.lit(seconds)) * F.lit(seconds))


def bucket_number(ts: Column | str, seconds: int = BUCKET_SECONDS) -> Column:
    """Bucket index since the epoch; consecutive buckets differ by one."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(c) / F.lit(seconds))


def bucket_time(number: Column | str, seconds: int = BUCKET_SECONDS) -> Column:
    """Inverse of :func:`bucket_number`."""
    c = F.col(number) if isinstance(number, str) else number
    return F.timestamp_seconds(c * F.lit(seconds))


def iso_weekday(ts: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return ((F.dayofweek(c) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")
