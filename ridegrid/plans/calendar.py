"""Calendar facts computed from the analysis years, not from the data."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegrid.settings import FIRST_YEAR, LAST_YEAR


def days_in_range(first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> int:
    return (date(last_year + 1, 1, 1) - date(first_year, 1, 1)).days


def weekday_counts(first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> list[int]:
    """Number of dates with each ISO weekday (index 0 = Monday) in the inclusive year range."""
    counts = [0] * 7
    d, end = date(first_year, 1, 1), date(last_year + 1, 1, 1)
    while d < end:
        counts[d.weekday()] += 1
        d += timedelta(days=1)
    return counts


def weekday_days(day_of_week: Column, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> Column:
    """Dates in the range having ``day_of_week`` (1 Monday .. 7 Sunday), as a bigint column."""
    counts = F.array(*[F.lit(c).cast("bigint") for c in weekday_counts(first_year, last_year)])
    return F.element_at(counts, day_of_week)
