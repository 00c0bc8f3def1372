"""Map the columns of an undescribed raw layout to trip columns, by their names and values.

Every column is summed up in a profile: how many values are filled, how many are times, numbers or
whole numbers, and where the numbers lie. Profiles come from counts and quantile sketches, which Spark merges
from all parts of a table, so one pass over the table is enough. An unknown column is as like a trip
column as it is like the best known column that holds it, and an assignment gives each trip column at most one
raw column such that the whole fits best.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.timeparse import parse_trip_time
from ridegrid.operators.conform import COORDINATE_COLUMNS, RawLayout
from ridegrid.plans.fleet import cheapest_moves

QUANTILES = (0.1, 0.5, 0.9)
MATCHES = "raw_table string, raw_column string, trip_column string, likeness double, runner_up double, doubtful boolean"


@dataclass(frozen=True)
class Profile:
    """What one column holds: shares of its filled values by kind, and quantiles of its numbers."""

    column: str
    place: float
    filled: float
    times: float
    numbers: float
    whole: float
    quantiles: tuple[float, ...] | None

    def like(self, other: Profile) -> float:
        """1 for columns of the same name and values, 0 for columns with nothing in common."""
        kinds = 1 - max(abs(self.times - other.times), abs(self.numbers - other.numbers), abs(self.whole - other.whole))
        if self.quantiles and other.quantiles:
            # Numbers are compared on a scale that suits counts, miles and degrees alike.
            a, b = (np.arcsinh(p.quantiles) for p in (self, other))
            kinds *= float(np.exp(-np.abs(a - b).mean() * 2))
        parts = [{name[i : i + 3] for i in range(len(name) - 2)} for name in (f"  {p.column.lower()} " for p in (self, other))]
        names = len(parts[0] & parts[1]) / len(parts[0] | parts[1])
        # Order settles what names and values leave open: pickups stand before drop-offs.
        return 0.55 * kinds + 0.4 * names + 0.05 * (1 - abs(self.place - other.place))


def profiles(rows: DataFrame, leave_out: Sequence[str] = ("src_file",)) -> list[Profile]:
    """A profile of each column, from one pass over the rows."""
    names = [c for c in rows.columns if c not in leave_out]

    def profile(name: str):
        text = F.col(f"`{name}`").cast("string")
        number = text.try_cast("double")
        return F.struct(
            F.count(text).alias("filled"),
            F.count(parse_trip_time(text)).alias("times"),
            F.count(number).alias("numbers"),
            F.count_if(number % 1 == 0).alias("whole"),
            F.percentile_approx(number, list(QUANTILES), 1000).alias("quantiles"),
        )

    found = rows.agg(F.count("*"), *[profile(name) for name in names]).first()
    n = max(found[0], 1)
    return [
        Profile(name, i / len(names), p["filled"] / n, *[p[kind] / max(p["filled"], 1) for kind in ("times", "numbers", "whole")], p["quantiles"] and tuple(p["quantiles"]))
        for i, (name, p) in enumerate(zip(names, found[1:]))
    ]


def described_columns(layout: RawLayout) -> dict[str, str]:
    """Raw column -> trip column of a known layout."""
    pairs = {
        layout.pickup: "pickup_datetime",
        layout.dropoff: "dropoff_datetime",
        layout.pickup_id: "pulocationid",
        layout.dropoff_id: "dolocationid",
        layout.distance: "trip_distance",
        **dict(zip(layout.coordinates or (), COORDINATE_COLUMNS)),
    }
    return {raw: trip for raw, trip in pairs.items() if raw}


def match_columns(unknown: Sequence[Profile], known: Mapping[str, Sequence[Profile]], least: float = 0.45, sure: float = 0.75, margin: float = 0.03) -> list[tuple]:
    """``(raw column, trip column, likeness, runner-up, doubtful)`` for every column of an unknown layout.

    ``known`` has the profiles of known columns by trip column. A column that is like none by ``least``
    stays without one. A match is doubtful if it is not ``sure``, or if another raw column is as
    like that trip column, or another trip column as like that raw one, up to ``margin``.
    """
    targets = [t for t in known if known[t]]
    if not unknown or not targets:
        return [(u.column, None, None, None, False) for u in unknown]
    likeness = np.array([[max(u.like(k) for k in known[t]) for t in targets] for u in unknown])
    # What is too unlike to match costs the same everywhere, so it never pushes a good match aside.
    given = cheapest_moves(np.ones(len(unknown), int), np.ones(len(targets), int), 1 - np.where(likeness >= least, likeness, 0.0))
    result = []
    for i, column in enumerate(unknown):
        match = np.flatnonzero(given[i] * (likeness[i] >= least))
        if not len(match):
            result.append((column.column, None, float(likeness[i].max()), None, False))
            continue
        t, own = int(match[0]), float(likeness[i, match[0]])
        rival = float(np.append(np.delete(likeness[:, t], i), np.delete(likeness[i], t)).max(initial=0.0))
        result.append((column.column, targets[t], own, rival, own < sure or rival > own - margin))
    return result
