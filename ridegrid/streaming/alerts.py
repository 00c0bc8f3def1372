"""Alerts for locations that keep losing vehicles, day after day, raised while trips stream in."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ALERTS = "locationid bigint, first_day date, last_day date, days bigint, vehicles bigint"
# Open days with their gaps, and the first days of the alerts that may still change.
STATE = "days array<int>, gaps array<bigint>, raised array<int>"
DAY_MS = 86_400_000


def episodes(gaps: dict[int, int], least_gap: int) -> list[tuple[int, int, int]]:
    """Runs of consecutive days with at least ``least_gap`` each, as (first day, last day, sum)."""
    runs: list[tuple[int, int, int]] = []
    for day in sorted(d for d, gap in gaps.items() if gap >= least_gap):
        if runs and runs[-1][1] == day - 1:
            runs[-1] = (runs[-1][0], day, runs[-1][2] + gaps[day])
        else:
            runs.append((day, day, gaps[day]))
    return runs


def _follow(least_days: int, least_gap: int):
    """Per location and micro-batch: update the open days, and report their alerts as they stand now."""

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        days, sums, raised = state.get if state.exists else ([], [], [])
        gaps = dict(zip(days, sums))
        for batch in batches:
            for day, gap in batch.groupby("day")["gap"].sum().items():
                gaps[int(day)] = gaps.get(int(day), 0) + int(gap)
        found = episodes(gaps, least_gap)
        alerts = [(first, last, last - first + 1, vehicles) for first, last, vehicles in found if last - first + 1 >= least_days]
        # An alert that later trips have undone, or that now starts on another day, is withdrawn.
        alerts += [(first, first, 0, 0) for first in set(raised) - {a[0] for a in alerts}]

        # A day before the watermark's is settled. It stays only while its episode may still grow.
        open_from = state.getCurrentWatermarkMs() // DAY_MS
        growing = [r for r in found if r[1] >= open_from - 1]
        kept = sorted(d for d in gaps if d >= open_from or any(first <= d <= last for first, last, _ in growing))
        if kept:
            state.update((kept, [gaps[d] for d in kept], [a[0] for a in alerts if a[2] and a[0] in kept]))
            # Wake up when the last of these days and the next one are settled, even without further trips.
            state.setTimeoutTimestamp(max((kept[-1] + 2) * DAY_MS, state.getCurrentWatermarkMs() + 1))
        elif state.exists:
            state.remove()
        frame = pd.DataFrame(alerts, columns=["first_day", "last_day", "days", "vehicles"])
        for column in ("first_day", "last_day"):
            frame[column] = frame[column].to_numpy(dtype="datetime64[D]").astype(object)
        frame.insert(0, "locationid", np.int64(key[0]))
        yield frame

    return run


def gap_alerts(events: DataFrame, least_days: int = 3, least_gap: int = 1) -> DataFrame:
    """Alerts of a stream of pickups and drop-offs (``locationid, event_time, p, d``, with a watermark).

    An alert is known by its location and first day. It is reported as soon as its episode lasts
    ``least_days`` days, and again whenever that episode grows or changes, so the latest row of each
    counts; ``days`` is 0 if nothing is left of it. A location's state holds its unsettled days and a running episode.
    """
    daily = events.select("locationid", "event_time", F.unix_date(F.to_date("event_time")).alias("day"), (F.col("p") - F.col("d")).alias("gap"))
    return daily.groupBy("locationid").applyInPandasWithState(_follow(least_days, least_gap), ALERTS, STATE, "update", GroupStateTimeout.EventTimeTimeout)
