"""Vehicles in use and where spare ones are needed: trips under way, and moves that even out demand gaps."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.timeparse import bucket_time, year_start
from ridegrid.operators.series import every_bucket
from ridegrid.operators.sizing import broadcast_if_small
from ridegrid.plans.curate import CURATED_SQL
from ridegrid.plans.demand import trips_in_years
from ridegrid.settings import BUCKET_SECONDS, LAST_YEAR


def trips_under_way(trips: DataFrame, seconds: int = BUCKET_SECONDS, last_year: int = LAST_YEAR) -> DataFrame:
    """Trips under way per pickup location and bucket, and the most at the same second.

    A trip is under way from its pickup up to its drop-off second. Starts and ends are counted per
    second, then summed up within each bucket, and the buckets' sums along each location's series. So a
    running total never spans more than the seconds of one bucket or the buckets of one location, however
    many trips there are. Buckets in which nothing changes are filled in only while trips last.
    """
    end = F.unix_seconds(year_start(last_year + 1))
    lasting = trips_in_years(trips).where("dropoff_datetime > pickup_datetime")

    def event(time: str, starts: int):
        return F.struct("pulocationid", F.unix_seconds(time).alias("t"), F.lit(starts).alias("starts"), F.lit(1 - starts).alias("ends"))

    events = lasting.select(F.inline(F.array(event("pickup_datetime", 1), event("dropoff_datetime", 0)))).where(F.col("t") < end)
    b = F.expr(f"t div {seconds}").alias("b")
    per_second = events.groupBy("pulocationid", b, "t").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    within = Window.partitionBy("pulocationid", "b").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    at_start = F.col("t") == F.col("b") * seconds
    buckets = (
        per_second.withColumn("_rise", F.sum(F.col("starts") - F.col("ends")).over(within))
        .groupBy("pulocationid", "b")
        .agg(
            F.max("_rise").alias("rise"),
            F.sum("starts").alias("starts"),
            F.sum(F.col("starts") - F.col("ends")).alias("change"),
            F.sum(F.when(at_start, F.col("ends")).otherwise(0)).alias("ended"),
            F.max(at_start).alias("changes_at_once"),
        )
    )
    series = Window.partitionBy("pulocationid").orderBy("b")
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        "*",
        F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.lead("b").over(series), F.floor(end / seconds)).alias("next"),
    )
    # What was under way before counts too, unless the bucket's first second already changes it.
    peak = F.greatest(F.col("before") + F.col("rise"), F.when(~F.col("changes_at_once"), F.col("before")))
    changing = buckets.select("pulocationid", "b", (F.col("before") - F.col("ended") + F.col("starts")).alias("trips"), peak.alias("peak"))
    steady = buckets.withColumn("trips", F.col("before") + F.col("change")).where("trips > 0 and next > b + 1")
    steady = every_bucket(steady.select("pulocationid", "trips", "b", "next"), F.col("b") + 1, F.col("next") - 1, "_b")
    result = changing.where("trips > 0").union(steady.select("pulocationid", "_b", "trips", F.col("trips").alias("peak")))
    return result.select("pulocationid", bucket_time("b", seconds).alias("bucket_start"), F.col("trips").cast("long"), F.col("peak").cast("long"))


TRIPS_UNDER_WAY_SQL = CURATED_SQL + """
, lasting AS (
  SELECT pulocationid, epoch(pickup_datetime)::BIGINT AS a, least(epoch(dropoff_datetime)::BIGINT, epoch(TIMESTAMP '2021-01-01')::BIGINT) AS z
  FROM trips
  WHERE pickup_datetime >= TIMESTAMP '2015-01-01' AND pickup_datetime < TIMESTAMP '2021-01-01' AND dropoff_datetime > pickup_datetime
), touched AS (
  SELECT pulocationid, a, z, unnest(range(a // 600, (z - 1) // 600 + 1)) AS b FROM lasting
), moments AS (
  -- The number under way is greatest at some trip's first second within the bucket.
  SELECT t.pulocationid, t.b, greatest(t.a, t.b * 600) AS s, COUNT(*) AS n FROM touched t GROUP BY ALL
), busy AS (
  SELECT m.pulocationid, m.b, m.s, COUNT(*) AS under_way
  FROM moments m JOIN touched t ON t.pulocationid IS NOT DISTINCT FROM m.pulocationid AND t.b = m.b AND t.a <= m.s AND m.s < t.z
  GROUP BY ALL
), counts AS (SELECT pulocationid, b, COUNT(*) AS trips FROM touched GROUP BY ALL)
SELECT c.pulocationid, to_timestamp(c.b * 600)::TIMESTAMP AS bucket_start, any_value(c.trips) AS trips, MAX(under_way) AS peak
FROM counts c JOIN busy ON busy.pulocationid IS NOT DISTINCT FROM c.pulocationid AND busy.b = c.b GROUP BY c.pulocationid, c.b"""


def location_centres(shapes: DataFrame) -> DataFrame:
    """``locationid, x, y``: the midpoint of the box around all of a location's shapes that have an extent."""
    box = shapes.where("xmin != xmax").groupBy("locationid").agg(F.min("xmin").alias("x0"), F.min("ymin").alias("y0"), F.max("xmax").alias("x1"), F.max("ymax").alias("y1"))
    return box.select("locationid", ((F.col("x0") + F.col("x1")) / 2).alias("x"), ((F.col("y0") + F.col("y1")) / 2).alias("y"))


def cheapest_moves(spare: np.ndarray, lacking: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Whole moves from each place with spare vehicles to each that lacks some, as many as possible at the least cost.

    Each place of the side with fewer vehicles is served in turn, along the cheapest way that is left,
    which may redirect earlier moves. A place of the other side that has run out carries a price, so
    that a search only has to look at the few places that compete for the same vehicles.
    """
    if spare.sum() > lacking.sum():
        return cheapest_moves(lacking, spare, cost.T).T
    costs, room = list(np.ascontiguousarray(cost, dtype=np.float64)), lacking.tolist()
    price = np.zeros(len(room))
    # The vehicles that each column gets from each row.
    sent: list[dict[int, int]] = [{} for _ in room]
    huge = 1e30
    for start, left in enumerate(spare.tolist()):
        while left:
            # Ways without the price at their end; columns that were looked at are shut by a huge price.
            ways, sent_by, entry = costs[start].copy(), np.full(len(room), start), {start: -1}
            shut, full = price.copy(), []
            open_ways = True
            while left and open_ways:
                totals = ways + shut
                column = int(totals.argmin())
                while not room[column]:
                    way = float(ways[column])
                    full.append((column, float(totals[column])))
                    ways[column], shut[column] = -huge, 3 * huge
                    # Whoever sends vehicles to a full place can send them elsewhere instead.
                    for row in sent[column]:
                        if row not in entry:
                            entry[row] = column
                            others = costs[row] + (way - costs[row][column])
                            sent_by[others < ways] = row
                            np.minimum(ways, others, out=ways)
                    totals = ways + shut
                    column = int(totals.argmin())
                total, last = float(totals[column]), column
                gained, freed = [], []
                while column >= 0:
                    row = int(sent_by[column])
                    gained.append((row, column))
                    column = entry[row]
                    if column >= 0:
                        freed.append((row, column))
                n = min(left, room[last], *[sent[column][row] for row, column in freed])
                for row, column in gained:
                    sent[column][row] = sent[column].get(row, 0) + n
                for row, column in freed:
                    sent[column][row] -= n
                    if not sent[column][row]:
                        # What was found through this move is no longer true, so the search starts anew.
                        del sent[column][row]
                        open_ways = False
                room[last] -= n
                left -= n
            for place, reached in full:
                price[place] += total - reached
    moves = np.zeros(cost.shape, dtype=np.int64)
    for column, rows in enumerate(sent):
        moves[list(rows), column] = list(rows.values())
    return moves


def _plan_day(gaps: pd.DataFrame) -> pd.DataFrame:
    """The moves of every bucket of one day."""
    gaps = gaps.sort_values("bucket_start", kind="stable")
    places, gap, buckets = gaps["locationid"].to_numpy(), gaps["gap"].to_numpy(), gaps["bucket_start"].to_numpy()
    x, y = gaps["x"].to_numpy(), gaps["y"].to_numpy()
    plans = []
    for rows in np.split(np.arange(len(gaps)), np.flatnonzero(buckets[1:] != buckets[:-1]) + 1):
        has, lacks = rows[gap[rows] < 0], rows[gap[rows] > 0]
        miles = np.hypot(x[has][:, None] - x[lacks], y[has][:, None] - y[lacks]) / 5280
        moves = cheapest_moves(-gap[has], gap[lacks], miles)
        a, b = np.nonzero(moves)
        plans.append((buckets[has[a]], places[has[a]], places[lacks[b]], moves[a, b], miles[a, b]))
    columns = ("bucket_start", "from_locationid", "to_locationid", "vehicles", "miles")
    return pd.DataFrame({name: np.concatenate(parts) for name, parts in zip(columns, zip(*plans))})


def vehicle_rebalancing(gap_10min: DataFrame, shapes: DataFrame) -> DataFrame:
    """Per bucket, which locations send how many spare vehicles where, with the least driving.

    A location with more drop-offs than pickups has vehicles to spare, one with fewer lacks some. Every
    bucket is a small problem of its own: it grows with the square of the number of locations, not with
    the trips. A day's buckets are planned by one task. Locations without a mapped extent take no part.
    """
    centres = broadcast_if_small(location_centres(shapes))
    located = gap_10min.where("gap != 0").join(centres, "locationid").select("bucket_start", "locationid", "gap", "x", "y")
    schema = "bucket_start timestamp, from_locationid bigint, to_locationid bigint, vehicles bigint, miles double"
    return located.groupBy(F.to_date("bucket_start").alias("_day")).applyInPandas(_plan_day, schema)
