"""Fleet plans against plain versions: moves, lasting changes, forecasts that add up, service areas, zone maps."""

from __future__ import annotations

import struct
import time
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridegrid.jobs import fleet as jobs
from ridegrid.jobs import forecast, gap
from ridegrid.jobs.common import TripSources
from ridegrid.plans.changes import steady_segments
from ridegrid.plans.fleet import TRIPS_UNDER_WAY_SQL, cheapest_moves, location_centres
from ridegrid.sources.shapes import shp_shapes

from .conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trips_under_way_match_reference_sql(spark, scale):
    # Drop-offs years away fill hundreds of thousands of buckets, so plain SQL sees two years only.
    got = jobs.trips_under_way(spark, data_dir(scale)).where("bucket_start < '2017-01-01'")
    sql = TRIPS_UNDER_WAY_SQL.replace("TIMESTAMP '2021-01-01'", "TIMESTAMP '2017-01-01'")
    assert_same(got, duck(scale), sql)


def test_moves_are_the_cheapest():
    rng = np.random.default_rng(2)
    for _ in range(300):
        spare, lacking = rng.integers(1, 4, rng.integers(1, 4)), rng.integers(1, 4, rng.integers(1, 4))
        places = rng.integers(0, 5, (len(spare) + len(lacking), 2)).astype(float)
        cost = np.hypot(*(places[: len(spare), None] - places[len(spare) :]).transpose(2, 0, 1))
        moves = cheapest_moves(spare, lacking, cost)
        assert (moves.sum(1) <= spare).all() and (moves.sum(0) <= lacking).all() and moves.sum() == min(spare.sum(), lacking.sum())
        few, many, way = np.repeat(np.arange(len(spare)), spare), np.repeat(np.arange(len(lacking)), lacking), cost
        if len(few) > len(many):
            few, many, way = many, few, cost.T
        if len(many) <= 6:
            assert np.isclose((moves * cost).sum(), min(sum(way[a, b] for a, b in zip(few, order)) for order in permutations(many, len(few))))


def test_busy_buckets_are_planned_quickly():
    rng = np.random.default_rng(3)
    places = rng.random((240, 2)) * 20
    cost = np.hypot(*(places[:120, None] - places[120:]).transpose(2, 0, 1))
    spare, lacking = rng.integers(1, 12, 120), rng.integers(1, 12, 120)
    began = time.process_time()
    moves = cheapest_moves(spare, lacking, cost)
    assert time.process_time() - began < 0.15
    assert (moves.sum(1) <= spare).all() and (moves.sum(0) <= lacking).all() and moves.sum() == min(spare.sum(), lacking.sum())


def test_every_bucket_moves_as_many_vehicles_as_it_can(spark):
    folder = data_dir("sf0.001")
    plan = jobs.vehicle_rebalancing(spark, folder).toPandas()
    centres = location_centres(TripSources(spark, folder).zone_shapes).select("locationid")
    gaps = gap.zone_gap_10min(spark, folder).join(centres, "locationid").groupBy("bucket_start").agg(
        F.sum(F.greatest("gap", F.lit(0))).alias("lacking"), F.sum(F.greatest(-F.col("gap"), F.lit(0))).alias("spare")
    ).toPandas().set_index("bucket_start")
    possible = gaps.min(axis=1)
    assert len(plan) and plan.groupby("bucket_start")["vehicles"].sum().equals(possible[possible > 0].sort_index().rename("vehicles").astype("int64"))


def test_lasting_changes():
    rng = np.random.default_rng(4)
    series = np.concatenate([rng.poisson(m, n) for m, n in ((20, 300), (60, 100), (30, 250))]).astype(float)
    firsts = steady_segments(series)
    assert len(firsts) == 3 and abs(firsts[1] - 300) < 4 and abs(firsts[2] - 400) < 4
    assert steady_segments(np.full(100, 7.0)) == [0]
    for _ in range(60):
        short = rng.integers(0, 9, 13).astype(float) + np.where(np.arange(13) > rng.integers(3, 10), 20, 0)
        penalty = 3 * np.mean(np.diff(short) ** 2) / 2 * np.log(13)

        def cost(cuts):
            parts = np.split(short, cuts)
            return sum(((p - p.mean()) ** 2).sum() + penalty for p in parts) if min(map(len, parts)) >= 3 else np.inf

        best = min(cost(list(cuts)) for n in range(4) for cuts in combinations(range(1, 13), n))
        assert np.isclose(cost(steady_segments(short, least_days=3)[1:]), best)


def test_segments_cover_every_day(spark):
    segments = jobs.demand_change_points(spark, data_dir("sf0.001")).toPandas().sort_values(["pulocationid", "start_date"])
    for _, own in segments.groupby("pulocationid"):
        days = (pd.to_datetime(own["end_date"]) - pd.to_datetime(own["start_date"])).dt.days + 1
        assert days.sum() == 2192 and days.min() >= 28 and pd.isna(own["change"].iloc[0])
        assert np.allclose(own["change"].iloc[1:], np.diff(own["mean_daily"]))


def test_forecasts_add_up_and_are_the_nearest_that_do(spark):
    rows = forecast.reconciled_demand_forecast(spark, data_dir("sf0.001")).where("pickup_date in ('2015-01-02', '2018-06-01')").toPandas()
    for _, day in rows.groupby("pickup_date"):
        own = day[day["level"] == "location"].reset_index(drop=True)
        boroughs, city = day[day["level"] == "borough"], day[day["level"] == "city"]
        member = np.array([(own["borough"].isna() if b is None or b != b else own["borough"] == b) for b in boroughs["borough"]], dtype=float)
        sums = np.vstack([np.eye(len(own)), member, np.ones(len(own))])
        base, forecasts = (np.concatenate([part[c] for part in (own, boroughs, city)]) for c in ("base", "forecast"))
        weight = 1 / np.sqrt(sums.sum(axis=1))
        nearest = sums @ np.linalg.lstsq(sums * weight[:, None], base * weight, rcond=None)[0]
        assert np.allclose(forecasts, nearest, atol=1e-9)


def polygon(*rings) -> bytes:
    points = [p for ring in rings for p in ring]
    starts = np.cumsum([0, *map(len, rings)])[:-1]
    box = [f(p[k] for p in points) for f in (min, max) for k in (0, 1)]
    content = struct.pack(f"<i4d2i{len(rings)}i{2 * len(points)}d", 5, *box, len(rings), len(points), *starts, *[v for p in points for v in p])
    return bytes(100) + struct.pack(">2i", 1, len(content) // 2) + content


def test_outlines_with_holes_and_parts():
    def square(x, y, side):
        return [(x, y), (x, y + side), (x + side, y + side), (x + side, y), (x, y)]

    (shape,) = shp_shapes(polygon(square(1e6, 2e5, 10), square(1e6 + 20, 2e5, 10), square(1e6 + 2, 2e5 + 2, 4)[::-1]))
    assert shape["area"] == 184 and np.isclose(shape["centre_x"], 1e6 + (100 * 5 + 100 * 25 - 16 * 4) / 184) and shape["xmax"] == 1e6 + 30
    (line,) = shp_shapes(polygon([(0.1, 0.1), (0.7, 0.7), (0.3, 0.3), (0.1, 0.1)]))
    assert line["area"] == 0 and "centre_x" not in line
