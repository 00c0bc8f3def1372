"""Zone centres: bounding-box midpoints and their latitude and longitude.

Zone boxes are stored in US survey feet on a Lambert conformal conic projection with two
standard parallels (the New York Long Island state plane). The inverse projection follows
Snyder, *Map Projections: A Working Manual* (USGS Professional Paper 1395, 1987), ch. 15; the
isometric-latitude series replaces iteration and is accurate far below 1e-9 degrees. Everything is
built from built-in column functions, so it runs in generated code without a Python UDF.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

US_SURVEY_FOOT_M = 1200.0 / 3937.0


@dataclass(frozen=True)
class LambertConic:
    """Parameters of a two-parallel Lambert conformal conic projection on an ellipsoid."""

    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting_m: float
    false_northing_m: float
    semi_major_m: float = 6378137.0
    inverse_flattening: float = 298.257222101  # GRS80
    unit_m: float = US_SURVEY_FOOT_M

    @cached_property
    def e2(self) -> float:
        f = 1.0 / self.inverse_flattening
        return 2 * f - f * f

    def _m(self, phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - self.e2 * math.sin(phi) ** 2)

    def _t(self, phi: float) -> float:
        e = math.sqrt(self.e2)
        s = math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * s) / (1 + e * s)) ** (e / 2)

    @cached_property
    def constants(self) -> tuple[float, float, float]:
        """(n, F, rho0) of the projection."""
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        n = math.log(m1 / m2) / math.log(t1 / t2)
        big_f = m1 / (n * t1**n)
        rho0 = self.semi_major_m * big_f * t0**n
        return n, big_f, rho0

    @cached_property
    def series(self) -> tuple[float, float, float, float]:
        """Coefficients of sin 2chi, 4chi, 6chi, 8chi turning conformal into geodetic latitude."""
        e2 = self.e2
        e4, e6, e8 = e2 * e2, e2**3, e2**4
        return (
            e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360,
            7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520,
            7 * e6 / 120 + 81 * e8 / 1120,
            4279 * e8 / 161280,
        )


# Parameters of the zone shapes' projection: standard parallels 40 40' and 41 02' N,
# origin 40 10' N 74 W, false easting 300000 m, false northing 0, coordinates in US survey feet.
NY_LONG_ISLAND = LambertConic(
    lat1=40.66666666666666,
    lat2=41.03333333333333,
    lat0=40.16666666666666,
    lon0=-74.0,
    false_easting_m=300000.0,
    false_northing_m=0.0,
)


def bbox_centre(xmin: str = "xmin", ymin: str = "ymin", xmax: str = "xmax", ymax: str = "ymax") -> tuple[Column, Column]:
    """Midpoint of a bounding box (not the polygon centroid)."""
    return (F.col(xmin) + F.col(xmax)) / 2.0, (F.col(ymin) + F.col(ymax)) / 2.0


def lat_lon(x: Column, y: Column, proj: LambertConic = NY_LONG_ISLAND) -> tuple[Column, Column]:
    """Projected (x, y) in the projection's unit -> (latitude, longitude) in degrees.

    A single pair of expressions; :func:`with_lat_lon` computes the same in staged projections,
    which keeps the expression trees small when a table is projected more than once.
    """
    dx, dy = _offsets(x, y, proj)
    return _lat(_chi(dx, dy, proj), proj), _lon(dx, dy, proj)


def _offsets(x: Column, y: Column, proj: LambertConic) -> tuple[Column, Column]:
    _, _, rho0 = proj.constants
    dx = x * F.lit(proj.unit_m) - F.lit(proj.false_easting_m)
    dy = F.lit(rho0) - (y * F.lit(proj.unit_m) - F.lit(proj.false_northing_m))
    return dx, dy


def _chi(dx: Column, dy: Column, proj: LambertConic) -> Column:
    """Conformal latitude (radians) from the offsets to the projection's apex."""
    n, big_f, _ = proj.constants
    t = F.pow(F.hypot(dx, dy) / F.lit(proj.semi_major_m * big_f), F.lit(1.0 / n))
    return F.lit(math.pi / 2) - F.lit(2.0) * F.atan(t)


def _lat(chi: Column, proj: LambertConic) -> Column:
    c2, c4, c6, c8 = proj.series
    phi = (
        chi
        + F.lit(c2) * F.sin(F.lit(2.0) * chi)
        + F.lit(c4) * F.sin(F.lit(4.0) * chi)
        + F.lit(c6) * F.sin(F.lit(6.0) * chi)
        + F.lit(c8) * F.sin(F.lit(8.0) * chi)
    )
    return F.degrees(phi)


def _lon(dx: Column, dy: Column, proj: LambertConic) -> Column:
    n, _, _ = proj.constants
    return F.degrees(F.lit(math.radians(proj.lon0)) + F.atan2(dx, dy) / F.lit(n))


def with_lat_lon(df, x: str, y: str, proj: LambertConic = NY_LONG_ISLAND, keep: tuple[str, ...] = ()):
    """Add ``latitude`` and ``longitude`` for the points in columns ``x``, ``y`` of ``df``.

    Staged: offsets, then the conformal latitude once per row, then both angles.
    """
    dx, dy = _offsets(F.col(x), F.col(y), proj)
    staged = df.select(*keep, dx.alias("_dx"), dy.alias("_dy"))
    staged = staged.select(*keep, "_dx", "_dy", _chi(F.col("_dx"), F.col("_dy"), proj).alias("_chi"))
    return staged.select(
        *keep,
        _lat(F.col("_chi"), proj).alias("latitude"),
        _lon(F.col("_dx"), F.col("_dy"), proj).alias("longitude"),
    )


def projected(longitude: Column, latitude: Column, proj: LambertConic = NY_LONG_ISLAND) -> tuple[Column, Column]:
    """Degrees -> projected (x, y) in the projection's unit, the inverse of :func:`lat_lon`."""
    n, big_f, rho0 = proj.constants
    e = math.sqrt(proj.e2)
    phi = F.radians(latitude)
    slant = F.lit(e) * F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - slant) / (1 + slant), F.lit(e / 2))
    # At the pole rounding may give a tiny negative number, which has no real power.
    rho = F.lit(proj.semi_major_m * big_f) * F.pow(F.greatest(t, F.lit(0.0)), F.lit(n))
    theta = F.lit(n) * (F.radians(longitude) - F.lit(math.radians(proj.lon0)))
    x = rho * F.sin(theta) + F.lit(proj.false_easting_m)
    y = F.lit(rho0) - rho * F.cos(theta) + F.lit(proj.false_northing_m)
    return x / F.lit(proj.unit_m), y / F.lit(proj.unit_m)
