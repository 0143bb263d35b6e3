"""Ellipsoidal (WGS-84) distance in column expressions, so it runs in the JVM beside the joins around it.

A geodesic is found by its azimuth at the first point.  With the points ordered so that the first one
lies at the greater absolute latitude, south of the equator, the difference of longitude that a geodesic
of a given azimuth has covered at the second latitude only grows with the azimuth.  So a bracketing search
(Ridders 1979) finds the azimuth that ends at the second point, for every pair of points: nearly opposite
ones, where the usual iteration of Vincenty's formula (1975) doesn't settle, are no special case.  The
series for longitude and length are Vincenty's; they are right to about a tenth of a millimetre.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A
METRES_PER_MILE = 1609.0
# The search ends within this many radians of the second point's longitude.  Each step at least halves
# the range; nearly all pairs need under thirty steps, points almost on the equator up to a hundred.
TOLERANCE = 1e-14
MAX_STEPS = 100
# Keeps a point off the equator, where a geodesic along it would have no azimuth to tell it by.
TINY = 1e-14


def _let(body: Callable[[Column], Column], **values: Column) -> Column:
    """``body`` over named values, each computed once instead of once per use."""
    return F.transform(F.array(F.struct(*[v.alias(k) for k, v in values.items()])), body)[0]


def _arc(turn: Column, p: Column, body: Callable[[Column, Column], Column]) -> Column:
    """``body`` over the arc that leaves the first point ``turn`` south of due east and ends at the second latitude.

    The arc lies on the auxiliary sphere: ``s1`` and ``s2`` are angles from the node where it crosses the
    equator, ``sin_a`` is the sine of its azimuth there, and ``lon`` the difference of longitude covered
    on the ellipsoid.
    """
    def ends(v: Column) -> Column:
        cos2 = F.sqrt(v.cos1 * v.cos1 + (p.b2_sin - p.b1_sin) * -(p.b2_sin + p.b1_sin))
        return _let(
            lambda e: _let(lambda g: body(e, g), lon=_longitude(e)),
            sin_a=v.sin_a,
            s1=F.atan2(p.b1_sin, v.cos1),
            s2=F.atan2(p.b2_sin, cos2),
            w1=F.atan2(v.sin_a * p.b1_sin, v.cos1),
            w2=F.atan2(v.sin_a * p.b2_sin, cos2),
            cos2_a=1 - v.sin_a * v.sin_a,
        )

    return _let(ends, sin_a=F.cos(turn) * p.c1, cos1=-F.sin(turn) * p.c1)


def _longitude(e: Column) -> Column:
    f = WGS84_F
    c = f / 16 * e.cos2_a * (4 + f * (4 - 3 * e.cos2_a))
    s, m = e.s2 - e.s1, F.cos(e.s1 + e.s2)
    return e.w2 - e.w1 - (1 - c) * f * e.sin_a * (s + c * F.sin(s) * (m + c * F.cos(s) * (2 * m * m - 1)))


def _length(e: Column) -> Column:
    def series(k: Column) -> Column:
        big_a = 1 + k.u / 16384 * (4096 + k.u * (-768 + k.u * (320 - 175 * k.u)))
        big_b = k.u / 1024 * (256 + k.u * (-128 + k.u * (74 - 47 * k.u)))
        sin_s, cos_s, m = F.sin(k.s), F.cos(k.s), k.m
        inner = cos_s * (2 * m * m - 1) - big_b / 6 * m * (4 * sin_s * sin_s - 3) * (4 * m * m - 3)
        return WGS84_B * big_a * (k.s - big_b * sin_s * (m + big_b / 4 * inner))

    flat = (WGS84_A**2 - WGS84_B**2) / WGS84_B**2
    return _let(series, u=e.cos2_a * flat, s=e.s2 - e.s1, m=F.cos(e.s1 + e.s2))


def geodesic_metres(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Length in metres of the shortest path between two points given in degrees.

    0 for equal points, NULL if a coordinate is NULL.
    """
    def reduced(lat: Column) -> Column:
        return F.atan((1 - WGS84_F) * F.tan(F.radians(lat.cast("double"))))

    def solve(p: Column) -> Column:
        def miss(turn: Column, body: Callable[[Column], Column]) -> Column:
            return _arc(turn, p, lambda e, g: _let(lambda v: body(v.miss), miss=g.lon - p.lon))

        def step(r: Column, _: Column) -> Column:
            middle = (r.lo + r.hi) / 2

            def narrow(m: Column) -> Column:
                root = F.sqrt(m * m - r.lo_miss * r.hi_miss)
                x = F.when(root == 0, middle).otherwise(middle - (middle - r.lo) * m / root)
                return _let(lambda v: miss(v.x, lambda found: bracket(m, v.x, found)), x=x)

            def bracket(m: Column, x: Column, found: Column) -> Column:
                seen = [(r.lo, r.lo_miss), (r.hi, r.hi_miss), (middle, m), (x, found)]
                points = [F.struct(at.alias("at"), off.alias("off")) for at, off in seen]
                lo = F.greatest(points[0], *[F.when(off <= 0, pt) for pt, (_, off) in zip(points[2:], seen[2:])])
                hi = F.least(points[1], *[F.when(off > 0, pt) for pt, (_, off) in zip(points[2:], seen[2:])])
                return F.struct(
                    lo["at"].alias("lo"), lo["off"].alias("lo_miss"), hi["at"].alias("hi"), hi["off"].alias("hi_miss"),
                    x.alias("x"), (F.abs(found) <= TOLERANCE).alias("done"),
                )

            return F.when(r.done, r).otherwise(miss(middle, narrow))

        whole = F.struct(
            F.lit(-math.pi / 2).alias("lo"), (-p.lon).alias("lo_miss"),
            F.lit(math.pi / 2).alias("hi"), (math.pi - p.lon).alias("hi_miss"),
            F.lit(0.0).alias("x"), F.lit(False).alias("done"),
        )
        found = F.aggregate(F.sequence(F.lit(1), F.lit(MAX_STEPS)), whole, step)
        return _let(lambda r: _arc(r.x, p, lambda e, g: _length(e)), x=found.x)

    def ordered(q: Column) -> Column:
        first = F.abs(q.b1) >= F.abs(q.b2)
        one, two = F.when(first, q.b1).otherwise(q.b2), F.when(first, q.b2).otherwise(q.b1)
        return _let(
            lambda b: _let(
                solve, b1_sin=F.sin(b.b1), b2_sin=F.sin(b.b2), c1=F.cos(b.b1), c2=F.cos(b.b2), lon=q.lon
            ),
            b1=F.least(-F.abs(one), F.lit(-TINY)),
            b2=F.when(one > 0, -two).otherwise(two),
        )

    turn = F.abs(F.pmod(lon2 - lon1 + 180, F.lit(360.0)) - 180)
    known = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    same = (lat1 == lat2) & (turn == 0)
    return F.when(known & same, F.lit(0.0)).when(
        known, _let(ordered, b1=reduced(lat1), b2=reduced(lat2), lon=F.radians(turn))
    )


def geodesic_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Length of the shortest path in metres divided by 1609, the mile the reports use."""
    return geodesic_metres(lat1, lon1, lat2, lon2) / METRES_PER_MILE
