"""WGS-84 geodesic distance as Spark column expressions.

Vincenty's inverse method (1975) is written with built-in math functions only, so it runs
inside whole-stage code generation with no Python on the executors. Each iteration of the
longitude-difference fixpoint is one projection; Catalyst keeps them as separate
projections because every intermediate is referenced several times, which keeps the
expression tree linear in the number of iterations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakelog.config import NAUTICAL_MILE_M

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

# Iterations of the lambda fixpoint. Each one shrinks the error by about the flattening
# (1/298): five leave under a micrometre on a 6,000 km leg and nothing measurable on the
# short legs of a track. Nearly antipodal points, which boats do not sail, need more.
VINCENTY_ITERATIONS = 5


def _wrap_pi(x: Column) -> Column:
    """Wrap an angle in radians to [-pi, pi], so a leg across the antimeridian is short."""
    two_pi = 2 * math.pi
    return x - F.lit(two_pi) * F.floor((x + F.lit(math.pi)) / F.lit(two_pi))


def with_geodesic_nm(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                     out: str, iterations: int = VINCENTY_ITERATIONS) -> DataFrame:
    """Add ``out``: the ellipsoidal distance in nautical miles between two positions.

    The result is null when any coordinate is null and 0 for identical points. Each
    iteration is one projection computing the next lambda, with the terms it repeats left
    to subexpression elimination. Helper columns are prefixed ``_g`` and dropped before
    returning.
    """
    f = WGS84_F
    c = F.col
    d = df.select("*",
                  _wrap_pi(F.radians(c(lon2)) - F.radians(c(lon1))).alias("_gL"),
                  F.atan(F.lit(1 - f) * F.tan(F.radians(c(lat1)))).alias("_gU1"),
                  F.atan(F.lit(1 - f) * F.tan(F.radians(c(lat2)))).alias("_gU2"))
    d = d.select("*", F.sin("_gU1").alias("_gsU1"), F.cos("_gU1").alias("_gcU1"),
                 F.sin("_gU2").alias("_gsU2"), F.cos("_gU2").alias("_gcU2"),
                 c("_gL").alias("_glam0"))

    def arc(frame: DataFrame, i: int) -> DataFrame:
        lam = c(f"_glam{i}")
        return frame.select(
            "*",
            F.sqrt(F.pow(c("_gcU2") * F.sin(lam), 2)
                   + F.pow(c("_gcU1") * c("_gsU2") - c("_gsU1") * c("_gcU2") * F.cos(lam), 2)
                   ).alias(f"_gsinS{i}"),
            (c("_gsU1") * c("_gsU2") + c("_gcU1") * c("_gcU2") * F.cos(lam)).alias(f"_gcosS{i}"))

    def parts(i: int, inline: bool = False):
        if inline:
            lam = c(f"_glam{i}")
            sin_s = F.sqrt(F.pow(c("_gcU2") * F.sin(lam), 2)
                           + F.pow(c("_gcU1") * c("_gsU2") - c("_gsU1") * c("_gcU2") * F.cos(lam), 2))
            cos_s = c("_gsU1") * c("_gsU2") + c("_gcU1") * c("_gcU2") * F.cos(lam)
        else:
            sin_s, cos_s = c(f"_gsinS{i}"), c(f"_gcosS{i}")
        sig = F.atan2(sin_s, cos_s)
        sin_a = F.when(sin_s == 0, F.lit(0.0)).otherwise(
            c("_gcU1") * c("_gcU2") * F.sin(c(f"_glam{i}")) / sin_s)
        cos2a = F.lit(1.0) - sin_a * sin_a
        cos2sm = F.when(cos2a == 0, F.lit(0.0)).otherwise(
            cos_s - F.lit(2.0) * c("_gsU1") * c("_gsU2") / cos2a)
        return sin_s, cos_s, sig, sin_a, cos2a, cos2sm

    for i in range(iterations):
        sin_s, cos_s, sig, sin_a, cos2a, cos2sm = parts(i, inline=True)
        cc = F.lit(f / 16) * cos2a * (F.lit(4.0) + F.lit(f) * (F.lit(4.0) - F.lit(3.0) * cos2a))
        lam_next = c("_gL") + (F.lit(1.0) - cc) * F.lit(f) * sin_a * (
            sig + cc * sin_s * (cos2sm + cc * cos_s * (F.lit(-1.0) + F.lit(2.0) * cos2sm * cos2sm)))
        d = d.select("*", lam_next.alias(f"_glam{i + 1}"))
    n = iterations
    d = arc(d, n)
    sin_s, cos_s, sig, _sin_a, cos2a, cs = parts(n)
    u = cos2a * F.lit((WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2)
    big_a = F.lit(1.0) + u / 16384 * (F.lit(4096.0) + u * (F.lit(-768.0) + u * (F.lit(320.0) - F.lit(175.0) * u)))
    bb = u / 1024 * (F.lit(256.0) + u * (F.lit(-128.0) + u * (F.lit(74.0) - F.lit(47.0) * u)))
    delta = bb * sin_s * (
        cs + bb / 4 * (cos_s * (F.lit(-1.0) + F.lit(2.0) * cs * cs)
                       - bb / 6 * cs * (F.lit(-3.0) + F.lit(4.0) * sin_s * sin_s)
                       * (F.lit(-3.0) + F.lit(4.0) * cs * cs)))
    metres = F.lit(WGS84_B) * big_a * (sig - delta)
    d = d.select("*", (metres / F.lit(NAUTICAL_MILE_M)).alias(out))
    return d.select(*[x for x in d.columns if not x.startswith("_g")])


def vincenty_sql(source: str, lat1: str, lon1: str, lat2: str, lon2: str, out: str,
                 iterations: int = VINCENTY_ITERATIONS) -> str:
    """The same method as ``with_geodesic_nm``, as DuckDB SQL over the relation ``source``.

    Returns a SELECT that adds column ``out`` (nautical miles) to every column of ``source``.
    Used to state expected results independently of Spark.
    """
    f = WGS84_F
    two_pi = 2 * math.pi
    q = (f"SELECT *, (radians({lon2}) - radians({lon1})) - {two_pi!r} * "
         f"floor((radians({lon2}) - radians({lon1}) + {math.pi!r}) / {two_pi!r}) AS _gL, "
         f"atan({1 - f!r} * tan(radians({lat1}))) AS _gU1, "
         f"atan({1 - f!r} * tan(radians({lat2}))) AS _gU2 FROM ({source}) _s0")
    q = (f"SELECT *, sin(_gU1) AS _gsU1, cos(_gU1) AS _gcU1, sin(_gU2) AS _gsU2, "
         f"cos(_gU2) AS _gcU2, _gL AS _glam0 FROM ({q}) _s1")

    def terms(q: str, i: int) -> str:
        lam = f"_glam{i}"
        q = (f"SELECT *, sqrt(pow(_gcU2 * sin({lam}), 2) + pow(_gcU1 * _gsU2 - _gsU1 * _gcU2 * "
             f"cos({lam}), 2)) AS _gsinS{i}, _gsU1 * _gsU2 + _gcU1 * _gcU2 * cos({lam}) AS _gcosS{i} "
             f"FROM ({q}) _t{i}a")
        q = (f"SELECT *, atan2(_gsinS{i}, _gcosS{i}) AS _gsig{i}, CASE WHEN _gsinS{i} = 0 THEN 0.0 "
             f"ELSE _gcU1 * _gcU2 * sin({lam}) / _gsinS{i} END AS _gsinA{i} FROM ({q}) _t{i}b")
        q = f"SELECT *, 1.0 - _gsinA{i} * _gsinA{i} AS _gcos2A{i} FROM ({q}) _t{i}c"
        q = (f"SELECT *, CASE WHEN _gcos2A{i} = 0 THEN 0.0 ELSE _gcosS{i} - 2.0 * _gsU1 * _gsU2 / "
             f"_gcos2A{i} END AS _gcos2Sm{i} FROM ({q}) _t{i}d")
        return q

    for i in range(iterations):
        q = terms(q, i)
        q = (f"SELECT *, {f / 16!r} * _gcos2A{i} * (4.0 + {f!r} * (4.0 - 3.0 * _gcos2A{i})) AS _gC{i} "
             f"FROM ({q}) _u{i}a")
        q = (f"SELECT *, _gL + (1.0 - _gC{i}) * {f!r} * _gsinA{i} * (_gsig{i} + _gC{i} * _gsinS{i} * "
             f"(_gcos2Sm{i} + _gC{i} * _gcosS{i} * (-1.0 + 2.0 * _gcos2Sm{i} * _gcos2Sm{i}))) "
             f"AS _glam{i + 1} FROM ({q}) _u{i}b")
    n = iterations
    q = terms(q, n)
    ratio = (WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2
    q = f"SELECT *, _gcos2A{n} * {ratio!r} AS _gusq FROM ({q}) _v0"
    q = (f"SELECT *, 1.0 + _gusq / 16384.0 * (4096.0 + _gusq * (-768.0 + _gusq * (320.0 - 175.0 * _gusq))) "
         f"AS _gA, _gusq / 1024.0 * (256.0 + _gusq * (-128.0 + _gusq * (74.0 - 47.0 * _gusq))) AS _gB "
         f"FROM ({q}) _v1")
    cs, ss, co = f"_gcos2Sm{n}", f"_gsinS{n}", f"_gcosS{n}"
    delta = (f"_gB * {ss} * ({cs} + _gB / 4.0 * ({co} * (-1.0 + 2.0 * {cs} * {cs}) - _gB / 6.0 * "
             f"{cs} * (-3.0 + 4.0 * {ss} * {ss}) * (-3.0 + 4.0 * {cs} * {cs})))")
    q = (f"SELECT *, {WGS84_B!r} * _gA * (_gsig{n} - ({delta})) / {NAUTICAL_MILE_M!r} AS {out} "
         f"FROM ({q}) _v2")
    return f"SELECT COLUMNS(lambda c: NOT starts_with(c, '_g')) FROM ({q}) _v3"
