"""WGS-84 distance between any two positions, poles and far sides of the globe included.

The column expressions of ``wakelog.functions.geodesy`` suit the short legs of a track; their
fixpoint does not settle for nearly antipodal ends. Here the starting azimuth is found by
halving: with the ends brought into a standard order, the longitude at which a geodesic
reaches the other end's latitude only grows with its azimuth, so exactly one azimuth fits.
Whole Arrow batches are computed at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from wakelog.config import NAUTICAL_MILE_M
from wakelog.functions.geodesy import WGS84_A, WGS84_B, WGS84_F

# Halving pi this often leaves less than the spacing of doubles near 1.
HALVINGS = 54
# Ends on the equator are moved off it by this much (radians, a few micrometres), since there
# every azimuth but due east or west stays on one side.
OFF_EQUATOR = 1e-12
# The integrands barely vary over half a turn; 12 points give them to the last digits.
NODES, WEIGHTS = np.polynomial.legendre.leggauss(12)


def _reach(azimuth: np.ndarray, beta1: np.ndarray, beta2: np.ndarray):
    """Follow geodesics from reduced latitude ``beta1`` to ``beta2``.

    Returns the longitude gained, the metres run, and the metres that one radian more of
    longitude would add.
    """
    sin1, cos1, sin2, cos2 = np.sin(beta1), np.cos(beta1), np.sin(beta2), np.cos(beta2)
    east, north = np.sin(azimuth) * cos1, np.cos(azimuth) * cos1
    # ``east`` is constant along a geodesic; what is left of cos(beta2) points north.
    north2 = np.sqrt(np.maximum(north ** 2 + (sin1 - sin2) * (sin1 + sin2), 0.0))
    arc1, arc2 = np.arctan2(sin1, north), np.arctan2(sin2, north2)
    turn = np.arctan2(east * sin2, north2) - np.arctan2(east * sin1, north)

    half = (arc2 - arc1) / 2
    at = (arc1 + arc2)[:, None] / 2 + half[:, None] * NODES
    slope2 = (WGS84_A ** 2 / WGS84_B ** 2 - 1) * (1 - east ** 2)
    stretch = np.sqrt(1 + slope2[:, None] * np.sin(at) ** 2)
    metres = WGS84_B * half * (stretch @ WEIGHTS)
    lag = WGS84_F * east * half * (((2 - WGS84_F) / (1 + (1 - WGS84_F) * stretch)) @ WEIGHTS)
    return turn - lag, metres, WGS84_A * east


def geodesic_metres(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Length of the shortest path between positions in degrees.

    NaN if a coordinate is NaN, a latitude beyond 90 or a longitude beyond 180 degrees.
    """
    lat1, lon1, lat2, lon2 = (np.asarray(x, dtype=np.float64) for x in (lat1, lon1, lat2, lon2))
    out = np.full(lat1.shape, np.nan)
    ok = (np.abs(lat1) <= 90) & (np.abs(lat2) <= 90) & (np.abs(lon1) <= 180) & (np.abs(lon2) <= 180)
    lat1, lat2 = lat1[ok], lat2[ok]
    gap = np.abs(lon2[ok] - lon1[ok])
    wanted = np.radians(np.minimum(gap, 360 - gap))

    # Standard order: start at the end farther from the equator, seen as lying south of it.
    swap = np.abs(lat1) < np.abs(lat2)
    start, end = np.where(swap, lat2, lat1), np.where(swap, lat1, lat2)
    end = np.where(start > 0, -end, end)
    beta1, beta2 = (np.arctan((1 - WGS84_F) * np.tan(np.radians(x))) for x in (-np.abs(start), end))
    beta1 = np.minimum(beta1, -OFF_EQUATOR)

    low, high = np.zeros_like(beta1), np.full_like(beta1, np.pi)
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        short = _reach(middle, beta1, beta2)[0] < wanted
        low, high = np.where(short, middle, low), np.where(short, high, middle)
    reached, metres, per_radian = _reach((low + high) / 2, beta1, beta2)
    # Near the equator the last digit of the azimuth still moves the longitude; the length
    # follows it in proportion.
    out[ok] = np.maximum(metres + per_radian * (wanted - reached), 0.0)
    return out


@pandas_udf(DoubleType())
def geodesic_nm(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    """``geodesic_metres`` in nautical miles as a Spark function; null for unusable positions."""
    return pd.Series(geodesic_metres(lat1, lon1, lat2, lon2) / NAUTICAL_MILE_M)
