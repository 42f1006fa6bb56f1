"""GPS tracks without false fixes.

A receiver now and then reports a position miles away. Dropping every long leg loses real
distance where the log has a gap, and keeps short jumps. Here each day keeps the largest set of
fixes that a boat could have sailed through one after the other. The choice runs backwards
through a day: each fix takes the successor with the most fixes still to come, and of equals
the one with the shorter way. In a steady track that is simply the next fix, so a day costs
little more than one pass; only around false fixes are others looked at, many at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakelog.config import NAUTICAL_MILE_M
from wakelog.functions.geodesy import WGS84_A, WGS84_B, WGS84_F, with_geodesic_nm
from wakelog.functions.long_geodesic import geodesic_metres
from wakelog.operators.history import CHUNK, with_chunk

FIXES_SCHEMA = ("vessel_id bigint, log_date date, seq bigint, ts timestamp_ntz, gps_lat double, gps_lon double, "
                "kept boolean, from_lat double, from_lon double")
# No path along the ellipsoid bends more than its surface does where it bends most, so a chord
# spans at most the arc of a circle of this radius.
TIGHTEST_M = WGS84_B ** 2 / WGS84_A
FIRST_LOOK = 64


@dataclass(frozen=True)
class TrackRules:
    """A boat sails at most ``max_knots``; a fix may be off by ``slack_nm`` at any time."""

    max_knots: float = 12.0
    slack_nm: float = 0.01


DEFAULT = TrackRules()


def _points(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Positions in metres from the centre of the earth."""
    phi, lam = np.radians(lat), np.radians(lon)
    off_axis = WGS84_A / np.sqrt(1 - WGS84_F * (2 - WGS84_F) * np.sin(phi) ** 2)
    return np.column_stack([off_axis * np.cos(phi) * np.cos(lam), off_axis * np.cos(phi) * np.sin(lam),
                            off_axis * (1 - WGS84_F) ** 2 * np.sin(phi)])


class _Day:
    """The fixes of one vessel and day, in order."""

    def __init__(self, seconds: np.ndarray, lat: np.ndarray, lon: np.ndarray, rules: TrackRules):
        self.seconds, self.lat, self.lon = seconds, lat, lon
        self.points = _points(lat, lon)
        self.speed = rules.max_knots * NAUTICAL_MILE_M / 3600
        self.slack = rules.slack_nm * NAUTICAL_MILE_M

    def legs(self, i, j) -> tuple[np.ndarray, np.ndarray]:
        """Whether fixes ``j`` can follow ``i``, and how many metres they are apart.

        The straight line is shorter than the way over the surface and the tightest arc is longer;
        only where the limit lies between the two is the exact way needed.
        """
        chord = np.sqrt(((self.points[j] - self.points[i]) ** 2).sum(axis=-1))
        arc = 2 * TIGHTEST_M * np.arcsin(np.minimum(chord / (2 * TIGHTEST_M), 1.0))
        limit = np.maximum(self.speed * (self.seconds[j] - self.seconds[i]), self.slack)
        follows = arc <= limit
        unsure = np.flatnonzero(~follows & (chord <= limit))
        if len(unsure):
            a, b = (np.broadcast_to(k, follows.shape)[unsure] for k in (i, j))
            follows[unsure] = geodesic_metres(self.lat[a], self.lon[a], self.lat[b], self.lon[b]) <= limit[unsure]
        return follows, arc

    def best_track(self) -> np.ndarray:
        """Places of the kept fixes."""
        n = len(self.seconds)
        steps = np.arange(n - 1)
        next_follows, next_metres = (x.tolist() for x in self.legs(steps, steps + 1))
        successor, metres = np.full(n, -1), np.zeros(n)
        # All fixes seen so far, those with the longest tracks last.
        seen, lengths = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
        for count, i in enumerate(range(n - 1, -1, -1)):
            length = 1
            if count and seen[count - 1] == i + 1 and next_follows[i] and (
                    count == 1 or lengths[count - 2] < lengths[count - 1]):
                best, length = i + 1, lengths[count - 1] + 1
                successor[i], metres[i] = best, metres[best] + next_metres[i]
            elif count:
                best, way = self._best_successor(i, seen[:count], lengths[:count], metres)
                if best >= 0:
                    length = lengths[:count][seen[:count] == best][0] + 1
                    successor[i], metres[i] = best, way
            place = np.searchsorted(lengths[:count], length, side="right")
            for column, value in ((seen, i), (lengths, length)):
                column[place + 1:count + 1] = column[place:count].copy()
                column[place] = value
        longest = seen[lengths == lengths[-1]]
        track = [longest[np.lexsort((longest, metres[longest]))[0]]]
        while successor[track[-1]] >= 0:
            track.append(successor[track[-1]])
        return np.array(track)

    def _best_successor(self, i: int, seen: np.ndarray, lengths: np.ndarray, metres: np.ndarray) -> tuple[int, float]:
        """The successor of ``i`` with the longest track, then the shortest way, then the earliest."""
        stop, size = len(seen), FIRST_LOOK
        while stop > 0:
            start = max(stop - size, 0)
            follows, _ = self.legs(i, seen[start:stop])
            if follows.any():
                length = lengths[start + np.flatnonzero(follows)[-1]]
                equals = seen[np.searchsorted(lengths, length):np.searchsorted(lengths, length, side="right")]
                follows, leg = self.legs(i, equals)
                equals, way = equals[follows], (leg + metres[equals])[follows]
                first = np.lexsort((equals, way))[0]
                return int(equals[first]), float(way[first])
            stop, size = start, size * 4
        return -1, 0.0


def _judge_day(fixes: pd.DataFrame, rules: TrackRules) -> pd.DataFrame:
    fixes = fixes.sort_values(["ts", "seq"]).drop_duplicates(["ts", "seq"], ignore_index=True)
    lat, lon = fixes["gps_lat"].to_numpy(), fixes["gps_lon"].to_numpy()
    seconds = (fixes["ts"] - fixes["ts"].iloc[0]).dt.total_seconds().to_numpy()
    track = _Day(seconds, lat, lon, rules).best_track()
    kept, from_lat, from_lon = np.zeros(len(fixes), dtype=bool), np.full(len(fixes), None), np.full(len(fixes), None)
    kept[track] = True
    from_lat[track[1:]], from_lon[track[1:]] = lat[track[:-1]], lon[track[:-1]]
    return fixes.assign(kept=kept, from_lat=from_lat, from_lon=from_lon)


def judged_fixes(rows: DataFrame, rules: TrackRules = DEFAULT) -> DataFrame:
    """Every valid fix with ``kept`` and ``distance_nm``, the way from the kept fix before it.

    Kept is, per vessel and day, the largest set of fixes in which each can follow the one before:
    at most ``max_knots`` fast or ``slack_nm`` away. Of several such sets it is the one with the
    shortest way, then the one with earlier fixes. The first kept fix of a day and false fixes have
    distance 0. Repeated rows count once. ``rows`` needs ``valid_gps``.
    """
    fixes = with_chunk(rows.where("valid_gps")).select("vessel_id", CHUNK, "seq", "ts", "gps_lat", "gps_lon")
    judged = fixes.groupBy("vessel_id", CHUNK).applyInPandas(lambda day: _judge_day(day, rules), FIXES_SCHEMA)
    return (with_geodesic_nm(judged, "from_lat", "from_lon", "gps_lat", "gps_lon", "distance_nm")
            .fillna(0.0, ["distance_nm"]).drop("from_lat", "from_lon"))


def track_days(judged: DataFrame) -> DataFrame:
    """Per vessel and day: fixes, false ones, and the distance through the kept ones."""
    return judged.groupBy("vessel_id", CHUNK).agg(
        F.count(F.lit(1)).alias("fixes"), F.count_if(~F.col("kept")).alias("false_fixes"),
        F.sum("distance_nm").alias("distance_nm"))
