"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("telemetry", "messages", "log_lines", "vessels", "sensor_map")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime.combine(v, datetime.time())
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
        if not isinstance(v, list):
            return _norm(v)
        return tuple(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))

    def key(r):
        return tuple((x is None, round(x, 6) if isinstance(x, float) else x if x is not None else 0)
                     for x in r)
    try:
        out.sort(key=key)
    except TypeError:
        out.sort(key=lambda r: tuple(str(x) for x in r))
    return out


def assert_same(spark_df, tables_dir: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9):
    got = spark_df.toPandas()
    want = duckdb_frame(tables_dir, sql)
    cols = list(got.columns)
    assert list(want.columns) == cols, f"columns differ: {list(want.columns)} vs {cols}"
    assert len(got) == len(want), f"row counts differ: spark {len(got)} duckdb {len(want)}"
    a, b = _rows(got, cols), _rows(want, cols)
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"row {i} col {c}: {x} vs {y}\n{ra}\n{rb}"
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), \
                        f"row {i} col {c}: {x} vs {y}\n{ra}\n{rb}"
            else:
                assert x == y, f"row {i} col {c}: {x!r} vs {y!r}\n{ra}\n{rb}"
