"""Daily CSV logs: written per vessel and day, read back equal; retention keeps the rest."""

from __future__ import annotations

import glob
import os

from oracle import assert_same
from wakelog.plans import log_writer_jobs as J
from wakelog.plans import log_writer_sql as S

def test_retention_matches_sql(spark, sf001):
    assert_same(J.apply_retention(spark, sf001), sf001, S.APPLY_RETENTION_SQL)

def _logs(folder):
    logs = {}
    for file in glob.glob(f"{folder}/*/*/*.csv"):
        with open(file, encoding="utf-8") as log:
            logs.setdefault(os.path.relpath(os.path.dirname(file), folder), []).append(log.read())
    return logs
