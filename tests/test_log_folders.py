"""Log lines read from files on disk."""

import os

import pytest

from wakelog.plans.log_jobs import annotated_run
from wakelog.sources.log_folders import read_log_folders
from wakelog.sources.tables import read_table


def write(folder, vessel, name, text):
    os.makedirs(f"{folder}/{vessel}", exist_ok=True)
    with open(f"{folder}/{vessel}/{name}", "wb") as file:
        file.write(text.encode())


def lines_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_lines_stay_as_they_are_and_are_numbered_over_splits(spark, scratch):
    # Made up: marks, carriage returns, blank lines, quotes, last lines with and without newline.
    files = {(7, "a b.csv"): '﻿x,"y\r\n\n z\t\n', (7, "b+c%.csv"): "one\ntwo", (8, "a b.csv"): "", (8, "é.csv"): "\n\n",
             (9, "marked.csv"): "﻿only", (9, "long.csv"): "".join(f"{k},ü\n" for k in range(3000))}
    for (vessel, name), text in files.items():
        write(scratch, vessel, name, text)
    write(scratch, 7, "notes.txt", "ignored")
    write(f"{scratch}/7", "older.csv", "c.csv", "ignored")
    want = sorted((vessel, name, k, line) for (vessel, name), text in files.items()
                  for k, line in enumerate(text.removesuffix("\n").split("\n") if text else [], start=1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "1000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert lines_of(read_log_folders(spark, scratch)) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_folder_without_log_files_is_an_error(spark, scratch):
    write(scratch, 7, "notes.txt", "")
    with pytest.raises(FileNotFoundError, match="no CSV log files"):
        read_log_folders(spark, scratch)


def test_annotated_run_starts_from_files(spark, sf0001, scratch):
    files = {}
    for r in read_table(spark, sf0001, "log_lines").orderBy("line_no").collect():
        files.setdefault((r.vessel_id, r.source_file), []).append(r.line + "\n")
    for (vessel, name), lines in files.items():
        write(scratch, vessel, name, "".join(lines))
    from_files = annotated_run(spark, None, lines=read_log_folders(spark, scratch))
    assert sorted(map(str, from_files.collect())) == sorted(map(str, annotated_run(spark, sf0001).collect()))
