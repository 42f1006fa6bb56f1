"""Count the tokens of each document in flat token files that have no index.

Such a file is nothing but token identifiers of a fixed width, with a separator after each
document. It is cut into blocks that tasks read and search on their own. Documents cross
block boundaries, so a block alone knows neither where its first document began nor its
number. Both follow from a prefix scan over one summary row per block: the last separator
seen so far, and the running count of separators.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakelog.session import materialize

BLOCK_TOKENS = 1 << 20


def _read_range(path: str, start: int, size: int) -> bytes:
    store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    with store.open_input_file(name) as file:
        return file.read_at(size, start)


def find_separators(ids: np.ndarray, separator: int, first: int, last: bool) -> np.ndarray:
    """Places in the file of a block's separators, given that of its first token.

    Tokens after the file's last separator are a document too: it ends where the file does.
    """
    ends = np.flatnonzero(ids == separator) + first
    if last and len(ids) and ids[-1] != separator:
        ends = np.append(ends, first + len(ids))
    return ends


def _scan(parts: Iterator[pd.DataFrame], separator: int, width: int, block: int) -> Iterator[pd.DataFrame]:
    for part in parts:
        for row in part.itertuples(index=False):
            first = row.block * block
            size = min(block, row.tokens - first)
            ids = np.frombuffer(_read_range(row.file, first * width, size * width), dtype=f"<u{width}")
            ends = find_separators(ids, separator, first, first + size == row.tokens)
            yield pd.DataFrame({"file": [row.file], "block": [row.block], "ends": [ends]})


def document_tokens(spark: SparkSession, path: str, separator: int, width: int = 2,
                    block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the token files under ``path``.

    Returns file, doc_no (from 0 in each file), start (place of its first token in the file)
    and n_tokens, without the separator. ``width`` is the bytes per identifier, little endian.
    Adjacent separators enclose an empty document. Empty files have no documents, and an
    incomplete identifier at a file's end is ignored.
    """
    files = (spark.read.format("binaryFile").load(path)
             .select(F.col("path").alias("file"), F.floor(F.col("length") / width).alias("tokens")).where("tokens > 0"))
    blocks = files.select("file", "tokens", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("tokens") - 1) / block_tokens))).alias("block"))
    found = materialize(
        blocks.repartition("file", "block")
        .mapInPandas(partial(_scan, separator=separator, width=width, block=block_tokens),
                     "file string, block long, ends array<long>"), "separators")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = (found.select("file", "block", F.size("ends").alias("n"), F.element_at("ends", -1).alias("end"))
                .where("n > 0")
                .select("file", "block", F.coalesce(F.last("end").over(before), F.lit(-1)).alias("end_before"),
                        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("docs_before")))
    starts = F.concat(F.array("end_before"), F.slice("ends", 1, F.size("ends") - 1))
    return (found.join(stitched, ["file", "block"])
            .select("file", "docs_before", F.posexplode(F.arrays_zip(starts.alias("begin"), F.col("ends").alias("end"))))
            .select("file", (F.col("docs_before") + F.col("pos")).alias("doc_no"),
                    (F.col("col.begin") + 1).alias("start"), (F.col("col.end") - F.col("col.begin") - 1).alias("n_tokens")))
