"""Find documents that contain passages of benchmark items, by winnowed word fingerprints.

A shared passage is any run of ``WINDOW`` consecutive item words. From each text only the
smallest word-gram hash of every sliding window is kept (winnowing). Two texts that share a
run of WINDOW words contain one whole sliding window in common and so keep the same hash at
the same place of the run: joining the kept hashes finds every shared run. Each match is
then extended over the item's words around it, so that chance matches of hashes drop out
and every word of a shared run counts as hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakelog.llm.common import UPPER, drop_named, let, quoted, read, saved, text_key

WINDOW = 13
GRAM = 5
SLIDE = WINDOW - GRAM + 1
# Only these characters end a word: all of ASCII but letters and digits.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
MIN_SHARE = 20  # contaminated if at least one word in 20 is hit


def words(text: Column) -> Column:
    """The words of a text in lower case; null for a null text."""
    spaced = F.translate(text, SEPARATORS + UPPER, " " * len(SEPARATORS) + UPPER.lower())
    return F.array_remove(F.split(spaced, " "), "")


def _grams(hashes: Column, size: int) -> Column:
    """(hash, start) of every run of ``size`` words, packed into one number each.

    The upper half is a hash of 32 bits and the lower half the position, so the smallest
    number is the leftmost smallest hash. Empty if there are fewer words.
    """
    def gram(at: Column) -> Column:
        mixed = F.xxhash64(*(F.element_at(hashes, at + k) for k in range(1, size + 1)))
        return F.shiftleft(F.shiftright(mixed, 32), 32) + at
    return F.when(F.size(hashes) >= size,
                  F.transform(F.sequence(F.lit(0), F.size(hashes) - size), gram))


def _winnow(grams: Column) -> Column:
    """The smallest gram of every sliding window, each once; minima of 2, 4, ... grams come first."""
    def minima(least: Column, span: int) -> Column:
        if span == SLIDE:
            return F.array_distinct(least)
        step = min(span, SLIDE - span)
        wider = F.zip_with(F.slice(least, 1, F.size(least) - step), F.slice(least, step + 1, F.size(least)), lambda a, b: F.least(a, b))
        return let(wider, lambda wider: minima(wider, span + step))
    return F.when(F.size(grams) >= SLIDE, let(grams, lambda grams: minima(grams, 1)))


def _marks(texts: DataFrame, key: str, whole: list[int]) -> DataFrame:
    """The kept hashes of every text with their places: the winnowed ones, and those of all runs of
    as many words as a length in ``whole``. The words are split once for all of them."""
    def kept(hashes: Column) -> Column:
        runs = [let(_grams(hashes, GRAM), _winnow), *(_grams(hashes, n) for n in whole)]
        return F.flatten(F.array_compact(F.array(*runs)))
    return (texts.select(key, F.explode(let(F.transform(words(F.col("text")), lambda w: F.xxhash64(w)), kept)).alias("gram"))
            .select(key, F.shiftright("gram", 32).alias("hash"),
                    F.col("gram").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("at")))


def _hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Of every different text that holds a passage: text_key, n_words, n_hit and item_ids."""
    items = saved(
        items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("item_words"))
        .where("size(item_words) > 0").groupBy("item_words").agg(F.collect_set("item_id").alias("ids"))
        .select(text_key(F.array_join("item_words", " ")).alias("item"), "item_words", "ids"),
        "benchmark-items")
    # Long passages are found by their winnowed marks. Passages of fewer than WINDOW words
    # are looked up whole, at every place of a document.
    lengths = items.select(F.size("item_words").alias("n"), "item", F.array_join("item_words", " ").alias("text"))
    short = sorted(r.n for r in lengths.select("n").where(F.col("n") < WINDOW).distinct().collect())
    item_marks = _marks(lengths.where(F.col("n") >= WINDOW), "item", [])
    for n in short:
        item_marks = item_marks.union(_marks(lengths.where(F.col("n") == n), "item", [n]))
    item_marks = saved(item_marks.withColumnRenamed("at", "item_at"), "benchmark-marks")

    text = F.col("text").cast("string")
    texts = docs.select(text_key(text).alias("text_key"), text.alias("text"))
    matches = saved(
        _marks(texts, "text_key", short).join(item_marks, "hash")
        .select("text_key", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct(), "benchmark-matches")
    matches = (matches.join(items, "item")
               .groupBy("text_key").agg(F.collect_list(F.struct("item_words", "ids", "shift")).alias("matches")))

    def extend(doc_words: Column, match: Column) -> Column:
        """The places of the document's words that a match hits."""
        item, shift = match["item_words"], match["shift"]
        length = F.least(F.size(item), F.lit(WINDOW))
        first = F.greatest(F.lit(0), -shift)
        last = F.least(F.size(item), F.size(doc_words) - shift) - length
        starts = F.when(last >= first, F.filter(
            F.sequence(first, last),
            lambda s: F.slice(doc_words, s + shift + 1, length) == F.slice(item, s + 1, length)))
        return F.array_distinct(F.flatten(F.transform(
            starts, lambda s: F.sequence(s + shift, s + shift + length - 1))))

    def count(doc_words: Column) -> Column:
        hits = F.filter(F.transform(F.col("matches"), lambda m: F.struct(m["ids"].alias("ids"), extend(doc_words, m).alias("hit"))),
                        lambda m: F.size(m["hit"]) > 0)
        return let(hits, lambda h: F.struct(
            F.size(doc_words).cast("long").alias("n_words"),
            F.size(F.array_distinct(F.flatten(F.transform(h, lambda m: m["hit"])))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.transform(h, lambda m: m["ids"])))).alias("item_ids")))

    matched = texts.join(matches, "text_key").dropDuplicates(["text_key"])
    return saved(matched.select("text_key", let(words(F.col("text")), count).alias("found"))
                 .select("text_key", "found.*").where("n_hit > 0"), "benchmark-hits")


CONTAMINATED = f"n_hit > 0 and {MIN_SHARE} * n_hit >= n_words"


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with n_words, n_hit, item_ids and contaminated, one row per input row.

    docs: any columns with ``text``. items: item_id and text. An item of fewer than 13 words
    counts as one passage; an item without words never matches. Equal items all count; null
    ids are not listed in item_ids, which are sorted as strings. Null and empty texts have no
    words and no hits. Repeated rows get equal results. Existing columns of the result's names
    are replaced, all others stay.
    """
    docs = drop_named(docs, "n_words", "n_hit", "n_items", "item_ids", "contaminated")
    text = F.col("text").cast("string")
    n_words = F.when(text.isNull(), 0).otherwise(F.size(words(text))).cast("long")
    hits = _hits(docs, items).drop("n_words")
    return (docs.select(F.struct(*(F.col(quoted(c)) for c in docs.columns)).alias("row"),
                        text_key(text).alias("text_key"), n_words.alias("n_words"))
            .join(hits, "text_key", "left")
            .select("row.*", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    F.coalesce(F.expr(CONTAMINATED), F.lit(False)).alias("contaminated")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, columns as they are.

    Null and empty texts stay. Repeated rows stay or go together.
    """
    bad = _hits(docs, items).where(CONTAMINATED).select("text_key")
    return (docs.select(F.struct(*(F.col(quoted(c)) for c in docs.columns)).alias("row"),
                        text_key(F.col("text").cast("string")).alias("text_key"))
            .join(bad, "text_key", "left_anti").select("row.*"))


def documents_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
