"""Mix the sources of a corpus to target weights by Pareto order sampling.

Sources share a word budget by weight. A source whose target is over its own size is
repeated: each of its documents is taken a certain number of whole times, and what is left
of the target is filled by a sample. For the sample every document gets the random odds
u / (1 - u) divided by the odds of its wanted inclusion, and the documents with the smallest
ratios are taken until the words suffice. A document larger than what is still missing is
passed over for later ones that fit. Where over half of a source is wanted, the documents to
leave out are picked in the same way from the other end, so that one too large to be missed
stays in. Ratios depend only on the document and the seed, so a rerun mixes the same words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakelog.llm.common import drop_named, quoted, read
from wakelog.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096
PARTS = 64  # of each source, in joins of documents with their source's row
SEED = 17
PASSES = "array<struct<after:double,until:double,most:double>>"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words of every source, from (source, source_size).

    Sources in code point order, null last, get the weights in turn. The targets add up to
    all sizes, and none is over ``max_repeats`` times its source's size: what a source can't
    take is shared by the others by weight. That is the level L at which the sum of
    min(cap, weight * L) is the total, found from running sums over sources sorted by the
    level at which they are full. There is one row per source here, never one per document.
    """
    total = F.sum("source_size").over(Window.partitionBy())
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    full = sizes.select(
        "source", "source_size", total.alias("total"), weight.alias("weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("cap"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    # The first source that isn't full at its own level sets the level of all after it.
    levels = full.withColumn("own_level", F.when(level * F.col("weight") < F.col("cap"), level))
    final = F.first("own_level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return levels.select("source", "source_size",
                         F.coalesce(F.least("cap", final * F.col("weight")), "cap").alias("target"))


def _key() -> Column:
    return F.xxhash64(F.col("doc_id"), F.col("text").cast("string"), F.lit(SEED))


def _ratio() -> Column:
    """A document's random odds by its inclusion odds, mapped from (0, infinity) to (0, 1)."""
    u = (F.shiftrightunsigned(F.xxhash64("mix_key", F.lit(SEED)), 12) + 0.5) / float(1 << 52)
    share = F.col("share")
    odds = u / (1 - u) * (1 - share) / F.nullif(share, F.lit(0.0))
    return F.when(share > 0, odds / (1 + odds)).otherwise(F.lit(1.0))


def _rank() -> Column:
    """The order in which documents are picked: to be taken, or to be left out if ``leaves``."""
    return F.when(F.col("leaves"), 1 - _ratio()).otherwise(_ratio())


def _picked() -> Column:
    """Whether one of the passes over its source picked a document."""
    return F.exists("passes", lambda p: (F.col("rank") > p["after"]) & (F.col("rank") < p["until"])
                    & (F.col("size") <= p["most"]))


def _next_pass(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` after one more pass down the ranking of each source that is still open.

    A pass picks the documents that fit into the source's gap, in order, up to the first that
    would overshoot what is left of it. The next pass goes on behind that one.
    """
    fitting = (_with_source(sized, plan.where("open").select("source", "share", "leaves", "gap", "after"), PARTS)
               .where("size > 0 and size <= gap").withColumn("rank", _rank()).where("rank > after")
               .withColumn("bin", F.floor(F.col("rank") * BINS).cast("int")))
    # Sums of narrow bins of the ranking find the bin where the pass ends, and only that
    # bin's documents are put in order: no task sees a whole source.
    source = Window.partitionBy("source").orderBy("bin")
    bins = (fitting.groupBy("source", "bin", "gap").agg(F.sum("size").alias("words"))
            .withColumn("words", F.sum("words").over(source))
            .groupBy("source").agg(
                F.coalesce(F.max(F.when(F.col("words") <= F.col("gap"), F.col("words"))), F.lit(0)).alias("before"),
                F.min(F.when(F.col("words") > F.col("gap"), F.col("bin"))).alias("end_bin")))
    bins = materialize(bins, "bins")
    ends = bins.select(F.col("source").alias("end_source"), "end_bin", "before")
    last = fitting.join(ends, fitting["source"].eqNullSafe(ends["end_source"]) & (fitting["bin"] == ends["end_bin"]))
    words = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    ended = (last.withColumn("words", words).groupBy("source").agg(
        F.max(F.when(F.col("words") <= F.col("gap"), F.col("words"))).alias("words"),
        F.min(F.when(F.col("words") > F.col("gap"), F.col("rank"))).alias("until")))
    # Without an end everything that fits was picked, and nothing is left for another pass.
    until = F.coalesce("until", F.lit(2.0))
    done = F.struct("after", until.alias("until"), F.col("gap").alias("most"))
    stays = [c for c in plan.columns if c not in ("passes", "gap", "after", "open")]
    moved = _with_source(_with_source(plan, bins.select("source", "before")), ended).select(
        *stays, F.when(F.col("open"), F.concat("passes", F.array(done))).otherwise(F.col("passes")).alias("passes"),
        F.when(F.col("open"), F.col("gap") - F.coalesce("words", "before", F.lit(0))).otherwise(F.col("gap")).alias("gap"),
        F.when(F.col("open"), until).otherwise(F.col("after")).alias("after"))
    return materialize(moved.withColumn("open", _open()), "cuts")


def _open() -> Column:
    """Whether a source still misses a usual document's words and has documents to look at."""
    return F.coalesce((F.col("gap") >= F.col("usual")) & (F.col("after") < 1), F.lit(False))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
             max_repeats: int = MAX_REPEATS) -> tuple[DataFrame, DataFrame]:
    """Sized documents (doc_id, source, size, mix_key) and what to take of each source.

    A source's row has source_size, target, copies (whole copies of each document), share
    (wanted inclusion in the sample), leaves (whether the picked documents are those left out
    of the sample), passes (the stretches of the ranking that are picked, each up to a size)
    and closing (the key of one more document, whose size comes closest to the words still
    missing).
    """
    text = F.col("text").cast("string")
    sized = materialize(docs.select(
        F.col("doc_id"), F.col("source").cast("string").alias("source"),
        _size(text).alias("size"), _key().alias("mix_key")), "sizes")
    # The usual size is a mean of powers of two, which a few very long documents hardly move.
    sizes = materialize(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.pow(F.lit(2.0), F.avg(F.when(F.col("size") > 0, F.floor(F.log2("size"))))).alias("usual")), "sources")
    targets = source_targets(sizes.select("source", "source_size"), weights, max_repeats)
    repeats = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = F.greatest(F.lit(0.0), F.col("target") - F.col("copies") * F.col("source_size"))
    plan = materialize(
        _with_source(targets, sizes.select("source", "usual"))
        .withColumn("copies", F.floor(repeats + 1e-12)).withColumn("share", F.greatest(F.lit(0.0), repeats - F.col("copies")))
        .withColumn("leaves", F.col("share") > 0.5)
        .withColumn("gap", F.when(F.col("leaves"), F.col("source_size") - wanted).otherwise(wanted))
        .withColumn("after", F.lit(-1.0)).withColumn("passes", F.array().cast(PASSES)).withColumn("open", _open()), "targets")
    while not plan.where("open").isEmpty():
        plan = _next_pass(sized, plan)

    miss = F.abs(F.col("gap") - F.col("size"))
    closing = (_with_source(sized, plan.where("gap > 0"), PARTS).where(miss < F.col("gap"))
               .withColumn("rank", _rank()).where(~_picked())
               .groupBy("source").agg(F.min(F.struct(miss, "mix_key")).alias("best"))
               .select("source", F.col("best.mix_key").alias("closing")))
    return sized, _with_source(plan, closing).select(
        "source", "source_size", "target", "copies", "share", "leaves", "passes", "closing")


def _size(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _with_source(rows: DataFrame, by_source: DataFrame, parts: int = 1) -> DataFrame:
    """``rows`` with the columns that ``by_source`` has for their source, null sources included.

    With ``parts`` over 1 each source is joined in so many parts, dealt by ``mix_key``, so that
    the documents of a very large source don't meet in one task.
    """
    named = (by_source.withColumnRenamed("source", "source_again")
             .withColumn("part_again", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    part = F.pmod(F.hash("mix_key"), F.lit(parts)) if parts > 1 else F.lit(0)
    rows = rows.withColumn("source_part", part)
    return (rows.join(named, rows["source"].eqNullSafe(named["source_again"])
                      & (rows["source_part"] == named["part_again"]), "left")
            .drop("source_again", "part_again", "source_part"))


def _taken() -> Column:
    """How often the mix takes a document, from its size, its rank and its source's plan."""
    sampled = (_picked() | F.col("mix_key").eqNullSafe(F.col("closing"))) != F.col("leaves")
    return (F.col("copies") + F.when(sampled & (F.col("share") > 0), 1).otherwise(0)).cast("long")


def mixed_sizes(docs: DataFrame, **options) -> DataFrame:
    """How many words the mix takes of each document: one row per row of ``docs``.

    docs: doc_id, source, text. Null and empty texts have size 0 and nothing is taken of
    them; a null source is a source of its own. Equal rows are taken equally often, so many
    equal rows can move a source off its target by their size.
    """
    sized, plan = mix_plan(docs, **options)
    return _with_source(sized, plan, PARTS).withColumn("rank", _rank()).select(
        "doc_id", "size", "source_size", "target", (_taken() * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, with its columns.

    The column ``copy`` numbers the copies of a document from 1. Documents without words are
    left out, since they add nothing to the mix.
    """
    _, plan = mix_plan(docs, **options)
    docs = drop_named(docs, "copy")
    plan = plan.select("source", "copies", "share", "leaves", "passes", "closing")
    rows = docs.where(F.col("text").cast("string").rlike(WORD)).select(F.struct(*(F.col(quoted(c)) for c in docs.columns)).alias("doc"),
                       F.col("source").cast("string").alias("source"), _key().alias("mix_key"),
                       _size(F.col("text").cast("string")).alias("size"))
    return (_with_source(rows, plan, PARTS)
            .withColumn("rank", _rank()).withColumn("times", _taken()).where("times > 0")
            .select("doc.*", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("copy")))


def documents_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2 and 1 takes of each document."""
    return mixed_sizes(read(spark, tables_dir, "documents"))
