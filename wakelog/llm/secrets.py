"""Find credentials in texts and tell live-looking ones from widely copied examples.

Patterns find candidates in every text: assignments to password-like names, access keys,
long hexadecimal strings, and long tokens that mix digits with upper and lower case. One
value that many owners publish is an example from some manual; one that stays with few is
likely somebody's own credential. So the hashes of all candidates are counted over distinct
repositories and owners of the whole corpus. Only hashes are compared, never the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakelog.llm.common import drop_named, free_name, quoted, read, text_key

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"(AKIA[A-Z0-9]{16,})"
HEX = r"([0-9a-f]{24,})"
# Found only if the value is owner-specific, since nothing else marks it as a credential.
MIXED = (r"((?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[A-Z0-9_-]*+[a-z])(?=[a-z0-9_-]*+[A-Z])"
         r"[A-Za-z0-9_-]{24,})")
KINDS = (("assign", ASSIGN, 6), ("access", ACCESS, 20), ("hex", HEX, 24), ("owned", MIXED, 24))
MAX_OWNERS = 3
MAX_REPOSITORIES = 1000
SPAN = "array<struct<start:int,rank:int,stop:int,hash:bigint>>"


def _spans(text: Column, rank: int, pattern: str, least: int) -> Column:
    """Places (code points) and value hashes of one kind of candidate, in text order.

    The text between the matches, from splitting at the pattern, gives their places.
    Matches whose value is shorter than ``least`` are dropped after matching.
    """
    regex = F.lit(pattern)
    rows = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                        F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
                        F.regexp_extract_all(text, regex, F.lit(1)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def step(so_far: Column, row: Column) -> Column:
        begin = so_far["at"] + F.char_length(row["gap"])
        stop = begin + F.coalesce(F.char_length(row["match"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"),
                                F.xxhash64(row["value"]).alias("hash")))
        found = F.when(F.char_length(row["value"]) >= least, F.concat(so_far["found"], span))
        return F.struct(stop.alias("at"), F.coalesce(found, so_far["found"]).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(rows, start, step, lambda done: done["found"]))


def _candidates(text: Column) -> Column:
    """Every candidate of a text; null if there is none."""
    kinds = [F.coalesce(_spans(text, k, pattern, least), F.array().cast(SPAN))
             for k, (_, pattern, least) in enumerate(KINDS)]
    return F.concat(*kinds)


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id",
                 max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """``docs`` with a column ``secrets``: what was found in the text, in text order.

    Each entry has kind, start and stop (code points, stop exclusive), and live: whether the
    value is known to at most ``max_owners`` owners and ``max_repositories`` repositories.
    Entries of the kind "owned" are listed only if live and outside all others. Null owners
    count as one owner, null repositories as one repository. Null and empty texts have no
    entries. Rows stay as they are, repeated ones too; a column named secrets is replaced.
    """
    text = F.col("text").cast("string")
    found = (docs.select(text_key(text).alias("text_key"),
                         F.coalesce(F.col(quoted(owner)).cast("string"), F.lit("")).alias("owner"),
                         F.coalesce(F.col(quoted(repository)).cast("string"), F.lit("")).alias("repository"),
                         F.inline(_candidates(text))))
    # Pre-aggregated by owner, so that a value found everywhere is no hot key afterwards.
    uses = found.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
    verdicts = (uses.groupBy("hash", "owner").agg(F.count("one").alias("repositories"))
                .groupBy("hash").agg(F.count("owner").alias("owners"), F.sum("repositories").alias("repositories"))
                .select("hash", ((F.col("owners") <= max_owners)
                                 & (F.col("repositories") <= max_repositories)).alias("live")))
    spans = (found.groupBy("text_key", "start", "rank", "stop", "hash").agg(F.lit(1).alias("one"))
             .join(verdicts, "hash"))
    named = F.element_at(F.array(*(F.lit(k) for k, *_ in KINDS)), F.col("rank") + 1)
    per_text = (spans.groupBy("text_key").agg(F.array_sort(F.collect_list(
        F.struct("start", "rank", "stop", named.alias("kind"), "live"))).alias("spans")))
    last = len(KINDS) - 1
    plain = F.filter("spans", lambda s: s["rank"] < last)
    added = F.filter("spans", lambda s: (s["rank"] == last) & s["live"] & ~F.exists(
        plain, lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"])))
    listed = F.transform(F.array_sort(F.concat(plain, added)), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), s["live"].alias("live")))
    docs = drop_named(docs, "secrets")
    key, found_key = free_name(docs, "own_text_key"), free_name(docs, "found_text_key")
    per_text = per_text.select(F.col("text_key").alias(found_key), listed.alias("secrets"))
    none = F.array().cast("array<struct<kind:string,start:int,stop:int,live:boolean>>")
    return (docs.withColumn(key, text_key(text)).join(per_text, F.col(key) == F.col(found_key), "left")
            .select(*(F.col(quoted(c)) for c in docs.columns), F.coalesce("secrets", none).alias("secrets")))


def redact_secrets(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each secret in the text replaced by a mark of equal meaning.

    Live-looking credentials become "[credential]", widely copied examples
    "[example credential]", so that neither can be learned. Where found spans overlap, one
    mark covers them all. The column n_chars, if there is one, follows the text.
    """
    found = find_secrets(docs, **options)
    text = F.col("text").cast("string")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(so_far: Column, span: Column) -> Column:
        mark = F.when(span["live"], "[credential]").otherwise("[example credential]")
        between = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        parts = F.when(span["start"] >= so_far["at"], F.concat(so_far["parts"], F.array(between, mark)))
        return F.struct(F.greatest(so_far["at"], span["stop"]).alias("at"),
                        F.coalesce(parts, so_far["parts"]).alias("parts"))

    clean = F.aggregate("secrets", start, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.char_length(text))))
    text_now = F.when(F.size("secrets") > 0, clean).otherwise(text)
    out = found.withColumn("text", text_now)
    if "n_chars" in docs.columns:
        changed = F.when(F.size("secrets") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        out = out.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return out.drop("secrets")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def documents_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = find_secrets(read(spark, tables_dir, "documents").select("doc_id", "source", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "owned")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))
