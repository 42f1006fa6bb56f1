"""Turn conversations of many layouts into one chat format with a loss mask.

Chat data comes as prompt and completion, as instruction with input and output, or as lists
of messages under various names. Each record's layout is recognised by a fingerprint: a hash
of its nested field paths. A table of mappings says, for each fingerprint, where the turns
are; nothing else looks at a record's fields. Canonical turns are then written with control
strings around role and text. Control strings inside a text are escaped so that they can't
end a turn, and reading the format back gives the exact texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakelog.llm.common import drop_named, free_name, let, quoted

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What chat templates in common use give a meaning, without the opening character.
CONTROL = r"(\|[a-z_]{1,32}\|>|/?s>|/?INST\]|/?SYS>>)"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Mapping:
    """Where a layout keeps its turns.

    ``fields`` lists the record's field paths. ``single`` gives (role, path) of turns that are
    fields of their own. ``turns`` names a list of turns, whose items have ``role`` and
    ``text``; ``roles`` renames its roles.
    """
    fields: tuple[str, ...]
    single: tuple[tuple[str, str], ...] = ()
    turns: str = ""
    role: str = ""
    text: str = ""
    roles: tuple[tuple[str, str], ...] = ()


SPEAKERS = (("human", "user"), ("gpt", "assistant"))
MAPPINGS = (
    Mapping(("prompt", "completion"), (("user", "prompt"), ("assistant", "completion"))),
    Mapping(("prompt", "response"), (("user", "prompt"), ("assistant", "response"))),
    Mapping(("instruction", "output"), (("user", "instruction"), ("assistant", "output"))),
    Mapping(("instruction", "input", "output"),
            (("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Mapping(("system", "prompt", "completion"),
            (("system", "system"), ("user", "prompt"), ("assistant", "completion"))),
    Mapping(("messages[].role", "messages[].content"), turns="messages", role="role", text="content"),
    Mapping(("conversations[].from", "conversations[].value"), turns="conversations", role="from",
            text="value", roles=SPEAKERS),
    Mapping(("chat.turns[].speaker", "chat.turns[].text"), turns="chat.turns", role="speaker", text="text",
            roles=SPEAKERS),
)


def field_paths(record: Column) -> Column:
    """The record's nested field paths in order, as one string; [] stands for list items.

    Types and values don't matter, so a record with a null or a number has the same paths.
    """
    schema = F.schema_of_variant(record)
    bare = F.regexp_replace(schema, r": (?!OBJECT<|ARRAY<OBJECT<)(ARRAY<[A-Z0-9(), ]*>|[A-Z]+(\([0-9, ]*\))?)", "")
    return F.regexp_replace(F.regexp_replace(bare, "ARRAY<OBJECT<", "[<"), "OBJECT<", "<")


def _paths_of(mapping: Mapping) -> str:
    """What ``field_paths`` gives for records of this layout."""
    tree: dict = {}
    for path in mapping.fields:
        at = tree
        for name in path.split("."):
            at = at.setdefault(name, {})

    def shown(branch: dict) -> str:
        return "<" + ", ".join(name.removesuffix("[]") + (": " + "[" * name.endswith("[]") + shown(below)
                                                          + ">" * name.endswith("[]") if below else "")
                               for name, below in sorted(branch.items())) + ">"
    return shown(tree)


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(paths)


def _turns(record: Column, mapping: Mapping) -> Column:
    """The turns of a record that has the mapping's layout."""
    def turn(role: Column, text: Column) -> Column:
        return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    if not mapping.turns:
        return F.array(*(turn(F.lit(role), F.variant_get(record, f"$.{path}", "string"))
                         for role, path in mapping.single))
    items = F.variant_get(record, f"$.{mapping.turns}", f"array<struct<`{mapping.role}`:string,`{mapping.text}`:string>>")
    renamed = dict(mapping.roles)

    def canonical(role: Column) -> Column:
        for old, new in renamed.items():
            role = F.when(role == old, new).otherwise(role)
        return role
    return F.transform(items, lambda t: turn(canonical(t[mapping.role]), t[mapping.text]))


def canonical_turns(records: DataFrame, record: str, mappings: tuple[Mapping, ...] = MAPPINGS) -> DataFrame:
    """``records`` with layout (fingerprint of the variant column ``record``) and turns.

    A record of an unknown layout, or null, has null turns, so that it can be counted and a
    mapping added; it is never guessed at. Null roles and texts become empty.
    """
    records = drop_named(records, "layout", "turns")
    value = F.col(quoted(record))
    turns = F.lit(None).cast(TURNS)
    for mapping in mappings:
        turns = F.when(F.col("layout") == fingerprint(F.lit(_paths_of(mapping))), _turns(value, mapping)).otherwise(turns)
    return records.withColumn("layout", fingerprint(field_paths(value))).withColumn("turns", turns)


def escape(text: Column) -> Column:
    """Break control strings with a backslash after their first character.

    One that is already broken gets another backslash, so ``unescape`` is exact.
    """
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_chats(records: DataFrame, record: str, learn: str = "assistant") -> DataFrame:
    """``records`` with layout, formatted (the whole chat as one text) and loss_mask.

    loss_mask lists start and stop (code points, stop exclusive) of the texts of the role
    ``learn``, which are the ones to train on. A chat without turns gives an empty text; one
    of an unknown layout a null text. Existing columns of these names are replaced.
    """
    rows = canonical_turns(drop_named(records, "formatted", "loss_mask"), record)
    pieces = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("text"),
        (t["role"] == learn).alias("learn")))
    made = free_name(rows, "pieces")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("mask"))

    def step(so_far: Column, piece: Column) -> Column:
        begin = so_far["at"] + F.char_length(piece["head"])
        stop = begin + F.char_length(piece["text"])
        mask = F.when(piece["learn"], F.concat(so_far["mask"], F.array(F.struct(begin.alias("start"), stop.alias("stop")))))
        return F.struct((stop + len(END)).alias("at"), F.coalesce(mask, so_far["mask"]).alias("mask"))

    return (rows.withColumn(made, pieces)
            .withColumn("formatted", F.array_join(F.transform(made, lambda p: F.concat(p["head"], p["text"], F.lit(END))), ""))
            .withColumn("loss_mask", F.aggregate(made, start, step, lambda done: done["mask"]))
            .drop(made, "turns"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, with their original roles and texts."""
    parts = F.filter(F.split(formatted, r"<\|turn\|>", -1), lambda p: p != "")
    return F.transform(parts, lambda p: let(F.split(F.substring(p, 1, F.char_length(p) - len(END)), r"<\|text\|>", 2), lambda x: F.struct(
        unescape(x[0]).alias("role"), unescape(x[1]).alias("text"))))


def chat_digests(chats: DataFrame, *keep: str) -> DataFrame:
    """What a reader gets from formatted chats: turns, text under the loss mask, and length."""
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform("loss_mask", lambda m: unescape(
        F.substring(F.col("formatted"), m["start"] + 1, m["stop"] - m["start"]))), "")
    return chats.select(
        *keep, F.size(turns).cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
