"""The hash manifest against trees built in plain Python."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from wakelog.llm import merkle


def joined_hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves, fanout):
    """Root of ``leaves`` and each leaf's siblings (before, after), level by level."""
    ways, nodes = [[] for _ in leaves], [(d, [i]) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), fanout):
            run = nodes[at:at + fanout]
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    ways[leaf].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
            above.append((joined_hash(*(d for d, _ in run)), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], ways


def expected(rows, fanout=2):
    groups = defaultdict(list)
    for group, key, leaf in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups[group].append((key, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for _, leaf in groups[g]], fanout) for g in names}
    root, above = tree([trees[g][0] for g in names], fanout)
    return sorted((str(g), str(key), leaf, trees[g][0], root, way + up)
                  for g, up in zip(names, above) for (key, leaf), way in zip(groups[g], trees[g][1]))


def proofs(manifest):
    return sorted((str(r.lang), str(r.id), r.leaf, r.subroot, r.root, [(s.before, s.after) for s in r.proof])
                  for r in manifest.collect())


def test_proofs_equal_plain_trees(spark):
    # Made up: trees of one leaf, of one bucket of levels and of several; null groups and ids; repeated rows.
    sizes = {None: 3, "": 1, "en": 300, "de": 64, "fr": 65, "É": 2}
    rows = [(g, i * 7 % n, joined_hash(f"{g}{i}")) for g, n in sizes.items() for i in range(n)]
    rows += [("de", None, joined_hash("x"))] * 2 + [("de", 5, joined_hash("y"))]
    table = spark.createDataFrame(rows, "lang string, id long, leaf string")
    assert proofs(merkle.manifest(table, "lang", "id")) == expected(rows)
    assert proofs(merkle.manifest(table, "lang", "id", fanout=3)) == expected(rows, 3)


def test_changed_rows_do_not_lead_to_the_root(spark):
    docs = spark.range(100).select(F.col("id"), (F.col("id") % 3).cast("string").alias("lang"), F.lit("é").alias("text"))
    rows = docs.withColumn("leaf", merkle.leaf_digest("id", "text")).withColumn("other", merkle.leaf_digest("id", F.lit("e")))
    found = merkle.manifest(rows, "lang", "id").select(
        (merkle.fold(F.col("leaf"), "proof") == F.col("root")).alias("same"),
        (merkle.fold(F.col("other"), "proof") == F.col("root")).alias("changed")).distinct().collect()
    assert [tuple(r) for r in found] == [(True, False)]


def test_fields_are_framed(spark):
    got = spark.range(1).select(merkle.leaf_digest(F.lit(12), F.lit(None), F.lit("é"))).first()[0]
    assert got == joined_hash("2:12", "-", "2:é")


def test_empty_table_and_names_used_inside(spark):
    names = "tree int, leaves int, rank int, block int, row int, digest int, `order` int, part int, Proof int"
    rows = spark.createDataFrame([("a", 1, "00", *range(9))], "lang string, id long, leaf string, " + names)
    found = merkle.manifest(rows, "lang", "id")
    assert found.columns == [*rows.columns[:-1], "subroot", "root", "proof"]
    assert found.first().part == 7 and found.first().root == "00"
    assert merkle.manifest(rows.limit(0), "lang", "id").count() == 0
