"""A manifest of a dataset as a tree of hashes, in which every row can prove that it belongs.

The rows of each group (a language, say) are the leaves of a tree; runs of nodes are hashed
together until one node, the group's root, remains, and the group roots are hashed likewise
into the root of the dataset. A row together with the digests beside its way up (its proof)
gives the root again, unless the row has changed.

Every node carries the interval of leaf ranks that it covers, so a node's ancestors are the
nodes whose intervals contain it, and its siblings are what its parent's interval covers
besides. Levels are taken in buckets of ``LEVELS``: within one, the nodes above the same 64
nodes lie in one block, and one join on blocks and intervals attaches all ancestors of the
bucket. Its top nodes are the leaves of the next bucket, a 64th as many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakelog.llm.common import saved

FANOUT = 2
LEVELS = 6


def digest(*texts: Column) -> Column:
    """Hash of the texts joined, as lower-case hex."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def leaf_digest(*fields: Column | str) -> Column:
    """Hash of a row's fields. Lengths are part of it, so no two rows look alike when joined."""
    def framed(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return digest(*(framed(F.col(f) if isinstance(f, str) else f) for f in fields))


def fold(leaf: Column, proof: Column | str) -> Column:
    """The root that ``leaf`` and a proof lead to."""
    return F.aggregate(proof, leaf, lambda below, step: digest(step["before"], below, step["after"]))


def proof_digest(proof: Column | str) -> Column:
    """Hash of all sibling digests of a proof, from the leaf upwards."""
    return digest(F.array_join(F.flatten(F.transform(proof, lambda s: F.array(s["before"], s["after"]))), ""))


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add each leaf's ``rank`` within its ``tree`` and the tree's number of ``leaves``.

    Rows are sorted over all tasks; a task's rows are numbered where they lie, and only the
    numbers of rows per task and tree are summed up. No tree has to fit into one task.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    lying = saved(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .select("*", F.spark_partition_id().alias("part"), place.alias("place")), "sorted-leaves")
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (lying.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("start"))
             .select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("start")).alias("shift"),
                     F.sum("n").over(Window.partitionBy("tree")).alias("leaves")))
    return (lying.join(parts, ["tree", "part"])
            .withColumn("rank", F.col("place") + F.col("shift")).drop("part", "place", "shift"))


def _parents(nodes: Column, fanout: int) -> Column:
    """The parents of a block's neighbouring nodes, all given by their digests in order."""
    last = F.ceil(F.size(nodes) / fanout).cast("int") - 1
    return F.transform(F.sequence(F.lit(0), last),
                       lambda k: digest(F.array_join(F.slice(nodes, k * fanout + 1, fanout), "")))


def _labelled(nodes: Column, level: int, width: int, fanout: int) -> Column:
    """A block's nodes of one level: the leaf ranks that each covers (``width`` of them), and
    its siblings' digests, the rest of its parent's interval before and after it."""
    def label(node: Column, k: Column) -> Column:
        run = k - k % fanout
        return F.struct(F.lit(level).alias("level"), (F.col("block") + k * F.lit(width)).alias("first"),
                        (F.col("block") + (k + 1) * F.lit(width)).alias("end"),
                        F.array_join(F.slice(nodes, run + 1, k - run), "").alias("before"),
                        F.array_join(F.slice(nodes, k + 2, run + fanout - 1 - k), "").alias("after"))
    return F.transform(nodes, label)


def _blocks(bases: DataFrame, width: int, fanout: int) -> DataFrame:
    """The nodes above each block of ``bases`` (tree, leaves, rank, digest), and the topmost digest.

    A base covers ``width`` leaves. A level has parents while the tree has more leaves than one
    of its nodes covers.
    """
    span = width * fanout ** LEVELS
    rows = (bases.groupBy("tree", "leaves", (F.col("rank") - F.col("rank") % span).alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"].alias("level0")))
    for level in range(LEVELS):
        more = F.col("leaves") > width * fanout ** level
        rows = rows.withColumn(f"level{level + 1}", F.when(more, _parents(F.col(f"level{level}"), fanout)))
    nodes = [F.when(F.col(f"level{k + 1}").isNotNull(), _labelled(F.col(f"level{k}"), k, width * fanout ** k, fanout))
             for k in range(LEVELS)]
    top = F.coalesce(*(F.col(f"level{k}") for k in range(LEVELS, -1, -1)))[0]
    return rows.select("tree", "leaves", "block", top.alias("digest"), F.flatten(F.array_compact(F.array(*nodes))).alias("nodes"))


def _ways_up(bases: DataFrame, blocks: DataFrame, width: int, fanout: int) -> DataFrame:
    """Join each base with the nodes of its block that cover it: its siblings, level by level."""
    span = width * fanout ** LEVELS
    nodes = blocks.select("tree", "block", F.inline("nodes"))
    covers = (F.col("first") <= F.col("rank")) & (F.col("rank") < F.col("end"))
    step = F.when(F.col("level").isNotNull(), F.struct("level", "before", "after"))
    return (bases.withColumn("block", F.col("rank") - F.col("rank") % span).alias("b")
            .join(nodes.alias("n"), (F.col("b.tree") == F.col("n.tree")) & (F.col("b.block") == F.col("n.block")) & covers, "left")
            .groupBy("b.tree", "b.block", "rank")
            .agg(F.any_value("row").alias("row"), F.array_sort(F.collect_list(step)).alias("proof")))


def prove(leaves: DataFrame, fanout: int = FANOUT) -> tuple[DataFrame, DataFrame]:
    """Proofs and roots of all trees of ``leaves`` (tree, leaves, rank, digest, row).

    The first result has tree, row and proof for each leaf, the second tree and root.
    """
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    buckets, roots, bases, width = [], [], leaves, 1
    while True:
        blocks = saved(_blocks(bases, width, fanout), "tree-blocks")
        buckets.append((bases, blocks, width))
        width *= fanout ** LEVELS
        roots.append(blocks.where(F.col("leaves") <= width).select("tree", F.col("digest").alias("root")))
        if width >= most:
            break
        bases = (blocks.where(F.col("leaves") > width)
                 .select("tree", "leaves", F.col("block").alias("rank"), "digest", F.lit(None).alias("row")))
    above = None
    for bases, blocks, width in reversed(buckets):
        ways = _ways_up(bases, blocks, width, fanout)
        if above is not None:
            above = above.select("tree", F.col("rank").alias("block"), F.col("proof").alias("rest"))
            ways = (ways.join(above, ["tree", "block"], "left")
                    .withColumn("proof", F.concat("proof", F.coalesce("rest", F.array().cast(ways.schema["proof"].dataType)))))
        above = ways
    found = roots[0]
    for more in roots[1:]:
        found = found.union(more)
    return above.select("tree", "row", "proof"), found


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = FANOUT) -> DataFrame:
    """``rows`` with subroot, root and proof, an array of sibling digests from the leaf upwards.

    ``leaf`` holds each row's digest (``leaf_digest``). Trees are per value of ``group`` (null is
    one of them, and comes first), leaves ascend by ``order``, nulls first, then by digest: rows
    equal in both are alike, and which of them comes first changes nothing. A tree of one row is
    the row's own digest. An empty table gives an empty result. Input columns stay as they are,
    also where their names are used inside; those called subroot, root or proof are replaced.
    """
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]
    name = F.col(group).cast("string")
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"), F.col(order).alias("order"),
                         F.col(leaf).alias("digest"), F.struct(*kept).alias("row"))
    proofs, subroots = prove(_ranked(saved(leaves, "leaves"), ["order", "digest"]), fanout)

    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), F.col("root").alias("digest"),
                             F.struct(F.col("tree").alias("group"), F.col("root").alias("subroot")).alias("row"))
    upper, roots = prove(_ranked(groups, ["order"]), fanout)
    upper = upper.select("row.*", F.col("proof").alias("rest"))
    root = roots.first()
    return (proofs.join(upper, F.col("tree") == F.col("group"))
            .select("row.*", "subroot", F.lit(root and root.root).cast("string").alias("root"),
                    F.concat("proof", "rest").alias("proof")))
