"""A Merkle manifest of a dataset: one root digest, and for every row the path that proves it belongs.

Rows are leaves of one tree per group (say, a source); the groups' roots, in the order of their
names, are the leaves of a last tree, whose root stands for the dataset.  Within a tree every
``arity`` consecutive nodes become one parent.  Whoever holds a row, its path and the root can tell
whether the row is unchanged, without the other rows.

All nodes of a level find their siblings by equijoins on computed positions, so no group gathers
in one task however large it is, and each level is written before the next, which has a fraction
of its rows.  Paths are then handed down from the root, each parent's to its few children.

A tree with a single leaf is that leaf.  Rows that are equal in group and order take the order of
their digests.  No rows give an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolog.llm.tables import written

OWN = ("tree", "at", "size", "node")


def digest(*fields: Column | str) -> Column:
    """SHA-256 of a record: each field as its length in bytes, a colon and its text, or ``-`` if it is null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add each leaf's position ``at`` within its ``tree`` and the tree's ``size``.

    Leaves are cut into ranges of the order and numbered within them; the counts of the ranges before
    are added.  The ranges are written, since a second sampling could cut them elsewhere.
    """
    ranges = written(leaves.repartitionByRange("tree", *order, "node").withColumn("_range", F.spark_partition_id()), "leaf-ranges")
    earlier = Window.partitionBy("tree").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy("tree", "_range").count().select(
        "tree", "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"), F.sum("count").over(Window.partitionBy("tree")).alias("size"))
    number = F.row_number().over(Window.partitionBy("tree", "_range").orderBy(*order, "node"))
    return (ranges.withColumn("_number", number).join(counts, ["tree", "_range"])
            .withColumn("at", F.col("_before") + F.col("_number") - 1).drop("_range", "_number", "_before"))


def sibling(shift: int, arity: int) -> Column:
    """Position of the sibling ``shift`` slots onward in a node's run, starting again at the run's end."""
    if arity == 2:
        return F.col("at").bitwiseXOR(F.lit(1))
    return F.col("at") - F.col("at") % arity + (F.col("at") + shift) % arity


def with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``step``: the digests ``before`` and ``after`` a node in its run; null where the tree has come to one node."""
    found, shifts, slot = nodes, range(1, arity), F.col("at") % arity
    for shift in shifts:
        others = nodes.select("tree", F.col("at").alias("_at"), F.col("node").alias(f"_node{shift}"))
        found = found.withColumn("_at", sibling(shift, arity)).join(others, ["tree", "_at"], "left").drop("_at")
    before, after = ([F.when(side(slot + s), F.col(f"_node{s}")) for s in shifts] for side in (lambda x: x >= arity, lambda x: x < arity))
    step = F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))
    return found.select(*nodes.columns, F.when(F.col("size") > 1, step).alias("step"))


def parents(level: DataFrame, arity: int) -> DataFrame:
    """The next level, made from the first node of every run."""
    joined = F.sha2(F.concat("node", "step.after"), 256)
    return level.where(F.col("at") % arity == 0).select(
        "tree", F.floor(F.col("at") / arity).alias("at"), F.ceil(F.col("size") / arity).alias("size"),
        F.when(F.col("step").isNull(), F.col("node")).otherwise(joined).alias("node"))


def grown(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """All levels of the trees, leaves first; the last has one node per tree."""
    left = leaves.agg(F.max("size")).first()[0] or 1
    levels = []
    while left > 1:
        levels.append(written(with_siblings(leaves, arity), "tree-level"))
        leaves, left = parents(levels[-1], arity), -(-left // arity)
    return [*levels, written(leaves.withColumn("step", F.lit(None).cast("struct<before string, after string>")), "tree-roots")]


def handed_down(levels: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """Give every leaf the path to the root; ``above`` holds what each tree's root has (``path`` and other columns)."""
    extra = [c for c in above.columns if c not in ("tree", "path")]
    known = above.withColumn("_up", F.lit(0).cast("long"))
    for level in reversed(levels[:-1]):
        own = F.filter(F.array("step"), lambda s: s.isNotNull())
        known = (level.withColumn("_up", F.floor(F.col("at") / arity)).join(known, ["tree", "_up"])
                 .select(*[c for c in level.columns if c != "step"], F.concat(own, "path").alias("path"), *extra).withColumn("_up", F.col("at")))
        if level is not levels[0]:
            known = known.select("tree", "_up", "path", *extra)
    if len(levels) == 1:
        known = levels[0].drop("step").join(known, "tree")
    return known.drop("_up")


def manifest(records: DataFrame, group: str, order: list[str], arity: int = 3) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to records that have a ``leaf`` digest.

    ``path`` lists, from the leaf up, the digests before and after the node of each level; see
    :func:`folded` and :func:`proof`.  The group without a name comes first, the others by their bytes.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    packed = records.select(tree.alias("tree"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col("leaf").alias("node"),
                            F.struct(*[records[f"`{c}`"] for c in records.columns]).alias("record"))
    keys = [f"_o{i}" for i in range(len(order))]
    trees = grown(placed(packed, keys).drop(*keys), arity)
    names = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    top = grown(placed(names, ["name"]), arity)
    root = top[-1].select("node").first()
    start = top[-1].select("tree", F.array().cast("array<struct<before string, after string>>").alias("path"))
    subroots = handed_down(top, start, arity).select(F.col("name").alias("tree"), "path", F.col("node").alias("subroot"))
    return handed_down(trees, subroots, arity).select("record.*", "subroot", F.lit(root and root[0]).alias("root"), "path")


def proof(path: Column | str) -> Column:
    """SHA-256 of all digests that a path holds, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root to which a leaf digest leads along a path: the dataset's, if the row is unchanged."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
