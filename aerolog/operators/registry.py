"""Node registry lookups and device replacement (remap)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.session import ensure_checkpoint_dir

DEFAULT_FLOOR = 3


def label_nodes(df: DataFrame, nodes: DataFrame, default_floor: int = DEFAULT_FLOOR) -> DataFrame:
    """Add ``node_lbl``, ``floor`` and ``known`` from the registry.

    A registered node keeps its label and floor exactly as written; an unknown
    node is labelled with its decimal id on ``default_floor``.  The registry
    is a dimension table: Spark broadcasts it while it is small enough.
    """
    reg = nodes.select("node", F.col("node_lbl").alias("_lbl"), F.col("floor").alias("_floor"), F.lit(True).alias("_known"))
    return (df.join(reg, "node", "left")
            .withColumn("node_lbl", F.coalesce(F.col("_lbl"), F.col("node").cast("string")))
            .withColumn("floor", F.coalesce(F.col("_floor"), F.lit(default_floor)).cast("int"))
            .withColumn("known", F.coalesce(F.col("_known"), F.lit(False)))
            .drop("_lbl", "_floor", "_known"))


def filter_nodes(readings: DataFrame, node_ids) -> DataFrame:
    """Keep the given nodes; a literal list reaches the Parquet scan as a pushed filter."""
    return readings.where(F.col("node").isin(list(node_ids)))


def remap_nodes(readings: DataFrame, remap: DataFrame) -> DataFrame:
    """Move replaced devices' rows to their replacement id, one hop; keeps ``original_node``."""
    moves = remap.select(F.col("old_node").alias("node"), "new_node")
    return (readings.withColumnRenamed("node", "original_node")
            .join(moves.withColumnRenamed("node", "original_node"), "original_node", "left")
            .withColumn("node", F.coalesce(F.col("new_node"), F.col("original_node")))
            .drop("new_node"))


def remap_closure(remap: DataFrame) -> DataFrame:
    """Follow replacement chains to each retired id's final id.

    Returns ``old_node, final_node, hops``.  Chains are resolved by pointer
    doubling: each round joins the table of jumps with itself, so a chain of
    length L needs about log2(L) rounds of distributed joins.  Each round is
    checkpointed: a self-join doubles the logical plan, so without cutting
    lineage the plan would grow exponentially with the rounds.  An id whose
    chain revisits an id (a cycle) gets a null ``final_node`` and ``hops``
    equal to the length of that cycle, found by doubling as well.
    """
    ensure_checkpoint_dir(remap.sparkSession)
    edges = remap.select(F.col("old_node").alias("x"), F.col("new_node").alias("p")).dropDuplicates(["x"])
    spark = remap.sparkSession
    n = edges.count()
    if n == 0:
        return spark.createDataFrame([], "old_node long, final_node long, hops int")
    olds = edges.select(F.col("x").alias("y"))
    # jump[x] = (p, d): p is d steps ahead of x; ``fin`` when p is not a retired id.
    jump = (edges.join(olds, edges.p == olds.y, "left")
            .select("x", "p", F.lit(1).cast("long").alias("d"), F.col("y").isNull().alias("fin")))
    for _ in range(n.bit_length() + 1):
        if jump.where(~F.col("fin")).isEmpty():
            break
        other = jump.select(F.col("x").alias("ox"), F.col("p").alias("op"), F.col("d").alias("od"),
                            F.col("fin").alias("ofin"))
        step = jump.join(other, (~jump.fin) & (jump.p == other.ox), "left")
        jump = step.select(
            "x",
            F.when(F.col("ox").isNotNull(), F.col("op")).otherwise(F.col("p")).alias("p"),
            F.when(F.col("ox").isNotNull(), F.col("d") + F.col("od")).otherwise(F.col("d")).alias("d"),
            F.when(F.col("ox").isNotNull(), F.col("ofin")).otherwise(F.col("fin")).alias("fin"),
        ).checkpoint(eager=True)
    finished = jump.where("fin").select(F.col("x").alias("old_node"), F.col("p").alias("final_node"),
                                        F.col("d").cast("int").alias("hops"))
    cyclic = jump.where(~F.col("fin")).select("x", F.col("p").alias("c"))
    if cyclic.isEmpty():
        return finished
    # After the doubling rounds every unfinished pointer sits on its cycle, and as x runs
    # over a cycle so does its pointer: the pointers are exactly the cycle members.  Label
    # each member with the smallest id on its cycle by doubling again (q = f^(2^r)(y),
    # m = min of y .. f^(2^r - 1)(y)); a cycle's length is the number of members sharing a label.
    members = cyclic.select(F.col("c").alias("y")).distinct()
    ring = (members.join(edges, members.y == edges.x)
            .select("y", F.col("p").alias("q"), F.col("y").alias("m")))
    for _ in range(n.bit_length() + 1):
        nxt = ring.select(F.col("y").alias("ny"), F.col("q").alias("nq"), F.col("m").alias("nm"))
        ring = (ring.join(nxt, ring.q == nxt.ny)
                .select("y", F.col("nq").alias("q"), F.least("m", "nm").alias("m"))).checkpoint(eager=True)
    sizes = ring.groupBy("m").agg(F.count(F.lit(1)).alias("len"))
    labelled = ring.join(sizes, "m").select("y", "len")
    cyc = (cyclic.join(labelled, cyclic.c == labelled.y)
           .select(F.col("x").alias("old_node"), F.lit(None).cast("long").alias("final_node"),
                   F.col("len").cast("int").alias("hops")))
    return finished.unionByName(cyc)


def current_nodes(df: DataFrame, remap: DataFrame) -> DataFrame:
    """Move each row's ``node`` to the end of its replacement chain; ids that run into a cycle stay."""
    moves = remap_closure(remap).where("final_node is not null").select(F.col("old_node").alias("node"), "final_node")
    return df.join(moves, "node", "left").withColumn("node", F.coalesce("final_node", "node")).drop("final_node")


def unregistered_nodes(readings: DataFrame, nodes: DataFrame, remap: DataFrame) -> DataFrame:
    """Nodes storing readings that the registry lacks, flagging retired (remapped) ids."""
    per_node = readings.groupBy("node").agg(
        F.count(F.lit(1)).alias("nb"), F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"))
    unknown = per_node.join(nodes.select("node"), "node", "left_anti")
    moves = remap.select(F.col("old_node").alias("node"), F.col("new_node").alias("replaced_by"))
    return (unknown.join(moves, "node", "left")
            .select("node", "nb", "first_at", "last_at",
                    F.col("replaced_by").isNotNull().alias("retired"), "replaced_by"))
