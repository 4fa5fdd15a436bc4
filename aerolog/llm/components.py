"""Connected components of a large graph by alternating large and small stars.

Each half-round links every node's neighbours to the smallest of them, so long chains
shorten by about half and nothing gathers a component in one place.  The smallest
neighbours are written between the steps; both sides of the following join are then plain
shuffles, which adaptive execution can split at nodes with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.tables import written


def _lowest(neighbours: DataFrame) -> DataFrame:
    return written(neighbours.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")), "star-centres")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    return both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    centres = _lowest(edges)
    return edges.join(centres, "a").select("b", "low").union(centres.select("a", "low")).toDF("a", "b").where("a != b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected(edges: DataFrame) -> DataFrame:
    """One row per node of ``edges`` (``a``, ``b``): ``node`` and ``component``, the smallest node it reaches.

    Nodes are their own component's centre unless listed, so centres have no row.
    Edges with a null end and loops are ignored.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where(F.col("a") != F.col("b")).distinct(), "edges")
    state = _state(edges)
    while True:
        edges = written(_small_star(_large_star(edges).distinct()), "edges")
        before, state = state, _state(edges)
        if state == before:
            return edges.toDF("node", "component")
