"""Mix sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

Every source's target is its weight's share of the mix, at most a given multiple of what it
has; the excess goes to the others by weight.  The mix is dealt in blocks of equally many
tokens: each block goes to the source with the highest quotient target / (2 * blocks + 1).
A source's documents are shuffled by a seed, laid end to end, and its blocks are read from
the front, again from the start once all are used.

Odd input: null is a source of its own, after all others; texts without words take part with
size 0; repeated rows are separate supplies; input columns named like a result are replaced;
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolog.llm.tables import without, written

RESULTS = ("size", "source_size", "target", "taken", "mix_shard")
#: A source's shuffled order is split into so many parts, so that a large source spreads over the cluster.
CELLS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``); weights repeat in code-point order.

    Sources are filled in the order in which they reach their cap: one is capped when the
    level that the rest would share lies above its cap.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    cap = F.col("source_size") * most
    left = F.col("wanted") - F.coalesce(F.sum("cap").over(by_level), F.lit(0.0))
    open_weight = F.col("all_weight") - F.coalesce(F.sum("weight").over(by_level), F.lit(0.0))
    free = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    spent = F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(everything), F.lit(0.0))
    return (sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("cap", cap.cast("double")).withColumn("level", F.col("cap") / F.col("weight"))
            .withColumn("wanted", F.sum("source_size").over(everything) * share)
            .withColumn("all_weight", F.sum("weight").over(everything))
            .withColumn("capped", left > F.col("level") * open_weight)
            .withColumn("target", F.when(F.col("capped"), F.col("cap")).otherwise((F.col("wanted") - spent) * F.col("weight") / free))
            .select("source", "source_size", "target"))


def block_quotas(goals: DataFrame, block_tokens: int, n_shards: int) -> DataFrame:
    """Add ``quotas``: the blocks that each source has in the first 1, 2, ... ``n_shards`` shards.

    The method gives a source at least the whole blocks of its share of ``blocks - sources``
    and at most those of ``blocks + sources``.  Only the blocks between compete by quotient,
    at most four per source, however many blocks there are.
    """
    everything, one = Window.partitionBy(), Window.partitionBy("house")
    shares = (goals.withColumn("part", F.coalesce(F.col("target") / F.sum("target").over(everything), F.lit(0.0)))
              .withColumn("sources", F.count(F.lit(1)).over(everything))
              .withColumn("all_blocks", F.round(F.sum("target").over(everything) / block_tokens))
              .withColumn("house", F.explode(F.sequence(F.lit(1), F.lit(n_shards))))
              .withColumn("blocks", F.floor(F.col("all_blocks") * F.col("house") / n_shards))
              .withColumn("sure", F.greatest(F.lit(0), F.floor((F.col("blocks") - F.col("sources")) * F.col("part")) - 1)))
    highest = F.ceil((F.col("blocks") + F.col("sources")) * F.col("part")) + 1
    by_quotient = one.orderBy(F.desc("quotient"), F.col("source").asc_nulls_last(), "nth")
    rivals = (shares.withColumn("open", F.col("blocks") - F.sum("sure").over(one))
              .withColumn("nth", F.explode(F.sequence(F.col("sure"), highest)))
              .withColumn("quotient", F.col("part") / (2 * F.col("nth") + 1))
              .withColumn("won", (F.row_number().over(by_quotient) <= F.col("open")) & (F.col("quotient") > 0)))
    quotas = rivals.groupBy("source", "source_size", "target", "house").agg(
        (F.first("sure") + F.count(F.when(F.col("won"), 1))).alias("quota"))
    return quotas.groupBy("source", "source_size", "target").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("house", "quota"))), lambda x: x["quota"]).alias("quotas"))


def mix(documents: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 17,
        block_tokens: int = 16, n_shards: int = 16, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``documents`` with ``size``, ``source_size``, ``target``, ``taken`` and ``mix_shard``.

    ``taken`` counts the words that the mix takes from a document, repeats included; at a
    source's last block that can be part of it.  ``mix_shard`` is the shard of the mix that
    holds its first taken word.  Small blocks keep small sources near their targets, and the
    work does not depend on their number.
    """
    documents = without(documents, set(RESULTS) - {key.lower(), text.lower(), source.lower()})
    sized = (documents.withColumn("size", word_count(F.col(text)))
             .withColumn("_draw", F.xxhash64(F.lit(seed), F.col(key)))
             .withColumn("_cell", F.pmod("_draw", F.lit(CELLS))).withColumn("_source", F.struct(F.col(source).alias("source"))))
    cells = written(sized.groupBy("_source", "_cell").agg(F.sum("size").alias("cell_size")), "mix-cells")
    goals = targets(cells.groupBy("_source.source").agg(F.sum("cell_size").alias("source_size")), weights, share, most)
    quotas = written(block_quotas(goals, block_tokens, n_shards), "mix-quotas").withColumn("_source", F.struct("source")).drop("source")
    starts = written(cells.select("_source", "_cell", (F.sum("cell_size").over(Window.partitionBy("_source").orderBy("_cell")) - F.col("cell_size")).alias("_start"))
                     .join(quotas, "_source"), "mix-starts")
    in_cell = Window.partitionBy("_source", "_cell").orderBy("_draw", key, "size").rowsBetween(Window.unboundedPreceding, 0)
    supply = F.least(F.element_at("quotas", -1) * block_tokens, (F.col("source_size") * most).cast("long"))
    laid = (sized.withColumn("_end", F.sum("size").over(in_cell)).join(starts, ["_source", "_cell"])
            .withColumn("_begin", F.col("_start") + F.col("_end") - F.col("size")).withColumn("_supply", supply))
    rounds = F.expr("coalesce(_supply div nullif(source_size, 0), 0)")
    rest = F.greatest(F.lit(0), F.least(F.col("size"), F.col("_supply") - rounds * F.col("source_size") - F.col("_begin")))
    return (laid.withColumn("taken", (rounds * F.col("size") + rest).cast("long"))
            .withColumn("mix_shard", F.when(F.col("taken") > 0, F.size(F.filter("quotas", lambda q: q * block_tokens <= F.col("_begin")))))
            .select(*documents.columns, "size", "source_size", "target", "taken", "mix_shard"))


def copies(mixed: DataFrame) -> DataFrame:
    """The mix as whole documents: each as often as its taken words make up its size, rounded; wordless ones once."""
    times = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), times))).drop("_copy", *RESULTS)
