"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents are linked when their sets of 5-word shingles have a Jaccard similarity of at
least 0.75.  Every link is confirmed by exact set intersection; groups are what links reach.

1. Documents with equal sets form a class, and only its smallest id goes on.
2. Classes that share a min-hash key form a cluster.  With 48 keys of 4 hashes, a pair at
   exactly 0.75 shares none with a chance of 1 in 80 million, and a closer pair less.
3. A cluster is cut into tiles by set size: sizes in a ratio below 0.75 cannot be linked.
   In a tile, a hashed bitmap of each set bounds every overlap from above, and only pairs
   that pass the bound and are not connected yet are intersected.
4. Clusters beyond one tile are first linked within tiles, then between one leader of each
   group found, so that many near copies soon become one group.  What stays apart is then
   compared with everything else in its cluster, two blocks of documents at a time, so no
   link is lost and no task holds a whole cluster.

Odd input: texts without words have an empty set and no links; fewer than five words make
one shingle; rows with a null id stay alone; rows that share an id are judged by their own
texts; input columns named like a result are replaced; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolog.llm.components import connected
from aerolog.llm.tables import written
from aerolog.llm.words import Slice, grams, mix, runs, slices

SHINGLE = 5
PERCENT = 75
KEYS, HASHES_PER_KEY = 48, 4
#: Bytes of text in one tile, or in each of two blocks that meet; keeps a task's memory flat whatever the cluster's size.
TILE_BYTES = 8 << 20


def shingle_sets(part: Slice) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every row."""
    found = runs(part, fold_case=True)
    sets = []
    for start, end in zip(found.first[:-1], found.first[1:]):
        n = end - start
        sets.append(np.unique(grams(found.hashes[start:end], min(SHINGLE, n))) if n else np.zeros(0, np.uint64))
    return sets


def min_hash_keys(shingles: np.ndarray) -> np.ndarray:
    """Band keys of a set: hashes of ``HASHES_PER_KEY`` minima each."""
    seeds = mix(np.arange(1, 2 * KEYS * HASHES_PER_KEY + 1, dtype=np.uint64))
    flips, factors = seeds[::2], seeds[1::2] | np.uint64(1)
    low = np.full(len(flips), ~np.uint64(0))
    for at in range(0, len(shingles), 1024):
        np.minimum(low, ((shingles[at:at + 1024, None] ^ flips) * factors).min(axis=0), out=low)
    key = np.arange(KEYS, dtype=np.uint64)
    for i in range(HASHES_PER_KEY):
        key = mix(key + low[i::HASHES_PER_KEY])
    return key.view(np.int64)


def signatures(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``doc``, ``n_shingles``, two hashes of the whole set, its band keys, and the text's ``bytes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for part in slices(batch.column(1)) for s in shingle_sets(part)]
            whole = [(int(s.sum().view(np.int64)), int(mix(s).sum().view(np.int64))) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([w[0] for w in whole], pa.int64()),
                 pa.array([w[1] for w in whole], pa.int64()), pa.array([min_hash_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                 pc.binary_length(batch.column(1)).cast(pa.int64())],
                ["doc", "n_shingles", "set_a", "set_b", "keys", "bytes"])

    return documents.select(F.col(key).cast("long"), text).mapInArrow(run, "doc long, n_shingles long, set_a long, set_b long, keys array<long>, bytes long")


def link(sets: list[np.ndarray], labels: np.ndarray) -> list[int]:
    """For every set, the first one of its group: equal labels are connected from the start, then exact links."""
    _, parent = np.unique(labels, return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    bits = 1 << max(9, int(2 * sizes.max()).bit_length())
    maps = np.zeros((len(sets), bits // 8), np.uint8)
    for own, s in zip(maps, sets):
        flags = np.zeros(bits, np.uint8)
        flags[(s >> np.uint64(20)) & np.uint64(bits - 1)] = 1
        own[:] = np.packbits(flags)
    maps = maps.view(np.uint64)
    for i, own in enumerate(sets):
        others = np.flatnonzero((parent != parent[i]) & (np.arange(len(sets)) > i)
                                & (100 * np.minimum(sizes, len(own)) >= PERCENT * np.maximum(sizes, len(own))))
        for at in range(0, len(others), 512):
            some = others[at:at + 512]
            # Bits that only one of the two has are members that only it has.
            missing = np.bitwise_count(maps[i] & ~maps[some]).sum(axis=1, dtype=np.int64)
            foreign = np.bitwise_count(maps[some] & ~maps[i]).sum(axis=1, dtype=np.int64)
            most = np.minimum(len(own) - missing, sizes[some] - foreign)
            for j in some[100 * most >= PERCENT * (len(own) + sizes[some] - most)].tolist():
                if parent[j] != parent[i]:
                    both = int((sets[j][np.minimum(np.searchsorted(sets[j], own), len(sets[j]) - 1)] == own).sum())
                    if 100 * both >= PERCENT * (len(own) + len(sets[j]) - both):
                        parent[parent == parent[j]] = parent[i]
    first: dict[int, int] = {}
    return [first.setdefault(p, i) for i, p in enumerate(parent.tolist())]


def link_tiles(tiles: DataFrame, texts: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) between connected documents of each ``tile``; rows have ``doc`` and ``label``.

    Texts join only here, so everything before moves narrow rows.  What is joined grows with
    the corpus, hence a merge join at every size and never a broadcast.
    """
    def close(rows: list[pd.DataFrame]) -> pd.DataFrame:
        group = pd.concat(rows) if len(rows) > 1 else rows[0]
        group = group[~group["doc"].duplicated() | ~group["text"].duplicated()]
        sets = [s for part in slices(pa.array(group["text"], pa.large_string())) for s in shingle_sets(part)]
        docs = group["doc"].to_numpy()
        return pd.DataFrame({"a": docs, "b": docs[link(sets, group["label"].to_numpy())]}).query("a != b")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_rows: list[pd.DataFrame] = []  # rows of the last tile, which may go on in the next batch
        for batch in batches:
            edges = []
            for tile, rows in batch.groupby("tile", sort=False):
                if open_rows and open_rows[0]["tile"].iat[0] != tile:
                    edges.append(close(open_rows))
                    open_rows = []
                open_rows.append(rows)
            if edges:
                yield pd.concat(edges)
        if open_rows:
            yield close(open_rows)

    return written(tiles.select("tile", "doc", "label").join(texts.hint("merge"), "doc").repartition("tile").sortWithinPartitions("tile", "doc")
                   .mapInPandas(run, "a long, b long"), "links")


def banded(members: DataFrame) -> DataFrame:
    """Every document in its band of set sizes and the next one, where it meets all sizes it can be linked with.

    Adds ``tiles``: how many tiles the documents of that cluster and band need.  Bands
    without a pair, or with documents of the band below only, are left out.
    """
    own = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100 / PERCENT)) + 1e-9)
    rows = members.withColumn("own", own).withColumn("band", F.explode(F.array(own, own + 1)))
    need = rows.groupBy("cluster", "band").agg(
        F.sum("bytes").alias("need"), F.count(F.lit(1)).alias("docs"), F.max("own").alias("top")).where("docs > 1 and top = band")
    need = written(need.select("cluster", "band", F.ceil(F.col("need") / TILE_BYTES).alias("tiles")), "tile-needs")
    return rows.join(need, ["cluster", "band"])


def dealt(rows: DataFrame) -> DataFrame:
    """Each document in one tile of its band."""
    return rows.withColumn("tile", F.xxhash64("cluster", "band", F.pmod(F.xxhash64("doc"), "tiles")))


def paired(rows: DataFrame) -> DataFrame:
    """Each document in one tile for every other block of its band, so that all pairs meet but those within the ``largest`` group.

    Blocks from 0 to ``apart`` - 1 hold the documents outside the largest group, the others that group.
    """
    inside = F.col("label") == F.col("largest")

    def blocks(which: Column) -> Column:
        return F.ceil(F.coalesce(F.sum(F.when(which, F.col("bytes"))), F.lit(0)) / TILE_BYTES)

    needs = written(rows.groupBy("cluster", "band").agg(blocks(~inside).alias("apart"), blocks(inside).alias("together")).where("apart > 0"), "block-needs")
    block = F.when(inside, F.col("apart") + F.pmod(F.xxhash64("doc"), "together")).otherwise(F.pmod(F.xxhash64("doc"), "apart"))
    last = F.when(inside, F.col("apart")).otherwise(F.col("apart") + F.col("together")) - 1
    others = F.filter(F.sequence(F.lit(0).cast("long"), last), lambda other: (other != F.col("block")) | (F.col("apart") + F.col("together") == 1))
    return (rows.join(needs, ["cluster", "band"]).withColumn("block", block).withColumn("other", F.explode(others))
            .withColumn("tile", F.xxhash64("cluster", "band", F.least("block", "other"), F.greatest("block", "other"))))


def groups_of(links: list[DataFrame]) -> DataFrame:
    return connected(reduce(DataFrame.union, links))


def labelled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Set ``label`` to the group found so far."""
    return (members.drop("label").join(groups.toDF("doc", "label"), "doc", "left")
            .withColumn("label", F.coalesce("label", "doc")))


def link_clusters(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Components over the exact links within clusters; ``members`` has cluster, doc, n_shingles and bytes."""
    rows = written(banded(members.withColumn("label", F.col("doc"))), "tiles")
    links = [link_tiles(dealt(rows), texts)]
    groups = groups_of(links)
    large = rows.where("tiles > 1").select("cluster").distinct()
    if large.isEmpty():
        return groups
    inside = written(members.join(large, "cluster"), "large-clusters")
    texts = written(texts.join(inside.select("doc").distinct(), "doc"), "large-cluster-texts")
    active, shrinking = inside, True
    while shrinking:
        # One leader per group and size stands for the rest, as long as that leaves clearly fewer.
        size = F.floor(F.log2(F.col("n_shingles").cast("double")))
        leaders = labelled(active, groups).groupBy("cluster", "label", size.alias("size")).agg(F.min("doc").alias("doc"))
        fewer = written(active.join(leaders.select("cluster", "doc"), ["cluster", "doc"]), "leaders")
        shrinking = 2 * fewer.count() < active.count()
        active = fewer
        if shrinking:
            links.append(link_tiles(dealt(banded(labelled(active, groups))), texts))
            groups = groups_of(links)
    # Documents of a cluster's largest group need not meet each other again.
    inside = written(labelled(inside, groups), "large-cluster-groups")
    largest = (inside.groupBy("cluster", "label").count().groupBy("cluster")
               .agg(F.max_by("label", F.struct("count", "label")).alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1"))
    rows = banded(inside.join(written(largest, "largest-groups"), "cluster"))
    links.append(link_tiles(paired(rows), texts))
    return groups_of(links)


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_shingles`` and ``component_id``, the smallest key that links reach."""
    signed = written(signatures(documents, key, text), "signatures")
    classes = written(signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc").alias("first")), "classes")
    firsts = signed.join(classes, ["set_a", "set_b"]).where("doc = first")
    keyed = firsts.select("doc", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high").select("key", "low")
    clusters = connected(keyed.join(written(shared, "shared-keys").hint("merge"), "key").select(F.col("doc").alias("a"), F.col("low").alias("b")))
    clusters = clusters.union(clusters.select("component", "component").distinct()).toDF("doc", "cluster")
    members = written(firsts.select("doc", "n_shingles", "bytes").distinct().join(clusters, "doc"), "clusters")
    groups = link_clusters(members, documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")))
    return (signed.join(classes, ["set_a", "set_b"], "left")
            .join(groups.toDF("first", "component"), "first", "left")
            .select(F.col("doc").alias(key), "n_shingles", F.coalesce("component", "first", "doc").alias("component_id")))


def keep_one(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest key stays."""
    groups = near_duplicates(documents, key, text).where(F.col(key) != F.col("component_id")).select(key).distinct()
    return documents.join(groups.hint("merge"), key, "left_anti").dropDuplicates([key, text])
