"""Passages that documents share, word for word or with small changes.

1. Seeds: of every 16 consecutive runs of 8 words the one with the smallest hash.  Any 23
   words that two documents share hold a common seed, and a shared passage of 50 has two.
2. Each seed is joined to the first document that has it, so a passage in a thousand
   documents gives a thousand matches and not a million.  That document may hold only part
   of the passage, so runs of the least reported length are joined to their first holder too,
   and seeds of short pieces also to the last document before that has them.
3. The matches of two documents are chained: both positions rise, and words skipped between
   matches cost a little.  Fenwick trees over the places in the other document give each
   match its best predecessor.
4. Chains are aligned word by word, between their matches and outwards from their ends, and
   stay when enough words agree.  Others are cut at their wide gaps and the parts judged alone.

Odd input: null, empty and short texts share nothing; rows that repeat a document id count as
one document; repetitions within a document are not reported; an empty table gives an empty
result.  Exact copies are reported as one passage that spans the text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolog.llm.tables import written
from aerolog.llm.words import grams, mix, power_tables, runs, slices

SEED_WORDS, SEED_WINDOW = 8, 16
REACH = SEED_WORDS + SEED_WINDOW - 1
#: Words that a chain may skip in one place, and what a matched word is worth in skipped ones.
MOST_SKIPPED, WORD_WORTH = 60, 10
FARTHEST = MOST_SKIPPED + SEED_WORDS


def lowest(hashes: np.ndarray) -> np.ndarray:
    """Place of the smallest hash (the last of equals) of every window; fewer hashes make one window."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes[::-1], min(SEED_WINDOW, len(hashes)))
    return (len(hashes) - 1 - (np.arange(len(views)) + views.argmin(axis=1)))[::-1]


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Places of the smallest hashes of all windows."""
    return np.unique(lowest(hashes))


def shared_runs(words: np.ndarray, shared: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words that another document may hold, and the place of a seed near each one's middle.

    ``shared`` has the places of seeds that other documents have.  Windows within a run have
    the same seeds wherever the run occurs, so one seed of its own rules the run out.  Of runs
    that overlap an equal one, as in a word said a thousand times, only the first counts.
    """
    picks = lowest(grams(words, SEED_WORDS))
    own = np.ones(len(words) + 1, bool)
    own[shared[shared < len(words)]] = False
    before = np.concatenate([[0], np.cumsum(own[picks])])
    windows = size - REACH + 1
    at = np.flatnonzero(before[windows:] == before[:-windows]) if len(words) >= size else np.zeros(0, np.int64)
    up, down = power_tables(len(words))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up, dtype=np.uint64)])
    hashes = mix((total[at + size] - total[at]) * down[at])
    order = np.argsort(hashes, kind="stable")
    again = (np.diff(at[order]) < size) & (hashes[order][1:] == hashes[order][:-1])
    first = np.ones(len(at), bool)
    first[order[1:][again]] = False
    return hashes[first], picks[at[first] + windows // 2]


def seeds(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``seed``, ``doc`` and the word number ``at``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for part in slices(batch.column(1)):
                found, own = runs(part), []
                for row, (start, end) in enumerate(zip(found.first[:-1], found.first[1:])):
                    hashes = grams(found.hashes[start:end], SEED_WORDS)
                    at = winnow(hashes)
                    own.append((hashes[at], np.full(len(at), keys[part.first_row + row], np.int64), at))
                columns = [np.concatenate(x) for x in zip(*own)]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0].view(np.int64)), pa.array(columns[1]), pa.array(columns[2].astype(np.int32))],
                                                 ["seed", "doc", "at"])

    return documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), text).mapInArrow(run, "seed long, doc long, at int")


def with_first(found: DataFrame, key: str) -> DataFrame:
    """Add the first document and place of each key as ``source`` and ``source_at``, those of the row before, and its ``last`` document.

    One shuffle of narrow rows; those of a key in very many documents spill to disk.
    """
    rows = Window.partitionBy(key).orderBy("doc", "at")
    everything = rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return found.select(key, "doc", "at", F.first("doc").over(everything).alias("source"), F.first("at").over(everything).alias("source_at"),
                        F.lag("doc").over(rows).alias("before"), F.lag("at").over(rows).alias("before_at"), F.last("doc").over(everything).alias("last"))


def whole_matches(held: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """``doc``, ``source``, ``at`` and ``source_at`` for every run of ``size`` words and the first document that holds all of it.

    ``held`` has the places (``doc``, ``at``) of shared seeds, ``texts`` has ``doc`` and ``text``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, shared = batch.column(0).to_numpy(), batch.column(2)
            for part in slices(batch.column(1)):
                found, own = runs(part), []
                for row, (start, end) in enumerate(zip(found.first[:-1], found.first[1:]), part.first_row):
                    hashes, at = shared_runs(found.hashes[start:end], shared[row].values.to_numpy(), size)
                    own.append((hashes, np.full(len(at), docs[row], np.int64), at))
                columns = [np.concatenate(x) for x in zip(*own)]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0].view(np.int64)), pa.array(columns[1]), pa.array(columns[2].astype(np.int32))],
                                                 ["run", "doc", "at"])

    places = held.groupBy("doc").agg(F.collect_list("at").alias("shared"))
    found = texts.join(places.hint("merge"), "doc").select("doc", "text", "shared").mapInArrow(run, "run long, doc long, at int")
    return with_first(found, "run").where("doc != source").select("doc", "source", "at", "source_at")


def short_pieces(held: DataFrame, min_words: int) -> DataFrame:
    """Matches with the last document before, for seeds whose first holder shares too few words around them to give a passage.

    A changed passage falls into pieces, and each piece may occur first in another document.
    """
    near = Window.partitionBy("doc", "source").orderBy("at").rangeBetween(-FARTHEST, FARTHEST)
    alone = held.withColumn("extent", F.max("at").over(near) - F.min("at").over(near)).where(F.col("extent") < min_words - SEED_WORDS)
    return alone.where("before not in (doc, source)").select("doc", F.col("before").alias("source"), "at", F.col("before_at").alias("source_at"))


class NearestBest:
    """The highest entry among places ``y - FARTHEST`` to ``y - 1``.

    Every stretch of ``FARTHEST`` places has two Fenwick trees of maxima, one from each end.
    What lies before ``y`` is the front of its own stretch and the back of the one before.
    """

    def __init__(self) -> None:
        self.fronts: dict[int, list] = {}
        self.backs: dict[int, list] = {}

    def add(self, y: int, entry: tuple[int, int]) -> None:
        stretch, place = divmod(y, FARTHEST)
        for trees, at in ((self.fronts, place + 1), (self.backs, FARTHEST - place)):
            tree = trees.setdefault(stretch, [NOTHING] * (FARTHEST + 1))
            while at <= FARTHEST:
                tree[at] = max(tree[at], entry)
                at += at & -at

    def before(self, y: int) -> tuple[int, int]:
        stretch, place = divmod(y, FARTHEST)
        best = NOTHING
        for tree, at in ((self.fronts.get(stretch), place), (self.backs.get(stretch - 1), FARTHEST - place)):
            while tree and at:
                best = max(best, tree[at])
                at -= at & -at
        return best


NOTHING = (-1, -1)


def best_chains(matches: list[tuple[int, int]], whole: set[tuple[int, int]] = frozenset()) -> list[list[tuple[int, int]]]:
    """Split the matches (place here, place there) of two documents into chains, best first.

    The score of a chain ending in a match is its own words plus the best earlier chain less
    the skipped words.  Only matches within the permitted gap are looked at, so a long passage
    further up never hides the nearer matches of a later one.  Matches are taken in stretches of
    that gap: those of the stretch before are added from its end, while the places that ask for
    them fall, and those of the same stretch as they come.  A match stays alone only if it is in
    ``whole``.
    """
    matches = sorted(set(matches), key=lambda m: (m[0], -m[1]))  # equal places here never follow each other
    own = SEED_WORDS * WORD_WORTH
    score, before = [own] * len(matches), [-1] * len(matches)

    def entry(j: int) -> tuple[int, int]:
        return score[j] + sum(matches[j]), j

    earlier, begin = range(0), 0
    while begin < len(matches):
        stretch = matches[begin][0] // FARTHEST
        end = bisect_left(matches, (stretch + 1) * FARTHEST, begin, key=lambda m: m[0])
        best, left = [NOTHING] * (end - begin), list(earlier)
        if left and matches[left[0]][0] // FARTHEST == stretch - 1:
            tree = NearestBest()
            for i in reversed(range(begin, end)):
                while left and matches[left[-1]][0] >= matches[i][0] - FARTHEST:
                    j = left.pop()
                    tree.add(matches[j][1], entry(j))
                best[i - begin] = tree.before(matches[i][1])
        tree = NearestBest()
        for i in range(begin, end):
            x, y = matches[i]
            value, j = max(best[i - begin], tree.before(y))
            if value > x + y:
                score[i], before[i] = own + value - x - y, j
            tree.add(y, entry(i))
        earlier, begin = range(begin, end), end
    used, chains = set(), []
    for i in sorted(range(len(matches)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(matches[i])
            i = before[i]
        if len(chain) > 1 or chain and chain[0] in whole:
            chains.append(chain[::-1])
    return chains


def common_words(a: list, b: list) -> int:
    """Length of the longest common subsequence of two short runs of words."""
    row = [0] * (len(b) + 1)
    for x in a:
        corner = 0
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], corner + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def align(here: list, there: list, chain: list[tuple[int, int]]) -> tuple[int, int, int, int, int]:
    """Start and end of the passage in both documents, and how many of its words agree."""
    x, y = chain[0]
    start = next((i for i in range(min(x, y)) if here[x - 1 - i] != there[y - 1 - i]), min(x, y))
    first, end_x, end_y, same = (x - start, y - start), x, y, start
    for x, y in chain:
        if x < end_x or y < end_y:
            continue  # inside what has agreed already
        same += common_words(here[end_x:x], there[end_y:y])
        n = next((i for i in range(min(len(here) - x, len(there) - y)) if here[x + i] != there[y + i]), min(len(here) - x, len(there) - y))
        same, end_x, end_y = same + n, x + n, y + n
    return first[0], end_x, first[1], end_y, same


def passages(here: list, there: list, chain: list[tuple[int, int]], min_words: int, min_share: float, widest: int = FARTHEST) -> list[tuple[int, int, int, int, int]]:
    """The alignment of a chain if enough words agree, else those of its parts between gaps of over half the width."""
    found = align(here, there, chain)
    if found[4] < min_words:
        return []
    if found[4] >= min_share * max(found[1] - found[0], found[3] - found[2]):
        return [found]
    widest //= 2
    if widest < SEED_WINDOW:
        return []
    cuts = [i for i in range(1, len(chain)) if max(chain[i][0] - chain[i - 1][0], chain[i][1] - chain[i - 1][1]) > widest]
    return [p for a, b in zip([0, *cuts], [*cuts, len(chain)]) for p in passages(here, there, chain[a:b], min_words, min_share, widest)]


def shared_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50, min_share: float = 0.75) -> DataFrame:
    """One row per passage: document, ``start`` and ``end`` in words, the same in the first document that has it, and ``same_words``."""
    # The joined tables grow with the corpus, hence merge joins at every size and never a broadcast.
    texts = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).where("text is not null")
    found = seeds(documents, key, text)
    held = written(with_first(found, "seed").where("source < last").drop("seed", "last"), "seed-places")
    size = max(min_words, REACH)
    room = max(REACH, (size - REACH + 1) // 2 + SEED_WINDOW)  # from a run's middle seed to its ends
    matches = (held.where("doc != source").select("doc", "source", "at", "source_at").union(short_pieces(held, size)).withColumn("whole", F.lit(False))
               .union(whole_matches(held, texts, size).withColumn("whole", F.lit(True))))
    pairs = (matches.groupBy("doc", "source").agg(F.collect_set(F.struct("at", "source_at", "whole")).alias("matches"))
             .where((F.size("matches") > 1) | F.col("matches")[0]["whole"]))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"doc": r["doc"], "source": r["source"], "chain": [{"x": x, "y": y} for x, y in chain]} for r in batch.to_pylist()
                    for chain in best_chains([(m["at"], m["source_at"]) for m in r["matches"]], {(m["at"], m["source_at"]) for m in r["matches"] if m["whole"]})]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc", pa.int64()), ("source", pa.int64()), ("chain", pa.list_(pa.struct([("x", pa.int32()), ("y", pa.int32())])))]))

    chains = written(pairs.mapInArrow(chain, "doc long, source long, chain array<struct<x:int,y:int>>"), "chains")
    chains = chains.withColumn("number", F.xxhash64("doc", "source", "chain"))

    def side(doc: str, place: str) -> DataFrame:
        """Where each chain lies in one of its documents, with room to grow at both ends."""
        start = F.greatest(F.lit(0), F.col("chain")[0][place] - room)
        return chains.select(F.col(doc).alias("doc"), "number", F.lit(place).alias("side"), start.alias("start"),
                             (F.element_at("chain", -1)[place] + SEED_WORDS + room - start).alias("length"))

    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    cut = (side("doc", "x").union(side("source", "y")).join(texts.hint("merge"), "doc")
           .select("number", "side", "start", F.slice(words, F.col("start") + 1, F.col("length")).alias("words")))
    sides = written(cut.groupBy("number", "side").agg(F.max(F.struct("words", "start")).alias("cut")), "passages")
    here, there = (sides.where(F.col("side") == s).select("number", F.col("cut").alias(name)) for s, name in (("x", "here"), ("y", "there")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "end", "source_id", "source_start", "source_end", "same_words"]
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                x, y = r["here"]["start"], r["there"]["start"]
                chain = [(m["x"] - x, m["y"] - y) for m in r["chain"]]
                rows += [(r["doc"], a + x, b + x, r["source"], c + y, d + y, same)
                         for a, b, c, d, same in passages(r["here"]["words"], r["there"]["words"], chain, min_words, min_share)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(len(names))], names)

    return (chains.join(here, "number").join(there, "number").select("doc", "source", "chain", "here", "there")
            .mapInArrow(compare, "doc_id long, start long, end long, source_id long, source_start long, source_end long, same_words long").distinct())
