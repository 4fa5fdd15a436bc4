"""How likely every text is, by a language model trained on the table's own learning texts.

Texts are lower-cased (A to Z) and cut into words and one end.  A plain base score takes every word by
itself, from its count in all learning texts.  The model's score takes each subword of a public
vocabulary given those before it (see :mod:`aerolog.llm.attention_lm`).

Documents are packed into chunks of bounded size, in which every word is spelled once and stands by its
number.  Word counts of the chunks meet by ranges of words and return to their chunk as lists, so neither the corpus'
vocabulary nor a frequent word gathers anywhere.  The model starts from the counts of all neighbouring subwords.  Every task then
trains it on its own texts, and the tasks' weights are averaged, in a few rounds.  Each round takes other windows, and
together they take every window of the learning texts once.

Null texts are empty: their only token is the end.  Without learning texts all words are equally likely.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from aerolog.llm import attention_lm as lm
from aerolog.llm import matrix_sums, words
from aerolog.llm.tables import written
from aerolog.session import arrow_batches_of

CHUNK_BYTES, SCAN_BYTES = 4 << 20, 1 << 20
ROUNDS = 2
CHUNKS_A_RANGE = 4
TEXTS_BYTES = 1 << 20
PACKED = ("chunk long, learns array<boolean>, lengths array<int>, at array<int>, words array<long>, times array<int>, "
          "n_pieces array<int>, pieces array<int>")


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Subwords and their ids from a rank file, by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


class Speller:
    """Subword ids of words, each with the space before it."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("words", pat_str=" [^ ]+", mergeable_ranks=ranks, special_tokens={})
        self.opens = np.zeros(max(ranks.values()) + 1, bool)
        self.opens[[rank for piece, rank in ranks.items() if piece.startswith(b" ")]] = True

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids every word has, and all ids, for words that lie in ``data`` between these bounds."""
        sizes = ends - starts + 1
        passed = np.cumsum(sizes) - sizes
        spelled = data[np.maximum(np.arange(sizes.sum()) + np.repeat(starts - passed - 1, sizes), 0)] if len(sizes) else data[:0]
        spelled[passed] = ord(" ")
        text = spelled.tobytes().lower().decode("utf-8", "replace")
        ids = np.array(self.encoding.encode_ordinary(text), np.int32)
        return np.diff(np.r_[np.flatnonzero(self.opens[ids]), len(ids)]), ids


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values in order, a place of each, and for every place the number of its value; faster than a stable sort."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    at = np.empty(len(values), np.int64)
    at[order] = np.cumsum(new) - 1
    return ordered[new], order[new], at


def packed(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Chunks of documents (key, whether to learn from it, text), one row each."""
    chunk, *lasting = StructType.fromDDL(PACKED)
    lasting.append(StructField("keys", ArrayType(documents.schema[0].dataType)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell, number = Speller(ranks), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in words.slices(batch.column(2), CHUNK_BYTES):
                rows = len(part.bounds) - 1
                hashes, starts, ends, lengths = [], [], [], []
                for piece in words.slices(batch.column(2).slice(part.first_row, rows), SCAN_BYTES):
                    runs = words.runs(piece, fold_case=True)
                    hashes.append(runs.hashes)
                    starts.append(runs.starts + part.bounds[piece.first_row])
                    ends.append(runs.ends + part.bounds[piece.first_row])
                    lengths.append(np.diff(runs.first))
                starts, ends, lengths = (np.concatenate(x) for x in (starts, ends, lengths))
                vocabulary, some, at = distinct(np.concatenate(hashes))
                n_pieces, pieces = spell(part.data, starts[some], ends[some])
                learns = batch.column(1).slice(part.first_row, rows)
                times = np.bincount(at[np.repeat(learns.to_numpy(zero_copy_only=False), lengths)], minlength=len(vocabulary))
                small = {"lengths": lengths, "at": at, "times": times, "n_pieces": n_pieces, "pieces": pieces}
                lists = {"keys": batch.column(0).slice(part.first_row, rows), "learns": learns, "words": pa.array(vocabulary.view(np.int64)),
                         **{name: pa.array(values.astype(np.int32)) for name, values in small.items()}}
                yield pa.RecordBatch.from_arrays([pa.array([number]), *[pa.ListArray.from_arrays([0, len(lists[f.name])], lists[f.name]) for f in lasting]],
                                                 ["chunk", *[f.name for f in lasting]])
                number += 1

    return written(documents.mapInArrow(pack, StructType([chunk, *lasting])), "packed-texts")


class Texts(NamedTuple):
    """Consecutive documents of a chunk: their places, all subword ids with an end after each document, and how many each has."""
    rows: slice
    ids: np.ndarray
    lengths: np.ndarray


def texts_of(row: dict[str, np.ndarray], end: int) -> Iterator[Texts]:
    """All documents of a chunk, some at a time."""
    offsets = np.cumsum(row["n_pieces"]) - row["n_pieces"]
    bounds = np.r_[0, np.cumsum(row["lengths"])]
    start = 0
    while start < len(row["lengths"]):
        stop = min(max(start + 1, int(np.searchsorted(bounds, bounds[start] + TEXTS_BYTES // 8, "right")) - 1), len(row["lengths"]))
        at = row["at"][bounds[start]:bounds[stop]]
        sizes = row["n_pieces"][at]
        passed = np.r_[0, np.cumsum(sizes)]
        steps = np.ones(passed[-1], np.int64)  # from one subword's place in the spelling to the next one's
        steps[passed[:-1]] = np.diff(offsets[at], prepend=0)
        steps[passed[1:-1]] -= sizes[:-1] - 1
        lengths = np.diff(passed[bounds[start:stop + 1] - bounds[start]]) + 1
        ids, inside = np.full(lengths.sum(), end, row["pieces"].dtype), np.ones(lengths.sum(), bool)
        inside[np.cumsum(lengths) - 1] = False
        ids[inside] = row["pieces"][np.cumsum(steps)]
        yield Texts(slice(start, stop), ids, lengths)
        start = stop


def learnt(row: dict[str, np.ndarray], symbols: lm.Symbols) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Symbols and lengths of a chunk's learning texts, some texts at a time."""
    for texts in texts_of(row, len(symbols.of) - 1):
        learns = row["learns"][texts.rows].astype(bool)
        if learns.any():
            yield symbols.of[texts.ids[np.repeat(learns, texts.lengths)]], texts.lengths[learns]


def unpacked(batches: Iterator[pa.RecordBatch] | list[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Chunks as arrays by column."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: column.slice(i, 1).flatten().to_numpy(zero_copy_only=False) for name, column in zip(batch.schema.names, batch.columns)
                   if pa.types.is_list(column.type) and name != "keys"}


def piece_counts(chunks: DataFrame, size: int) -> np.ndarray:
    """How often every subword occurs in all learning texts; the end is the last."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for row in unpacked(batches):
            total += np.bincount(row["pieces"], np.repeat(row["times"], row["n_pieces"]), size)
            total[-1] += row["learns"].sum()
        yield matrix_sums.as_rows(np.resize(total, (-(-size // 64), 64)))

    found = matrix_sums.summed(chunks.select("learns", "times", "n_pieces", "pieces").mapInArrow(count, matrix_sums.SCHEMA))
    return np.zeros(size) if found is None else found.ravel()[:size]


def pair_counts(chunks: DataFrame, symbols: lm.Symbols) -> np.ndarray:
    """How often every symbol comes after each other one in all learning texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(lm.SYMBOLS ** 2)
        for row in unpacked(batches):
            own = [told for told, _ in learnt(row, symbols)]
            if own:
                told = np.concatenate(own)
                before = np.roll(told, 1)  # an end stands before every text
                total += np.bincount(before * lm.SYMBOLS + told, minlength=lm.SYMBOLS ** 2)
        yield matrix_sums.as_rows(total.reshape(-1, 64))

    found = matrix_sums.summed(chunks.mapInArrow(count, matrix_sums.SCHEMA))
    return np.zeros((lm.SYMBOLS, lm.SYMBOLS)) if found is None else found.reshape(lm.SYMBOLS, -1)


def learning_windows(row: dict[str, np.ndarray], symbols: lm.Symbols, turn: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The windows of a chunk's learning texts that belong to a round, some texts at a time."""
    passed = turn
    for told, lengths in learnt(row, symbols):
        yield lm.windows(told, lengths, -passed % ROUNDS, ROUNDS)
        passed += int((-(-lengths // lm.STRIDE)).sum())


def train(chunks: DataFrame, symbols: lm.Symbols) -> lm.Weights:
    """The model, trained by all tasks on their own chunks and averaged after every round by windows seen."""
    chunks = chunks.select("learns", "lengths", "at", "n_pieces", "pieces")
    weights = lm.fresh(pair_counts(chunks, symbols))
    for turn in range(ROUNDS):
        def learn(batches: Iterator[pa.RecordBatch], start: lm.Weights = weights, turn: int = turn) -> Iterator[pa.RecordBatch]:
            seen = 0

            def counted() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                nonlocal seen
                for row in unpacked(batches):
                    for inputs, told in learning_windows(row, symbols, turn):
                        seen += len(told)
                        yield inputs, told

            found = lm.trained(start, lm.batches(counted()))
            flat = np.concatenate([[1.0], *[found[name].ravel() for name in sorted(found)]]) * seen
            yield matrix_sums.as_rows(np.resize(flat, (-(-len(flat) // 64), 64)))

        total = matrix_sums.summed(chunks.mapInArrow(learn, matrix_sums.SCHEMA))
        if total is None or not total[0, 0]:
            break
        mean, at, averaged = total.ravel() / total[0, 0], 1, {}
        for name in sorted(weights):
            averaged[name] = mean[at:at + weights[name].size].reshape(weights[name].shape).astype(np.float32)
            at += weights[name].size
        weights = averaged
    return weights


def word_totals(chunks: DataFrame) -> DataFrame:
    """For the words of every chunk their counts in all learning texts, in the order of the chunk's words.

    Words are dealt by ranges of their hash, at least one for every ``CHUNKS_A_RANGE`` chunks, so what meets in a range does not grow
    with the table.  A chunk's words are sorted by hash: its ranges, one after the other, hold the totals of all its words.  ``own`` is how
    many distinct learnt words a range has, told by one row of each range.
    """
    bits = max(chunks.count() // CHUNKS_A_RANGE, 16).bit_length()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, words_of, times in zip(*(batch.column(name) for name in ("chunk", "words", "times"))):
                found = words_of.values
                ranges = (found.to_numpy().view(np.uint64) >> np.uint64(64 - bits)).astype(np.int32)
                starts = np.flatnonzero(np.diff(ranges, prepend=-1))
                bounds = pa.array(np.r_[starts, len(ranges)].astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(ranges[starts]), pa.array(np.full(len(starts), chunk.as_py())),
                                                  pa.ListArray.from_arrays(bounds, found), pa.ListArray.from_arrays(bounds, times.values)],
                                                 ["range", "chunk", "words", "times"])

    def add(rows: pa.Table) -> pa.Table:
        lists = rows.column("words").combine_chunks()
        vocabulary, at = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        total = np.bincount(at, rows.column("times").combine_chunks().flatten().to_numpy(), len(vocabulary)).astype(np.int64)
        bounds = np.r_[0, np.cumsum(lists.value_lengths().to_numpy())].astype(np.int32)
        own = np.zeros(len(lists), np.int64)
        own[0] = np.count_nonzero(total)
        return pa.table([rows.column("range"), rows.column("chunk"), pa.ListArray.from_arrays(bounds, pa.array(total[at])), own],
                        ["range", "chunk", "totals", "own"])

    dealt = chunks.select("chunk", "words", "times").mapInArrow(deal, "range int, chunk long, words array<long>, times array<int>")
    return written(dealt.groupBy("range").applyInArrow(add, "range int, chunk long, totals array<long>, own long"), "word-totals")


def model_scores(chunks: DataFrame, symbols: lm.Symbols, weights: lm.Weights) -> DataFrame:
    """The log10 probability of every text of a chunk by the model, in one row for each chunk."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, row in zip(batch.column(0), unpacked([batch])):
                found = np.zeros(len(row["lengths"]))
                for part in texts_of(row, len(symbols.of) - 1):
                    chances = lm.log_chances(weights, *lm.windows(symbols.of[part.ids], part.lengths))
                    counts = -(-part.lengths // lm.STRIDE)
                    shares = np.add.reduceat(symbols.share[part.ids], np.cumsum(part.lengths) - part.lengths)
                    found[part.rows] = (np.add.reduceat(chances, np.cumsum(counts) - counts) + shares) / np.log(10)
                yield pa.RecordBatch.from_arrays([pa.array([chunk.as_py()]), pa.ListArray.from_arrays([0, len(found)], pa.array(found))], ["chunk", "scores"])

    own = chunks.select("chunk", "lengths", "at", "n_pieces", "pieces")
    return written(own.mapInArrow(score, "chunk long, scores array<double>"), "model-scores")


def score_texts(documents: DataFrame, key: str, text: str, learn: Column, ranks_path: str | None = None) -> DataFrame:
    """Every document's base score and model score, both log10 probabilities of its whole text.

    ``learn`` tells whose texts to learn from.  Columns: the key, ``learns``, ``n_tokens``, ``n_known`` (tokens that learning texts have),
    ``train_tokens`` (all of these texts), ``base_score`` and ``score``.
    """
    ranks = load_ranks(ranks_path)
    chunks = packed(documents.select(key, F.coalesce(learn, F.lit(False)), text), ranks)
    with arrow_batches_of(documents.sparkSession, CHUNK_BYTES):
        symbols = lm.symbols_from(piece_counts(chunks, max(ranks.values()) + 2))
        scores = model_scores(chunks, symbols, train(chunks, symbols))
        totals = word_totals(chunks)
    texts, n = (x or 0 for x in chunks.select(F.sum(F.size(F.filter("learns", lambda x: x))), F.sum(F.aggregate("times", F.lit(0).cast("long"), lambda a, b: a + b))).first())
    n, distinct = n + texts, (totals.agg(F.sum("own")).first()[0] or 0) + (texts > 0)
    unit = np.log10(n + 0.1 * (distinct + 1))
    schema = StructType([StructField(key, documents.schema[key].dataType),
                         *StructType.fromDDL("learns boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")])

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        (row,) = unpacked(left.combine_chunks().to_batches())
        counts = right.sort_by("range").column("totals").combine_chunks().flatten().to_numpy()
        rows, lengths = len(row["lengths"]), row["lengths"]
        of = np.repeat(np.arange(rows), lengths)
        own = counts[row["at"]]
        base = np.bincount(of, np.log10(own + 0.1), rows) + np.log10(texts + 0.1) - (lengths + 1) * unit
        known = np.bincount(of, own > 0, rows).astype(np.int64) + (texts > 0)
        return pa.table([left.column("keys").combine_chunks().flatten(), row["learns"], lengths.astype(np.int64) + 1, known, np.full(rows, n), base, row["scores"]],
                        schema.names)

    counted = chunks.select("chunk", "keys", "learns", "lengths", "at").join(scores, "chunk")
    return counted.groupBy("chunk").cogroup(totals.select("chunk", "range", "totals").groupBy("chunk")).applyInArrow(score, schema)
