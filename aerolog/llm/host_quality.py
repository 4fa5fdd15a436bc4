"""Quality rules judged per document and per host.

Every text is measured whole.  A document fails by itself when it is too short or
repeats itself; a host fails when so many of its documents do that the share, shrunk
towards the share of all hosts by a beta prior fitted to them, passes a limit.

Odd input: a null text has no words and fails; a null host is a host of its own;
repeated rows are judged and returned each; an input column named like a result is
replaced by it; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.llm import words
from aerolog.llm.tables import without, written

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 5


def repeated(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys equal an earlier one of the same row, and which occur twice or more in it."""
    own = keys ^ words.mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return later, shared


def measure(part: words.Slice) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for every row of a slice."""
    rows = np.arange(len(part.bounds) - 1)
    found = words.runs(part)
    spaces = np.isin(part.data, words.SPACES)
    leads = (part.data & 0xC0) != 0x80
    symbols = np.isin(part.data, np.frombuffer(SYMBOLS, np.uint8))

    lines = words.runs(part, words.NEWLINE)
    line_row = np.repeat(rows, np.diff(lines.first))
    filled = np.searchsorted(found.starts, lines.ends) > np.searchsorted(found.starts, lines.starts)
    later, _ = repeated(lines.hashes, line_row)

    owner = np.repeat(rows, np.diff(found.first))
    windows = words.grams(found.hashes, WINDOW)
    whole = owner[:len(windows)] == owner[WINDOW - 1:]
    at = np.flatnonzero(whole)
    _, shared = repeated(windows[at], owner[at])
    change = np.zeros(len(owner) + WINDOW, np.int64)
    np.add.at(change, at[shared], 1)
    np.add.at(change, at[shared] + WINDOW, -1)
    return [np.diff(found.first), words.per_row(leads & ~spaces, part.bounds), words.per_row(symbols, part.bounds),
            words.per_row(later & filled, lines.first), words.per_row(np.cumsum(change)[:len(owner)] > 0, found.first)]


def measured(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the rule measures of each whole text."""
    rest = without(documents, MEASURES)
    if text not in rest.columns:
        raise ValueError(f"the text column cannot be named like a measure: {text}")
    schema = T.StructType([*rest.schema, *[T.StructField(m, T.LongType()) for m in MEASURES]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measure(part) for part in words.slices(batch.column(batch.schema.get_field_index(text)))]
            columns = [np.concatenate(x).astype(np.int64) for x in zip(*parts)] or [np.zeros(0, np.int64)] * len(MEASURES)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], [*batch.schema.names, *MEASURES])

    return rest.mapInArrow(run, schema)


def own_failure() -> F.Column:
    """A text fails by itself with under 10 words, or over a fifth of them in repeated 5-word windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def host_verdicts(judged: DataFrame, host: str, limit: float) -> DataFrame:
    """One row per host: documents, failures, the shrunk failure share and whether the host is rejected.

    The prior's mean is the share over all documents.  Its weight comes from how much
    hosts differ beyond what chance explains (method of moments): alike hosts are
    pulled together, and a host with few documents is never judged on those alone.
    """
    hosts = written(judged.groupBy(F.col(host).alias("host"))
                    .agg(F.count(F.lit(1)).alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures")), "host-failures")
    share = F.col("failures") / F.col("documents")
    total = hosts.agg(F.sum("documents").alias("n"), F.sum("failures").alias("f"), F.count(F.lit(1)).alias("hosts"),
                      F.sum(F.col("documents") * F.col("documents")).alias("squares"), F.sum(F.col("documents") * share * share).alias("spread")).first()
    n, hosts_n = total["n"] or 0, total["hosts"]
    mean = (total["f"] or 0) / n if n else 0.0
    chance = mean * (1 - mean)
    # Between-host variance by weighted moments; at 0 the hosts are alike and the prior outweighs any of them.
    between = 0.0
    if hosts_n > 1 and n * n > total["squares"]:
        between = max(0.0, (total["spread"] - n * mean * mean - (hosts_n - 1) * chance) / (n - total["squares"] / n))
    weight = min(max(chance / between - 1, 1.0), float(n)) if between and chance else float(n)
    shrunk = (F.col("failures") + F.lit(mean * weight)) / (F.col("documents") + F.lit(weight))
    return hosts.withColumn("host_failure_share", shrunk).withColumn("host_rejected", shrunk > limit)


def judge(documents: DataFrame, text: str = "text", host: str = "source", host_limit: float = 0.5) -> DataFrame:
    """``documents`` with the measures, ``base_failed``, ``host_failure_share`` and ``kept``."""
    results = ("base_failed", "host_failure_share", "kept")
    judged = measured(without(documents, results), text).withColumn("base_failed", own_failure())
    verdicts = host_verdicts(judged.select(host, "base_failed"), host, host_limit).select(
        F.struct("host").alias("_host"), F.col("host_failure_share"), F.col("host_rejected").alias("_rejected"))
    return (judged.withColumn("_host", F.struct(F.col(host).alias("host")))
            .join(verdicts, "_host", "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.col("_rejected"))
            .drop("_host", "_rejected"))
