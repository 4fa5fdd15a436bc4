"""Benchmark passages in documents, by a prefix-filtered set join with exact verification.

A window is a run of 13 consecutive words of a benchmark item, or the whole of a shorter
item.  A document that holds a window holds every short shingle of it, so one shingle is
enough to find it: the window's rarest, by counts over all documents.  Matches whose window
would reach over the ends of the document are dropped, and the rest are compared word by word.

Words are runs of digits, letters and characters beyond ASCII, with A to Z in lower case, and
are compared by 64-bit hashes.  Odd input: null texts have no words; items without words have
no windows; repeated documents are judged each, repeated items count once; input columns named
like a result are replaced; empty tables give an empty or clean result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolog.llm.tables import without, written

RESULTS = ("n_words", "n_hit", "items", "contaminated")
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 13
SHINGLE = 4


def word_hashes(text: Column) -> Column:
    """Hashes of the words in order; only words beyond ASCII need the slower letter-by-letter folding."""
    found = F.filter(F.split(F.coalesce(text, F.lit("")), SEPARATORS), lambda w: w != "")
    return F.transform(found, lambda w: F.xxhash64(
        F.when(F.length(w) == F.octet_length(w), F.lower(w)).otherwise(F.translate(w, UPPER, UPPER.lower()))))


def shingles(hashes: Column, size: int) -> Column:
    """Hash of every run of ``size`` words, in order."""
    return F.when(F.size(hashes) >= size, F.transform(F.sequence(F.lit(0), F.size(hashes) - size),
                                                      lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)])))


def windows_of(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """Each distinct window with its word hashes, its shingles and the items that have it."""
    words = F.col("words")
    length = F.least(F.lit(WINDOW), F.size(words))
    runs = (benchmark.select(F.col(item).cast("string").alias("item"), word_hashes(F.col(text)).alias("words")).where(F.size(words) > 0)
            .select("item", F.explode(F.transform(F.sequence(F.lit(1), F.size(words) - length + 1), lambda i: F.slice(words, i, length))).alias("window")))
    sizes = F.when(F.size("window") >= SHINGLE, shingles(F.col("window"), SHINGLE))
    for short in range(1, SHINGLE):
        sizes = sizes.when(F.size("window") == short, shingles(F.col("window"), short))
    return runs.groupBy("window").agg(F.collect_set("item").alias("items")).withColumn("shingles", sizes)


def shingled(documents: DataFrame, sizes: list[int], text: str) -> DataFrame:
    """One narrow row per shingle of each document: ``_key``, ``n``, ``at`` and ``shingle``."""
    hashed = documents.select("_key", word_hashes(F.col(text)).alias("words")).withColumn("n", F.size("words"))
    every = F.flatten(F.array(*[F.coalesce(F.transform(shingles(F.col("words"), s), lambda h, i: F.struct(i.alias("at"), h.alias("shingle"))),
                                           F.array().cast("array<struct<at:int,shingle:bigint>>")) for s in sizes]))
    return hashed.select("_key", "n", F.inline(every))


def find_benchmark(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text", percent: int = 5) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit`` (words inside a window), ``items`` and ``contaminated``:
    whether at least ``percent`` of its words are inside one."""
    documents = without(documents, set(RESULTS) - {key.lower(), text.lower()}).withColumn("_key", F.struct(key))
    windows = written(windows_of(benchmark, item, item_text), "benchmark-windows")
    sizes = [r[0] for r in windows.select(F.least(F.size("window"), F.lit(SHINGLE))).distinct().collect()] or [SHINGLE]  # at most four
    tokens = windows.select("window", F.posexplode("shingles").alias("offset", "shingle"))

    wanted = written(tokens.select("shingle").distinct(), "benchmark-shingles")
    counts = written(shingled(documents, sizes, text).join(wanted, "shingle").groupBy("shingle").count(), "shingle-counts")
    rarest = Window.partitionBy("window").orderBy("count", "shingle", "offset")
    # A shingle that no document holds rules its windows out.
    prefix = written(tokens.join(counts, "shingle", "left").withColumn("count", F.coalesce("count", F.lit(0)))
                     .withColumn("rank", F.row_number().over(rarest)).where("rank = 1 and count > 0")
                     .join(windows.select("window", "items"), "window").select("shingle", "offset", "window", "items"), "prefix-shingles")

    start = F.col("at") - F.col("offset")
    candidates = (shingled(documents, sizes, text).join(prefix, "shingle")
                  .where((start >= 0) & (start + F.size("window") <= F.col("n")))
                  .groupBy("_key").agg(F.collect_set(F.struct(start.alias("start"), "window", "items")).alias("_found")))

    words = F.col("_words")
    real = F.filter(F.coalesce("_found", F.expr("cast(array() as array<struct<start:int,window:array<bigint>,items:array<string>>>)")),
                    lambda c: F.slice(words, c["start"] + 1, F.size(c["window"])) == c["window"])
    covered = F.flatten(F.transform("_real", lambda c: F.sequence(c["start"], c["start"] + F.size(c["window"]) - 1)))
    return (documents.join(candidates, "_key", "left")
            .withColumn("_words", word_hashes(F.col(text))).withColumn("n_words", F.size(words).cast("long"))
            .withColumn("_real", real).withColumn("n_hit", F.size(F.array_distinct(covered)).cast("long"))
            .withColumn("items", F.array_sort(F.array_distinct(F.flatten(F.transform("_real", lambda c: c["items"])))))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))
            .drop("_key", "_found", "_words", "_real"))
