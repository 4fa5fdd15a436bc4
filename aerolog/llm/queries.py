"""Each training-data operator applied to a folder of tables, with its results as compact columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm import (decontaminate, fuzzy_passages, hilbert_shards, host_quality, language_scores, personal_data, secret_scan, shingle_join, source_mix,
                         token_counts, url_templates, whitening)
from aerolog.llm.tables import table


URL_RULES = [
    url_templates.Rule("allow", "com", "/"),
    url_templates.Rule("block", "example.com", "/en/"),
    url_templates.Rule("allow", "www.example.com", "/en/"),
    url_templates.Rule("block", "net", "/es/"),
    url_templates.Rule("block", "net", "/fr/"),
]


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-separated."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str, sure: str) -> Column:
    return F.size(F.filter(spans, lambda s: (s["kind"] == kind) & s[sure])).cast("long")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one, exact or slightly changed."""
    return fuzzy_passages.shared_passages(table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts along a curve over source, language and length."""
    text = F.coalesce("text", F.lit(""))
    narrow = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "source", "lang", "n_chars")
    placed = hilbert_shards.hilbert_shards(narrow, ["source", "lang", "n_chars"], 16, ["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_count_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and segmentation score of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents")).select("doc_id", "n_tokens", "score")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus takes from every document, sources weighing 5, 2, 1 in turn."""
    return source_mix.mix(table(spark, folder, "documents"), [5, 2, 1]).select(
        "doc_id", "size", "source_size", "target", "taken", "mix_shard")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path with the rule or path template that allows or blocks it."""
    judged = url_templates.judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "blocked_share")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shingle count and its group of near duplicates."""
    return shingle_join.near_duplicates(table(spark, folder, "documents"))


def personal_data_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the sure spans, and all spans."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    counts = [count_of(F.col("personal"), kind, "sure").alias(f"n_{kind}") for kind in personal_data.SURE]
    return found.select("doc_id", *counts, F.sha2(joined_spans(F.filter("personal", lambda s: s["sure"])), 256).alias("base_sha256"),
                        joined_spans(F.col("personal")).alias("spans"))


def secret_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per general rule, a digest of their spans, and all spans."""
    found = secret_scan.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    counts = [count_of(F.col("secrets"), rule.kind, "general").alias(f"n_{rule.kind}") for rule in secret_scan.RULES if rule.general]
    return found.select("doc_id", *counts, F.sha2(joined_spans(F.filter("secrets", lambda s: s["general"])), 256).alias("base_sha256"),
                        joined_spans(F.col("secrets")).alias("spans"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words hit, the items found, and whether the document is contaminated."""
    found = decontaminate.find_benchmark(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def quality_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document and whether it is kept, given its own failures and its source's."""
    judged = host_quality.judge(table(spark, folder, "documents").select("doc_id", "text", "source"))
    return judged.select("doc_id", *host_quality.MEASURES, "base_failed", "kept", "host_failure_share")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete embedding on its 32 strongest whitened components."""
    found = whitening.whiten(table(spark, folder, "embeddings"), "vec_id", "embedding", 32)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is by a model of nine tenths of them, and whether it was held out."""
    learn = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 10 != 0
    return language_scores.score_texts(table(spark, folder, "documents"), "doc_id", "text", learn).select(
        "doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
