"""From raw documents to training shards, as five stages over whole tables.

Each stage takes (spark, documents, folder of tables) and returns the documents it keeps.
``run`` writes every stage's result and reads it back before the next, so a stage that fails
can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm import decontaminate, hilbert_shards, host_quality, shingle_join, source_mix
from aerolog.llm.tables import table, written


NEEDED = ("doc_id", "text", "lang", "source", "n_chars")


def packed(docs: DataFrame) -> DataFrame:
    """The columns that stages read, and all others in one, where no result can take their names."""
    return docs.select(*NEEDED, F.struct(F.lit(0).alias("_"), *[docs[f"`{c}`"] for c in docs.columns if c not in NEEDED]).alias("_others"))


def unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(c) if c in NEEDED else F.col("_others")[c].alias(c) for c in columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, by themselves or by their source."""
    return unpacked(host_quality.judge(packed(docs)).where("kept"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return shingle_join.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    judged = decontaminate.find_benchmark(packed(docs), table(spark, folder, "benchmark"))
    return unpacked(judged.where("not contaminated"), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin out documents so that the sources meet their target weights."""
    return unpacked(source_mix.copies(source_mix.mix(packed(docs), [5, 2, 1])), docs.columns)


def cut_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in 16 equal shards, alike ones together."""
    return hilbert_shards.hilbert_shards(docs, ["source", "lang", "n_chars"], 16, ["doc_id"])


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
