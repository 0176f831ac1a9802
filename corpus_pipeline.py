"""Prepare a training corpus from a table of documents, stage by stage.

Each stage takes (spark, docs, root) and returns the documents it keeps; ``run``
writes every stage's result to the shared folder and hands the table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import decontamination, language_id, mixing, sharding, simhash
from rollbook.llm.common import free_name, read, stored, word_count
from rollbook.llm.jobs import source_weights

SHARDS = 40


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are in no language: null texts and texts without letters.

    Where no document names its language there is no profile to compare with, and
    every text with a letter stays.
    """
    profiles = language_id.fit_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_id.nearest_language(F.col("text"), profiles)["lang_pred"] != language_id.UNKNOWN)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_leaking(docs, read(spark, root, "benchmark")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target weights."""
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")),
                   "mixing-sizes")
    return mixing.mix(docs, mixing.mixing_plan(sizes, source_weights(), share=1.5, max_repeats=2.0))


def assign_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document one of ``SHARDS`` shards of near-equal size, as ``shard``
    (with an underscore if the table has a column of that name)."""
    name = free_name(docs, "shard")
    return sharding.with_shards(docs, SHARDS, into=name).select(*docs.columns, name)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` under ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
