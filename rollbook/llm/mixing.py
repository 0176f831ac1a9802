"""Mix sources to target weights by repeating whole documents.

The size of each source is one partial aggregate. From its target a source gets
a repetition rate; every document is taken floor(rate) times, plus once more if
a hash of its id falls below the fraction. Of ``SEEDS`` hash seeds each source
uses the one whose draw comes nearest to its target. Everything is SQL
functions; reruns take the same copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.common import stored

SEEDS = 32


def _extra(doc_id: Column, seed: Column, fraction: Column) -> Column:
    """1 with probability ``fraction``, decided by a hash of the id and the seed."""
    drawn = F.pmod(F.xxhash64(doc_id, seed), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (drawn < fraction).cast("long")


def target_sizes(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to (source, source_size, weight).

    ``share`` times the total size is split by weight; a source stops at
    ``max_repeats`` times its size and the others share the excess by weight,
    until none is above. In the order of size per weight the capped sources come
    first, so running sums give the level at which the rest shares.
    """
    total = Window.partitionBy()
    full = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (sources.withColumn("full", full)
              .withColumn("left_size", F.sum("source_size").over(total) * F.lit(float(share))
                          - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
              .withColumn("left_weight", F.sum("weight").over(total)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0)))
              .withColumn("level", F.col("left_size") / F.col("left_weight")))
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("full"), F.struct(
        F.col("full") / F.col("weight"), F.col("source").isNull(), "source", "level")))
    level = open_level.over(total)["level"]
    return (ranked.withColumn("target", F.least("full", F.coalesce(level * F.col("weight"), "full")))
            .select("source", "source_size", "weight", "target"))


def mixing_plan(sizes: DataFrame, weights: Column, share: float = 1.0,
                max_repeats: float = 2.0, id_column: str = "doc_id") -> DataFrame:
    """One row per source: source_size, target, rate and the chosen seed.

    ``sizes`` has the id, ``source`` and ``size`` of every document; ``weights``
    is a column over ``source_rank``, the source's position (from 0) by code
    point with null last. A source without words has target and rate 0.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = by_source.withColumn("source_rank", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = stored(target_sizes(ranked.withColumn("weight", weights).drop("source_rank"),
                                  share, max_repeats).withColumn("rate", rate), "mixing-targets")
    fraction = F.col("rate") - F.floor("rate")
    drawn = joined(sizes, targets).groupBy("source").agg(*[
        F.sum(F.col("size") * _extra(F.col(id_column), F.lit(s), fraction)).alias(f"s{s}")
        for s in range(SEEDS)])
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    nearest = reduce(F.least, [F.struct(F.abs(F.col(f"s{s}") - wanted).alias("off"),
                                        F.lit(s).alias("seed")) for s in range(SEEDS)])
    return stored(joined(drawn, targets).withColumn("seed", nearest["seed"])
                  .select("source", "source_size", "target", "rate", "seed"), "mixing-plan")


def joined(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Give each row its source's columns; null sources match each other."""
    right = plan.withColumnRenamed("source", "__source")
    return rows.join(right, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")


def copies(doc_id: Column, rate: Column, seed: Column) -> Column:
    """How often a document is taken at its source's rate."""
    whole = F.floor(rate).cast("long")
    return whole + _extra(doc_id, seed, rate - whole)


def mix(docs: DataFrame, plan: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The mixed corpus: every document as often as its source's plan takes it,
    with the columns of ``docs`` unchanged. An empty table stays empty."""
    narrow = plan.select("source", F.col("rate").alias("__rate"), F.col("seed").alias("__seed"))
    times = copies(F.col(id_column), F.col("__rate"), F.col("__seed")).cast("int")
    return (joined(docs, narrow)
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(1), times)))
            .select(*docs.columns))
