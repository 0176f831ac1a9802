"""Plain parquet tables that streaming jobs keep up to date.

Two kinds, both safe to re-run and to resume after a stop:

- *Batch logs*: each micro-batch writes its rows into its own folder
  ``<table>/batch_id=<n>``, overwriting that folder. A batch replayed after a
  crash rewrites exactly its own output, so nothing is lost or doubled.
- *Merged tables*: a copy-on-write merge. Updates are combined with the
  current rows of the partitions they touch, the winner per key is kept, and
  only those partitions are overwritten (dynamic partition overwrite). The
  combined rows are checkpointed first, so the write never reads the files it
  replaces. Merging the same updates twice gives the same table.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from rollbook.session import shared_root


def exists(spark: SparkSession, table: str) -> bool:
    """Whether a parquet table has been written at ``table``."""
    try:
        spark.read.parquet(table).schema
    except AnalysisException:
        return False
    return True


def batch_path(table: str, batch_id: int) -> str:
    return os.path.join(table, f"batch_id={batch_id}")


def init_log(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Create the log with an empty placeholder batch, so it can always be read."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(batch_path(table, -1))


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def read_log(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """All logged rows with their ``batch_id``; optionally only earlier batches."""
    rows = spark.read.parquet(table)
    return rows if before is None else rows.where(F.col("batch_id") < before)


def latest_rows(rows: DataFrame, touches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the latest batch that refreshed each key.

    ``touches`` lists (keys, batch_id) for every refresh, including refreshes
    that left no rows; ``rows`` holds the refreshed rows with their batch_id.
    """
    last = touches.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, [*keys, "batch_id"], "left_semi")


def merge_into(spark: SparkSession, table: str, updates: DataFrame, keys: Sequence[str],
               order: Sequence[Column], partition_by: Sequence[str],
               exists: bool) -> None:
    """Copy-on-write merge of ``updates`` into ``table``.

    Per key the first row by ``order`` wins among the current rows and the
    updates. Only partitions that receive updates are rewritten. ``partition_by`` is
    part of ``keys``: rows are dealt by it once, for choosing the winners and for the
    write, so that each partition is one file and not one per key.
    """
    shared_root(spark)
    if exists:
        touched = updates.select(*partition_by).distinct()
        current = spark.read.parquet(table).join(touched, list(partition_by), "left_semi")
        combined = current.unionByName(updates)
    else:
        combined = updates
    w = Window.partitionBy(*keys).orderBy(*order)
    winners = (combined.repartition(*partition_by).withColumn("_rn", F.row_number().over(w))
               .where(F.col("_rn") == 1).drop("_rn")
               .checkpoint(eager=True))
    (winners.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(table))
