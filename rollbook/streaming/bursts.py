"""Deliveries grouped into bursts: runs of files of one school without a long pause.

A school that sends a corrected file a few hours after the first is still at work; one
that goes quiet is done. Downstream jobs wait for the end of a burst.

Each micro-batch logs counts per school and stretch of time as long as the pause.
Deliveries of one stretch always belong to the same burst, so bursts are put together
from these few rows, however many files a school sends. A delivery that is read late
or out of order can extend a burst or join two; none is dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.functions import rules
from rollbook.streaming import landing, tables

PAUSE_HOURS = 48
READ_WITHIN_DAYS = 60       # deliveries are expected to be read this soon after they land

_STRETCHES = T.StructType([
    T.StructField("school_number", T.IntegerType()), T.StructField("stretch", T.LongType()),
    T.StructField("started_at", T.TimestampType()), T.StructField("ended_at", T.TimestampType()),
    T.StructField("files", T.LongType()), T.StructField("bytes", T.LongType())])


def _span(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy("school_number", *keys).agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("files").cast("long").alias("files"), F.sum("bytes").cast("long").alias("bytes"))


def joined_stretches(stretches: DataFrame, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """Bursts from counts per stretch: a new one starts after more than the pause."""
    in_order = Window.partitionBy("school_number").orderBy("stretch")
    quiet = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    starts = _span(stretches, "stretch").withColumn("starts", (quiet > pause_hours * 3_600_000_000).cast("int"))
    return _span(starts.withColumn("burst", F.coalesce(F.sum("starts").over(in_order), F.lit(0))), "burst")


def delivery_bursts(spark: SparkSession, root: str, state: str, pause_hours: int = PAUSE_HOURS,
                    files_per_batch: int = landing.FILES_PER_BATCH) -> DataFrame:
    """Stream the landing table; return one row per school and burst.

    ``settled`` says that no delivery that is read in time can change the burst any more.
    ``state`` keeps the logs and the stream's progress, so that a stopped job goes on.
    """
    log, seen = os.path.join(state, "stretches"), os.path.join(state, "deliveries")
    tables.init_log(spark, log, _STRETCHES)
    tables.init_log(spark, seen, landing.DELIVERIES)
    length = pause_hours * 3600

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = landing.new_deliveries(spark, batch, seen, batch_id).persist()
        tables.write_batch(_span(fresh.select(
            rules.school_number_from_path("path").alias("school_number"),
            F.floor(F.unix_seconds("landed_at") / length).alias("stretch"),
            F.col("landed_at").alias("started_at"), F.col("landed_at").alias("ended_at"),
            F.lit(1).alias("files"), F.col("size_bytes").alias("bytes")), "stretch"), log, batch_id)
        tables.write_batch(fresh.select("landing_id", "landed_at"), seen, batch_id)
        fresh.unpersist()

    landing.run_batches(landing.landing_stream(spark, root, files_per_batch), handle,
                        os.path.join(state, "_checkpoint"))
    stretches = tables.read_log(spark, log)
    latest = F.lit(stretches.agg(F.max(F.unix_seconds("ended_at"))).first()[0]).cast("long")
    open_until = F.unix_seconds("ended_at") + length + READ_WITHIN_DAYS * 86400
    return joined_stretches(stretches, pause_hours).select(
        "school_number", "started_at", "ended_at", "files", "bytes", (open_until < latest).alias("settled"))
