"""Alerts for document files that miss their deadline, kept up as files land.

Time is event time: a deadline has passed once any delivery landed at or after it,
whoever sent it. So an alert needs no file from the school it is about, and schools
that never deliver get one too.

Each micro-batch logs the earliest good file per school semester and then only the
alerts that change: *open* (no file yet), *late* (settled by a file that landed after
the deadline), or *withdrawn* (a file from before the deadline was read late). All of
it depends on earliest times alone, so redeliveries and the order of arrival change
nothing, and a batch replayed after a stop rewrites its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.sources import archive, landing
from rollbook.streaming import tables
from rollbook.streaming.landing import FILES_PER_BATCH, KEY, landing_stream, run_batches

#: When the files of a school semester are due: (year, semester, deadline).
DEADLINES = [(2026, 1, "2026-04-01T00:00:00Z"), (2026, 2, "2026-10-01T00:00:00Z")]

_ARRIVALS = T.StructType([
    T.StructField("school_number", T.IntegerType()), T.StructField("year", T.IntegerType()),
    T.StructField("semester", T.IntegerType()), T.StructField("first_landed_at", T.TimestampType())])
_ALERTS = T.StructType([*_ARRIVALS.fields, T.StructField("deadline", T.TimestampType()),
                        T.StructField("status", T.StringType())])
_CLOCK = T.StructType([T.StructField("latest", T.TimestampType())])


def expected_files(runs: DataFrame, deadlines: list[tuple[int, int, str]]) -> DataFrame:
    """The school semesters that owe a file: schools with settings for the year."""
    due = F.array(*[F.struct(F.lit(y).alias("due_year"), F.lit(s).alias("semester"),
                             F.lit(t).cast("timestamp").alias("deadline")) for y, s, t in deadlines])
    return (runs.select("school_number", "year").distinct().select("school_number", "year", F.inline(due))
            .where("year = due_year").drop("due_year"))


def _latest(alerts: DataFrame) -> DataFrame:
    """The current state of every alert ever raised."""
    fields = ["deadline", "first_landed_at", "status"]
    return (alerts.groupBy(*KEY).agg(F.max_by(F.struct(*fields), "batch_id").alias("a"))
            .select(*KEY, *[f"a.{f}" for f in fields]))


def missing_delivery_alerts(spark: SparkSession, root: str, state: str,
                            deadlines: list[tuple[int, int, str]] = DEADLINES,
                            files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the landing table; return the open and late school semesters.

    ``state`` keeps the logs and the stream's progress: started again with it, the
    job goes on where it stopped. The log ``alerts`` in it has one row per change.
    """
    paths = {n: os.path.join(state, n) for n in ("arrivals", "alerts", "clock")}
    for name, schema in (("arrivals", _ARRIVALS), ("alerts", _ALERTS), ("clock", _CLOCK)):
        tables.init_log(spark, paths[name], schema)
    expected = expected_files(archive.read_table(spark, root, "school_runs"), deadlines)

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = landing.good_documents(landing.classify(landing.distinct_deliveries(batch)))
        tables.write_batch(good.groupBy(*KEY).agg(F.min("landed_at").alias("first_landed_at")),
                           paths["arrivals"], batch_id)
        tables.write_batch(batch.agg(F.max("landed_at").alias("latest")), paths["clock"], batch_id)
        upto = batch_id + 1
        clock = tables.read_log(spark, paths["clock"], before=upto).agg(F.max("latest")).first()[0]
        first = (tables.read_log(spark, paths["arrivals"], before=upto)
                 .groupBy(*KEY).agg(F.min("first_landed_at").alias("first_landed_at")))
        status = (F.when(F.col("first_landed_at").isNull(), "open")
                  .when(F.col("first_landed_at") >= F.col("deadline"), "late").otherwise("withdrawn"))
        before = _latest(tables.read_log(spark, paths["alerts"], before=batch_id)).select(
            *KEY, F.col("status").alias("_status"), F.col("first_landed_at").alias("_landed"))
        now = (expected.where(F.col("deadline") <= F.lit(clock)).join(first, KEY, "left")
               .withColumn("status", status).join(before, KEY, "left"))
        unchanged = F.col("status").eqNullSafe(F.col("_status")) & F.col("first_landed_at").eqNullSafe(F.col("_landed"))
        on_time = F.col("_status").isNull() & (F.col("status") == "withdrawn")
        tables.write_batch(now.where(~unchanged & ~on_time).select(*_ALERTS.names), paths["alerts"], batch_id)

    run_batches(landing_stream(spark, root, files_per_batch), handle, os.path.join(state, "_checkpoint"))
    return (_latest(tables.read_log(spark, paths["alerts"])).where("status != 'withdrawn'")
            .select(*KEY, "deadline", "first_landed_at"))
