"""Streaming jobs over the landing folder.

Delivered files are read with Structured Streaming from the folder of the
landing table (``readStream`` of parquet with a file-name filter). Delivery
is at least once, so every job first drops redelivered copies: within a
micro-batch by ``landing_id``, and across batches and restarts by an anti-join
with the deliveries already logged. Copies share ``landed_at``, so only the part
of the log from the batch's own time range is read, and a delivery of any age is
kept. Each micro-batch writes into its own batch folder
(see ``streaming.tables``) and the query keeps its progress in a checkpoint,
so a stopped job resumes without losing or doubling a delivery.

Results are read back from the written tables once the stream has consumed
everything available (``trigger(availableNow=True)``).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.functions import rules
from rollbook.plans import classes as C
from rollbook.plans import enrolments as E
from rollbook.schemas import ARRAYS, DOCUMENT, SY
from rollbook.sources import archive, landing
from rollbook.streaming import tables

KEY = ["school_number", "year", "semester"]

#: A delivery is late when it lands more than this after the file changed.
LATE_AFTER_MICROS = 2 * 24 * 3600 * 1_000_000

#: How long after their event time deliveries are expected to be read.
ARRIVE_WITHIN = "60 days"

#: New files of the landing table that one micro-batch may take.
FILES_PER_BATCH = 1000


def landing_stream(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The landing table of ``root`` as a stream of delivery rows.

    The table may be a folder of parquet files (new files are picked up as
    they arrive) or a single parquet file (streamed from its folder through a
    file-name filter).
    """
    path = os.path.join(root, "tfx_landing.parquet")
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))
    reader = (spark.readStream.schema(batch.schema)
              .option("maxFilesPerTrigger", files_per_batch))
    if single:
        return (reader.option("pathGlobFilter", os.path.basename(path))
                .parquet(os.path.dirname(path)))
    return reader.parquet(path)


def utc_date(ts: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


DELIVERIES = T.StructType([T.StructField("landing_id", T.LongType()),
                           T.StructField("landed_at", T.TimestampType())])


def new_deliveries(spark: SparkSession, batch: DataFrame, log: str, batch_id: int) -> DataFrame:
    """The batch's deliveries, once each, that no earlier batch has logged."""
    span = batch.agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
    first, last = (F.lit(t) for t in span.first())
    seen = (tables.read_log(spark, log, before=batch_id)
            .where(F.col("landed_at").between(first, last)).select("landing_id"))
    return landing.distinct_deliveries(batch).join(seen, "landing_id", "left_anti")


def _document_schema() -> T.StructType:
    fields = [T.StructField("school_number", T.IntegerType()),
              T.StructField("year", T.IntegerType()),
              T.StructField("semester", T.IntegerType()),
              T.StructField("doc_id", T.LongType()),
              T.StructField("landing_id", T.LongType()),
              T.StructField("file_modified", T.TimestampType()),
              T.StructField("landed_at", T.TimestampType())]
    return T.StructType(fields + DOCUMENT.fields)


_QUARANTINE_SCHEMA = T.StructType([
    T.StructField("landing_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("landed_at", T.TimestampType())])


def ingest(spark: SparkSession, root: str, state: str) -> dict[str, str]:
    """Stream the landing table into three logged tables under ``state``:
    ``deliveries`` (ids seen), ``quarantine`` (rejected, with reason) and
    ``documents`` (good files, parsed, with school, year and semester)."""
    paths = {n: os.path.join(state, n) for n in ("deliveries", "quarantine", "documents")}
    for name, schema in (("deliveries", DELIVERIES), ("quarantine", _QUARANTINE_SCHEMA),
                         ("documents", _document_schema())):
        tables.init_log(spark, paths[name], schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = landing.classify(new_deliveries(spark, batch, paths["deliveries"], batch_id))
        fresh = fresh.persist()
        tables.write_batch(landing.good_documents(fresh), paths["documents"], batch_id)
        tables.write_batch(landing.quarantine(fresh), paths["quarantine"], batch_id)
        tables.write_batch(fresh.select("landing_id", "landed_at"), paths["deliveries"], batch_id)
        fresh.unpersist()

    run_batches(landing_stream(spark, root), handle, os.path.join(state, "_checkpoint"))
    return paths


def landed_documents(spark: SparkSession, documents_table: str) -> DataFrame:
    """The newest good landed document per school semester."""
    docs = tables.read_log(spark, documents_table).drop("batch_id")
    return landing.newest_per_semester(docs)


def landing_ingest(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Ingest the landing folder; return the newest good file per school
    semester with its array counts."""
    paths = ingest(spark, root, state)
    return landing.array_counts(landed_documents(spark, paths["documents"]))


def landing_quarantine(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the quarantine table of the whole landing table and return it."""
    deliveries = landing.distinct_deliveries(archive.read_table(spark, root, "tfx_landing"))
    landing.quarantine(landing.classify(deliveries)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# --- arrivals per day ---------------------------------------------------------------

_ARRIVAL_SCHEMA = T.StructType([
    T.StructField("school_number", T.IntegerType()), T.StructField("day", T.DateType()),
    T.StructField("files", T.LongType()), T.StructField("bytes", T.LongType()),
    T.StructField("late", T.LongType())])


def landing_arrivals_by_day(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Deliveries, bytes and late deliveries per school and landing day.

    Each micro-batch logs its partial counts; the table is their sum, so a
    delivery that lands after its day was first reported is still counted. The
    watermark states how late deliveries are read at most; none is dropped for it,
    since the counts are kept in the log and not in the stream's own state.
    """
    counts_log = os.path.join(state, "arrival_counts")
    seen_log = os.path.join(state, "deliveries")
    tables.init_log(spark, counts_log, _ARRIVAL_SCHEMA)
    tables.init_log(spark, seen_log, DELIVERIES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_deliveries(spark, batch, seen_log, batch_id).persist()
        late = F.unix_micros("landed_at") - F.unix_micros("file_modified") > LATE_AFTER_MICROS
        partial = (fresh.groupBy(rules.school_number_from_path("path").alias("school_number"),
                                 utc_date("landed_at").alias("day"))
                   .agg(F.count(F.lit(1)).alias("files"),
                        F.sum("size_bytes").alias("bytes"),
                        F.count(F.when(late, F.lit(1))).alias("late")))
        tables.write_batch(partial, counts_log, batch_id)
        tables.write_batch(fresh.select("landing_id", "landed_at"), seen_log, batch_id)
        fresh.unpersist()

    run_batches(landing_stream(spark, root).withWatermark("landed_at", ARRIVE_WITHIN), handle, os.path.join(state, "_checkpoint"))
    return (tables.read_log(spark, counts_log)
            .groupBy("school_number", "day")
            .agg(*[F.sum(c).cast("long").alias(c) for c in ("files", "bytes", "late")]))


# --- conflict alerts ----------------------------------------------------------------

_ALERT_SCHEMA = T.StructType([
    T.StructField("school_number", T.IntegerType()), T.StructField("year", T.IntegerType()),
    T.StructField("semester", T.IntegerType()), T.StructField("class_code", T.StringType()),
    T.StructField("n_classes", T.LongType())])

_TOUCH_SCHEMA = T.StructType([
    T.StructField("school_number", T.IntegerType()), T.StructField("year", T.IntegerType()),
    T.StructField("semester", T.IntegerType())])


def shared_codes(docs: DataFrame) -> DataFrame:
    """Class codes on two or more ClassNames elements of each document."""
    return (docs.select(*KEY, F.explode("ClassNames").alias("c"))
            .where(F.col("c.Code").isNotNull())
            .groupBy(*KEY, F.col("c.Code").alias("class_code"))
            .agg(F.count(F.lit(1)).alias("n_classes"))
            .where(F.col("n_classes") >= 2))


_VERSION_SCHEMA = T.StructType([
    T.StructField("school_number", T.IntegerType()), T.StructField("year", T.IntegerType()),
    T.StructField("semester", T.IntegerType()), T.StructField("landing_id", T.LongType()),
    T.StructField("file_modified", T.TimestampType())])


def streaming_conflict_alerts(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Shared-class-code alerts of the newest good file per school semester,
    refreshed whenever a newer file replaces an older one.

    State is a small version log (school semester, landing id, modified time)
    of the file behind the current alerts. Each micro-batch keeps its own
    newest file per school semester only where it is newer than the logged
    version, computes that file's alerts, and logs alerts, the refreshed keys
    and the new versions; documents of earlier batches are never re-read.
    """
    paths = {n: os.path.join(state, n) for n in ("deliveries", "versions", "alerts", "touches")}
    tables.init_log(spark, paths["deliveries"], DELIVERIES)
    tables.init_log(spark, paths["versions"], _VERSION_SCHEMA)
    tables.init_log(spark, paths["alerts"], _ALERT_SCHEMA)
    tables.init_log(spark, paths["touches"], _TOUCH_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = landing.classify(new_deliveries(spark, batch, paths["deliveries"], batch_id))
        fresh = fresh.persist()
        candidates = landing.newest_per_semester(landing.good_documents(fresh))
        known = (tables.read_log(spark, paths["versions"], before=batch_id)
                 .groupBy(*KEY)
                 .agg(F.max(F.struct("file_modified", "landing_id")).alias("_known")))
        newer = (candidates.join(known, KEY, "left")
                 .where(F.col("_known").isNull()
                        | (F.struct("file_modified", "landing_id") > F.col("_known")))
                 .drop("_known")
                 .persist())
        tables.write_batch(shared_codes(newer), paths["alerts"], batch_id)
        tables.write_batch(newer.select(*KEY), paths["touches"], batch_id)
        tables.write_batch(newer.select(*KEY, "landing_id", "file_modified"),
                           paths["versions"], batch_id)
        tables.write_batch(fresh.select("landing_id", "landed_at"), paths["deliveries"], batch_id)
        newer.unpersist()
        fresh.unpersist()

    run_batches(landing_stream(spark, root), handle, os.path.join(state, "_checkpoint"))
    rows = tables.read_log(spark, paths["alerts"])
    touches = tables.read_log(spark, paths["touches"])
    return tables.latest_rows(rows, touches, KEY).drop("batch_id")


# --- document merge and export refresh ---------------------------------------------------

#: Version order of the merged document table: later version first; on equal
#: time the landed file wins; then the larger source id.
def _version_order() -> list:
    return [F.col("version_time").desc(),
            F.when(F.col("origin") == "landing", 0).otherwise(1).asc(),
            F.col("source_id").desc()]


def archive_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current archive documents as versions of the document table."""
    return archive.current_document_rows(archive.read_table(spark, root, "timetable_docs")).select(
        *KEY, F.lit("archive").alias("origin"), F.col("doc_id").alias("source_id"),
        F.col("uploaded_at").alias("version_time"), *ARRAYS)


def landed_versions(good: DataFrame) -> DataFrame:
    return good.select(*KEY, F.lit("landing").alias("origin"),
                       F.col("landing_id").alias("source_id"),
                       F.col("file_modified").alias("version_time"), *ARRAYS)


def merge_documents(spark: SparkSession, table: str, versions: DataFrame, exists: bool) -> None:
    """Merge document versions into the document table (newest per school
    semester wins), rewriting only the touched schools' partitions."""
    tables.merge_into(spark, table, versions, KEY, _version_order(), ["school_number"], exists)


def document_upsert(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Merge the archive's current documents, then the good landed files,
    into a document table keyed by school semester; return its version keys."""
    table = os.path.join(state, "documents")
    merge_documents(spark, table, archive_versions(spark, root),
                    exists=tables.exists(spark, table))
    deliveries = landing.distinct_deliveries(archive.read_table(spark, root, "tfx_landing"))
    good = landing.good_documents(landing.classify(deliveries))
    merge_documents(spark, table, landed_versions(good), exists=True)
    return spark.read.parquet(table).select(*KEY, "origin", "source_id", "version_time")


def _as_docs(versions: DataFrame) -> DataFrame:
    """Document-table rows in the shape the export jobs take (DOC + arrays)."""
    return versions.select(*KEY, F.col("source_id").alias("doc_id"), *ARRAYS)


def write_exports(docs: DataFrame, logs: dict[str, str], batch_id: int) -> None:
    """Log the enrolment, class and teacher exports of ``docs`` as one batch. Each is
    derived from the one before as written, so enrolments are found only once."""
    def written(name: str, rows: DataFrame) -> DataFrame:
        tables.write_batch(rows, logs[name], batch_id)
        return docs.sparkSession.read.schema(rows.schema).parquet(tables.batch_path(logs[name], batch_id))

    enrolments = written("enrolments", E.enrolment_export(docs))
    classes = written("classes", C.class_export(docs, enrolments))
    written("teachers", C.teacher_export(docs, classes))


def streaming_export_refresh(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Keep the enrolment, class and teacher exports current as files land.

    The exports start from the archive's current documents. Each micro-batch
    merges its good files into the document table, finds the school years
    where a landed file became the winner, recomputes the three exports for
    those school years only and logs them; other school years keep their rows.
    Returns, per school year refreshed by a landed file, the row counts of the
    refreshed tables.
    """
    docs_table = os.path.join(state, "documents")
    logs = {n: os.path.join(state, n) for n in ("enrolments", "classes", "teachers")}
    touches_log = os.path.join(state, "touches")
    seen_log = os.path.join(state, "deliveries")

    if not tables.exists(spark, touches_log):
        # First start: documents and exports from the archive. A restart finds
        # the state in place and only resumes the stream.
        merge_documents(spark, docs_table, archive_versions(spark, root), exists=False)
        write_exports(_as_docs(spark.read.parquet(docs_table)), logs, -1)
        tables.init_log(spark, seen_log, DELIVERIES)
        tables.write_batch(spark.read.parquet(docs_table).select(*SY).distinct(),
                           touches_log, -1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = landing.classify(new_deliveries(spark, batch, seen_log, batch_id)).persist()
        good = landing.good_documents(fresh)
        merge_documents(spark, docs_table, landed_versions(good), exists=True)
        current = spark.read.parquet(docs_table)
        won = (current.where(F.col("origin") == "landing")
               .join(good.select(F.col("landing_id").alias("source_id")), "source_id",
                     "left_semi")
               .select(*SY).distinct())
        # At most one small key per file of the batch, against whole documents.
        write_exports(_as_docs(current.join(F.broadcast(won), SY, "left_semi")), logs, batch_id)
        tables.write_batch(won, touches_log, batch_id)
        tables.write_batch(fresh.select("landing_id", "landed_at"), seen_log, batch_id)
        fresh.unpersist()

    run_batches(landing_stream(spark, root), handle, os.path.join(state, "_checkpoint"))

    touches = tables.read_log(spark, touches_log)
    refreshed = touches.where(F.col("batch_id") >= 0).select(*SY).distinct()
    counts = refreshed
    for name, column in (("enrolments", "enrolment_rows"), ("classes", "class_rows"),
                         ("teachers", "teacher_rows")):
        rows = tables.latest_rows(tables.read_log(spark, logs[name]), touches, SY)
        per_sy = rows.groupBy(*SY).agg(F.count(F.lit(1)).alias(column))
        counts = counts.join(per_sy, SY, "left")
    zero = F.lit(0).cast("long")
    return counts.select(*SY, *[F.coalesce(c, zero).alias(c) for c in
                                ("enrolment_rows", "class_rows", "teacher_rows")])


def refreshed_exports(spark: SparkSession, state: str) -> dict[str, DataFrame]:
    """The current enrolment, class and teacher tables kept by the refresh."""
    touches = tables.read_log(spark, os.path.join(state, "touches"))
    return {name: tables.latest_rows(tables.read_log(spark, os.path.join(state, name)),
                                     touches, SY).drop("batch_id")
            for name in ("enrolments", "classes", "teachers")}

