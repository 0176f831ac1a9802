"""Revision history of the upload archive.

Every eligible upload of a school semester is a version. Versions are ordered
by upload time, then id; each is compared with the one before it. Content
equality uses a SHA-256 fingerprint of the four arrays, computed once per
upload in the scan, so comparing versions never moves the arrays themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.plans import enrolments as E
from rollbook.schemas import ARRAYS
from rollbook.sources import archive

KEY = ["school_number", "year", "semester"]

_VERSION_ORDER = ["uploaded_at", "doc_id"]

MICROS_A_DAY = 86_400_000_000


def content_fingerprint() -> F.Column:
    """SHA-256 of the four arrays as JSON. Null arrays and null fields are
    written as JSON null, so null equals null and differs from empty."""
    doc = F.struct(*[F.col(a) for a in ARRAYS])
    return F.sha2(F.to_json(doc, {"ignoreNullFields": "false"}), 256)


def fingerprints(archive_df: DataFrame) -> DataFrame:
    """Eligible uploads with the fingerprint of their content."""
    return archive.upload_document_rows(archive_df).select(
        *KEY, "doc_id", "uploaded_at", content_fingerprint().alias("fingerprint"))


def versions(archive_df: DataFrame) -> DataFrame:
    """Eligible uploads with their fingerprint and previous version's id.

    The window holds one small row per upload of a school semester (ids,
    time and fingerprint), never the documents themselves.
    """
    w = Window.partitionBy(*KEY).orderBy(*_VERSION_ORDER)
    return (fingerprints(archive_df)
            .withColumn("previous_doc_id", F.lag("doc_id").over(w))
            .withColumn("previous_fingerprint", F.lag("fingerprint").over(w)))


def duplicate_uploads(archive_df: DataFrame) -> DataFrame:
    """Uploads whose content equals an earlier upload of the same school
    semester, with the earliest such upload.

    The earliest upload per (school semester, fingerprint) is a partial
    aggregate, so even a very large group of identical copies is reduced per
    task before the shuffle; the join back can be split by adaptive execution.
    """
    v = fingerprints(archive_df).select(*KEY, "doc_id", "uploaded_at", "fingerprint")
    first = v.groupBy(*KEY, "fingerprint").agg(
        F.min_by("doc_id", F.struct(*_VERSION_ORDER)).alias("first_doc_id"))
    return (v.join(first, [*KEY, "fingerprint"])
            .where(F.col("doc_id") != F.col("first_doc_id"))
            .select("doc_id", "first_doc_id", *KEY))


def _upload_docs(archive_df: DataFrame) -> DataFrame:
    return archive.upload_document_rows(archive_df).drop("uploaded_at")


def revision_changes(archive_df: DataFrame) -> DataFrame:
    """Enrolment pairs added and removed by each upload after the first.

    Every upload's pairs are built once and count +1 for the upload itself and -1 for
    the one that replaced it, so equal pairs cancel out.
    """
    v = versions(archive_df).where(F.col("previous_doc_id").isNotNull())
    counts_for = v.select(F.col("doc_id").alias("for_doc_id"), F.inline(F.array(
        F.struct("doc_id", F.lit(1).alias("side")),
        F.struct(F.col("previous_doc_id").alias("doc_id"), F.lit(-1).alias("side")))))
    # Grouping treats null codes as equal, which a join would not.
    changes = (E.enrolment_rows(_upload_docs(archive_df)).select("doc_id", "student_code", "class_code").distinct()
               .join(counts_for, "doc_id").groupBy("for_doc_id", "student_code", "class_code")
               .agg(F.sum("side").alias("side")))
    counts = changes.groupBy(F.col("for_doc_id").alias("doc_id")).agg(
        F.count(F.when(F.col("side") > 0, 1)).alias("added"),
        F.count(F.when(F.col("side") < 0, 1)).alias("removed"))
    zero = F.lit(0).cast("long")
    return (v.join(counts, "doc_id", "left")
            .select(*KEY, "doc_id", "previous_doc_id",
                    F.coalesce("added", zero).alias("added"),
                    F.coalesce("removed", zero).alias("removed"),
                    (F.col("fingerprint") == F.col("previous_fingerprint")).alias("identical")))


def _numbered_uploads(archive_df: DataFrame) -> DataFrame:
    """Uploads with their version number, the time they were replaced, and the time
    of the school semester's last upload."""
    order = Window.partitionBy(*KEY).orderBy(*_VERSION_ORDER)
    return archive.eligible_uploads(archive_df).select(
        *KEY, "doc_id", "uploaded_at", F.row_number().over(order).alias("version"),
        F.lead("uploaded_at").over(order).alias("replaced_at"),
        F.max("uploaded_at").over(Window.partitionBy(*KEY)).alias("last_upload_at"))


def _runs(held: DataFrame, uploads: DataFrame, what: list[str]) -> DataFrame:
    """One row per longest run of consecutive uploads that hold the same ``what``.

    The version numbers at which it occurs, less their rank, are equal within a run.
    Rows that repeat a version share its rank. The rows are shuffled once, with nothing
    but their version number, to as many tasks as the session asks for; the uploads, some
    fifty bytes for each document of some 50 KB, are sent to every task instead.
    """
    rank = F.dense_rank().over(Window.partitionBy(*KEY, *what).orderBy("version"))
    parts = int(held.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = (held.select(*KEY, "doc_id", *what)
            .join(F.broadcast(uploads.select("doc_id", "version")), "doc_id").drop("doc_id")
            .repartition(parts, *KEY, *what)
            .withColumn("run", F.col("version") - rank).groupBy(*KEY, *what, "run")
            .agg(F.min("version").alias("first_version"), F.max("version").alias("last_version"))
            .withColumn("n_uploads", (F.col("last_version") - F.col("first_version") + 1).cast("long")))
    first = uploads.select(*KEY, F.col("version").alias("first_version"),
                           F.struct("version", "doc_id", "uploaded_at").alias("first"))
    last = uploads.select(*KEY, F.col("version").alias("last_version"),
                          F.struct("version", "replaced_at", "last_upload_at").alias("last"))
    return (runs.join(F.broadcast(first), [*KEY, "first_version"])
            .join(F.broadcast(last), [*KEY, "last_version"])
            .select(*KEY, *what, "first", "last", "n_uploads"))


def enrolment_history(archive_df: DataFrame) -> DataFrame:
    """From when to when each student was in each class, over all uploads.

    ``valid_to`` is when the first upload without the pair arrived, null for current
    pairs.
    """
    pair = ["student_code", "school_class_code"]
    rows = E.enrolment_rows(_upload_docs(archive_df)).withColumnRenamed("class_code", "school_class_code")
    return _runs(rows, _numbered_uploads(archive_df), pair).select(
        *KEY, *pair, F.col("first.doc_id").alias("first_doc_id"), F.col("first.uploaded_at").alias("valid_from"),
        F.col("last.replaced_at").alias("valid_to"), "n_uploads")


def peak_class_sizes(archive_df: DataFrame) -> DataFrame:
    """The most students each class had in any upload, since when, and how many the
    current document still has.

    Sizes are counted per upload, so students who followed each other don't add up.
    Students without a code count as one.
    """
    current = archive.current_documents(archive_df).select("doc_id", F.lit(True).alias("is_current"))
    sizes = (E.enrolment_rows(_upload_docs(archive_df))
             .select(*KEY, "doc_id", F.col("class_code").alias("school_class_code"), "student_code").distinct()
             .groupBy(*KEY, "doc_id", "school_class_code").agg(F.count(F.lit(1)).alias("n")))
    uploads = _numbered_uploads(archive_df).drop(*KEY).join(current, "doc_id", "left")
    return (sizes.join(uploads, "doc_id").groupBy(*KEY, "school_class_code")
            .agg(F.max("n").alias("peak_students"),
                 F.max_by("uploaded_at", F.struct("n", -F.col("version"))).alias("peak_at"),
                 F.max(F.when(F.col("is_current"), F.col("n")).otherwise(0)).alias("last_students")))


def subject_retention(archive_df: DataFrame) -> DataFrame:
    """Share of a subject's students who still take it a number of days after they
    first appear in it (Kaplan-Meier).

    A change of class within the subject ends nothing. Students who still take it
    when their school semester's last upload arrives are counted as at risk until
    then, not as leavers. Whoever returns starts anew.
    """
    subject = ["stage", "sace_code"]
    rows = E.enrolment_rows(_upload_docs(archive_df)).where("student_code is not null and stage is not null")
    lasted = F.unix_micros(F.coalesce("last.replaced_at", "last.last_upload_at")) - F.unix_micros("first.uploaded_at")
    ended = F.col("last.replaced_at").isNotNull()
    days = (_runs(rows, _numbered_uploads(archive_df), ["student_code", *subject])
            .groupBy(*subject, F.floor(lasted / MICROS_A_DAY).cast("int").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(ended, 1)).alias("leavers")))
    # One row per subject and day is left, whatever the number of students.
    at_risk = F.sum("n").over(Window.partitionBy(*subject).orderBy(F.desc("day")))
    so_far = Window.partitionBy(*subject).orderBy("day")
    return (days.withColumn("at_risk", at_risk)
            .withColumn("retained", F.product(1 - F.col("leavers") / F.col("at_risk")).over(so_far))
            .where("leavers > 0").select(*subject, "day", "at_risk", "leavers", "retained"))


def late_corrections(archive_df: DataFrame) -> DataFrame:
    """Uploads filed at or after their semester's end, and whether each is
    the current document."""
    end = F.when(F.col("semester") == 1, F.make_timestamp(
        F.col("year"), F.lit(7), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))) \
        .otherwise(F.make_timestamp(F.col("year") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0),
                                    F.lit(0), F.lit("UTC")))
    current = archive.current_documents(archive_df).select(
        "doc_id", F.lit(True).alias("current"))
    seconds = F.unix_seconds("uploaded_at") - F.unix_seconds("_end")
    return (archive.eligible_uploads(archive_df)
            .withColumn("_end", end)
            .where(F.col("uploaded_at") >= F.col("_end"))
            .join(current, "doc_id", "left")
            .select("doc_id", *KEY, "uploaded_at",
                    F.floor(seconds / 86400).cast("int").alias("days_late"),
                    F.coalesce("current", F.lit(False)).alias("current")))


def class_number_changes_after_revision(archive_df: DataFrame) -> DataFrame:
    """Class numbers that differ between an upload and the one before it.

    A window holds one class code's numbers over a school semester's uploads; only
    neighbouring uploads are compared.
    """
    code = [*KEY, "stage_key", "sace_code", "credits", "class_code"]
    numbers = (E.class_numbers(_upload_docs(archive_df)).select("doc_id", *code, "class_number")
               .join(_numbered_uploads(archive_df).select("doc_id", "version"), "doc_id"))
    before = F.lag(F.struct("version", "class_number")).over(Window.partitionBy(*code).orderBy("version"))
    return (numbers.withColumn("before", before)
            .where("before.version = version - 1 and before.class_number != class_number")
            .select("doc_id",
                    F.when(F.col("stage_key") >= 0, F.col("stage_key")).cast("int").alias("stage"),
                    "sace_code", "credits",
                    F.col("class_code").alias("school_class_code"),
                    F.col("before.class_number").cast("int").alias("previous_number"),
                    F.col("class_number").cast("int").alias("new_number")))
