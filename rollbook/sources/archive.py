"""The upload archive: tag files, pick current documents, flatten their arrays.

The archive (``timetable_docs``) holds one row per uploaded document, already
parsed into the four record arrays. Schools re-upload, so a school semester
may have many rows; exactly one counts (the *current* document).

Picking the current document reads only the three small columns
(``doc_id``, ``source_path``, ``uploaded_at``). The arrays never leave the task
that reads them: an upload's school semester comes from its own path, and the ids
of the current documents, 8 bytes for each document of some 50 KB, are sent to
every task. Spark's own estimate of their size also counts part of the arrays, so it
would shuffle whole archives to meet the ids.

Spark decodes parquet rows in batches of 4096. That many documents are hundreds of
megabytes in every task, so reading a table here lowers the session's batch size.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import rules
from rollbook.schemas import ARRAYS, DOC


#: Rows that a task decodes at once: a few megabytes of documents.
ROWS_AT_ONCE = 64


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one parquet table ``<root>/<name>.parquet``. The session then decodes at most
    ``ROWS_AT_ONCE`` rows at once; a smaller number of its own stays."""
    batch = "spark.sql.parquet.columnarReaderBatchSize"
    if int(spark.conf.get(batch)) > ROWS_AT_ONCE:
        spark.conf.set(batch, ROWS_AT_ONCE)
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def _tagged(archive: DataFrame, *extra: str) -> DataFrame:
    name = rules.file_name("source_path")
    return (archive
            .select("doc_id", "source_path", *extra)
            .withColumn("file_name", name)
            .select(
                "doc_id",
                rules.school_number_from_path("source_path").alias("school_number"),
                "file_name",
                rules.semester_file_year("file_name").alias("year"),
                rules.semester_file_semester("file_name").alias("semester"),
                rules.semester_file_matched("file_name").alias("matched"),
                *extra))


def tag_semester_files(archive: DataFrame) -> DataFrame:
    """School, year and semester of every archived file, from its path.

    ``matched`` is false for names the export would not pick (copies, lower
    case, semester 3); their year and semester are null.
    """
    return _tagged(archive)


def eligible_uploads(archive: DataFrame) -> DataFrame:
    """Uploads whose file name the export picks, with their school semester."""
    return (_tagged(archive, "uploaded_at")
            .where("matched")
            .select("school_number", "year", "semester", "doc_id", "uploaded_at"))


def current_documents(archive: DataFrame) -> DataFrame:
    """One row per school semester: its latest eligible upload.

    Latest means greatest ``uploaded_at``, ties to the larger ``doc_id``.
    ``n_uploads`` counts the eligible uploads of the school semester.
    """
    latest = F.max_by("doc_id", F.struct("uploaded_at", "doc_id"))
    return (eligible_uploads(archive)
            .groupBy("school_number", "year", "semester")
            .agg(latest.alias("doc_id"),
                 F.max("uploaded_at").alias("uploaded_at"),
                 F.count(F.lit(1)).alias("n_uploads")))


def upload_document_rows(archive: DataFrame) -> DataFrame:
    """Every eligible upload with its arrays: DOC columns, ``uploaded_at`` and the arrays."""
    return (_tagged(archive, "uploaded_at", *ARRAYS)
            .where("matched")
            .select(*DOC, "uploaded_at", *ARRAYS))


def current_document_rows(archive: DataFrame) -> DataFrame:
    """The current documents with their arrays: columns as in ``upload_document_rows``."""
    current = current_documents(archive).select("doc_id")
    return upload_document_rows(archive).join(F.broadcast(current), "doc_id", "left_semi")


# ---------------------------------------------------------------------------
# Flattening: one table per record array. Input is any documents table with
# the DOC columns and the arrays; a null array gives no rows.
# ---------------------------------------------------------------------------

def _explode(docs: DataFrame, array: str) -> DataFrame:
    return docs.select(*DOC, F.posexplode(array).alias("pos", "e"))


def flatten_teachers(docs: DataFrame) -> DataFrame:
    return _explode(docs, "Teachers").select(
        *DOC, "pos",
        F.col("e.TeacherID").alias("teacher_id"),
        F.col("e.Code").alias("code"),
        F.col("e.FirstName").alias("first_name"),
        F.col("e.LastName").alias("last_name"),
        F.col("e.Salutation").alias("salutation"))


def flatten_class_names(docs: DataFrame) -> DataFrame:
    return _explode(docs, "ClassNames").select(
        *DOC, "pos",
        F.col("e.ClassNameID").alias("class_name_id"),
        F.col("e.Code").alias("class_code"),
        F.col("e.SubjectCode").alias("subject_code"),
        F.col("e.BOSClassCode1").alias("bos_class_code"))


def flatten_timetable(docs: DataFrame) -> DataFrame:
    return _explode(docs, "Timetable").select(
        *DOC, "pos",
        F.col("e.ClassNameID").alias("class_name_id"),
        F.col("e.TeacherID").alias("teacher_id"))


def flatten_students(docs: DataFrame) -> DataFrame:
    return _explode(docs, "Students").select(
        *DOC, "pos",
        F.col("e.Code").alias("student_code"),
        F.col("e.BOSCode").alias("bos_code"),
        _size_or_zero(F.col("e.StudentLessons")).alias("n_lessons"))


def _size_or_zero(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def explode_student_lessons(docs: DataFrame) -> DataFrame:
    """One row per student and lesson; a student with no lessons keeps one
    row whose lesson position and class code are null."""
    students = _explode(docs, "Students").select(
        *DOC,
        F.col("pos").alias("student_pos"),
        F.col("e.Code").alias("student_code"),
        F.col("e.BOSCode").alias("bos_code"),
        F.col("e.StudentLessons").alias("lessons"))
    return students.select(
        *DOC, "student_pos", "student_code", "bos_code",
        F.posexplode_outer("lessons").alias("lesson_pos", "lesson")
    ).select(*DOC, "student_pos", "student_code", "bos_code", "lesson_pos",
             F.col("lesson.ClassCode").alias("class_code"))


def lessons(docs: DataFrame) -> DataFrame:
    """Lesson rows that can name a class: the outer rows of students without
    lessons and lessons with a null code are left out."""
    students = _explode(docs, "Students").select(
        *DOC,
        F.col("pos").alias("student_pos"),
        F.col("e.Code").alias("student_code"),
        F.col("e.BOSCode").alias("bos_code"),
        F.col("e.StudentLessons").alias("lessons"))
    return (students
            .select(*DOC, "student_pos", "student_code", "bos_code",
                    F.posexplode("lessons").alias("lesson_pos", "lesson"))
            .select(*DOC, "student_pos", "student_code", "bos_code", "lesson_pos",
                    F.col("lesson.ClassCode").alias("class_code"))
            .where(F.col("class_code").isNotNull()))


def computed_once(rows: DataFrame, *columns: Column) -> DataFrame:
    """``rows`` with further columns that are computed once per row. In a plain select,
    Spark may move them into the functions that use them and repeat them per element."""
    return rows.select("*", F.inline(F.array(F.struct(*columns))))


def codes_of(lessons: str | Column) -> Column:
    """The class codes of an array of lessons."""
    return F.transform(lessons, lambda lesson: lesson["ClassCode"])


def lesson_codes() -> Column:
    """The class codes of all lessons of a document, in source order."""
    return codes_of(F.flatten(F.filter("Students.StudentLessons", lambda lessons: lessons.isNotNull())))


def array_sizes(docs: DataFrame) -> DataFrame:
    """Lengths of the four arrays per document, null for a null array."""
    return docs.select(*DOC, *[
        F.when(F.col(a).isNotNull(), F.size(a)).alias(f"n_{a}") for a in ARRAYS])
