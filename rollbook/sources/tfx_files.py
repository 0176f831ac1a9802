"""Timetable document files on disk: ``<root>/school_number=<N>/TTD_<year>_S<n>.tfx``.

This is the layout a school's export folder has when several schools are kept
side by side: one folder per school, one JSON file per semester. Each file is
one JSON object spanning many lines, so it is read whole (``multiLine``); a
file is one document and one task, and parallelism comes from the number of
files. The school number is the folder's partition value; year and semester
come from the file name, and only the names the export picks are read.

Malformed files stop the read (``FAILFAST``) instead of turning into an empty
document that would silently drop a school's export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.functions import rules
from rollbook.schemas import ARRAYS, DOCUMENT

#: File names the reader lists (the exact pattern is checked afterwards).
FILE_GLOB = "TTD_*_S*.tfx"

#: Folder level that names the document when Spark wrote its file.
DOCUMENT_FOLDER = "document"


def read_timetable_files(spark: SparkSession, root: str, encoding: str | None = None,
                         mode: str = "FAILFAST", files: str = FILE_GLOB) -> DataFrame:
    """One row per document file: school_number, year, semester, doc_id,
    file_name and the four arrays.

    With no ``encoding`` the reader detects UTF-8/16/32 from the bytes and
    skips a byte-order mark; name one (e.g. ``ISO-8859-1``) for other files.

    Files written by ``write_timetable_files`` lie in a folder named after the
    document; read them with ``files="part-*"``.

    ``doc_id`` is derived from the school semester (school * 100000 + year * 10
    + semester), unique because each school folder holds one file per semester.
    """
    schema = T.StructType(DOCUMENT.fields + [T.StructField("school_number", T.IntegerType())])
    reader = (spark.read.schema(schema)
              .option("multiLine", "true")
              .option("mode", mode)
              .option("pathGlobFilter", files))
    if encoding:
        reader = reader.option("encoding", encoding)
    raw = reader.json(root)
    folder = F.regexp_extract(F.col("_metadata.file_path"), f"{DOCUMENT_FOLDER}=([^/]+)/", 1)
    name = F.when(folder != "", folder).otherwise(F.col("_metadata.file_name"))
    return (raw.select("school_number", name.alias("file_name"), *ARRAYS)
            .where(rules.semester_file_matched("file_name"))
            .select("school_number",
                    rules.semester_file_year("file_name").alias("year"),
                    rules.semester_file_semester("file_name").alias("semester"),
                    (F.col("school_number").cast("long") * 100000
                     + rules.semester_file_year("file_name") * 10
                     + rules.semester_file_semester("file_name")).alias("doc_id"),
                    "file_name", *ARRAYS))


def write_timetable_files(documents: DataFrame, root: str) -> None:
    """Write (school_number, file_name, body) as one text file per document,
    ``<root>/school_number=<N>/document=<file name>/part-*``, from the tasks."""
    (documents.select("school_number", F.col("file_name").alias(DOCUMENT_FOLDER), "body")
     .repartition("school_number", DOCUMENT_FOLDER)
     .write.partitionBy("school_number", DOCUMENT_FOLDER).text(root))


def document_sizes(docs: DataFrame) -> DataFrame:
    """Per file: its school semester and the lengths of the four arrays."""
    return docs.select(
        "school_number", "year", "semester", "doc_id", "file_name",
        *[F.when(F.col(a).isNotNull(), F.size(a)).alias(n) for a, n in
          zip(ARRAYS, ["n_teachers", "n_classes", "n_timetable", "n_students"])])
