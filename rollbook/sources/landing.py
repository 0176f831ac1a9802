"""The landing folder: document files as delivered, parsed against the schema.

Each delivery row carries the file's text. Delivery is at least once: a
redelivered file repeats its whole row, so rows are de-duplicated on
``landing_id``. A file is *good* when its name is one the export picks, its
body (a leading byte-order mark ignored) is one JSON object, and it has the
four arrays (possibly empty). Other fields in the file are ignored, absent
fields read as null and numeric ids keep their decimal text.

Parsing uses ``from_json`` with the explicit document schema and a corrupt
record column; no schema is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.functions import rules
from rollbook.schemas import ARRAYS, DOCUMENT

_CORRUPT = "_corrupt_record"

#: A delivered text is parsed as the value of ``document``, followed by a closing
#: field, so text after the object, a second object or a cut-off end is an error.
PARSE_SCHEMA = T.StructType([T.StructField("document", DOCUMENT),
                             T.StructField("end", T.IntegerType()),
                             T.StructField(_CORRUPT, T.StringType())])

#: The same text as the only element of an array: refuses text that closes the object
#: early and goes on with fields of its own.
_ALONE = T.ArrayType(T.StructType([T.StructField("FileVersion", T.StringType())]))

#: Why a delivery cannot be used, in the order the checks apply.
REASONS = ["bad_name", "empty", "malformed", "missing_array"]


def strip_bom(body: str | Column) -> Column:
    c = F.col(body) if isinstance(body, str) else body
    return F.regexp_replace(c, r"^\uFEFF", "")


def classify(deliveries: DataFrame) -> DataFrame:
    """Tag each delivery with its school semester, parsed arrays and reason.

    Output: the delivery columns, school_number, file_name, year, semester,
    the four arrays (null unless good) and ``reason`` (null when good).
    """
    text = strip_bom("body")
    wrapped = F.concat(F.lit('{"document":'), text, F.lit(',"end":1}'))
    parsed = F.from_json(wrapped, PARSE_SCHEMA, {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                                                 "columnNameOfCorruptRecord": _CORRUPT})
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), _ALONE, {"allowSingleQuotes": "false"})) == 1
    tagged = (deliveries
              .withColumn("file_name", rules.file_name("path"))
              .withColumn("_parsed", parsed)
              .withColumn("_doc", F.col("_parsed.document"))
              .withColumn("school_number", rules.school_number_from_path("path"))
              .withColumn("year", rules.semester_file_year("file_name"))
              .withColumn("semester", rules.semester_file_semester("file_name")))
    missing = F.greatest(*[F.col("_doc")[a].isNull() for a in ARRAYS])
    reason = (F.when(~rules.semester_file_matched("file_name"), F.lit("bad_name"))
              .when(text.rlike(r"^\s*$"), F.lit("empty"))
              .when(F.col("_doc").isNull() | F.col("_parsed")[_CORRUPT].isNotNull()
                    | F.col("_parsed.end").isNull() | ~F.coalesce(alone, F.lit(False)),
                    F.lit("malformed"))
              .when(missing, F.lit("missing_array")))
    good = reason.isNull()
    return tagged.select(
        *deliveries.columns, "school_number", "file_name", "year", "semester",
        *[F.when(good, F.col("_doc")[a]).alias(a) for a in ARRAYS],
        reason.alias("reason"))


def distinct_deliveries(landing: DataFrame) -> DataFrame:
    """One row per landing_id (equal ids are whole-row copies)."""
    return landing.dropDuplicates(["landing_id"])


def quarantine(classified: DataFrame) -> DataFrame:
    """Deliveries that cannot be used, with the reason."""
    return (classified.where(F.col("reason").isNotNull())
            .select("landing_id", "path", "reason", "landed_at"))


def good_documents(classified: DataFrame) -> DataFrame:
    """Good deliveries as documents: school semester, version and arrays.

    ``doc_id`` is the landing id, so a landed document can enter the same
    export jobs as an archived one.
    """
    return (classified.where(F.col("reason").isNull())
            .select("school_number", "year", "semester",
                    F.col("landing_id").alias("doc_id"), "landing_id", "file_modified",
                    "landed_at", *ARRAYS))


def newest_per_semester(docs: DataFrame) -> DataFrame:
    """The newest good delivery per school semester: latest file_modified,
    ties to the larger landing_id."""
    key = ["school_number", "year", "semester"]
    newest = docs.groupBy(*key).agg(
        F.max_by("landing_id", F.struct("file_modified", "landing_id")).alias("landing_id"))
    return docs.join(newest, [*key, "landing_id"], "left_semi")


def array_counts(docs: DataFrame) -> DataFrame:
    return docs.select(
        "school_number", "year", "semester", "landing_id", "file_modified",
        *[F.size(a).alias(n) for a, n in zip(ARRAYS, ["n_teachers", "n_classes",
                                                      "n_timetable", "n_students"])])
