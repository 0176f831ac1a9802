"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.session import new_run_dir

# Words are runs of characters other than ASCII white space.
WHITE_SPACE = " \t\n\x0b\f\r"
SEPARATORS = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then read the table instead of repeating its work, survive the
    loss of an executor, and Spark knows the table's size when it picks a join.
    """
    path = new_run_dir(df.sparkSession, purpose) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``table`` has a column of that name.

    Operators that add a column use it, so a table keeps its own columns."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda function Spark evaluates a captured expression again for
    every element; a value bound as a lambda variable is evaluated once.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return let(trimmed, lambda t: F.when(t == "", F.array().cast("array<string>"))
               .otherwise(F.split(t, SEPARATORS)))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents kept out of training: one of ``folds`` parts by id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0
