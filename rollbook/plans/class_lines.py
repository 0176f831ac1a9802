"""Timetable lines: sets of classes that can run at the same time.

Two classes clash if a student takes both. Spark finds the clashes from each
student's list of classes and gathers them per class; only classes and their
clashes, not students, then meet in the task that places a school semester.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.colouring import colour

KEY = ["school_number", "year", "semester"]
LINES = ("school_number int, year int, semester int, school_class_code string, line int, "
         "n_students long, n_clashes long")


def class_clashes(rows: DataFrame) -> DataFrame:
    """Per class code its students and the codes it clashes with, from enrolment rows.

    Students without a code are left out, and so are classes with no other students.
    """
    taken = (rows.where(F.col("student_code").isNotNull())
             .groupBy(*KEY, "student_code").agg(F.collect_set("class_code").alias("codes")))
    each = taken.select(*KEY, "codes", F.explode("codes").alias("school_class_code"))
    students = each.groupBy(*KEY, "school_class_code").agg(F.count(F.lit(1)).alias("n_students"))
    pairs = (each.select(*KEY, "school_class_code", F.explode("codes").alias("other"))
             .where("school_class_code != other").groupBy(*KEY, "school_class_code")
             .agg(F.collect_set("other").alias("clashes")))
    return students.join(pairs, [*KEY, "school_class_code"], "left")


def _place(classes: pd.DataFrame) -> pd.DataFrame:
    classes = classes.sort_values("school_class_code", ignore_index=True)
    number = {code: i for i, code in enumerate(classes["school_class_code"])}
    clashes = [sum(1 << number[other] for other in (() if found is None else found))
               for found in classes["clashes"]]
    return classes.assign(line=[n + 1 for n in colour(clashes)],
                          n_clashes=[found.bit_count() for found in clashes]).drop(columns="clashes")[
        [c.split()[0] for c in LINES.split(", ")]]


def class_lines(rows: DataFrame) -> DataFrame:
    """Every class of a school semester with its line, 1 and up. Classes on one line
    share no student. Equal rows give equal lines in whatever order they come."""
    return class_clashes(rows).groupBy(*KEY).applyInPandas(_place, LINES)
