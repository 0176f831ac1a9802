"""What subjects are taken together, and which schools offer a similar mix."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.itemsets import frequent_sets

BLOCK = 2000        # schools compared with as many others by one task


def subject_bundles(rows: DataFrame, percent: int = 2) -> DataFrame:
    """Subjects that at least ``percent`` of a year's and stage's students all take."""
    taken = (rows.where(F.col("student_code").isNotNull() & F.col("stage").isin(1, 2))
             .groupBy("year", "stage", "school_number", "student_code")
             .agg(F.collect_set("sace_code").alias("subjects")))
    return frequent_sets(taken, ["year", "stage"], "subjects", percent).select(
        "year", "stage", F.array_join("items", "+").alias("subjects"), F.size("items").alias("n_subjects"),
        F.col("n").alias("n_students"), "share", "lift")


def subject_mixes(rows: DataFrame) -> DataFrame:
    """Per school of the latest year its subjects and their numbers of students."""
    counted = rows.where("stage is not null and student_code is not null")
    latest = counted.agg(F.max("year").alias("year"))
    return (counted.join(F.broadcast(latest), "year")
            .select("school_number", "stage", "sace_code", "student_code").distinct()
            .groupBy("school_number", "stage", "sace_code").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("school_number").agg(F.collect_list(F.struct(
                F.concat_ws(" ", "stage", "sace_code").alias("subject"), "n")).alias("mix")))


def _vectors(mixes: pd.Series, subjects: dict[str, int]) -> np.ndarray:
    found = np.zeros((len(mixes), len(subjects)))
    for i, mix in enumerate(mixes):
        for part in mix:
            if part["subject"] in subjects:
                found[i, subjects[part["subject"]]] = part["n"]
    return found


def similar_schools(rows: DataFrame, most: int = 5) -> DataFrame:
    """The ``most`` schools with the nearest subject mix by cosine, for each school.

    All schools are compared, in blocks: a task multiplies the mixes of up to about
    ``BLOCK`` schools with those of as many others and passes on the best few. Even a
    million schools are only a few hundred thousand such products. Equal similarities
    rank by the smaller school number.
    """
    mixes = subject_mixes(rows)
    blocks = mixes.agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = mixes.crossJoin(F.broadcast(blocks)).withColumn("own", F.pmod(F.xxhash64("school_number"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    asking = dealt.select("school_number", "mix", F.col("own").alias("a"), every.alias("b"))
    asked = dealt.select(F.col("school_number").alias("other"), F.col("mix").alias("other_mix"),
                         every.alias("c"), F.col("own").alias("d"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"school_number": [], "similar_school": [], "similarity": []})
        right = right.sort_values("other")
        mixes = left["mix"], right["other_mix"]
        subjects = {s: i for i, s in enumerate(sorted({part["subject"] for mix in mixes[1] for part in mix}))}
        lengths = [np.sqrt([float(sum(part["n"] ** 2 for part in mix)) for mix in side]) for side in mixes]
        likeness = _vectors(mixes[0], subjects) @ _vectors(mixes[1], subjects).T / np.outer(*lengths)
        schools, others = left["school_number"].to_numpy(), right["other"].to_numpy()
        likeness[schools[:, None] == others[None, :]] = -1
        best = np.argsort(-likeness, axis=1, kind="stable")[:, :most]
        return pd.DataFrame({"school_number": np.repeat(schools, best.shape[1]), "similar_school": others[best].ravel(),
                             "similarity": np.take_along_axis(likeness, best, axis=1).ravel()})

    found = asking.groupBy("a", "b").cogroup(asked.groupBy("c", "d")).applyInPandas(
        compare, "school_number int, similar_school int, similarity double").where("similarity >= 0")
    rank = F.row_number().over(Window.partitionBy("school_number").orderBy(F.desc("similarity"), "similar_school"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select(
        "school_number", "rank", "similar_school", "similarity")
