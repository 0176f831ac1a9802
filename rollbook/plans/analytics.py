"""System-wide analytics over the export tables.

All of these aggregate already-exported rows. Exact distinct counts group by
the full key first (a partial aggregate per task), and the approximate ones use
mergeable sketches, so no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.plans import classes as C
from rollbook.schemas import SY

KEY = ["school_number", "year", "semester"]


def student_credit_totals(rows: DataFrame) -> DataFrame:
    """Stage 1 and 2 credits per registration number, over all years and schools.

    ``rows`` are the enrolment rows of both cohorts. A subject counts once per
    semester, or once per year if its 20 credits mean a full-year subject, however
    many classes, teachers or schools repeat it. Rows without a registration
    number, a stage of 1 or 2 or two-digit credits don't count.
    """
    subject = ["registration_number", "year", "term", "stage", "sace_code", "credits"]
    per_subject = (rows
                   .withColumn("registration_number", F.btrim("bos_code", F.lit(" \t\n\x0b\f\r")))
                   .where((F.col("registration_number") != "") & F.col("stage").isin(1, 2)
                          & F.col("credits").rlike(r"\A[0-9]{2}\z"))
                   .withColumn("term", F.when(F.col("credits") != "20", F.col("semester")))
                   .groupBy(*subject).agg(F.collect_set("school_number").alias("schools")))

    def credits_of(stage: int) -> F.Column:
        return F.sum(F.when(F.col("stage") == stage, F.col("credits").cast("long")).otherwise(0))

    return per_subject.groupBy("registration_number").agg(
        credits_of(1).alias("stage1_credits"), credits_of(2).alias("stage2_credits"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.size(F.array_distinct(F.flatten(F.collect_set("schools")))).cast("long").alias("n_schools"))


def class_sizes(enrolments: DataFrame) -> DataFrame:
    """Students and rows per exported class code and semester."""
    return (enrolments
            .groupBy(*KEY, "school_class_code")
            .agg(F.min(F.struct("sace_code", "stage", "credits")).alias("_first"),
                 F.countDistinct("student_code").alias("n_students"),
                 F.count(F.lit(1)).alias("n_rows"))
            .select(*KEY, "school_class_code",
                    F.col("_first.stage").alias("stage"),
                    F.col("_first.sace_code").alias("sace_code"),
                    F.col("_first.credits").alias("credits"),
                    "n_students", "n_rows"))


def teacher_load(classes: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Classes and distinct enrolled students per teacher code and semester."""
    taught = (classes.where(F.col("teacher_code").isNotNull())
              .select(*KEY, "teacher_code", "school_class_code").distinct())
    n_classes = taught.groupBy(*KEY, "teacher_code").agg(
        F.count(F.lit(1)).alias("n_classes"))
    students = enrolments.select(*KEY, "school_class_code", "student_code").distinct()
    n_students = (taught.join(students, [*KEY, "school_class_code"])
                  .groupBy(*KEY, "teacher_code")
                  .agg(F.countDistinct("student_code").alias("n_students")))
    return (n_classes.join(n_students, [*KEY, "teacher_code"], "left")
            .select(*KEY, "teacher_code", "n_classes",
                    F.coalesce("n_students", F.lit(0)).alias("n_students")))


def subject_enrolment_trend(enrolments: DataFrame) -> DataFrame:
    """Students and schools per year, stage and subject, with the change
    from the previous year's count of the same group."""
    counts = (enrolments.where(F.col("stage").isNotNull())
              .select("year", "stage", "sace_code", "school_number", "student_code")
              .distinct()
              .groupBy("year", "stage", "sace_code")
              .agg(F.count(F.lit(1)).alias("n_students"),
                   F.countDistinct("school_number").alias("n_schools")))
    years = Window.partitionBy("stage", "sace_code").orderBy("year")
    previous = F.when(F.lag("year").over(years) == F.col("year") - 1,
                      F.lag("n_students").over(years))
    return counts.select("year", "stage", "sace_code", "n_students", "n_schools",
                         (F.col("n_students") - previous).alias("change"))


def school_year_summary(docs: DataFrame, enrolments: DataFrame, classes: DataFrame,
                        teachers: DataFrame, roster: DataFrame,
                        students: DataFrame) -> DataFrame:
    """One headline row per school year with a current document."""
    base = docs.groupBy(*SY).agg(F.count(F.lit(1)).cast("int").alias("semesters"))
    n_students = (students.where(F.col("student_code").isNotNull())
                  .select(*SY, "student_code").distinct()
                  .groupBy(*SY).agg(F.count(F.lit(1)).alias("n_students")))

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*SY).agg(F.count(F.lit(1)).alias(name))

    out = base
    for part in (n_students, rows(roster, "n_teachers"), rows(enrolments, "enrolment_rows"),
                 rows(classes, "class_rows"), rows(teachers, "teacher_rows")):
        out = out.join(part, SY, "left")
    zero = F.lit(0).cast("long")
    return out.select(*SY, "semesters",
                      *[F.coalesce(c, zero).alias(c) for c in
                        ["n_students", "n_teachers", "enrolment_rows", "class_rows",
                         "teacher_rows"]])


def student_stage_progression(enrolments: DataFrame, docs: DataFrame) -> DataFrame:
    """Stage 1 students of a subject in year Y who take its Stage 2 in Y+1 at
    the same school; only for schools with a document in Y+1."""
    key = ["school_number", "year", "sace_code", "student_code"]
    second = F.col("stage") == 2
    # Both stages meet under the year of Stage 1. Rows without a code are nobody's next year.
    takers = (enrolments.where(F.col("stage").isin(1, 2))
              .select("school_number", (F.col("year") - second.cast("int")).alias("year"), "sace_code",
                      "student_code", (~second).alias("started"),
                      (second & F.col("sace_code").isNotNull() & F.col("student_code").isNotNull()).alias("went_on"))
              .groupBy(*key).agg(F.max("started").alias("started"), F.max("went_on").alias("went_on"))
              .where("started"))
    next_year = docs.select("school_number", (F.col("year") - 1).alias("year")).distinct()
    return (takers.join(next_year, ["school_number", "year"], "left_semi")
            .groupBy("school_number", "year", "sace_code")
            .agg(F.count(F.lit(1)).alias("cohort"),
                 F.count(F.when(F.col("went_on"), 1)).alias("continued")))


def class_semester_continuity(docs: DataFrame) -> DataFrame:
    """Class codes taught in both semesters, and whether the teachers and the
    packed certificate codes stayed the same."""
    roster = C.derive_teacher_code(C.teacher_roster(docs)).select(
        *SY, "roster_semester", "roster_pos", "teacher_code")
    rows = (C.first_per_teacher_class(docs)
            .where(F.col("bos_class_code").isNotNull() & F.col("subject_code").isNotNull()
                   & F.col("class_code").isNotNull())
            .join(roster, [*SY, "roster_semester", "roster_pos"], "left"))
    per_sem = (rows.groupBy(*SY, "class_code", "semester")
               .agg(F.array_sort(F.collect_set("teacher_code")).alias("teachers"),
                    F.array_sort(F.collect_set("bos_class_code")).alias("bos")))
    s1 = per_sem.where(F.col("semester") == 1).drop("semester")
    s2 = (per_sem.where(F.col("semester") == 2).drop("semester")
          .withColumnsRenamed({"teachers": "teachers2", "bos": "bos2"}))
    return s1.join(s2, [*SY, "class_code"]).select(
        *SY, "class_code",
        (F.col("teachers") == F.col("teachers2")).alias("same_teachers"),
        (F.col("bos") == F.col("bos2")).alias("same_bos"))


def teacher_history(teachers: DataFrame) -> DataFrame:
    """Years in which each school's teacher code was exported."""
    return (teachers.where(F.col("teacher_code").isNotNull())
            .groupBy("school_number", "teacher_code")
            .agg(F.array_sort(F.collect_set("year")).alias("years"),
                 F.min("year").alias("first_year"),
                 F.max("year").alias("last_year"),
                 F.array_sort(F.collect_set("family_name")).alias("names"))
            .select("school_number", "teacher_code", "years", "first_year", "last_year",
                    F.size("years").alias("n_years"), "names"))


# --- approximate summaries -------------------------------------------------------

#: HLL sketch size: 2^14 registers, about 0.8% standard error. Small groups
#: stay in the sketch's exact list mode.
HLL_LG_K = 14


def approx_distinct_students(enrolments: DataFrame) -> DataFrame:
    """Estimated distinct students per year and stage. Each task builds one HLL sketch
    per year and stage, and these are merged: no exact distinct set is assembled."""
    student = F.concat_ws("/", F.col("school_number").cast("string"), "student_code")
    return (enrolments.where(F.col("stage").isNotNull() & F.col("student_code").isNotNull())
            .groupBy("year", "stage")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(student, HLL_LG_K)).cast("long")
                 .alias("students_estimate")))


def approx_class_size_quantiles(sizes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile class size per year and stage (rank error
    about 1/accuracy of the group), with the exact class count."""
    return (sizes.where(F.col("stage").isNotNull())
            .groupBy("year", "stage")
            .agg(F.count(F.lit(1)).alias("n_classes"),
                 F.percentile_approx("n_students", [0.5, 0.9], accuracy).alias("q"))
            .select("year", "stage", "n_classes",
                    F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90")))


def approx_top_subjects(enrolments: DataFrame, k: int = 10) -> DataFrame:
    """The k subjects with most enrolment rows per year.

    Counts are combined per task before the shuffle, so each task sends at most
    one row per (year, subject); the subject list per year is tiny, and the
    ranking runs on those totals.
    """
    counts = enrolments.groupBy("year", "sace_code").agg(
        F.count(F.lit(1)).alias("rows_estimate"))
    w = Window.partitionBy("year").orderBy(F.desc("rows_estimate"), F.asc("sace_code"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


# --- forecast --------------------------------------------------------------------

def enrolment_forecast(enrolments: DataFrame, min_years: int = 2) -> DataFrame:
    """Next year's Stage 1 and Stage 2 students per school and subject.

    A least-squares line through the yearly distinct-student counts of each
    (school, stage, subject), evaluated at the school's next year; with fewer
    than ``min_years`` points the last count is carried forward. Forecasts are
    rounded and never negative.
    """
    yearly = (enrolments.where(F.col("stage").isin(1, 2))
              .select("school_number", "stage", "sace_code", "year", "student_code")
              .distinct()
              .groupBy("school_number", "stage", "sace_code", "year")
              .agg(F.count(F.lit(1)).alias("students")))
    next_year = (yearly.groupBy("school_number")
                 .agg((F.max("year") + 1).alias("forecast_year")))
    fit = (yearly.groupBy("school_number", "stage", "sace_code")
           .agg(F.count(F.lit(1)).alias("n_years"),
                F.max_by("students", "year").alias("last_students"),
                F.regr_slope("students", "year").alias("slope"),
                F.regr_intercept("students", "year").alias("intercept")))
    line = F.col("intercept") + F.col("slope") * F.col("forecast_year")
    estimate = F.when((F.col("n_years") >= min_years) & F.col("slope").isNotNull(), line) \
        .otherwise(F.col("last_students"))
    return (fit.join(next_year, "school_number")
            .select("school_number", "stage", "sace_code", "forecast_year", "n_years",
                    "last_students",
                    F.greatest(F.round(estimate), F.lit(0)).cast("long").alias("forecast")))


def class_successors(rows: DataFrame) -> DataFrame:
    """Which semester 2 class continues each semester 1 class of a subject.

    Pairs that share most students go first, then by code; a class is in one pair at
    most. Any pair left out has a class that stands in a better pair. One school's
    pairs of one subject are matched together: they are few, whatever its size.
    """
    subject = ["school_number", "year", "stage", "sace_code"]
    taken = (rows.where("stage is not null and student_code is not null")
             .select(*subject, "semester", "student_code", "class_code").distinct())
    first, second = (taken.where(F.col("semester") == n).select(*subject, "student_code", F.col("class_code").alias(c))
                     for n, c in ((1, "school_class_code"), (2, "successor_code")))
    shared = (first.join(second, [*subject, "student_code"])
              .groupBy(*subject, "school_class_code", "successor_code").agg(F.count(F.lit(1)).alias("shared_students")))
    pair = F.struct((-F.col("shared_students")).alias("less"), "school_class_code", "successor_code")
    ranked = shared.groupBy(*subject).agg(F.sort_array(F.collect_list(pair)).alias("pairs"))

    def add_free(chosen: F.Column, new: F.Column) -> F.Column:
        used = F.exists(chosen, lambda old: (old["school_class_code"] == new["school_class_code"])
                        | (old["successor_code"] == new["successor_code"]))
        return F.when(used, chosen).otherwise(F.concat(chosen, F.array(new)))

    return (ranked.select(*subject, F.explode(F.aggregate("pairs", F.slice("pairs", 1, 0), add_free)).alias("p"))
            .select(*subject, "p.school_class_code", "p.successor_code", (-F.col("p.less")).alias("shared_students")))


def repeat_enrolments(rows: DataFrame) -> DataFrame:
    """Enrolments in a subject that the student took at the same stage in an earlier
    year, at any school. Students are told by their registration number."""
    subject = ["registration_number", "stage", "sace_code"]
    taken = (rows.withColumn("registration_number", F.btrim("bos_code", F.lit(" \t\n\x0b\f\r")))
             .where((F.col("registration_number") != "") & F.col("stage").isin(1, 2))
             .select(*subject, "school_number", "year").distinct())
    years = Window.partitionBy(*subject).orderBy("year")
    here = Window.partitionBy(*subject, "school_number")
    return (taken.withColumn("n_earlier_years", (F.dense_rank().over(years) - 1).cast("long"))
            .withColumn("last_year", F.max("year").over(years.rangeBetween(Window.unboundedPreceding, -1)))
            .withColumn("same_school", F.min("year").over(here) < F.col("year"))
            .where("n_earlier_years > 0")
            .select("registration_number", "school_number", "year", "stage", "sace_code", "last_year",
                    "n_earlier_years", "same_school"))
