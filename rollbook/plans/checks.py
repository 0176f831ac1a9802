"""Checks and reports over the documents and the export tables.

Each report is a grouped count or an anti-join, keyed by document or school
year, so it runs as partial aggregates with one shuffle of already-reduced
rows. Array-local counts (defects inside one array) use higher-order
functions on the document row itself and need no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions import rules
from rollbook.plans import classes as C
from rollbook.schemas import ARRAYS, DOC, SY
from rollbook.sources import archive

KEY = ["school_number", "year", "semester"]


# --- classes -----------------------------------------------------------------

def filter_accredited(docs: DataFrame) -> DataFrame:
    """Class elements with a packed certificate code ('' counts) and a subject."""
    return (archive.flatten_class_names(docs)
            .where(F.col("bos_class_code").isNotNull() & F.col("subject_code").isNotNull())
            .select(*KEY, "pos", "class_name_id", "class_code", "subject_code",
                    "bos_class_code"))


def _with_code(docs: DataFrame) -> DataFrame:
    return archive.flatten_class_names(docs).where(F.col("bos_class_code").isNotNull())


def split_cohort(docs: DataFrame) -> DataFrame:
    return _with_code(docs).select(*KEY, "pos", "class_code", "bos_class_code",
                                   rules.cohort("bos_class_code").alias("cohort"))


def split_subject_code(docs: DataFrame) -> DataFrame:
    b = "bos_class_code"
    return _with_code(docs).select(
        *KEY, "pos", b, rules.stage_text(b).alias("stage"),
        rules.sace_code(b).alias("sace_code"), rules.credits(b).alias("credits"),
        rules.stage_number(b).alias("stage_number"))


def coerce_stage(docs: DataFrame) -> DataFrame:
    """Packed codes whose stage is not a digit (or that are empty)."""
    return (_with_code(docs)
            .where(rules.stage_number("bos_class_code").isNull())
            .groupBy(*KEY, "bos_class_code")
            .agg(F.count(F.lit(1)).alias("n_classes")))


def class_results_due(docs: DataFrame) -> DataFrame:
    b = "bos_class_code"
    return (filter_accredited(docs)
            .select(*KEY, "pos", b,
                    rules.class_results_due(rules.cohort(b), "semester", rules.stage_text(b),
                                            rules.sace_code(b), rules.credits(b))
                    .alias("results_due")))


def overlong_class_codes(classes: DataFrame) -> DataFrame:
    """Distinct class codes of the export longer than the import accepts."""
    length = F.length("school_class_code")
    return (classes.where(length > rules.MAX_CLASS_CODE_LENGTH)
            .select(*KEY, "school_class_code", length.alias("length"))
            .distinct())


def class_code_verdict(classes: DataFrame) -> DataFrame:
    """Pass or fail per batch (semester 1, semester 2, all) of a school year."""
    ok = F.coalesce(F.length("school_class_code") <= rules.MAX_CLASS_CODE_LENGTH, F.lit(True))
    batches = F.array(F.col("semester").cast("string"), F.lit("all"))
    return (classes.select(*SY, F.explode(batches).alias("batch"), ok.alias("ok"))
            .groupBy(*SY, "batch")
            .agg(F.count(F.lit(1)).alias("rows"), F.bool_and("ok").alias("passed")))


def flag_shared_class_codes(classes: DataFrame) -> DataFrame:
    """Every class row whose code is on more than one class row of its school
    year (rows, not teachers), with that count. Null codes count together."""
    per_code = Window.partitionBy(*SY, "school_class_code")
    return (classes.withColumn("n_rows", F.count(F.lit(1)).over(per_code))
            .where(F.col("n_rows") > 1)
            .select(*[c for c in C.CLASS_COLUMNS if c != "program_variant"], "n_rows"))


def conflict_summary(flagged: DataFrame) -> DataFrame:
    """Per school year with shared class codes: flagged rows and codes."""
    return flagged.groupBy(*SY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("school_class_code").alias("codes"))


def route_class_files(classes: DataFrame, swd: bool = False) -> DataFrame:
    return (classes.withColumn("file", rules.class_file("stage", "semester", swd))
            .where(F.col("file").isNotNull())
            .groupBy(*SY, "file").agg(F.count(F.lit(1)).alias("rows")))


def route_enrolment_files(enrolments: DataFrame, swd: bool = False) -> DataFrame:
    return (enrolments.withColumn("file", rules.enrolment_file("stage", "semester", swd))
            .where(F.col("file").isNotNull())
            .groupBy(*SY, "file").agg(F.count(F.lit(1)).alias("rows")))


def _problems(rows: DataFrame, *found: tuple[str, F.Column, str]) -> DataFrame:
    """One row per problem of each file row; ``found`` has name, condition and
    the column that names the item."""
    each = F.array(*[F.when(condition, F.struct(F.lit(name).alias("problem"), F.col(item).alias("item")))
                     for name, condition, item in found])
    return (rows.select(*SY, "file", F.explode(F.filter(each, lambda p: p.isNotNull())).alias("p"))
            .select(*SY, "file", "p.problem", "p.item"))


def import_preflight(classes: DataFrame, enrolments: DataFrame, teachers: DataFrame) -> DataFrame:
    """What the authority would refuse in the import files, or could not match
    between them, with the number of rows each problem affects."""
    too_long = F.length("school_class_code") > rules.MAX_CLASS_CODE_LENGTH
    classes = (classes.withColumn("file", rules.class_file("stage", "semester"))
               .where(F.col("file").isNotNull()))
    enrolments = (enrolments.withColumn("file", rules.enrolment_file("stage", "semester"))
                  .where(F.col("file").isNotNull()))
    numbered = [*SY, "school_class_code", "class_number"]
    known = classes.select(*numbered).distinct().withColumn("known", F.lit(True))
    found = [
        _problems(classes, ("long_class_code", too_long, "school_class_code"),
                  ("no_teacher_code", F.col("teacher_code").isNull(), "school_class_code"),
                  ("no_class_number", F.col("class_number").isNull(), "school_class_code")),
        _problems(enrolments.join(known, numbered, "left"),
                  ("long_class_code", too_long, "school_class_code"),
                  ("no_class_row", F.col("known").isNull(), "school_class_code"),
                  ("no_registration_number", F.col("registration_number") == "", "student_code")),
        _problems(teachers.withColumn("file", F.lit("TeacherImport")),
                  ("special_character", F.col("given_names").rlike("[^A-Za-z]"), "teacher_code")),
    ]
    return (found[0].union(found[1]).union(found[2])
            .groupBy(*SY, "file", "problem", "item").agg(F.count(F.lit(1)).alias("rows")))


def unrouted_enrolments(enrolments: DataFrame) -> DataFrame:
    return (enrolments.where(rules.enrolment_file("stage", "semester").isNull())
            .groupBy(*KEY, "stage").agg(F.count(F.lit(1)).alias("rows")))


def enrolment_results_due(enrolments: DataFrame) -> DataFrame:
    return (enrolments.select(*KEY, "student_code", "school_class_code").distinct()
            .withColumn("results_due",
                        rules.enrolment_results_due("school_class_code", "semester")))


def class_number_fanout(enrolments: DataFrame) -> DataFrame:
    return (enrolments.where(F.col("class_number").isNotNull())
            .groupBy(*SY, "school_class_code")
            .agg(F.array_sort(F.collect_set("class_number")).alias("numbers"))
            .withColumn("n_numbers", F.size("numbers").cast("long"))
            .where(F.col("n_numbers") >= 2)
            .select(*SY, "school_class_code", "n_numbers", "numbers"))


def missing_registration_numbers(enrolments: DataFrame) -> DataFrame:
    return (enrolments.where(F.col("registration_number") == "")
            .groupBy(*KEY, "student_code")
            .agg(F.count(F.lit(1)).alias("n_enrolments"),
                 F.array_sort(F.collect_set("stage")).alias("stages")))


# --- documents ---------------------------------------------------------------

def unresolved_lessons(docs: DataFrame) -> DataFrame:
    """Lesson rows whose code names no class of the same document."""
    codes = (archive.flatten_class_names(docs)
             .where(F.col("class_code").isNotNull())
             .select(*DOC, "class_code").distinct())
    return archive.lessons(docs).join(codes, [*DOC, "class_code"], "left_anti")


def unresolved_lesson_codes(docs: DataFrame) -> DataFrame:
    return (unresolved_lessons(docs)
            .groupBy(*KEY, "class_code")
            .agg(F.count(F.lit(1)).alias("n_lessons"),
                 F.countDistinct("student_pos").alias("n_students")))


def unscheduled_classes(docs: DataFrame) -> DataFrame:
    scheduled = (archive.flatten_timetable(docs)
                 .where(F.col("class_name_id").isNotNull())
                 .select(*DOC, "class_name_id").distinct())
    lesson_counts = (archive.lessons(docs).groupBy(*DOC, "class_code")
                     .agg(F.count(F.lit(1)).alias("n_lessons")))
    return (archive.flatten_class_names(docs)
            .where(F.col("bos_class_code").isNotNull())
            .join(scheduled, [*DOC, "class_name_id"], "left_anti")
            .join(lesson_counts, [*DOC, "class_code"], "left")
            .select(*KEY, "pos", "class_code", "bos_class_code",
                    F.coalesce("n_lessons", F.lit(0)).cast("long").alias("n_lessons")))


def _orphan_entries(docs: DataFrame) -> DataFrame:
    staff = (archive.flatten_teachers(docs).where(F.col("teacher_id").isNotNull())
             .select(*DOC, "teacher_id").distinct())
    return archive.flatten_timetable(docs).join(staff, [*DOC, "teacher_id"], "left_anti")


def unknown_timetable_teachers(docs: DataFrame) -> DataFrame:
    return (_orphan_entries(docs).where(F.col("teacher_id").isNotNull())
            .groupBy(*KEY, "teacher_id")
            .agg(F.count(F.lit(1)).alias("n_entries"),
                 F.countDistinct("class_name_id").alias("n_classes")))


def optional_registration_number(docs: DataFrame) -> DataFrame:
    """Documents with students but no registration number on any of them."""
    students = F.col("Students")
    return (docs.where((F.size(students) > 0)
                       & ~F.exists(students, lambda s: s["BOSCode"].isNotNull()))
            .select(*KEY, F.size(students).cast("long").alias("n_students")))


def shared_registration_numbers(docs: DataFrame) -> DataFrame:
    reg = F.regexp_replace("bos_code", r"^\s+|\s+$", "")
    return (archive.flatten_students(docs)
            .where(F.col("student_code").isNotNull())
            .select("year", "school_number", "student_code", reg.alias("registration_number"))
            .where(F.col("registration_number") != "")
            .groupBy("year", "registration_number")
            .agg(F.countDistinct("school_number", "student_code").alias("n_students"),
                 F.countDistinct("school_number").alias("n_schools"))
            .where(F.col("n_students") >= 2))


def document_quality_summary(docs: DataFrame) -> DataFrame:
    """One data-quality line per document, counted inside the document's own row."""
    def _size(a: str):
        return F.when(F.col(a).isNotNull(), F.size(a))

    def _count(a: str, pred):
        return F.coalesce(F.size(F.filter(a, pred)), F.lit(0)).cast("long")

    def _values(a: str, field: str):
        return F.coalesce(F.transform(a, lambda e: e[field]), F.array().cast("array<string>"))

    coded = archive.computed_once(docs, archive.lesson_codes().alias("lesson_codes"),
                                  F.filter(_values("Teachers", "TeacherID"), lambda t: t.isNotNull()).alias("staff"))
    checked = archive.computed_once(
        coded, F.array_except("lesson_codes", _values("ClassNames", "Code")).alias("unknown_codes"))
    return checked.select(
        *KEY,
        _size("Teachers").alias("n_teachers"),
        _size("ClassNames").alias("n_classes"),
        _size("Timetable").alias("n_timetable"),
        _size("Students").alias("n_students"),
        sum(F.col(a).isNull().cast("int") for a in ARRAYS).alias("missing_arrays"),
        _count("Teachers", lambda t: t["FirstName"].isNull() | t["LastName"].isNull()
               | (t["LastName"] == "")).alias("null_names"),
        _count("Students", lambda s: s["BOSCode"].isNull()).alias("students_no_bos"),
        _count("lesson_codes", lambda c: F.array_contains("unknown_codes", c)).alias("unresolved_lessons"),
        _count("Timetable", lambda t: t["TeacherID"].isNull() | ~F.array_contains("staff", t["TeacherID"]))
        .alias("orphan_entries"),
        _count("ClassNames", lambda c: F.length(c["Code"]) > rules.MAX_CLASS_CODE_LENGTH)
        .alias("overlong_codes"))


# --- teachers ----------------------------------------------------------------

def idle_teachers(docs: DataFrame, teachers: DataFrame) -> DataFrame:
    """Roster rows teaching no accredited class in either semester, and
    whether their derived code still reaches the teacher file."""
    taught = (C.first_per_teacher_class(docs)
              .where(F.col("bos_class_code").isNotNull() & F.col("subject_code").isNotNull())
              .select(*SY, "teacher_id").distinct())
    exported = teachers.select(*SY, "teacher_code").distinct().withColumn("exported", F.lit(True))
    roster = C.derive_teacher_code(C.teacher_roster(docs))
    return (roster.join(taught, [*SY, "teacher_id"], "left_anti")
            .join(exported, [*SY, "teacher_code"], "left")
            .select(*SY, "roster_semester", "roster_pos", "teacher_id", "teacher_code",
                    F.coalesce("exported", F.lit(False)).alias("exported")))


def teacher_code_collisions(docs: DataFrame) -> DataFrame:
    return (C.derive_teacher_code(C.teacher_roster(docs))
            .where(F.col("teacher_code").isNotNull() & F.col("teacher_id").isNotNull())
            .groupBy(*SY, "teacher_code")
            .agg(F.array_sort(F.collect_set("teacher_id")).alias("ids"))
            .withColumn("n_ids", F.size("ids").cast("long"))
            .where(F.col("n_ids") >= 2)
            .select(*SY, "teacher_code", "n_ids", "ids"))


def teacher_detail_changes(docs: DataFrame) -> DataFrame:
    fields = ["code", "first_name", "last_name", "salutation"]
    aggs = [F.count(F.lit(1)).alias("n_versions")]
    for f in fields:
        aggs += [F.countDistinct(f).alias(f"{f}_n"),
                 F.max(F.col(f).isNull().cast("int")).alias(f"{f}_null")]
    grouped = (C.teacher_roster(docs).where(F.col("teacher_id").isNotNull())
               .groupBy(*SY, "teacher_id").agg(*aggs)
               .where(F.col("n_versions") >= 2))
    differs = [F.when((F.col(f"{f}_n") > 1)
                      | ((F.col(f"{f}_n") == 1) & (F.col(f"{f}_null") == 1)), F.lit(f))
               for f in fields]
    return grouped.select(*SY, "teacher_id", "n_versions",
                          F.filter(F.array(*differs), lambda x: x.isNotNull()).alias("changed"))
