"""Enrolments: which students take which accredited classes, under which number.

Per document, a student's lesson names a class by its code; the class is
scheduled through timetable entries, each naming a teacher. An enrolment row is
one distinct (student, registration number, class code, class id, packed code,
teacher id, teacher code) combination with the teacher fields then dropped, so
a class taught by two teachers gives two identical rows. Rows are kept for
accredited classes (packed code present) of one cohort.

Plan shape: a document is one row that holds its lessons, classes, timetable and
teachers, so its enrolments are found inside that row. The classes become a small
map by class code, with their numbers; then the lessons are exploded and look their
code up. No lesson or enrolment is shuffled, sorted or hashed for this, and a task
needs the memory of one document, whatever the size of the archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions import rules
from rollbook.schemas import ARRAYS, DOC
from rollbook.sources import archive

ENROLMENT_COLUMNS = [
    "school_number", "registration_number", "student_code", "year", "semester",
    "stage", "sace_code", "credits", "enrolment_number", "results_due",
    "program_variant", "teaching_school_number", "assessment_school_number",
    "class_number", "enrolment_status", "repeat_indicator", "school_class_code",
    "stage1_grade", "partial_credits", "ed_id",
]

NUMBER_GROUP = ["stage_key", "sace_code", "credits"]

CLASS_FIELDS = ["class_code", "class_name_id", "bos_class_code", "class_pos"]


def join_lessons_classes(docs: DataFrame) -> DataFrame:
    """Every (lesson, class) pair of a document with equal class codes."""
    cls = archive.flatten_class_names(docs).select(
        *DOC, F.col("pos").alias("class_pos"), "class_name_id", "class_code",
        "bos_class_code")
    return (archive.lessons(docs)
            .join(cls, [*DOC, "class_code"])
            .select(*DOC, "student_pos", "lesson_pos", "student_code", "class_pos",
                    "class_name_id", "class_code", "bos_class_code"))


def join_lessons_timetable(docs: DataFrame) -> DataFrame:
    """Resolved lessons with every timetable entry of their class id."""
    tt = archive.flatten_timetable(docs).select(
        *DOC, F.col("pos").alias("timetable_pos"), "class_name_id", "teacher_id")
    return (join_lessons_classes(docs)
            .join(tt, [*DOC, "class_name_id"])
            .select(*DOC, "student_pos", "lesson_pos", "class_pos", "timetable_pos",
                    "class_name_id", "teacher_id"))


def join_lessons_teachers(docs: DataFrame) -> DataFrame:
    """Scheduled lessons with every teacher element of their teacher id."""
    tch = archive.flatten_teachers(docs).select(
        *DOC, F.col("pos").alias("teacher_pos"), "teacher_id",
        F.col("code").alias("teacher_code"))
    return (join_lessons_timetable(docs)
            .join(tch, [*DOC, "teacher_id"])
            .select(*DOC, "student_pos", "lesson_pos", "class_pos", "timetable_pos",
                    "teacher_pos", "teacher_id", "teacher_code"))


def scheduled_classes(docs: DataFrame, cohort: str) -> DataFrame:
    """Accredited classes of one cohort with each distinct (teacher id,
    teacher source code) that teaches them. Repeated timetable pairs and
    repeated teacher elements are collapsed first; the enrolment distinct
    would collapse them anyway."""
    cls = (archive.flatten_class_names(docs)
           .where(F.col("bos_class_code").isNotNull()
                  & rules.in_cohort("bos_class_code", cohort)
                  & F.col("class_code").isNotNull())
           .select(*DOC, F.col("pos").alias("class_pos"), "class_name_id",
                   "class_code", "bos_class_code"))
    tt = (archive.flatten_timetable(docs)
          .select(*DOC, "class_name_id", "teacher_id").distinct())
    tch = (archive.flatten_teachers(docs)
           .select(*DOC, "teacher_id", F.col("code").alias("teacher_source_code"))
           .distinct())
    return cls.join(tt, [*DOC, "class_name_id"]).join(tch, [*DOC, "teacher_id"])


def _group_columns(bos: str = "bos_class_code") -> list:
    stage = rules.stage_number(bos)
    return [rules.cohort(bos).alias("cohort"), stage.alias("stage"),
            rules.sace_code(bos).alias("sace_code"), rules.credits(bos).alias("credits"),
            # A null stage is its own numbering group; -1 is never a real stage.
            F.coalesce(stage, F.lit(-1)).alias("stage_key")]


def _taught_classes(cohort: str) -> Column:
    """The document's accredited classes of one cohort that a known teacher is
    scheduled for, once per (class code, class id, packed code), in source order.
    ``teachers`` counts the distinct (teacher id, teacher code) of each."""
    wanted = F.filter(
        F.transform("ClassNames", lambda c, i: F.struct(
            c["Code"].alias("class_code"), c["ClassNameID"].alias("class_name_id"),
            c["BOSClassCode1"].alias("bos_class_code"), i.alias("class_pos"))),
        lambda c: (c["bos_class_code"].isNotNull() & c["class_code"].isNotNull()
                   & rules.in_cohort(c["bos_class_code"], cohort)))
    scheduled = F.transform(wanted, lambda c: F.struct(c.alias("c"), F.transform(
        F.filter("Timetable", lambda t: t["ClassNameID"] == c["class_name_id"]),
        lambda t: t["TeacherID"]).alias("ids")))
    staffed = F.transform(scheduled, lambda s: F.struct(
        *[s["c"][f].alias(f) for f in CLASS_FIELDS],
        F.size(F.array_distinct(F.transform(
            F.filter("Teachers", lambda t: F.array_contains(s["ids"], t["TeacherID"])),
            lambda t: F.struct(t["TeacherID"], t["Code"])))).alias("teachers")))
    taught = F.filter(staffed, lambda c: c["teachers"] > 0)

    def add_new(found: Column, c: Column) -> Column:
        known = F.exists(found, lambda f: (f["class_name_id"] == c["class_name_id"])
                         & (f["class_code"] == c["class_code"])
                         & (f["bos_class_code"] == c["bos_class_code"]))
        return F.when(known, found).otherwise(F.concat(found, F.array(c)))

    return F.aggregate(taught, F.slice(taught, 1, 0), add_new)


def _student_key(student: Column) -> Column:
    """Text that is equal for equal code and registration number, null being a value."""
    code, bos = student["Code"], student["BOSCode"]
    return F.concat(F.coalesce(F.length(code), F.lit(-1)).cast("string"), F.lit(":"), F.coalesce(code, F.lit("")),
                    F.coalesce(F.concat(F.lit("="), bos), F.lit("")))


def _new_codes(student: Column, place: Column) -> Column:
    """The student's distinct lesson codes. A student may be listed more than once;
    then a code counts where it comes first."""
    own = F.coalesce(archive.codes_of(student["StudentLessons"]), F.array().cast("array<string>"))
    earlier = F.filter(F.slice("Students", 1, place), lambda s: _student_key(s) == _student_key(student))
    known = F.flatten(F.transform(earlier, lambda s: F.coalesce(
        archive.codes_of(s["StudentLessons"]), F.array().cast("array<string>"))))
    return F.when(F.col("repeated"), F.array_except(own, known)).otherwise(F.array_distinct(own))


def _class_number(c: Column) -> Column:
    """1, 2, 3... by the first lesson of each code within a stage, subject and credits
    (the first six characters of the packed code); 0 without a stage."""
    place = F.array_position("code_order", c["class_code"])
    group = F.substring(c["bos_class_code"], 1, 6)
    codes = F.array_distinct(F.transform(
        F.filter("classes", lambda o: F.substring(o["bos_class_code"], 1, 6) == group),
        lambda o: o["class_code"]))
    before = F.filter(F.array_intersect(F.slice("code_order", 1, place.cast("int")), codes), lambda x: x.isNotNull())
    return F.when(rules.stage_number(c["bos_class_code"]).isNull(), 0).otherwise(F.size(before))


def enrolment_rows(docs: DataFrame, cohort: str = "ms", numbered: bool = False) -> DataFrame:
    """Distinct enrolment combinations, with their ``class_number`` if ``numbered``.

    Columns: DOC, student_code, bos_code, class_code, class_name_id,
    bos_class_code, the derived cohort, stage, sace_code, credits, stage_key, and
    ``position``: where the combination first occurs in the document (student,
    lesson, class element).
    """
    keys = F.transform("Students", _student_key)
    prepared = archive.computed_once(
        docs.dropna(subset=DOC).select(*DOC, *ARRAYS),
        _taught_classes(cohort).alias("classes"),
        (F.size(F.array_distinct(keys)) < F.size(keys)).alias("repeated"),
        *([F.array_distinct(archive.lesson_codes()).alias("code_order")] if numbered else []))
    number = [("class_number", _class_number)] if numbered else []
    entries = F.transform("classes", lambda c: F.struct(
        *[c[f].alias(f) for f in [*CLASS_FIELDS, "teachers"]], *[n(c).alias(name) for name, n in number]))
    by_code = F.map_from_entries(F.transform(
        F.array_distinct(F.transform("classes", lambda c: c["class_code"])),
        lambda code: F.struct(code, F.filter("entries", lambda c: c["class_code"] == code))))
    students = F.transform("Students", lambda s, i: F.struct(
        i.alias("student_pos"), s["Code"].alias("student_code"), s["BOSCode"].alias("bos_code"),
        archive.codes_of(s["StudentLessons"]).alias("codes"), _new_codes(s, i).alias("new_codes")))
    with_entries = archive.computed_once(prepared, entries.alias("entries"))
    rows = (archive.computed_once(with_entries, by_code.alias("by_code"), students.alias("pupils"))
            .select(*DOC, "by_code", F.explode("pupils").alias("s"))
            .select(*DOC, "by_code", "s", F.explode("s.new_codes").alias("class_code"))
            .where(F.col("class_code").isNotNull())
            .select(*DOC, "s", "class_code", F.explode(F.col("by_code")[F.col("class_code")]).alias("c"))
            # One row for each teacher of the class.
            .select(*DOC, "s", "class_code", "c", F.explode(F.array_repeat(F.lit(1), F.col("c.teachers")))))
    lesson_pos = (F.array_position("s.codes", F.col("class_code")) - 1).cast("int")
    return rows.select(
        *DOC, "s.student_code", "s.bos_code", "class_code", "c.class_name_id", "c.bos_class_code",
        F.struct("s.student_pos", lesson_pos.alias("lesson_pos"), "c.class_pos").alias("position"),
        *[f"c.{name}" for name, _ in number]).select("*", *_group_columns())


def class_numbers(docs: DataFrame, cohort: str = "ms") -> DataFrame:
    """Class numbers per (document, cohort, stage, subject, credits, class code):
    1, 2, 3... by first appearance in enrolment order; 0 for a null stage.

    Enrolment order is (student, lesson, class element). A lesson names one
    code, so a code's first enrolment is its first lesson followed by its
    first scheduled class element of the group: both are partial aggregates
    (one row per code leaves each task), and only the per-code rows meet in
    the ranking window. No group of enrolment rows is ever held by one task.
    """
    group = [*DOC, "cohort", *NUMBER_GROUP]
    first_class = (scheduled_classes(docs, cohort)
                   .select(*DOC, "class_code", "class_pos", *_group_columns())
                   .groupBy(*group, "class_code")
                   .agg(F.min("class_pos").alias("first_class")))
    first_lesson = (archive.lessons(docs)
                    .groupBy(*DOC, "class_code")
                    .agg(F.min(F.struct("student_pos", "lesson_pos")).alias("first_lesson")))
    codes = first_class.join(first_lesson, [*DOC, "class_code"])
    w = Window.partitionBy(*group).orderBy("first_lesson", "first_class")
    return (codes.withColumn("class_number", F.when(F.col("stage_key") == -1, F.lit(0))
                             .otherwise(F.dense_rank().over(w)))
            .drop("first_lesson", "first_class"))


def numbered_enrolments(docs: DataFrame, cohort: str = "ms") -> DataFrame:
    """Enrolment rows with their class number (internal columns kept), which is that
    of ``class_numbers``."""
    return enrolment_rows(docs, cohort, numbered=True)


def enrolment_layout(rows: DataFrame, *keep: str) -> DataFrame:
    """The 20 enrolment import columns, in import order, and those in ``keep``."""
    school = F.col("school_number")
    return rows.select(
        school.alias("school_number"),
        F.coalesce("bos_code", F.lit("")).alias("registration_number"),
        "student_code", "year", "semester", "stage", "sace_code", "credits",
        F.lit("").alias("enrolment_number"),
        rules.enrolment_results_due("class_code", "semester").alias("results_due"),
        F.lit("").alias("program_variant"),
        school.alias("teaching_school_number"),
        school.alias("assessment_school_number"),
        F.col("class_number").cast("int").alias("class_number"),
        F.lit("E").alias("enrolment_status"),
        F.lit("N").alias("repeat_indicator"),
        F.col("class_code").alias("school_class_code"),
        F.lit("").alias("stage1_grade"),
        F.lit("").alias("partial_credits"),
        F.col("student_code").alias("ed_id"), *keep)


def enrolment_export(docs: DataFrame, cohort: str = "ms") -> DataFrame:
    """Enrolment import rows of one cohort for every document in ``docs``."""
    return enrolment_layout(numbered_enrolments(docs, cohort))


def number_classes(docs: DataFrame, cohort: str = "both") -> DataFrame:
    """The class-number table itself, one row per numbered class code. Both cohorts
    are numbered in one pass, each on its own."""
    return (class_numbers(docs, cohort)
            .select("school_number", "year", "semester", "cohort",
                    F.when(F.col("stage_key") >= 0, F.col("stage_key")).alias("stage"),
                    "sace_code", "credits",
                    F.col("class_code").alias("school_class_code"),
                    F.col("class_number").cast("int").alias("class_number")))
