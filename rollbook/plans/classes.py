"""Classes and teachers of a school year.

The roster is the distinct union of both semesters' staff lists. Each roster
teacher is paired with the timetable entries of each semester and those with
the semester's classes; the first pair per (teacher id, class id) is kept, then
accredited classes of the cohort. A teacher's export code is derived from the
names, so two people can share it; across semesters the first row per (teacher
code, class code) wins. Class numbers come from the school year's enrolments,
matched by class code alone, so a code numbered differently in two semesters
gives two rows.

Scope keys: joins and windows all include the school year (and the semester
where it applies), so groups are bounded by one school's staff and classes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions import rules
from rollbook.operators.ordering import keep_first
from rollbook.schemas import SY
from rollbook.sources import archive

CLASS_COLUMNS = [
    "school_number", "year", "stage", "sace_code", "credits", "class_number",
    "program_variant", "semester", "teacher_code", "school_class_code", "results_due",
]

TEACHER_COLUMNS = [
    "school_number", "year", "teacher_code", "family_name", "initials", "title",
    "type", "teachers_registration_number", "email_address", "given_names",
    "date_of_birth", "gender",
]

TEACHER_FIELDS = ["teacher_id", "code", "first_name", "last_name", "salutation"]

#: Order of the per-semester class rows: roster order, then timetable, then class.
CLASS_ORD = ["roster_semester", "roster_pos", "timetable_pos", "class_pos"]

#: What puts exported class rows in source order, after their semester.
SOURCE_ORDER = [*CLASS_ORD, "number_order"]


def teacher_roster(docs: DataFrame) -> DataFrame:
    """Distinct teacher records of a school year, each with the semester and
    array position of its first occurrence (null equals null)."""
    return (archive.flatten_teachers(docs)
            .groupBy(*SY, *TEACHER_FIELDS)
            .agg(F.min(F.struct("semester", "pos")).alias("_first"))
            .select(*SY,
                    F.col("_first.semester").alias("roster_semester"),
                    F.col("_first.pos").alias("roster_pos"),
                    *TEACHER_FIELDS))


def derive_teacher_code(roster: DataFrame) -> DataFrame:
    """Roster rows with the export teacher code and initials."""
    return roster.select(
        *SY, "roster_semester", "roster_pos", "teacher_id",
        rules.teacher_code("first_name", "last_name").alias("teacher_code"),
        rules.initials("first_name").alias("initials"))


def _semesters(docs: DataFrame) -> DataFrame:
    return docs.select(*SY, "semester").distinct()


def left_join_teachers_timetable(docs: DataFrame, roster: DataFrame | None = None) -> DataFrame:
    """Each roster row in each semester of its school year, with that
    semester's timetable entries for its teacher id (null when none)."""
    roster = teacher_roster(docs) if roster is None else roster
    tt = archive.flatten_timetable(docs).select(
        *SY, "semester", F.col("pos").alias("timetable_pos"), "class_name_id",
        "teacher_id")
    return (roster.join(_semesters(docs), SY)
            .join(tt, [*SY, "semester", "teacher_id"], "left")
            .select(*SY, "semester", "roster_semester", "roster_pos", "teacher_id",
                    "timetable_pos", "class_name_id"))


def _class_side(docs: DataFrame) -> DataFrame:
    return archive.flatten_class_names(docs).select(
        *SY, "semester", F.col("pos").alias("class_pos"), "class_name_id",
        "class_code", "bos_class_code", "subject_code")


def first_per_teacher_class(docs: DataFrame) -> DataFrame:
    """Per semester, the first roster-timetable-class row for each (teacher
    id, class id), with the classes joined on the left (nulls kept)."""
    pairs = left_join_teachers_timetable(docs).join(
        _class_side(docs), [*SY, "semester", "class_name_id"], "left")
    first = keep_first(pairs, [*SY, "semester", "teacher_id", "class_name_id"],
                       [F.col(c).asc_nulls_first() for c in CLASS_ORD])
    return first.select(*SY, "semester", "teacher_id", "class_name_id",
                        "roster_semester", "roster_pos", "class_code",
                        "bos_class_code", "subject_code")


def semester_class_rows(docs: DataFrame, cohort: str = "ms",
                        roster: DataFrame | None = None) -> DataFrame:
    """Per-semester class rows of one cohort before the cross-semester step, for one
    document per school semester.

    These are the accredited rows of ``first_per_teacher_class``. The first row of a
    (teacher id, class id) has the teacher's first roster row, the pair's first timetable
    entry and the class's first element. The last two are found inside the document's own
    row, so only the accredited classes leave the task that reads it.
    """
    roster = teacher_roster(docs) if roster is None else roster
    teachers = keep_first(roster.select(*SY, "teacher_id", "roster_semester", "roster_pos", "first_name", "last_name"),
                          [*SY, "teacher_id"], ["roster_semester", "roster_pos"])
    prepared = archive.computed_once(
        docs.select(*SY, "semester", "ClassNames", "Timetable"),
        F.transform("ClassNames", lambda c: c["ClassNameID"]).alias("class_ids"),
        F.transform("Timetable", lambda t: F.struct(t["ClassNameID"], t["TeacherID"])).alias("pairs"))
    first_entries = (F.array_position("pairs", F.col("pair")) == F.col("timetable_pos") + 1)
    taught = (prepared.select("*", F.posexplode("pairs").alias("timetable_pos", "pair"))
              .where(F.col("pair.TeacherID").isNotNull() & first_entries)
              .withColumn("class_pos", (F.array_position("class_ids", F.col("pair.ClassNameID")) - 1).cast("int"))
              .where("class_pos >= 0")
              .select(*SY, "semester", "timetable_pos", "class_pos", F.col("pair.TeacherID").alias("teacher_id"),
                      F.col("ClassNames")[F.col("class_pos")].alias("c"))
              .select(*SY, "semester", "timetable_pos", "class_pos", "teacher_id",
                      F.col("c.Code").alias("class_code"), F.col("c.BOSClassCode1").alias("bos_class_code"),
                      F.col("c.SubjectCode").alias("subject_code")))
    accredited = taught.where(F.col("bos_class_code").isNotNull()
                              & F.col("subject_code").isNotNull()
                              & rules.in_cohort("bos_class_code", cohort)).join(teachers, [*SY, "teacher_id"])
    stage = rules.stage_text("bos_class_code")
    subject = rules.sace_code("bos_class_code")
    credit = rules.credits("bos_class_code")
    return accredited.select(
        *SY, "semester", *CLASS_ORD, "teacher_id", "bos_class_code",
        stage.alias("stage"), subject.alias("sace_code"), credit.alias("credits"),
        rules.teacher_code("first_name", "last_name").alias("teacher_code"),
        F.col("class_code").alias("school_class_code"),
        rules.class_results_due(F.lit(cohort), "semester", stage, subject, credit)
        .alias("results_due"))


def first_across_semesters(rows: DataFrame) -> DataFrame:
    """One class row per (school year, teacher code, class code): semester 1
    first, then roster, timetable and class order. Null codes group together."""
    return keep_first(rows, [*SY, "teacher_code", "school_class_code"],
                      [F.col("semester").asc(), *CLASS_ORD])


def class_number_pairs(enrolments: DataFrame) -> DataFrame:
    """Distinct (school year, class code, class number) among enrolment rows,
    each with the place of its first row (``number_order``): the semester, then
    the row's ``position`` if the enrolments carry it."""
    place = ["semester", *[c for c in ("position",) if c in enrolments.columns]]
    return (enrolments.groupBy(*SY, "school_class_code", "class_number")
            .agg(F.min(F.struct(*place)).alias("number_order")))


def lookup_class_numbers(classes: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Class rows with each class number their code carries in the school
    year's enrolments (one row per number; null when there is none)."""
    pairs = class_number_pairs(enrolments)
    return classes.join(pairs, [*SY, "school_class_code"], "left")


def class_layout(rows: DataFrame, *keep: str) -> DataFrame:
    return rows.select(
        "school_number", "year", "stage", "sace_code", "credits",
        F.col("class_number").cast("int").alias("class_number"),
        F.lit("").alias("program_variant"), "semester", "teacher_code",
        "school_class_code", "results_due", *keep)


def class_export(docs: DataFrame, enrolments: DataFrame, cohort: str = "ms",
                 roster: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Numbered class import rows of one cohort per school year.

    ``enrolments`` is the enrolment export of the same documents and cohort;
    ``keep`` names further columns to return, such as ``SOURCE_ORDER``.
    """
    rows = first_across_semesters(semester_class_rows(docs, cohort, roster))
    return class_layout(lookup_class_numbers(rows, enrolments), *keep)


def teacher_export(docs: DataFrame, classes: DataFrame,
                   roster: DataFrame | None = None) -> DataFrame:
    """The teachers of ``ordered_teachers`` in the teacher import layout."""
    return ordered_teachers(docs, classes, roster).drop("roster_order")


def ordered_teachers(docs: DataFrame, classes: DataFrame,
                     roster: DataFrame | None = None) -> DataFrame:
    """Roster teachers whose derived code teaches one of ``classes`` in the
    same school year, in the teacher import layout, distinct. Only the teacher
    codes of ``classes`` count, so unnumbered rows of one semester do as well.
    ``roster_order`` is the row's first place in the roster."""
    roster = teacher_roster(docs) if roster is None else roster
    coded = roster.withColumn("teacher_code",
                              rules.teacher_code("first_name", "last_name"))
    taught = classes.select(*SY, "teacher_code").where(F.col("teacher_code").isNotNull())
    active = coded.join(taught, [*SY, "teacher_code"], "left_semi")
    rows = active.select(
        F.struct("roster_semester", "roster_pos").alias("place"),
        "school_number", "year", "teacher_code",
        F.col("last_name").alias("family_name"),
        rules.initials("first_name").alias("initials"),
        F.col("salutation").alias("title"),
        F.lit("T").alias("type"),
        F.lit("").alias("teachers_registration_number"),
        F.lit("").alias("email_address"),
        F.col("first_name").alias("given_names"),
        F.lit("").alias("date_of_birth"),
        F.lit("").alias("gender"))
    return rows.groupBy(*TEACHER_COLUMNS).agg(F.min("place").alias("roster_order"))


def semi_join_active_teachers(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Roster rows whose derived code matches class rows of their school year,
    with the number of matching class rows."""
    coded = derive_teacher_code(teacher_roster(docs)).where(
        F.col("teacher_code").isNotNull())
    counts = (classes.where(F.col("teacher_code").isNotNull())
              .groupBy(*SY, "teacher_code").agg(F.count(F.lit(1)).alias("n_class_rows")))
    return coded.join(counts, [*SY, "teacher_code"]).select(
        *SY, "roster_semester", "roster_pos", "teacher_id", "teacher_code",
        "n_class_rows")
