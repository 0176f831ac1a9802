"""Hand-derived results of reports and merges; all rows are made up for the tests."""

import copy
import os
import tempfile

from pyspark.sql import functions as F

from rollbook.plans import analytics as AN
from rollbook.plans import checks as CK
from rollbook.plans import classes as C
from rollbook.plans import enrolments as E
from rollbook.schemas import DOCUMENT, SY
from rollbook.sources import archive as A
from rollbook.streaming import landing as L
from tests import golden


def test_active_teachers_count_their_class_rows(golden_docs):
    classes = C.class_export(golden_docs, E.enrolment_export(golden_docs))
    rows = C.semi_join_active_teachers(golden_docs, classes).collect()
    # Two people share a derived code, so both get the class rows of that code.
    assert {(r.teacher_id, r.teacher_code): r.n_class_rows for r in rows} == {
        ("T1", "JoeB"): 6, ("T2", "JonathaF"): 5, ("T4", "JonathaF"): 5}


def test_school_year_summary(golden_docs):
    enrolments = E.enrolment_export(golden_docs)
    classes = C.class_export(golden_docs, enrolments)
    (row,) = AN.school_year_summary(
        golden_docs.select(*SY, "semester"), enrolments, classes,
        C.teacher_export(golden_docs, classes), C.teacher_roster(golden_docs),
        A.flatten_students(golden_docs)).collect()
    assert (row.school_number, row.year, row.semesters, row.n_students, row.n_teachers,
            row.enrolment_rows, row.class_rows, row.teacher_rows) == (245, 2025, 2, 4, 4, 10, 11, 3)


def test_newest_version_of_a_document_wins(spark):
    def versions(origin, *rows):
        keys = spark.createDataFrame(
            [(school, 2026, 1, origin, source, time) for school, source, time in rows],
            "school_number int, year int, semester int, origin string, source_id long, version_time string")
        return keys.withColumn("version_time", F.col("version_time").cast("timestamp")).select(
            "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in DOCUMENT.fields])

    table = os.path.join(tempfile.mkdtemp(prefix="versions-"), "documents")
    day = "2026-02-0{} 08:00:00".format
    L.merge_documents(spark, table, versions("archive", (1, 10, day(2)), (2, 11, day(2)), (3, 12, day(2))),
                      exists=False)
    L.merge_documents(spark, table, versions("landing", (1, 20, day(3)), (2, 21, day(2)), (3, 22, day(1))),
                      exists=True)
    kept = {r.school_number: (r.origin, r.source_id) for r in spark.read.parquet(table).collect()}
    # A later time wins, a tie goes to the landed file, an older file never wins.
    assert kept == {1: ("landing", 20), 2: ("landing", 21), 3: ("archive", 12)}


def test_accredited_classes(golden_docs):
    rows = CK.filter_accredited(golden_docs).collect()
    assert sorted((r.semester, r.class_name_id) for r in rows) == [
        (1, "K1"), (1, "K2"), (1, "K3"), (1, "K4"), (1, "K6"), (1, "K7"),
        (2, "K1"), (2, "K3"), (2, "K4"), (2, "K8"), (2, "K9")]


def test_changes_between_semesters(spark):
    second = copy.deepcopy(golden.SEMESTER_2)
    second["Timetable"][0]["TeacherID"] = "T2"
    second["ClassNames"][2]["BOSClassCode1"] = "2MAT10"
    second["Teachers"][1]["Salutation"] = None
    docs = golden.documents(spark, [(245, 2025, 1, 1, golden.SEMESTER_1), (245, 2025, 2, 2, second)])
    continuity = {r.class_code: (r.same_teachers, r.same_bos)
                  for r in AN.class_semester_continuity(docs).collect()}
    assert continuity == {"11ENGA": (False, True), "12MATA": (True, True), "12MATB": (True, False)}
    changes = [(r.teacher_id, r.n_versions, r.changed) for r in CK.teacher_detail_changes(docs).collect()]
    assert changes == [("T2", 2, ["salutation"])]


def test_students_who_continue_a_subject(spark):
    enrolments = spark.createDataFrame(
        [(1, 2021, 1, "MAT", "P1"), (1, 2021, 1, "MAT", "P2"), (1, 2022, 2, "MAT", "P1"),
         (2, 2021, 1, "MAT", "P1")],
        "school_number int, year int, stage int, sace_code string, student_code string")
    docs = spark.createDataFrame([(1, 2021), (1, 2022), (2, 2021)], "school_number int, year int")
    rows = AN.student_stage_progression(enrolments, docs).collect()
    assert [tuple(r) for r in rows] == [(1, 2021, "MAT", 2, 1)]


def test_teacher_history(spark):
    teachers = spark.createDataFrame(
        [(1, 2021, "AnnL", "Lee"), (1, 2023, "AnnL", "Lea"), (1, 2023, "AnnL", "Lee"), (1, 2023, None, "Fox")],
        "school_number int, year int, teacher_code string, family_name string")
    rows = AN.teacher_history(teachers).collect()
    assert [tuple(r) for r in rows] == [(1, "AnnL", [2021, 2023], 2021, 2023, 2, ["Lea", "Lee"])]
