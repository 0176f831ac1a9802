"""The two-semester school with hand-derived results."""

from pyspark.sql import functions as F

from rollbook.plans import checks as CK
from rollbook.plans import classes as C
from rollbook.plans import enrolments as E
from tests import golden


def text_rows(df):
    return sorted([["" if v is None else str(v) for v in r] for r in df.collect()])


def test_enrolments(golden_docs):
    assert text_rows(E.enrolment_export(golden_docs)) == sorted(golden.csv_rows(golden.ENROLMENTS))


def test_classes(golden_docs):
    classes = C.class_export(golden_docs, E.enrolment_export(golden_docs))
    assert text_rows(classes) == sorted(golden.csv_rows(golden.CLASSES))


def test_teachers(golden_docs):
    classes = C.class_export(golden_docs, E.enrolment_export(golden_docs))
    teachers = C.teacher_export(golden_docs, classes).drop("year")
    assert text_rows(teachers) == sorted(golden.csv_rows(golden.TEACHERS))


def test_swd_cohort(golden_docs):
    enrol = E.enrolment_export(golden_docs, "swd")
    classes = C.class_export(golden_docs, enrol, "swd")
    e = enrol.select("student_code", "registration_number", "school_class_code",
                     "class_number", "results_due").collect()
    c = classes.select("teacher_code", "school_class_code", "class_number",
                       "results_due").collect()
    assert [tuple(r) for r in e] == [("P3", "", "11ENGSWD", 1, "D")]
    assert [tuple(r) for r in c] == [("JoeB", "11ENGSWD", 1, "D")]


def test_routes_and_reports(golden_docs):
    enrol = E.enrolment_export(golden_docs)
    classes = C.class_export(golden_docs, enrol)
    class_files = {r.file: r.rows for r in CK.route_class_files(classes).collect()}
    enrol_files = {r.file: r.rows for r in CK.route_enrolment_files(enrol).collect()}
    assert class_files == {"Stage1_S1_CLASSIMP": 5, "Stage1_S2_CLASSIMP": 1, "Stage2_CLASSIMP": 5}
    assert enrol_files == {"Stage1_S1_ENRLIMP": 3, "Stage1_S2_ENRLIMP": 2, "Stage2_S1_ENRLIMP": 2}
    assert sum(r.rows for r in CK.unrouted_enrolments(enrol).collect()) == 3

    flagged = CK.flag_shared_class_codes(classes)
    codes = sorted(r.school_class_code for r in flagged.collect())
    assert codes == sorted(["11ENGA", "11ENGA", "11ENGB", "11ENGB", "12MATB", "12MATB",
                            "12MATA", "12MATA"])

    overlong = [tuple(r) for r in CK.overlong_class_codes(classes)
                .select("school_class_code", "length").collect()]
    assert overlong == [("11BIOLOGY01", 11)]
    verdict = {r.batch: (r.rows, r.passed) for r in CK.class_code_verdict(classes).collect()}
    assert verdict == {"1": (9, False), "2": (2, True), "all": (11, False)}


def test_roster_and_codes(golden_docs):
    roster = C.derive_teacher_code(C.teacher_roster(golden_docs))
    got = sorted((r.roster_semester, r.roster_pos, r.teacher_id, r.teacher_code)
                 for r in roster.collect())
    assert got == [(1, 0, "T1", "JoeB"), (1, 1, "T2", "JonathaF"), (1, 2, "T3", "AnnL"),
                   (1, 3, "T4", "JonathaF")]
    collisions = CK.teacher_code_collisions(golden_docs).collect()
    assert [(r.teacher_code, r.ids) for r in collisions] == [("JonathaF", ["T2", "T4"])]
    idle = {r.teacher_id: r.exported for r in CK.idle_teachers(
        golden_docs, C.teacher_export(golden_docs, C.class_export(
            golden_docs, E.enrolment_export(golden_docs)))).collect()}
    assert idle == {"T3": False, "T4": True}


def test_class_numbers_follow_enrolment_order(golden_docs):
    numbers = E.number_classes(golden_docs).where(F.col("semester") == 1)
    got = {(r.school_class_code, r.class_number) for r in numbers.collect()}
    assert ("11ENGB", 1) in got and ("11ENGA", 2) in got
