"""Rule expressions and their edge cases."""

import pytest
from pyspark.sql import functions as F

from rollbook.functions import rules
from rollbook.plans import enrolments as E
from tests import golden


def one(spark, expr, schema, *values):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("x")).first().x


@pytest.mark.parametrize("first,last,code", [
    ("Joe", "Blogs", "JoeB"), ("Jonathan", "Foobar", "JonathaF"),
    ("Mary Jo", "Ng", "Mary JoN"), ("", "Ng", "N"), ("Ann", None, None),
    ("Ann", "", None), (None, "Lee", None), ("Théodric", "Łuczak", "ThéodriŁ"),
    (" ann", "lee ", " annl"),
])
def test_teacher_code(spark, first, last, code):
    assert one(spark, rules.teacher_code("f", "l"), "f string, l string", first, last) == code


def test_initials(spark):
    assert one(spark, rules.initials("f"), "f string", "Joe") == "J"
    assert one(spark, rules.initials("f"), "f string", "") == ""
    assert one(spark, rules.initials("f"), "f string", None) is None


@pytest.mark.parametrize("code,stage,subject,credits,number", [
    ("2MAT20", "2", "MAT", "20", 2), ("1AB", "1", "AB", "", 1),
    ("XENG10", "X", "ENG", "10", None), ("", "", "", "", None), (" 1ENG10", " ", "1EN", "G1", None),
    ("1ENG10SWD", "1", "ENG", "10", 1),
])
def test_split_subject_code(spark, code, stage, subject, credits, number):
    df = spark.createDataFrame([(code,)], "b string")
    r = df.select(rules.stage_text("b").alias("s"), rules.sace_code("b").alias("c"),
                  rules.credits("b").alias("k"), rules.stage_number("b").alias("n")).first()
    assert (r.s, r.c, r.k, r.n) == (stage, subject, credits, number)


def test_cohort_is_case_sensitive(spark):
    assert one(spark, rules.cohort("b"), "b string", "1ENG10swd") == "ms"
    assert one(spark, rules.cohort("b"), "b string", "1ENG10SWD") == "swd"


@pytest.mark.parametrize("code,semester,due", [
    ("11ENGA", 1, "J"), ("11ENGA", 2, "D"), ("11SWDA", 1, "D"), ("11ENGA", 3, "CHECK!"),
])
def test_enrolment_results_due(spark, code, semester, due):
    expr = rules.enrolment_results_due("c", "s")
    assert one(spark, expr, "c string, s int", code, semester) == due


@pytest.mark.parametrize("bos,due", [
    ("2RPA10", "J"), ("2AIM10", "J"), ("2RPA20", "D"), ("2MAT10", "D"), ("1ENG20", "D"),
    ("1ENG10", "J"),
])
def test_class_results_due_semester_1(spark, bos, due):
    expr = rules.class_results_due(F.lit("ms"), F.lit(1), rules.stage_text("b"),
                                   rules.sace_code("b"), rules.credits("b"))
    assert one(spark, expr, "b string", bos) == due


def test_class_results_due_swd_and_semester_2(spark):
    expr = rules.class_results_due("c", "s", rules.stage_text("b"), rules.sace_code("b"),
                                   rules.credits("b"))
    assert one(spark, expr, "c string, s int, b string", "swd", 1, "1ENG10") == "D"
    assert one(spark, expr, "c string, s int, b string", "ms", 2, "1ENG10") == "D"


@pytest.mark.parametrize("name,matched,year,semester", [
    ("TTD_2025_S1.tfx", True, 2025, 1), ("TTD_2025_S2.tfx", True, 2025, 2),
    ("TTD_2025_S3.tfx", False, None, None), ("ttd_2025_s1.tfx", False, None, None),
    ("TTD_2025_S1 - Copy.tfx", False, None, None), ("TTD_2025_S1.TFX", False, None, None),
    ("TTD_25_S1.tfx", False, None, None),
])
def test_semester_file_names(spark, name, matched, year, semester):
    df = spark.createDataFrame([(name,)], "n string")
    r = df.select(rules.semester_file_matched("n").alias("m"), rules.semester_file_year("n").alias("y"),
                  rules.semester_file_semester("n").alias("s")).first()
    assert (r.m, r.y, r.s) == (matched, year, semester)


def test_non_numeric_stage_numbers_zero(spark):
    # Made-up document: one class with a non-numeric stage, one with an empty code.
    doc = {"Teachers": [{"TeacherID": "T1", "Code": "A", "FirstName": "Al", "LastName": "Bo"}],
           "ClassNames": [{"ClassNameID": "K1", "Code": "X1", "SubjectCode": "ENG", "BOSClassCode1": "XENG10"},
                          {"ClassNameID": "K2", "Code": "X2", "SubjectCode": "ENG", "BOSClassCode1": ""}],
           "Timetable": [{"ClassNameID": "K1", "TeacherID": "T1"}, {"ClassNameID": "K2", "TeacherID": "T1"}],
           "Students": [{"Code": "P1", "StudentLessons": [{"ClassCode": "X1"}, {"ClassCode": "X2"}, {"ClassCode": None}]},
                        {"Code": "P2", "StudentLessons": None}]}
    docs = golden.documents(spark, [(9, 2025, 1, 1, doc)])
    rows = {(r.school_class_code, r.stage, r.class_number, r.registration_number)
            for r in E.enrolment_export(docs).collect()}
    assert rows == {("X1", None, 0, ""), ("X2", None, 0, "")}
