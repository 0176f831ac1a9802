"""Jobs run on a folder of tables, with results derived by hand.

The folder holds the two-semester school, an older upload of its first semester and
a made-up third document without registration numbers.
"""

import copy
import glob
import os

import pytest

from rollbook import jobs
from rollbook.plans import enrolments as E
from tests import golden


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    unnamed = copy.deepcopy(golden.SEMESTER_2)
    for student in unnamed["Students"]:
        del student["BOSCode"]
    older = {**golden.SEMESTER_1, "Students": []}
    path = "school_number={}/TTD_2025_S{}.tfx".format
    golden.archive(spark, [
        (1, path(245, 1), "2025-02-02T00:00:00Z", golden.SEMESTER_1), (2, path(245, 2), "2025-08-01T00:00:00Z", golden.SEMESTER_2),
        (3, path(245, 1), "2025-02-01T00:00:00Z", older), (4, path(300, 2), "2025-08-01T00:00:00Z", unnamed),
    ]).write.parquet(f"{folder}/timetable_docs.parquet")
    return folder


def first_semester(df, *columns):
    rows = df.where("school_number = 245 and semester = 1").select(*columns).collect()
    return sorted(map(tuple, rows), key=lambda r: [(v is None, v) for v in r])


def test_lessons_keep_students_without_any(spark, root):
    rows = first_semester(jobs.explode_student_lessons(spark, root),
                          "student_pos", "lesson_pos", "student_code", "bos_code", "class_code")
    assert rows == [(0, 0, "P1", "R1", "11ENGB"), (0, 1, "P1", "R1", "12MATA"), (1, 0, "P2", "R2", "11ENGA"),
                    (1, 1, "P2", "R2", "12MATB"), (1, 2, "P2", "R2", "08ART"), (2, 0, "P3", None, "11ENGSWD"),
                    (3, None, "P4", "R4", None)]


def test_lessons_find_their_classes(spark, root):
    rows = first_semester(jobs.join_lessons_classes(spark, root),
                          "student_pos", "lesson_pos", "class_pos", "class_name_id", "class_code", "bos_class_code")
    assert rows == [(0, 0, 1, "K2", "11ENGB", "1ENG10"), (0, 1, 2, "K3", "12MATA", "2MAT20"),
                    (1, 0, 0, "K1", "11ENGA", "1ENG10"), (1, 1, 3, "K4", "12MATB", "2MAT20"),
                    (1, 2, 4, "K5", "08ART", None), (2, 0, 5, "K6", "11ENGSWD", "1ENM10SWD")]


def test_lessons_find_their_timetable_entries_and_teachers(spark, root):
    place = ["student_pos", "lesson_pos", "class_pos", "timetable_pos"]
    # Class K1 is entered twice for one teacher, K2 once for each of two.
    entries = [(0, 0, 1, 2, "T1"), (0, 0, 1, 3, "T2"), (0, 1, 2, 4, "T2"), (1, 0, 0, 0, "T1"), (1, 0, 0, 1, "T1"),
               (1, 1, 3, 5, "T1"), (1, 2, 4, 6, "T3"), (2, 0, 5, 7, "T1")]
    assert first_semester(jobs.join_lessons_timetable(spark, root), *place, "teacher_id") == entries
    code = {"T1": "BLO", "T2": "FOO", "T3": "LEE"}
    assert first_semester(jobs.join_lessons_teachers(spark, root), *place, "teacher_id", "teacher_code") == [
        (*e, code[e[-1]]) for e in entries]


def test_documents_without_registration_numbers(spark, root):
    rows = jobs.optional_registration_number(spark, root).collect()
    assert [tuple(r) for r in rows] == [(300, 2025, 2, 2)]


def test_disability_unit_rows(spark, root):
    rows = sorted(map(tuple, jobs.swd_cohort_export(spark, root).collect()))
    assert rows == [
        ("class", 245, 2025, 1, None, "JoeB", "11ENGSWD", "1", "ENM", "10", 1, "D"),
        ("enrolment", 245, 2025, 1, "P3", None, "11ENGSWD", "1", "ENM", "10", 1, "D")]


def test_both_cohorts_are_numbered_apart(spark, root):
    rows = jobs.number_classes(spark, root).where("school_number = 245 and semester = 1").select(
        "cohort", "school_class_code", "class_number").collect()
    assert sorted(map(tuple, rows)) == [("ms", "11ENGA", 2), ("ms", "11ENGB", 1), ("ms", "12MATA", 1),
                                        ("ms", "12MATB", 2), ("swd", "11ENGSWD", 1)]
    mixed = copy.deepcopy(golden.SEMESTER_1)
    mixed["ClassNames"][5]["BOSClassCode1"] = "1ENG10SWD"          # the same subject in both cohorts
    numbers = E.number_classes(golden.documents(spark, [(1, 2025, 1, 1, mixed)])).where("sace_code = 'ENG'")
    assert sorted((r.cohort, r.class_number) for r in numbers.collect()) == [("ms", 1), ("ms", 2), ("swd", 1)]
