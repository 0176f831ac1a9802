"""Jobs without a SQL statement, against brute-force Python versions."""

import numpy as np

from rollbook import jobs
from rollbook.plans import analytics as AN
from rollbook.plans import classes as C
from rollbook.plans import identity as ID
from rollbook.sources import archive
from tests import compare, golden
from tests.test_operators import brute_components


def test_forecast_matches_least_squares(spark):
    # Made-up enrolments: school 1 grows by 2 students a year in MAT, school 2
    # has a single year of ENG.
    rows = []
    for year, n in ((2021, 3), (2022, 5), (2023, 7), (2024, 8)):
        rows += [(1, year, 1, "MAT", f"P{i}") for i in range(n)]
    rows += [(2, 2024, 2, "ENG", "Q1"), (2, 2024, 2, "ENG", "Q1"), (2, 2024, 3, "ENG", "Q2")]
    df = spark.createDataFrame(rows, "school_number int, year int, stage int, sace_code string, "
                                     "student_code string")
    got = {(r.school_number, r.stage, r.sace_code): (r.forecast_year, r.n_years, r.forecast)
           for r in AN.enrolment_forecast(df).collect()}
    slope, intercept = np.polyfit([2021, 2022, 2023, 2024], [3, 5, 7, 8], 1)
    assert got == {(1, 1, "MAT"): (2025, 4, int(round(intercept + slope * 2025))),
                   (2, 2, "ENG"): (2025, 1, 1)}


def test_registration_clusters_match_union_find(spark):
    root = compare.data_root("sf0.01")
    got = {(r.school_number, r.student_code): r.cluster_id
           for r in jobs.registration_clusters(spark, root).collect()}
    students = jobs.flatten_students(spark, root).collect()
    edges = [((s.school_number, s.student_code), s.bos_code.strip())
             for s in students if s.student_code is not None and s.bos_code and s.bos_code.strip()]
    comp = brute_components(edges)
    sizes = {}
    for n, c in comp.items():
        sizes[c] = sizes.get(c, 0) + 1
    expected = {n: f"{c[0]}/{c[1]}" for n, c in comp.items() if sizes[c] >= 2}
    assert got == expected


def test_teacher_identity_links_match_union_find(spark):
    docs = golden.documents(spark, [
        # Made-up staff lists of one school over three years: T9 is renamed,
        # and two ids share a trimmed, case-folded name.
        (5, 2023, 1, 1, {"Teachers": [{"TeacherID": "T1", "FirstName": "Ann", "LastName": "Lee"},
                                      {"TeacherID": "T9", "FirstName": "Bo", "LastName": "Wu"}]}),
        (5, 2024, 1, 2, {"Teachers": [{"TeacherID": "T2", "FirstName": " ann", "LastName": "LEE "},
                                      {"TeacherID": "T9", "FirstName": "Bo", "LastName": "Wu-Li"}]}),
        (5, 2025, 1, 3, {"Teachers": [{"TeacherID": "T3", "FirstName": "Cy", "LastName": ""},
                                      {"TeacherID": None, "FirstName": "Bo", "LastName": "Wu-Li"}]}),
    ])
    got = {(r.year, r.roster_pos): r.person_id for r in
           ID.teacher_identity_links(docs).collect()}
    roster = C.teacher_roster(docs).collect()
    edges = []
    for r in roster:
        node = (r.school_number, r.year, r.roster_semester, r.roster_pos)
        edges.append((node, ("self", node)))
        if r.teacher_id is not None:
            edges.append((node, ("id", r.teacher_id)))
        first = (r.first_name or "").strip().lower()
        last = (r.last_name or "").strip().lower()
        if first and last:
            edges.append((node, ("name", first, last)))
    comp = brute_components(edges)
    expected = {(n[1], n[3]): "/".join(str(x) for x in c) for n, c in comp.items()}
    assert got == expected
    assert got[(2024, 0)] == got[(2023, 0)] == "5/2023/1/0"
    assert got[(2025, 1)] == got[(2023, 1)]
