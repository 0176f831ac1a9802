"""Enrolment histories, credit totals and upload checks against plain Python."""

from collections import Counter, defaultdict

from rollbook import jobs
from rollbook.plans import analytics as AN
from rollbook.plans import checks as CK
from rollbook.plans import enrolments as E
from rollbook.plans import revisions as RV
from rollbook.sources import archive as A
from tests import compare


def test_history_matches_runs_found_upload_by_upload(spark):
    source = A.read_table(spark, compare.data_root("sf0.001"), "timetable_docs")
    uploads = defaultdict(list)
    for r in A.eligible_uploads(source).collect():
        uploads[r.school_number, r.year, r.semester].append((r.uploaded_at, r.doc_id))
    pairs = defaultdict(set)
    for r in E.enrolment_rows(RV._upload_docs(source)).select(
            "doc_id", "student_code", "class_code").distinct().collect():
        pairs[r.doc_id].add((r.student_code, r.class_code))
    expected = Counter()
    for key, versions in uploads.items():
        running = {}
        for time, doc in [*sorted(versions), (None, None)]:
            for pair in [p for p in running if doc is None or p not in pairs[doc]]:
                expected[(*key, *pair, *running[pair][:2], time, running[pair][2])] += 1
                del running[pair]
            for pair in pairs[doc] if doc is not None else ():
                first, since, n = running.get(pair, (doc, time, 0))
                running[pair] = (first, since, n + 1)
    history = RV.enrolment_history(source)
    assert Counter(map(tuple, history.collect())) == expected
    assert any(k[-2] is not None for k in expected)


def test_credits_count_once_per_subject(spark):
    # Made-up enrolments: repeats, a full-year subject, a second school, odd rows.
    rows = [(1, 2023, 1, " R1\t", 1, "ENG", "10"), (1, 2023, 1, "R1", 1, "ENG", "10"),
            (2, 2023, 2, "R1", 1, "ENG", "10"), (1, 2024, 1, "R1", 2, "MAT", "20"),
            (1, 2024, 2, "R1", 2, "MAT", "20"), (1, 2025, 1, "R1", 2, "MAT", "20"),
            (1, 2020, 1, "R1", 3, "ART", "10"), (1, 2020, 1, "R1", 1, "ART", "1x"),
            (1, 2023, 1, " ", 1, "ENG", "10"), (1, 2023, 1, None, 1, "ENG", "10"),
            (1, 2023, 1, "r1", 1, None, "05")]
    df = spark.createDataFrame(rows, "school_number int, year int, semester int, bos_code string, "
                                     "stage int, sace_code string, credits string")
    assert sorted(map(tuple, AN.student_credit_totals(df).collect())) == [
        ("R1", 20, 40, 2023, 2025, 2), ("r1", 5, 0, 2023, 2023, 1)]


def test_preflight_matches_rows_checked_one_by_one(spark):
    root = compare.data_root("sf0.001")
    classes = jobs.class_export(spark, root).cache()
    enrolments = jobs.enrolment_export(spark, root).cache()
    teachers = jobs.teacher_export(spark, root).cache()
    routed = [r for r in classes.withColumn(
        "file", CK.rules.class_file("stage", "semester")).collect() if r.file]
    known = {(r.school_number, r.year, r.school_class_code, r.class_number) for r in routed}
    expected = Counter()
    for r in routed:
        at = (r.school_number, r.year, r.file)
        expected[(*at, "long_class_code", r.school_class_code)] += len(r.school_class_code or "") > 10
        expected[(*at, "no_teacher_code", r.school_class_code)] += r.teacher_code is None
        expected[(*at, "no_class_number", r.school_class_code)] += r.class_number is None
    for r in enrolments.withColumn("file", CK.rules.enrolment_file("stage", "semester")).collect():
        if r.file:
            at = (r.school_number, r.year, r.file)
            expected[(*at, "long_class_code", r.school_class_code)] += len(r.school_class_code) > 10
            expected[(*at, "no_class_row", r.school_class_code)] += (
                r.school_number, r.year, r.school_class_code, r.class_number) not in known
            expected[(*at, "no_registration_number", r.student_code)] += r.registration_number == ""
    for r in teachers.collect():
        odd = any(not ("a" <= c <= "z" or "A" <= c <= "Z") for c in r.given_names or "")
        expected[(r.school_number, r.year, "TeacherImport", "special_character", r.teacher_code)] += odd
    got = CK.import_preflight(classes, enrolments, teachers).collect()
    assert {tuple(r)[:5]: r.rows for r in got} == {k: n for k, n in expected.items() if n}
