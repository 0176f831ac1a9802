"""Properties that must hold whatever the data size or partitioning."""

import contextlib
import io

from pyspark.sql import functions as F

from rollbook import jobs
from rollbook.plans import analytics as AN
from rollbook.plans import checks as CK
from rollbook.plans import classes as C
from rollbook.plans import enrolments as E
from rollbook.sources import archive
from tests import compare, golden


def rows(df):
    return compare.normalise(compare.spark_rows(df))


def test_results_do_not_depend_on_partitioning(spark, golden_docs):
    before = rows(E.enrolment_export(golden_docs))
    spread = golden_docs.repartition(7)
    assert rows(E.enrolment_export(spread)) == before


def test_adding_a_school_changes_no_other_school(spark, golden_docs):
    alone = rows(C.class_export(golden_docs, E.enrolment_export(golden_docs)))
    other = golden.documents(spark, [(999, 2025, 1, 11, golden.SEMESTER_2)])
    both = golden_docs.unionByName(other)
    together = C.class_export(both, E.enrolment_export(both)).where(F.col("school_number") == 245)
    assert rows(together) == alone


def test_class_numbers_are_dense(spark):
    root = compare.data_root("sf0.01")
    numbers = jobs.number_classes(spark, root).where(F.col("stage").isNotNull())
    gaps = (numbers.groupBy("school_number", "year", "semester", "cohort", "stage", "sace_code",
                            "credits")
            .agg(F.max("class_number").alias("m"), F.count(F.lit(1)).alias("n"),
                 F.min("class_number").alias("lo"))
            .where((F.col("m") != F.col("n")) | (F.col("lo") != 1)))
    assert gaps.count() == 0


def test_every_class_teacher_is_exported(spark):
    root = compare.data_root("sf0.01")
    classes = jobs.class_export(spark, root)
    teachers = jobs.teacher_export(spark, root)
    missing = classes.join(teachers, ["school_number", "year", "teacher_code"], "left_anti")
    assert missing.count() == 0


def test_approximations_within_bounds(spark):
    root = compare.data_root("sf0.01")
    enrol = jobs.enrolment_export(spark, root).cache()
    exact = {(r.year, r.stage): r.n for r in
             enrol.where(F.col("stage").isNotNull())
             .select("year", "stage", "school_number", "student_code").distinct()
             .groupBy("year", "stage").agg(F.count(F.lit(1)).alias("n")).collect()}
    est = {(r.year, r.stage): r.students_estimate
           for r in AN.approx_distinct_students(enrol).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert (est[k] == n) if n < 100 else abs(est[k] - n) <= 0.05 * n

    sizes = AN.class_sizes(enrol).where(F.col("stage").isNotNull()).cache()
    for r in AN.approx_class_size_quantiles(sizes).collect():
        values = sorted(x.n_students for x in sizes.where(
            (F.col("year") == r.year) & (F.col("stage") == r.stage)).collect())
        assert len(values) == r.n_classes
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            frac = sum(1 for x in values if x <= v) / len(values)
            below = sum(1 for x in values if x < v) / len(values)
            assert below - 0.01 <= q <= frac + 0.01

    top = AN.approx_top_subjects(enrol).collect()
    truth = {(r.year, r.sace_code): r["count"] for r in enrol.groupBy("year", "sace_code").count().collect()}
    assert all(r.rows_estimate == truth[(r.year, r.sace_code)] for r in top)


def test_no_python_udf_and_no_single_partition_window(spark):
    root = compare.data_root("sf0.001")
    for name in ("enrolment_export", "class_export", "teacher_export", "flag_shared_class_codes"):
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            getattr(jobs, name)(spark, root).explain()
        plan = text.getvalue()
        assert "PythonUDF" not in plan and "EvalPython" not in plan
        assert "SinglePartition" not in plan


def plan_of(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_quality_is_counted_without_moving_lessons(spark, golden_docs):
    plain = spark.createDataFrame(golden_docs.collect(), golden_docs.schema)
    assert "Exchange" not in plan_of(CK.document_quality_summary(plain))


def test_enrolments_are_found_without_moving_lessons(spark, golden_docs):
    plain = spark.createDataFrame(golden_docs.collect(), golden_docs.schema)
    plan = plan_of(E.enrolment_export(plain))
    assert "Exchange" not in plan and "Sort" not in plan and "Aggregate" not in plan


def test_documents_stay_where_they_are_read(spark):
    source = archive.read_table(spark, compare.data_root("sf0.001"), "timetable_docs")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for an archive whose ids Spark takes for too large to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        current = plan_of(archive.current_document_rows(source))
        uploads = plan_of(archive.upload_document_rows(source))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in current and "SortMergeJoin" not in current
    assert "Exchange" not in uploads


def test_few_documents_are_decoded_at_once(spark):
    setting = "spark.sql.parquet.columnarReaderBatchSize"
    before = spark.conf.get(setting)
    try:
        found = []
        for own in (4096, 16):
            spark.conf.set(setting, own)
            archive.read_table(spark, compare.data_root("sf0.001"), "timetable_docs")
            found.append(int(spark.conf.get(setting)))
    finally:
        spark.conf.set(setting, before)
    assert found == [archive.ROWS_AT_ONCE, 16]


def test_subject_runs_shuffle_students_once(spark):
    plan = plan_of(jobs.subject_retention(spark, compare.data_root("sf0.001")))
    assert sum("Exchange hashpartitioning" in line and "student_code" in line for line in plan.splitlines()) == 1


def test_classes_meet_their_timetable_inside_the_document(spark):
    # Made-up document: a class id and a teacher entry come twice, one class has no packed code.
    document = {
        "Teachers": [{"TeacherID": "T1", "FirstName": "Ann", "LastName": "Lee"},
                     {"TeacherID": "T1", "FirstName": "Ann", "LastName": "Fox"}],
        "ClassNames": [{"ClassNameID": "C0", "Code": "ART", "SubjectCode": "ART"},
                       {"ClassNameID": "C1", "Code": "MATA", "SubjectCode": "MAT", "BOSClassCode1": "1MAT10"},
                       {"ClassNameID": "C1", "Code": "MATB", "SubjectCode": "MAT", "BOSClassCode1": "1MAT20"}],
        "Timetable": [{"ClassNameID": "C0", "TeacherID": "T1"}, {"ClassNameID": "C1", "TeacherID": "T9"},
                      {"ClassNameID": "C1", "TeacherID": "T1"}, {"ClassNameID": "C1", "TeacherID": "T1"},
                      {"ClassNameID": "C1"}, {"TeacherID": "T1"}],
        "Students": []}
    classes = C.semester_class_rows(golden.documents(spark, [(1, 2025, 1, 1, document)]))
    assert [(r.school_class_code, r.credits, r.roster_pos, r.timetable_pos, r.class_pos)
            for r in classes.collect()] == [("MATA", "10", 0, 2, 1)]
    assert not any("Exchange" in line and "class_name_id" in line for line in plan_of(classes).splitlines())


def test_both_stages_of_a_progression_come_from_one_pass(spark, golden_docs):
    plain = spark.createDataFrame(golden_docs.collect(), golden_docs.schema)
    found = AN.student_stage_progression(E.enrolment_export(plain), plain.select("school_number", "year"))
    assert plan_of(found).count("Generate explode(pupils") == 1


def test_a_student_listed_twice_is_enrolled_once(spark):
    # Made-up document: student S1 comes twice, with one lesson in common.
    document = {
        "Teachers": [{"TeacherID": "T1", "Code": "A"}, {"TeacherID": "T2", "Code": "B"}],
        "ClassNames": [{"ClassNameID": "C1", "Code": "MAT", "BOSClassCode1": "1MAT10"},
                       {"ClassNameID": "C2", "Code": "ART", "BOSClassCode1": "1MAT10"}],
        "Timetable": [{"ClassNameID": "C1", "TeacherID": "T1"}, {"ClassNameID": "C2", "TeacherID": "T1"},
                      {"ClassNameID": "C2", "TeacherID": "T2"}],
        "Students": [{"Code": "S1", "StudentLessons": [{"ClassCode": "MAT"}, {"ClassCode": "MAT"}]},
                     {"Code": "S1", "StudentLessons": [{"ClassCode": "ART"}, {"ClassCode": "MAT"}]},
                     {"Code": "S1", "BOSCode": "R", "StudentLessons": [{"ClassCode": "MAT"}]}]}
    docs = golden.documents(spark, [(1, 2025, 1, 1, document)])
    found = sorted((r.bos_code or "", r.class_code, r.class_number, tuple(r.position))
                   for r in E.numbered_enrolments(docs).collect())
    assert found == [("", "ART", 2, (1, 0, 1)), ("", "ART", 2, (1, 0, 1)), ("", "MAT", 1, (0, 0, 0)),
                     ("R", "MAT", 1, (2, 0, 0))]
