"""Table-level jobs: each reads the tables under ``root`` and returns a DataFrame.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
parquet tables (``timetable_docs``, ``tfx_landing``, ``school_runs``). Jobs are
lazy unless their work is a write (exports, merges, streams): those run their
writes and return the resulting table or manifest.

Unless a job says otherwise it works on the *current documents*: per school
semester, the latest eligible upload of the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import rules
from rollbook.plans import analytics as AN
from rollbook.plans import checks as CK
from rollbook.plans import class_lines as CL
from rollbook.plans import classes as C
from rollbook.plans import enrolments as E
from rollbook.plans import full_export as FE
from rollbook.plans import identity as ID
from rollbook.plans import repair as RP
from rollbook.plans import revisions as RV
from rollbook.plans import settings as ST
from rollbook.plans import subjects as SB
from rollbook.schemas import SY
from rollbook.session import new_run_dir, stored
from rollbook.sources import archive as A
from rollbook.streaming import bursts as BU
from rollbook.streaming import deadlines as DL
from rollbook.streaming import landing as L

KEY = ["school_number", "year", "semester"]


def _archive(spark: SparkSession, root: str) -> DataFrame:
    return A.read_table(spark, root, "timetable_docs")


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return A.current_document_rows(_archive(spark, root))


def _enrolments(spark: SparkSession, root: str, cohort: str = "ms") -> DataFrame:
    return E.enrolment_export(_docs(spark, root), cohort)


def _classes(spark: SparkSession, root: str, cohort: str = "ms") -> DataFrame:
    docs = _docs(spark, root)
    return C.class_export(docs, E.enrolment_export(docs, cohort), cohort)


def _teachers(spark: SparkSession, root: str) -> DataFrame:
    docs = _docs(spark, root)
    return C.teacher_export(docs, C.semester_class_rows(docs))


# --- archive and documents ---------------------------------------------------------

def tag_semester_files(spark: SparkSession, root: str) -> DataFrame:
    return A.tag_semester_files(_archive(spark, root))


def current_documents(spark: SparkSession, root: str) -> DataFrame:
    return A.current_documents(_archive(spark, root))


def flatten_teachers(spark: SparkSession, root: str) -> DataFrame:
    return A.flatten_teachers(_docs(spark, root)).drop("doc_id")


def flatten_class_names(spark: SparkSession, root: str) -> DataFrame:
    return A.flatten_class_names(_docs(spark, root)).drop("doc_id")


def flatten_timetable(spark: SparkSession, root: str) -> DataFrame:
    return A.flatten_timetable(_docs(spark, root)).drop("doc_id")


def flatten_students(spark: SparkSession, root: str) -> DataFrame:
    return A.flatten_students(_docs(spark, root)).drop("doc_id")


def explode_student_lessons(spark: SparkSession, root: str) -> DataFrame:
    return A.explode_student_lessons(_docs(spark, root)).drop("doc_id")


def optional_registration_number(spark: SparkSession, root: str) -> DataFrame:
    return CK.optional_registration_number(_docs(spark, root))


def document_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return CK.document_quality_summary(_docs(spark, root))


def unresolved_lesson_codes(spark: SparkSession, root: str) -> DataFrame:
    return CK.unresolved_lesson_codes(_docs(spark, root))


def unscheduled_classes(spark: SparkSession, root: str) -> DataFrame:
    return CK.unscheduled_classes(_docs(spark, root))


def unknown_timetable_teachers(spark: SparkSession, root: str) -> DataFrame:
    return CK.unknown_timetable_teachers(_docs(spark, root))


def shared_registration_numbers(spark: SparkSession, root: str) -> DataFrame:
    return CK.shared_registration_numbers(_docs(spark, root))


# --- classes and their codes -------------------------------------------------------

def filter_accredited(spark: SparkSession, root: str) -> DataFrame:
    return CK.filter_accredited(_docs(spark, root))


def split_cohort(spark: SparkSession, root: str) -> DataFrame:
    return CK.split_cohort(_docs(spark, root))


def split_subject_code(spark: SparkSession, root: str) -> DataFrame:
    return CK.split_subject_code(_docs(spark, root))


def coerce_stage(spark: SparkSession, root: str) -> DataFrame:
    return CK.coerce_stage(_docs(spark, root))


def class_results_due(spark: SparkSession, root: str) -> DataFrame:
    return CK.class_results_due(_docs(spark, root))


# --- enrolments --------------------------------------------------------------------

def join_lessons_classes(spark: SparkSession, root: str) -> DataFrame:
    return E.join_lessons_classes(_docs(spark, root)).drop("doc_id")


def join_lessons_timetable(spark: SparkSession, root: str) -> DataFrame:
    return E.join_lessons_timetable(_docs(spark, root)).drop("doc_id")


def join_lessons_teachers(spark: SparkSession, root: str) -> DataFrame:
    return E.join_lessons_teachers(_docs(spark, root)).drop("doc_id")


def number_classes(spark: SparkSession, root: str) -> DataFrame:
    return E.number_classes(_docs(spark, root))


def enrolment_export(spark: SparkSession, root: str) -> DataFrame:
    return _enrolments(spark, root)


def enrolment_results_due(spark: SparkSession, root: str) -> DataFrame:
    return CK.enrolment_results_due(_enrolments(spark, root))


def import_preflight(spark: SparkSession, root: str) -> DataFrame:
    """Problems in the import files, listed before they are uploaded."""
    docs = _docs(spark, root)
    enrolments = stored(E.enrolment_export(docs), "enrolments")
    classes = stored(C.class_export(docs, enrolments), "classes")
    return CK.import_preflight(classes, enrolments, C.teacher_export(docs, classes))


def unrouted_enrolments(spark: SparkSession, root: str) -> DataFrame:
    return CK.unrouted_enrolments(_enrolments(spark, root))


def route_enrolment_files(spark: SparkSession, root: str) -> DataFrame:
    return CK.route_enrolment_files(_enrolments(spark, root))


def missing_registration_numbers(spark: SparkSession, root: str) -> DataFrame:
    return CK.missing_registration_numbers(_enrolments(spark, root))


def class_number_fanout(spark: SparkSession, root: str) -> DataFrame:
    return CK.class_number_fanout(_enrolments(spark, root))


# --- roster, classes and teachers ------------------------------------------------

def teacher_roster(spark: SparkSession, root: str) -> DataFrame:
    return C.teacher_roster(_docs(spark, root))


def derive_teacher_code(spark: SparkSession, root: str) -> DataFrame:
    return C.derive_teacher_code(C.teacher_roster(_docs(spark, root)))


def left_join_teachers_timetable(spark: SparkSession, root: str) -> DataFrame:
    return C.left_join_teachers_timetable(_docs(spark, root))


def first_per_teacher_class(spark: SparkSession, root: str) -> DataFrame:
    return C.first_per_teacher_class(_docs(spark, root))


def first_across_semesters(spark: SparkSession, root: str) -> DataFrame:
    rows = C.first_across_semesters(C.semester_class_rows(_docs(spark, root)))
    return rows.select(*KEY, "teacher_code", "school_class_code", "bos_class_code")


def lookup_class_numbers(spark: SparkSession, root: str) -> DataFrame:
    docs = _docs(spark, root)
    rows = C.first_across_semesters(C.semester_class_rows(docs))
    return (C.lookup_class_numbers(rows, E.enrolment_export(docs))
            .select(*KEY, "teacher_code", "school_class_code",
                    F.col("class_number").cast("int").alias("class_number")))


def class_export(spark: SparkSession, root: str) -> DataFrame:
    return _classes(spark, root)


def teacher_export(spark: SparkSession, root: str) -> DataFrame:
    return _teachers(spark, root)


def semi_join_active_teachers(spark: SparkSession, root: str) -> DataFrame:
    return C.semi_join_active_teachers(_docs(spark, root), _classes(spark, root))


def swd_cohort_export(spark: SparkSession, root: str) -> DataFrame:
    """Enrolment and class rows of the disability-unit cohort, in one table.

    The enrolments are written once; both kinds of rows are derived from them."""
    docs = _docs(spark, root)
    numbered = stored(E.numbered_enrolments(docs, "swd"), "swd-enrolments")
    enrol = E.enrolment_layout(numbered)
    classes = C.class_export(docs, enrol, "swd")
    columns = ["kind", "school_number", "year", "semester", "student_code", "teacher_code",
               "school_class_code", "stage", "sace_code", "credits", "class_number",
               "results_due"]
    e = numbered.select(
        F.lit("enrolment").alias("kind"), "school_number", "year", "semester",
        "student_code", F.lit(None).cast("string").alias("teacher_code"),
        F.col("class_code").alias("school_class_code"),
        rules.stage_text("bos_class_code").alias("stage"), "sace_code", "credits",
        F.col("class_number").cast("int").alias("class_number"),
        rules.enrolment_results_due("class_code", "semester").alias("results_due"))
    c = classes.select(F.lit("class").alias("kind"), "school_number", "year", "semester",
                       F.lit(None).cast("string").alias("student_code"), "teacher_code",
                       "school_class_code", "stage", "sace_code", "credits", "class_number",
                       "results_due")
    return e.unionByName(c).select(*columns)


def overlong_class_codes(spark: SparkSession, root: str) -> DataFrame:
    return CK.overlong_class_codes(_classes(spark, root))


def class_code_verdict(spark: SparkSession, root: str) -> DataFrame:
    return CK.class_code_verdict(_classes(spark, root))


def flag_shared_class_codes(spark: SparkSession, root: str) -> DataFrame:
    return CK.flag_shared_class_codes(_classes(spark, root))


def route_class_files(spark: SparkSession, root: str) -> DataFrame:
    return CK.route_class_files(_classes(spark, root))


def idle_teachers(spark: SparkSession, root: str) -> DataFrame:
    return CK.idle_teachers(_docs(spark, root), _teachers(spark, root))


def teacher_code_collisions(spark: SparkSession, root: str) -> DataFrame:
    return CK.teacher_code_collisions(_docs(spark, root))


def teacher_detail_changes(spark: SparkSession, root: str) -> DataFrame:
    return CK.teacher_detail_changes(_docs(spark, root))


# --- analytics ---------------------------------------------------------------------

def class_sizes(spark: SparkSession, root: str) -> DataFrame:
    return AN.class_sizes(_enrolments(spark, root))


def teacher_load(spark: SparkSession, root: str) -> DataFrame:
    return AN.teacher_load(_classes(spark, root), _enrolments(spark, root))


def subject_enrolment_trend(spark: SparkSession, root: str) -> DataFrame:
    return AN.subject_enrolment_trend(_enrolments(spark, root))


def class_lines(spark: SparkSession, root: str) -> DataFrame:
    return CL.class_lines(E.enrolment_rows(_docs(spark, root)))


def class_successors(spark: SparkSession, root: str) -> DataFrame:
    return AN.class_successors(E.enrolment_rows(_docs(spark, root)))


def repeat_enrolments(spark: SparkSession, root: str) -> DataFrame:
    return AN.repeat_enrolments(E.enrolment_rows(_docs(spark, root)))


def subject_bundles(spark: SparkSession, root: str) -> DataFrame:
    return SB.subject_bundles(E.enrolment_rows(_docs(spark, root)))


def similar_schools(spark: SparkSession, root: str) -> DataFrame:
    return SB.similar_schools(E.enrolment_rows(_docs(spark, root)))


def student_credit_totals(spark: SparkSession, root: str) -> DataFrame:
    return AN.student_credit_totals(E.enrolment_rows(_docs(spark, root), "both"))


def school_year_summary(spark: SparkSession, root: str) -> DataFrame:
    docs = _docs(spark, root)
    enrol = stored(E.enrolment_export(docs).select(*SY, "school_class_code", "class_number", "semester"),
                   "enrolments")
    classes = stored(C.class_export(docs, enrol), "classes")
    teachers = C.teacher_export(docs, classes)
    return AN.school_year_summary(docs.select(*SY, "semester"), enrol, classes, teachers,
                                  C.teacher_roster(docs), A.flatten_students(docs))


def student_stage_progression(spark: SparkSession, root: str) -> DataFrame:
    docs = _docs(spark, root)
    return AN.student_stage_progression(E.enrolment_export(docs), docs.select(*SY))


def class_semester_continuity(spark: SparkSession, root: str) -> DataFrame:
    return AN.class_semester_continuity(_docs(spark, root))


def teacher_history(spark: SparkSession, root: str) -> DataFrame:
    return AN.teacher_history(_teachers(spark, root))


def approx_distinct_students(spark: SparkSession, root: str) -> DataFrame:
    return AN.approx_distinct_students(_enrolments(spark, root))


def approx_class_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return AN.approx_class_size_quantiles(AN.class_sizes(_enrolments(spark, root)))


def approx_top_subjects(spark: SparkSession, root: str) -> DataFrame:
    return AN.approx_top_subjects(_enrolments(spark, root))


def enrolment_forecast(spark: SparkSession, root: str) -> DataFrame:
    return AN.enrolment_forecast(_enrolments(spark, root))


# --- revisions, identity, repair, settings ----------------------------------------

def revision_changes(spark: SparkSession, root: str) -> DataFrame:
    return RV.revision_changes(_archive(spark, root))


def enrolment_history(spark: SparkSession, root: str) -> DataFrame:
    return RV.enrolment_history(_archive(spark, root))


def peak_class_sizes(spark: SparkSession, root: str) -> DataFrame:
    return RV.peak_class_sizes(_archive(spark, root))


def subject_retention(spark: SparkSession, root: str) -> DataFrame:
    return RV.subject_retention(_archive(spark, root))


def duplicate_uploads(spark: SparkSession, root: str) -> DataFrame:
    return RV.duplicate_uploads(_archive(spark, root))


def late_corrections(spark: SparkSession, root: str) -> DataFrame:
    return RV.late_corrections(_archive(spark, root))


def class_number_changes_after_revision(spark: SparkSession, root: str) -> DataFrame:
    return RV.class_number_changes_after_revision(_archive(spark, root))


def registration_clusters(spark: SparkSession, root: str) -> DataFrame:
    return ID.registration_clusters(_docs(spark, root))


def teacher_identity_links(spark: SparkSession, root: str) -> DataFrame:
    return ID.teacher_identity_links(_docs(spark, root))


def teachers_across_schools(spark: SparkSession, root: str) -> DataFrame:
    """Records at different schools that are likely one teacher, with a common person id."""
    return ID.teachers_across_schools(_docs(spark, root))


def lesson_code_repair(spark: SparkSession, root: str) -> DataFrame:
    return RP.lesson_code_repair(_docs(spark, root))


def run_settings_current(spark: SparkSession, root: str) -> DataFrame:
    return ST.run_settings_current(A.read_table(spark, root, "school_runs"))


def settings_at_upload(spark: SparkSession, root: str) -> DataFrame:
    return ST.settings_at_upload(A.eligible_uploads(_archive(spark, root)),
                                 A.read_table(spark, root, "school_runs"))


# --- import files ------------------------------------------------------------------

def full_export(spark: SparkSession, root: str) -> DataFrame:
    """Write all import files under a new folder; return the manifest."""
    return FE.full_export(_docs(spark, root), new_run_dir(spark, "exports"))


def export_by_settings(spark: SparkSession, root: str) -> DataFrame:
    """Write the import files with the cohorts each school's settings ask for
    (mainstream, SWD_ files for the disability unit, or both); return the
    manifest."""
    docs = _docs(spark, root)
    settings = ST.run_settings_current(A.read_table(spark, root, "school_runs"))
    return FE.full_export(docs, new_run_dir(spark, "exports"),
                          cohorts=FE.settings_cohorts(settings, docs))


def conflict_report_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the shared-class-code reports; return their row and code counts."""
    return FE.conflict_report_export(_docs(spark, root), new_run_dir(spark, "conflicts"))


def write_import_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the import files and count their rows as read back."""
    return FE.write_import_csv(_docs(spark, root), new_run_dir(spark, "imports"))


# --- landing folder and streams ------------------------------------------------------

def landing_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landing table into parsed, quarantine and delivery tables;
    return the newest good file per school semester."""
    return L.landing_ingest(spark, root, new_run_dir(spark, "landing-ingest"))


def landing_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return L.landing_quarantine(spark, root, new_run_dir(spark, "landing-quarantine"))


def landing_arrivals_by_day(spark: SparkSession, root: str) -> DataFrame:
    return L.landing_arrivals_by_day(spark, root, new_run_dir(spark, "landing-arrivals"))


def streaming_conflict_alerts(spark: SparkSession, root: str) -> DataFrame:
    return L.streaming_conflict_alerts(spark, root, new_run_dir(spark, "conflict-alerts"))


def missing_delivery_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landing table; return the school semesters that missed their deadline."""
    return DL.missing_delivery_alerts(spark, root, new_run_dir(spark, "missing-deliveries"))


def delivery_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landing table; return each school's deliveries grouped by pauses."""
    return BU.delivery_bursts(spark, root, new_run_dir(spark, "delivery-bursts"))


def document_upsert(spark: SparkSession, root: str) -> DataFrame:
    return L.document_upsert(spark, root, new_run_dir(spark, "document-upsert"))


def streaming_export_refresh(spark: SparkSession, root: str) -> DataFrame:
    return L.streaming_export_refresh(spark, root, new_run_dir(spark, "export-refresh"))
