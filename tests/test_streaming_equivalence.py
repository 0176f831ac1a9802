"""Streaming jobs give the same tables as a batch run over the whole input."""

import tempfile

from pyspark.sql import functions as F

from rollbook.plans import classes as C
from rollbook.plans import enrolments as E
from rollbook.sources import archive, landing
from rollbook.streaming import landing as L
from tests import compare


def batch_good(spark, root):
    deliveries = landing.distinct_deliveries(archive.read_table(spark, root, "tfx_landing"))
    return landing.good_documents(landing.classify(deliveries))


def test_ingest_and_alerts_equal_batch(spark):
    root = compare.data_root("sf0.01")
    newest = landing.newest_per_semester(batch_good(spark, root))
    streamed = L.landing_ingest(spark, root, tempfile.mkdtemp(prefix="ingest-"))
    assert compare.normalise(compare.spark_rows(streamed)) == \
        compare.normalise(compare.spark_rows(landing.array_counts(newest)))
    alerts = L.streaming_conflict_alerts(spark, root, tempfile.mkdtemp(prefix="alerts-"))
    assert compare.normalise(compare.spark_rows(alerts)) == \
        compare.normalise(compare.spark_rows(L.shared_codes(newest)))


def test_refreshed_exports_equal_exports_of_winners(spark):
    root = compare.data_root("sf0.001")
    state = tempfile.mkdtemp(prefix="refresh-")
    counts = L.streaming_export_refresh(spark, root, state).collect()
    assert counts
    winners = L.document_upsert(spark, root, tempfile.mkdtemp(prefix="upsert-"))
    docs_table = spark.read.parquet(f"{state}/documents")
    assert compare.normalise(compare.spark_rows(
        docs_table.select(*L.KEY, "origin", "source_id", "version_time"))) == \
        compare.normalise(compare.spark_rows(winners))
    docs = docs_table.select(*L.KEY, F.col("source_id").alias("doc_id"), "Teachers",
                             "ClassNames", "Timetable", "Students")
    enrol = E.enrolment_export(docs)
    classes = C.class_export(docs, enrol)
    expected = {"enrolments": enrol, "classes": classes,
                "teachers": C.teacher_export(docs, classes)}
    refreshed = L.refreshed_exports(spark, state)
    for name, df in expected.items():
        got = refreshed[name].select(*df.columns)
        assert compare.normalise(compare.spark_rows(got)) == \
            compare.normalise(compare.spark_rows(df)), name


def test_each_export_is_derived_from_the_one_written_before(spark, golden_docs, tmp_path, monkeypatch):
    logs = {n: str(tmp_path / n) for n in ("enrolments", "classes", "teachers")}
    read = {}
    class_export, teacher_export = C.class_export, C.teacher_export
    monkeypatch.setattr(C, "class_export", lambda docs, rows: read.update(classes=rows) or class_export(docs, rows))
    monkeypatch.setattr(C, "teacher_export", lambda docs, rows: read.update(teachers=rows) or teacher_export(docs, rows))
    L.write_exports(golden_docs, logs, 0)
    for name, source in (("classes", "enrolments"), ("teachers", "classes")):
        files = read[name].inputFiles()
        assert files and all(f"/{source}/batch_id=0/" in f for f in files)
    enrolments = E.enrolment_export(golden_docs)
    classes = class_export(golden_docs, enrolments)
    for name, rows in (("enrolments", enrolments), ("classes", classes),
                       ("teachers", teacher_export(golden_docs, classes))):
        found = spark.read.parquet(f"{logs[name]}/batch_id=0")
        assert compare.normalise(compare.spark_rows(found)) == compare.normalise(compare.spark_rows(rows))
