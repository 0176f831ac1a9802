"""Edge cases of deliveries, revisions and class numbers, on made-up documents."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import types as T

from rollbook import jobs
from rollbook.functions import rules
from rollbook.operators.components import connected_components
from rollbook.plans import revisions
from rollbook.schemas import DOCUMENT
from rollbook.sources import landing
from rollbook.streaming import landing as L
from tests import compare, golden
from tests.test_landing import GOOD, delivery

DELIVERY = ("landing_id long, path string, body string, file_modified timestamp, "
            "landed_at timestamp, size_bytes long")


def test_only_one_json_object_is_a_document(spark):
    text = json.dumps(GOOD)
    bodies = [text, text + " x", text + text, text.replace('"', "'"), f"[{text}]", text[:-1], f" {text}\n"]
    rows = [delivery(i, "school_number=7/TTD_2026_S1.tfx", b) for i, b in enumerate(bodies)]
    found = landing.classify(spark.createDataFrame(rows, DELIVERY)).collect()
    assert {r.landing_id for r in found if r.reason is None} == {0, 6}
    assert {r.reason for r in found} == {None, "malformed"}


def test_old_deliveries_are_kept_after_a_restart(spark):
    root, state, counts = (tempfile.mkdtemp() for _ in range(3))
    body = json.dumps(GOOD)

    def land(school, days):
        row = delivery(school, f"school_number={school}/TTD_2026_S1.tfx", body, days, days)
        spark.createDataFrame([row], DELIVERY).coalesce(1).write.mode("append").parquet(
            os.path.join(root, "tfx_landing.parquet"))

    land(1, 0)
    land(2, 90)
    assert L.landing_ingest(spark, root, state).count() == 2
    assert L.landing_arrivals_by_day(spark, root, counts).count() == 2
    land(3, -60)
    land(2, 90)
    assert {r.school_number for r in L.landing_ingest(spark, root, state).collect()} == {1, 2, 3}
    assert sorted((r.school_number, r.files) for r in L.landing_arrivals_by_day(spark, root, counts).collect()) == [
        (1, 1), (2, 1), (3, 1)]


def test_names_end_with_the_extension(spark):
    names = spark.createDataFrame([("TTD_2026_S1.tfx",), ("TTD_2026_S1.tfx\n",)], "name string")
    assert [r[0] for r in names.select(rules.semester_file_matched("name")).collect()] == [True, False]


def test_students_without_a_code_are_no_revision(spark):
    document = {**golden.SEMESTER_1, "Students": [{"StudentLessons": [{"ClassCode": "11ENGB"}]}]}
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("source_path", T.StringType()),
                           T.StructField("uploaded_at", T.TimestampType()), *DOCUMENT.fields])
    rows = [{"doc_id": i, "source_path": "school_number=9/TTD_2025_S1.tfx",
             "uploaded_at": dt.datetime(2025, 2, i), **document} for i in (1, 2)]
    changes = revisions.revision_changes(spark.createDataFrame(rows, schema)).collect()
    assert [(r.doc_id, r.added, r.removed, r.identical) for r in changes] == [(2, 0, 0, True)]


def test_both_cohorts_are_numbered_from_one(spark):
    rows = jobs.number_classes(spark, compare.data_root("sf0.001")).where("stage is not null").collect()
    groups = {}
    for r in rows:
        key = (r.school_number, r.year, r.semester, r.cohort, r.stage, r.sace_code, r.credits)
        groups.setdefault(key, []).append(r.class_number)
    assert {k[3] for k in groups} == {"ms", "swd"}
    assert all(sorted(n) == list(range(1, len(n) + 1)) for n in groups.values())


def test_long_chains_settle(spark):
    links = [(i + side, f"link{i}") for i in range(500) for side in (0, 1)]
    df = spark.createDataFrame(links, "node long, key string")
    assert {r.component for r in connected_components(df, "node", "key").collect()} == {0}
