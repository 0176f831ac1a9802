"""Delivered files: classification, quarantine, streaming ingest and restart."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from rollbook.sources import landing
from rollbook.streaming import landing as L

GOOD = {"FileVersion": "7.4", "Teachers": [{"TeacherID": 3000, "Code": "A", "FirstName": "Al",
                                             "LastName": "Bo"}],
        "ClassNames": [{"ClassNameID": "K1", "Code": "11A"}, {"ClassNameID": "K2", "Code": "11A"}],
        "Timetable": [], "Students": []}
T0 = dt.datetime(2026, 3, 1, 8, 0)


def delivery(i, path, body, modified_days=0, landed_days=0):
    return (i, path, body, T0 + dt.timedelta(days=modified_days),
            T0 + dt.timedelta(days=landed_days), len(body.encode()))


def deliveries(spark):
    # Made-up deliveries covering every rejection reason and a redelivery.
    rows = [
        delivery(1, "school_number=7/TTD_2026_S1.tfx", "\ufeff" + json.dumps(GOOD)),
        delivery(1, "school_number=7/TTD_2026_S1.tfx", "\ufeff" + json.dumps(GOOD)),
        delivery(2, "school_number=7/TTD_2026_S1.tfx", json.dumps(GOOD), 5, 9),
        delivery(3, "school_number=7/~$TTD_2026_S1.tfx", ""),
        delivery(4, "school_number=7/TTD_2026_S2.tfx", "   "),
        delivery(5, "school_number=7/TTD_2026_S2.tfx", json.dumps(GOOD)[:40]),
        delivery(6, "school_number=7/TTD_2026_S2.tfx", json.dumps({**GOOD, "Timetable": None})),
        delivery(7, "school_number=8/TTD_2026_S2.tfx", json.dumps({k: v for k, v in GOOD.items() if k != "Students"})),
        delivery(8, "school_number=8/ttd_2026_s1.tfx", json.dumps(GOOD)),
        delivery(9, "school_number=8/TTD_2026_S1.tfx", "[" + json.dumps(GOOD) + "]"),
        delivery(10, "school_number=8/TTD_2026_S1.tfx", json.dumps(GOOD) + ',"x":1'),
        delivery(11, "school_number=8/TTD_2026_S1.tfx", json.dumps(GOOD) + ',"end":1} junk'),
        delivery(12, "school_number=8/TTD_2026_S1.tfx", json.dumps(GOOD) + "," + json.dumps(GOOD)),
    ]
    return spark.createDataFrame(rows, "landing_id long, path string, body string, "
                                       "file_modified timestamp, landed_at timestamp, size_bytes long")


def test_reasons(spark):
    classified = landing.classify(landing.distinct_deliveries(deliveries(spark)))
    got = {r.landing_id: r.reason for r in classified.collect()}
    assert got == {1: None, 2: None, 3: "bad_name", 4: "empty", 5: "malformed",
                   6: "missing_array", 7: "missing_array", 8: "bad_name", 9: "malformed",
                   10: "malformed", 11: "malformed", 12: "malformed"}
    ids = classified.where("landing_id = 1").select(F.col("Teachers")[0]["TeacherID"]).first()[0]
    assert ids == "3000"


def test_newest_good_file(spark):
    classified = landing.classify(landing.distinct_deliveries(deliveries(spark)))
    newest = landing.array_counts(landing.newest_per_semester(landing.good_documents(classified)))
    rows = [tuple(r) for r in newest.select("school_number", "year", "semester", "landing_id",
                                            "n_teachers", "n_classes").collect()]
    assert rows == [(7, 2026, 1, 2, 1, 2)]


def test_ingest_restart_keeps_deliveries_once(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    deliveries(spark).coalesce(1).write.parquet(os.path.join(root, "tfx_landing.parquet"))
    state = tempfile.mkdtemp(prefix="state-")
    first = L.landing_ingest(spark, root, state).collect()
    again = L.landing_ingest(spark, root, state).collect()
    assert [r.landing_id for r in first] == [2]
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    q = spark.read.parquet(os.path.join(state, "quarantine")).groupBy("reason").count()
    assert {r.reason: r["count"] for r in q.collect()} == {"bad_name": 2, "empty": 1,
                                                           "malformed": 5, "missing_array": 2}


def test_arrivals_match_brute_force(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    deliveries(spark).coalesce(1).write.parquet(os.path.join(root, "tfx_landing.parquet"))
    got = {(r.school_number, r.day): (r.files, r.bytes, r.late) for r in
           L.landing_arrivals_by_day(spark, root, tempfile.mkdtemp(prefix="state-")).collect()}
    expected = {}
    seen = set()
    for r in deliveries(spark).collect():
        if r.landing_id in seen:
            continue
        seen.add(r.landing_id)
        school = int(r.path.split("=")[1].split("/")[0])
        key = (school, r.landed_at.date())
        files, size, late = expected.get(key, (0, 0, 0))
        is_late = (r.landed_at - r.file_modified).total_seconds() > 2 * 86400
        expected[key] = (files + 1, size + r.size_bytes, late + int(is_late))
    assert got == expected


def test_conflict_alerts_follow_newest_file(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    deliveries(spark).coalesce(1).write.parquet(os.path.join(root, "tfx_landing.parquet"))
    alerts = L.streaming_conflict_alerts(spark, root, tempfile.mkdtemp(prefix="state-"))
    assert [tuple(r) for r in alerts.collect()] == [(7, 2026, 1, "11A", 2)]
