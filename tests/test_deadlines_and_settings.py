"""Delivery deadlines, settings in force, and how long students stay in a subject."""

import datetime as dt
import json
import math
import os
import random
import tempfile
from collections import Counter, defaultdict

import pytest

from rollbook import jobs
from rollbook.operators.as_of import as_of_join
from rollbook.plans import enrolments as E
from rollbook.plans import revisions as RV
from rollbook.sources import archive as A
from rollbook.sources import landing
from rollbook.streaming import deadlines as DL
from rollbook.streaming import tables
from tests import compare
from tests.test_landing import GOOD, delivery
from tests.test_stream_restart import write_part

DUE = [(2026, 1, "2026-03-05T08:00:00Z"), (2026, 2, "2026-03-20T08:00:00Z"), (2025, 1, "2025-03-01T00:00:00Z")]


def file_of(i, school, semester, landed_days, body=json.dumps(GOOD)):
    return delivery(i, f"school_number={school}/TTD_2026_S{semester}.tfx", body, 0, landed_days)


def made_up_landing(spark, parts):
    root = tempfile.mkdtemp(prefix="deadlines-")
    folder = os.path.join(root, "tfx_landing.parquet")
    os.makedirs(folder)
    for n, rows in enumerate(parts):
        write_part(folder, f"part-{n}.parquet", rows, 1_000_000 * (n + 1))
    runs = [(s, y) for s in (7, 8, 9, 10) for y in (2026, 2026)] + [(11, 2024)]
    spark.createDataFrame(runs, "school_number int, year int").write.parquet(f"{root}/school_runs.parquet")
    return root


# Deadlines lie 4 and 19 days after the first delivery. School 7 is on time, 8 is late,
# 9 sends a broken file in time and a good one late, and 10 never sends anything.
DELIVERIES = [file_of(1, 7, 1, 1), file_of(2, 9, 1, 2, "{"), file_of(3, 8, 1, 4), file_of(4, 9, 1, 6),
              file_of(5, 9, 1, 6), file_of(6, 8, 1, 9), file_of(7, 7, 2, 18)]


def alerts(df):
    start = dt.datetime(2026, 3, 1, 8)
    return sorted((r.school_number, r.semester, r.first_landed_at and (r.first_landed_at - start).days)
                  for r in df.collect())


@pytest.mark.parametrize("seed", range(3))
def test_alerts_do_not_depend_on_order_or_batches(spark, seed):
    rows = DELIVERIES + DELIVERIES[:2]
    random.Random(seed).shuffle(rows)
    root = made_up_landing(spark, [rows[:3], rows[3:5], rows[5:]][:3] if seed else [rows])
    found = DL.missing_delivery_alerts(spark, root, tempfile.mkdtemp(prefix="s-"), DUE, files_per_batch=1)
    assert alerts(found) == [(8, 1, 4), (9, 1, 6), (10, 1, None)]


def test_alerts_are_raised_settled_and_kept_over_a_restart(spark):
    root, state = made_up_landing(spark, [DELIVERIES[:2]]), tempfile.mkdtemp(prefix="s-")
    folder = os.path.join(root, "tfx_landing.parquet")

    def run():
        return alerts(DL.missing_delivery_alerts(spark, root, state, DUE))

    assert run() == []
    write_part(folder, "part-1.parquet", [DELIVERIES[6]], 5_000_000)      # only shows that time has passed
    assert run() == [(8, 1, None), (9, 1, None), (10, 1, None)] == run()
    write_part(folder, "part-2.parquet", DELIVERIES[3:5] + [file_of(8, 8, 1, 0)], 6_000_000)
    assert run() == [(9, 1, 6), (10, 1, None)] == run()
    changes = tables.read_log(spark, os.path.join(state, "alerts")).collect()
    assert Counter((r.school_number, r.status) for r in changes) == {
        (8, "open"): 1, (9, "open"): 1, (10, "open"): 1, (9, "late"): 1, (8, "withdrawn"): 1}
    write_part(folder, "part-3.parquet", [file_of(9, 7, 2, 19)], 7_000_000)
    assert run() == [(8, 2, None), (9, 1, 6), (9, 2, None), (10, 1, None), (10, 2, None)]


def test_alerts_of_the_given_tables(spark):
    root = compare.data_root("sf0.01")
    deliveries = landing.distinct_deliveries(A.read_table(spark, root, "tfx_landing"))
    latest = deliveries.agg({"landed_at": "max"}).first()[0]
    first = {}
    for r in landing.good_documents(landing.classify(deliveries)).select(*DL.KEY, "landed_at").collect():
        key = tuple(r)[:3]
        first[key] = min(first.get(key, r.landed_at), r.landed_at)
    want = set()
    for school, year in A.read_table(spark, root, "school_runs").select("school_number", "year").collect():
        for semester, month in ((1, 4), (2, 10)):
            due, landed = dt.datetime(2026, month, 1), first.get((school, year, semester))
            if year == 2026 and latest >= due and (landed is None or landed >= due):
                want.add((school, year, semester, due, landed))
    got = [tuple(r) for r in jobs.missing_delivery_alerts(spark, root).collect()]
    assert set(got) == want and len(got) == len(want) > 0


def test_state_in_force_matches_a_plain_loop(spark):
    dice = random.Random(6)
    moment = dt.datetime(2025, 1, 1)
    events = [(i, dice.choice([1, 2, 3, None]), moment + dt.timedelta(hours=dice.randrange(30))) for i in range(200)]
    states = [(s, moment + dt.timedelta(hours=h), f"{s}-{h}") for s in (1, 2) for h in range(3, 28, 4)]
    states += [(None, moment, "nobody's")]
    got = as_of_join(spark.createDataFrame(events, "id int, school int, at timestamp"),
                     spark.createDataFrame(states, "school int, since timestamp, name string"),
                     ["school"], "at", "since").collect()
    assert len(got) == len(events)
    for r in got:
        mine = [s for s in states if s[0] == r.school is not None]
        before = [s for s in mine if s[1] <= r["at"]]
        assert (r.state and tuple(r.state)) == (max(before, key=lambda s: s[1]) if before else None)
        assert r.last_change == (max(s[1] for s in mine) if mine else None)


def test_retention_matches_the_estimate_by_hand(spark):
    source = A.read_table(spark, compare.data_root("sf0.001"), "timetable_docs")
    uploads, taken = defaultdict(list), defaultdict(set)
    for r in A.eligible_uploads(source).collect():
        uploads[r.school_number, r.year, r.semester].append((r.uploaded_at, r.doc_id))
    for r in E.enrolment_rows(RV._upload_docs(source)).collect():
        if r.student_code is not None and r.stage is not None:
            taken[r.doc_id].add((r.student_code, r.stage, r.sace_code))
    lengths = defaultdict(list)
    for versions in uploads.values():
        versions.sort()
        since = {}
        for time, doc in [*versions, (versions[-1][0], None)]:
            for triple in [t for t in since if doc is None or t not in taken[doc]]:
                lengths[triple[1:]].append(((time - since.pop(triple)).days, doc is not None))
            for triple in taken[doc] if doc is not None else ():
                since.setdefault(triple, time)
    want = {}
    for subject, found in lengths.items():
        retained = 1.0
        for day in sorted({d for d, left in found if left}):
            at_risk, leavers = sum(d >= day for d, _ in found), sum(d == day and left for d, left in found)
            retained *= 1 - leavers / at_risk
            want[*subject, day] = at_risk, leavers, retained
    got = {tuple(r)[:3]: tuple(r)[3:] for r in RV.subject_retention(source).collect()}
    assert set(got) == set(want) and want
    assert all(got[k][:2] == want[k][:2] and math.isclose(got[k][2], want[k][2], abs_tol=1e-12) for k in want)
