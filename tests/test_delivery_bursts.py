"""Deliveries grouped by pauses, read in any order. All deliveries are made up for the test."""

import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from rollbook.streaming.bursts import delivery_bursts
from tests.test_stream_restart import SCHEMA, write_part

START = datetime(2026, 2, 1, tzinfo=timezone.utc)


def landed(number, school, hours):
    at = START + timedelta(hours=hours)
    return (number, f"school_number={school}/TTD_2026_S1.tfx", "{}", at, at, 2)


def plain_bursts(rows, pause):
    """The same by one pass over each school's deliveries in order."""
    found, last = [], {}
    for _, path, _, _, at, size in sorted(set(rows), key=lambda r: r[4]):
        school = int(path.split("/")[0].split("=")[1])
        burst = last.get(school)
        if burst is None or at - burst[2] > timedelta(hours=pause):
            burst = last[school] = [school, at, at, 0, 0]
            found.append(burst)
        burst[2], burst[3], burst[4] = at, burst[3] + 1, burst[4] + size
    return sorted(map(tuple, found))


def streamed(spark, folder, state, pause):
    rows = delivery_bursts(spark, os.path.dirname(folder), state, pause, files_per_batch=1).collect()
    return sorted((r.school_number, r.started_at.astimezone(timezone.utc), r.ended_at.astimezone(timezone.utc),
                   r.files, r.bytes) for r in rows), rows


def new_folder():
    folder = os.path.join(tempfile.mkdtemp(prefix="landing-"), "tfx_landing.parquet")
    os.makedirs(folder)
    return folder


def test_bursts_equal_one_pass_in_order(spark):
    rng = random.Random(3)
    rows = [landed(i, rng.randrange(5), rng.randrange(0, 2000) / 2) for i in range(300)]
    rng.shuffle(rows)
    folder, state = new_folder(), tempfile.mkdtemp(prefix="s-")
    write_part(folder, "a.parquet", rows[:150], 1_000_000)
    write_part(folder, "b.parquet", rows[150:] + rows[:20], 2_000_000)      # 20 are delivered again
    assert streamed(spark, folder, state, 10)[0] == plain_bursts(rows, 10)


def test_a_late_delivery_joins_two_bursts_after_a_restart(spark):
    folder, state = new_folder(), tempfile.mkdtemp(prefix="s-")
    first = [landed(1, 7, 0), landed(2, 7, 20), landed(3, 8, 0), landed(4, 8, 24 * 90)]
    write_part(folder, "a.parquet", first, 1_000_000)
    bursts, rows = streamed(spark, folder, state, 10)
    assert bursts == plain_bursts(first, 10) and len(bursts) == 4
    assert [r.settled for r in sorted(rows, key=lambda r: (r.school_number, r.started_at))] == [True, True, True, False]
    late = [landed(5, 7, 10)]       # exactly the pause away from both
    write_part(folder, "b.parquet", late, 2_000_000)
    bursts = streamed(spark, folder, state, 10)[0]
    assert bursts == plain_bursts(first + late, 10)
    assert [b[3] for b in bursts] == [3, 1, 1]


def test_no_deliveries(spark):
    folder = new_folder()
    pq.write_table(SCHEMA.empty_table(), os.path.join(folder, "a.parquet"))
    assert streamed(spark, folder, tempfile.mkdtemp(prefix="s-"), 10)[0] == []
