"""Restarts, replays and replacement across micro-batches."""

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from rollbook.streaming import landing as L
from rollbook.streaming import tables
from tests import compare
from tests.test_landing import GOOD, T0, delivery

SCHEMA = pa.schema([("landing_id", pa.int64()), ("path", pa.string()), ("body", pa.string()),
                    ("file_modified", pa.timestamp("us", tz="UTC")),
                    ("landed_at", pa.timestamp("us", tz="UTC")), ("size_bytes", pa.int64())])


def write_part(folder, name, rows, mtime):
    cols = list(zip(*rows))
    table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, SCHEMA)],
                                 schema=SCHEMA)
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def landing_folder():
    """A landing table in two files, delivered one after the other."""
    root = tempfile.mkdtemp(prefix="landing-")
    folder = os.path.join(root, "tfx_landing.parquet")
    os.makedirs(folder)
    older = {**GOOD, "ClassNames": [{"ClassNameID": "K1", "Code": "11A"},
                                    {"ClassNameID": "K2", "Code": "11A"},
                                    {"ClassNameID": "K3", "Code": "11B"},
                                    {"ClassNameID": "K4", "Code": "11B"}]}
    newer = {**GOOD, "ClassNames": [{"ClassNameID": "K1", "Code": "11A"},
                                    {"ClassNameID": "K3", "Code": "11B"},
                                    {"ClassNameID": "K4", "Code": "11B"}]}
    write_part(folder, "part-1.parquet", [
        delivery(1, "school_number=7/TTD_2026_S1.tfx", json.dumps(older), 0, 1),
        delivery(2, "school_number=8/TTD_2026_S1.tfx", json.dumps(older), 0, 1)], 1_000_000)
    write_part(folder, "part-2.parquet", [
        delivery(3, "school_number=7/TTD_2026_S1.tfx", json.dumps(newer), 3, 4),
        delivery(1, "school_number=7/TTD_2026_S1.tfx", json.dumps(older), 0, 1)], 2_000_000)
    return root


def test_newer_file_replaces_alerts(spark):
    alerts = L.streaming_conflict_alerts(spark, landing_folder(), tempfile.mkdtemp(prefix="s-"))
    got = sorted(tuple(r) for r in alerts.collect())
    assert got == [(7, 2026, 1, "11B", 2), (8, 2026, 1, "11A", 2), (8, 2026, 1, "11B", 2)]


def test_arrivals_restart_does_not_double_count(spark):
    root, state = landing_folder(), tempfile.mkdtemp(prefix="s-")
    first = compare.normalise(compare.spark_rows(L.landing_arrivals_by_day(spark, root, state)))
    again = compare.normalise(compare.spark_rows(L.landing_arrivals_by_day(spark, root, state)))
    assert first == again
    assert sum(r[2] for r in first) == 3


def test_document_merge_is_idempotent(spark):
    root = compare.data_root("sf0.001")
    state = tempfile.mkdtemp(prefix="s-")
    once = compare.normalise(compare.spark_rows(L.document_upsert(spark, root, state)))
    twice = compare.normalise(compare.spark_rows(L.document_upsert(spark, root, state)))
    assert once == twice


def test_refresh_restart_gives_the_same_tables(spark):
    root = landing_folder()
    # The refresh also reads the archive: link the smallest one beside the
    # landing table.
    base = compare.data_root("sf0.001")
    os.symlink(os.path.join(base, "timetable_docs.parquet"),
               os.path.join(root, "timetable_docs.parquet"))
    state = tempfile.mkdtemp(prefix="s-")
    first = compare.normalise(compare.spark_rows(L.streaming_export_refresh(spark, root, state)))
    tables_1 = {k: compare.normalise(compare.spark_rows(v))
                for k, v in L.refreshed_exports(spark, state).items()}
    again = compare.normalise(compare.spark_rows(L.streaming_export_refresh(spark, root, state)))
    tables_2 = {k: compare.normalise(compare.spark_rows(v))
                for k, v in L.refreshed_exports(spark, state).items()}
    assert first == again and tables_1 == tables_2
    assert {(r[0], r[1]) for r in first} == {(7, 2026), (8, 2026)}
    origins = {(r.school_number, r.origin, r.source_id) for r in
               spark.read.parquet(os.path.join(state, "documents"))
               .where("school_number IN (7, 8)").collect()}
    assert origins == {(7, "landing", 3), (8, "landing", 2)}


def test_merged_table_has_one_file_per_partition(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.range(400).selectExpr("cast(id % 4 as int) as school", "id as document", "id as version")
    tables.merge_into(spark, table, rows.repartition(8), ["school", "document"], [F.desc("version")], ["school"], False)
    assert spark.read.parquet(table).count() == 400
    assert len(spark.read.parquet(table).inputFiles()) == 4
