"""Stored tables: one reader for loads, appends and updates; no batch is lost or counted twice."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from labspark.plans import workflows
from labspark.plans.snapshot import read_snapshot, snapshot_load
from labspark.schemas import TABLE_SCHEMAS
from labspark.sources.store import read_table, read_version, save, save_together
from table_checks import rows_of


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), "id long, v string")


def test_one_reader_after_load_append_and_update(spark):
    root = tempfile.mkdtemp()
    assert read_table(spark, root, "t") is None
    save(_rows(spark, (1, "a")), root, "t", "1", whole=True)
    save(_rows(spark, (2, "b")), root, "t", "2")
    assert rows_of(read_table(spark, root, "t")) == rows_of(_rows(spark, (1, "a"), (2, "b")))
    save(_rows(spark, (1, "x"), (2, "b")), root, "t", "3", whole=True)
    save(_rows(spark, (3, None)), root, "t", "4")
    assert rows_of(read_table(spark, root, "t")) == rows_of(_rows(spark, (1, "x"), (2, "b"), (3, None)))


def test_rerun_adds_nothing_and_other_rows_are_refused(spark):
    root = tempfile.mkdtemp()
    for whole in (False, True):
        table = f"t{whole}"
        for _ in range(2):
            save(_rows(spark, (1, "a"), (1, "a")), root, table, "v", whole=whole)
        assert read_table(spark, root, table).count() == 2
        with pytest.raises(ValueError):
            save(_rows(spark, (1, "a"), (2, "b")), root, table, "v", whole=whole)
    with pytest.raises(ValueError):  # would be hidden behind the whole version
        save(_rows(spark, (5, "e")), root, "tTrue", "v")


def test_interrupted_try_is_never_read(spark):
    root = tempfile.mkdtemp()
    stopped = os.path.join(root, "t", "added=2", "try-stopped")
    os.makedirs(stopped)
    pq.write_table(pa.table({"id": [2], "v": ["x"]}), os.path.join(stopped, "part-0.parquet"))
    save(_rows(spark, (1, "a")), root, "t", "1")
    assert [r.id for r in read_table(spark, root, "t").collect()] == [1]
    save(_rows(spark, (2, "b")), root, "t", "2")
    assert sorted((r.id, r.v) for r in read_table(spark, root, "t").collect()) == [(1, "a"), (2, "b")]


def test_second_booking_batch_is_stored_or_refused(spark):
    root = tempfile.mkdtemp()
    booking = lambda seq: spark.createDataFrame([(seq, '{"name": "Made-up patient"}')], "seq long, body string").withColumn(
        "now", F.lit("2025-06-30 08:00:00").cast("timestamp_ntz")
    )
    first = workflows.booking_intake(None, booking(1), workflows.Destination(root, "0001"))
    with pytest.raises(ValueError):
        workflows.booking_intake(first, booking(2), workflows.Destination(root, "0001"))
    second = workflows.booking_intake(read_table(spark, root, "leads"), booking(2), workflows.Destination(root, "0002"))
    assert [r.id for r in second.collect()] == [2]
    assert sorted(r.id for r in read_table(spark, root, "leads").collect()) == [1, 2]


def test_deleted_ids_are_never_used_again(spark):
    root = tempfile.mkdtemp()
    collectors = spark.createDataFrame([(1, "K", None, None, None, "active", None)], TABLE_SCHEMAS["sample_collectors"])
    leads = spark.range(1, 9).select(
        "id", *(F.lit(None).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS["leads"].fields if f.name != "id")
    )
    requests = lambda *ids: spark.createDataFrame(
        [(i, i, 1, None, None) for i in ids], "seq long, lead_id long, collector_id long, collection_date date, collection_time string"
    ).withColumn("now", F.lit("2025-06-30 08:00:00").cast("timestamp_ntz"))
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "id long")
    tasks = lambda: read_table(spark, root, "collection_tasks")
    to = lambda version: workflows.Destination(root, version)
    workflows.task_assignment(None, requests(1, 2, 3), leads, collectors, to("1"))
    workflows.delete_rows(tasks(), ids(3, None), "collection_tasks", to("2"))
    workflows.delete_rows(tasks(), ids(2), "collection_tasks", to("3"))
    assert [r.id for r in tasks().collect()] == [1]
    workflows.task_assignment(tasks(), requests(4), leads, collectors, to("4"))
    assert sorted(r.id for r in tasks().collect()) == [1, 4]


def test_snapshot_counts_rerun_and_marker(spark, data_root):
    source, out = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp()
    first, second = (
        {r.table_name: (r.row_count, r.max_id, r.null_ids) for r in snapshot_load(spark, source, out, "v1").collect()} for _ in range(2)
    )
    assert first == second
    assert len(first) == 12 and all(v[2] == 0 for v in first.values())
    leads = spark.read.parquet(os.path.join(source, "leads.parquet")).count()
    assert first["leads"][0] == leads == read_snapshot(spark, out, "v1", "leads").count()
    save(_rows(spark, (1, "a")), out, "leads", "v2", whole=True)  # other tables are missing
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, out, "v2", "leads")


def test_snapshot_quarantines_rows_as_they_came_and_nulls_bad_values(spark):
    source, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    # Made-up raw rows: one id that is no number, one amount that is none.
    raw = spark.createDataFrame(
        [("1", "A", "12.50", "2024-01-02 03:04:05"), ("x2", "B", "5", None), ("3", "C", "abc", "not a time")],
        "id string, name string, amount string, created_at string",
    )
    raw.coalesce(1).write.parquet(os.path.join(source, "leads.parquet"))
    stats = snapshot_load(spark, source, out, "v1", names=("leads",)).collect()
    assert [(r.table_name, r.row_count, r.max_id, r.null_ids) for r in stats] == [("leads", 2, 3, 1)]
    loaded = {r.id: (r.amount, r.created_at) for r in read_version(spark, out, "leads", "v1").collect()}
    assert str(loaded[1][0]) == "12.50" and loaded[3] == (None, None)
    assert [(r.id, r.name) for r in read_version(spark, out, "quarantine_leads", "v1").collect()] == [("x2", "B")]


def test_versions_that_a_later_whole_one_would_hide_are_refused(spark):
    root = tempfile.mkdtemp()
    save(_rows(spark, (1, "a")), root, "t", "2025-01-02", whole=True)
    for whole in (False, True):
        with pytest.raises(ValueError):
            save(_rows(spark, (2, "b")), root, "t", "2025-01-01T23", whole=whole)
    save(_rows(spark, (2, "b")), root, "t", "2025-01-02T01")
    assert [r.id for r in read_table(spark, root, "t").orderBy("id").collect()] == [1, 2]


def test_joint_tables_appear_together(spark, monkeypatch):
    root = tempfile.mkdtemp()
    save_together({"a": _rows(spark, (1, "x")), "b": _rows(spark, (2, "y"))}, root, "1")
    later = {"a": _rows(spark, (1, "new")), "b": _rows(spark, (2, "new"))}
    with monkeypatch.context() as patch:  # the run stops before its marker is written
        patch.setattr(type(spark), "range", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            save_together(later, root, "2")
    assert [read_table(spark, root, t).first().v for t in "ab"] == ["x", "y"]
    for _ in range(2):  # the second time is a rerun
        save_together(later, root, "2")
        assert [[r.v for r in read_table(spark, root, t).collect()] for t in "ab"] == [["new"], ["new"]]
    with pytest.raises(ValueError):
        save_together({**later, "b": _rows(spark, (3, "other"))}, root, "2")
