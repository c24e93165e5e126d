"""Streams equal their batch views over the same rows, whatever the batch split, and resume
from their checkpoint without loss or double counting."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from table_checks import rows_of
from labspark.operators.boards import report_board
from labspark.operators.collection import latest_tracking
from labspark.schemas import TABLE_SCHEMAS
from labspark.streaming.live_outbox import outbox_stream, run_live_outbox
from labspark.streaming.live_report_board import compact_board, run_live_report_board
from labspark.streaming.live_tracking import run_live_tracking

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def _event(i, task, status, minutes):
    return (i, task, status, "P", "600", "X", "CBC", "", Decimal("1.00"), None, None, T0 + dt.timedelta(minutes=minutes))


def _write_files(spark, rows, schema, folder, chunks, seed):
    """Shuffle ``rows`` and drop them into ``folder`` as ``chunks`` Parquet files."""
    rows = list(rows)
    random.Random(seed).shuffle(rows)
    size = max(1, len(rows) // chunks)
    for n, start in enumerate(range(0, len(rows), size)):
        staging = tempfile.mkdtemp()
        spark.createDataFrame(rows[start:start + size], schema).coalesce(1).write.mode("append").parquet(staging)
        for name in os.listdir(staging):
            if name.endswith(".parquet"):
                shutil.move(os.path.join(staging, name), os.path.join(folder, f"{seed}-{n}-{name}"))


def test_live_tracking_equals_batch_and_resumes(spark):
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    schema = TABLE_SCHEMAS["tracking"]
    # Event 9 at 08:00 arrives in a later file than event 5 at 09:00; 7 and 8 are a double post.
    first = [_event(5, 1, "started", 60), _event(9, 1, "completed", 0), _event(2, 2, "reached", 5),
             _event(7, 3, "on the way", 1), _event(8, 3, "on the way", 1), _event(4, None, "failed", 3)]
    _write_files(spark, first, schema, src, 3, seed=1)
    view = run_live_tracking(spark, src, work, files_per_batch=1)
    assert rows_of(view) == rows_of(latest_tracking(spark.createDataFrame(first, schema)))
    later = [_event(3, 1, "rescheduled", 90), _event(11, 2, None, 2), _event(6, None, "x", 1)]
    _write_files(spark, later, schema, src, 2, seed=2)
    view = run_live_tracking(spark, src, work, files_per_batch=1)
    assert rows_of(view) == rows_of(latest_tracking(spark.createDataFrame(first + later, schema)))
    got = {r.task_id: r.id for r in view.collect()}
    assert got == {1: 9, 2: 11, 3: 8, None: 6}


def test_live_report_board_equals_batch(spark):
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    leads = spark.createDataFrame(
        [(1, "A", "600", "CBC", Decimal("10")), (2, "B", "601", "TSH", None), (3, "C", None, None, Decimal("5"))],
        "id long, name string, mobile_number string, test_name string, amount decimal(12,2)",
    )
    reports = [(1, 1, "r1.pdf", "Completed "), (2, 1, None, ""), (3, 9, "orphan.pdf", "Pending"), (4, 2, "", None)]
    _write_files(spark, reports, TABLE_SCHEMAS["reports"], src, 4, seed=3)
    board = run_live_report_board(spark, leads, src, work, files_per_batch=1)
    batch = report_board(leads, spark.createDataFrame(reports, TABLE_SCHEMAS["reports"]))
    assert rows_of(board) == rows_of(batch)
    assert [r.id for r in board.collect()] == sorted((r.id for r in batch.collect()), reverse=True)
    assert compact_board(spark, f"{work}/view") is not None
    more = [(5, 3, "r5.pdf", "Completed")]
    _write_files(spark, more, TABLE_SCHEMAS["reports"], src, 1, seed=10)
    board = run_live_report_board(spark, leads, src, work, files_per_batch=1)
    assert rows_of(board) == rows_of(report_board(leads, spark.createDataFrame(reports + more, TABLE_SCHEMAS["reports"])))


def test_live_outbox_delivers_each_row_once(spark):
    src_leads, src_tasks, work = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    collectors = spark.createDataFrame(
        [(1, "K", None, None, None, "active", "tok-1"), (2, "L", None, None, None, "active", "")],
        TABLE_SCHEMAS["sample_collectors"],
    )
    lead_rows = [(i, f"P{i}", "600", "CBC", "X", None, T0 if i % 3 else None, "new", None,
                  Decimal("5.00") if i % 2 else None, None, None) for i in range(1, 7)]
    task_rows = [(i, i, f"P{i}", "600", "CBC", "Loc", None, 1 if i % 2 else 2, None, None, None,
                  "assigned", "assigned" if i != 3 else None, T0) for i in range(1, 6)]
    _write_files(spark, lead_rows[:4], TABLE_SCHEMAS["leads"], src_leads, 2, seed=4)
    _write_files(spark, task_rows[:3], TABLE_SCHEMAS["collection_tasks"], src_tasks, 1, seed=5)
    run_live_outbox(spark, src_leads, src_tasks, collectors, work)
    _write_files(spark, lead_rows[4:], TABLE_SCHEMAS["leads"], src_leads, 1, seed=6)
    _write_files(spark, task_rows[3:], TABLE_SCHEMAS["collection_tasks"], src_tasks, 1, seed=7)
    out = run_live_outbox(spark, src_leads, src_tasks, collectors, work)
    want = outbox_stream(
        spark.createDataFrame(lead_rows, TABLE_SCHEMAS["leads"]),
        spark.createDataFrame(task_rows, TABLE_SCHEMAS["collection_tasks"]),
        collectors,
    )
    assert rows_of(out) == rows_of(want)
    assert sorted((r.kind, r.source_id) for r in out.collect()) == sorted(
        [("lead_alert", i) for i in (1, 2, 4, 5)] + [("task_push", 1), ("task_push", 5)]
    )
    assert out.filter(F.col("kind") == "lead_alert").filter(F.col("body").contains("Amount: 0.00")).count() == 2


def test_live_tracking_compaction_keeps_the_view(spark):
    from labspark.streaming.live_tracking import compact_view, current_view

    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    schema = TABLE_SCHEMAS["tracking"]
    first = [_event(5, 1, "started", 60), _event(9, 1, "completed", 0), _event(2, 2, "reached", 5)]
    _write_files(spark, first, schema, src, 3, seed=8)
    run_live_tracking(spark, src, work, files_per_batch=1)
    upto = compact_view(spark, f"{work}/view")
    assert upto is not None and compact_view(spark, f"{work}/view") == upto
    later = [_event(3, 1, "rescheduled", 90), _event(11, 2, None, 2), _event(12, 4, "started", 1)]
    _write_files(spark, later, schema, src, 2, seed=9)
    view = run_live_tracking(spark, src, work, files_per_batch=1)
    expected = rows_of(latest_tracking(spark.createDataFrame(first + later, schema)))
    assert rows_of(view) == expected
    compact_view(spark, f"{work}/view")
    assert rows_of(current_view(spark, f"{work}/view")) == expected


def test_live_jobs_read_tables_of_one_or_many_files(spark, data_root):
    from labspark.streaming.live_outbox import live_outbox_job
    from labspark.streaming.live_report_board import live_report_board_job
    from labspark.streaming.live_tracking import live_tracking_job

    one, many = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp()
    for name in ("tracking", "leads", "reports", "collection_tasks", "sample_collectors"):
        spark.read.parquet(f"{one}/{name}.parquet").repartition(3).write.parquet(f"{many}/{name}.parquet")
    for job in (live_tracking_job, live_report_board_job, live_outbox_job):
        rows = rows_of(job(spark, one))
        assert rows and rows_of(job(spark, many)) == rows
