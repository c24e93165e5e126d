"""Hand-worked cases of the jobs that change several stored tables, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from labspark.plans import upkeep, workflows
from labspark.schemas import TABLE_SCHEMAS
from labspark.sources.store import read_table
from table_checks import rows_of

OLD, NEW = dt.datetime(2024, 3, 1), dt.datetime(2025, 3, 1)


def table(spark, name, *rows):
    """Rows given as dicts; columns that aren't named are NULL."""
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def test_ids_stay_unique_over_two_deletes_and_two_assignments(spark):
    root = tempfile.mkdtemp()
    leads = table(spark, "leads", *({"id": i, "name": f"P{i}"} for i in range(1, 6)))
    collectors = table(spark, "sample_collectors", {"id": 3, "status": "ACTIVE"}, {"id": 2, "status": " active"})
    tasks = table(spark, "collection_tasks", {"id": 1, "lead_id": 1, "status": "assigned"}, {"id": 7, "lead_id": 2, "status": "assigned"})
    events = table(spark, "tracking", {"id": 1, "task_id": 7, "status": "started"}, {"id": 2, "task_id": 7, "status": "Cancelled"}, {"id": 3, "task_id": 1})
    found = {r.id: (r.lead_id, r.status, r.collector_id) for r in upkeep.task_round(tasks, events, leads, collectors, NEW, root).collect()}
    # Task 7 was deleted, 8 to 11 were new, and 11 was withdrawn: its lead gets 12.
    assert found == {1: (1, None, None)} | {i: (lead, "assigned", 3) for i, lead in ((8, 2), (9, 3), (10, 4), (12, 5))}
    none = upkeep.task_round(tasks, events, leads, collectors.where("id = 2"), NEW, tempfile.mkdtemp())
    assert none.count() == 0
    empty = upkeep.task_round(tasks.limit(0), events, leads.limit(0), collectors, NEW, tempfile.mkdtemp())
    assert empty.count() == 0


def test_ids_of_collectors_who_left_are_never_given_again(spark):
    root = tempfile.mkdtemp()
    collectors = table(
        spark, "sample_collectors", {"id": 4, "name": "Heir", "status": "Active"}, {"id": 5, "status": "active"}, {"id": 15, "name": "Left", "status": "INACTIVE"}
    )
    tasks = table(spark, "collection_tasks", *(
        {"id": i, "collector_id": c, "collector_name": "x", "status": s}
        for i, c, s in ((1, 15, "assigned"), (2, 15, "Completed"), (3, 15, None), (4, 5, "assigned"), (5, 99, "assigned"))
    ))
    handed = upkeep.collector_handover(collectors, tasks, workflows.Destination(root, "1"))
    assert {r.id: (r.collector_id, r.collector_name) for r in handed.collect()} == {1: (4, "Heir"), 2: (15, "x"), 3: (15, "x"), 4: (5, "x"), 5: (99, "x")}
    new = spark.createDataFrame([(1, "N", None, None, None, "active")], "seq long, name string, phone string, email string, salary decimal(12,2), status string")
    added = workflows.add_collectors(read_table(spark, root, "sample_collectors"), new, workflows.Destination(root, "2"))
    assert sorted(r.id for r in added.collect()) == [4, 5, 16]
    alone = upkeep.collector_handover(collectors.where("id = 15"), tasks, workflows.Destination(tempfile.mkdtemp(), "1"))
    assert rows_of(alone) == rows_of(tasks)


def test_merging_twice_changes_nothing(spark):
    same = {"name": "A", "amount": Decimal("5.00"), "created_at": OLD}
    leads = table(spark, "leads", {"id": 3, **same}, {"id": 2, **same}, {"id": 9, **same}, {"id": 4, **same, "name": "a"}, {"id": 5}, {"id": 6})
    tasks = table(spark, "collection_tasks", *({"id": i, "lead_id": lead} for i, lead in enumerate((3, 9, 2, 4, 77, None))))
    root, children = tempfile.mkdtemp(), {"collection_tasks": tasks}
    first = upkeep.merge_duplicate_leads(leads, children, workflows.Destination(root, "1"))
    assert {tuple(r) for r in first.collect()} == {(2, 3, 3), (4, 1, 1), (5, 2, 0)}
    stored = {name: read_table(spark, root, name) for name in ("leads", "collection_tasks")}
    assert sorted((r.id, r.lead_id) for r in stored["collection_tasks"].collect()) == [(0, 2), (1, 2), (2, 2), (3, 4), (4, 77), (5, None)]
    second = upkeep.merge_duplicate_leads(stored["leads"], {"collection_tasks": stored["collection_tasks"]}, workflows.Destination(root, "2"))
    assert {r.copies for r in second.collect()} == {1}
    assert all(rows_of(read_table(spark, root, name)) == rows_of(df) for name, df in stored.items())


def test_erasure_blanks_people_but_keeps_rows(spark):
    root = tempfile.mkdtemp()
    tables = {
        "leads": table(spark, "leads", {"id": 1, "name": "A", "mobile_number": "+91 99999 00001", "created_at": OLD, "pincode": "560040"},
                       {"id": 2, "name": "B", "mobile_number": "99999-00002", "created_at": OLD}, {"id": 3, "name": "C", "mobile_number": "12", "created_at": OLD}),
        "bills": table(spark, "bills", {"id": 1, "phone": "9999900002", "created_at": NEW}, {"id": 2, "phone": "09999900001", "patient_name": "A"}),
        "prescriptions": table(spark, "prescriptions", {"id": 1, "mobile": "9999900003", "file": "f", "notes": "n"}),
        "collection_tasks": table(spark, "collection_tasks", {"id": 5, "lead_id": 1, "patient_name": "A"}, {"id": 6, "mobile": "9999900001"}, {"id": 7, "lead_id": 2}),
        "tracking": table(spark, "tracking", {"id": 1, "task_id": 6, "cancel_reason": "ill", "status": "cancelled"}, {"id": 2, "task_id": 7, "location": "x"}),
        "reports": table(spark, "reports", {"id": 1, "lead_id": 1, "report_file": "r.pdf"}, {"id": 2, "lead_id": 3, "report_file": "s.pdf"}),
    }
    erased = upkeep.retention_erasure(tables, dt.datetime(2025, 1, 1), workflows.Destination(root, "1"))
    assert sorted(map(tuple, erased.collect())) == [("bills", 2), ("collection_tasks", 5), ("collection_tasks", 6), ("leads", 1), ("reports", 1), ("tracking", 1)]
    stored = {name: read_table(spark, root, name) for name in tables}
    assert {name: df.count() for name, df in stored.items()} == {name: df.count() for name, df in tables.items()}
    first = stored["leads"].where("id = 1").first()
    assert (first.name, first.mobile_number, first.pincode, first.created_at) == (None, None, "560040", OLD)
    event = stored["tracking"].where("id = 1").first()
    assert (event.cancel_reason, event.status) == (None, "cancelled")
    assert rows_of(stored["leads"].where("id > 1")) == rows_of(tables["leads"].where("id > 1"))
