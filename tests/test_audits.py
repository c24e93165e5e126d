"""Hand-worked cases of the reports that check or measure stored tables, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np

from labspark.operators import billing, collection
from test_upkeep import table


def test_percentiles_of_a_crowded_month(spark, monkeypatch):
    monkeypatch.setattr(collection, "rank_within_group", lambda *a, real=collection.rank_within_group: real(*a, num_buckets=5, largest_group=20))
    draw, start = random.Random(1), dt.datetime(2024, 2, 1)
    waits = [draw.randint(-50, 400) * 900 for _ in range(200)]
    leads = table(spark, "leads", *({"id": i, "created_at": start} for i in range(202)), {"id": 500, "created_at": dt.datetime(2024, 3, 9)}, {"id": 501})
    tasks = table(spark, "collection_tasks", *({"id": i, "lead_id": i, "created_at": start + dt.timedelta(seconds=w)} for i, w in enumerate(waits)), {"id": 900, "lead_id": 201})
    events = table(spark, "tracking", *(
        {"id": 2 * i + late, "task_id": i, "status": "COMPLETED", "created_at": start + dt.timedelta(seconds=w, hours=1 + late)} for i, w in enumerate(waits[:77]) for late in (0, 1)
    ), {"id": 900, "task_id": 900, "status": "completed", "created_at": start})
    found = {r.month: tuple(r)[1:] for r in collection.turnaround_times(leads, tasks, events).collect()}
    hours = np.array(waits) / 3600
    assert found[dt.date(2024, 3, 1)] == (1, 0, 0, None, None, None) and len(found) == 2
    assert found[dt.date(2024, 2, 1)][:3] == (202, 200, 77)
    want = [np.percentile(hours, 50), np.percentile(hours[:77] + 1, 50), np.percentile(hours[:77] + 1, 90)]
    assert np.allclose(found[dt.date(2024, 2, 1)][3:], want)


def test_sales_after_a_month_without_any(spark):
    bills = table(spark, "bills", *({"id": i, "invoice_no": f"n{i}", "created_at": dt.datetime(2024, m, 3)} for i, m in ((1, 1), (2, 3), (3, 4))), {"id": 9, "invoice_no": "n1", "created_at": dt.datetime(2025, 1, 1)})
    items = table(spark, "bill_items", *(
        {"id": i, "invoice_no": n, "test_name": t, "price": None if p is None else Decimal(p)}
        for i, (n, t, p) in enumerate([("n1", "A", 10), ("n1", "A", 10), ("n1", None, 20), ("n2", "A", 5), ("n3", "A", 8), ("n3", "B", None), ("gone", "A", 9)])
    ))
    found = {(r.month.month, r.test_name): (r.lines, int(r.revenue), r.share, r.position, int(r.change)) for r in billing.test_sales(bills, items).collect()}
    assert found == {
        (1, "A"): (2, 20, 0.5, 1, 20), (1, None): (1, 20, 0.5, 1, 20), (3, "A"): (1, 5, 1.0, 1, 5), (4, "A"): (1, 8, 1.0, 1, 3), (4, "B"): (1, 0, 0.0, 2, 0)
    }


def test_every_payment_finding(spark):
    marks = {1: "Paid", 2: "Paid", 3: "paid", 4: "Paid", 5: None, 6: "Paid"}
    paid = [(1, "a"), (1, "a"), (2, None), (2, None), (3, "b"), (9, "c"), (None, "d")]
    payments = table(spark, "payments", *({"id": i, "lead_id": lead, "payment_id": p, "status": "Paid"} for i, (lead, p) in enumerate(paid)), {"id": 99, "lead_id": 4, "payment_id": "e", "status": "paid"})
    found = billing.payment_reconciliation(table(spark, "leads", *({"id": i, "payment_status": m} for i, m in marks.items())), payments)
    assert {r.lead_id: (r.marked, r.paid, r.finding) for r in found.collect()} == {
        1: (True, 1, "settled"), 2: (True, 2, "paid twice"), 3: (False, 1, "not marked"), 4: (True, 0, "no payment"), 5: (False, 0, "open"),
        6: (True, 0, "no payment"), 9: (None, 1, "unknown lead"),
    }


def test_every_invoice_finding_and_orphan_lines(spark):
    totals = [(1, None, 1), (2, "s", 1), (3, "s", 1), (4, "none", 1), (5, "a", None), (6, "b", "90.04"), (7, "c", "100.06"), (8, "d", "90.05")]
    bills = table(spark, "bills", *({"id": i, "invoice_no": n, "total": None if t is None else Decimal(t)} for i, n, t in totals))
    items = table(spark, "bill_items", *({"id": i, "invoice_no": n, "price": Decimal("100.05")} for i, n in enumerate(["s", "a", "b", "c", "d", "gone", None])))
    found = {r.id: (r.line_count, r.finding) for r in billing.invoice_audit(bills, items).collect()}
    assert found == {
        1: (0, "no number"), 2: (1, "shared number"), 3: (1, "shared number"), 4: (0, "no lines"), 5: (1, "no total"), 6: (1, "too low"), 7: (1, "surcharge"), 8: (1, "ok")
    }
    assert sorted(r.id for r in billing.orphan_lines(bills, items).collect()) == [5, 6]
