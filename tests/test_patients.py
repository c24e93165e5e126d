"""Hand-worked cases of the patient and planning jobs, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from labspark.operators import billing, keyed, patients, planning
from labspark.plans import upkeep, workflows
from labspark.sources.store import read_table
from test_upkeep import table

DAY = dt.datetime(2025, 5, 10, 12)
HOUR = dt.timedelta(hours=1)


def test_rows_without_a_number_belong_to_the_patient_they_refer_to(spark):
    rows = {
        "leads": [{"id": 1, "mobile_number": "+91 98765 43210", "created_at": DAY}, {"id": 2, "mobile_number": "12345"}],
        "bills": [{"id": 5, "phone": "09876543210", "invoice_no": "n"}],
        "collection_tasks": [{"id": 1, "lead_id": 1, "mobile": "1", "created_at": DAY - HOUR}, {"id": 2, "lead_id": 2}, {"id": 3, "lead_id": 2, "mobile": "1111111111"}],
        "tracking": [{"id": 7, "task_id": 1, "created_at": DAY}, {"id": 8, "task_id": 2}, {"id": 9}],
        "reports": [{"id": 4, "lead_id": 1}, {"id": 5, "lead_id": 9}], "lab_results": [{"id": 3, "report_id": 4, "test": "Hb"}, {"id": 4}],
    }
    found = patients.patient_history({name: table(spark, name, *rows.get(name, [])) for name in patients.ON_FILE}).collect()
    own = sorted((r.position, r.table_name, r.id) for r in found if r.patient == "9876543210")
    assert own == [(1, "collection_tasks", 1), (2, "lab_results", 3), (3, "leads", 1), (4, "reports", 4), (5, "tracking", 7), (6, "bills", 5)]
    assert [(r.patient, r.id) for r in found if r.patient != "9876543210"] == [("1111111111", 3)]


def test_previous_row_and_counts_in_a_large_group_equal_a_plain_walk(spark):
    draw = random.Random(3)
    rows = [("hot" if draw.random() < 0.8 else f"g{draw.randint(0, 9)}", i, draw.random() < 0.3) for i in draw.sample(range(10_000), 400)]
    df = spark.createDataFrame(rows, "g string, o long, closing boolean")
    want, last, seen = {}, {}, {}
    for g, o, closing in sorted(rows, key=lambda r: r[1]):
        seen[g] = seen.get(g, 0) + closing
        want[o] = (last.get(g), seen[g])
        last[g] = o
    before = {r.o: r.previous_o for r in keyed.with_previous(df, ["g"], "o", ["o"], 7, largest_group=50).collect()}
    counts = {r.o: r.n for r in keyed.rank_within_group(df, ["g"], "o", "n", 7, largest_group=50, only=df["closing"]).collect()}
    assert {o: (before[o], counts[o]) for o in want} == want


def test_results_follow_the_patient_over_reports(spark):
    lines = [(1, 1, " Hb ", "1 2.5"), (2, 1, "Hb", "13"), (3, 2, "Hb", "11"), (4, 3, "Hb", "<5"), (5, 4, "Hb", "10\n"), (6, 5, "Hb", "9"), (7, 2, " ", "9"), (8, 2, "hb", "9")]
    results = table(spark, "lab_results", *({"id": i, "report_id": r, "test": t, "value": v} for i, r, t, v in lines))
    reports = table(spark, "reports", *({"id": i, "lead_id": lead} for i, lead in ((1, 1), (2, 2), (3, 1), (4, 1), (5, 3))))
    leads = table(spark, "leads", {"id": 1, "mobile_number": "9876543210"}, {"id": 2, "mobile_number": "+91 9876543210"}, {"id": 3, "mobile_number": "9"})
    found = {(r.report_id, r.test): (r.value, r.previous_report_id, r.previous, r.change) for r in patients.result_trends(results, reports, leads).collect()}
    assert found == {(1, "Hb"): (13.0, None, None, None), (2, "Hb"): (11.0, 1, 13.0, -2.0), (2, "hb"): (9.0, None, None, None)}


def test_prescriptions_are_answered_within_seven_days_to_the_second(spark):
    draw, second = random.Random(5), dt.timedelta(seconds=1)
    week = dt.timedelta(days=7)
    booked = [(f"{9000000000 + k}", DAY + draw.choice((-2, -1, 0, 1, 2)) * week / 2 * draw.randint(0, 3)) for k in range(30) for _ in range(3)]
    sent = [(p, at + side * (week + more)) for p, at in booked for side in (-1, 1) for more in (-second, 0 * second, second)]
    leads = table(spark, "leads", *({"id": i, "mobile_number": f"+91 {p}", "created_at": at} for i, (p, at) in enumerate(booked)))
    prescriptions = table(spark, "prescriptions", *({"id": i, "mobile": p, "created_at": at} for i, (p, at) in enumerate(sent * 2)))
    left = {(p, at) for p, at in sent if not any(q == p and abs(b - at) <= week for q, b in booked)}
    found = {r.patient: (r.open_prescriptions, r.sent_at) for r in patients.unanswered_prescriptions(prescriptions, leads).collect()}
    assert found == {p: (sum(q == p for q, _ in left), max(at for q, at in left if q == p)) for p in {p for p, _ in left}} and found


def test_visits_end_with_a_closing_event(spark):
    states = ["started", "Rescheduled", "reached", "reached", "COMPLETED", "completed ", None]
    events = table(spark, "tracking", *({"id": i, "task_id": 1, "status": s, "created_at": DAY - i % 2 * HOUR} for i, s in enumerate(states)),
                   {"id": 90, "task_id": 1, "status": "started", "created_at": DAY}, {"id": 91, "status": "started"}, {"id": 92, "task_id": 5, "status": "failed"})
    found = planning.field_visits(events, table(spark, "collection_tasks", {"id": 1, "collector_id": 8})).collect()
    assert sorted(tuple(r) for r in found if r.task_id == 1) == [(1, 1, 8, 0, 2, "rescheduled", 60.0), (1, 2, 8, 2, 3, "completed", 60.0), (1, 3, 8, 5, 2, "open", 60.0)]
    assert [tuple(r) for r in found if r.task_id == 5] == [(5, 1, None, 92, 1, "failed", None)]


def test_rounds_are_even_and_keep_neighbours_together(spark):
    day, root = DAY.date(), tempfile.mkdtemp()
    places = ["2", None, " 1", "1 ", "2", "3", "1"]
    tasks = table(spark, "collection_tasks", *({"id": i, "pincode": p, "collection_date": day, "status": "Assigned", "collector_id": 99} for i, p in enumerate(places)),
                  {"id": 50, "collection_date": day, "status": "completed", "collector_id": 99}, {"id": 51, "status": "assigned", "collector_id": 99})
    crew = table(spark, "sample_collectors", {"id": 4, "name": "D", "status": "active"}, {"id": 2, "status": "ACTIVE"}, {"id": 1, "status": "active "})
    planned = upkeep.round_planning(tasks, crew, workflows.Destination(root, "1"))
    assert {r.id: r.collector_id for r in planned.collect()} == {2: 2, 3: 2, 6: 2, 0: 2, 4: 4, 5: 4, 1: 4, 50: 99, 51: 99}
    assert read_table(spark, root, "collection_tasks").columns == tasks.columns
    alone = planning.plan_rounds(tasks, crew.where("id = 1")).collect()
    assert {r.collector_id for r in alone} == {99} and len(alone) == 9


def test_forecast_follows_demand_and_ignores_what_comes_later(spark):
    draw, start = random.Random(7), dt.date(2025, 6, 2)
    rate = lambda p, day: (4 if p == "1" else 1) * (3 if day.weekday() == 0 else 1)  # Mondays are busy
    days = [start - dt.timedelta(days=k) for k in range(1, 250)]
    rows = [{"pincode": f" {p}", "created_at": dt.datetime.combine(d, dt.time(9))} for p in "12" for d in days for _ in range(rate(p, d) + draw.randint(0, 1))]
    leads = table(spark, "leads", *rows, {"pincode": " ", "created_at": DAY}, {"pincode": "5"})
    later = table(spark, "leads", *({"pincode": "9", "created_at": dt.datetime.combine(start, dt.time(0))} for _ in range(9)))
    read = lambda df: {(r.pincode, r.day): r.expected for r in planning.forecast_bookings(df, start).collect()}
    found = read(leads)
    assert len(found) == 56 and read(leads.union(later)) == found
    error = sum((x - rate(p, d) - 0.5) ** 2 for (p, d), x in found.items())
    means = {p: sum(rate(p, d) for d in days) / len(days) for p in "12"}
    assert error < 0.2 * sum((means[p] - rate(p, d)) ** 2 for p, d in found)
    assert read(leads.limit(0)) == {} and len(read(leads.where(leads["created_at"] >= dt.datetime(2025, 5, 25)))) == 56


def test_pairs_count_an_invoice_once(spark):
    lines = [("a", "X"), ("a", "Y"), ("a", "X"), ("b", "Y"), ("b", "X"), ("c", "X"), ("d", "x"), ("d", None), (None, "Y")]
    items = table(spark, "bill_items", *({"id": i, "invoice_no": n, "test_name": t} for i, (n, t) in enumerate(lines)))
    assert [tuple(r) for r in billing.test_pairs(items).collect()] == [("X", "Y", 2, 2 / 3, 1.0, 2 * 4 / 6)]


def test_merged_branch_keeps_its_own_references(spark):
    first = {name: table(spark, name, {"id": 5}) for name in upkeep.BRANCH_TABLES}
    rows = {"leads": [{"id": 9}, {"id": 3}], "collection_tasks": [{"id": 2, "lead_id": 9, "collector_id": 1}, {"id": 4, "lead_id": 5}],
            "sample_collectors": [{"id": 1}], "tracking": [{"id": 1, "task_id": 4}], "bills": [{"id": 1, "invoice_no": "n"}]}
    second = {name: table(spark, name, *rows.get(name, [])) for name in upkeep.BRANCH_TABLES}
    root = tempfile.mkdtemp()
    merged = upkeep.merge_branches(first, second, workflows.Destination(root, "1"))
    found = {(r.table_name, r.old_id): (r.id, r.parent_id, r.collector_id, r.invoice_no) for r in merged.collect() if r.branch == 2}
    assert found == {
        ("leads", 3): (6, None, None, None), ("leads", 9): (7, None, None, None), ("sample_collectors", 1): (6, None, None, None),
        ("collection_tasks", 2): (6, 7, 6, None), ("collection_tasks", 4): (7, None, None, None), ("tracking", 1): (6, 7, None, None), ("bills", 1): (6, None, None, "n-2"),
    }
    assert read_table(spark, root, "leads").count() == 3 and read_table(spark, root, "leads").columns == first["leads"].columns


def test_merging_branches_moves_no_rows_between_tasks(spark):
    tables = {name: table(spark, name, {"id": 1}, {"id": 2}) for name in upkeep.BRANCH_TABLES}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        merged = upkeep.merge_branches(tables, tables, workflows.Destination(tempfile.mkdtemp(), "1"))
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
        assert merged.count() == 4 * len(tables)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
