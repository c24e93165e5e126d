"""Hand-worked cases of the intake, assignment, billing, report and dashboard operators."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from labspark.operators import billing, boards, collection, dashboards, leads, staff
from labspark.schemas import TABLE_SCHEMAS

NOW = dt.datetime(2024, 5, 1, 9, 0, 0)


def empty(spark, name):
    return spark.createDataFrame([], TABLE_SCHEMAS[name])


def test_web_lead_absent_versus_null_payment(spark):
    bodies = [json.dumps({"name": "A", "amount": 10}), json.dumps({"name": "B", "payment_status": None})]
    payloads = spark.createDataFrame([(i, NOW, b) for i, b in enumerate(bodies)], "seq long, now timestamp_ntz, body string")
    got = {r.name: r for r in leads.parse_web_leads(payloads).collect()}
    assert got["A"].payment_status == "Not Paid" and got["A"].amount == Decimal("10.00")
    assert got["B"].payment_status is None and got["B"].amount is None


def test_sheet_row_with_only_a_name_stays_unassigned(spark):
    rows = spark.createDataFrame([(1, {"Full Name": "Ravi", "Extra": "x"})], "seq long, cells map<string,string>")
    new = leads.append_leads(empty(spark, "leads"), leads.sheet_leads(rows))
    r = new.collect()[0]
    assert (r.id, r.name, r.mobile_number, r.location, r.test_name, r.amount, r.status) == (
        1, "Ravi", "", "", "", Decimal("0.00"), "assigned")
    assert leads.unassigned_leads(new.drop("seq"), empty(spark, "collection_tasks")).count() == 1


def test_tracking_tests_list_string_or_absent(spark):
    bodies = [
        json.dumps({"task_id": 1, "tests": ["CBC", " TSH"]}),
        json.dumps({"task_id": 1, "tests": "CBC", "amount": "12.5"}),
        json.dumps({"task_id": 2, "status": "completed"}),
    ]
    payloads = spark.createDataFrame([(i, NOW, b) for i, b in enumerate(bodies)], "seq long, now timestamp_ntz, body string")
    got = sorted(collection.ingest_tracking(None, payloads).collect(), key=lambda r: r.id)
    assert [r.tests for r in got] == ["CBC, TSH", "CBC", ""]
    assert [r.addon_tests for r in got] == ["", "", ""]
    assert [r.amount for r in got] == [Decimal("0.00"), Decimal("12.50"), Decimal("0.00")]
    assert [r.id for r in got] == [1, 2, 3]


def test_incentive_upsert_first_worker_last_amount(spark):
    changes = spark.createDataFrame(
        [(1, NOW, 7, 3, Decimal("50")), (2, NOW, 7, 4, Decimal("80")), (3, NOW, None, 5, Decimal("1"))],
        "seq long, now timestamp_ntz, task_id long, worker_id long, incentive decimal(12,2)",
    )
    got = sorted(collection.upsert_incentives(empty(spark, "incentives"), changes).collect(), key=lambda r: r.id)
    assert [(r.id, r.task_id, r.worker_id, r.incentive) for r in got] == [
        (1, 7, 3, Decimal("80.00")), (2, None, 5, Decimal("1.00"))]


def test_worklist_latest_incentive_null_gives_zero(spark):
    tasks = spark.createDataFrame([(1, 10, 3)], "id long, lead_id long, collector_id long")
    tasks = tasks.select("id", "lead_id", *[F.lit(None).cast(f.dataType).alias(f.name)
                         for f in TABLE_SCHEMAS["collection_tasks"].fields if f.name not in ("id", "lead_id", "collector_id")],
                         "collector_id")
    inc = spark.createDataFrame([(1, 1, 4, Decimal("50"), NOW), (2, 1, 4, None, NOW)], TABLE_SCHEMAS["incentives"])
    got = collection.collector_worklist(tasks, empty(spark, "leads"), inc).collect()
    assert got[0].incentive == Decimal("0.00") and got[0].amount is None


def test_completed_events_times_incentives(spark):
    trk = spark.createDataFrame([(1, 5, "COMPLETED"), (2, 5, "completed"), (3, 5, " completed ")],
                                "id long, task_id long, status string")
    trk = trk.select("*", *[F.lit("").alias(c) for c in ("tests", "addon_tests", "patient_name")])
    inc = spark.createDataFrame([(1, 5, 0, Decimal("5")), (2, 5, 9, None)],
                                "id long, task_id long, worker_id long, incentive decimal(12,2)")
    got = collection.completed_tasks(trk, inc).collect()
    assert len(got) == 4
    assert {(r.event_id, r.worker_id, r.incentive) for r in got} == {
        (1, None, Decimal("5.00")), (1, 9, Decimal("0.00")), (2, None, Decimal("5.00")), (2, 9, Decimal("0.00"))}


def test_completed_events_are_sorted_before_they_are_multiplied(spark):
    trk = spark.range(1, 41).select("id", F.when(F.col("id") < 40, F.col("id") % 4).alias("task_id"), F.lit("completed").alias("status"),
                                    *[F.lit("").alias(c) for c in ("tests", "addon_tests", "patient_name")])
    saved = {0: 9, 1: 5, 2: 1}
    inc = spark.createDataFrame([(10 * t + i, t, 7, Decimal(i)) for t, n in saved.items() for i in range(n)],
                                "id long, task_id long, worker_id long, incentive decimal(12,2)")
    wanted = sorted(((e, 10 * (e % 4) + i if i is not None else None) for e in range(1, 40) for i in range(saved.get(e % 4, 0)) or [None]),
                    key=str) + [(40, None)]
    for limits in ({}, {"short_list": 2}, {"short_list": 2, "most_copied": 9}, {"short_list": 2, "most_copied": 0}):
        got = collection.completed_tasks(trk, inc, **limits)
        rows = [(r.event_id, r.incentive_id) for r in got.collect()]
        assert sorted(rows, key=str) == sorted(wanted, key=str)
        assert [e for e, _ in rows] == sorted((e for e, _ in rows), reverse=True)
        above_join = got._jdf.queryExecution().optimizedPlan().toString().split("Join ")[0]
        assert "Sort" not in above_join and "Repartition" not in above_join


def test_auto_assign_first_active_collector(spark):
    co = spark.createDataFrame([(1, "inactive"), (2, "Active"), (3, "active")], "id long, status string")
    lds = spark.createDataFrame([(i, f"P{i}", "1", "CBC", "x", "560040") for i in (1, 2, 3)],
                                "id long, name string, mobile_number string, test_name string, location string, pincode string")
    req = lds.select(F.col("id").alias("seq"), F.col("id").alias("lead_id"), F.lit(NOW).alias("now"))
    got = collection.auto_assign(req, lds, co).collect()
    assert {r.collector_id for r in got} == {2}
    none_active = collection.auto_assign(req, lds, co.filter("id = 1")).collect()
    assert {r.reject_reason for r in none_active} == {"no active collector"}


def test_dashboard_counts_and_empty_tables(spark):
    lds = spark.createDataFrame([(1, "completed", NOW), (2, "Completed", None)], "id long, status string, created_at timestamp_ntz")
    users = spark.createDataFrame([(1, "STAFF"), (2, "staff")], "id long, role string")
    r = dashboards.dashboard_stats(lds, users, dt.date(2024, 5, 1)).collect()[0]
    assert (r.total_leads, r.today_leads, r.completed, r.staff) == (2, 1, 1, 1)
    e = dashboards.dashboard_stats(lds.filter("false"), users.filter("false"), dt.date(2024, 5, 1)).collect()
    assert [tuple(x) for x in e] == [(0, 0, 0, 0)]


def test_bill_totals_examples(spark):
    lines = spark.createDataFrame([(c, Decimal(p)) for c in range(1, 5) for p in ("200", "350")], "cart_id long, price decimal(12,2)")
    carts = spark.createDataFrame([(1, ""), (2, "5"), (3, "25"), (4, "-10"), (5, None)], "cart_id long, discount string")
    got = {r.cart_id: r.total for r in billing.bill_totals(lines, carts).collect()}
    assert got == {1: Decimal("550.00"), 2: Decimal("522.50"), 3: Decimal("495.00"), 4: Decimal("605.00"), 5: Decimal("0.00")}


def test_invoice_numbers_do_not_truncate(spark):
    bills = spark.range(1, 9999).select(F.col("id"), F.lit("x").alias("invoice_no"))
    req = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 1), "A", "1", Decimal("10"), "cash", [("CBC", Decimal("10"))]),
         (2, dt.datetime(2024, 3, 2), "B", "2", Decimal("20"), "upi", [])],
        "seq long, now timestamp_ntz, patient_name string, phone string, total decimal(12,2), "
        "payment_method string, tests array<struct<test_name:string,price:decimal(12,2)>>",
    )
    items = spark.createDataFrame([(5, "x", "CBC", Decimal("1"))], TABLE_SCHEMAS["bill_items"])
    headers, lines = billing.generate_invoices(bills, items, req)
    assert sorted(r.invoice_no for r in headers.collect()) == ["RL-2024-10000", "RL-2024-9999"]
    assert [(r.id, r.invoice_no) for r in lines.collect()] == [(6, "RL-2024-9999")]


def test_next_task_skips_completed_and_null(spark):
    tasks = spark.createDataFrame([(1, "COMPLETED"), (2, None), (3, "assigned"), (4, "new")], "id long, status string")
    tasks = tasks.select("id", "status", F.lit(1).cast("long").alias("collector_id"), *[
        F.lit(None).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS["collection_tasks"].fields
        if f.name not in ("id", "status", "collector_id")])
    got = collection.next_task(tasks, empty(spark, "leads")).collect()
    assert [(r.collector_id, r.id) for r in got] == [(1, 3)]


def test_staff_rename_reaches_new_name_only(spark):
    st = spark.createDataFrame([(1, "A")], "id long, name string").select(
        "id", "name", *[F.lit(None).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS["staff"].fields if f.name not in ("id", "name")])
    users = spark.createDataFrame([(1, "A", "a@x", "STAFF"), (2, "B", "b@x", "STAFF"), (3, "B", "b3@x", "ADMIN")],
                                  "id long, name string, email string, role string")
    changes = spark.createDataFrame([(1, 1, "B", "new@x")], "id long, seq long, name string, login_email string").select(
        "id", "seq", "name", *[F.lit(None).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS["staff"].fields
                              if f.name in ("mobile", "email", "role", "salary", "incentive", "join_date")], "login_email")
    new_staff, new_users = staff.update_staff(st, users, changes)
    assert {r.id: r.email for r in new_users.collect()} == {1: "a@x", 2: "new@x", 3: "b3@x"}
    assert new_staff.collect()[0].name == "B"


def test_report_board_pending_rules(spark):
    lds = spark.createDataFrame([(1, "A"), (2, "B")], "id long, name string").select(
        "id", "name", F.lit(None).cast("string").alias("mobile_number"), F.lit(None).cast("string").alias("test_name"),
        F.lit(None).cast("decimal(12,2)").alias("amount"))
    rep = spark.createDataFrame([(1, 1, None, ""), (2, 1, "f.pdf", "Completed ")],
                                "id long, lead_id long, report_file string, report_status string")
    got = sorted((r.id, r.report_id, r.report_status) for r in boards.report_board(lds, rep).collect())
    assert got == [(1, 1, "Pending"), (1, 2, "Completed "), (2, None, "Pending")]


def test_display_fallbacks(spark):
    lds = spark.createDataFrame(
        [(1, "A", "1", "CBC", "X", None, None, "new", "", Decimal("0.00"), None, None)], TABLE_SCHEMAS["leads"]
    )
    shown = leads.lead_display(leads.list_leads(lds)).collect()[0]
    assert (shown.pincode, shown.created_at, shown.payment, shown.amount, shown.sample_date, shown.sample_time) == (
        "", "-", "Not Paid", "0", "-", "-")
    bills = spark.createDataFrame([(1, "INV-1", "", None, Decimal("5"), "", NOW)], TABLE_SCHEMAS["bills"])
    items = spark.createDataFrame([], TABLE_SCHEMAS["bill_items"])
    r = billing.receipt_view(billing.invoice_detail(bills, items)).collect()[0]
    assert (r.patient_name, r.phone, r.payment_method, r.lines) == ("NIL", "NIL", "NIL", [])
    users = spark.createDataFrame([(4, "Z", "z@x", "ADMIN")], TABLE_SCHEMAS["users"])
    rows = spark.createDataFrame([(2, "Q", "q@x"), (1, "P", "")], "seq long, name string, login_email string")
    assert [tuple(x) for x in staff.create_staff_logins(users, rows).orderBy("id").collect()] == [
        (5, "P", "", "STAFF"), (6, "Q", "q@x", "STAFF")]


def test_day_plan_orders_clock_times(spark):
    tasks = spark.createDataFrame(
        [(1, 7, dt.date(2024, 5, 1), "10:00", "assigned"), (2, 7, dt.date(2024, 5, 1), "7:15", "assigned"),
         (3, 7, dt.date(2024, 5, 1), "soon", "COMPLETED"), (4, 7, None, "06:00", "assigned")],
        "id long, collector_id long, collection_date date, collection_time string, status string",
    )
    trk = spark.createDataFrame([(10, 1, "completed"), (9, 1, "started")], "id long, task_id long, status string")
    got = collection.collector_day_plan(tasks, trk).collect()
    assert [(r.collector_id, r.tasks, r.open_tasks, r.first_time, r.last_time) for r in got] == [
        (7, 3, 1, "07:15", "10:00")]


def test_reprice_matches_exact_names_only(spark):
    tst = spark.createDataFrame([(1, "CBC", Decimal("1")), (2, "CBC", Decimal("2")), (3, "cbc", Decimal("3")),
                                 (4, "CBC ", Decimal("4"))], TABLE_SCHEMAS["tests"])
    changes = spark.createDataFrame([("CBC", 1, Decimal("9")), ("CBC", 2, None), ("TSH", 3, Decimal("5"))],
                                    "name string, seq long, price decimal(12,2)")
    got = {r.id: r.price for r in billing.reprice_tests(tst, changes).collect()}
    assert got == {1: None, 2: None, 3: Decimal("3.00"), 4: Decimal("4.00")}


def test_search_handles_short_and_wildcard_terms_without_a_cartesian_product(spark):
    rows = [(1, "Ann Lee"), (2, "Élan"), (3, "Bo"), (4, None), (5, "")]
    people = spark.createDataFrame(rows, "id long, name string")
    terms = spark.createDataFrame([("%%",), ("__",), ("n%",), ("_o",), ("an",), ("b",), (None,)], "term string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = leads.match_terms(people, terms)
        plan = found._jdf.queryExecution().toString()
        assert "CartesianProduct" not in plan and "NestedLoop" not in plan
        got = sorted((r.term, r.id) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == sorted(
        [("%%", i) for i in (1, 2, 3, 5)] + [("__", i) for i in (1, 2, 3)] + [("n%", i) for i in (1, 2)]
        + [("_o", 3), ("an", 1), ("an", 2), ("b", 3)]
    )


def test_tracking_events_tell_absent_null_list_and_text_apart(spark):
    bodies = [
        '{"task_id": "7", "tests": ["CBC", " TSH"], "amount": 12.50}', '{"tests": "a,b", "addon_tests": null, "amount": null}',
        '{"task_id": 8, "tests": null, "addon_tests": "[x"}', "not json",
    ]
    payloads = spark.createDataFrame(list(enumerate(bodies)), "seq long, body string").withColumn("now", F.lit(None).cast("timestamp_ntz"))
    got = [(r.task_id, r.tests, r.addon_tests, r.amount) for r in collection.parse_tracking_events(payloads).orderBy("seq").collect()]
    zero = Decimal("0.00")
    assert got == [(7, "CBC, TSH", "", Decimal("12.50")), (None, "a,b", None, None), (8, None, "[x", zero), (None, "", "", zero)]


def test_service_radius_refuses_unreadable_points(spark):
    lat, lon = leads.LAB_SITE
    pts = spark.createDataFrame([(1, str(lat), str(lon)), (2, "abc", str(lon)), (3, str(lat + 0.0899), str(lon))],
                                "id long, latitude string, longitude string")
    got = {r.id: (r.distance_km, r.allowed) for r in leads.service_radius(pts).collect()}
    assert got[1] == (0.0, True) and got[2] == (None, False)
    assert round(got[3][0], 4) == 9.9964 and got[3][1] is True
