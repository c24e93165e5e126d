"""Read-side views over a folder of back-office tables.

Each job takes a SparkSession and the folder holding ``{table}.parquet`` files and returns
the view as a lazy DataFrame. Beside each job is the same view in plain SQL over tables
registered under their names, which the tests run in DuckDB as an independent statement of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labspark.operators import billing, boards, collection, dashboards, leads, reports, staff
from labspark.session import new_work_folder
from labspark.sources.store import export_records
from labspark.sources.tables import load_table

ASCII_LOWER_SQL = "translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, folder, n) for n in names]


def collector_worklist_job(spark: SparkSession, folder: str) -> DataFrame:
    tasks, lds, inc = _t(spark, folder, "collection_tasks", "leads", "incentives")
    return collection.collector_worklist(tasks, lds, inc)


COLLECTOR_WORKLIST_SQL = """
SELECT t.collector_id, t.id, t.patient_name, t.mobile, t.test, l.amount, t.location,
       t.collection_date AS date, t.collection_time AS time, t.status,
       CAST(COALESCE(i.incentive, 0) AS DECIMAL(12,2)) AS incentive
FROM collection_tasks t
LEFT JOIN leads l ON l.id = t.lead_id
LEFT JOIN (SELECT task_id, MAX(id) AS mid FROM incentives GROUP BY task_id) m ON m.task_id = t.id
LEFT JOIN incentives i ON i.id = m.mid
WHERE t.collector_id IS NOT NULL
"""


def latest_incentive_job(spark: SparkSession, folder: str) -> DataFrame:
    (inc,) = _t(spark, folder, "incentives")
    return collection.latest_incentive(inc)


LATEST_INCENTIVE_SQL = """
SELECT i.task_id, i.id, i.worker_id, i.incentive, i.created_at
FROM incentives i
JOIN (SELECT task_id, MAX(id) AS mid FROM incentives WHERE task_id IS NOT NULL GROUP BY task_id) m
  ON i.id = m.mid
"""


def collector_earnings_job(spark: SparkSession, folder: str) -> DataFrame:
    tasks, inc = _t(spark, folder, "collection_tasks", "incentives")
    return collection.collector_earnings(tasks, inc)


COLLECTOR_EARNINGS_SQL = """
WITH latest AS (
  SELECT i.task_id, i.incentive FROM incentives i
  JOIN (SELECT task_id, MAX(id) AS mid FROM incentives GROUP BY task_id) m ON i.id = m.mid
)
SELECT t.collector_id, CAST(COUNT(*) AS BIGINT) AS tasks,
       CAST(SUM(COALESCE(l.incentive, 0)) AS DECIMAL(18,2)) AS incentive_total,
       CAST(COUNT(*) FILTER (WHERE COALESCE(l.incentive, 0) > 0) AS BIGINT) AS paid_tasks
FROM collection_tasks t LEFT JOIN latest l ON l.task_id = t.id
WHERE t.collector_id IS NOT NULL
GROUP BY t.collector_id
"""


def lead_journey_job(spark: SparkSession, folder: str) -> DataFrame:
    lds, tasks, trk, rep, pay = _t(
        spark, folder, "leads", "collection_tasks", "tracking", "reports", "payments"
    )
    return boards.lead_journey(lds, tasks, trk, rep, pay)


LEAD_JOURNEY_SQL = """
WITH tc AS (SELECT lead_id, COUNT(*) AS n FROM collection_tasks GROUP BY lead_id),
ev AS (
  SELECT t.lead_id, MAX(e.id) AS eid FROM tracking e JOIN collection_tasks t ON e.task_id = t.id
  GROUP BY t.lead_id
),
fr AS (SELECT lead_id, MIN(id) AS rid FROM reports GROUP BY lead_id),
pc AS (SELECT lead_id, COUNT(*) AS n, MAX(id) AS pid FROM payments GROUP BY lead_id)
SELECT l.id AS lead_id, CAST(COALESCE(tc.n, 0) AS BIGINT) AS tasks,
       ev.eid AS last_event_id, e.status AS last_event_status,
       COALESCE(NULLIF(r.report_status, ''), 'Pending') AS report_status,
       CAST(COALESCE(pc.n, 0) AS BIGINT) AS payments, p.status AS last_payment_status
FROM leads l
LEFT JOIN tc ON tc.lead_id = l.id
LEFT JOIN ev ON ev.lead_id = l.id LEFT JOIN tracking e ON e.id = ev.eid
LEFT JOIN fr ON fr.lead_id = l.id LEFT JOIN reports r ON r.id = fr.rid
LEFT JOIN pc ON pc.lead_id = l.id LEFT JOIN payments p ON p.id = pc.pid
"""


def task_board_job(spark: SparkSession, folder: str) -> DataFrame:
    tasks, lds = _t(spark, folder, "collection_tasks", "leads")
    return collection.task_board(tasks, lds)


TASK_BOARD_SQL = """
SELECT t.id, t.patient_name, t.mobile, t.test, l.amount, t.collector_name AS collector,
       t.location, t.collection_date AS date, t.collection_time AS time, t.status,
       t.collector_status
FROM collection_tasks t LEFT JOIN leads l ON l.id = t.lead_id
ORDER BY t.id DESC
"""


def payment_board_job(spark: SparkSession, folder: str) -> DataFrame:
    lds, pay = _t(spark, folder, "leads", "payments")
    return boards.payment_board(lds, pay)


PAYMENT_BOARD_SQL = """
SELECT l.id, l.name, l.mobile_number AS mobile, l.test_name AS test, l.amount,
       p.id AS payment_row, p.payment_id, p.method,
       COALESCE(NULLIF(p.status, ''), 'Pending') AS status, p.created_at AS date
FROM leads l LEFT JOIN payments p ON p.lead_id = l.id
ORDER BY l.id DESC
"""


def unassigned_leads_job(spark: SparkSession, folder: str) -> DataFrame:
    lds, tasks = _t(spark, folder, "leads", "collection_tasks")
    return leads.unassigned_leads(lds, tasks)


UNASSIGNED_LEADS_SQL = """
SELECT id, name, mobile_number, test_name, location, pincode, created_at, status,
       payment_status AS payment, amount, sample_date, sample_time
FROM leads
WHERE id NOT IN (SELECT lead_id FROM collection_tasks WHERE lead_id IS NOT NULL)
ORDER BY id DESC
"""


def staff_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    st, us = _t(spark, folder, "staff", "users")
    return staff.staff_accounts(st, us)


STAFF_ACCOUNTS_SQL = """
SELECT s.id, s.name, CASE WHEN f.uid IS NULL THEN '' ELSE u.email END AS login_email
FROM staff s
LEFT JOIN (SELECT name, MIN(id) AS uid FROM users WHERE role = 'STAFF' GROUP BY name) f
  ON f.name = s.name
LEFT JOIN users u ON u.id = f.uid
"""


def invoice_detail_job(spark: SparkSession, folder: str) -> DataFrame:
    bl, items = _t(spark, folder, "bills", "bill_items")
    return billing.invoice_detail(bl, items)


INVOICE_DETAIL_SQL = """
WITH firsts AS (
  SELECT invoice_no, MIN(id) AS bid FROM bills WHERE invoice_no IS NOT NULL GROUP BY invoice_no
),
lines AS (
  SELECT invoice_no,
         list({'test_name': test_name, 'price': price} ORDER BY id) AS lines
  FROM bill_items GROUP BY invoice_no
)
SELECT f.invoice_no, b.id AS bill_id, b.patient_name, b.phone, b.total, b.payment_method,
       b.created_at,
       COALESCE(l.lines, []::STRUCT(test_name VARCHAR, price DECIMAL(12,2))[]) AS lines
FROM firsts f JOIN bills b ON b.id = f.bid LEFT JOIN lines l ON l.invoice_no = f.invoice_no
"""


def next_task_job(spark: SparkSession, folder: str) -> DataFrame:
    tasks, lds = _t(spark, folder, "collection_tasks", "leads")
    return collection.next_task(tasks, lds)


NEXT_TASK_SQL = f"""
WITH firsts AS (
  SELECT collector_id, MIN(id) AS tid FROM collection_tasks
  WHERE collector_id IS NOT NULL AND status IS NOT NULL
    AND {ASCII_LOWER_SQL.format(c='status')} <> 'completed'
  GROUP BY collector_id
)
SELECT t.collector_id, t.id, t.patient_name, t.mobile, t.test, l.amount, t.location,
       t.collection_date AS date, t.collection_time AS time, t.status
FROM firsts f JOIN collection_tasks t ON t.id = f.tid LEFT JOIN leads l ON l.id = t.lead_id
"""


def next_task_live_job(spark: SparkSession, folder: str) -> DataFrame:
    tasks, trk, lds = _t(spark, folder, "collection_tasks", "tracking", "leads")
    return collection.next_task_live(tasks, trk, lds)


NEXT_TASK_LIVE_SQL = f"""
WITH last_ev AS (
  SELECT e.task_id, e.status FROM tracking e
  JOIN (SELECT task_id, MAX(id) AS mid FROM tracking WHERE task_id IS NOT NULL GROUP BY task_id) m
    ON e.id = m.mid
),
eff AS (
  SELECT t.*, CASE WHEN le.task_id IS NOT NULL THEN le.status ELSE t.status END AS eff_status
  FROM collection_tasks t LEFT JOIN last_ev le ON le.task_id = t.id
),
firsts AS (
  SELECT collector_id, MIN(id) AS tid FROM eff
  WHERE collector_id IS NOT NULL AND eff_status IS NOT NULL
    AND {ASCII_LOWER_SQL.format(c='eff_status')} <> 'completed'
  GROUP BY collector_id
)
SELECT e.collector_id, e.id, e.patient_name, e.mobile, e.test, l.amount, e.location,
       e.collection_date AS date, e.collection_time AS time, e.eff_status AS status
FROM firsts f JOIN eff e ON e.id = f.tid LEFT JOIN leads l ON l.id = e.lead_id
"""


def tracking_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    (trk,) = _t(spark, folder, "tracking")
    return collection.tracking_timeline(trk)


TRACKING_TIMELINE_SQL = """
SELECT task_id, CAST(ROW_NUMBER() OVER (PARTITION BY task_id ORDER BY id) AS INTEGER) AS step,
       id AS event_id, status, created_at AS time
FROM tracking WHERE task_id IS NOT NULL
"""


def list_leads_job(spark: SparkSession, folder: str, export_to: str | None = None) -> DataFrame:
    """All leads newest first, also exported as JSON records with explicit nulls."""
    (lds,) = _t(spark, folder, "leads")
    listed = leads.list_leads(lds)
    export_records(listed, export_to or new_work_folder(spark, "list_leads"))
    return listed


LIST_LEADS_SQL = """
SELECT id, name, mobile_number, test_name, location, pincode, created_at, status,
       payment_status AS payment, amount, sample_date, sample_time
FROM leads ORDER BY id DESC
"""


def list_staff_job(spark: SparkSession, folder: str) -> DataFrame:
    (st,) = _t(spark, folder, "staff")
    return staff.list_staff(st)


LIST_STAFF_SQL = """
SELECT id, name, mobile, email, role, salary, incentive, join_date, status
FROM staff ORDER BY id DESC
"""


def list_bills_job(spark: SparkSession, folder: str) -> DataFrame:
    (bl,) = _t(spark, folder, "bills")
    return billing.list_bills(bl)


LIST_BILLS_SQL = """
SELECT id, invoice_no AS invoice, patient_name AS patient, phone, total,
       payment_method AS payment, created_at AS date
FROM bills ORDER BY id DESC
"""


def completed_tasks_job(spark: SparkSession, folder: str) -> DataFrame:
    trk, inc = _t(spark, folder, "tracking", "incentives")
    return collection.completed_tasks(trk, inc)


COMPLETED_TASKS_SQL = f"""
SELECT e.id AS event_id, i.id AS incentive_id, e.task_id, e.status, e.tests,
       e.addon_tests AS addon_test, NULLIF(i.worker_id, 0) AS worker_id, e.patient_name,
       CAST(COALESCE(i.incentive, 0) AS DECIMAL(12,2)) AS incentive
FROM tracking e LEFT JOIN incentives i ON i.task_id = e.task_id
WHERE {ASCII_LOWER_SQL.format(c='e.status')} = 'completed'
ORDER BY e.id DESC
"""


def collector_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    (co,) = _t(spark, folder, "sample_collectors")
    return staff.collector_codes(co)


COLLECTOR_CODES_SQL = """
SELECT id, 'RPID' || lpad(CAST(id AS VARCHAR), CAST(GREATEST(3, length(CAST(id AS VARCHAR))) AS INTEGER), '0') AS code,
       id AS parsed, CAST(NULL AS BIGINT) AS parsed_lower
FROM sample_collectors
"""


def staff_incentive_job(spark: SparkSession, folder: str) -> DataFrame:
    (st,) = _t(spark, folder, "staff")
    return staff.staff_incentive(st)


STAFF_INCENTIVE_SQL = """
SELECT id, salary,
       CASE WHEN salary IS NULL OR salary = 0 THEN NULL
            ELSE CAST(ROUND(salary * 0.10, 2) AS DECIMAL(12,2)) END AS suggested
FROM staff
"""


def dashboard_history_job(spark: SparkSession, folder: str) -> DataFrame:
    lds, us = _t(spark, folder, "leads", "users")
    return dashboards.dashboard_history(lds, us)


DASHBOARD_HISTORY_SQL = """
WITH days AS (SELECT DISTINCT CAST(created_at AS DATE) AS day FROM leads WHERE created_at IS NOT NULL)
SELECT d.day,
  (SELECT COUNT(*) FROM leads l WHERE CAST(l.created_at AS DATE) <= d.day) AS total_leads,
  (SELECT COUNT(*) FROM leads l WHERE CAST(l.created_at AS DATE) = d.day) AS today_leads,
  (SELECT COUNT(*) FROM leads l WHERE CAST(l.created_at AS DATE) <= d.day AND l.status = 'completed') AS completed,
  (SELECT COUNT(*) FROM users WHERE role = 'STAFF') AS staff
FROM days d
"""


def collector_day_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    tasks, trk = _t(spark, folder, "collection_tasks", "tracking")
    return collection.collector_day_plan(tasks, trk)


COLLECTOR_DAY_PLAN_SQL = f"""
WITH last_ev AS (
  SELECT e.task_id, e.status FROM tracking e
  JOIN (SELECT task_id, MAX(id) AS mid FROM tracking WHERE task_id IS NOT NULL GROUP BY task_id) m
    ON e.id = m.mid
),
eff AS (
  SELECT t.collector_id, t.collection_date, t.collection_time,
         CASE WHEN le.task_id IS NOT NULL THEN le.status ELSE t.status END AS eff_status
  FROM collection_tasks t LEFT JOIN last_ev le ON le.task_id = t.id
  WHERE t.collector_id IS NOT NULL AND t.collection_date IS NOT NULL
),
timed AS (
  SELECT *, TRY_CAST(split_part(collection_time, ':', 1) AS INTEGER) AS h,
            TRY_CAST(split_part(collection_time, ':', 2) AS INTEGER) AS m
  FROM eff
),
mins AS (
  SELECT *, CASE WHEN h BETWEEN 0 AND 23 AND m BETWEEN 0 AND 59 THEN h * 60 + m END AS clock FROM timed
),
agg AS (
  SELECT collector_id, collection_date AS date, COUNT(*) AS tasks,
         COUNT(*) FILTER (WHERE eff_status IS NOT NULL
                            AND {ASCII_LOWER_SQL.format(c='eff_status')} <> 'completed') AS open_tasks,
         MIN(clock) AS f, MAX(clock) AS l
  FROM mins GROUP BY collector_id, collection_date
)
SELECT collector_id, date, tasks, open_tasks,
       CASE WHEN f IS NOT NULL THEN lpad(CAST(f // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(f % 60 AS VARCHAR), 2, '0') END AS first_time,
       CASE WHEN l IS NOT NULL THEN lpad(CAST(l // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(l % 60 AS VARCHAR), 2, '0') END AS last_time
FROM agg
"""


def repeat_patients_job(spark: SparkSession, folder: str) -> DataFrame:
    (lds,) = _t(spark, folder, "leads")
    return leads.repeat_patients(lds)


REPEAT_PATIENTS_SQL = """
WITH d AS (
  SELECT regexp_replace(mobile_number, '[^0-9]', '', 'g') AS digits, name, created_at, status
  FROM leads
),
k AS (
  SELECT NULLIF(CASE WHEN length(digits) = 12 AND starts_with(digits, '91') THEN substr(digits, 3, 10)
                     WHEN length(digits) = 11 AND starts_with(digits, '0') THEN substr(digits, 2, 10)
                     ELSE digits END, '') AS mobile,
         name, created_at, status
  FROM d
)
SELECT mobile, CAST(COUNT(*) AS BIGINT) AS bookings, CAST(COUNT(DISTINCT name) AS BIGINT) AS names,
       MIN(created_at) AS first_booking, MAX(created_at) AS last_booking,
       CAST(COUNT(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed
FROM k WHERE mobile IS NOT NULL
GROUP BY mobile
"""


def pincode_demand_job(spark: SparkSession, folder: str) -> DataFrame:
    (lds,) = _t(spark, folder, "leads")
    return leads.pincode_demand(lds)


PINCODE_DEMAND_SQL = """
WITH p AS (SELECT NULLIF(trim(pincode), '') AS pincode, status, created_at FROM leads)
SELECT pincode, COUNT(*) AS bookings, COUNT(*) FILTER (WHERE status = 'completed') AS completed,
       pincode IN ('560040', '560039', '560026', '560072') AS serviceable,
       MIN(created_at) AS first_booking, MAX(created_at) AS last_booking
FROM p WHERE pincode IS NOT NULL
GROUP BY pincode
"""


def list_prescriptions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded prescriptions with their file kind, newest first."""
    return reports.list_prescriptions(load_table(spark, folder, "prescriptions"))


def _entered_results(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "lab_results").withColumnRenamed("id", "seq")


def learn_test_templates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The latest unit and reference range entered per test."""
    return reports.learn_test_templates(None, _entered_results(spark, folder))


def assemble_lab_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed report with its results in entry order; blanks filled from rows that have a unit."""
    rows = _entered_results(spark, folder)
    return reports.assemble_lab_reports(rows, reports.learn_test_templates(None, rows.filter("unit <> ''")))
