"""Jobs about patients, over a folder of tables: what is on file, results over time, prescriptions to follow up, expected bookings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from labspark.operators import patients, planning
from labspark.plans.upkeep import PHONE_KEY_SQL
from labspark.sources.tables import load_tables

FORECAST_FROM = dt.date(2025, 11, 3)


def patient_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Everything on file about each patient, in order of time."""
    return patients.patient_history(dict(zip(patients.ON_FILE, load_tables(spark, folder, *patients.ON_FILE), strict=True)))


PATIENT_HISTORY_SQL = f"""
WITH l AS (SELECT id, {PHONE_KEY_SQL.format(c='mobile_number')} AS k, created_at AS "at", test_name AS detail FROM leads),
t AS (
  SELECT x.id, COALESCE({PHONE_KEY_SQL.format(c='x.mobile')}, l.k) AS k, x.created_at AS "at", x.status AS detail
  FROM collection_tasks x LEFT JOIN l ON l.id = x.lead_id
),
r AS (SELECT x.id, l.k, l."at", x.report_status AS detail FROM reports x JOIN l ON l.id = x.lead_id),
a AS (
  SELECT 'leads' AS table_name, id, k, "at", detail FROM l
  UNION ALL SELECT 'collection_tasks', id, k, "at", detail FROM t
  UNION ALL SELECT 'reports', id, k, "at", detail FROM r
  UNION ALL SELECT 'bills', id, {PHONE_KEY_SQL.format(c='phone')}, created_at, invoice_no FROM bills
  UNION ALL SELECT 'prescriptions', id, {PHONE_KEY_SQL.format(c='mobile')}, created_at, file FROM prescriptions
  UNION ALL SELECT 'payments', x.id, l.k, x.created_at, x.status FROM payments x JOIN l ON l.id = x.lead_id
  UNION ALL SELECT 'uploads', x.id, l.k, x.created_at, x.file_name FROM uploads x JOIN l ON l.id = x.lead_id
  UNION ALL SELECT 'lab_results', x.id, r.k, r."at", x.test FROM lab_results x JOIN r ON r.id = x.report_id
  UNION ALL SELECT 'tracking', x.id, COALESCE({PHONE_KEY_SQL.format(c='x.mobile')}, t.k), x.created_at, x.status
            FROM tracking x LEFT JOIN t ON t.id = x.task_id
)
SELECT k AS patient, ROW_NUMBER() OVER (PARTITION BY k ORDER BY "at" NULLS LAST, table_name, id) AS position, "at", table_name, id, detail
FROM a WHERE k IS NOT NULL
"""


def result_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each numeric result beside the patient's previous one."""
    return patients.result_trends(*load_tables(spark, folder, "lab_results", "reports", "leads"))


RESULT_TRENDS_SQL = f"""
WITH n AS (
  SELECT x.id, x.report_id, trim(x.test, ' ') AS test, {PHONE_KEY_SQL.format(c='l.mobile_number')} AS patient, replace(x.value, ' ', '') AS v
  FROM lab_results x JOIN reports r ON r.id = x.report_id JOIN leads l ON l.id = r.lead_id
),
k AS (SELECT * FROM n WHERE regexp_full_match(v, '[0-9]+([.][0-9]+)?') AND test <> '' AND patient IS NOT NULL),
o AS (SELECT report_id, test, patient, CAST(v AS DOUBLE) AS value FROM k WHERE id IN (SELECT MAX(id) FROM k GROUP BY report_id, test))
SELECT *, LAG(report_id) OVER w AS previous_report_id, LAG(value) OVER w AS previous, value - LAG(value) OVER w AS change
FROM o WINDOW w AS (PARTITION BY patient, test ORDER BY report_id)
"""


def prescription_followup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Patients to call, as no booking answers their prescription."""
    return patients.unanswered_prescriptions(*load_tables(spark, folder, "prescriptions", "leads"))


PRESCRIPTION_FOLLOWUP_SQL = f"""
WITH l AS (SELECT {PHONE_KEY_SQL.format(c='mobile_number')} AS k, created_at AS booked_at FROM leads WHERE created_at IS NOT NULL),
p AS (SELECT *, {PHONE_KEY_SQL.format(c='mobile')} AS k FROM prescriptions WHERE created_at IS NOT NULL),
o AS (
  SELECT * FROM p WHERE k IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM l WHERE l.k = p.k AND l.booked_at BETWEEN p.created_at - INTERVAL 168 HOUR AND p.created_at + INTERVAL 168 HOUR)
),
c AS (SELECT k, COUNT(*) AS n FROM (SELECT DISTINCT k, name, mobile, file, notes, created_at FROM o) GROUP BY k),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY k ORDER BY created_at DESC, id DESC) AS place FROM o)
SELECT w.k AS patient, c.n AS open_prescriptions, w.id AS prescription_id, w.name, w.file, w.notes, w.created_at AS sent_at,
       (SELECT MAX(booked_at) FROM l WHERE l.k = w.k) AS last_booking
FROM w JOIN c ON c.k = w.k WHERE w.place = 1
"""


def expected_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Expected bookings per pincode for the four weeks from ``FORECAST_FROM`` on."""
    return planning.forecast_bookings(*load_tables(spark, folder, "leads"), FORECAST_FROM)
