"""Front-desk boards: reports and payments per lead, and each lead's journey in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labspark.functions.text import blank_to
from labspark.operators.keyed import latest_per_key


def _lead_head(leads: DataFrame) -> DataFrame:
    return leads.select(
        "id", "name", F.col("mobile_number").alias("mobile"), F.col("test_name").alias("test"),
        "amount",
    )


def report_board(leads: DataFrame, reports: DataFrame) -> DataFrame:
    """Every lead once per report row (or once with NULLs), lead id descending.

    The display status is the stored one, or ``Pending`` when NULL or ''. Reports of unknown
    leads are left out.
    """
    head = _lead_head(leads)
    rep = reports.select(
        F.col("id").alias("report_id"), F.col("lead_id").alias("_rlead"), "report_file",
        "report_status",
    )
    return (
        head.join(rep, head["id"] == rep["_rlead"], "left")
        .select(
            "id", "name", "mobile", "test", "amount", "report_id", "report_file",
            blank_to(F.col("report_status"), "Pending").alias("report_status"),
        )
        .orderBy(F.desc("id"))
    )


def payment_board(leads: DataFrame, payments: DataFrame) -> DataFrame:
    """Every lead once per payment row (or once with NULLs), lead id descending.

    The status is the payment's, or ``Pending`` when NULL, '' or absent; ``date`` is the
    payment's time. ``leads.payment_status`` plays no part.
    """
    head = _lead_head(leads)
    pay = payments.select(
        F.col("id").alias("payment_row"), F.col("lead_id").alias("_plead"), "payment_id",
        "method", F.col("status").alias("_pstatus"), F.col("created_at").alias("date"),
    )
    return (
        head.join(pay, head["id"] == pay["_plead"], "left")
        .select(
            "id", "name", "mobile", "test", "amount", "payment_row", "payment_id", "method",
            blank_to(F.col("_pstatus"), "Pending").alias("status"), "date",
        )
        .orderBy(F.desc("id"))
    )


def lead_journey(
    leads: DataFrame,
    tasks: DataFrame,
    tracking: DataFrame,
    reports: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """One row per lead: task count, latest field event over its tasks, report state, payments.

    Each child table is reduced per key before it meets the leads (tracking first to one
    event per task), so a task or lead with very many rows is combined map-side.
    """
    task_keys = tasks.filter(F.col("lead_id").isNotNull()).select("id", "lead_id")
    task_counts = task_keys.groupBy(F.col("lead_id").alias("_tl")).agg(
        F.count(F.lit(1)).alias("_tasks")
    )
    per_task = latest_per_key(
        tracking.filter(F.col("task_id").isNotNull()), "task_id", "id", ["status"]
    )
    per_lead_event = (
        task_keys.join(per_task, task_keys["id"] == per_task["task_id"])
        .groupBy(F.col("lead_id").alias("_el"))
        .agg(F.max_by(F.struct(per_task["id"].alias("eid"), per_task["status"].alias("est")), per_task["id"]).alias("_ev"))
    )
    first_report = (
        reports.filter(F.col("lead_id").isNotNull())
        .groupBy(F.col("lead_id").alias("_rl"))
        .agg(F.min_by("report_status", "id").alias("_rstatus"))
    )
    pay = (
        payments.filter(F.col("lead_id").isNotNull())
        .groupBy(F.col("lead_id").alias("_pl"))
        .agg(F.count(F.lit(1)).alias("_payments"), F.max_by("status", "id").alias("_pstatus"))
    )
    base = leads.select(F.col("id").alias("lead_id"))
    out = (
        base.join(task_counts, base["lead_id"] == task_counts["_tl"], "left")
        .join(per_lead_event, base["lead_id"] == per_lead_event["_el"], "left")
        .join(first_report, base["lead_id"] == first_report["_rl"], "left")
        .join(pay, base["lead_id"] == pay["_pl"], "left")
    )
    return out.select(
        "lead_id",
        F.coalesce(F.col("_tasks"), F.lit(0)).cast("long").alias("tasks"),
        F.col("_ev.eid").alias("last_event_id"),
        F.col("_ev.est").alias("last_event_status"),
        blank_to(F.col("_rstatus"), "Pending").alias("report_status"),
        F.coalesce(F.col("_payments"), F.lit(0)).cast("long").alias("payments"),
        F.col("_pstatus").alias("last_payment_status"),
    )
