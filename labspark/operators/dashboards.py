"""Dashboard counts for the admin and staff home pages, for one day or for every day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _day(as_of: dt.date | Column) -> Column:
    return (as_of if isinstance(as_of, Column) else F.lit(as_of)).cast("date")


def _staff_accounts(users: DataFrame) -> Column:
    return users.select(F.count_if(F.col("role") == "STAFF")).scalar()


def dashboard_stats(leads: DataFrame, users: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """One row: all leads, leads created on ``as_of`` (UTC), ``completed`` leads (exact case)
    and ``STAFF`` accounts (from logins, not the staff table). Zeros for empty tables.

    The three lead counts share one scan; the account count is a scalar subquery.
    """
    day = _day(as_of)
    return leads.agg(
        F.count(F.lit(1)).alias("total_leads"),
        F.count_if(F.to_date("created_at") == day).alias("today_leads"),
        F.count_if(F.col("status") == "completed").alias("completed"),
    ).select("*", _staff_accounts(users).alias("staff"))


def dashboard_history(leads: DataFrame, users: DataFrame) -> DataFrame:
    """``dashboard_stats`` as asked on every day that has leads.

    For day d: leads created on or before d, leads created on d, leads created on or before
    d whose current status is exactly ``completed``, and the staff accounts. Per-day counts
    are aggregated first; the running sums then run over one row per calendar day.
    """
    per_day = (
        leads.filter(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("today_leads"),
            F.count_if(F.col("status") == "completed").alias("_done"),
        )
    )
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "day",
        F.sum("today_leads").over(upto).cast("long").alias("total_leads"),
        "today_leads",
        F.sum("_done").over(upto).cast("long").alias("completed"),
        _staff_accounts(users).alias("staff"),
    )


def staff_dashboard(
    leads: DataFrame, prescriptions: DataFrame | None, as_of: dt.date | Column
) -> DataFrame:
    """One row: all leads (the staff id is not used), leads created on ``as_of``,
    ``completed`` leads (exact case) and prescriptions uploaded (0 without the table)."""
    day = _day(as_of)
    if prescriptions is None:
        rx = F.lit(0).cast("long")
    else:
        rx = prescriptions.select(F.count(F.lit(1))).scalar()
    return leads.agg(
        F.count(F.lit(1)).alias("my_leads"),
        F.count_if(F.to_date("created_at") == day).alias("today_leads"),
        F.count_if(F.col("status") == "completed").alias("completed"),
    ).select("*", rx.alias("prescriptions"))
