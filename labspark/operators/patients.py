"""Everything on file about a patient, told by phone number: history, results over time, prescriptions without a booking."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labspark.functions.text import phone_key
from labspark.functions.times import epoch_seconds
from labspark.operators.keyed import rank_within_group, with_previous
from labspark.session import materialize

#: Per table: the column with a phone number of its own, the one that sums up a row, and the table and column by which a row
#: refers to another. Tables follow those that they refer to.
ON_FILE = {
    "leads": ("mobile_number", "test_name", None, None),
    "bills": ("phone", "invoice_no", None, None),
    "prescriptions": ("mobile", "file", None, None),
    "collection_tasks": ("mobile", "status", "leads", "lead_id"),
    "reports": (None, "report_status", "leads", "lead_id"),
    "payments": (None, "status", "leads", "lead_id"),
    "uploads": (None, "file_name", "leads", "lead_id"),
    "tracking": ("mobile", "status", "collection_tasks", "task_id"),
    "lab_results": (None, "test", "reports", "report_id"),
}
_WEEK = 7 * 24 * 3600


def patient_history(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per row of the ``ON_FILE`` tables that belongs to a patient, numbered by time within each patient.

    A row without a phone number of ten digits belongs to the patient of the row it refers to. Rows without a time of their own
    column for it take that of the row they refer to; those whose time is NULL come last.
    """
    owned: dict[str, DataFrame] = {}
    for name, (phone, detail, parent, reference) in ON_FILE.items():
        rows = tables[name]
        timed = "created_at" in rows.columns
        own = rows.select(
            "id", (phone_key(F.col(phone)) if phone else F.lit(None).cast("string")).alias("patient"),
            (F.col("created_at") if timed else F.lit(None).cast("timestamp_ntz")).alias("at"), F.col(detail).alias("detail"),
            F.col(reference or "id").alias("_parent"),
        )
        found = own.where("patient is not null").drop("_parent") if phone else None
        if parent:
            # Only rows that need it meet their parent, so a task with very many events of its own number isn't moved.
            above = owned[parent].select(F.col("id").alias("_parent"), F.col("patient").alias("_patient"), F.col("at").alias("_at"))
            lent = own.where("patient is null").join(above, "_parent")
            lent = lent.select("id", F.col("_patient").alias("patient"), F.col("at" if timed else "_at").alias("at"), "detail")
            found = lent if found is None else found.union(lent)
        owned[name] = found
    every = reduce(DataFrame.union, (
        rows.select("patient", "at", F.lit(name).alias("table_name"), "id", "detail") for name, rows in owned.items()
    ))
    ranked = rank_within_group(materialize(every, "history"), ["patient"], ["at", "table_name", "id"], "position")
    return ranked.select("patient", F.col("position").cast("long"), "at", "table_name", "id", "detail")


def result_trends(results: DataFrame, reports: DataFrame, leads: DataFrame) -> DataFrame:
    """Each report's numeric result of a test beside the same patient's result on the report before.

    Spaces around a test's name and in a value are ignored. Of several results of a test on one report the last typed
    counts. Results that aren't a plain number or can't be traced to a phone number are left out.
    """
    bare = F.replace(F.col("value"), F.lit(" "), F.lit(""))
    lines = results.select("id", "report_id", F.trim("test").alias("test"), bare.alias("value"))
    lines = lines.where((F.col("test") != "") & F.col("value").rlike(r"\A[0-9]+([.][0-9]+)?\z") & F.col("report_id").isNotNull())
    last = lines.groupBy("report_id", "test").agg(F.max_by("value", "id").cast("double").alias("value"))
    owners = reports.select(F.col("id").alias("report_id"), "lead_id").join(
        leads.select(F.col("id").alias("lead_id"), phone_key(F.col("mobile_number")).alias("patient")).where("patient is not null"), "lead_id"
    )
    traced = materialize(last.join(owners.select("report_id", "patient"), "report_id"), "results")
    found = with_previous(traced, ["patient", "test"], "report_id", ["report_id", "value"])
    return found.select(
        "report_id", "test", "patient", "value", "previous_report_id", F.col("previous_value").alias("previous"),
        (F.col("value") - F.col("previous_value")).alias("change"),
    )


def unanswered_prescriptions(prescriptions: DataFrame, leads: DataFrame) -> DataFrame:
    """Patients with a prescription and no booking within seven days of it: how many such, the latest one, and the last booking.

    Bookings are reduced to the first and last of each patient and week. Those of a prescription's own week are near enough;
    of the weeks around it, the nearest booking decides. So no prescription meets more than one row, however
    often a number booked. Prescriptions sent twice count once.
    """
    week = F.floor(epoch_seconds(F.col("created_at")) / _WEEK)
    booked = leads.select(phone_key(F.col("mobile_number")).alias("patient"), "created_at").where("patient is not null and created_at is not null")
    weeks = materialize(booked.groupBy("patient", week.alias("week")).agg(F.min("created_at").alias("first"), F.max("created_at").alias("last")), "bookings")
    beside = weeks.select("patient", "first", "last", F.explode(F.array(*(F.struct((F.col("week") + k).alias("week"), F.lit(k).alias("k")) for k in (-1, 0, 1)))).alias("to"))
    of = lambda k, column: F.max(F.when(F.col("to.k") == k, F.col(column)))
    near = beside.groupBy("patient", "to.week").agg(of(1, "last").alias("before"), of(0, "last").alias("same"), of(-1, "first").alias("after"))
    sent = prescriptions.where("created_at is not null").withColumn("patient", phone_key(F.col("mobile"))).where("patient is not null")
    once = sent.groupBy(*(c for c in sent.columns if c != "id")).agg(F.max("id").alias("id")).withColumn("week", week)
    days = F.expr("INTERVAL '7' DAY")
    answered = F.col("same").isNotNull() | (F.col("before") >= F.col("created_at") - days) | (F.col("after") <= F.col("created_at") + days)
    unanswered = once.join(near, ["patient", "week"], "left").where(~F.coalesce(answered, F.lit(False)))
    latest = F.max_by(F.struct("id", "name", "file", "notes", "created_at"), F.struct("created_at", "id"))
    found = unanswered.groupBy("patient").agg(F.count(F.lit(1)).alias("open_prescriptions"), latest.alias("p"))
    bookings = weeks.groupBy("patient").agg(F.max("last").alias("last_booking"))
    return found.join(bookings, "patient", "left").select(
        "patient", "open_prescriptions", F.col("p.id").alias("prescription_id"), "p.name", "p.file", "p.notes", F.col("p.created_at").alias("sent_at"), "last_booking"
    )
