"""Outbound rows: booking alerts, task pushes, report deliveries.

The rows to be sent are computed here; delivery to chat, push or mail services is left to
whatever consumes the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labspark.functions.text import uri_component
from labspark.schemas import MONEY

PUSH_TITLE = "New Task Assigned"


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def lead_alert_body(name: Column, mobile: Column, test: Column, location: Column, amount: Column) -> Column:
    """Alert text of a new booking; the amount shows 0 when absent."""
    return F.concat(
        F.lit("New booking\nName: "), _text(name), F.lit("\nMobile: "), _text(mobile),
        F.lit("\nTest: "), _text(test), F.lit("\nLocation: "), _text(location),
        F.lit("\nAmount: "), F.coalesce(amount.cast(MONEY), F.lit(0).cast(MONEY)).cast("string"),
    )


def outbox_rows(kind: str, source_id: Column, recipient: Column, title: Column, body: Column) -> list[Column]:
    return [
        F.lit(kind).alias("kind"), source_id.cast("long").alias("source_id"),
        recipient.cast("string").alias("recipient"), title.cast("string").alias("title"),
        body.alias("body"),
    ]


def lead_alerts(new_leads: DataFrame) -> DataFrame:
    """One ``lead_alert`` row per new web booking."""
    return new_leads.select(
        *outbox_rows(
            "lead_alert", F.col("id"), F.lit(None), F.lit(None),
            lead_alert_body(F.col("name"), F.col("mobile_number"), F.col("test_name"), F.col("location"), F.col("amount")),
        )
    )


def task_push_rows(tasks: DataFrame, collectors: DataFrame) -> DataFrame:
    """One ``task_push`` row per manually assigned task whose collector has a device token.

    Auto-assigned tasks (NULL ``collector_status``) raise none.
    """
    tok = collectors.select(F.col("id").alias("_cid"), F.col("fcm_token").alias("_tok")).filter(
        F.coalesce(F.col("_tok") != "", F.lit(False))
    )
    assigned = tasks.filter(F.col("collector_status") == "assigned")
    body = F.concat(F.lit("Patient: "), _text(F.col("patient_name")), F.lit(" - "), _text(F.col("location")))
    return assigned.join(tok, assigned["collector_id"] == tok["_cid"]).select(
        *outbox_rows("task_push", F.col("id"), F.col("_tok"), F.lit(PUSH_TITLE), body)
    )


def report_deliveries(
    leads: DataFrame,
    reports: DataFrame,
    base_url: str,
    lab_name: str,
    contacts: DataFrame | None = None,
) -> DataFrame:
    """Download link, chat link and email row per uploaded report of a known lead.

    The chat link carries the message percent-encoded as a URI component and the country
    code 91; the email recipient comes from an optional ``contacts(lead_id, email)`` table.
    """
    rep = reports.filter(F.coalesce(F.col("report_file") != "", F.lit(False))).select(
        F.col("id").alias("report_id"), "lead_id", "report_file"
    )
    ld = leads.select(F.col("id").alias("_lid"), "mobile_number")
    joined = rep.join(ld, rep["lead_id"] == ld["_lid"])
    if contacts is not None:
        ct = contacts.groupBy(F.col("lead_id").alias("_clid")).agg(F.min("email").alias("_email"))
        joined = joined.join(ct, joined["lead_id"] == ct["_clid"], "left")
        email = F.col("_email")
    else:
        email = F.lit(None).cast("string")
    link = F.concat(F.lit(base_url.rstrip("/") + "/"), F.col("report_file"))
    message = F.concat(
        F.lit(f"Hello, your {lab_name} report is ready.\nDownload here:\n"), link
    )
    wa = F.when(
        F.col("mobile_number").isNotNull(),
        F.concat(F.lit("https://wa.me/91"), F.col("mobile_number"), F.lit("?text="), uri_component(message)),
    )
    return joined.select(
        "report_id", "lead_id", link.alias("link"), message.alias("message"), wa.alias("wa_link"),
        email.alias("email"), F.col("report_file").alias("attachment"),
    )
