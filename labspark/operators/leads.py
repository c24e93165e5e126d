"""Bookings: intake from the web, staff and spreadsheets, lead lists, coverage checks and search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labspark.functions.geo import haversine_km, to_degrees
from labspark.functions.money import to_paise
from labspark.functions.text import ascii_lower, blank_to, like_contains, normalized_mobile
from labspark.operators.keyed import apply_keyed_changes, assign_ids, high_water_mark
from labspark.operators.search import contains_pairs
from labspark.schemas import MONEY, TABLE_SCHEMAS, WEB_LEAD_FIELDS

LEAD_COLUMNS = [f.name for f in TABLE_SCHEMAS["leads"].fields]

# Pincodes the laboratory collects samples in.
SERVICEABLE_PINCODES = ("560040", "560039", "560026", "560072")

# The laboratory's collection site, in degrees, and its service radius.
LAB_SITE = (12.957641767686127, 77.52771451534338)
SERVICE_RADIUS_KM = 10.0


def as_leads(rows: DataFrame) -> DataFrame:
    """Project intake rows onto the leads schema, NULL for anything not supplied."""
    schema = TABLE_SCHEMAS["leads"]
    present = set(rows.columns)
    return rows.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def append_leads(leads: DataFrame | None, new_rows: DataFrame, last_id: Column | int | None = None) -> DataFrame:
    """Number intake rows (with ``seq``) above the leads high-water mark in ``seq`` order.

    Returns the new rows only, in the leads schema.
    """
    mark = last_id if last_id is not None else (high_water_mark(leads) if leads is not None else 0)
    return as_leads(assign_ids(new_rows, ["seq"], mark))


def parse_web_leads(payloads: DataFrame, body_col: str = "body") -> DataFrame:
    """Web booking JSON bodies to lead fields, telling an absent key from an explicit null.

    ``payloads`` holds ``seq``, ``now`` and the JSON text. Every field is read as text so a
    JSON number is kept; the amount is then parsed as money (junk becomes NULL).
    ``payment_status`` is ``Not Paid`` only when the key is absent; an explicit null stays
    NULL. ``amount_sent`` tells whether an amount key was present.
    """
    schema = ", ".join(f"`{f}` STRING" for f in WEB_LEAD_FIELDS)
    keep = [c for c in payloads.columns if c != body_col]
    parsed = payloads.select(
        *keep,
        F.from_json(F.col(body_col), schema).alias("_b"),
        F.json_object_keys(F.col(body_col)).alias("_keys"),
    )

    def has(key: str) -> Column:
        return F.coalesce(F.array_contains("_keys", key), F.lit(False))

    return parsed.select(
        *[c for c in keep if c != "now"],
        *[F.col(f"_b.{f}").alias(f) for f in ("name", "mobile_number", "test_name", "location", "pincode")],
        F.col("now").alias("created_at"),
        F.lit("new").alias("status"),
        F.when(has("payment_status"), F.col("_b.payment_status")).otherwise(F.lit("Not Paid")).alias("payment_status"),
        F.col("_b.amount").try_cast(MONEY).alias("amount"),
        F.col("_b.sample_date").try_cast("date").alias("sample_date"),
        F.col("_b.sample_time").alias("sample_time"),
        has("amount").alias("amount_sent"),
    )


def manual_leads(requests: DataFrame) -> DataFrame:
    """Staff-entered requests to lead fields: ``mobile`` and ``test`` renamed, status ``new``,
    payment ``Pending``. No de-duplication."""
    return requests.select(
        "seq", "name", F.col("mobile").alias("mobile_number"), F.col("test").alias("test_name"),
        "location", "pincode", F.col("now").alias("created_at"), F.lit("new").alias("status"),
        F.lit("Pending").alias("payment_status"), F.col("amount").try_cast(MONEY).alias("amount"),
        F.col("sample_date").try_cast("date").alias("sample_date"), "sample_time",
    )


# Spreadsheet headers of the bulk import and the lead column each fills.
SHEET_HEADERS = {
    "Full Name": "name",
    "Phone Number": "mobile_number",
    "City": "location",
    "Test": "test_name",
    "Amount": "amount",
}


def sheet_leads(rows: DataFrame, cells_col: str = "cells") -> DataFrame:
    """Spreadsheet rows keyed by header (a map of header to cell text) to leads marked ``assigned``.

    Unknown headers are ignored. A blank or missing text cell becomes ``''``, a blank amount
    0.00; pincode, created_at, payment status and sample date and time stay NULL. Text is
    copied exactly and rows are not de-duplicated, so such leads still count as unassigned.
    """

    def cell(header: str) -> Column:
        return F.element_at(F.col(cells_col), F.lit(header))

    text = {
        col: F.coalesce(F.nullif(cell(h), F.lit("")), F.lit("")).alias(col)
        for h, col in SHEET_HEADERS.items() if col != "amount"
    }
    return rows.select(
        "seq", text["name"], text["mobile_number"], text["test_name"], text["location"],
        F.lit("assigned").alias("status"),
        F.coalesce(cell("Amount").try_cast(MONEY), F.lit(0).cast(MONEY)).alias("amount"),
    )


def list_leads(leads: DataFrame) -> DataFrame:
    """All leads, ``payment_status`` named ``payment``, newest id first; values as stored."""
    return leads.select(
        *[F.col(c).alias("payment") if c == "payment_status" else F.col(c) for c in LEAD_COLUMNS]
    ).orderBy(F.desc("id"))


def lead_display(listed: DataFrame) -> DataFrame:
    """``list_leads`` rows with the leads page's display fallbacks, all as text.

    A blank pincode shows as '', a NULL or zero amount as 0, a blank payment as ``Not Paid``,
    and missing times, dates and slots as ``-``.
    """
    amount = F.when(F.coalesce(F.col("amount") != 0, F.lit(False)), F.col("amount").cast("string")).otherwise(F.lit("0"))
    created = F.date_format(F.col("created_at"), "yyyy-MM-dd HH:mm:ss")
    return listed.select(
        "id", "name", "mobile_number", "test_name", "location",
        F.coalesce(F.col("pincode"), F.lit("")).alias("pincode"),
        F.coalesce(created, F.lit("-")).alias("created_at"), "status",
        blank_to(F.col("payment"), "Not Paid").alias("payment"), amount.alias("amount"),
        F.coalesce(F.col("sample_date").cast("string"), F.lit("-")).alias("sample_date"),
        blank_to(F.col("sample_time"), "-").alias("sample_time"),
    )


def unassigned_leads(leads: DataFrame, tasks: DataFrame) -> DataFrame:
    """Leads that no task points to, whatever their status; NULL task lead ids exclude nothing."""
    taken = tasks.select(F.col("lead_id").alias("_taken")).filter(F.col("_taken").isNotNull())
    return list_leads(leads.join(taken, leads["id"] == taken["_taken"], "left_anti"))


def update_lead_status(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Set ``status`` by lead id from (``id``, ``seq``, ``status``) changes, last change winning."""
    return apply_keyed_changes(leads, changes, "id", ["status"])


def update_payment_status(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """Set ``leads.payment_status`` by id from (``id``, ``seq``, ``payment_status``) changes.

    The payments table is not touched: the payments board reads gateway rows only.
    """
    return apply_keyed_changes(leads, changes, "id", ["payment_status"])


def pincode_serviceable(pincode: Column) -> Column:
    """The pincode text is exactly one of the serviceable pincodes; NULL gives false."""
    return F.coalesce(pincode.isin(*SERVICEABLE_PINCODES), F.lit(False))


def service_radius(
    points: DataFrame,
    site: tuple[float, float] = LAB_SITE,
    radius_km: float = SERVICE_RADIUS_KM,
) -> DataFrame:
    """Distance of each (``latitude``, ``longitude``) point to the site and whether it is served.

    Coordinates may be text; unparseable or NULL ones give a NULL distance and ``allowed``
    false.
    """
    lat, lon = to_degrees(F.col("latitude")), to_degrees(F.col("longitude"))
    dist = haversine_km(lat, lon, F.lit(site[0]), F.lit(site[1]))
    keep = [c for c in points.columns if c not in ("latitude", "longitude")]
    return points.select(
        *keep, lat.alias("latitude"), lon.alias("longitude"), dist.alias("distance_km"),
        F.coalesce(dist <= F.lit(radius_km), F.lit(False)).alias("allowed"),
    )


def payment_orders(requests: DataFrame, amount_col: str = "amount") -> DataFrame:
    """Gateway orders: amount in paise after truncating to whole rupees, ``INR``, capture 1."""
    keep = [c for c in requests.columns if c != amount_col]
    return requests.select(
        *keep,
        to_paise(F.col(amount_col).cast("string").try_cast("decimal(20,2)")).alias("amount_paise"),
        F.lit("INR").alias("currency"),
        F.lit(1).alias("payment_capture"),
    )


# --- Patient search -------------------------------------------------------------------------


def match_terms(leads: DataFrame, terms: DataFrame) -> DataFrame:
    """All (term, lead) pairs where the lead's name contains the term as in ``like_contains``.

    Returns ``term`` and every leads column; see ``labspark.operators.search``.
    """
    return contains_pairs(leads, "id", "name", terms, ascii_lower, like_contains, wildcards="%_")


def usable_terms(terms: DataFrame) -> DataFrame:
    """Distinct search terms of at least two characters."""
    return terms.select("term").filter(F.length("term") >= 2).distinct()


def search_patients(leads: DataFrame, terms: DataFrame) -> DataFrame:
    """Per term, every lead whose name contains it; age and gender are always empty."""
    hits = match_terms(leads, usable_terms(terms))
    return hits.select(
        "term", F.col("id").alias("lead_id"), "name", F.col("mobile_number").alias("phone"),
        F.lit("").alias("age"), F.lit("").alias("gender"),
    )


def first_patient_match(leads: DataFrame, terms: DataFrame) -> DataFrame:
    """Per term, the lowest-id matching lead's name, mobile, test and amount."""
    hits = match_terms(leads, usable_terms(terms))
    first = hits.groupBy("term").agg(
        F.min_by(F.struct("id", "name", "mobile_number", "test_name", "amount"), F.col("id")).alias("_f")
    )
    return first.select(
        "term", F.col("_f.id").alias("lead_id"), F.col("_f.name").alias("name"),
        F.col("_f.mobile_number").alias("mobile"), F.col("_f.test_name").alias("test"),
        F.col("_f.amount").alias("amount"),
    )


def repeat_patients(leads: DataFrame) -> DataFrame:
    """Bookings per patient, the patient being the normalized mobile number.

    Per number: bookings, distinct names booked under it (exact text), first and last
    booking time (sheet imports have none), and bookings whose status is exactly
    ``completed``. Leads without a usable number are left out. Aggregates combine map-side,
    so a patient with very many bookings does not land whole in one task.
    """
    keyed = leads.select(normalized_mobile(F.col("mobile_number")).alias("mobile"), "name", "created_at", "status")
    keyed = keyed.filter(F.col("mobile").isNotNull())
    per_name = keyed.groupBy("mobile", "name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("created_at").alias("_first"),
        F.max("created_at").alias("_last"),
        F.count_if(F.col("status") == "completed").alias("_done"),
    )
    return per_name.groupBy("mobile").agg(
        F.sum("_n").cast("long").alias("bookings"),
        F.count("name").alias("names"),
        F.min("_first").alias("first_booking"),
        F.max("_last").alias("last_booking"),
        F.sum("_done").cast("long").alias("completed"),
    )


def pincode_demand(leads: DataFrame) -> DataFrame:
    """Bookings per pincode (surrounding spaces removed), to see demand against coverage.

    Per pincode: bookings, bookings whose status is exactly ``completed``, whether the pincode
    is served, and the first and last booking time. Leads without a pincode are left out.
    """
    pin = F.nullif(F.trim(F.col("pincode")), F.lit(""))
    per_pin = (
        leads.select(pin.alias("pincode"), "status", "created_at")
        .filter(F.col("pincode").isNotNull())
        .groupBy("pincode")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.count_if(F.col("status") == "completed").alias("completed"),
            F.min("created_at").alias("first_booking"),
            F.max("created_at").alias("last_booking"),
        )
    )
    return per_pin.select(
        "pincode", "bookings", "completed", pincode_serviceable(F.col("pincode")).alias("serviceable"),
        "first_booking", "last_booking",
    )


def copied_leads(leads: DataFrame) -> DataFrame:
    """(id, kept_id) of every lead that equals one with a lower id in all other columns, NULL being equal to NULL."""
    own = [c for c in leads.columns if c != "id"]
    groups = leads.groupBy(*own).agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1").alias("g")
    same = reduce(Column.__and__, (F.col(f"l.{c}").eqNullSafe(F.col(f"g.{c}")) for c in own))
    return leads.alias("l").join(groups, same).where("l.id <> kept_id").select("l.id", "kept_id")
