"""Fixed schemas of the laboratory back-office tables.

Every table has ``id BIGINT``, its row key. Money is ``DECIMAL(12,2)``, timestamps are
``TIMESTAMP_NTZ`` holding UTC, phones and pincodes are text. No other column is assumed
non-null, and references between tables are implicit: orphans and repeated children are legal.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
TOTAL = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, T = StringType(), LongType(), DateType(), TimestampNTZType()

TABLE_SCHEMAS: dict[str, StructType] = {
    "users": _schema(("id", L), ("name", S), ("email", S), ("role", S)),
    "leads": _schema(
        ("id", L), ("name", S), ("mobile_number", S), ("test_name", S), ("location", S),
        ("pincode", S), ("created_at", T), ("status", S), ("payment_status", S),
        ("amount", MONEY), ("sample_date", D), ("sample_time", S),
    ),
    "sample_collectors": _schema(
        ("id", L), ("name", S), ("phone", S), ("email", S), ("salary", MONEY),
        ("status", S), ("fcm_token", S),
    ),
    "collection_tasks": _schema(
        ("id", L), ("lead_id", L), ("patient_name", S), ("mobile", S), ("test", S),
        ("location", S), ("pincode", S), ("collector_id", L), ("collector_name", S),
        ("collection_date", D), ("collection_time", S), ("status", S),
        ("collector_status", S), ("created_at", T),
    ),
    "tracking": _schema(
        ("id", L), ("task_id", L), ("status", S), ("patient_name", S), ("mobile", S),
        ("location", S), ("tests", S), ("addon_tests", S), ("amount", MONEY),
        ("reschedule_datetime", S), ("cancel_reason", S), ("created_at", T),
    ),
    "incentives": _schema(
        ("id", L), ("task_id", L), ("worker_id", L), ("incentive", MONEY), ("created_at", T),
    ),
    "reports": _schema(("id", L), ("lead_id", L), ("report_file", S), ("report_status", S)),
    "payments": _schema(
        ("id", L), ("lead_id", L), ("payment_id", S), ("method", S), ("status", S),
        ("created_at", T),
    ),
    "staff": _schema(
        ("id", L), ("name", S), ("mobile", S), ("email", S), ("role", S), ("salary", MONEY),
        ("incentive", MONEY), ("join_date", D), ("status", S),
    ),
    "tests": _schema(("id", L), ("name", S), ("price", MONEY)),
    "bills": _schema(
        ("id", L), ("invoice_no", S), ("patient_name", S), ("phone", S), ("total", MONEY),
        ("payment_method", S), ("created_at", T),
    ),
    "bill_items": _schema(("id", L), ("invoice_no", S), ("test_name", S), ("price", MONEY)),
    "sample_types": _schema(("id", L), ("name", S)),
    "prescriptions": _schema(
        ("id", L), ("name", S), ("mobile", S), ("file", S), ("notes", S), ("created_at", T),
    ),
    "uploads": _schema(
        ("id", L), ("lead_id", L), ("file_name", S), ("content_type", S), ("content", BinaryType()), ("created_at", T),
    ),
    "lab_results": _schema(
        ("id", L), ("report_id", L), ("test", S), ("value", S), ("unit", S), ("ref", S),
    ),
    "billing": _schema(
        ("id", L), ("patient_name", S), ("test_name", S), ("amount", MONEY), ("date", D),
    ),
}

# The twelve tables a back office snapshot holds; sample_types, prescriptions, uploads and billing
# are written by their own jobs.
SNAPSHOT_TABLES = (
    "leads", "collection_tasks", "tracking", "incentives", "reports", "payments",
    "bills", "bill_items", "sample_collectors", "staff", "users", "tests",
)

# JSON body of a web booking; every field arrives as text or a JSON number.
WEB_LEAD_FIELDS = (
    "name", "mobile_number", "test_name", "location", "pincode", "amount",
    "payment_status", "sample_date", "sample_time",
)

