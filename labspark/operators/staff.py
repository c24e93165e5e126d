"""Staff and collectors: profiles, accounts, onboarding, edits and push tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labspark.functions.codes import collector_code, parse_collector_code
from labspark.functions.money import suggested_incentive
from labspark.functions.text import equals_ascii_ci
from labspark.operators.keyed import apply_keyed_changes, assign_ids, high_water_mark
from labspark.schemas import MONEY, TABLE_SCHEMAS

STAFF_EDIT_FIELDS = ["name", "mobile", "email", "role", "salary", "incentive", "join_date"]
COLLECTOR_EDIT_FIELDS = ["name", "phone", "email", "salary", "status"]


def list_staff(staff: DataFrame) -> DataFrame:
    """All staff rows with their nine columns, newest id first."""
    return staff.select(*[f.name for f in TABLE_SCHEMAS["staff"].fields]).orderBy(F.desc("id"))


def first_staff_login(users: DataFrame) -> DataFrame:
    """Per exact name, the email of the lowest-id user whose role is exactly ``STAFF``."""
    return (
        users.filter((F.col("role") == "STAFF") & F.col("name").isNotNull())
        .groupBy(F.col("name").alias("_uname"))
        .agg(F.min_by("email", "id").alias("_login"), F.lit(True).alias("_has"))
    )


def staff_accounts(staff: DataFrame, users: DataFrame) -> DataFrame:
    """Each staff member's login email, from the first staff account of the same name, or ''.

    Names match exactly (case and spaces count), so namesakes share one account. No password
    is returned.
    """
    logins = first_staff_login(users)
    joined = staff.join(logins, staff["name"] == logins["_uname"], "left")
    return joined.select(
        "id", "name",
        F.when(F.col("_has"), F.col("_login")).otherwise(F.lit("")).alias("login_email"),
    )


def _lookup(requests: DataFrame, table: DataFrame, fields: list[str]) -> DataFrame:
    req = requests.select("id")
    prof = table.select(F.col("id").alias("_pid"), *fields)
    return req.join(prof, req["id"] == prof["_pid"], "left").select(
        "id", F.col("_pid").isNotNull().alias("found"), *fields
    )


def lookup_staff_profiles(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """Answer staff id lookups: the profile without status, or ``found`` false and NULLs."""
    return _lookup(requests, staff, STAFF_EDIT_FIELDS)


def lookup_collector_profiles(requests: DataFrame, collectors: DataFrame) -> DataFrame:
    """Answer collector id lookups with name, phone and email; no password or token."""
    return _lookup(requests, collectors, ["name", "phone", "email"])


def staff_incentive(staff: DataFrame) -> DataFrame:
    """Suggested incentive per staff member: ten percent of salary, nothing for a blank salary."""
    return staff.select("id", "salary", suggested_incentive(F.col("salary")).alias("suggested"))


def collector_codes(collectors: DataFrame) -> DataFrame:
    """Display code per collector, and the code parsed back as typed and lower-cased."""
    code = collector_code(F.col("id"))
    return collectors.select(
        "id", code.alias("code"), parse_collector_code(code).alias("parsed"),
        parse_collector_code(F.lower(code)).alias("parsed_lower"),
    )


def update_staff(staff: DataFrame, users: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply staff edits by id and set login emails; returns the new (staff, users).

    ``changes`` holds ``id``, ``seq``, the seven profile fields and ``login_email``. Staff
    rows take the seven fields of their last change (status is kept). Every user whose role
    is exactly ``STAFF`` and whose name equals the **new** name of a change takes the
    ``login_email`` of the last such change: a rename never reaches the account under the old
    name, and can reach a namesake's. A blank login email overwrites.
    """
    new_staff = apply_keyed_changes(staff, changes, "id", STAFF_EDIT_FIELDS)
    per_name = (
        changes.filter(F.col("name").isNotNull())
        .groupBy(F.col("name").alias("_nname"))
        .agg(F.max_by("login_email", "seq").alias("_login"), F.lit(True).alias("_hit"))
    )
    joined = users.join(
        per_name, (users["name"] == per_name["_nname"]) & (users["role"] == F.lit("STAFF")), "left"
    )
    new_users = joined.select(
        "id", "name",
        F.when(F.col("_hit"), F.col("_login")).otherwise(users["email"]).alias("email"),
        "role",
    )
    return new_staff, new_users


def onboard_staff(rows: DataFrame, last_staff_id: Column, last_user_id: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One staff row (``Active``) and one ``STAFF`` login per onboarding row.

    ``rows`` holds ``seq``, name, mobile, email, role, salary, incentive, join_date and
    login_email. Returns (new staff rows, new users rows, both side by side) with ids above
    the last of each table in ``seq`` order.
    """
    ranked = assign_ids(rows, ["seq"], 0, id_col="_rank")
    both = ranked.select(
        (last_staff_id + F.col("_rank")).alias("staff_id"),
        (last_user_id + F.col("_rank")).alias("user_id"),
        "name", "mobile", "email", "role", F.col("salary").cast(MONEY).alias("salary"),
        F.col("incentive").cast(MONEY).alias("incentive"),
        F.col("join_date").cast("date").alias("join_date"), F.lit("Active").alias("status"),
        F.lit("STAFF").alias("user_role"), "login_email",
    )
    return onboarded_staff_rows(both), onboarded_user_rows(both), both


def onboarded_staff_rows(both: DataFrame) -> DataFrame:
    """Staff rows of an onboarding result."""
    return both.select(
        F.col("staff_id").alias("id"), "name", "mobile", "email", "role", "salary",
        "incentive", "join_date", "status",
    )


def onboarded_user_rows(both: DataFrame) -> DataFrame:
    """Login rows of an onboarding result."""
    return both.select(
        F.col("user_id").alias("id"), "name", F.col("login_email").alias("email"),
        F.col("user_role").alias("role"),
    )


def create_staff_logins(users: DataFrame, rows: DataFrame, last_id: Column | None = None) -> DataFrame:
    """Only the ``STAFF`` login of each (``seq``, name, login_email) row, ids above ``last_id`` (default: the table's largest)."""
    mark = high_water_mark(users) if last_id is None else last_id
    new = assign_ids(rows.select("seq", "name", F.col("login_email").alias("email")), ["seq"], mark)
    return new.select("id", "name", "email", F.lit("STAFF").alias("role"))


def new_collectors(collectors: DataFrame, rows: DataFrame, last_id: Column | None = None) -> DataFrame:
    """Collector rows from (``seq``, name, phone, email, salary, status), no token yet; ids as for logins."""
    return assign_ids(
        rows.select("seq", "name", "phone", "email", F.col("salary").cast(MONEY), "status"),
        ["seq"], high_water_mark(collectors) if last_id is None else last_id,
    ).select(
        "id", "name", "phone", "email", "salary", "status",
        F.lit(None).cast("string").alias("fcm_token"),
    )


def update_collectors(collectors: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace name, phone, email, salary and status by id; the push token is kept.

    Tasks keep the collector name they were assigned under.
    """
    return apply_keyed_changes(collectors, changes, "id", COLLECTOR_EDIT_FIELDS)


def set_push_tokens(collectors: DataFrame, changes: DataFrame) -> DataFrame:
    """Store (``id``, ``seq``, ``fcm_token``) token saves, last save per collector winning."""
    return apply_keyed_changes(collectors, changes, "id", ["fcm_token"])
