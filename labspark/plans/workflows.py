"""Write-side workflows: intake, assignment, edits and invoicing as versioned table updates.

Each workflow takes the current tables and a batch of requests as DataFrames and computes the
rows or the table that result. Given a destination, it stores them there once
(``labspark.sources.store``) and derives everything else, its own answer included, from what was stored.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labspark.operators import billing, collection, keyed, leads, outbox, reports, staff
from labspark.session import ensure_checkpoint_dir
from labspark.sources.store import read_table, save, save_together


@dataclass(frozen=True)
class Destination:
    """Where a workflow stores its rows: below ``root``, under a ``version`` of its own."""

    root: str
    version: str

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Store ``df`` as the whole of ``table`` at this version; read it back."""
        ensure_checkpoint_dir(df.sparkSession)
        return save(df, self.root, table, self.version, whole=True)

    def append(self, rows: DataFrame, table: str) -> DataFrame:
        """Add ``rows`` to ``table`` under this version; read them back."""
        ensure_checkpoint_dir(rows.sparkSession)
        return save(rows, self.root, table, self.version)

    def deleted_mark(self, like: DataFrame, table: str) -> int:
        """The largest id that deletes from ``table`` have recorded; 0 without any."""
        marks = read_table(like.sparkSession, self.root, f"{table}_id_marks")
        return 0 if marks is None else marks.agg(F.coalesce(F.max("max_id"), F.lit(0))).first()[0]

    def keep_mark(self, rows: DataFrame, table: str) -> None:
        """Record the largest id that ``table`` ever held, before any of its ``rows`` go."""
        mark = last_id(rows, rows, table, self)
        self.append(rows.sparkSession.range(1).select(mark.alias("max_id")), f"{table}_id_marks")

    def write_together(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Store several whole tables at this version, seen all at once; read them back."""
        return save_together(tables, self.root, self.version)


def last_id(table: DataFrame | None, requests: DataFrame, name: str, dest: Destination | None) -> Column:
    """The id above which new rows of ``name`` are numbered: no id is used twice, deleted ones included."""
    mark = F.lit(dest.deleted_mark(requests, name) if dest is not None else 0).cast("long")
    return mark if table is None else F.greatest(keyed.high_water_mark(table), mark)


def booking_intake(
    leads_table: DataFrame | None, payloads: DataFrame, dest: Destination | None = None
) -> DataFrame:
    """Web bookings (``seq``, ``now``, JSON ``body``) appended as new leads.

    Returns the new leads with ``serviceable`` (pincode coverage). With a destination, stores the new
    leads and one alert row per booking (``lead_alerts``).
    """
    numbered = keyed.assign_ids(
        payloads.select("seq", "now", "body"), ["seq"], last_id(leads_table, payloads, "leads", dest)
    )
    new = leads.as_leads(leads.parse_web_leads(numbered))
    if dest is not None:
        new = dest.append(new, "leads")
        dest.append(outbox.lead_alerts(new), "lead_alerts")
    return new.select(*leads.LEAD_COLUMNS, leads.pincode_serviceable(F.col("pincode")).alias("serviceable"))


def manual_lead_intake(
    leads_table: DataFrame | None, requests: DataFrame, dest: Destination | None = None
) -> DataFrame:
    """Staff-entered lead requests appended with status ``new`` and payment ``Pending``."""
    mark = last_id(leads_table, requests, "leads", dest)
    new = leads.append_leads(leads_table, leads.manual_leads(requests), mark)
    return dest.append(new, "leads") if dest is not None else new


def bulk_sheet_import(
    leads_table: DataFrame | None, sheet_rows: DataFrame, dest: Destination | None = None
) -> DataFrame:
    """Spreadsheet rows (``seq`` and a header-to-cell map ``cells``) appended as ``assigned`` leads."""
    mark = last_id(leads_table, sheet_rows, "leads", dest)
    new = leads.append_leads(leads_table, leads.sheet_leads(sheet_rows), mark)
    return dest.append(new, "leads") if dest is not None else new


def tracking_ingest(
    tracking: DataFrame | None, payloads: DataFrame, dest: Destination | None = None
) -> DataFrame:
    """Field event payloads appended to the tracking log; tasks are not touched."""
    new = collection.ingest_tracking(tracking, payloads, last_id(tracking, payloads, "tracking", dest))
    return dest.append(new, "tracking") if dest is not None else new


def _store_assignments(out: DataFrame, dest: Destination) -> DataFrame:
    """Store the answer to every request, then the tasks and the rejects among them, each as a table of its own."""
    stored = dest.append(out, "assignments")
    rejects = stored.filter(F.col("reject_reason").isNotNull())
    dest.append(rejects.select("seq", "lead_id", "collector_id", "reject_reason"), "assignment_rejects")
    dest.append(stored.filter(F.col("reject_reason").isNull()).drop("seq", "reject_reason"), "collection_tasks")
    return stored


def task_assignment(
    tasks: DataFrame | None,
    requests: DataFrame,
    leads_table: DataFrame,
    collectors: DataFrame,
    dest: Destination | None = None,
) -> DataFrame:
    """Assignment requests to tasks and rejects; stores both (``assignments``), the tasks and push rows."""
    mark = last_id(tasks, requests, "collection_tasks", dest)
    out = collection.assign_tasks(requests, leads_table, collectors, mark)
    if dest is not None:
        out = _store_assignments(out, dest)
        dest.append(outbox.task_push_rows(out.filter(F.col("reject_reason").isNull()), collectors), "task_pushes")
    return out


def auto_assignment(
    tasks: DataFrame | None,
    requests: DataFrame,
    leads_table: DataFrame,
    collectors: DataFrame,
    dest: Destination | None = None,
) -> DataFrame:
    """Every requested lead to the lowest-id active collector; raises no push rows."""
    mark = last_id(tasks, requests, "collection_tasks", dest)
    out = collection.auto_assign(requests, leads_table, collectors, mark)
    return _store_assignments(out, dest) if dest is not None else out


def incentive_settlement(
    incentives: DataFrame, changes: DataFrame, dest: Destination | None = None
) -> DataFrame:
    """Incentive saves applied as upserts per task; returns the new incentives table."""
    out = collection.upsert_incentives(incentives, changes)
    return dest.write(out, "incentives") if dest is not None else out


def publish_update(new_table: DataFrame, name: str, dest: Destination | None = None) -> DataFrame:
    """Publish a table rewritten by keyed updates as the destination's version of ``name``."""
    return dest.write(new_table, name) if dest is not None else new_table


def update_staff(
    staff_table: DataFrame, users: DataFrame, changes: DataFrame, dest: Destination | None = None
) -> DataFrame:
    """Staff edits by id and login emails by new name; writes both tables, returns users."""
    new_staff, new_users = staff.update_staff(staff_table, users, changes)
    if dest is not None:
        dest.write(new_staff, "staff")
        return dest.write(new_users, "users")
    return new_users


def onboard_staff(
    staff_table: DataFrame, users: DataFrame, rows: DataFrame, dest: Destination | None = None
) -> DataFrame:
    """A staff record and a staff login per onboarding row; writes both tables."""
    marks = (last_id(staff_table, rows, "staff", dest), last_id(users, rows, "users", dest))
    new_staff, new_users, both = staff.onboard_staff(rows, *marks)
    if dest is not None:
        dest.write(staff_table.unionByName(new_staff), "staff")
        dest.write(users.unionByName(new_users), "users")
    return both


def delete_rows(
    table: DataFrame, ids: DataFrame, name: str, dest: Destination | None = None
) -> DataFrame:
    """Hard-delete rows of table ``name`` by id, with no cascade.

    With a destination, the largest id ever used is recorded first, so that new rows never get a deleted id.
    """
    out = keyed.delete_rows(table, ids)
    if dest is None:
        return out
    dest.keep_mark(table, name)
    return dest.write(out, name)


def report_publication(
    reports_table: DataFrame,
    uploads: DataFrame,
    status_changes: DataFrame,
    dest: Destination | None = None,
) -> DataFrame:
    """Report uploads and status changes applied as upserts keyed by lead.

    With a destination, the last accepted file of each lead is stored first, with its bytes, in ``report_files``.
    """
    if dest is not None:
        dest.append(reports.latest_files(reports.accepted_report_uploads(uploads).where("lead_id is not null"), "seq"), "report_files")
    out = reports.publish_reports(reports_table, uploads, status_changes)
    return dest.write(out, "reports") if dest is not None else out


def invoice_generation(
    bills: DataFrame,
    bill_items: DataFrame,
    requests: DataFrame,
    dest: Destination | None = None,
    prefix: str = billing.INVOICE_PREFIX,
) -> DataFrame:
    """Number invoice requests; writes headers and lines, returns headers with line counts."""
    headers, lines = billing.generate_invoices(bills, bill_items, requests, prefix)
    if dest is not None:
        dest.append(headers.drop("line_count"), "bills")
        dest.append(lines, "bill_items")
    return headers


def add_billing(
    ledger: DataFrame | None,
    rows: DataFrame,
    as_of: dt.date,
    dest: Destination | None = None,
) -> DataFrame:
    """One-line bills appended to the simple ledger, dated ``as_of``."""
    new = billing.add_billing(ledger, rows, as_of, last_id(ledger, rows, "billing", dest))
    if dest is not None:
        dest.append(new, "billing")
    return new


def _append_whole(table: DataFrame, new_rows: DataFrame, name: str, dest: Destination | None) -> DataFrame:
    both = table.unionByName(new_rows)
    return dest.write(both, name) if dest is not None else both


def add_tests(tests: DataFrame, rows: DataFrame, dest: Destination | None = None) -> DataFrame:
    """The price list with (``seq``, name, price) rows appended, as its next whole version."""
    return _append_whole(tests, billing.new_tests(tests, rows, last_id(tests, rows, "tests", dest)), "tests", dest)


def add_collectors(collectors: DataFrame, rows: DataFrame, dest: Destination | None = None) -> DataFrame:
    """The collectors with new ones appended, as their next whole version; ids of deleted ones aren't given again."""
    new = staff.new_collectors(collectors, rows, last_id(collectors, rows, "sample_collectors", dest))
    return _append_whole(collectors, new, "sample_collectors", dest)


def create_staff_logins(users: DataFrame, rows: DataFrame, dest: Destination | None = None) -> DataFrame:
    """The login accounts with new staff logins appended, as their next whole version."""
    return _append_whole(users, staff.create_staff_logins(users, rows, last_id(users, rows, "users", dest)), "users", dest)


def append_table(
    table: DataFrame | None, new_rows: DataFrame, name: str, dest: Destination | None = None
) -> DataFrame:
    """The small table ``name`` with new, numbered rows, as its next whole version."""
    both = new_rows if table is None else table.unionByName(new_rows)
    return dest.write(both, name) if dest is not None else both
