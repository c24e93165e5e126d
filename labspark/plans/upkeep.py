"""Jobs that change several stored tables, or one table several times, as a back office does day by day.

Each takes the tables as DataFrames and a folder or destination to store them in; every step reads what the
last one stored, and tables that refer to each other change as one version. The ``*_job`` functions run them
over a folder of tables into a fresh folder; beside each is its answer in SQL over the tables as they were.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.functions.text import equals_ascii_ci, phone_key
from labspark.operators import collection, leads, planning
from labspark.operators.keyed import renumbering, with_new_id
from labspark.plans.views import ASCII_LOWER_SQL
from labspark.plans.workflows import Destination, auto_assignment, delete_rows, last_id
from labspark.session import ensure_checkpoint_dir, materialize, new_work_folder
from labspark.sources.store import read_table
from labspark.sources.tables import load_tables

ROUND_TIME = "2026-01-01 00:00:00"
KEEP_FROM = "2025-01-01 00:00:00"
#: Columns that name a patient or say how to reach one, by table.
PERSONAL = {
    "leads": ("name", "mobile_number", "location"), "bills": ("patient_name", "phone"), "prescriptions": ("name", "mobile", "file", "notes"),
    "collection_tasks": ("patient_name", "mobile", "location"), "tracking": ("patient_name", "mobile", "location", "cancel_reason"),
    "reports": ("report_file",),
}

#: Tables of a branch, and the columns of each that name a row of another table.
BRANCH_TABLES = {
    "leads": {}, "sample_collectors": {}, "prescriptions": {}, "bills": {}, "bill_items": {},
    "collection_tasks": {"lead_id": "leads", "collector_id": "sample_collectors"},
    "tracking": {"task_id": "collection_tasks"}, "incentives": {"task_id": "collection_tasks", "worker_id": "sample_collectors"},
    "reports": {"lead_id": "leads"}, "lab_results": {"report_id": "reports"}, "uploads": {"lead_id": "leads"}, "payments": {"lead_id": "leads"},
}


def _fresh(spark: SparkSession, purpose: str) -> str:
    ensure_checkpoint_dir(spark)
    return new_work_folder(spark, purpose)


def task_round(
    tasks: DataFrame, tracking: DataFrame, lead_table: DataFrame, collectors: DataFrame, now: dt.datetime | str, root: str, version: str = "1"
) -> DataFrame:
    """One day at the assignment desk, on the tasks stored below ``root``; returns them as they are in the end.

    Tasks take over the status of their latest field event, cancelled ones are deleted, and leads without a task get one
    with the lowest-id active collector. Then the latest task is withdrawn, and its lead is assigned anew.
    Ids go on from the largest one ever used. Steps are versions ``{version}-1``, ``{version}-2`` and so on.
    """
    spark = tasks.sparkSession
    step = iter(Destination(root, f"{version}-{n}") for n in range(1, 10))
    stored = lambda: read_table(spark, root, "collection_tasks").select(*tasks.columns)

    def assign_waiting() -> None:
        waiting = lead_table.join(stored().select("lead_id"), F.col("id") == F.col("lead_id"), "left_anti")
        requests = waiting.select(F.col("id").alias("seq"), F.col("id").alias("lead_id"), F.lit(now).cast("timestamp_ntz").alias("now"))
        auto_assignment(stored(), requests, lead_table, collectors, next(step))

    next(step).write(tasks, "collection_tasks")
    known = collection.overlay_tracking_status(stored(), tracking)
    next(step).write(known.withColumn("status", F.col("effective_status")).select(*tasks.columns), "collection_tasks")
    delete_rows(stored(), stored().where(equals_ascii_ci(F.col("status"), "cancelled")).select("id"), "collection_tasks", next(step))
    assign_waiting()
    delete_rows(stored(), stored().select(F.max("id").alias("id")), "collection_tasks", next(step))
    assign_waiting()
    return stored()


def task_round_job(spark: SparkSession, folder: str) -> DataFrame:
    """The desk's day over the tables in ``folder``."""
    tables = load_tables(spark, folder, "collection_tasks", "tracking", "leads", "sample_collectors")
    return task_round(*tables, ROUND_TIME, _fresh(spark, "task-round"))


_NEW_TASKS_SQL = """
  SELECT (SELECT m FROM {last}) + ROW_NUMBER() OVER (ORDER BY l.id) AS id, l.id AS lead_id, l.name AS patient_name,
         l.mobile_number AS mobile, l.test_name AS test, l.location, l.pincode, h.cid AS collector_id,
         CAST(NULL AS VARCHAR) AS collector_name, CAST(NULL AS DATE) AS collection_date, CAST(NULL AS VARCHAR) AS collection_time,
         'assigned' AS status, CAST(NULL AS VARCHAR) AS collector_status, TIMESTAMP '2026-01-01 00:00:00' AS created_at
  FROM leads l CROSS JOIN heir h
  WHERE h.cid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {tasks} t WHERE t.lead_id = l.id)
"""

TASK_ROUND_SQL = f"""
WITH ev AS (
  SELECT e.task_id, e.status FROM tracking e
  JOIN (SELECT task_id, MAX(id) AS mid FROM tracking WHERE task_id IS NOT NULL GROUP BY task_id) m ON e.id = m.mid
),
told AS (
  SELECT t.id, t.lead_id, t.patient_name, t.mobile, t.test, t.location, t.pincode, t.collector_id, t.collector_name, t.collection_date,
         t.collection_time, CASE WHEN ev.task_id IS NOT NULL THEN ev.status ELSE t.status END AS status, t.collector_status, t.created_at
  FROM collection_tasks t LEFT JOIN ev ON ev.task_id = t.id
),
kept AS (SELECT * FROM told WHERE {ASCII_LOWER_SQL.format(c='status')} IS DISTINCT FROM 'cancelled'),
heir AS (SELECT MIN(id) AS cid FROM sample_collectors WHERE {ASCII_LOWER_SQL.format(c='status')} = 'active'),
last1 AS (SELECT COALESCE(MAX(id), 0) AS m FROM collection_tasks),
full1 AS (SELECT * FROM kept UNION ALL {_NEW_TASKS_SQL.format(last='last1', tasks='kept')}),
last2 AS (SELECT GREATEST((SELECT m FROM last1), COALESCE(MAX(id), 0)) AS m FROM full1),
withdrawn AS (SELECT * FROM full1 WHERE id <> (SELECT MAX(id) FROM full1))
SELECT * FROM withdrawn UNION ALL {_NEW_TASKS_SQL.format(last='last2', tasks='withdrawn')}
"""


def collector_handover(collectors: DataFrame, tasks: DataFrame, dest: Destination) -> DataFrame:
    """Removes collectors who have left and gives their unfinished tasks to an active one; returns the tasks.

    Both tables change as one version. Ids of removed collectors are never given again.
    """
    staying, handed = collection.hand_over_tasks(collectors, tasks)
    dest.keep_mark(collectors, "sample_collectors")
    return dest.write_together({"sample_collectors": staying, "collection_tasks": handed})["collection_tasks"]


def collector_handover_job(spark: SparkSession, folder: str) -> DataFrame:
    """The hand-over for the tables in ``folder``."""
    tables = load_tables(spark, folder, "sample_collectors", "collection_tasks")
    return collector_handover(*tables, Destination(_fresh(spark, "handover"), "1"))


COLLECTOR_HANDOVER_SQL = f"""
WITH c AS (SELECT id, name, {ASCII_LOWER_SQL.format(c='status')} AS state FROM sample_collectors),
heir AS (SELECT id AS hid, name AS hname FROM c WHERE id = (SELECT MIN(id) FROM c WHERE state = 'active')),
moved AS (
  SELECT t.id AS tid, h.hid, h.hname FROM collection_tasks t JOIN c ON c.id = t.collector_id AND c.state = 'inactive' CROSS JOIN heir h
  WHERE {ASCII_LOWER_SQL.format(c='t.status')} <> 'completed'
)
SELECT t.id, t.lead_id, t.patient_name, t.mobile, t.test, t.location, t.pincode,
       CASE WHEN m.tid IS NOT NULL THEN m.hid ELSE t.collector_id END AS collector_id,
       CASE WHEN m.tid IS NOT NULL THEN m.hname ELSE t.collector_name END AS collector_name,
       t.collection_date, t.collection_time, t.status, t.collector_status, t.created_at
FROM collection_tasks t LEFT JOIN moved m ON m.tid = t.id
"""


def merge_duplicate_leads(lead_table: DataFrame, children: dict[str, DataFrame], dest: Destination) -> DataFrame:
    """Keeps the first of equal leads and moves the rows of ``children`` (by table, with a lead_id) to it.

    All tables change as one version. Returns per kept lead how many copies it had and how many rows of each child
    table now point to it. A second run changes nothing.
    """
    copies = materialize(leads.copied_leads(lead_table), "copies")
    gone = copies.select(F.col("id").alias("_gone"), "kept_id")

    def moved(child: DataFrame) -> DataFrame:
        joined = child.join(gone, F.col("lead_id") == F.col("_gone"), "left")
        return joined.withColumn("lead_id", F.coalesce("kept_id", "lead_id")).select(*child.columns)

    kept = lead_table.join(gone, F.col("id") == F.col("_gone"), "left_anti")
    stored = dest.write_together({"leads": kept} | {name: moved(child) for name, child in children.items()})
    counted = copies.groupBy(F.col("kept_id").alias("_id")).agg((F.count(F.lit(1)) + 1).alias("copies"))
    out = stored["leads"].select("id").join(counted, F.col("id") == F.col("_id"), "left").select("id", F.coalesce("copies", F.lit(1)).alias("copies"))
    for name in children:
        rows = stored[name].groupBy(F.col("lead_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
        out = out.join(rows, F.col("id") == F.col("_id"), "left").withColumn(name, F.coalesce("_n", F.lit(0))).drop("_id", "_n")
    return out


def merge_duplicate_leads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merges the leads in ``folder`` and counts what points to each."""
    lds, tasks, reps, pays = load_tables(spark, folder, "leads", "collection_tasks", "reports", "payments")
    children = {"collection_tasks": tasks, "reports": reps, "payments": pays}
    return merge_duplicate_leads(lds, children, Destination(_fresh(spark, "merge"), "1")).withColumnRenamed("collection_tasks", "tasks")


MERGE_DUPLICATE_LEADS_SQL = """
WITH k AS (
  SELECT id, MIN(id) OVER (PARTITION BY name, mobile_number, test_name, location, pincode, created_at, status, payment_status,
                           amount, sample_date, sample_time) AS kept FROM leads
),
c AS (SELECT kept, COUNT(*) AS copies FROM k GROUP BY kept),
t AS (SELECT k.kept, COUNT(*) AS n FROM collection_tasks x JOIN k ON k.id = x.lead_id GROUP BY k.kept),
r AS (SELECT k.kept, COUNT(*) AS n FROM reports x JOIN k ON k.id = x.lead_id GROUP BY k.kept),
p AS (SELECT k.kept, COUNT(*) AS n FROM payments x JOIN k ON k.id = x.lead_id GROUP BY k.kept)
SELECT c.kept AS id, c.copies, COALESCE(t.n, 0) AS tasks, COALESCE(r.n, 0) AS reports, COALESCE(p.n, 0) AS payments
FROM c LEFT JOIN t ON t.kept = c.kept LEFT JOIN r ON r.kept = c.kept LEFT JOIN p ON p.kept = c.kept
"""


def expired_rows(tables: dict[str, DataFrame], keep_from: dt.datetime | str) -> DataFrame:
    """(table_name, id) of the rows of ``PERSONAL`` tables about patients last seen before ``keep_from``.

    A patient is a phone key; leads, bills and prescriptions say when one was seen. Tasks and reports also go with
    their lead, field events with their task. Only ids, phones and references are read.
    """
    phones = {"leads": "mobile_number", "bills": "phone", "prescriptions": "mobile", "collection_tasks": "mobile", "tracking": "mobile"}
    key = lambda name: phone_key(F.col(phones[name]))
    seen = reduce(DataFrame.union, (tables[t].select(key(t).alias("_key"), "created_at") for t in ("leads", "bills", "prescriptions")))
    due = seen.where("_key is not null").groupBy("_key").agg(F.max("created_at").alias("_last"))
    due = materialize(due.where(F.col("_last") < F.lit(keep_from).cast("timestamp_ntz")).select("_key"), "due")
    found: dict[str, DataFrame] = {}
    for name, parent, reference in (
        ("leads", None, None), ("bills", None, None), ("prescriptions", None, None),
        ("collection_tasks", "leads", "lead_id"), ("tracking", "collection_tasks", "task_id"), ("reports", "leads", "lead_id"),
    ):
        rows = tables[name].select("id")
        if name in phones:
            rows = tables[name].select("id", key(name).alias("_key")).join(due, "_key", "left_semi").select("id")
        if parent:
            own = tables[name].select("id", F.col(reference).alias("_parent"))
            referring = own.join(found[parent].select(F.col("id").alias("_parent")), "_parent", "left_semi").select("id")
            rows = rows.union(referring).distinct() if name in phones else referring
        found[name] = materialize(rows, "expired")
    return reduce(DataFrame.union, (rows.select(F.lit(name).alias("table_name"), "id") for name, rows in found.items()))


def retention_erasure(tables: dict[str, DataFrame], keep_from: dt.datetime | str, dest: Destination) -> DataFrame:
    """Blanks the personal columns of ``expired_rows``; no row goes, and all tables change as one version.

    Returns the erased rows, which are stored with them as ``erased_rows``.
    """
    expired = expired_rows(tables, keep_from)

    def blanked(name: str) -> DataFrame:
        own = expired.where(F.col("table_name") == name).select(F.col("id").alias("_erased"))
        joined = tables[name].join(own, F.col("id") == F.col("_erased"), "left")
        keep: Column = F.col("_erased").isNull()
        return joined.select(*(F.when(keep, F.col(c)).alias(c) if c in PERSONAL[name] else F.col(c) for c in tables[name].columns))

    return dest.write_together({name: blanked(name) for name in PERSONAL} | {"erased_rows": expired})["erased_rows"]


def retention_erasure_job(spark: SparkSession, folder: str) -> DataFrame:
    """Erases patients not seen since ``KEEP_FROM`` from the tables in ``folder``."""
    tables = dict(zip(PERSONAL, load_tables(spark, folder, *PERSONAL), strict=True))
    return retention_erasure(tables, KEEP_FROM, Destination(_fresh(spark, "erasure"), "1"))


#: ``phone_key`` in SQL.
PHONE_KEY_SQL = "CASE WHEN length(regexp_replace({c}, '[^0-9]', '', 'g')) >= 10 THEN right(regexp_replace({c}, '[^0-9]', '', 'g'), 10) END"

RETENTION_ERASURE_SQL = f"""
WITH seen AS (
  SELECT {PHONE_KEY_SQL.format(c='mobile_number')} AS k, created_at FROM leads
  UNION ALL SELECT {PHONE_KEY_SQL.format(c='phone')}, created_at FROM bills
  UNION ALL SELECT {PHONE_KEY_SQL.format(c='mobile')}, created_at FROM prescriptions
),
due AS (SELECT k FROM seen WHERE k IS NOT NULL GROUP BY k HAVING MAX(created_at) < TIMESTAMP '{KEEP_FROM}'),
l AS (SELECT id FROM leads WHERE {PHONE_KEY_SQL.format(c='mobile_number')} IN (SELECT k FROM due)),
t AS (SELECT id FROM collection_tasks WHERE {PHONE_KEY_SQL.format(c='mobile')} IN (SELECT k FROM due) OR lead_id IN (SELECT id FROM l))
SELECT 'leads' AS table_name, id FROM l
UNION ALL SELECT 'bills', id FROM bills WHERE {PHONE_KEY_SQL.format(c='phone')} IN (SELECT k FROM due)
UNION ALL SELECT 'prescriptions', id FROM prescriptions WHERE {PHONE_KEY_SQL.format(c='mobile')} IN (SELECT k FROM due)
UNION ALL SELECT 'collection_tasks', id FROM t
UNION ALL SELECT 'tracking', id FROM tracking WHERE {PHONE_KEY_SQL.format(c='mobile')} IN (SELECT k FROM due) OR task_id IN (SELECT id FROM t)
UNION ALL SELECT 'reports', id FROM reports WHERE lead_id IN (SELECT id FROM l)
"""


def merge_branches(first: dict[str, DataFrame], second: dict[str, DataFrame], dest: Destination, suffix: str = "-2") -> DataFrame:
    """Adds the second branch's rows to the first's ``BRANCH_TABLES``, under new ids and with references that follow them.

    New ids go on from the first branch's largest one ever used, in the order of the old ones. A reference to a row that the second branch
    doesn't have becomes NULL, and its invoice numbers get ``suffix``. The merged tables change as one version,
    together with ``moved_rows`` (table_name, old_id, id). Returns one row per merged row: where it came from, and its references.
    """
    numbers = {name: renumbering(second[name], last_id(first[name], first[name], name, dest)) for name in BRANCH_TABLES}

    def renamed(name: str) -> DataFrame:
        """The second branch's rows as they are stored, and ``old_id``."""
        rows = with_new_id(second[name], "id", numbers[name], "_new_id", "inner")
        new = {"id": F.col("_new_id")}
        for column, parent in BRANCH_TABLES[name].items():
            rows = with_new_id(rows, column, numbers[parent], f"_new_{column}")
            new[column] = F.col(f"_new_{column}")
        if "invoice_no" in second[name].columns:
            new["invoice_no"] = F.concat("invoice_no", F.lit(suffix))
        return rows.select(*(new.get(c, F.col(c)).alias(c) for c in first[name].columns), F.col("id").alias("old_id"))

    added = {name: renamed(name) for name in BRANCH_TABLES}
    moves = reduce(DataFrame.union, (rows.select(F.lit(name).alias("table_name"), "old_id", "id") for name, rows in added.items()))
    dest.write_together({name: first[name].union(rows.drop("old_id")) for name, rows in added.items()} | {"moved_rows": moves})

    def origin(name: str, branch: int, rows: DataFrame) -> DataFrame:
        """Reads ids and references only."""
        one_of = lambda *wanted: next((F.col(c) for c in wanted if c in rows.columns), F.lit(None).cast("long"))
        number = F.col("invoice_no") if "invoice_no" in rows.columns else F.lit(None).cast("string")
        return rows.select(
            F.lit(name).alias("table_name"), F.lit(branch).alias("branch"), one_of("old_id", "id").alias("old_id"), "id",
            one_of("lead_id", "task_id", "report_id").alias("parent_id"), one_of("collector_id", "worker_id").alias("collector_id"), number.alias("invoice_no"),
        )

    return reduce(DataFrame.union, (origin(name, *part) for name in BRANCH_TABLES for part in ((1, first[name]), (2, added[name]))))


def round_planning(tasks: DataFrame, collectors: DataFrame, dest: Destination) -> DataFrame:
    """Stores the tasks with each day's open ones dealt evenly to the active collectors, and returns them."""
    return dest.write(planning.plan_rounds(tasks, collectors), "collection_tasks")


def round_planning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Who goes where, for the tasks in ``folder``."""
    tables = load_tables(spark, folder, "collection_tasks", "sample_collectors")
    planned = round_planning(*tables, Destination(_fresh(spark, "rounds"), "1"))
    return planned.select("id", "lead_id", "pincode", "collection_date", "status", "collector_id", "collector_name")


ROUND_PLANNING_SQL = f"""
WITH crew AS (SELECT id, name, ROW_NUMBER() OVER (ORDER BY id) - 1 AS turn FROM sample_collectors WHERE {ASCII_LOWER_SQL.format(c='status')} = 'active'),
due AS (
  SELECT id, ROW_NUMBER() OVER (PARTITION BY collection_date ORDER BY trim(pincode, ' ') NULLS LAST, id) - 1 AS i,
         COUNT(*) OVER (PARTITION BY collection_date) AS n
  FROM collection_tasks WHERE {ASCII_LOWER_SQL.format(c='status')} = 'assigned' AND collection_date IS NOT NULL
),
dealt AS (SELECT due.id, crew.id AS cid, crew.name AS cname FROM due JOIN crew ON crew.turn = (due.i * (SELECT COUNT(*) FROM crew)) // due.n)
SELECT t.id, t.lead_id, t.pincode, t.collection_date, t.status, CASE WHEN d.id IS NULL THEN t.collector_id ELSE d.cid END AS collector_id,
       CASE WHEN d.id IS NULL THEN t.collector_name ELSE d.cname END AS collector_name
FROM collection_tasks t LEFT JOIN dealt d ON d.id = t.id
"""
