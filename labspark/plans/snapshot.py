"""Snapshot load: typed read of every back-office table into a versioned snapshot.

Each table is read with its fixed schema (values that do not fit become NULL), rows with a
NULL id are quarantined as they came instead of loaded, and each table is stored whole at the
version. The counts of all tables are stored last: they mark the version as complete, and
``read_snapshot`` opens no other. A rerun after a stop reuses the complete tables of that version and
writes only what is missing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.schemas import SNAPSHOT_TABLES
from labspark.session import new_work_folder
from labspark.sources.store import read_version, save
from labspark.sources.tables import conform, table_path

SNAPSHOTS = "snapshots"


def _load_one(spark: SparkSession, source: str, out: str, version: str, name: str) -> DataFrame:
    raw = spark.read.parquet(table_path(source, name))
    loaded = save(conform(raw, name).filter(F.col("id").isNotNull()), out, name, version, whole=True)
    number = F.col("id").cast("string").try_cast("bigint") if "id" in raw.columns else F.lit(None)
    held = save(raw.filter(number.isNull()), out, f"quarantine_{name}", version, whole=True)
    return loaded.agg(F.count(F.lit(1)).alias("row_count"), F.max("id").alias("max_id")).select(
        F.lit(name).alias("table_name"), "row_count", "max_id",
        held.select(F.count(F.lit(1))).scalar().alias("null_ids"),
    )


def snapshot_load(
    spark: SparkSession, source: str, out: str, version: str, names=SNAPSHOT_TABLES
) -> DataFrame:
    """Publish every table of ``source`` at ``version``; one row of counts per table.

    The tables are independent, so their writes are submitted as concurrent Spark jobs
    from a few driver threads; each job is still spread over the executors.
    """
    with ThreadPoolExecutor(max_workers=min(len(names), 6)) as pool:
        stats = list(pool.map(lambda n: _load_one(spark, source, out, version, n), names))
    return save(reduce(DataFrame.unionByName, stats), out, SNAPSHOTS, version, whole=True)


def read_snapshot(spark: SparkSession, out: str, version: str, name: str) -> DataFrame:
    """Table ``name`` of a complete snapshot; fails while any of its tables is missing."""
    read_version(spark, out, SNAPSHOTS, version)
    return read_version(spark, out, name, version)


def snapshot_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``folder`` into a fresh snapshot below the shared checkpoint folder."""
    return snapshot_load(spark, folder, new_work_folder(spark, "snapshot"), "v1")


SNAPSHOT_LOAD_SQL = """
  SELECT 'leads' AS table_name, COUNT(*) FILTER (WHERE id IS NOT NULL) AS row_count,
         MAX(id) AS max_id, COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM leads
UNION ALL
  SELECT 'collection_tasks' AS table_name, COUNT(*) FILTER (WHERE id IS NOT NULL) AS row_count,
         MAX(id) AS max_id, COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM collection_tasks
UNION ALL
  SELECT 'tracking' AS table_name, COUNT(*) FILTER (WHERE id IS NOT NULL) AS row_count,
         MAX(id) AS max_id, COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM tracking
UNION ALL
  SELECT 'incentives' AS table_name, COUNT(*) FILTER (WHERE id IS NOT NULL) AS row_count,
         MAX(id) AS max_id, COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM incentives
UNION ALL
  SELECT 'reports' AS table_name, COUNT(*) FILTER (WHERE id IS NOT NULL) AS row_count,
         MAX(id) AS max_id, COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM reports
UNION ALL
  SELECT 'payments' AS table_name, COUNT(*) FILTER (WHERE id IS NOT NULL) AS row_count,
         MAX(id) AS max_id, COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM payments
UNION ALL
  SELECT 'bills' AS table_name, COUNT(*) FILTER (WHERE id IS NOT NULL) AS row_count,
         MAX(id) AS max_id, COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM bills
UNION ALL
  SELECT 'bill_items' AS table_name, COUNT(*) FILTER (WHERE id IS NOT NULL) AS row_count,
         MAX(id) AS max_id, COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM bill_items
UNION ALL
  SELECT 'sample_collectors' AS table_name, COUNT(*) FILTER (WHERE id IS NOT NULL) AS row_count,
         MAX(id) AS max_id, COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM sample_collectors
UNION ALL
  SELECT 'staff' AS table_name, COUNT(*) FILTER (WHERE id IS NOT NULL) AS row_count,
         MAX(id) AS max_id, COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM staff
UNION ALL
  SELECT 'users' AS table_name, COUNT(*) FILTER (WHERE id IS NOT NULL) AS row_count,
         MAX(id) AS max_id, COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM users
UNION ALL
  SELECT 'tests' AS table_name, COUNT(*) FILTER (WHERE id IS NOT NULL) AS row_count,
         MAX(id) AS max_id, COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM tests
"""
