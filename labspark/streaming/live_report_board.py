"""The report board kept current as report rows arrive.

Report rows stream in against a static leads table. Each micro-batch joins its new rows to
their leads (reports of unknown leads are left out) and adds them to the
published board (a replayed batch adds nothing). The current board is every row added plus one placeholder row for each lead that has no report
yet, so publishing costs the new reports only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.operators.boards import report_board
from labspark.schemas import TABLE_SCHEMAS
from labspark.session import new_work_folder
from labspark.sources.store import compact, read_table, save
from labspark.sources.tables import load_table, stream_path

VIEW = "report_board"


def _placeholders(leads: DataFrame) -> DataFrame:
    empty = leads.sparkSession.createDataFrame([], TABLE_SCHEMAS["reports"])
    return report_board(leads, empty)


def _fold(leads: DataFrame, view_root: str):
    def fold(new_reports: DataFrame, batch_id: int) -> None:
        # Rows are sorted when the board is read, not in every batch.
        added = report_board(leads, new_reports).filter(F.col("report_id").isNotNull())
        save(added, view_root, VIEW, f"{batch_id:012d}", replay=True)

    return fold


def start_live_report_board(
    spark: SparkSession,
    leads: DataFrame,
    source: str,
    view_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
):
    """Start the stream over Parquet report files at ``source``; returns the query."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["reports"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.parquet(source)
        .writeStream.foreachBatch(_fold(leads, view_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_board(spark: SparkSession, leads: DataFrame, view_root: str) -> DataFrame:
    """Every published report row, plus a placeholder for each lead without one, id descending."""
    placeholders = _placeholders(leads)
    rows = read_table(spark, view_root, VIEW)
    if rows is None:
        return placeholders.orderBy(F.desc("id"))
    have = rows.select(F.col("id").alias("_have"))
    waiting = placeholders.join(have, placeholders["id"] == have["_have"], "left_anti")
    return rows.unionByName(waiting).orderBy(F.desc("id"))


def compact_board(spark: SparkSession, view_root: str) -> str | None:
    """Gather the committed report rows into one compaction so reads skip the batch folders.

    Each report row is kept once, keyed by its report id.
    """
    return compact(spark, view_root, VIEW, lambda rows: rows.dropDuplicates(["report_id"]))


def run_live_report_board(
    spark: SparkSession,
    leads: DataFrame,
    source: str,
    work_root: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run until all available report rows are read; return the current board."""
    query = start_live_report_board(
        spark, leads, source, f"{work_root}/view", f"{work_root}/checkpoint", files_per_batch
    )
    query.awaitTermination()
    return current_board(spark, leads, f"{work_root}/view")


def live_report_board_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``{folder}/reports.parquet`` against that folder's leads; return the board."""
    leads = load_table(spark, folder, "leads")
    return run_live_report_board(spark, leads, stream_path(folder, "reports"), new_work_folder(spark, VIEW))


LIVE_REPORT_BOARD_SQL = """
SELECT l.id, l.name, l.mobile_number AS mobile, l.test_name AS test, l.amount, r.id AS report_id,
       r.report_file, COALESCE(NULLIF(r.report_status, ''), 'Pending') AS report_status
FROM leads l LEFT JOIN reports r ON r.lead_id = l.id
ORDER BY l.id DESC
"""
