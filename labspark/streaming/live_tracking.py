"""Current state of every collection task, kept from the tracking event stream.

The stream keeps one state row per task (the highest event id seen, never expired, since a
task never closes for good) with a partial ``max_by`` aggregate in update mode: each
micro-batch emits only the tasks whose state changed, and ``foreachBatch`` adds those to
the published view (a replayed batch adds nothing).
The current view is the highest-id row per task over all added rows, so a late event with a
lower id never replaces a higher one, whatever the arrival order, and the view always equals
``latest_tracking`` over everything read so far. Publishing costs the changed tasks only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labspark.operators.collection import latest_tracking
from labspark.operators.keyed import latest_per_key
from labspark.schemas import TABLE_SCHEMAS
from labspark.session import new_work_folder
from labspark.sources.store import compact, read_table, save
from labspark.sources.tables import stream_path

VIEW = "live_tracking"


def _fold(view_root: str):
    def fold(updates: DataFrame, batch_id: int) -> None:
        save(updates, view_root, VIEW, f"{batch_id:012d}", replay=True)

    return fold


def start_live_tracking(
    spark: SparkSession,
    source: str,
    view_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the stream over the Parquet tracking files at ``source``; returns the query."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["tracking"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    events = reader.parquet(source)
    state = latest_tracking(events)
    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(_fold(view_root))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _fold_latest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, "task_id", "id", [c for c in rows.columns if c != "task_id"])


def current_view(spark: SparkSession, view_root: str) -> DataFrame:
    """The view after the latest committed batch: highest-id row per task over the newest
    compaction and the increments after it."""
    rows = read_table(spark, view_root, VIEW)
    if rows is None:
        return latest_tracking(spark.createDataFrame([], TABLE_SCHEMAS["tracking"]))
    return _fold_latest(rows)


def compact_view(spark: SparkSession, view_root: str) -> str | None:
    """Fold the committed increments so later reads start from one compaction.

    Returns the last batch covered, or None when there is nothing to fold. It may run beside
    the stream: a batch folded twice changes nothing, since the view keeps the highest id per
    task.
    """
    return compact(spark, view_root, VIEW, _fold_latest)


def run_live_tracking(
    spark: SparkSession,
    source: str,
    work_root: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the stream until all available events are read and return the current view."""
    query = start_live_tracking(
        spark, source, f"{work_root}/view", f"{work_root}/checkpoint", files_per_batch
    )
    query.awaitTermination()
    return current_view(spark, f"{work_root}/view")


def live_tracking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``{folder}/tracking.parquet`` into a fresh work folder and return the view."""
    return run_live_tracking(spark, stream_path(folder, "tracking"), new_work_folder(spark, VIEW))


LIVE_TRACKING_SQL = """
SELECT e.task_id, e.id, e.status, e.patient_name, e.mobile, e.location, e.tests, e.amount,
       e.reschedule_datetime, e.cancel_reason, e.created_at
FROM tracking e
JOIN (SELECT task_id, MAX(id) AS mid FROM tracking GROUP BY task_id) m ON e.id = m.mid
"""
