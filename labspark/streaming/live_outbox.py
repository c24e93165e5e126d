"""Outbound alert and push rows produced as leads and tasks arrive.

Both streams are stateless projections (the task stream joined to the static collectors),
unioned and appended to a Parquet folder through a checkpointed file sink, so each row is
delivered once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.operators.outbox import lead_alerts, task_push_rows
from labspark.schemas import TABLE_SCHEMAS
from labspark.session import new_work_folder
from labspark.sources.tables import load_table, stream_path

OUTBOX_SCHEMA = "kind STRING, source_id BIGINT, recipient STRING, title STRING, body STRING"


def outbox_stream(lead_stream: DataFrame, task_stream: DataFrame, collectors: DataFrame) -> DataFrame:
    """Alert rows for new leads with a creation time, push rows for manually assigned tasks."""
    alerts = lead_alerts(lead_stream.filter(F.col("created_at").isNotNull()))
    pushes = task_push_rows(task_stream, collectors)
    return alerts.unionByName(pushes)


def start_live_outbox(
    spark: SparkSession,
    leads_source: str,
    tasks_source: str,
    collectors: DataFrame,
    out: str,
    checkpoint: str,
):
    """Start both streams over Parquet folders; returns the query appending to ``out``."""
    leads = spark.readStream.schema(TABLE_SCHEMAS["leads"]).parquet(leads_source)
    tasks = spark.readStream.schema(TABLE_SCHEMAS["collection_tasks"]).parquet(tasks_source)
    return (
        outbox_stream(leads, tasks, collectors)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_live_outbox(
    spark: SparkSession,
    leads_source: str,
    tasks_source: str,
    collectors: DataFrame,
    work_root: str,
) -> DataFrame:
    """Run until all available rows are read; return everything in the outbox."""
    query = start_live_outbox(
        spark, leads_source, tasks_source, collectors, f"{work_root}/outbox",
        f"{work_root}/checkpoint",
    )
    query.awaitTermination()
    return spark.read.schema(OUTBOX_SCHEMA).parquet(f"{work_root}/outbox")


def live_outbox_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream that folder's leads and tasks against its collectors; return the outbox."""
    collectors = load_table(spark, folder, "sample_collectors")
    return run_live_outbox(
        spark, stream_path(folder, "leads"), stream_path(folder, "collection_tasks"), collectors,
        new_work_folder(spark, "live_outbox"),
    )


LIVE_OUTBOX_SQL = """
SELECT 'lead_alert' AS kind, id AS source_id, CAST(NULL AS VARCHAR) AS recipient,
       CAST(NULL AS VARCHAR) AS title,
       'New booking' || chr(10) || 'Name: ' || COALESCE(name, '') || chr(10) || 'Mobile: '
       || COALESCE(mobile_number, '') || chr(10) || 'Test: ' || COALESCE(test_name, '')
       || chr(10) || 'Location: ' || COALESCE(location, '') || chr(10) || 'Amount: '
       || CAST(CAST(COALESCE(amount, 0) AS DECIMAL(12,2)) AS VARCHAR) AS body
FROM leads WHERE created_at IS NOT NULL
UNION ALL
SELECT 'task_push', t.id, c.fcm_token, 'New Task Assigned',
       'Patient: ' || COALESCE(t.patient_name, '') || ' - ' || COALESCE(t.location, '')
FROM collection_tasks t JOIN sample_collectors c ON c.id = t.collector_id
WHERE t.collector_status = 'assigned' AND c.fcm_token IS NOT NULL AND c.fcm_token <> ''
"""
