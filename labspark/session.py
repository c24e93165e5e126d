"""Session-level helpers: the shared work folder taken from ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    Lineage cuts, stream checkpoints and published versions without an explicit destination
    all go below it. A local session without one gets a fresh folder of its own; on a
    cluster the setting is required, since a machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="labspark-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/labspark/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str = "cut") -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage in one job: later stages, retries after a lost executor, and every
    branch that reads the result see the same rows, even when ``df`` holds values that depend
    on partitioning (such as ``monotonically_increasing_id``).
    """
    spark = df.sparkSession
    path = new_work_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
