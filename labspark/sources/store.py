"""Versioned tables on plain Parquet folders, with one layout for rewrites and appends.

``{root}/{table}/whole={version}`` holds a table as it was written at a version, and
``{root}/{table}/added={version}`` rows added to it. The current table is the newest whole version
and everything added after it. Versions are ordered as text, so use names that sort in the order of
use, such as timestamps or padded numbers, and a new one for every batch.

Each try writes a folder of its own below these, complete when Spark's commit marker is there; an
interrupted try is never read. Tables that must change together are written as joint tries, which
count only once the marker of their run is there. Nothing is deleted or overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Folder of the markers of joint runs.
JOINT = "joint_runs"


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    return sorted(s.getPath().getName() for s in files.listStatus(folder) if s.isDirectory())


def _written(spark: SparkSession, path: str) -> bool:
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def _complete(spark: SparkSession, root: str, table: str, version: str) -> str | None:
    """The complete try of ``version`` (``whole=...`` or ``added=...``), if there is one."""
    for name in _folders(spark, f"{root}/{table}/{version}"):
        path = f"{root}/{table}/{version}/{name}"
        if _written(spark, path) and (not name.startswith("joint-") or _written(spark, f"{root}/{JOINT}/{name}")):
            return path
    return None


def _digest(df: DataFrame) -> tuple:
    """Row count and an order-free checksum of all rows."""
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def _check_newest(spark: SparkSession, root: str, table: str, version: str) -> None:
    """Refuse a version that readers would never see, as a later whole one hides it."""
    newest = _newest_whole(spark, root, table)
    if newest and newest[0] >= version:
        raise ValueError(f"{table} was written whole at version {newest[0]}; use a later one than {version}")


def save(
    df: DataFrame, root: str, table: str, version: str, whole: bool = False, replay: bool = False
) -> DataFrame:
    """Store ``df`` as the whole of ``table`` at ``version``, or as rows added to it; read it back.

    A rerun with the same rows adds nothing. Other rows under a version that is already taken are
    refused with a ``ValueError``, unless ``replay`` says that the version can only be this batch again. So are
    versions not later than the newest whole one, whose rows would never be read.
    """
    spark = df.sparkSession
    name = f"{'whole' if whole else 'added'}={version}"
    done = _complete(spark, root, table, name)
    if done is None:
        _check_newest(spark, root, table, version)
        done = f"{root}/{table}/{name}/try-{uuid.uuid4().hex[:12]}"
        df.write.parquet(done)
    elif not replay and _digest(df) != _digest(spark.read.parquet(done).select(*df.columns)):
        raise ValueError(f"version {version} of {table} already holds other rows")
    return spark.read.parquet(done)


def save_together(tables: Mapping[str, DataFrame], root: str, version: str) -> dict[str, DataFrame]:
    """Store several whole tables at one version, which readers see all at once or not at all; read them back.

    A rerun with the same rows adds nothing; other rows under that version are refused, as are versions that a later
    one would hide.
    """
    spark = next(iter(tables.values())).sparkSession
    done = {table: _complete(spark, root, table, f"whole={version}") for table in tables}
    if all(done.values()):
        return {table: save(df, root, table, version, whole=True) for table, df in tables.items()}
    for table in tables:
        _check_newest(spark, root, table, version)
    run = f"joint-{uuid.uuid4().hex[:12]}"
    paths = {table: f"{root}/{table}/whole={version}/{run}" for table in tables}
    for table, df in tables.items():
        df.write.parquet(paths[table])
    spark.range(1).write.parquet(f"{root}/{JOINT}/{run}")
    return {table: spark.read.parquet(path) for table, path in paths.items()}


def _newest_whole(spark: SparkSession, root: str, table: str) -> tuple[str, str] | None:
    """The newest complete whole version and its folder."""
    for name in reversed(_folders(spark, f"{root}/{table}")):
        if name.startswith("whole=") and (path := _complete(spark, root, table, name)):
            return name.removeprefix("whole="), path
    return None


def _versions(spark: SparkSession, root: str, table: str) -> tuple[tuple[str, str] | None, list[tuple[str, str]]]:
    """The newest whole version and those added after it, each with its folder; older ones aren't opened."""
    newest = _newest_whole(spark, root, table)
    later = (n.removeprefix("added=") for n in _folders(spark, f"{root}/{table}") if n.startswith("added="))
    added = [v for v in later if newest is None or v > newest[0]]
    return newest, [(v, path) for v in added if (path := _complete(spark, root, table, f"added={v}"))]


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The current rows of ``table``; None if nothing was ever stored."""
    newest, added = _versions(spark, root, table)
    parts = [spark.read.parquet(newest[1])] if newest else []
    if added:
        parts.append(spark.read.parquet(*(path for _, path in added)))
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)


def read_version(spark: SparkSession, root: str, table: str, version: str) -> DataFrame:
    """``table`` as it was written whole at ``version``."""
    path = _complete(spark, root, table, f"whole={version}")
    if path is None:
        raise FileNotFoundError(f"no complete version {version} of {table} under {root}")
    return spark.read.parquet(path)


def compact(spark: SparkSession, root: str, table: str, fold: Callable[[DataFrame], DataFrame]) -> str | None:
    """Write ``fold`` of the current table as its whole version, so readers open one folder; return the version.

    ``fold`` must give the same rows when added rows are seen twice, since rows added meanwhile may be
    folded and then read again. None if there is nothing to fold.
    """
    newest, added = _versions(spark, root, table)
    if not added:
        return newest[0] if newest else None
    version = max(added)[0]
    save(fold(read_table(spark, root, table)), root, table, version, whole=True, replay=True)
    return version


def export_records(df: DataFrame, folder: str) -> str:
    """Export ``df`` as JSON records, one per line, writing NULLs explicitly as ``null``."""
    df.write.option("ignoreNullFields", "false").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").json(folder)
    return folder
