"""Typed scans of the back-office tables.

Every table is read with its fixed schema (``labspark.schemas``). A stored value that does
not fit its declared type becomes NULL through ``try_cast`` rather than failing the job, a
missing column reads as NULL, and extra columns are dropped. The projection stays a plain
``select`` over the scan, so column pruning and filter pushdown still reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.schemas import TABLE_SCHEMAS


def conform(raw: DataFrame, name: str) -> DataFrame:
    """Project ``raw`` onto the fixed schema of table ``name``."""
    schema = TABLE_SCHEMAS[name]
    present = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType:
            cols.append(F.col(field.name))
        elif present[field.name].typeName() in ("string", "binary"):
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            # Numbers and dates go through text so an out-of-range value becomes NULL too.
            cols.append(
                F.col(field.name).cast("string").try_cast(field.dataType).alias(field.name)
            )
    return raw.select(*cols)


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def stream_path(folder: str, name: str) -> str:
    """The Parquet table ``name`` in ``folder`` as a stream source.

    A stream opens a folder or a pattern, never one file; this pattern matches the table
    whether it is a single file or a folder of many.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def load_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of table ``name`` stored as ``{folder}/{name}.{fmt}`` (Parquet, JSON or CSV)."""
    path = table_path(folder, name, fmt)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return conform(reader.load(path), name)


def load_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, folder, n) for n in names]
