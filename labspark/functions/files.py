"""File path helpers for uploaded reports and prescriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: Column) -> Column:
    """Last segment of a path after either kind of slash."""
    return F.regexp_extract(path, r"([^/\\]*)$", 1)


def file_kind(path: Column) -> Column:
    """``pdf``, ``image`` (jpg, jpeg, png) or ``other`` from the lower-cased extension."""
    name = file_name(path)
    ext = F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))
    return (
        F.when(ext == "pdf", "pdf")
        .when(ext.isin("jpg", "jpeg", "png"), "image")
        .otherwise("other")
    )
