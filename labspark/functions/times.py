"""Time helpers for ``TIMESTAMP_NTZ`` values that hold UTC wall-clock times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(utc_ntz: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a UTC time stored without a zone.

    Built from the calendar day and clock fields, so the session time zone plays no part
    (casting to ``TIMESTAMP`` would read the value in that zone).
    """
    return (
        F.unix_date(F.to_date(utc_ntz)).cast("long") * 86400
        + F.hour(utc_ntz) * 3600
        + F.minute(utc_ntz) * 60
        + F.second(utc_ntz)
    )
