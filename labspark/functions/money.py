"""Money helpers. Amounts are DECIMAL(12,2); rounding is half-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labspark.schemas import MONEY


def to_money(c: Column) -> Column:
    """Parse text or numbers into DECIMAL(12,2); junk becomes NULL instead of failing."""
    return c.try_cast(MONEY)


def to_paise(amount: Column) -> Column:
    """Gateway amount: truncate toward zero to whole rupees, then times 100; NULL gives 0."""
    return F.coalesce(amount.cast("decimal(20,2)").cast("long") * F.lit(100), F.lit(0).cast("long"))


def suggested_incentive(salary: Column) -> Column:
    """Ten percent of salary, half-up to 2 places; nothing when salary is NULL or 0."""
    return F.when(
        F.coalesce(salary != 0, F.lit(False)),
        F.round(salary * F.lit(0.10).cast("decimal(3,2)"), 2).cast(MONEY),
    )
