"""Display codes and running numbers: collector codes, report numbers, invoice numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of collector display codes and lab report numbers on the printed forms.
CODE_PREFIX = "RPID"


def padded(prefix: str | Column, n: Column, width: int) -> Column:
    """``prefix`` followed by ``n`` zero-padded to at least ``width`` digits, never cut.

    ``format_string`` is used because ``lpad`` truncates longer numbers. NULL ``n`` gives NULL.
    """
    p = prefix if isinstance(prefix, Column) else F.lit(prefix)
    return F.when(n.isNotNull(), F.concat(p, F.format_string(f"%0{width}d", n.cast("long"))))


def collector_code(collector_id: Column, prefix: str = CODE_PREFIX) -> Column:
    """Display code of a collector: the prefix and the id padded to three digits."""
    return padded(prefix, collector_id, 3)


def parse_collector_code(code: Column, prefix: str = CODE_PREFIX) -> Column:
    """Id from a collector code, or NULL.

    The code must start with exactly ``prefix`` (case matters); every occurrence of the prefix
    is removed and the rest read as a base-10 integer.
    """
    rest = F.replace(code, F.lit(prefix), F.lit(""))
    return F.when(code.startswith(prefix), rest.try_cast("long"))


def invoice_number(year: Column, n: Column, prefix: str) -> Column:
    """``{prefix}-{year}-{n}`` with ``n`` zero-padded to at least four digits."""
    return padded(F.concat(F.lit(prefix + "-"), year.cast("string"), F.lit("-")), n, 4)
