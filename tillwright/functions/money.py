"""Money arithmetic on DECIMAL(10,2) prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE = "decimal(10,2)"
TOTAL = "decimal(20,2)"


def line_amount(qty, price, dtype: str = LINE) -> Column:
    """``qty * price`` computed exactly in decimal and cast to the line type.

    Overflow raises under ANSI mode rather than wrapping.
    """
    q = F.col(qty) if isinstance(qty, str) else qty
    p = F.col(price) if isinstance(price, str) else price
    return (q.cast("decimal(10,0)") * p).cast(dtype)


def total(column) -> Column:
    """A money sum as DECIMAL(20,2)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.sum(c).cast(TOTAL)
