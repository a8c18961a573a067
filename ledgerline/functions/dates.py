"""Calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def date_spine(start, end) -> Column:
    """Array of every day from ``start`` to ``end``, both inclusive; empty when start > end."""
    s, e = F.lit(as_date(start)), F.lit(as_date(end))
    return F.when(s <= e, F.sequence(s, e, F.expr("interval 1 day"))).otherwise(F.array().cast("array<date>"))


def date_to_text(col) -> Column:
    """Business date rendered for audit messages."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd")
