"""Typing of staged text: dates, integers, doubles and cut strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that mean "no value" in a delivered extract.
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Date formats accepted in extracts, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "dd-MM-yyyy")

DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_if_token(col) -> Column:
    """Empty fields and NA-like tokens become NULL."""
    c = _c(col)
    return F.when((c == "") | c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def parse_date(col, formats=DATE_FORMATS) -> Column:
    """Text to date by the first matching format; NULL when none matches (see ``bad_date``)."""
    c = _c(col)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def bad_date(col, formats=DATE_FORMATS) -> Column:
    """True for a non-NULL text that is no calendar day in any accepted format."""
    return _c(col).isNotNull() & parse_date(col, formats).isNull()


def _as_decimal(col) -> Column:
    return _c(col).try_cast("decimal(38,10)")


def to_integer(col, dtype: str = "bigint") -> Column:
    """Text to an integer type. ``44.0`` is accepted and halves round to even."""
    return F.bround(_as_decimal(col), 0).try_cast(dtype)


def to_double(col) -> Column:
    """Text to double; NULL for anything but a decimal number, such as ``Infinity`` or ``12d``."""
    c = _c(col)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def bad_number(col, dtype: str) -> Column:
    """True for a non-NULL text that does not type as ``dtype``."""
    c = _c(col)
    typed = to_double(c) if dtype == "double" else to_integer(c, dtype)
    return c.isNotNull() & typed.isNull()


def truncate_string(col, n: int) -> Column:
    """Cut text to its first ``n`` characters, as a varchar cast does on load."""
    return F.substring(_c(col), 1, n)
