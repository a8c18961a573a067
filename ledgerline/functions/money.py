"""Money arithmetic: the double-to-decimal rounding of the marts, signs and currency conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import ACTIVE_CHAR_TYPE


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_money(col, precision: int = 23, scale: int = 8) -> Column:
    """Double to ``decimal(precision, scale)`` the way the ledger database stores it.

    The double is first rounded to 15 significant digits, then to ``scale`` decimals,
    halves away from zero. A value with more than ``precision - scale`` integer digits is
    an overflow error. NULL stays NULL (the guard matters: formatting NULL gives 'null').
    Whole cents below 10^13 have at most 15 digits, so they skip the rounding, which is slow.
    """
    c, money = _c(col), f"decimal({precision},{scale})"
    cents = (F.abs(c) < 1e13) & (F.rint(c * 100) / 100 == c)
    return F.when(cents, c.cast("double").cast(money)).when(c.isNotNull(), F.format_string("%.14e", c).cast(money))


def zero_if_null(col) -> Column:
    """Missing turnover counts as zero."""
    return F.coalesce(_c(col), F.lit(0))


def to_base_currency(amount, rate) -> Column:
    """Amount in roubles: ``amount * rate``, a missing or NULL rate counting as 1."""
    return _c(amount) * F.coalesce(_c(rate), F.lit(1.0))


def sign_of(char_type) -> Column:
    """+1 for an active account (Cyrillic А), -1 for every other type, Latin A included."""
    return F.when(_c(char_type) == F.lit(ACTIVE_CHAR_TYPE), F.lit(1)).otherwise(F.lit(-1))


def signed_balance(char_type, prior, debit, credit) -> Column:
    """Active: ``prior + debit - credit``; anything else: ``prior - debit + credit``."""
    return _c(prior) + sign_of(char_type) * (_c(debit) - _c(credit))
