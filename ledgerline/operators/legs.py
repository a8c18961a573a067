"""The unpivot of a double-entry posting into its two legs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def posting_legs(postings: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Credit leg ``(credit_account_rk, credit_amount, 0)`` and debit leg ``(debet_account_rk, 0, debet_amount)``.

    Both legs come from one scan through ``inline`` of a two-element array, so the input
    is read once. A NULL amount stays NULL on its own side; the literal 0 is never NULL.
    """
    zero = F.lit(0.0).cast("double")
    legs = F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.col("credit_amount").cast("double").alias("credit_amount"),
                 zero.alias("debet_amount"), F.lit("credit").alias("side")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), zero.alias("credit_amount"),
                 F.col("debet_amount").cast("double").alias("debet_amount"), F.lit("debet").alias("side")),
    )
    return postings.select("oper_date", *extra, F.inline(legs))


# Both legs of every distinct posting, all dates (DuckDB).
POSTING_LEGS_SQL = """
WITH p AS (SELECT DISTINCT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM ft_posting_f)
SELECT oper_date, credit_account_rk AS account_rk, credit_amount, 0.0::DOUBLE AS debet_amount FROM p
UNION ALL
SELECT oper_date, debet_account_rk AS account_rk, 0.0::DOUBLE AS credit_amount, debet_amount FROM p"""
