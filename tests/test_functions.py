"""Column expressions: money rounding, typing of staged text, cuts."""

import decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.money import to_money
from ledgerline.functions.parsing import bad_date, parse_date, to_integer, truncate_string


def one(spark, expr, value, schema="v double"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


def test_money_keeps_15_significant_digits(spark):
    assert one(spark, to_money(F.col("v")), 123456789.12345678) == decimal.Decimal("123456789.12345700")


def test_whole_cents_are_stored_like_any_other_value(spark):
    values = [0.0, -0.0, 0.01, -0.29, 1.005, 94333.93, 4503599627370.49, -9999999999999.99, 1e13, 12345678901234.56, 0.1 + 0.2, 1.1 * 57.6002]
    formatted = F.format_string("%.14e", F.col("v")).cast("decimal(23,8)")
    df = spark.createDataFrame([(v,) for v in values], "v double").select(to_money("v").alias("a"), formatted.alias("b"))
    assert all(r.a == r.b for r in df.collect())


def test_money_null_stays_null(spark):
    assert one(spark, to_money(F.col("v")), None) is None


def test_money_overflow_is_an_error(spark):
    with pytest.raises(Exception):
        one(spark, to_money(F.col("v")), 1e15)


def test_rouble_legs_round_before_summing(spark):
    df = spark.createDataFrame([(4e-9,), (4e-9,), (4e-9,)], "v double")
    r = df.agg(to_money(F.sum("v")).alias("own"), F.sum(to_money(F.col("v"))).alias("rub")).first()
    assert r.own == decimal.Decimal("0.00000001")
    assert r.rub == 0


def test_dates_accept_listed_formats_only(spark):
    assert str(one(spark, parse_date(F.col("v")), "31.12.2017", "v string")) == "2017-12-31"
    assert one(spark, parse_date(F.col("v")), "2017-13-01", "v string") is None
    assert one(spark, bad_date(F.col("v")), "2017-13-01", "v string") is True
    assert one(spark, bad_date(F.col("v")), None, "v string") is False


def test_integers_accept_float_text_and_round_half_even(spark):
    assert one(spark, to_integer(F.col("v")), "44.0", "v string") == 44
    assert one(spark, to_integer(F.col("v")), "44.5", "v string") == 44
    assert one(spark, to_integer(F.col("v")), "45.5", "v string") == 46
    assert one(spark, to_integer(F.col("v")), "abc", "v string") is None


def test_cut_keeps_leading_zeros(spark):
    assert one(spark, truncate_string(F.col("v"), 3), "RUBLE", "v string") == "RUB"
    assert one(spark, truncate_string(F.col("v"), 3), "036", "v string") == "036"
