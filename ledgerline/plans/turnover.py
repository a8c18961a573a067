"""Daily account turnover: credit and debit totals per account and day, own currency and roubles.

Rule for a day D: each posting dated D gives a credit leg and a debit leg. A leg counts
once per combination of an account version, a currency version of that account's
currency and a rate version of that currency, all containing D (rate 1 when there is
none, a NULL rate counting as 1). Own-currency totals are summed then rounded to money;
rouble totals are rounded per leg, then summed exactly.

A period is one set computation: filter the posting dates once, generate both legs from
one scan, join the dimensions on each leg's own date and aggregate by (day, account).
No loop over days.

Plan shape at scale: postings are the only large input. The account dimension grows
with the data and is joined by a shuffle on ``account_rk``, unless its measured size allows
a broadcast. AQE splits the hot correspondent account's partition over several tasks; the
aggregate then combines each task's legs before one more, small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date
from ledgerline.functions.money import to_money
from ledgerline.operators.legs import posting_legs
from ledgerline.operators.versions import overlapping, valid_on
from ledgerline.schemas import MONEY

POSTING_COLS = ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"]
TURNOVER_COLS = ["on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]


def prepared_postings(postings: DataFrame, start=None, end=None, dedup: bool = True) -> DataFrame:
    """Postings of ``[start, end]`` (all dates when unbounded), exact repeats removed."""
    p = postings.select(*POSTING_COLS)
    if start is not None:
        p = p.where(F.col("oper_date") >= F.lit(as_date(start)))
    if end is not None:
        p = p.where(F.col("oper_date") <= F.lit(as_date(end)))
    return p.dropDuplicates() if dedup else p


def counted_legs(legs: DataFrame, accounts: DataFrame, currencies: DataFrame, rates: DataFrame,
                 start=None, end=None, open_ended: bool = False, day: str = "oper_date") -> DataFrame:
    """Legs joined to every containing account, currency and rate version (one row per combination).

    Adds ``acc_currency_rk``, ``acc_from`` and ``rate`` (1.0 when no rate version or a NULL rate).
    """
    acc = accounts.dropDuplicates().select(
        F.col("account_rk").alias("acc_rk"), F.col("data_actual_date").alias("acc_from"),
        F.col("data_actual_end_date").alias("acc_to"), F.col("currency_rk").alias("acc_currency_rk"))
    cur = currencies.dropDuplicates().select(
        F.col("currency_rk").alias("cur_rk"), F.col("data_actual_date").alias("cur_from"),
        F.col("data_actual_end_date").alias("cur_to"))
    rat = rates.dropDuplicates().select(
        F.col("currency_rk").alias("rate_rk"), F.col("data_actual_date").alias("rate_from"),
        F.col("data_actual_end_date").alias("rate_to"), F.col("reduced_cource").alias("rate_value"))
    if start is not None and end is not None:
        acc = overlapping(acc, "acc_from", "acc_to", as_date(start), as_date(end))
        cur = overlapping(cur, "cur_from", "cur_to", as_date(start), as_date(end), open_ended)
        rat = overlapping(rat, "rate_from", "rate_to", as_date(start), as_date(end), open_ended)
    d = F.col(day)
    j = legs.join(acc, (legs["account_rk"] == acc["acc_rk"]) & valid_on(d, acc["acc_from"], acc["acc_to"]))
    j = j.join(cur, (j["acc_currency_rk"] == cur["cur_rk"]) & valid_on(d, cur["cur_from"], cur["cur_to"], open_ended))
    j = j.join(rat, (j["acc_currency_rk"] == rat["rate_rk"]) & valid_on(d, rat["rate_from"], rat["rate_to"], open_ended),
               "left")
    return j.withColumn("rate", F.coalesce(F.col("rate_value"), F.lit(1.0)))


def leg_sums(legs: DataFrame, accounts: DataFrame, currencies: DataFrame, rates: DataFrame, start=None, end=None,
             open_ended: bool = False) -> DataFrame:
    """The four amounts per day and account, own-currency ones not yet rounded, so that sums of several parts can be added up."""
    counted = counted_legs(legs, accounts, currencies, rates, start, end, open_ended)
    return counted.groupBy(F.col("oper_date").alias("on_date"), "account_rk").agg(
        F.sum("credit_amount").alias("credit_amount"),
        F.sum(to_money(F.col("credit_amount") * F.col("rate"))).alias("credit_amount_rub"),
        F.sum("debet_amount").alias("debet_amount"),
        F.sum(to_money(F.col("debet_amount") * F.col("rate"))).alias("debet_amount_rub"))


def turnover_of_sums(sums: DataFrame) -> DataFrame:
    """Mart rows from ``leg_sums``: own-currency totals are rounded to money."""
    own = [to_money(c).alias(c) if c in ("credit_amount", "debet_amount") else F.col(c).cast(MONEY).alias(c) for c in TURNOVER_COLS[2:]]
    return sums.select("on_date", "account_rk", *own)


def turnover(postings: DataFrame, accounts: DataFrame, currencies: DataFrame, rates: DataFrame,
             start=None, end=None, open_ended: bool = False, dedup: bool = True) -> DataFrame:
    """Turnover rows for every posting date in ``[start, end]`` (every date when unbounded).

    ``dedup=False`` counts equal posting rows as they are (a loaded table may hold them).
    """
    return turnover_of_legs(posting_legs(prepared_postings(postings, start, end, dedup)), accounts, currencies, rates, start, end, open_ended)


def turnover_of_legs(legs: DataFrame, accounts: DataFrame, currencies: DataFrame, rates: DataFrame, start=None, end=None,
                     open_ended: bool = False) -> DataFrame:
    """Turnover rows of the given posting legs."""
    return turnover_of_sums(leg_sums(legs, accounts, currencies, rates, start, end, open_ended))


def daily_turnover(postings, accounts, currencies, rates, day, open_ended: bool = False) -> DataFrame:
    """Turnover of one day: the period rule with ``start = end = day``."""
    return turnover(postings, accounts, currencies, rates, day, day, open_ended)


def turnover_range(postings, accounts, currencies, rates, start, end, open_ended: bool = False) -> DataFrame:
    """Turnover of every day of ``[start, end]`` as one plan."""
    return turnover(postings, accounts, currencies, rates, start, end, open_ended)


def _turnover_sql(day_filter: str, open_ended: bool = False) -> str:
    def contains(v: str) -> str:
        if open_ended:
            return f"l.oper_date >= {v}.data_actual_date AND ({v}.data_actual_end_date IS NULL OR l.oper_date <= {v}.data_actual_end_date)"
        return f"l.oper_date BETWEEN {v}.data_actual_date AND {v}.data_actual_end_date"
    return f"""
WITH p AS (SELECT DISTINCT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
           FROM ft_posting_f WHERE {day_filter}),
legs AS (SELECT oper_date, credit_account_rk AS account_rk, credit_amount, 0.0::DOUBLE AS debet_amount FROM p
         UNION ALL
         SELECT oper_date, debet_account_rk AS account_rk, 0.0::DOUBLE AS credit_amount, debet_amount FROM p),
acc AS (SELECT DISTINCT * FROM md_account_d),
cur AS (SELECT DISTINCT * FROM md_currency_d),
rat AS (SELECT DISTINCT * FROM md_exchange_rate_d)
SELECT l.oper_date AS on_date, a.account_rk,
       CAST(sum(l.credit_amount) AS DECIMAL(23,8)) AS credit_amount,
       CAST(sum(CAST(l.credit_amount * coalesce(r.reduced_cource, 1) AS DECIMAL(23,8))) AS DECIMAL(23,8)) AS credit_amount_rub,
       CAST(sum(l.debet_amount) AS DECIMAL(23,8)) AS debet_amount,
       CAST(sum(CAST(l.debet_amount * coalesce(r.reduced_cource, 1) AS DECIMAL(23,8))) AS DECIMAL(23,8)) AS debet_amount_rub
FROM legs l
JOIN acc a ON l.account_rk = a.account_rk AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
JOIN cur c ON a.currency_rk = c.currency_rk AND {contains("c")}
LEFT JOIN rat r ON r.currency_rk = c.currency_rk AND {contains("r")}
GROUP BY 1, 2
"""


# Turnover of every January 2018 day, restated as one SQL aggregate (DuckDB).
JANUARY_TURNOVER_SQL = _turnover_sql("oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'")
# Turnover of every December 2017 and January 2018 day (DuckDB).
DEC_AND_JAN_TURNOVER_SQL = _turnover_sql("oper_date BETWEEN DATE '2017-12-01' AND DATE '2018-01-31'")
# Turnover of the single day 2018-01-15 (DuckDB).
TURNOVER_OF_JAN_15_SQL = _turnover_sql("oper_date = DATE '2018-01-15'")

# January turnover with NULL currency and rate version ends read as open (DuckDB).
JANUARY_TURNOVER_OPEN_ENDED_SQL = _turnover_sql("oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'", open_ended=True)

# Distinct posting rows, NULL equal to NULL.
DEDUP_POSTINGS_SQL = """
SELECT DISTINCT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM ft_posting_f"""

# The stored turnover mart after merging the turnover of 2017-12-28 to 2018-01-31 into it.
MERGE_TURNOVER_MART_SQL = f"""
WITH src AS ({_turnover_sql("oper_date BETWEEN DATE '2017-12-28' AND DATE '2018-01-31'")}),
st AS (SELECT on_date, account_rk, credit_amount, credit_amount_rub, debet_amount, debet_amount_rub FROM stored_turnover)
SELECT st.on_date, st.account_rk,
       CASE WHEN s.account_rk IS NULL THEN st.credit_amount ELSE s.credit_amount END AS credit_amount,
       CASE WHEN s.account_rk IS NULL THEN st.credit_amount_rub ELSE s.credit_amount_rub END AS credit_amount_rub,
       CASE WHEN s.account_rk IS NULL THEN st.debet_amount ELSE s.debet_amount END AS debet_amount,
       CASE WHEN s.account_rk IS NULL THEN st.debet_amount_rub ELSE s.debet_amount_rub END AS debet_amount_rub
FROM st LEFT JOIN src s ON s.on_date = st.on_date AND s.account_rk = st.account_rk
UNION ALL
SELECT s.* FROM src s
WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.on_date = s.on_date AND st.account_rk = s.account_rk)"""

# Turnover of the single day 2018-01-10, the day of the one-day balance step (DuckDB).
TURNOVER_OF_JAN_10_SQL = _turnover_sql("oper_date = DATE '2018-01-10'")
