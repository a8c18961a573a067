"""Interest on daily balances and the ledger correspondence sheet: reports that read versions at a day.

Both take the account version that starts latest on or before the day, else the earliest, and the ledger account
that prefixes its number. Versions are met by merging histories in date order, not by joining every earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import to_base_currency, to_money
from ledgerline.operators.asof import merge_asof
from ledgerline.operators.spread import spread_lookup
from ledgerline.operators.versions import lookup_segment
from ledgerline.plans.balances import JANUARY_BALANCES_SQL, rate_segments
from ledgerline.plans.reports import ledger_of
from ledgerline.plans.turnover import prepared_postings
from ledgerline.session import cut_lineage

SUM38 = "decimal(38,8)"


def interest_accrual(balances: DataFrame, accounts: DataFrame, interest_rates: DataFrame) -> DataFrame:
    """Interest per account and month on the closing ``balances`` (one row per account and day).

    A day's rate is that of the ledger account's schedule row starting latest on or before it; a NULL rate ends the
    earlier one. Each day adds ``balance * rate / 100 / 365``, unrounded; a NULL balance adds no day.
    """
    numbers = accounts.select("account_rk", "data_actual_date", "account_number").dropDuplicates()
    rows = balances.where(F.col("balance_out").isNotNull()).select("on_date", "account_rk", "balance_out", "balance_out_rub")
    rows = merge_asof(rows, numbers, "account_rk", "on_date", "data_actual_date", ["account_number"], or_first=True)
    rows = cut_lineage(rows.withColumn("ledger_account", ledger_of(F.col("account_number")).cast("bigint")), "ledger-balances")
    # A ledger account may hold most balances; its schedule is looked up once a day.
    days = rows.select("ledger_account", "on_date").distinct()
    schedule = interest_rates.select("ledger_account", "start_date", "annual_rate").dropDuplicates()
    rates = merge_asof(days, schedule, "ledger_account", "on_date", "start_date", ["annual_rate"])
    accrued = rows.join(rates.where(F.col("annual_rate").isNotNull()), ["ledger_account", "on_date"])

    def interest(balance: str):
        return F.sum(F.col(balance) * F.col("annual_rate") / 100 / 365)
    return accrued.groupBy("account_rk", F.trunc("on_date", "month").alias("month")).agg(
        F.count("*").alias("days"), interest("balance_out").alias("interest"), interest("balance_out_rub").alias("interest_rub"))


def ledger_correspondence(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Rouble turnover per month for every pair of debited and credited ledger accounts.

    A posting stays one row: both of its sides are looked up by account and day, so it counts in exactly one pair. A
    side without an account version has a NULL ledger account; without a rate containing the day its rate is 1.
    """
    # Repeated postings only make an account look busier here; they are dropped before anything is counted.
    sides = postings.select("oper_date", F.explode(F.array("debet_account_rk", "credit_account_rk")).alias("account_rk"))
    sides = sides.groupBy("account_rk", "oper_date").agg(F.count("*").alias("postings"))
    versions = accounts.select("account_rk", "data_actual_date", "account_number", "currency_rk").dropDuplicates()
    sides = merge_asof(sides, versions, "account_rk", "oper_date", "data_actual_date", ["account_number", "currency_rk"], or_first=True)
    sides = lookup_segment(sides, rate_segments(rates), "currency_rk", "currency_rk", "oper_date")
    sides = cut_lineage(sides.select("account_rk", "oper_date", "postings", ledger_of(F.col("account_number")).alias("ledger_account"),
                                     F.col("seg_reduced_cource").alias("rate")), "posting-sides")
    total = sides.agg(F.sum("postings")).first()[0] or 0
    p = prepared_postings(postings)
    for side in ("debet", "credit"):
        p = spread_lookup(p, sides, [f"{side}_account_rk", "oper_date"], ["account_rk", "oper_date"], "postings", total, f"{side}_")
        # A side that has been looked up goes on as its roubles and ledger account alone.
        p = p.withColumn(f"{side}_amount", to_base_currency(f"{side}_amount", f"{side}_rate")).drop(f"{side}_account_rk", f"{side}_rate")

    def roubles(side: str):
        return F.sum(to_money(f"{side}_amount")).cast(SUM38).alias(f"{side}_amount_rub")
    return p.groupBy(F.trunc("oper_date", "month").alias("month"), "debet_ledger_account", "credit_ledger_account").agg(
        F.count("*").alias("postings"), roubles("debet"), roubles("credit"))


# Interest on the January 2018 balances (DuckDB).
INTEREST_ACCRUAL_SQL = f"""
WITH bal AS (SELECT * FROM ({JANUARY_BALANCES_SQL}) WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31' AND balance_out IS NOT NULL),
numbered AS (
  SELECT b.*, TRY_CAST(substr(trim(coalesce(
           (SELECT arg_max(a.account_number, a.data_actual_date) FROM md_account_d a
            WHERE a.account_rk = b.account_rk AND a.data_actual_date <= b.on_date),
           (SELECT arg_min(a.account_number, a.data_actual_date) FROM md_account_d a WHERE a.account_rk = b.account_rk))), 1, 5) AS BIGINT) AS ledger_account
  FROM bal b),
schedule AS (
  SELECT ledger_account, start_date, annual_rate,
         lead(start_date, 1, DATE '9999-12-31') OVER (PARTITION BY ledger_account ORDER BY start_date) AS next_start
  FROM (SELECT DISTINCT * FROM interest_rates))
SELECT n.account_rk, CAST(date_trunc('month', n.on_date) AS DATE) AS month, count(*) AS days,
       sum(n.balance_out * s.annual_rate / 100 / 365) AS interest, sum(n.balance_out_rub * s.annual_rate / 100 / 365) AS interest_rub
FROM numbered n JOIN schedule s ON s.ledger_account = n.ledger_account AND n.on_date >= s.start_date AND n.on_date < s.next_start
WHERE s.annual_rate IS NOT NULL
GROUP BY 1, 2"""

# Rouble turnover per month and pair of ledger accounts (DuckDB).
LEDGER_CORRESPONDENCE_SQL = """
WITH p AS (SELECT DISTINCT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM ft_posting_f),
sides AS (SELECT debet_account_rk AS account_rk, oper_date FROM p UNION SELECT credit_account_rk, oper_date FROM p),
versions AS (
  SELECT s.account_rk, s.oper_date, a.account_number, a.currency_rk,
         row_number() OVER (PARTITION BY s.account_rk, s.oper_date
                            ORDER BY (a.data_actual_date <= s.oper_date) DESC,
                                     CASE WHEN a.data_actual_date <= s.oper_date THEN a.data_actual_date END DESC,
                                     a.data_actual_date ASC) AS place
  FROM sides s LEFT JOIN md_account_d a ON a.account_rk = s.account_rk),
rated AS (
  SELECT v.account_rk, v.oper_date, TRY_CAST(substr(trim(v.account_number), 1, 5) AS INT) AS ledger_account,
         coalesce((SELECT arg_max(coalesce(r.reduced_cource, 1), r.data_actual_date) FROM md_exchange_rate_d r
                   WHERE r.currency_rk = v.currency_rk AND v.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date), 1) AS rate
  FROM versions v WHERE v.place = 1)
SELECT CAST(date_trunc('month', p.oper_date) AS DATE) AS month, d.ledger_account AS debet_ledger_account,
       c.ledger_account AS credit_ledger_account, count(*) AS postings,
       sum(CAST(p.debet_amount * d.rate AS DECIMAL(23,8))) AS debet_amount_rub,
       sum(CAST(p.credit_amount * c.rate AS DECIMAL(23,8))) AS credit_amount_rub
FROM p
JOIN rated d ON d.account_rk = p.debet_account_rk AND d.oper_date = p.oper_date
JOIN rated c ON c.account_rk = p.credit_account_rk AND c.oper_date = p.oper_date
GROUP BY 1, 2, 3"""
