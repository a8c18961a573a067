"""Correcting published marts: late postings and restated snapshots reach every balance that they touch.

Corrections are a small set next to the marts, so only what they touch is computed again: turnover of the accounts
and days that late postings name, then balances from each account's first affected day. Rows that come out equal are
not written, so days before the first change keep their files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.legs import posting_legs
from ledgerline.plans import balances as B
from ledgerline.plans import turnover as T
from ledgerline.plans.pipeline import MART_KEY, store_balances, store_turnover
from ledgerline.schemas import ACCOUNT_BALANCE_F, ACCOUNT_TURNOVER_F
from ledgerline.session import cut_lineage
from ledgerline.sources.tables import LedgerTables
from ledgerline.sources.warehouse import Warehouse

SNAPSHOT_COLS = ["on_date", "account_rk", "currency_rk", "balance_out"]
# Rouble values of two computations may differ in their last digits; a real change moves a balance by more.
TOLERANCE = 0.005


def differs(rows: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that ``stored`` lacks or holds with other values in ``columns`` (NULL equals NULL)."""
    old = stored.select(*[F.col(k).alias(f"_{k}") for k in MART_KEY], F.struct(*columns).alias("_old"))
    same_key = reduce(Column.__and__, [F.col(k) == F.col(f"_{k}") for k in MART_KEY])
    return rows.join(old, same_key & F.struct(*[F.col(c) for c in columns]).eqNullSafe(F.col("_old")), "left_anti")


def restated_turnover(wh: Warehouse, t: LedgerTables, late: DataFrame, start, end) -> DataFrame:
    """Turnover rows of ``[start, end]`` that change once the ``late`` postings are counted too."""
    late = T.prepared_postings(late, start, end, dedup=False)
    touched = posting_legs(late).select("oper_date", "account_rk").distinct()
    legs = posting_legs(T.prepared_postings(t.postings, start, end).unionByName(late))
    rows = T.turnover_of_legs(legs.join(touched, ["oper_date", "account_rk"], "left_semi"), t.accounts, t.currencies, t.rates, start, end)
    return differs(rows, wh.read(ACCOUNT_TURNOVER_F), T.TURNOVER_COLS[2:])


def restate_marts(wh: Warehouse, t: LedgerTables, late: DataFrame, restated: DataFrame, start, end) -> DataFrame:
    """Bring the marts of ``[start, end]`` up to date with corrections and return every balance that changed.

    ``late`` holds postings that come on top of ``t.postings``, one per row. ``restated`` holds snapshots that replace
    or complete those of ``t.balances``, a NULL balance included. The result has one row per new or changed balance,
    with its old and new values. The same corrections applied again change nothing.
    """
    turnover = cut_lineage(restated_turnover(wh, t, late, start, end), "restated-turnover")
    store_turnover(wh, turnover, start, end)
    snapshots = t.balances.select(*SNAPSHOT_COLS).dropDuplicates()
    restated = restated.select(*SNAPSHOT_COLS).dropDuplicates()
    changes = turnover.select(*MART_KEY).unionByName(differs(restated, snapshots, ["balance_out"]).select(*MART_KEY))
    first = cut_lineage(changes.groupBy("account_rk").agg(F.min("on_date").alias("first_day")), "first-affected-days")

    def affected(rows: DataFrame) -> DataFrame:
        return rows.join(first.select("account_rk"), "account_rk", "left_semi")
    seed = B.opening_balances(affected(B.upsert_rows(snapshots, restated, MART_KEY)), t.accounts, t.currencies, t.rates)
    old = cut_lineage(affected(wh.read(ACCOUNT_BALANCE_F)), "old-balances")
    known = old.join(first, "account_rk").where(F.col("on_date") < F.col("first_day"))
    seed = seed.join(first, "account_rk").where(F.col("on_date") >= F.col("first_day"))
    base = cut_lineage(known.unionByName(seed), "known-balances")
    computed = B.roll_forward(base, affected(wh.read(ACCOUNT_TURNOVER_F)), affected(t.accounts), t.currencies, t.rates, start, end)
    later = base.where(F.col("on_date") >= F.col("first_day")).select(*B.BALANCE_COLS)
    new = cut_lineage(B.upsert_rows(later, computed, MART_KEY), "restated-balances")
    report = cut_lineage(balance_changes(old, new), "balance-changes")
    store_balances(wh, differs(new, old, B.BALANCE_COLS[2:]), start, end)
    return report


def balance_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Balances of ``new`` that ``old`` lacks ('new') or holds with another ``balance_out`` ('changed')."""
    old = old.select(*MART_KEY, F.col("balance_out").alias("old_balance_out"), F.col("balance_out_rub").alias("old_balance_out_rub"),
                     F.lit(True).alias("known"))
    both = new.withColumnsRenamed({"balance_out": "new_balance_out", "balance_out_rub": "new_balance_out_rub"}).join(old, MART_KEY, "left")
    moved = F.coalesce(F.abs(F.col("new_balance_out") - F.col("old_balance_out")) > TOLERANCE,
                       F.isnull("new_balance_out") != F.isnull("old_balance_out"))
    status = F.when(F.isnull("known"), "new").when(moved, "changed")
    return both.withColumn("status", status).where(F.isnotnull("status")).select(
        *MART_KEY, "status", "old_balance_out", "old_balance_out_rub", "new_balance_out", "new_balance_out_rub")
