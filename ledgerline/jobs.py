"""Entry points: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the ledger tables as ``<table>.parquet``. Jobs that
write (the marts, the loads) do so in a fresh warehouse under the session's shared
checkpoint folder and return what they wrote, read back. Report jobs return lazy plans.

The mart period is January 2018; the day parameters are the days the reports are run for.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.asof import latest_before
from ledgerline.operators.legs import posting_legs
from ledgerline.operators.versions import flatten_versions
from ledgerline.plans import accruals
from ledgerline.plans import balances as B
from ledgerline.plans import reports as R
from ledgerline.plans import turnover as T
from ledgerline.plans.pipeline import backfill_balances, first_open_day, refresh_balances, run_delivered_drops, run_pipeline, store_turnover
from ledgerline.plans.restatement import restate_marts
from ledgerline.schemas import ACCOUNT_BALANCE_F, ACCOUNT_TURNOVER_F, DETAIL_TABLES, DM
from ledgerline.session import apply_recommended_conf, cut_lineage
from ledgerline.sources.tables import LedgerTables, ledger_tables, read_table
from ledgerline.sources.warehouse import Warehouse, merge_rows

PERIOD_START = dt.date(2018, 1, 1)
PERIOD_END = dt.date(2018, 1, 31)
TURNOVER_DAY = dt.date(2018, 1, 15)
BALANCE_DAY = dt.date(2018, 1, 10)
LATEST_BEFORE_DAY = dt.date(2018, 1, 16)
AS_OF_DAY = dt.date(2018, 1, 20)
RESTATED_TURNOVER_FROM = dt.date(2017, 12, 28)
STORED_TURNOVER_DAYS = (dt.date(2017, 12, 28), dt.date(2018, 1, 5))
CORRESPONDENT_ACCOUNT = 36275


def _tables(spark: SparkSession, data_dir: str) -> LedgerTables:
    apply_recommended_conf(spark)
    return ledger_tables(spark, data_dir)


def january_turnover(t: LedgerTables, open_ended: bool = False) -> DataFrame:
    return T.turnover_range(t.postings, t.accounts, t.currencies, t.rates, PERIOD_START, PERIOD_END, open_ended)


def january_balances(t: LedgerTables, rate_date: str = "prior") -> DataFrame:
    """The whole balance mart after the January backfill (seed rows outside January included).

    The seed is read by several branches of the roll-forward plan, so it is materialized
    once in the shared checkpoint folder instead of being recomputed from the snapshots
    by each branch.
    """
    seed = cut_lineage(B.opening_balances(t.balances, t.accounts, t.currencies, t.rates))
    return B.balance_range(seed, january_turnover(t), t.accounts, t.currencies, t.rates,
                           PERIOD_START, PERIOD_END, rate_date)


# ---- postings -----------------------------------------------------------------------------

def posting_legs_job(spark, data_dir):
    t = _tables(spark, data_dir)
    return posting_legs(T.prepared_postings(t.postings)).drop("side")


def dedup_postings(spark, data_dir):
    return T.prepared_postings(_tables(spark, data_dir).postings)


def repeated_postings(spark, data_dir):
    from ledgerline.operators.dedup import repeated_rows
    return repeated_rows(_tables(spark, data_dir).postings.select(*T.POSTING_COLS), "copies")


def posting_daily_summary(spark, data_dir):
    return R.posting_daily_summary(_tables(spark, data_dir).postings)


def largest_postings(spark, data_dir):
    return R.largest_postings(_tables(spark, data_dir).postings, 100)


def orphan_posting_accounts(spark, data_dir):
    t = _tables(spark, data_dir)
    return R.orphan_posting_accounts(t.postings, t.accounts)


def account_activity_span(spark, data_dir):
    return R.account_activity_span(_tables(spark, data_dir).postings)


def dormant_accounts(spark, data_dir):
    t = _tables(spark, data_dir)
    return R.dormant_accounts(t.postings, t.accounts, PERIOD_START, PERIOD_END)


def cross_currency_postings(spark, data_dir):
    t = _tables(spark, data_dir)
    return R.cross_currency_postings(t.postings, t.accounts)


def unbalanced_postings(spark, data_dir):
    t = _tables(spark, data_dir)
    return R.unbalanced_postings(t.postings, t.accounts)


def approx_active_accounts(spark, data_dir):
    return R.approx_active_accounts(_tables(spark, data_dir).postings)


def approx_leg_amount_quantiles(spark, data_dir):
    return R.approx_leg_amount_quantiles(_tables(spark, data_dir).postings)


def approx_heavy_accounts(spark, data_dir):
    return R.heavy_accounts(_tables(spark, data_dir).postings, 0.01)


def sample_postings_for_audit(spark, data_dir):
    return R.audit_sample(_tables(spark, data_dir).postings, 0.01)


# ---- dimensions and checks ----------------------------------------------------------------

def accounts_in_force(spark, data_dir):
    return R.accounts_in_force(_tables(spark, data_dir).accounts, PERIOD_START, PERIOD_END)


def rate_calendar(spark, data_dir):
    t = _tables(spark, data_dir)
    return R.rate_calendar(t.currencies, t.rates, PERIOD_START, PERIOD_END)


def rate_moves(spark, data_dir):
    return R.rate_moves(_tables(spark, data_dir).rates, PERIOD_START, PERIOD_END)


def overlapping_versions(spark, data_dir):
    t = _tables(spark, data_dir)
    return R.overlapping_versions(t.accounts, t.currencies, t.rates, t.ledger_accounts)


def _detail_frames(spark, data_dir) -> dict:
    apply_recommended_conf(spark)
    return {spec.name: read_table(spark, data_dir, spec.name) for spec in DETAIL_TABLES}


def check_not_null(spark, data_dir):
    return R.check_not_null(_detail_frames(spark, data_dir))


def check_unique_keys(spark, data_dir):
    return R.check_unique_keys(_detail_frames(spark, data_dir))


def check_string_lengths(spark, data_dir):
    return R.check_string_lengths(_detail_frames(spark, data_dir))


# ---- turnover mart ------------------------------------------------------------------------

def daily_turnover(spark, data_dir):
    t = _tables(spark, data_dir)
    wh = Warehouse(spark)
    rows = T.daily_turnover(t.postings, t.accounts, t.currencies, t.rates, TURNOVER_DAY)
    store_turnover(wh, rows, TURNOVER_DAY, TURNOVER_DAY)
    return wh.read(ACCOUNT_TURNOVER_F).where(F.col("on_date") == F.lit(TURNOVER_DAY)).select(*T.TURNOVER_COLS)


def turnover_range(spark, data_dir):
    t = _tables(spark, data_dir)
    wh = Warehouse(spark)
    store_turnover(wh, january_turnover(t), PERIOD_START, PERIOD_END)
    return R.in_period(wh.read(ACCOUNT_TURNOVER_F), PERIOD_START, PERIOD_END).select(*T.TURNOVER_COLS)


def turnover_range_open_ended(spark, data_dir):
    return january_turnover(_tables(spark, data_dir), open_ended=True)


def turnover_range_any_period(spark, data_dir, start=dt.date(2017, 12, 1), end=PERIOD_END):
    """Turnover of every day of a period, written to a mart: late postings of earlier months count on their own day."""
    t = _tables(spark, data_dir)
    wh = Warehouse(spark)
    if start <= end:
        store_turnover(wh, T.turnover_range(t.postings, t.accounts, t.currencies, t.rates, start, end), start, end)
    return wh.read(ACCOUNT_TURNOVER_F).select(*T.TURNOVER_COLS)


def merge_turnover_mart(spark, data_dir):
    t = _tables(spark, data_dir)
    stored = read_table(spark, data_dir, "stored_turnover").select(*T.TURNOVER_COLS)
    source = T.turnover_range(t.postings, t.accounts, t.currencies, t.rates, RESTATED_TURNOVER_FROM, PERIOD_END)
    wh = Warehouse(spark)
    wh.overwrite_mart(merge_rows(stored, source, ["on_date", "account_rk"]), ACCOUNT_TURNOVER_F)
    return wh.read(ACCOUNT_TURNOVER_F).select(*T.TURNOVER_COLS)


def turnover_mart_diff(spark, data_dir):
    t = _tables(spark, data_dir)
    lo, hi = STORED_TURNOVER_DAYS
    fresh = T.turnover_range(t.postings, t.accounts, t.currencies, t.rates, lo, hi)
    stored = R.in_period(read_table(spark, data_dir, "stored_turnover"), lo, hi).select(*T.TURNOVER_COLS)
    return R.turnover_mart_diff(fresh, stored)


def account_month_turnover(spark, data_dir):
    return R.account_month_turnover(january_turnover(_tables(spark, data_dir)))


def top_accounts_by_turnover(spark, data_dir):
    return R.top_accounts_by_turnover(january_turnover(_tables(spark, data_dir)), 100)


def signed_daily_movement(spark, data_dir):
    t = _tables(spark, data_dir)
    return R.signed_daily_movement(january_turnover(t), t.accounts)


def branch_turnover(spark, data_dir):
    t = _tables(spark, data_dir)
    return R.branch_turnover(january_turnover(t), t.accounts)


def ledger_turnover(spark, data_dir):
    t = _tables(spark, data_dir)
    return R.ledger_turnover(january_turnover(t), t.accounts, t.ledger_accounts)


def ledger_rollup_turnover(spark, data_dir):
    t = _tables(spark, data_dir)
    return R.ledger_rollup_turnover(january_turnover(t), t.accounts)


def accounts_without_snapshot(spark, data_dir):
    t = _tables(spark, data_dir)
    return R.accounts_without_snapshot(january_turnover(t), t.balances, PERIOD_END)


def turnover_reconciliation(spark, data_dir):
    t = _tables(spark, data_dir)
    return R.turnover_reconciliation(spark, t.postings, january_turnover(t), PERIOD_START, PERIOD_END)


def turnover_leg_coverage(spark, data_dir):
    t = _tables(spark, data_dir)
    return R.turnover_leg_coverage(t.postings, t.accounts, t.currencies, t.rates)


def currency_turnover_by_day(spark, data_dir):
    t = _tables(spark, data_dir)
    return R.currency_turnover_by_day(t.postings, t.accounts, t.currencies, t.rates)


# ---- balance mart -------------------------------------------------------------------------

def opening_balances(spark, data_dir):
    t = _tables(spark, data_dir)
    wh = Warehouse(spark)
    seed = B.opening_balances(t.balances, t.accounts, t.currencies, t.rates)
    wh.create_table_as(seed, ACCOUNT_BALANCE_F)
    return wh.read(ACCOUNT_BALANCE_F).select(*B.BALANCE_COLS)


def daily_balance(spark, data_dir):
    t = _tables(spark, data_dir)
    wh = Warehouse(spark)
    wh.create_table_as(B.opening_balances(t.balances, t.accounts, t.currencies, t.rates), ACCOUNT_BALANCE_F)
    mart = wh.read(ACCOUNT_BALANCE_F)
    turn = T.daily_turnover(t.postings, t.accounts, t.currencies, t.rates, BALANCE_DAY)
    with wh.step(ACCOUNT_BALANCE_F.name, DM, BALANCE_DAY.isoformat()):
        rows = cut_lineage(B.daily_balance(mart, turn, t.accounts, t.currencies, t.rates, BALANCE_DAY))
        wh.upsert_mart(rows, ACCOUNT_BALANCE_F, ["on_date", "account_rk"])
    # The day's computed rows, now stored; a snapshot of that day whose account has no
    # earlier balance stays in the mart but is not a computed row.
    return rows.select(*B.BALANCE_COLS)


def balance_range(spark, data_dir):
    t = _tables(spark, data_dir)
    wh = Warehouse(spark)
    wh.create_table_as(B.opening_balances(t.balances, t.accounts, t.currencies, t.rates), ACCOUNT_BALANCE_F)
    backfill_balances(wh, t, january_turnover(t), PERIOD_START, PERIOD_END)
    return wh.read(ACCOUNT_BALANCE_F).select(*B.BALANCE_COLS)


def balance_mart_restatement(spark, data_dir):
    """Publish the January marts, then correct them by late postings and restated snapshots; list the changed balances."""
    t = _tables(spark, data_dir)
    wh = Warehouse(spark)
    store_turnover(wh, january_turnover(t), PERIOD_START, PERIOD_END)
    refresh_balances(wh, t, wh.read(ACCOUNT_TURNOVER_F), PERIOD_START, PERIOD_END)
    late = read_table(spark, data_dir, "late_postings").dropDuplicates(["posting_id"])
    return restate_marts(wh, t, late, read_table(spark, data_dir, "restated_balances"), PERIOD_START, PERIOD_END)


def balance_range_current_rate(spark, data_dir):
    return january_balances(_tables(spark, data_dir), rate_date="current")


def resume_balance_range(spark, data_dir):
    """Take over the mart of an interrupted backfill and finish it."""
    t = _tables(spark, data_dir)
    wh = Warehouse(spark)
    wh.create_table_as(read_table(spark, data_dir, "stored_balance").select(*B.BALANCE_COLS), ACCOUNT_BALANCE_F)
    return resume_balances(wh, t)


def resume_balances(wh: Warehouse, t: LedgerTables) -> DataFrame:
    """Redo the first January day that the log does not list as completed and continue to the end of the month.

    A mart that came without a log stopped on its latest day. Redoing a day that was complete writes the same rows,
    so restarting again changes nothing.
    """
    start = first_open_day(wh, ACCOUNT_BALANCE_F, PERIOD_START, PERIOD_END)
    if start is None:
        start = R.in_period(wh.read(ACCOUNT_BALANCE_F), PERIOD_START, PERIOD_END).agg(F.max("on_date")).first()[0] or PERIOD_START
    turn = T.turnover_range(t.postings, t.accounts, t.currencies, t.rates, start, PERIOD_END)
    backfill_balances(wh, t, turn, start, PERIOD_END)
    return wh.read(ACCOUNT_BALANCE_F).select(*B.BALANCE_COLS)


def latest_balance_before(spark, data_dir):
    t = _tables(spark, data_dir)
    snap = t.balances.dropDuplicates().select("account_rk", "on_date", "currency_rk", "balance_out")
    return latest_before(snap, "account_rk", "on_date", LATEST_BEFORE_DAY)


def active_overdrafts(spark, data_dir):
    t = _tables(spark, data_dir)
    return R.active_overdrafts(january_balances(t), t.accounts, PERIOD_START, PERIOD_END)


def currency_exposure(spark, data_dir):
    t = _tables(spark, data_dir)
    return R.currency_exposure(january_balances(t), t.accounts, PERIOD_START, PERIOD_END)


def ledger_balance_summary(spark, data_dir):
    t = _tables(spark, data_dir)
    return R.ledger_balance_summary(january_balances(t), t.accounts, PERIOD_START, PERIOD_END)


def balance_chain_breaks(spark, data_dir):
    t = _tables(spark, data_dir)
    return R.balance_chain_breaks(january_balances(t), t.accounts, PERIOD_START, PERIOD_END)


def balances_as_of(spark, data_dir):
    return R.balances_as_of(january_balances(_tables(spark, data_dir)), AS_OF_DAY)


def average_daily_balance(spark, data_dir):
    """January average, minimum and maximum closing balance per account."""
    t = _tables(spark, data_dir)
    return R.average_daily_balance(january_balances(t), t.accounts, PERIOD_START, PERIOD_END)


def fx_revaluation(spark, data_dir):
    """Daily rouble revaluation of foreign-currency balances over January."""
    t = _tables(spark, data_dir)
    return R.fx_revaluation(january_balances(t), t.accounts, t.rates, PERIOD_START, PERIOD_END)


def snapshot_reconciliation(spark, data_dir):
    t = _tables(spark, data_dir)
    return R.snapshot_reconciliation(t.balances, january_balances(t), PERIOD_START, PERIOD_END)


def account_statement(spark, data_dir):
    t = _tables(spark, data_dir)
    return R.account_statement(january_balances(t), january_turnover(t), CORRESPONDENT_ACCOUNT,
                               PERIOD_START, PERIOD_END)


def interest_accrual(spark, data_dir):
    """January interest per account on its daily closing balances."""
    t = _tables(spark, data_dir)
    january = R.in_period(january_balances(t), PERIOD_START, PERIOD_END)
    return accruals.interest_accrual(january, t.accounts, read_table(spark, data_dir, "interest_rates"))


def ledger_correspondence(spark, data_dir):
    """The monthly sheet of rouble turnover between ledger accounts."""
    t = _tables(spark, data_dir)
    return accruals.ledger_correspondence(t.postings, t.accounts, t.rates)


def flatten_dimension_versions(spark, data_dir):
    """The account, currency and rate histories with one version per day."""
    t = _tables(spark, data_dir)
    histories = [("md_account_d", t.accounts, "account_rk"), ("md_currency_d", t.currencies, "currency_rk"),
                 ("md_exchange_rate_d", t.rates, "currency_rk")]
    return reduce(DataFrame.unionByName, [
        flatten_versions(versions, key, ["data_actual_date"]).select(F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("id"),
                                                      "start_date", "end_date", "version_start")
        for name, versions, key in histories])


# ---- delivered extracts and the detail load ------------------------------------------------

def _lines(spark, data_dir) -> DataFrame:
    apply_recommended_conf(spark)
    return read_table(spark, data_dir, "extract_lines")


def ingest_extracts(spark, data_dir):
    """Decode, split and deduplicate every delivered file into the stage layer; return the staged records."""
    from ledgerline.sources.extracts import STAGED_SCHEMA, staged_records
    wh = Warehouse(spark)
    path = f"{wh.root}/stage/records"
    staged_records(_lines(spark, data_dir)).write.mode("append").partitionBy("table_name").parquet(path)
    staged = spark.read.schema(STAGED_SCHEMA).parquet(path)
    for spec in DETAIL_TABLES:
        fields = [F.col("fields")[c].alias(c) for c in spec.loaded_columns]
        wh.stage_append(staged.where(F.col("table_name") == spec.name).select(*fields), spec.name)
    return staged.select("file_path", "line_no", "drop_date", "table_name", "fields")


def decode_extract_files(spark, data_dir):
    from ledgerline.sources.extracts import file_report
    return file_report(_lines(spark, data_dir))


def extract_columns_report(spark, data_dir):
    from ledgerline.sources.extracts import header_columns
    return header_columns(_lines(spark, data_dir))


def validate_extracts(spark, data_dir):
    from ledgerline.plans.loads import validate
    from ledgerline.sources.extracts import staged_records
    return validate(cut_lineage(staged_records(_lines(spark, data_dir)), "records"))


def late_extract_postings(spark, data_dir):
    from ledgerline.functions.parsing import parse_date
    from ledgerline.sources.extracts import staged_records
    recs = staged_records(_lines(spark, data_dir)).where(F.col("table_name") == "ft_posting_f")
    r = recs.select("file_path", "line_no", parse_date(F.col("fields")["oper_date"]).alias("oper_date"), "drop_date")
    r = r.where(F.col("oper_date").isNotNull() & (F.col("oper_date") < F.date_sub("drop_date", 7)))
    return r.select("file_path", "line_no", "oper_date", "drop_date",
                    F.datediff("drop_date", "oper_date").cast("int").alias("days_late"))


def _load_one(spark, data_dir, table: str):
    from ledgerline.plans.loads import load_table, validate
    from ledgerline.schemas import DETAIL_BY_NAME
    from ledgerline.sources.extracts import staged_records
    spec = DETAIL_BY_NAME[table]
    recs = cut_lineage(staged_records(_lines(spark, data_dir)), "records")
    wh = Warehouse(spark)
    wh.truncate_reload(load_table(recs, validate(recs), spec), spec)
    return wh.read(spec)


def load_balances(spark, data_dir):
    return _load_one(spark, data_dir, "ft_balance_f")


def load_postings(spark, data_dir):
    return _load_one(spark, data_dir, "ft_posting_f")


def load_accounts(spark, data_dir):
    return _load_one(spark, data_dir, "md_account_d")


def load_currencies(spark, data_dir):
    return _load_one(spark, data_dir, "md_currency_d")


def load_exchange_rates(spark, data_dir):
    return _load_one(spark, data_dir, "md_exchange_rate_d")


def load_ledger_accounts(spark, data_dir):
    return _load_one(spark, data_dir, "md_ledger_account_s")


def load_detail_layer(spark, data_dir):
    """Drop-by-drop load into a fresh warehouse; returns the per-drop status rows from the audit log."""
    from ledgerline.plans.loads import status_from_log
    from ledgerline.plans.pipeline import load_detail_layer as run_load
    wh = Warehouse(spark)
    run_load(wh, _lines(spark, data_dir))
    return status_from_log(wh.audit())


def resume_detail_load(spark, data_dir):
    """Stop the load twice at different points, restart it each time, and return the final status rows."""
    from ledgerline.plans.loads import status_from_log
    from ledgerline.plans.pipeline import LoadInterrupted
    from ledgerline.plans.pipeline import load_detail_layer as run_load
    wh = Warehouse(spark)
    lines = _lines(spark, data_dir)
    stops = [("staged", 2), ("written", 3)]

    def stop_at(drop, point, _seen={}):
        n = _seen.setdefault("n", {})
        n[drop] = True
        if stops and point == stops[0][0] and len(n) == stops[0][1]:
            stops.pop(0)
            raise LoadInterrupted(f"stopped at {point} of {drop}")

    loaded = False
    while not loaded:
        try:
            run_load(wh, lines, stop_at)
            loaded = True
        except LoadInterrupted:
            continue
    return status_from_log(wh.audit())


def _scheduled_run(spark, data_dir, balances: bool):
    return run_pipeline(Warehouse(spark), _lines(spark, data_dir), PERIOD_START, PERIOD_END, balances=balances)


def scheduled_turnover_run(spark, data_dir):
    wh = _scheduled_run(spark, data_dir, balances=False)
    return R.in_period(wh.read(ACCOUNT_TURNOVER_F), PERIOD_START, PERIOD_END).select(*T.TURNOVER_COLS)


def scheduled_balance_run(spark, data_dir):
    wh = _scheduled_run(spark, data_dir, balances=True)
    return wh.read(ACCOUNT_BALANCE_F).select(*B.BALANCE_COLS)


def incremental_warehouse_run(spark, folder):
    """The daily job once per drop of a folder of delivered files; the turnover mart over all loaded postings."""
    apply_recommended_conf(spark)
    wh = run_delivered_drops(Warehouse(spark), folder, PERIOD_START, PERIOD_END, balances=False)
    return wh.read(ACCOUNT_TURNOVER_F).select(*T.TURNOVER_COLS)


def incremental_balance_run(spark, folder):
    """The same runs with balances: the mart after the last drop."""
    apply_recommended_conf(spark)
    wh = run_delivered_drops(Warehouse(spark), folder, PERIOD_START, PERIOD_END)
    return wh.read(ACCOUNT_BALANCE_F).select(*B.BALANCE_COLS)


def run_audit_log(spark, data_dir):
    from ledgerline.plans.pipeline import audit_rows
    wh = _scheduled_run(spark, data_dir, balances=True)
    return audit_rows(wh).select("table_name", "schema_name", "status", "drop_date", "on_date")


def run_daily_warehouse(spark, data_dir):
    """The whole daily job in a fresh warehouse; returns its audit log with clock columns."""
    from ledgerline.plans.pipeline import audit_rows
    wh = _scheduled_run(spark, data_dir, balances=True)
    return audit_rows(wh)


def form_101_trial_balance(spark, data_dir):
    """January trial balance per ledger account, written to the declared form-101 table."""
    from ledgerline.schemas import DM_F101_ROUND_F
    t = _tables(spark, data_dir)
    rows = R.form_101(january_balances(t), january_turnover(t), t.accounts, t.ledger_accounts, PERIOD_START, PERIOD_END)
    wh = Warehouse(spark)
    wh.create_table_as(rows, DM_F101_ROUND_F)
    return wh.read(DM_F101_ROUND_F)
