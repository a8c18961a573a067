"""The daily warehouse run: ingest and load the drops, then both marts, logging each step.

All pending drops are decoded, staged and validated in one pass, then applied one by one
in date order. A drop writes new versions of the detail tables it changes and publishes
them with one manifest write. A failure before that write leaves no trace in the detail
layer, so a stopped load can be restarted: drops the manifest lists as done are skipped,
and an interrupted drop is redone from scratch. Audit rows are derived from the manifest
after it is published; rows that a stopped run left unwritten are added by the next one.
The staged records of a loaded drop are removed, those of a rejected one stay for inspection.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date
from ledgerline.plans import balances as B
from ledgerline.plans import turnover as T
from ledgerline.plans.loads import status_message, typed_table, validate
from ledgerline.schemas import (
    ACCOUNT_BALANCE_F, ACCOUNT_TURNOVER_F, DETAIL_TABLES, DM, DS, FT_POSTING_F, LOG_STG, STAGE, STATUS_FAILURE,
    STATUS_SUCCESS, TableSpec,
)
from ledgerline.session import cut_lineage
from ledgerline.sources import fs
from ledgerline.sources.extracts import STAGED_SCHEMA, drop_of, read_extract_files, staged_records
from ledgerline.sources.tables import LedgerTables
from ledgerline.sources.warehouse import Warehouse

MART_KEY = ["on_date", "account_rk"]


class LoadInterrupted(RuntimeError):
    """Raised by a ``stop_at`` hook to simulate a stop at a given point of the load."""


def _drops(lines: DataFrame) -> list[dt.date]:
    """The drop dates (a handful per delivery) in date order; a drop of header-only files counts too."""
    days = lines.select("file_path").distinct().select(drop_of(F.col("file_path")).alias("day")).distinct().collect()
    return sorted(r.day for r in days if r.day is not None)


def log_published(wh: Warehouse) -> None:
    """Write the audit rows of every published drop that has none yet."""
    for d in wh.manifest()["published"]:
        name = f"load-{d['drop']}"
        if not fs.exists(wh.spark, f"{wh.path(LOG_STG)}/{name}/_SUCCESS"):
            start, end = (dt.datetime.fromisoformat(d[k]) for k in ("start", "end"))
            wh.log_rows_as([(start, end, spec.name, DS, d["status"],
                             status_message(dt.date.fromisoformat(d["drop"]), d["rows"].get(spec.name, 0)))
                            for spec in DETAIL_TABLES], name)


@contextmanager
def _logged_failure(wh: Warehouse, drops: list[dt.date]):
    """Log one failure row per drop and table when the load breaks unexpectedly, and raise the error again."""
    start = dt.datetime.now()
    try:
        yield
    except LoadInterrupted:
        raise
    except Exception as exc:
        wh.log_rows([(start, dt.datetime.now(), spec.name, DS, STATUS_FAILURE, f"{drop} {exc}")
                     for drop in drops for spec in DETAIL_TABLES])
        raise


def load_detail_layer(wh: Warehouse, lines: DataFrame, stop_at=None) -> list[dict]:
    """Load every drop not yet done, in date order; returns the manifest's list of done drops.

    ``stop_at(drop, point)`` is called at 'staged', 'written' and 'published' and may
    raise ``LoadInterrupted`` to stop the run there.
    """
    wh.init()
    log_published(wh)
    done = {d["drop"] for d in wh.manifest()["published"]}
    drops = [d for d in _drops(lines) if d.isoformat() not in done]
    if not drops:
        return wh.manifest()["published"]
    stage_root = f"{wh.path('loads', STAGE)}/{uuid.uuid4().hex[:12]}"
    with _logged_failure(wh, drops):
        pending = lines.where(drop_of(F.col("file_path")).isin(drops))
        staged_records(pending).write.mode("errorifexists").partitionBy("drop_date", "table_name").parquet(stage_root)
        staged = wh.spark.read.schema(STAGED_SCHEMA).parquet(stage_root)
        counts: dict = {drop: {} for drop in drops}
        for r in staged.groupBy("drop_date", "table_name").agg(F.count(F.lit(1)).alias("n")).collect():
            counts[r["drop_date"]][r["table_name"]] = r["n"]
        rejected = {r[0] for r in validate(staged).select("drop_date").distinct().collect()}
    for drop in drops:
        started, versions = dt.datetime.now(), {}
        if stop_at:
            stop_at(drop, "staged")
        with _logged_failure(wh, [drop]):
            records = staged.where(F.col("drop_date") == F.lit(drop))
            for spec in DETAIL_TABLES if drop not in rejected else ():
                # Postings are replaced even by an empty delivery; an upsert of nothing changes nothing.
                if spec.name == FT_POSTING_F.name:
                    versions[spec.name] = wh.write_detail_version(typed_table(records, spec), spec)
                elif counts[drop].get(spec.name):
                    columns = [c for c in spec.loaded_columns if c not in spec.key]
                    versions[spec.name] = wh.upsert_detail(typed_table(records, spec), spec, columns)
            if stop_at:
                stop_at(drop, "written")
            wh.publish(versions, [{
                "drop": drop.isoformat(), "status": STATUS_FAILURE if drop in rejected else STATUS_SUCCESS,
                "start": started.isoformat(), "end": dt.datetime.now().isoformat(), "rows": counts[drop],
                "postings": versions.get(FT_POSTING_F.name)}])
        if drop not in rejected:
            fs.delete_own(wh.spark, f"{stage_root}/drop_date={drop}")
        if stop_at:
            stop_at(drop, "published")
        log_published(wh)
    return wh.manifest()["published"]


def posting_history(wh: Warehouse) -> DataFrame:
    """The postings of every loaded drop, equal rows included.

    Each drop replaces the posting table by a new version, and the manifest remembers them all.
    """
    versions = [d["postings"] for d in wh.manifest()["published"] if d.get("postings")]
    return wh.spark.read.schema(FT_POSTING_F.struct).parquet(*versions) if versions else wh.read(FT_POSTING_F)


def loaded_tables(wh: Warehouse) -> LedgerTables:
    r = wh.read
    specs = {s.name: s for s in DETAIL_TABLES}
    return LedgerTables(r(specs["ft_posting_f"]), r(specs["ft_balance_f"]), r(specs["md_account_d"]),
                        r(specs["md_currency_d"]), r(specs["md_exchange_rate_d"]), r(specs["md_ledger_account_s"]))


@contextmanager
def _logged_days(wh: Warehouse, spec: TableSpec, start, end):
    """Log one row per day of a mart's period when the step ends; a failure fails the whole period."""
    first, last = as_date(start), as_date(end)
    days = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    started = dt.datetime.now()
    try:
        yield
    except Exception as exc:
        wh.log_rows([(started, dt.datetime.now(), spec.name, DM, STATUS_FAILURE, f"{d} {exc}") for d in days])
        raise
    wh.log_rows([(started, dt.datetime.now(), spec.name, DM, STATUS_SUCCESS, d.isoformat()) for d in days])


def store_turnover(wh: Warehouse, rows: DataFrame, start, end) -> None:
    """Upsert a period's turnover into the mart."""
    with _logged_days(wh, ACCOUNT_TURNOVER_F, start, end):
        wh.upsert_mart(rows, ACCOUNT_TURNOVER_F, MART_KEY)


def store_balances(wh: Warehouse, rows: DataFrame, start, end) -> None:
    """Upsert balance rows into the mart, rewriting only their days."""
    with _logged_days(wh, ACCOUNT_BALANCE_F, start, end):
        wh.upsert_mart(rows, ACCOUNT_BALANCE_F, MART_KEY)


def backfill_balances(wh: Warehouse, t: LedgerTables, turnover: DataFrame, start, end, rate_date: str = "prior") -> None:
    """Roll the stored balances forward over ``[start, end]``. Only days of the period are written."""
    with _logged_days(wh, ACCOUNT_BALANCE_F, start, end):
        mart = wh.read(ACCOUNT_BALANCE_F)
        B.assert_unique_keys(mart, MART_KEY, ACCOUNT_BALANCE_F.name)
        rows = B.roll_forward(mart, turnover, t.accounts, t.currencies, t.rates, start, end, rate_date)
        wh.upsert_mart(rows, ACCOUNT_BALANCE_F, MART_KEY)


def first_open_day(wh: Warehouse, spec: TableSpec, start, end) -> dt.date | None:
    """The first day of ``[start, end]`` that the log does not list as completed for a mart; None if it lists no day.

    A mart may hold rows of later days, such as loaded snapshots, so its latest date does not tell where a run stopped.
    """
    done = wh.audit().where((F.col("table_name") == spec.name) & (F.col("schema_name") == DM) & (F.col("status") == STATUS_SUCCESS))
    days = {r[0] for r in done.select("message").distinct().collect()}
    period = [as_date(start) + dt.timedelta(n) for n in range((as_date(end) - as_date(start)).days + 1)]
    return next((day for day in period if day.isoformat() not in days), as_date(end)) if days else None


def refresh_balances(wh: Warehouse, t: LedgerTables, turnover: DataFrame, start, end) -> None:
    """Make the balance mart what a fresh build from the loaded snapshots gives, writing only days that differ.

    So a restated snapshot or a corrected account version reaches every balance rolled forward from it.
    """
    with _logged_days(wh, ACCOUNT_BALANCE_F, start, end):
        seed = cut_lineage(B.opening_balances(t.balances, t.accounts, t.currencies, t.rates), "balance-seed")
        wh.replace_changed_days(B.balance_range(seed, turnover, t.accounts, t.currencies, t.rates, start, end), ACCOUNT_BALANCE_F)


def run_pipeline(wh: Warehouse, lines: DataFrame, start, end, reset: bool = False, balances: bool = True,
                 all_postings: bool = False) -> Warehouse:
    """Extracts to both marts: load all new drops, backfill turnover, and bring balances up to date.

    The turnover counts the latest loaded drop's postings or, with ``all_postings``, those of every loaded drop. Then
    one run per drop gives the same marts as one run over all drops, as long as dimensions don't change in between.
    Running it again on one warehouse loads only new drops and gives the same marts. ``reset`` empties it first.
    """
    if reset:
        wh.reset()
    load_detail_layer(wh, lines)
    t = loaded_tables(wh)
    postings = posting_history(wh) if all_postings else t.postings
    store_turnover(wh, T.turnover(postings, t.accounts, t.currencies, t.rates, start, end, dedup=False), start, end)
    if balances:
        refresh_balances(wh, t, wh.read(ACCOUNT_TURNOVER_F), start, end)
    return wh


def run_delivered_drops(wh: Warehouse, folder: str, start, end, balances: bool = True) -> Warehouse:
    """One run per drop of ``folder`` (``YYYYMMDD/BRANCH/<table>.csv``), in date order, on a lasting warehouse.

    The marts then cover the postings of every loaded drop. A drop already loaded changes nothing.
    """
    for drop in fs.list_names(wh.spark, folder):
        if re.fullmatch("[0-9]{8}", drop):
            run_pipeline(wh, read_extract_files(wh.spark, f"{folder}/{drop}"), start, end, balances=balances, all_postings=True)
    return wh


def audit_rows(wh: Warehouse) -> DataFrame:
    """The run's audit log with the drop date of load rows and the business date of mart rows."""
    log = wh.audit()
    drop = F.to_date(F.regexp_extract("message", r"drop_date=([0-9-]+)", 1))
    day = F.when(F.col("schema_name") == DM, F.try_to_date(F.regexp_extract("message", r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)))
    return log.select("table_name", "schema_name", "status",
                      F.when(F.col("schema_name") == DS, drop).alias("drop_date"), day.alias("on_date"),
                      "start_etl", "end_etl", "message")
