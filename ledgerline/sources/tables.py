"""Reading the ledger tables from a folder of Parquet files (``<folder>/<table>.parquet``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, all columns; the scan prunes columns and pushes filters itself."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class LedgerTables:
    """The typed detail tables a mart job reads."""
    postings: DataFrame
    balances: DataFrame
    accounts: DataFrame
    currencies: DataFrame
    rates: DataFrame
    ledger_accounts: DataFrame | None = None


def ledger_tables(spark: SparkSession, data_dir: str) -> LedgerTables:
    def r(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)
    return LedgerTables(r("ft_posting_f"), r("ft_balance_f"), r("md_account_d"), r("md_currency_d"),
                        r("md_exchange_rate_d"), r("md_ledger_account_s"))
