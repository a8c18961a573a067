"""ledgerline: a Spark-native bank-ledger warehouse.

It ingests delimited extracts of postings, balance snapshots, accounts, currencies,
exchange rates and the chart of accounts, types and validates them, upserts them
into a layered Parquet warehouse with an audit log, and computes daily account
turnover and rolled-forward balances in each account's currency and in roubles.

Layout:
    functions/   column expressions (money rounding, parsing, signs)
    operators/   DataFrame -> DataFrame building blocks (dedup, legs, interval joins)
    sources/     readers and the warehouse storage layer
    plans/       the marts, loads and reports composed from the operators
    streaming/   Structured Streaming versions of the ingest and the marts
    jobs.py      one entry point per job, taking (spark, data_dir)
"""

__version__ = "0.1.0"
