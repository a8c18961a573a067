"""Reference SQL (DuckDB dialect) of the jobs that have one, gathered by job name.

Each statement lives beside the plan it restates and runs over the ledger tables
registered as views under their own names. The balance backfill is restated as a
recursion over days, independent of the window formulation of the plan.
"""

from ledgerline.operators.legs import POSTING_LEGS_SQL
from ledgerline.operators.versions import FLATTEN_DIMENSION_VERSIONS_SQL
from ledgerline.plans.accruals import INTEREST_ACCRUAL_SQL, LEDGER_CORRESPONDENCE_SQL
from ledgerline.plans.turnover import DEC_AND_JAN_TURNOVER_SQL, DEDUP_POSTINGS_SQL, JANUARY_TURNOVER_OPEN_ENDED_SQL, MERGE_TURNOVER_MART_SQL
from ledgerline.plans.reports import (
    ACCOUNT_STATEMENT_SQL, CURRENCY_TURNOVER_BY_DAY_SQL, LEDGER_ROLLUP_TURNOVER_SQL, LEDGER_TURNOVER_SQL,
    TURNOVER_RECONCILIATION_SQL, RATE_CALENDAR_SQL, OVERLAPPING_VERSIONS_SQL, TURNOVER_MART_DIFF_SQL,
)
from ledgerline.plans.balances import DAILY_BALANCE_SQL, JANUARY_BALANCES_CURRENT_RATE_SQL, JANUARY_BALANCES_SQL, OPENING_BALANCES_SQL
from ledgerline.plans.reports import (
    ACTIVE_OVERDRAFTS_SQL, CURRENCY_EXPOSURE_SQL, BALANCES_AS_OF_SQL, BALANCE_CHAIN_BREAKS_SQL,
    SNAPSHOT_RECONCILIATION_SQL, LEDGER_BALANCE_SUMMARY_SQL, SIGNED_DAILY_MOVEMENT_SQL, BRANCH_TURNOVER_SQL, ACCOUNTS_WITHOUT_SNAPSHOT_SQL,
    ACCOUNT_MONTH_TURNOVER_SQL, CHECK_STRING_LENGTHS_SQL, CHECK_UNIQUE_KEYS_SQL, CROSS_CURRENCY_POSTINGS_SQL,
    LARGEST_POSTINGS_SQL, RATE_MOVES_SQL, TOP_ACCOUNTS_BY_TURNOVER_SQL, UNBALANCED_POSTINGS_SQL,
    ACCOUNT_ACTIVITY_SPAN_SQL, ACCOUNTS_IN_FORCE_SQL, CHECK_NOT_NULL_SQL, DORMANT_ACCOUNTS_SQL,
    LATEST_BALANCE_BEFORE_SQL, ORPHAN_POSTING_ACCOUNTS_SQL, POSTING_DAILY_SUMMARY_SQL, REPEATED_POSTINGS_SQL,
    TURNOVER_LEG_COVERAGE_SQL,
)
from ledgerline.plans.turnover import JANUARY_TURNOVER_SQL, TURNOVER_OF_JAN_15_SQL

ORACLES: dict[str, str] = {
    "turnover_range": JANUARY_TURNOVER_SQL,
    "daily_turnover": TURNOVER_OF_JAN_15_SQL,
    "opening_balances": OPENING_BALANCES_SQL,
    "balance_range": JANUARY_BALANCES_SQL,
    "repeated_postings": REPEATED_POSTINGS_SQL,
    "posting_daily_summary": POSTING_DAILY_SUMMARY_SQL,
    "orphan_posting_accounts": ORPHAN_POSTING_ACCOUNTS_SQL,
    "account_activity_span": ACCOUNT_ACTIVITY_SPAN_SQL,
    "dormant_accounts": DORMANT_ACCOUNTS_SQL,
    "accounts_in_force": ACCOUNTS_IN_FORCE_SQL,
    "latest_balance_before": LATEST_BALANCE_BEFORE_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "turnover_leg_coverage": TURNOVER_LEG_COVERAGE_SQL,
    "largest_postings": LARGEST_POSTINGS_SQL,
    "cross_currency_postings": CROSS_CURRENCY_POSTINGS_SQL,
    "unbalanced_postings": UNBALANCED_POSTINGS_SQL,
    "account_month_turnover": ACCOUNT_MONTH_TURNOVER_SQL,
    "top_accounts_by_turnover": TOP_ACCOUNTS_BY_TURNOVER_SQL,
    "check_unique_keys": CHECK_UNIQUE_KEYS_SQL,
    "check_string_lengths": CHECK_STRING_LENGTHS_SQL,
    "rate_moves": RATE_MOVES_SQL,
    "active_overdrafts": ACTIVE_OVERDRAFTS_SQL,
    "currency_exposure": CURRENCY_EXPOSURE_SQL,
    "balances_as_of": BALANCES_AS_OF_SQL,
    "balance_chain_breaks": BALANCE_CHAIN_BREAKS_SQL,
    "snapshot_reconciliation": SNAPSHOT_RECONCILIATION_SQL,
    "ledger_balance_summary": LEDGER_BALANCE_SUMMARY_SQL,
    "signed_daily_movement": SIGNED_DAILY_MOVEMENT_SQL,
    "branch_turnover": BRANCH_TURNOVER_SQL,
    "accounts_without_snapshot": ACCOUNTS_WITHOUT_SNAPSHOT_SQL,
    "ledger_turnover": LEDGER_TURNOVER_SQL,
    "ledger_rollup_turnover": LEDGER_ROLLUP_TURNOVER_SQL,
    "currency_turnover_by_day": CURRENCY_TURNOVER_BY_DAY_SQL,
    "account_statement": ACCOUNT_STATEMENT_SQL,
    "turnover_reconciliation": TURNOVER_RECONCILIATION_SQL,
    "turnover_range_open_ended": JANUARY_TURNOVER_OPEN_ENDED_SQL,
    "merge_turnover_mart": MERGE_TURNOVER_MART_SQL,
    "dedup_postings": DEDUP_POSTINGS_SQL,
    "posting_legs": POSTING_LEGS_SQL,
    "rate_calendar": RATE_CALENDAR_SQL,
    "daily_balance": DAILY_BALANCE_SQL,
    "overlapping_versions": OVERLAPPING_VERSIONS_SQL,
    "turnover_mart_diff": TURNOVER_MART_DIFF_SQL,
    "balance_range_current_rate": JANUARY_BALANCES_CURRENT_RATE_SQL,
    "flatten_dimension_versions": FLATTEN_DIMENSION_VERSIONS_SQL,
    "interest_accrual": INTEREST_ACCRUAL_SQL,
    "ledger_correspondence": LEDGER_CORRESPONDENCE_SQL,
    "turnover_range_any_period": DEC_AND_JAN_TURNOVER_SQL,
}
