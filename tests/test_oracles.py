"""Mart jobs against their reference SQL on the sf0.01 tables."""

import pytest

from compare import assert_same, duck
from ledgerline import jobs
from ledgerline.oracles import ORACLES

KEYS = {
    "turnover_range": ["on_date", "account_rk"],
    "daily_turnover": ["on_date", "account_rk"],
    "opening_balances": ["on_date", "account_rk"],
    "balance_range": ["on_date", "account_rk"],
    "repeated_postings": ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"],
    "posting_daily_summary": ["on_date"],
    "orphan_posting_accounts": ["account_rk"],
    "account_activity_span": ["account_rk"],
    "dormant_accounts": ["account_rk"],
    "accounts_in_force": ["on_date", "currency_rk"],
    "latest_balance_before": ["account_rk"],
    "check_not_null": ["table_name", "column_name"],
    "turnover_leg_coverage": ["on_date"],
    "largest_postings": ["rank"],
    "cross_currency_postings": ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"],
    "unbalanced_postings": ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"],
    "account_month_turnover": ["account_rk"],
    "top_accounts_by_turnover": ["account_rk"],
    "check_unique_keys": ["table_name", "key_text"],
    "check_string_lengths": ["table_name", "column_name", "value"],
    "rate_moves": ["currency_rk", "on_date"],
    "active_overdrafts": ["on_date", "account_rk"],
    "currency_exposure": ["on_date", "currency_rk"],
    "balances_as_of": ["account_rk"],
    "balance_chain_breaks": ["account_rk"],
    "snapshot_reconciliation": ["on_date", "account_rk"],
    "ledger_balance_summary": ["on_date", "ledger_account"],
    "signed_daily_movement": ["on_date", "account_rk"],
    "branch_turnover": ["on_date", "branch"],
    "accounts_without_snapshot": ["account_rk"],
    "ledger_turnover": ["on_date", "ledger_account"],
    "ledger_rollup_turnover": ["level", "section_number", "ledger1_account", "ledger_account"],
    "currency_turnover_by_day": ["on_date", "currency_rk"],
    "account_statement": ["on_date"],
    "turnover_reconciliation": ["on_date"],
    "turnover_range_open_ended": ["on_date", "account_rk"],
    "merge_turnover_mart": ["on_date", "account_rk"],
    "dedup_postings": ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"],
    "posting_legs": ["oper_date", "account_rk"],
    "rate_calendar": ["currency_rk", "on_date"],
    "daily_balance": ["on_date", "account_rk"],
    "overlapping_versions": ["table_name", "id", "start_a", "start_b"],
    "turnover_mart_diff": ["on_date", "account_rk"],
    "balance_range_current_rate": ["on_date", "account_rk"],
    "flatten_dimension_versions": ["table_name", "id", "start_date"],
    "interest_accrual": ["account_rk", "month"],
    "ledger_correspondence": ["month", "debet_ledger_account", "credit_ledger_account"],
    "turnover_range_any_period": ["on_date", "account_rk"],
}
JOBS = {
    "turnover_range": jobs.turnover_range,
    "daily_turnover": jobs.daily_turnover,
    "opening_balances": jobs.opening_balances,
    "balance_range": jobs.balance_range,
    "repeated_postings": jobs.repeated_postings,
    "posting_daily_summary": jobs.posting_daily_summary,
    "orphan_posting_accounts": jobs.orphan_posting_accounts,
    "account_activity_span": jobs.account_activity_span,
    "dormant_accounts": jobs.dormant_accounts,
    "accounts_in_force": jobs.accounts_in_force,
    "latest_balance_before": jobs.latest_balance_before,
    "check_not_null": jobs.check_not_null,
    "turnover_leg_coverage": jobs.turnover_leg_coverage,
    "largest_postings": jobs.largest_postings,
    "cross_currency_postings": jobs.cross_currency_postings,
    "unbalanced_postings": jobs.unbalanced_postings,
    "account_month_turnover": jobs.account_month_turnover,
    "top_accounts_by_turnover": jobs.top_accounts_by_turnover,
    "check_unique_keys": jobs.check_unique_keys,
    "check_string_lengths": jobs.check_string_lengths,
    "rate_moves": jobs.rate_moves,
    "active_overdrafts": jobs.active_overdrafts,
    "currency_exposure": jobs.currency_exposure,
    "balances_as_of": jobs.balances_as_of,
    "balance_chain_breaks": jobs.balance_chain_breaks,
    "snapshot_reconciliation": jobs.snapshot_reconciliation,
    "ledger_balance_summary": jobs.ledger_balance_summary,
    "signed_daily_movement": jobs.signed_daily_movement,
    "branch_turnover": jobs.branch_turnover,
    "accounts_without_snapshot": jobs.accounts_without_snapshot,
    "ledger_turnover": jobs.ledger_turnover,
    "ledger_rollup_turnover": jobs.ledger_rollup_turnover,
    "currency_turnover_by_day": jobs.currency_turnover_by_day,
    "account_statement": jobs.account_statement,
    "turnover_reconciliation": jobs.turnover_reconciliation,
    "turnover_range_open_ended": jobs.turnover_range_open_ended,
    "merge_turnover_mart": jobs.merge_turnover_mart,
    "dedup_postings": jobs.dedup_postings,
    "posting_legs": jobs.posting_legs_job,
    "rate_calendar": jobs.rate_calendar,
    "daily_balance": jobs.daily_balance,
    "overlapping_versions": jobs.overlapping_versions,
    "turnover_mart_diff": jobs.turnover_mart_diff,
    "balance_range_current_rate": jobs.balance_range_current_rate,
    "flatten_dimension_versions": jobs.flatten_dimension_versions,
    "interest_accrual": jobs.interest_accrual,
    "ledger_correspondence": jobs.ledger_correspondence,
    "turnover_range_any_period": jobs.turnover_range_any_period,
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_job_matches_reference_sql(spark, sf_small, name):
    con = duck(sf_small)
    n = assert_same(JOBS[name](spark, sf_small), con, ORACLES[name], KEYS[name], rel=1e-12, abs_tol=1e-4)
    assert n >= 0
