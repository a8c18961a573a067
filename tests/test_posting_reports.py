"""Reports that look up account versions for postings: each posting is compared by value once, to drop repeats."""

import re

import golden as G
from ledgerline.plans import reports as R


def groupings_by_amount(df) -> int:
    """How many aggregates of the plan group whole postings."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return len(re.findall(r"Aggregate \[[^\]]*credit_amount", plan))


def test_sides_of_a_posting_are_not_gathered_again(spark):
    post, bal, acc, cur, rat = G.frames(spark)
    assert groupings_by_amount(R.cross_currency_postings(post, acc)) == 1


def test_leg_coverage_counts_by_account_and_day(spark):
    post, bal, acc, cur, rat = G.frames(spark)
    assert groupings_by_amount(R.turnover_leg_coverage(post, acc, cur, rat)) == 1
