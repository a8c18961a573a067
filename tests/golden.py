"""A small hand-derived ledger (2018-01-01 to 2018-01-04) with its expected marts.

All rows are made up for the tests. Currency 3 lapses after 2018-01-01 and currency 4
has an open end; currency 1 has no rate and the rate of 70 has an open end, so it never
applies. Account 50 carries a Latin A and is passive; the other type letters are
Cyrillic. Account 70 has no snapshot and account 99 does not exist.
"""

import datetime as dt

A, P, LATIN_A = "А", "П", "A"

CURRENCIES = [
    (1, "2000-01-01", "2050-12-31", "643", "RUB"),
    (2, "2000-01-01", "2050-12-31", "840", "USD"),
    (3, "2000-01-01", "2018-01-01", "978", "EUR"),
    (4, "2000-01-01", None, "036", "AUD"),
]
RATES = [
    ("2017-12-31", "2018-01-01", 2, 50.0, "840"),
    ("2018-01-02", "2018-01-02", 2, 60.0, "840"),
    ("2018-01-03", None, 2, 70.0, "840"),
    ("2017-12-31", "2018-01-31", 3, 80.0, "978"),
]
ACCOUNTS = [
    ("2018-01-01", "2018-01-31", 10, "30102000000000000010", A, 1, "643"),
    ("2018-01-01", "2018-01-31", 20, "40702000000000000020", P, 1, "643"),
    ("2018-01-01", "2018-01-31", 30, "30102000000000000030", A, 2, "840"),
    ("2018-01-01", "2018-01-31", 40, "30102000000000000040", A, 3, "978"),
    ("2018-01-01", "2018-01-31", 50, "30102000000000000050", LATIN_A, 1, "643"),
    ("2018-01-01", "2018-01-31", 60, "30102000000000000060", A, 4, "036"),
    ("2018-01-01", "2018-01-31", 70, "30102000000000000070", A, 1, "643"),
]
BALANCES = [
    ("2017-12-31", 10, 1, 1000.0), ("2017-12-31", 20, 1, 500.0), ("2017-12-31", 30, 2, 10.0),
    ("2017-12-31", 40, 3, 5.0), ("2017-12-31", 50, 1, 100.0), ("2017-12-31", 60, 4, 7.0),
    ("2017-12-31", 99, 1, 1.0),
]
POSTINGS = [
    ("2018-01-01", 20, 10, 100.0, 100.0), ("2018-01-01", 20, 10, 100.0, 100.0),
    ("2018-01-01", 10, 30, 100.0, 2.0), ("2018-01-02", 30, 50, 1.0, 60.0),
    ("2018-01-02", 99, 70, 25.0, 25.0), ("2018-01-02", 40, 60, 3.0, 4.0),
    ("2018-01-03", 20, 30, None, 4.0),
]
EXPECTED_TURNOVER = [
    ("2018-01-01", 10, 100, 100, 100, 100), ("2018-01-01", 20, 100, 100, 0, 0),
    ("2018-01-01", 30, 0, 0, 2, 100), ("2018-01-02", 30, 1, 60, 0, 0),
    ("2018-01-02", 50, 0, 0, 60, 60), ("2018-01-02", 70, 0, 0, 25, 25),
    ("2018-01-03", 20, None, None, 0, 0), ("2018-01-03", 30, 0, 0, 4, 4),
]
_B = {
    10: [(1000, 1000)] * 5,
    20: [(500, 500)] + [(600, 600)] * 4,
    30: [(10, 500), (12, 600), (11, 550), (15, 900), (15, 15)],
    40: [(5, 400), (5, 400), (5, 400)],
    50: [(100, 100), (100, 100), (40, 40), (40, 40), (40, 40)],
}
_DAYS = ["2017-12-31", "2018-01-01", "2018-01-02", "2018-01-03", "2018-01-04"]
EXPECTED_BALANCE = sorted((_DAYS[i], acc, float(b), float(r)) for acc, rows in _B.items() for i, (b, r) in enumerate(rows))
START, END = dt.date(2018, 1, 1), dt.date(2018, 1, 4)


def d(s):
    return None if s is None else dt.date.fromisoformat(s)


def frames(spark):
    """The golden ledger as typed DataFrames: postings, balances, accounts, currencies, rates."""
    post = spark.createDataFrame([(d(a), b, c, e, f) for a, b, c, e, f in POSTINGS],
                                 "oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount double, debet_amount double")
    bal = spark.createDataFrame([(d(a), b, c, e) for a, b, c, e in BALANCES],
                                "on_date date, account_rk bigint, currency_rk int, balance_out double")
    acc = spark.createDataFrame([(d(a), d(b), c, e, f, g, h) for a, b, c, e, f, g, h in ACCOUNTS],
                                "data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string, char_type string, currency_rk bigint, currency_code string")
    cur = spark.createDataFrame([(a, d(b), d(c), e, f) for a, b, c, e, f in CURRENCIES],
                                "currency_rk bigint, data_actual_date date, data_actual_end_date date, currency_code string, code_iso_char string")
    rat = spark.createDataFrame([(d(a), d(b), c, e, f) for a, b, c, e, f in RATES],
                                "data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource double, code_iso_num string")
    return post, bal, acc, cur, rat
