"""Column expressions used by the operators and plans."""

from ledgerline.functions.dates import date_spine, date_to_text
from ledgerline.functions.money import signed_balance, sign_of, to_base_currency, to_money, zero_if_null
from ledgerline.functions.parsing import NULL_TOKENS, parse_date, to_double, to_integer, truncate_string

__all__ = [
    "date_spine", "date_to_text", "signed_balance", "sign_of", "to_base_currency", "to_money",
    "zero_if_null", "NULL_TOKENS", "parse_date", "to_double", "to_integer", "truncate_string",
]
