"""Column expressions: borrower keys, text parsing and rule tables.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation.
"""

from loanwise.functions.keys import member_key
from loanwise.functions.rules import first_match
from loanwise.functions.text import (
    digits_to_int,
    is_numeric_zero,
    mask_overlong,
    restrict_category,
    term_to_years,
    to_money,
    trunc_count,
)

__all__ = [
    "digits_to_int",
    "first_match",
    "is_numeric_zero",
    "mask_overlong",
    "member_key",
    "restrict_category",
    "term_to_years",
    "to_money",
    "trunc_count",
]
