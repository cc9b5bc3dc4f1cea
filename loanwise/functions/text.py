"""Cleaning expressions for text and numbers.

All casts are ``try_cast`` so that dirty input becomes NULL instead of failing a
job under ANSI mode, whatever the session's ANSI setting is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanwise.schemas import MONEY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c) -> Column:
    """Amounts are held as exact ``DECIMAL(18,2)`` so band edges compare exactly."""
    return _col(c).try_cast(MONEY)


def digits_to_int(c) -> Column:
    """Keep only the digits and read them as an int.

    ``10+ years`` gives 10, ``< 1 year`` gives 1, and text without digits gives NULL.
    """
    return F.regexp_replace(_col(c), r"[^0-9]", "").try_cast("int")


def term_to_years(c) -> Column:
    """``' 36 months'`` gives 3 and ``'18 months'`` gives 1; text that is not a
    whole number of months gives NULL."""
    months = F.trim(F.regexp_replace(_col(c), " months", "")).try_cast("int")
    return (months / F.lit(12)).try_cast("int")


def trunc_count(c, null_as=None) -> Column:
    """Truncate a fractional count toward zero (2.75 gives 2, -1 stays -1).

    With ``null_as`` set, NULL becomes that value.
    """
    truncated = _col(c).try_cast("int")
    return truncated if null_as is None else F.coalesce(truncated, F.lit(null_as))


def is_numeric_zero(c) -> Column:
    """True when text reads as a number equal to zero, such as ``0`` or ``0.0``."""
    return F.coalesce(_col(c).try_cast("double") == F.lit(0.0), F.lit(False))


def mask_overlong(c, max_len: int = 2, fill: str = "NA") -> Column:
    """Replace values longer than ``max_len`` characters; shorter values and NULL pass."""
    col = _col(c)
    return F.when(F.length(col) > max_len, F.lit(fill)).otherwise(col)


def restrict_category(c, allowed: Iterable[str], fallback: str = "other") -> Column:
    """Keep a value from the allowed list (exact, case-sensitive), else ``fallback``."""
    col = _col(c)
    return F.when(col.isin(list(allowed)), col).otherwise(F.lit(fallback))
