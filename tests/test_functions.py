"""Column functions on small rows built here, odd values included."""

import hashlib
from decimal import Decimal

import pytest

from loanwise.functions import (
    digits_to_int,
    is_numeric_zero,
    mask_overlong,
    member_key,
    restrict_category,
    term_to_years,
    to_money,
    trunc_count,
)
from loanwise.functions.keys import key_text
from loanwise.schemas import ALLOWED_PURPOSES, KEY_ATTRIBUTES

KEY_SCHEMA = ", ".join(f"{a} {'double' if a == 'annual_inc' else 'string'}" for a in KEY_ATTRIBUTES)


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_key_text_renders_income_like_shortest_double(spark):
    rows = [
        ("Nurse", "3 years", "RENT", 50000.0, "123xx", "CA", "A", "A1", "Verified"),
        ("Nurse", None, "RENT", 51373.7, "123xx", "CA", "A", "A1", "Verified"),
        (None, None, None, 12500000.0, None, None, None, None, None),
        (None, None, None, 0.0, None, None, None, None, None),
        (None, None, None, None, None, None, None, None, None),
    ]
    got = _one(spark, rows, KEY_SCHEMA, key_text())
    assert got == [
        "Nurse||3 years||RENT||50000.0||123xx||CA||A||A1||Verified",
        "Nurse||RENT||51373.7||123xx||CA||A||A1||Verified",
        "1.25E7",
        "0.0",
        "",
    ]


def test_member_key_is_sha256_of_key_text(spark):
    rows = [(" Nurse ", "n/a", "own", 1e7, "9xx", "Texas", "B", "B9", None)]
    got = _one(spark, rows, KEY_SCHEMA, member_key())[0]
    assert got == hashlib.sha256(" Nurse ||n/a||own||1.0E7||9xx||Texas||B||B9".encode()).hexdigest()
    all_null = _one(spark, [(None,) * 9], KEY_SCHEMA, member_key())[0]
    assert all_null == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize(
    "text,expected",
    [("10+ years", 10), ("< 1 year", 1), ("n/a", None), (None, None), ("3 years", 3), ("", None)],
)
def test_digits_to_int(spark, text, expected):
    assert _one(spark, [(text,)], "v string", digits_to_int("v")) == [expected]


@pytest.mark.parametrize(
    "text,expected",
    [(" 36 months", 3), (" 60 months", 5), ("18 months", 1), ("soon", None), (None, None), ("36.5 months", None)],
)
def test_term_to_years(spark, text, expected):
    assert _one(spark, [(text,)], "v string", term_to_years("v")) == [expected]


@pytest.mark.parametrize("value,expected", [(2.75, 2), (0.5, 0), (-1.0, -1), (None, None), (-2.5, -2)])
def test_trunc_count(spark, value, expected):
    assert _one(spark, [(value,)], "v double", trunc_count("v")) == [expected]
    filled = 0 if expected is None else expected
    assert _one(spark, [(value,)], "v double", trunc_count("v", null_as=0)) == [filled]


@pytest.mark.parametrize(
    "text,expected", [("0", True), ("0.0", True), ("Jan-2019", False), (None, False), ("0.5", False)]
)
def test_is_numeric_zero(spark, text, expected):
    assert _one(spark, [(text,)], "v string", is_numeric_zero("v")) == [expected]


def test_mask_overlong_and_restrict_category(spark):
    assert _one(spark, [("Texas",), ("CA",), ("C",), (None,)], "v string", mask_overlong("v")) == [
        "NA", "CA", "C", None,
    ]
    got = _one(
        spark, [("car",), ("Car",), ("free text",), ("wedding",), (" car",)], "v string",
        restrict_category("v", ALLOWED_PURPOSES),
    )
    assert got == ["car", "other", "other", "wedding", "other"]


def test_money_is_exact_decimal(spark):
    got = _one(spark, [(51373.7,), (0.1,), (None,)], "v double", to_money("v"))
    assert got == [Decimal("51373.70"), Decimal("0.10"), None]
