"""Columns that determine others, as a sub-grade does its grade, and the values that break the rule.

For columns A and B, the rows count where both have a value and whose A value occurs at least twice among them.
An A value's expected B value is its most frequent one (the smallest text on ties). A determines B if the rows
without their expected value are at most a tenth of those that one fixed answer, the most frequent B value of
all, would miss, and that answer does miss some.

Values are compared as stored. All pairs are judged in one pass over 128-bit digests of the values, counted
before they are shuffled; only the pairs found are counted again with their texts. No step gathers the rows of
a value in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A rule may miss this share of what a fixed answer misses: one in ten.
MISSES_PER_FIXED_MISS = 10
PAIR = ("determinant", "dependent")


def _value_counts(table: DataFrame, pairs: Sequence[tuple[str, str]], value) -> DataFrame:
    """``rows`` with both values of each pair of columns, by ``a`` and ``b``, the values after ``value``."""
    names = sorted({c for pair in pairs for c in pair})
    place = {c: f"v{i}" for i, c in enumerate(names)}
    values = table.select(*[value(F.col(f"`{c}`")).alias(place[c]) for c in names])
    both = [
        F.struct(F.lit(a).alias("determinant"), F.lit(b).alias("dependent"), F.col(place[a]).alias("a"), F.col(place[b]).alias("b"))
        for a, b in pairs
    ]
    rows = values.select(F.inline(F.array(*both))).where("a is not null and b is not null")
    return rows.groupBy(*PAIR, "a", "b").agg(F.count("*").alias("rows"))


def _expected(counts: DataFrame) -> DataFrame:
    """For each determining value its ``rows``, and the ``most`` frequent dependent value with its rows."""
    best = F.min(F.struct((-F.col("rows")).alias("less"), "b"))
    return counts.groupBy(*PAIR, "a").agg(F.sum("rows").alias("rows"), best.alias("most"))


def _digest(text: Column) -> Column:
    """128 bits of a text as two numbers, so that Spark counts and compares them without sorting."""
    return F.when(text.isNotNull(), F.struct(F.xxhash64(text).alias("x"), F.xxhash64(F.lit(1), text).alias("y")))


def pair_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How many rows have which two values, as digests, for each two of ``columns``."""
    return _value_counts(table, list(combinations(columns, 2)), _digest)


def column_dependencies(once: DataFrame) -> DataFrame:
    """Every ``determinant`` and ``dependent`` column by stored :func:`pair_counts`, with the ``loans`` that
    count and the ``exceptions`` among them."""
    turned = once.select(F.col("dependent").alias("determinant"), F.col("determinant").alias("dependent"),
                         F.col("b").alias("a"), F.col("a").alias("b"), "rows")
    counts = once.unionByName(turned)
    expected = counts.groupBy(*PAIR, "a").agg(
        F.sum("rows").alias("rows"), F.max("rows").alias("most"), F.min("b.x").alias("x"), F.min("b.y").alias("y")
    )
    rules = expected.where("rows > 1").groupBy(*PAIR).agg(
        F.sum("rows").alias("loans"), F.sum(F.col("rows") - F.col("most")).alias("exceptions")
    )
    # Rows of a dependent value, less those whose determining value occurs once.
    single = expected.where("rows = 1").select(*PAIR, F.struct("x", "y").alias("b"), F.lit(-1).cast("long").alias("rows"))
    answers = counts.select(*PAIR, "b", "rows").unionByName(single).groupBy(*PAIR, "b").agg(F.sum("rows").alias("rows"))
    fixed = answers.groupBy(*PAIR).agg(F.max("rows").alias("fixed"))
    missed: Column = F.col("loans") - F.col("fixed")
    return rules.join(fixed, list(PAIR)).where((missed > 0) & (F.col("exceptions") * MISSES_PER_FIXED_MISS <= missed)).drop("fixed")


def violations(table: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """The values that break the rules ``pairs``: how many ``loans`` have ``found_value`` where the
    ``determinant_value`` lets another be expected."""
    if not pairs:
        texts = ", ".join(f"{c} string" for c in (*PAIR, "determinant_value", "expected_value", "found_value"))
        return table.sparkSession.createDataFrame([], f"{texts}, loans long")
    counts = _value_counts(table, pairs, lambda text: text)
    expected = _expected(counts).where("rows > 1").select(*PAIR, "a", F.col("most.b").alias("expected_value"))
    return counts.join(expected, [*PAIR, "a"]).where("b != expected_value").select(
        *PAIR, F.col("a").alias("determinant_value"), "expected_value", F.col("b").alias("found_value"), F.col("rows").alias("loans")
    )
