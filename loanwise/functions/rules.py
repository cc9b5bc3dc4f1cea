"""Turn a rule table into a ``CASE WHEN`` expression.

Scoring rules are data: an ordered list of ``(condition, value)`` pairs where the
first true condition wins. Compiling them to a single ``when`` chain keeps the
evaluation JVM-side and lets Catalyst fold the literal values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Sequence[tuple[Column, object]], otherwise=None) -> Column:
    """``CASE WHEN c1 THEN v1 WHEN c2 THEN v2 ... [ELSE otherwise] END``.

    A NULL condition counts as false, exactly as in SQL. Without ``otherwise`` an
    unmatched row gives NULL.
    """
    if not rules:
        raise ValueError("a rule table needs at least one rule")
    expr = None
    for cond, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if otherwise is not None:
        expr = expr.otherwise(otherwise if isinstance(otherwise, Column) else F.lit(otherwise))
    return expr
