"""Scoring parameters: six point levels and five grade cut-offs.

A policy is plain data. The scoring operators read its values and compile them
into literal ``CASE WHEN`` expressions, so rescoring under another policy is a
projection over the same joined inputs, with no new join or shuffle.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The six point levels, lowest to highest.
POINT_LEVELS = (
    "unacceptable_rated_pts",
    "very_bad_rated_pts",
    "bad_rated_pts",
    "good_rated_pts",
    "very_good_rated_pts",
    "excellent_rated_pts",
)

# The five grade cut-offs, lowest to highest.
GRADE_CUTOFFS = (
    "unacceptable_grade_pts",
    "very_bad_grade_pts",
    "bad_grade_pts",
    "good_grade_pts",
    "very_good_grade_pts",
)

PARAMETERS = POINT_LEVELS + GRADE_CUTOFFS


@dataclass(frozen=True)
class ScoringPolicy:
    """Point levels and grade cut-offs of one scoring run.

    ``typo_fixes`` changes two rules of the standard scoring that look like
    typos: there, more than five (or unknown) delinquencies earn the lowest grade
    cut-off (750) instead of the lowest point level, and a loan of 30% to 50% of
    the credit limit falls through to the lowest point level instead of the
    "bad" level. The standard policy keeps both rules unchanged.
    """

    unacceptable_rated_pts: int = 0
    very_bad_rated_pts: int = 100
    bad_rated_pts: int = 250
    good_rated_pts: int = 500
    very_good_rated_pts: int = 650
    excellent_rated_pts: int = 800
    unacceptable_grade_pts: int = 750
    very_bad_grade_pts: int = 1000
    bad_grade_pts: int = 1500
    good_grade_pts: int = 2000
    very_good_grade_pts: int = 2500
    typo_fixes: bool = False

    @property
    def heavy_delinquency_pts(self) -> int:
        """Points for more than five, or unknown, two-year delinquencies."""
        return self.unacceptable_rated_pts if self.typo_fixes else self.unacceptable_grade_pts

    @property
    def mid_credit_band_pts(self) -> int:
        """Points for a funded amount above 30% and up to 50% of the credit limit."""
        return self.bad_rated_pts if self.typo_fixes else self.unacceptable_rated_pts

    def corrected(self) -> ScoringPolicy:
        return dataclasses.replace(self, typo_fixes=True)


STANDARD = ScoringPolicy()
CORRECTED = STANDARD.corrected()


def policy_check(policies: DataFrame) -> DataFrame:
    """Validate every parameter set of a policy table.

    ``complete``: each of the 11 parameters appears exactly once and no other name
    appears. ``levels_ordered``: the point levels never decrease.
    ``cutoffs_ordered``: the cut-offs strictly increase. Both orders are false for
    an incomplete set; ``valid`` is the AND of the three.
    """
    known = F.col("param_name").isin(list(PARAMETERS))
    per_param = [
        F.sum(F.when(F.col("param_name") == p, 1).otherwise(0)).alias(f"n_{p}") for p in PARAMETERS
    ]
    values = [F.max(F.when(F.col("param_name") == p, F.col("param_value"))).alias(p) for p in PARAMETERS]
    agg = policies.groupBy("policy_name").agg(
        F.sum(F.when(known, 0).otherwise(1)).alias("n_unknown"), *per_param, *values
    )
    complete = F.col("n_unknown") == 0
    for p in PARAMETERS:
        complete = complete & (F.col(f"n_{p}") == 1)
    levels = F.lit(True)
    for lo, hi in zip(POINT_LEVELS, POINT_LEVELS[1:]):
        levels = levels & (F.col(lo) <= F.col(hi))
    cutoffs = F.lit(True)
    for lo, hi in zip(GRADE_CUTOFFS, GRADE_CUTOFFS[1:]):
        cutoffs = cutoffs & (F.col(lo) < F.col(hi))
    return agg.select(
        "policy_name",
        complete.alias("complete"),
        (complete & levels).alias("levels_ordered"),
        (complete & cutoffs).alias("cutoffs_ordered"),
        (complete & levels & cutoffs).alias("valid"),
    )


def load_policies(policies: DataFrame, typo_fixes: bool = False) -> dict[str, ScoringPolicy]:
    """Read a policy table into ``{policy_name: ScoringPolicy}``.

    The table is configuration: 11 values for each set. Every complete set is read,
    whatever the order of its values; ``policy_check`` reports unusual orders and the
    incomplete sets, which cannot be scored.
    """
    complete = policy_check(policies).where("complete").select("policy_name")
    rows = policies.join(complete, "policy_name", "left_semi").select("policy_name", "param_name", "param_value").collect()
    params: dict[str, dict[str, int]] = {}
    for r in rows:
        params.setdefault(r.policy_name, {})[r.param_name] = int(r.param_value)
    return {
        name: ScoringPolicy(**values, typo_fixes=typo_fixes) for name, values in sorted(params.items())
    }
