"""How well scores told loans that were later repaid from loans that later went bad.

Scores are counted by value and outcome first. Their number is bounded by the point levels of a policy, so
every comparison of pairs of loans becomes one of counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwise.operators.portfolio import bad_status, paid_status

GRADES = ("F", "E", "D", "C", "B", "A")
#: The greatest cut-off that a grade may have.
MAX_CUTOFF = 2850
_EXACT = "decimal(19,0)"


def open_loans(scored: DataFrame) -> DataFrame:
    """Rows of ``scored`` whose ``loan_status`` is neither bad nor paid, a NULL status included."""
    return scored.where(~F.coalesce(bad_status() | paid_status(), F.lit(False)))


def outcome_counts(scored: DataFrame, latest: DataFrame, *by: str) -> DataFrame:
    """``bad`` and ``paid`` loans per value of the columns ``by``.

    ``scored`` has ``loan_id`` and counts with every row whose loan is finished in ``latest``, the latest servicer
    status of each loan. A status that is both bad and paid is bad.
    """
    finished = latest.where(bad_status() | paid_status()).select("loan_id", bad_status().alias("went_bad"))
    return scored.join(finished, "loan_id").groupBy(*by).agg(
        F.count_if("went_bad").alias("bad"), F.count_if(~F.col("went_bad")).alias("paid")
    )


def separation(counts: DataFrame) -> DataFrame:
    """Per ``policy_name`` the loans of either outcome, and how well ``score`` separates them.

    ``auc`` is the share of pairs of a paid and a bad loan in which the paid one has the higher score, ties
    counting half; ``ks`` the largest gap between the shares of both with at most a given score. Both come
    from whole numbers with one division at the end, and are NULL without loans of both kinds.
    """
    upto = Window.partitionBy("policy_name").orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("policy_name")
    totals = {f"all_{kind}": F.sum(kind).over(whole).cast(_EXACT) for kind in ("bad", "paid")}
    running = {f"{kind}_upto": F.sum(kind).over(upto).cast(_EXACT) for kind in ("bad", "paid")}
    steps = counts.withColumns(totals).withColumns(running)
    # Twice the pairs won by the paid loans of one score: twice the bad loans below, and those of equal score.
    won = F.col("paid").cast(_EXACT) * (2 * F.col("bad_upto") - F.col("bad"))
    gap = F.abs(F.col("bad_upto") * F.col("all_paid") - F.col("paid_upto") * F.col("all_bad"))
    pairs = F.nullif(F.first("all_bad").cast("double") * F.first("all_paid").cast("double"), F.lit(0.0))
    return steps.groupBy("policy_name").agg(
        F.sum("bad").alias("bad_loans"), F.sum("paid").alias("paid_loans"),
        (F.sum(won).cast("double") / 2 / pairs).alias("auc"), (F.max(gap).cast("double") / pairs).alias("ks"),
    )


def _mixing(bad: np.ndarray, paid: np.ndarray) -> np.ndarray:
    loans = bad + paid
    return np.divide(bad * paid, loans, out=np.zeros(np.shape(loans)), where=loans > 0)


def best_cutoffs(bad: np.ndarray, paid: np.ndarray, n: int = len(GRADES) - 1) -> list[int]:
    """The ``n`` different cut-offs that mix bad and paid loans least.

    Loan counts are by the least whole number that a score doesn't exceed; a cut-off lies after a number.
    A grade's mixing depends only on the cut-offs on its two sides, so the best way to set k cut-offs, the
    last one given, extends a best way to set k - 1.
    """
    bad, paid = np.cumsum(bad, dtype=float), np.cumsum(paid, dtype=float)
    places = len(bad) - 1
    # least[k, j] is the mixing below place j with k cut-offs before it; before[k, j] is the last of those.
    least, before = np.full((n, places), np.inf), np.zeros((n, places), int)
    least[0] = _mixing(bad[:-1], paid[:-1])
    for j in range(1, places):
        total = least[:-1, :j] + _mixing(bad[j] - bad[:j], paid[j] - paid[:j])
        before[1:, j], least[1:, j] = total.argmin(axis=1), total.min(axis=1)
    cutoffs = [int(np.argmin(least[-1] + _mixing(bad[-1] - bad[:-1], paid[-1] - paid[:-1])))]
    for k in range(n - 1, 0, -1):
        cutoffs.append(int(before[k, cutoffs[-1]]))
    return cutoffs[::-1]


def cutoff_search(counts: DataFrame) -> DataFrame:
    """Grades A to F with the cut-offs that separate bad from paid loans best, from their counts by ``score``.

    Only the counts per whole number up to the greatest possible cut-off, at most 2,852 rows, leave Spark.
    """
    place = F.least(F.greatest(F.ceil("score").cast("int"), F.lit(0)), F.lit(MAX_CUTOFF + 1))
    rows = counts.groupBy(place.alias("place")).agg(F.sum("bad").alias("bad"), F.sum("paid").alias("paid")).collect()
    bad, paid = np.zeros((2, MAX_CUTOFF + 2), np.int64)
    for row in rows:
        bad[row.place], paid[row.place] = row.bad, row.paid
    cutoffs = best_cutoffs(bad, paid)
    parts = [np.split(kind, np.array(cutoffs) + 1) for kind in (bad, paid)]
    loans = [(int(b.sum()), int(p.sum())) for b, p in zip(*parts)]
    mixing = float(sum(b * p / (b + p) for b, p in loans if b + p))
    table = [(grade, cutoff, *n, mixing) for grade, cutoff, n in zip(GRADES, [None, *cutoffs], loans)]
    return counts.sparkSession.createDataFrame(
        table[::-1], "grade string, cutoff int, bad_loans bigint, paid_loans bigint, mixing double"
    )
