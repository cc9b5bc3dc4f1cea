"""Approximate monitoring statistics with bounded memory per group.

Distinct counts use Spark's HyperLogLog++ sketch and quantiles its Greenwald-Khanna
summary; both merge partial sketches across tasks, so their cost does not depend
on how skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch. 0.5% keeps a 2% error
# bound at four standard deviations (65,536 registers, about 48 KB per group).
DISTINCT_RSD = 0.005

# Accuracy of the quantile summary: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000

SCORE_PERCENTILES = (0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)


def approx_distinct(col: str, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(col, rsd)


def approx_distinct_members(keyed: DataFrame) -> DataFrame:
    return keyed.agg(approx_distinct("member_id").cast("bigint").alias("estimated_members"))


def approx_distinct_members_by_batch(keyed: DataFrame) -> DataFrame:
    """Per delivery batch: exact rows and estimated distinct borrowers (never more
    than the rows)."""
    agg = keyed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), approx_distinct("member_id").alias("__est")
    )
    return agg.select("batch_id", "rows", F.least("__est", "rows").cast("bigint").alias("estimated_members"))


def approx_income_quantiles(customers: DataFrame) -> DataFrame:
    q = F.percentile_approx(F.col("annual_income").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    agg = customers.groupBy("address_state").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select(
        "address_state", "n", F.col("__q")[0].alias("median_income"), F.col("__q")[1].alias("p90_income")
    )


def approx_percentiles(df: DataFrame, col: str, ps=SCORE_PERCENTILES) -> DataFrame:
    """One row per p: a value whose rank is within n / accuracy of ceil(p*n).
    No rows when there are no non-NULL values."""
    values = df.where(F.col(col).isNotNull())
    agg = values.agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx(F.col(col).cast("double"), list(ps), QUANTILE_ACCURACY).alias("__q"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("__q").alias("value"))
    return agg.where(F.col("__n") > 0).select(F.inline(pairs))


def normalized_title(col: str = "emp_title") -> Column:
    """Job title without surrounding white space (Unicode), lower-cased."""
    stripped = F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", "")
    return F.lower(stripped)


def top_titles(extract: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent normalized job titles.

    Counts are exact: each map task pre-aggregates its titles, only one row per
    distinct title and task is shuffled, and the top ``n`` are taken per
    partition before the final merge. Exact counts satisfy any error bound.
    """
    titles = extract.select(normalized_title().alias("title")).where(
        F.col("title").isNotNull() & (F.col("title") != "")
    )
    counts = titles.groupBy("title").agg(F.count(F.lit(1)).alias("estimated_rows"))
    return counts.orderBy(F.desc("estimated_rows"), F.asc("title")).limit(n)
