"""Portfolio reports over loans and scores.

Ranks and exact quantiles are computed from counts per distinct value instead of
a window over all borrowers: the number of distinct scores is bounded by the
point levels of the policy, not by the number of borrowers, so no single task
has to sort a large state or the whole portfolio.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _count() -> Column:
    return F.count(F.lit(1))


def bad_status(status: str = "loan_status") -> Column:
    """A finished loan that ended badly: charged off, or in default."""
    s = F.lower(F.col(status))
    return s.contains("charged off") | (s == "default")


def paid_status(status: str = "loan_status") -> Column:
    return F.lower(F.col(status)).contains("fully paid")


def portfolio_by_subgrade(loans: DataFrame) -> DataFrame:
    return loans.groupBy("grade", "sub_grade").agg(
        _count().alias("loans"),
        F.sum("funded_amnt").alias("funded_total"),
        F.avg("int_rate").alias("avg_int_rate"),
        F.min("int_rate").alias("min_int_rate"),
        F.max("int_rate").alias("max_int_rate"),
    )


def charge_off_rate_by_grade(loans: DataFrame) -> DataFrame:
    agg = loans.groupBy("grade").agg(
        _count().alias("loans"),
        F.count(F.when(bad_status(), 1)).alias("bad_loans"),
        F.count(F.when(paid_status(), 1)).alias("paid_loans"),
    )
    finished = F.col("bad_loans") + F.col("paid_loans")
    return agg.withColumn(
        "bad_rate", F.when(finished > 0, F.col("bad_loans") / finished).cast("double")
    )


def issue_year_month(col: str = "issue_d") -> tuple[Column, Column]:
    """Year and month of an exact ``Mon-YYYY`` text; anything else gives NULLs."""
    c = F.col(col)
    valid = c.rlike(r"^(" + "|".join(MONTHS) + r")-[0-9]{4}$")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(c, 1, 3))
    year = F.substring(c, 5, 4).try_cast("int")
    return F.when(valid, year).cast("int"), F.when(valid, month).cast("int")


def vintage_performance(loans: DataFrame) -> DataFrame:
    year, month = issue_year_month()
    return (
        loans.select(
            year.alias("issue_year"), month.alias("issue_month"), "funded_amnt",
            bad_status().alias("bad"), paid_status().alias("paid"),
        )
        .groupBy("issue_year", "issue_month")
        .agg(
            _count().alias("loans"),
            F.sum("funded_amnt").alias("funded_total"),
            F.count(F.when(F.col("bad"), 1)).alias("bad_loans"),
            F.count(F.when(F.col("paid"), 1)).alias("paid_loans"),
        )
    )


def exposure_rollup(loans: DataFrame) -> DataFrame:
    """Funded exposure per (state, grade), per state, and overall.

    ``grouping_id`` tells a subtotal row apart from a group whose value is NULL.
    """
    agg = loans.rollup("addr_state", "grade").agg(
        _count().alias("loans"), F.sum("funded_amnt").alias("funded_total"), F.grouping_id().alias("__g")
    )
    level = F.when(F.col("__g") == 0, "state_grade").when(F.col("__g") == 1, "state").otherwise("all")
    return agg.select(level.alias("level"), "addr_state", "grade", "loans", "funded_total")


def borrowers_by_state(customers: DataFrame) -> DataFrame:
    return customers.groupBy("address_state").agg(
        _count().alias("members"),
        F.avg("annual_income").cast("double").alias("avg_income"),
        F.max("annual_income").alias("max_income"),
    )


def score_by_state(scored: DataFrame) -> DataFrame:
    """``scored`` has ``address_state``, ``loan_score`` and ``loan_final_grade``."""
    return scored.groupBy("address_state").agg(
        _count().alias("members"),
        F.count(F.when(F.col("loan_score").isNull(), 1)).alias("null_scores"),
        F.avg("loan_score").alias("avg_score"),
        F.min("loan_score").alias("min_score"),
        F.max("loan_score").alias("max_score"),
        F.count(F.when(F.col("loan_final_grade") == "A", 1)).alias("grade_a"),
    )


def rank_within(df: DataFrame, group: str, value: str) -> DataFrame:
    """Competition rank (1 + members with a strictly greater value) within
    ``group``, and the group's size.

    Members are counted per distinct (group, value); the ranks are running sums
    over those counts and are joined back on (group, value). Spark picks the join
    strategy at run time from the measured size of the distinct-value table.
    """
    counts = df.groupBy(group, value).agg(_count().alias("__n"))
    by_value = Window.partitionBy(group).orderBy(F.desc(value))
    ranked = counts.select(
        group,
        value,
        (F.coalesce(F.sum("__n").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("int")
        .alias("state_rank"),
        F.sum("__n").over(Window.partitionBy(group)).cast("bigint").alias("members_in_state"),
    )
    return df.join(ranked, [df[group].eqNullSafe(ranked[group]), df[value] == ranked[value]]).select(
        df["*"], ranked["state_rank"], ranked["members_in_state"]
    )


def exact_deciles(df: DataFrame, value: str, buckets: int = 10) -> DataFrame:
    """For d = 1..buckets-1, the smallest value s with at least d*n/buckets values
    <= s, computed from counts per distinct value."""
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(_count().alias("__n"))
    ordered = Window.orderBy(value)
    cum = counts.select(
        value,
        F.sum("__n").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("__cum"),
        F.sum("__n").over(Window.partitionBy()).alias("__total"),
    )
    deciles = F.explode(F.sequence(F.lit(1), F.lit(buckets - 1))).alias("decile")
    per = cum.select(value, "__cum", "__total", deciles)
    hit = per.where(F.col("__cum") * buckets >= F.col("decile") * F.col("__total"))
    return hit.groupBy("decile").agg(F.min(value).alias("boundary")).select(
        F.col("decile").cast("int"), F.col("boundary").cast("double")
    )


def top_n(df: DataFrame, order, n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(position), "*")


def repayment_progress(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    pairs = loans.select("loan_id", "member_id", "funded_amount").join(
        repayments.select("loan_id", "total_principal_received"), "loan_id"
    )
    funded, principal = F.col("funded_amount"), F.col("total_principal_received")
    return pairs.select(
        "loan_id",
        "member_id",
        "funded_amount",
        "total_principal_received",
        (funded - principal).cast("decimal(18,2)").alias("remaining_principal"),
        F.when(funded != 0, F.try_divide(principal, funded)).cast("double").alias("paid_ratio"),
    )


def late_fee_by_status(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    pairs = loans.select("loan_id", "loan_status").join(
        repayments.select("loan_id", "total_late_fee_received"), "loan_id"
    )
    fee = F.col("total_late_fee_received")
    return pairs.groupBy("loan_status").agg(
        _count().alias("pairs"),
        F.count(F.when(fee > 0, 1)).alias("with_fee"),
        F.sum(fee).alias("fee_total"),
    )
