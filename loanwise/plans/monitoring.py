"""Named jobs that watch deliveries and scoring policies, each a function of ``(spark, source_dir)``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwise.operators import backtest, dependencies, drift, forecast, joins, migration, scoring, servicing, summaries, versions
from loanwise.operators.entities import add_member_key
from loanwise.operators.policy import STANDARD, load_policies
from loanwise.plans.context import JobContext
from loanwise.plans.frames import JOB_COLUMNS, LoanFrames
from loanwise.plans.publish import publish_parquet
from loanwise.sources.tables import read_extract, read_policies, read_status_updates


def _outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest servicer status of each loan."""
    updates = read_status_updates(spark, source_dir).select("loan_id", "update_ts", "update_id", "loan_status")
    return versions.latest_status(updates)


def policy_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per scoring policy, how well its scores told loans that were later repaid from those that went bad."""
    table = read_policies(spark, source_dir)
    names = table.select("policy_name").distinct()
    inputs = backtest.open_loans(LoanFrames(read_extract(spark, source_dir)).scoring_inputs)
    policies = load_policies(table)
    if policies:
        scored = scoring.policy_scores(inputs, policies, ["loan_id"]).where("score is not null")
    else:
        scored = inputs.select("loan_id", F.lit("").alias("policy_name"), F.lit(0).alias("score")).limit(0)
    counts = backtest.outcome_counts(scored, _outcomes(spark, source_dir), "policy_name", "score")
    return names.join(backtest.separation(counts), "policy_name", "left").na.fill(0, ["bad_loans", "paid_loans"])


def grade_cutoff_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The grade cut-offs that best separate loans later repaid from those that went bad."""
    inputs = backtest.open_loans(LoanFrames(read_extract(spark, source_dir)).scoring_inputs)
    scored = inputs.select("loan_id", scoring.score_expr(STANDARD).alias("score")).where("score is not null")
    return backtest.cutoff_search(backtest.outcome_counts(scored, _outcomes(spark, source_dir), "score"))


def batch_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of each weekly delivery compared with the delivery before it."""
    return drift.batch_drift(read_extract(spark, source_dir))


def batch_grade_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves of borrowers between grades from one weekly delivery to the next."""
    return migration.grade_migration(read_extract(spark, source_dir).select("batch_id", *JOB_COLUMNS))


def quarantined_loan_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of quarantined borrowers' loans, each scored as though it were the borrower's only one."""
    extract = read_extract(spark, source_dir)
    latest = add_member_key(versions.extract_latest_version(extract, JOB_COLUMNS))
    bad = LoanFrames(extract).bad_members
    return scoring.score_members(scoring.own_row_inputs(latest.join(bad, "member_id", "left_semi")), keep=["loan_id"]).select(
        "loan_id", "member_id", "payment_history_pts", "defaulters_history_pts", "financial_health_pts", "loan_score",
        "loan_final_grade",
    )


def member_counts_by_batch_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct borrowers in every range of weekly deliveries, from one stored summary per delivery."""
    path = JobContext.from_session(spark, source_dir).path("summaries/members")
    summaries.add_batches(add_member_key(read_extract(spark, source_dir)).select("batch_id", "member_id"), path)
    return summaries.range_counts(summaries.stored_summaries(spark, path))


def customer_overview_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals of the customer overview per state and loan purpose."""
    f = LoanFrames(read_extract(spark, source_dir))
    return joins.overview_totals(
        f.customers_clean, f.loans_clean, f.repayments_clean, f.delinquencies_clean, f.record_details_clean
    )


def delivery_servicer_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """The servicer status already known when each loan was delivered, and whether the delivery was out of date."""
    return servicing.status_at_delivery(read_extract(spark, source_dir), read_status_updates(spark, source_dir))


def column_dependency_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values of the extract that break a rule by which one text column determines another; the rules
    themselves, unbroken ones too, are published as table ``column_dependencies``."""
    ctx = JobContext.from_session(spark, source_dir)
    extract = read_extract(spark, source_dir)
    texts = [name for name, kind in extract.dtypes if kind == "string" and name != "batch_id"]
    loans = publish_parquet(ctx, versions.extract_latest_version(extract, ["id", *texts]), "dependencies/loans")
    counts = publish_parquet(ctx, dependencies.pair_counts(loans, texts), "dependencies/pair_counts")
    rules = dependencies.column_dependencies(counts)
    rules = publish_parquet(ctx, rules, "dependencies/rules", "column_dependencies", rules.dtypes)
    # At most one row for each two columns.
    broken = rules.where("exceptions > 0").select("determinant", "dependent").collect()
    return dependencies.violations(loans, [tuple(pair) for pair in broken])


#: The year whose month-ends the forecast rests on, and how many months it looks ahead.
FORECAST_YEAR, MONTHS_AHEAD = 2019, 12


def portfolio_status_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans by status for the coming months, if they go on moving as they did between the year's month-ends;
    each loan's statuses at these are published as table ``loan_month_ends``."""
    ctx = JobContext.from_session(spark, source_dir)
    history = forecast.month_end_statuses(read_extract(spark, source_dir), read_status_updates(spark, source_dir), FORECAST_YEAR)
    history = publish_parquet(ctx, history, "forecast/month_ends", "loan_month_ends", history.dtypes)
    shares = publish_parquet(ctx, forecast.transition_shares(history), "forecast/shares")
    # Each month is stored, so that the next one doesn't compute it again.
    months = [publish_parquet(ctx, forecast.last_counts(history), "forecast/month_0")]
    for ahead in range(1, MONTHS_AHEAD + 1):
        months.append(publish_parquet(ctx, forecast.month_later(months[-1], shares), f"forecast/month_{ahead}"))
    numbered = [df.select(F.lit(ahead).alias("months_ahead"), "status", "loans") for ahead, df in enumerate(months)]
    return reduce(DataFrame.unionByName, numbered)
