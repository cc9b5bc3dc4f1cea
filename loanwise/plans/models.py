"""Named model jobs, each a function of ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanwise.operators import models, scoring, versions
from loanwise.operators.policy import STANDARD
from loanwise.plans.context import JobContext
from loanwise.plans.frames import LoanFrames
from loanwise.plans.publish import publish_parquet
from loanwise.sources.tables import read_extract

MODEL_COLUMNS = (
    "id", "loan_status", "loan_amnt", "int_rate", "installment", "annual_inc", "emp_length", "term",
    "delinq_2yrs", "pub_rec", "pub_rec_bankruptcies", "inq_last_6mths", "tot_hi_cred_lim", "grade",
    "home_ownership", "purpose", "verification_status",
)


def default_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of charge-off for every open loan, from a model trained on the
    finished loans of the latest extract versions; ``holdout_auc`` measures the
    model on finished loans it did not see."""
    latest = versions.extract_latest_version(read_extract(spark, source_dir), MODEL_COLUMNS)
    scored, auc = models.default_risk(latest)
    return scored.withColumn("holdout_auc", F.lit(auc))


def score_weight_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fitted weights of the three score groups next to the standard 20/45/35."""
    frames = LoanFrames(read_extract(spark, source_dir))
    points = scoring.with_points(frames.scoring_inputs, STANDARD).select(
        "member_id", "loan_status", *scoring.ALL_POINTS
    )
    # The fit and its measurement read the points many times.
    stored = publish_parquet(JobContext.from_session(spark, source_dir), points, "work/score_points")
    return models.fit_group_weights(stored)
