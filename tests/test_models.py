"""Model jobs measured on held-out rows."""

import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from loanwise.jobs import job
from loanwise.operators import models
from loanwise.plans.frames import LoanFrames
from loanwise.operators import scoring
from loanwise.sources.tables import read_extract
from tests.conftest import data_dir


def test_default_risk_learns_a_planted_signal(spark):
    # Made-up loans: charge-off odds rise with the interest rate.
    rng = random.Random(3)
    rows = []
    for i in range(4000):
        rate = rng.uniform(5, 30)
        status = "Charged Off" if rng.random() < (rate - 5) / 25 else "Fully Paid"
        if i % 5 == 0:
            status = "Current"
        rows.append((i, status, 10000.0, rate, 300.0, 60000.0, "2 years", " 36 months", 0.0, 0.0, 0.0, 1.0,
                     50000.0, "B", "RENT", "car", "Verified"))
    schema = ("id bigint, loan_status string, loan_amnt double, int_rate double, installment double, "
              "annual_inc double, emp_length string, term string, delinq_2yrs double, pub_rec double, "
              "pub_rec_bankruptcies double, inq_last_6mths double, tot_hi_cred_lim double, grade string, "
              "home_ownership string, purpose string, verification_status string")
    scored, auc = models.default_risk(spark.createDataFrame(rows, schema))
    assert auc > 0.75
    out = scored.collect()
    assert len(out) == 800 and all(0.0 <= r.p_charged_off <= 1.0 for r in out)


def test_group_weights_are_a_valid_split(spark):
    f = LoanFrames(read_extract(spark, data_dir("sf0.01")))
    points = scoring.with_points(f.scoring_inputs).select("member_id", "loan_status", *scoring.ALL_POINTS)
    rows = models.fit_group_weights(points).collect()
    weights = [r.fitted_weight for r in rows]
    assert [r.score_group for r in rows] == list(models.GROUPS)
    assert all(w >= 0 for w in weights) and abs(sum(weights) - 1) < 1e-9
    assert [r.standard_weight for r in rows] == [0.20, 0.45, 0.35]
    assert rows[0].fitted_auc >= rows[0].standard_auc - 0.02


def test_default_risk_in_a_session_that_observed_a_query(spark):
    # Made-up loans, paid and charged off in turn; every fourth one is open.
    rows = [(i, "Current" if i % 4 == 0 else ("Fully Paid", "Charged Off")[i % 2], 10000.0, 5.0 + i % 20, 300.0, 60000.0,
             "2 years", " 36 months", 0.0, 0.0, 0.0, 1.0, 50000.0, "B", "RENT", "car", "Verified") for i in range(200)]
    schema = ("id bigint, loan_status string, loan_amnt double, int_rate double, installment double, "
              "annual_inc double, emp_length string, term string, delinq_2yrs double, pub_rec double, "
              "pub_rec_bankruptcies double, inq_last_6mths double, tot_hi_cred_lim double, grade string, "
              "home_ownership string, purpose string, verification_status string")
    loans = spark.createDataFrame(rows, schema)
    observed = Observation()
    loans.observe(observed, F.count("*").alias("rows")).collect()
    assert observed.get == {"rows": 200}
    scored, _ = models.default_risk(loans)
    assert scored.count() == 50


def test_group_weights_are_fitted_on_stored_points(spark, monkeypatch, fresh_root):
    # The fit reads its input many times, so the scoring joins must not be part of it.
    monkeypatch.setattr(models, "fit_group_weights", lambda points: points)
    points = job("score_weight_fit")(spark, data_dir("sf0.001"))
    assert points.count() > 0
    assert "Join" not in points._jdf.queryExecution().optimizedPlan().toString()
