"""Laws that tie the scoring jobs together, checked on the test tables."""

import pytest
from pyspark.sql import functions as F

from loanwise.jobs import job
from tests.conftest import data_dir
from tests.oracle import spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request):
    return data_dir(request.param)


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


def test_standard_policy_rows_equal_loan_scores(spark, fresh_root, source):
    rescored = job("policy_rescore")(spark, source)
    standard = rescored.where(F.col("policy_name") == "standard").drop("policy_name")
    assert _sorted(standard) == _sorted(job("loan_scores")(spark, source))
    names = {r.policy_name for r in rescored.select("policy_name").distinct().collect()}
    assert names == {"standard", "strict", "lenient"}


def test_counts_add_up(spark, fresh_root, source):
    scores = job("loan_scores")(spark, source)
    n = scores.count()
    assert job("grade_distribution")(spark, source).agg(F.sum("members")).first()[0] == n
    shift = job("policy_grade_shift")(spark, source)
    assert shift.agg(F.sum("members")).first()[0] == n
    assert shift.where(F.col("standard_grade").isNull() & F.col("corrected_grade").isNotNull()).count() == 0
    assert job("corrected_policy_scores")(spark, source).count() == n


def test_score_is_sum_of_parts_and_in_range(spark, fresh_root, source):
    for r in job("loan_scores")(spark, source).where("loan_score IS NOT NULL").collect():
        parts = r.payment_history_pts + r.defaulters_history_pts + r.financial_health_pts
        assert abs(parts - r.loan_score) < 1e-6
        assert 0 <= r.loan_score <= 2850


def test_deciles_never_decrease(spark, fresh_root, source):
    rows = job("score_deciles")(spark, source).orderBy("decile").collect()
    assert [r.decile for r in rows] == list(range(1, 10))
    values = [r.boundary for r in rows]
    assert values == sorted(values)


def test_unscored_and_scored_members_partition_the_clean_borrowers(spark, fresh_root, source):
    scored = {r.member_id for r in job("loan_scores")(spark, source).select("member_id").collect()}
    unscored = {r.member_id for r in job("unscored_members")(spark, source).collect()}
    bad = {r.member_id for r in job("bad_members_quarantine")(spark, source).collect()}
    every = {r.member_id for r in job("member_key")(spark, source).select("member_id").distinct().collect()}
    assert scored.isdisjoint(unscored) and scored.isdisjoint(bad) and unscored.isdisjoint(bad)
    assert scored | unscored | bad == every


def test_reason_codes_match_plain_ranking(spark, fresh_root, source):
    from loanwise.operators import scoring

    top = scoring.max_points()
    weight = {**{c: 0.20 for c in scoring.PAYMENT_POINTS}, **{c: 0.45 for c in scoring.DEFAULT_POINTS},
              **{c: 0.35 for c in scoring.FINANCIAL_POINTS}}
    points = {}
    for r in job("member_points")(spark, source).collect():
        points.setdefault(r.member_id, []).append(r)
    for r in job("score_reason_codes")(spark, source).collect():
        candidates = []
        for p in points[r.member_id]:
            entries = []
            for i, c in enumerate(scoring.ALL_POINTS):
                v = getattr(p, c)
                if v is None:
                    entries.append((1, 0.0, -i, c))
                elif (top[c] - float(v)) * weight[c] > 0:
                    entries.append((0, (top[c] - float(v)) * weight[c], -i, c))
            names = [e[3] for e in sorted(entries, reverse=True)[:3]]
            candidates.append(names + [None] * (3 - len(names)))
        assert [r.reason_1, r.reason_2, r.reason_3] in candidates
