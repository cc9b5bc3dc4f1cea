"""Back-tests against loops over all pairs of loans, and the cut-off search against all sets of cut-offs."""

import itertools
import random

import numpy as np
import pytest

from loanwise.jobs import job
from loanwise.operators import backtest
from loanwise.operators.scoring import score_expr
from loanwise.plans.frames import LoanFrames
from loanwise.sources.tables import read_extract, read_status_updates
from tests.conftest import data_dir


def _outcome(status):
    status = (status or "").lower()
    return "bad" if "charged off" in status or status == "default" else "paid" if "fully paid" in status else None


def expected_outcomes(spark, source):
    """Borrower -> later outcome, for borrowers whose loan was still open in the extract."""
    latest = {}
    for u in read_status_updates(spark, source).select("loan_id", "update_ts", "update_id", "loan_status").collect():
        latest[u.loan_id] = max(latest.get(u.loan_id, ()), (u.update_ts, u.update_id, u.loan_status or ""))
    rows = LoanFrames(read_extract(spark, source)).keyed.select("member_id", "id", "loan_status").collect()
    return {r.member_id: _outcome(latest[r.id][2]) for r in rows if not _outcome(r.loan_status) and r.id in latest}


def separation(bad, paid):
    pairs = [(p > b) + (p == b) / 2 for p in paid for b in bad]
    gaps = [abs(sum(b <= s for b in bad) / len(bad) - sum(p <= s for p in paid) / len(paid)) for s in bad + paid] if pairs else []
    return (sum(pairs) / len(pairs), max(gaps)) if pairs else (None, None)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_backtest_equals_a_loop_over_pairs(spark, name):
    source = data_dir(name)
    outcomes = expected_outcomes(spark, source)
    scores = [r for r in job("policy_rescore")(spark, source).collect() if r.loan_score is not None]
    rows = job("policy_backtest")(spark, source).collect()
    assert rows
    for row in rows:
        mine = [r for r in scores if r.policy_name == row.policy_name]
        bad, paid = ([r.loan_score for r in mine if outcomes.get(r.member_id) == kind] for kind in ("bad", "paid"))
        assert (row.bad_loans, row.paid_loans) == (len(bad), len(paid))
        assert (row.auc, row.ks) == (pytest.approx(separation(bad, paid)) if bad and paid else (None, None))


def test_a_policy_without_finished_loans_has_no_figures(spark):
    counts = spark.createDataFrame([("x", 1, 0, 5), ("y", 1, 2, 1), ("y", 2, 2, 3)], "policy_name string, score int, bad long, paid long")
    rows = {r[0]: tuple(r[1:]) for r in backtest.separation(counts).collect()}
    assert rows["x"] == (0, 5, None, None)
    assert rows["y"] == (4, 4, pytest.approx((1 * 1 + 3 * 2 + 3 * 1) / 16), pytest.approx(0.25))


def mixing(bad, paid, cutoffs):
    edges = [0, *[c + 1 for c in cutoffs], len(bad)]
    parts = [(sum(bad[a:b]), sum(paid[a:b])) for a, b in zip(edges, edges[1:])]
    return sum(b * p / (b + p) for b, p in parts if b + p)


def test_cutoffs_equal_trying_all_sets():
    rng = random.Random(1)
    for n in (1, 2, 5):
        for _ in range(15):
            bad, paid = ([rng.choice([0, 0, 1, 5, 9]) for _ in range(11)] for _ in range(2))
            found = backtest.best_cutoffs(np.array(bad), np.array(paid), n)
            assert len(set(found)) == n and found == sorted(found) and found[-1] < len(bad) - 1
            best = min(mixing(bad, paid, c) for c in itertools.combinations(range(len(bad) - 1), n))
            assert mixing(bad, paid, found) == pytest.approx(best)


def test_found_cutoffs_beat_the_standard_ones(spark):
    source = data_dir("sf0.01")
    rows = job("grade_cutoff_search")(spark, source).collect()
    assert [r.grade for r in rows] == list("ABCDEF") and rows[5].cutoff is None
    cutoffs = [r.cutoff for r in rows[:5]]
    assert cutoffs == sorted(set(cutoffs), reverse=True) and 0 <= cutoffs[-1] and cutoffs[0] <= 2850
    outcomes = expected_outcomes(spark, source)
    scored = LoanFrames(read_extract(spark, source)).scoring_inputs.select("member_id", score_expr().alias("score")).collect()
    loans = [(r.score, outcomes.get(r.member_id)) for r in scored if r.score is not None]

    def graded(cutoffs):
        bounds = [None, *cutoffs, None]
        for high, low in zip(bounds, bounds[1:]):
            inside = [o for s, o in loans if (low is None or s > low) and (high is None or s <= high)]
            yield inside.count("bad"), inside.count("paid")

    assert [(r.bad_loans, r.paid_loans) for r in rows] == list(graded(cutoffs))
    standard = sum(b * p / (b + p) for b, p in graded([2500, 2000, 1500, 1000, 750]) if b + p)
    assert rows[0].mixing == pytest.approx(sum(b * p / (b + p) for b, p in graded(cutoffs) if b + p))
    assert rows[0].mixing <= standard
