"""Drift and grade moves between weekly deliveries, against plain Python and full rescoring."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loanwise.jobs import job
from loanwise.operators.drift import batch_drift
from loanwise.operators.migration import grade_migration
from loanwise.plans.frames import LoanFrames
from loanwise.sources.tables import read_extract
from tests.conftest import data_dir


def plain_drift(rows, columns, texts):
    """Every column of every batch, one after another."""
    batches = defaultdict(dict)
    for r in rows:
        batches[r["batch_id"]][r["id"]] = r
    out, before = {}, {}
    for batch in sorted(batches):
        for column in columns:
            values = [r[column] for r in batches[batch].values()]
            filled = ["NaN" if isinstance(v, float) and math.isnan(v) else v for v in values if v is not None]
            drift, now, then = None, Counter(filled), before.get(column)
            if now and then:
                share = {v: now[v] / now.total() - then[v] / then.total() for v in now | then}
                if column in texts:
                    drift = sum(map(abs, share.values())) / 2
                else:
                    total, drift = 0, 0
                    for v in sorted(share, key=lambda v: math.inf if v == "NaN" else v):
                        total += share[v]
                        drift = max(drift, abs(total))
            out[batch, column] = (1 - len(filled) / len(values), drift)
            before[column] = now
    return out


def assert_drift(extract, found):
    columns = [c for c in extract.columns if c not in ("id", "batch_id", "extract_ts")]
    texts = [n for n, kind in extract.dtypes if kind == "string"]
    expected = plain_drift([r.asDict() for r in extract.collect()], columns, texts)
    rows = {(r.batch_id, r.column_name): (r.null_share, r.drift) for r in found.collect()}
    assert set(rows) == set(expected)
    for key, (nulls, drift) in expected.items():
        assert rows[key][0] == pytest.approx(nulls, abs=1e-12), key
        assert rows[key][1] == (drift if drift is None else pytest.approx(drift, abs=1e-9)), key


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_drift_of_the_extract(spark, name):
    extract = read_extract(spark, data_dir(name))
    assert_drift(extract, job("batch_drift_report")(spark, data_dir(name)))


def test_drift_of_odd_values(spark):
    """Values made up for the test: NaN, infinities, both zeros, numbers far apart, and empty batches."""
    inf, nan = math.inf, math.nan
    values = {
        "a": [nan, inf, -inf, 0.0, -0.0, 1e-300, 1e300, -5.0, 5.0, None],
        "b": [nan, nan, inf, -1e300, 0.001, 5.0, 5.0000001, None, None, None],
        "c": [None] * 4, "d": [1.0, 2.0], "e": [2.0, 1.0, 1.0, 2.0],
    }
    rows = [(batch, i, v, None if v is None else str(v)) for batch, vs in values.items() for i, v in enumerate(vs)] * 2
    extract = spark.createDataFrame(rows, "batch_id string, id long, x double, t string")
    assert_drift(extract, batch_drift(extract))
    same = {r.column_name: r.drift for r in batch_drift(extract).where("batch_id = 'e'").collect()}
    assert same == {"x": 0.0, "t": 0.0}


def test_drift_joins_only_totals(spark):
    # Values are never joined, as one side of such a join may be sent to every task.
    rows = spark.createDataFrame([(1, "a", "x", 1.0), (2, "b", "y", 2.0)], "id bigint, batch_id string, t string, n double")
    plan = batch_drift(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2


def full_rescoring(extract):
    """Score the whole view after each batch and compare each borrower's state with the one before."""
    states, out = {}, Counter()
    for (batch,) in sorted(extract.select("batch_id").distinct().collect()):
        view = extract.where(F.col("batch_id") <= batch).groupBy("id").agg(
            F.max_by(F.struct(*extract.columns), "batch_id").alias("r")
        ).select("r.*")
        scores = LoanFrames(view).loan_scores.collect()
        now = {r.member_id: r.loan_final_grade if r.loan_score is not None else "ungraded" for r in scores}
        assert len(now) == len(scores)
        out.update((batch, states.get(m, "absent"), now.get(m, "absent")) for m in states | now)
        states = now
    return dict(out)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_grade_migration_equals_full_rescoring(spark, name):
    extract = read_extract(spark, data_dir(name))
    batches = [r[0] for r in extract.select("batch_id").distinct().orderBy("batch_id").collect()]
    # Every third batch is enough here, and leaves borrowers whose rows come together.
    extract = extract.where(F.col("batch_id").isin(batches[::3])).drop("desc")
    rows = grade_migration(extract).collect()
    assert {tuple(r)[:3]: r.members for r in rows} == full_rescoring(extract) and len(rows) == len({tuple(r)[:3] for r in rows})


def test_flows_between_batches_agree(spark):
    rows = job("batch_grade_migration")(spark, data_dir("sf0.01")).collect()
    after, before = Counter(), Counter()
    for r in rows:
        after[r.batch_id] += r.members * (r.to_grade != "absent")
        before[r.batch_id] += r.members * (r.from_grade != "absent")
    batches = sorted(after)
    assert len(batches) > 2 and [after[b] for b in batches[:-1]] == [before[b] for b in batches[1:]]


def test_quarantined_loans_are_scored_one_by_one(spark):
    source = data_dir("odd")
    extract = read_extract(spark, source)
    found = {r.loan_id: tuple(r)[1:] for r in job("quarantined_loan_scores")(spark, source).collect()}
    frames = LoanFrames(extract)
    bad = {r.member_id for r in frames.bad_members.collect()}
    assert found and {row[0] for row in found.values()} <= bad
    latest = job("extract_latest_version")(spark, source)
    for loan in sorted(found)[:4]:
        alone = LoanFrames(latest.where(F.col("id") == loan)).loan_scores.collect()
        assert [tuple(r) for r in alone] == [found[loan]]
