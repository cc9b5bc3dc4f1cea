"""Approximate statistics stay within their stated error against exact values."""

import math

from pyspark.sql import functions as F

from loanwise.functions import member_key
from loanwise.jobs import job
from loanwise.plans.frames import LoanFrames
from loanwise.sources.tables import read_extract
from tests.conftest import data_dir


def test_distinct_members_within_two_percent(spark):
    for name in ("sf0.01", "odd"):
        src = data_dir(name)
        f = LoanFrames(read_extract(spark, src))
        exact = f.keyed.select("member_id").distinct().count()
        est = job("approx_distinct_members")(spark, src).first().estimated_members
        assert abs(est - exact) <= 0.02 * exact
        by_batch = job("approx_distinct_members_by_batch")(spark, src)
        exact_rows = {
            r.batch_id: (r.rows, r.n)
            for r in read_extract(spark, src)
            .groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(member_key()).alias("n"))
            .collect()
        }
        for r in by_batch.collect():
            rows, n = exact_rows[r.batch_id]
            assert r.rows == rows and r.estimated_members <= rows
            assert abs(r.estimated_members - n) <= 0.02 * n


def _rank_ok(values, v, p, tol):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    slack = max(1, math.floor(tol * n))
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= slack for r in ranks)


def test_score_percentiles_and_income_quantiles(spark, fresh_root):
    src = data_dir("sf0.01")
    f = LoanFrames(read_extract(spark, src))
    scores = [r.loan_score for r in f.loan_scores.where("loan_score IS NOT NULL").collect()]
    got = job("approx_score_percentiles")(spark, src).collect()
    assert [r.p for r in got] == [0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]
    assert all(_rank_ok(scores, r.value, r.p, 0.005) for r in got)
    assert [r.value for r in got] == sorted(r.value for r in got)
    incomes = {}
    for r in f.customers_final.select("address_state", "annual_income").collect():
        incomes.setdefault(r.address_state, []).append(float(r.annual_income))
    for r in job("approx_income_quantiles")(spark, src).collect():
        values = incomes[r.address_state]
        assert r.n == len(values)
        assert _rank_ok(values, r.median_income, 0.5, 0.01)
        assert _rank_ok(values, r.p90_income, 0.9, 0.01)


def test_top_titles_normalize_case_and_space(spark):
    src = data_dir("odd")
    got = job("approx_top_emp_titles")(spark, src).collect()
    titles = [r.title for r in got]
    assert len(titles) <= 20 and len(set(titles)) == len(titles)
    assert all(t == t.strip().lower() and t for t in titles)
    exact = (
        read_extract(spark, src)
        .select(F.lower(F.trim("emp_title")).alias("t"))
        .where("t IS NOT NULL AND t <> ''")
        .groupBy("t")
        .count()
    )
    counts = {r.t: r["count"] for r in exact.collect()}
    n = sum(counts.values())
    for r in got:
        assert abs(r.estimated_rows - counts[r.title]) <= 0.001 * n
    twentieth = sorted(counts.values(), reverse=True)[19]
    for t, c in counts.items():
        if c > twentieth + 0.002 * n:
            assert t in titles


def test_distinct_estimate_ignores_repeats_and_order(spark):
    from loanwise.operators import approx

    keyed = read_extract(spark, data_dir("odd")).select(member_key().alias("member_id"))
    once = approx.approx_distinct_members(keyed).first()[0]
    twice = approx.approx_distinct_members(keyed.unionByName(keyed).orderBy(F.rand(3))).first()[0]
    assert once == twice
