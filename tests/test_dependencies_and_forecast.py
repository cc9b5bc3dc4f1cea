"""Column dependencies and the status forecast against plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow.parquet as pq
import pytest

from loanwise.operators import dependencies, forecast
from loanwise.plans.monitoring import column_dependency_violations, portfolio_status_forecast
from tests.conftest import data_dir
from tests.oracle import spark_rows


def rules_and_violations(rows, columns):
    rules, broken = {}, set()
    for a, b in permutations(columns, 2):
        found = [(r[a], r[b]) for r in rows if r[a] is not None and r[b] is not None]
        often = Counter(x for x, _ in found)
        groups = defaultdict(Counter)
        for x, y in found:
            if often[x] > 1:
                groups[x][y] += 1
        expected = {x: min(ys, key=lambda y: (-ys[y], y)) for x, ys in groups.items()}
        loans = sum(ys.total() for ys in groups.values())
        missed = loans - max(sum(groups.values(), Counter()).values(), default=0)
        exceptions = loans - sum(ys[expected[x]] for x, ys in groups.items())
        if missed > 0 and 10 * exceptions <= missed:
            rules[a, b] = loans, exceptions
            broken |= {(a, b, x, expected[x], y, n) for x, ys in groups.items() for y, n in ys.items() if y != expected[x]}
    return rules, broken


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_violations_equal_plain_python(spark, fresh_root, dataset):
    table = pq.read_table(f"{data_dir(dataset)}/loan_extract.parquet")
    loans = {r["id"]: r for r in sorted(table.to_pylist(), key=lambda r: (r["extract_ts"], r["batch_id"]))}
    texts = [f.name for f in table.schema if str(f.type) == "string" and f.name != "batch_id"]
    rules, broken = rules_and_violations(list(loans.values()), texts)
    found = spark_rows(column_dependency_violations(spark, data_dir(dataset)))
    assert len(found) == len(set(found)) and set(found) == broken
    stored = spark.table("loanwise.column_dependencies").collect()
    assert {(r.determinant, r.dependent): (r.loans, r.exceptions) for r in stored} == rules and ("sub_grade", "grade") in rules


def test_planted_violations_ties_and_empty_tables(spark):
    rows = [(f"{g}{i % 3}", g, None) for g in "ABCD" for i in range(12)] + [("A1", "D", "x"), ("Z1", "A", "x"), ("Z1", "B", "y")]
    table = spark.createDataFrame(rows, "sub string, grade string, `odd.name` string")
    rules, broken = rules_and_violations([dict(zip(table.columns, r)) for r in rows], table.columns)
    found = dependencies.column_dependencies(dependencies.pair_counts(table, table.columns)).collect()
    assert {(r.determinant, r.dependent): (r.loans, r.exceptions) for r in found} == rules
    assert set(spark_rows(dependencies.violations(table, list(rules)))) == broken >= {("sub", "grade", "A1", "A", "D", 1), ("sub", "grade", "Z1", "A", "B", 1)}
    assert dependencies.column_dependencies(dependencies.pair_counts(table.limit(0), table.columns)).count() == 0
    assert dependencies.violations(table, []).count() == 0


def expected_forecast(extract, updates):
    reports = defaultdict(list)
    for r in extract:
        reports[r["id"]].append((r["extract_ts"], 0, r["batch_id"], r["loan_status"]))
    for u in updates:
        if u["loan_id"] in reports:
            reports[u["loan_id"]].append((u["update_ts"], 1, u["update_id"], u["loan_status"]))
    ends = [dt.datetime(2019 + m // 12, m % 12 + 1, 1, tzinfo=dt.timezone.utc) for m in range(1, 13)]
    states = {}
    for loan, found in reports.items():
        found = [(t, kind, name, status.lower().strip(" ")) for t, kind, name, status in found if status is not None]
        states[loan] = [max((r for r in found if r[0] < end), default=[None])[-1] for end in ends]
    moves = defaultdict(Counter)
    for line in states.values():
        for s, t in zip(line, line[1:]):
            if s is not None:
                moves[s][t] += 1
    names = {s for line in states.values() for s in line if s is not None}
    now = {s: float(sum(line[-1] == s for line in states.values())) for s in names}
    rows = {(0, s): n for s, n in now.items()}
    for ahead in range(1, 13):
        then = dict.fromkeys(names, 0.0)
        for s, n in now.items():
            for t, k in (moves[s] or {s: 1}).items():
                then[t] += n * k / (moves[s].total() or 1)
        now = then
        rows |= {(ahead, s): n for s, n in now.items()}
    return states, rows


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_forecast_equals_plain_python(spark, fresh_root, dataset):
    source = data_dir(dataset)
    states, expected = expected_forecast(*[pq.read_table(f"{source}/{t}.parquet").to_pylist() for t in ("loan_extract", "status_updates")])
    rows = spark_rows(portfolio_status_forecast(spark, source))
    assert len(rows) == len(expected) and {(m, s): n for m, s, n in rows} == pytest.approx(expected)
    for ahead in range(13):
        assert sum(n for m, _, n in rows if m == ahead) == pytest.approx(sum(n for m, _, n in rows if m == 0))
    stored = {(r.loan_id, r.month_end.month): r.status for r in spark.table("loanwise.loan_month_ends").collect()}
    assert stored == {(loan, m): s for loan, line in states.items() for m, s in enumerate(line, 1) if s is not None}


def test_month_ends_are_those_of_utc_and_a_final_status_keeps_its_loans(spark):
    at = lambda *t: dt.datetime(*t, tzinfo=dt.timezone.utc)
    # Made-up reports around a month's end, with a tie between an update and an extract row.
    extract = spark.createDataFrame([(1, "a", at(2018, 5, 1), " Current "), (2, "a", at(2019, 12, 5), "Late"), (3, "a", at(2020, 1, 1), "Late")],
                                    "id long, batch_id string, extract_ts timestamp, loan_status string")
    updates = spark.createDataFrame([(7, 1, at(2019, 1, 31, 23, 59, 59), "Late"), (8, 1, at(2019, 2, 1), "Paid"), (9, 2, at(2019, 12, 5), "PAID"),
                                     (10, 4, at(2019, 3, 1), "Lost"), (11, 1, at(2019, 6, 1), None)],
                                    "update_id long, loan_id long, update_ts timestamp, loan_status string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = forecast.month_end_statuses(extract, updates, 2019).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {(r.loan_id, r.month_end.month): r.status for r in found} == {(1, 1): "late", **{(1, m): "paid" for m in range(2, 13)}, (2, 12): "paid"}
    counts, nothing = spark.createDataFrame([("end", 3.0)], "status string, loans double"), "status string, next_status string, share double"
    assert spark_rows(forecast.month_later(counts, spark.createDataFrame([], nothing))) == [("end", 3.0)]
