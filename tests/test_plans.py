"""Physical plans stay JVM-side, prune columns and push filters to the scan."""

from loanwise.jobs import job
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, fresh_root):
    from loanwise.plans.frames import LoanFrames
    from loanwise.sources.tables import read_extract

    df = LoanFrames(read_extract(spark, data_dir("sf0.001")), "2019-01-01 00:00:00").loan_scores
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "PushedFilters: [IsNotNull(annual_inc)" in plan
    assert "desc:" not in plan
    assert "NOT IN" not in plan.upper() or "LeftAnti" in plan


def test_no_python_in_any_report(spark, fresh_root):
    names = [
        "customers_final", "score_rank_by_state", "score_deciles", "exposure_rollup", "extract_latest_version",
        "extract_lines_typed", "cleaning_rule_counts", "approx_score_percentiles",
    ]
    for name in names:
        plan = _plan(job(name)(spark, data_dir("sf0.001")))
        assert not any(node in plan for node in PYTHON_NODES), name
        assert "CartesianProduct" not in plan, name


def test_status_history_never_sorts_all_updates_of_a_loan(spark):
    from loanwise.operators import history
    from loanwise.sources.tables import read_status_updates

    plan = _plan(history.status_versions(read_status_updates(spark, data_dir("sf0.001"))))
    assert not any(node in plan for node in PYTHON_NODES)
    by_update = [line for line in plan.splitlines() if " Window " in line and "update_ts" in line]
    assert by_update and all("day#" in line for line in by_update)
