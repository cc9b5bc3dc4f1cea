"""Every job that has reference SQL returns the same rows as DuckDB running that
SQL over the same tables."""

import pytest

from loanwise.jobs import job
from loanwise.plans.sql import oracle_queries
from tests.conftest import data_dir
from tests.oracle import compare

ORDERED = {"duplicate_member_report", "purpose_counts", "top_duplicate_members"}
SQL = oracle_queries()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, fresh_root, dataset, name):
    source = data_dir(dataset)
    df = job(name)(spark, source)
    problems = compare(df, SQL[name], source, ordered=name in ORDERED)
    assert not problems, "\n".join(problems[:5])
