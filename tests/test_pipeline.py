"""The whole batch job: zones, catalog, and reruns into the same place."""

import glob
import os

from loanwise import schemas as S
from loanwise.plans import pipeline
from tests.conftest import data_dir
from tests.oracle import compare

AS_OF = "2019-04-01 00:00:00"


def _snapshot(spark, root):
    out = {}
    for dataset in (S.CLEAN_CUSTOMERS + "_parquet", S.CLEAN_LOANS + "_parquet", S.FINAL_CUSTOMERS, S.SCORES,
                    S.BAD_MEMBERS):
        rows = spark.read.parquet(f"{root}/{dataset}").collect()
        out[dataset] = sorted(map(tuple, rows), key=repr)
    return out


def test_pipeline_writes_zones_and_reruns_identically(spark, scratch):
    source = data_dir("sf0.001")
    root = os.path.join(scratch, "pipeline-root")
    scores = pipeline.run_pipeline(spark, source, root, as_of=AS_OF, database="lw_test")
    first = _snapshot(spark, root)
    assert scores.count() == len(first[S.SCORES])
    for zone in ("raw", "cleaned", "bad", "cleaned_final", "processed"):
        assert os.path.isdir(os.path.join(root, zone))
    assert len(glob.glob(os.path.join(root, S.BAD_MEMBERS_CSV, "part-*.csv"))) == 1
    tables = {t.name for t in spark.catalog.listTables("lw_test")}
    assert {name for name, _, _ in S.CATALOG_TABLES} <= tables
    assert {S.OVERVIEW_VIEW, S.OVERVIEW_TABLE} <= tables
    counts = {r.table_name: r.row_count for r in pipeline.catalog_row_counts(spark, "lw_test").collect()}
    assert counts["customer_new"] == len(first[S.FINAL_CUSTOMERS])

    # A rerun into the same root replaces everything and gives the same content.
    pipeline.run_pipeline(spark, source, root, as_of=AS_OF, database="lw_test")
    assert _snapshot(spark, root) == first
    counts2 = {r.table_name: r.row_count for r in pipeline.catalog_row_counts(spark, "lw_test").collect()}
    assert counts2 == counts


def test_overview_matches_left_join_chain(spark, fresh_root):
    from loanwise.operators import joins
    from loanwise.plans.frames import LoanFrames
    from loanwise.sources.tables import read_extract

    source = data_dir("odd")
    f = LoanFrames(read_extract(spark, source), AS_OF)
    df = joins.customer_loan_overview(
        f.customers_clean, f.loans_clean, f.repayments_clean, f.delinquencies_clean, f.record_details_clean
    )
    assert len(df.columns) == 35
    customers = f.customers_clean.count()
    assert df.count() >= customers
    assert df.select("member_id").distinct().count() == f.customers_clean.select("member_id").distinct().count()
