"""Catalog publishing: external tables, refresh after rewrite, the overview view."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loanwise.operators import joins
from loanwise.plans.frames import LoanFrames
from loanwise.sources import catalog, files
from loanwise.sources.tables import read_extract
from tests.conftest import data_dir
from tests.oracle import spark_rows


def test_external_table_validates_refreshes_and_repoints(spark, scratch):
    base = tempfile.mkdtemp(dir=scratch)
    first, second = os.path.join(base, "v1"), os.path.join(base, "v2")
    schema = [("k", "bigint"), ("v", "string")]
    files.write_parquet(spark.createDataFrame([(1, "a")], "k bigint, v string"), first)
    catalog.register_external_table(spark, "lw_cat.t", schema, first)
    assert [tuple(r) for r in spark.table("lw_cat.t").collect()] == [(1, "a")]

    # Rewriting the files and registering again shows the new data.
    files.write_parquet(spark.createDataFrame([(2, "b"), (3, "c")], "k bigint, v string"), first)
    catalog.register_external_table(spark, "lw_cat.t", schema, first)
    assert sorted(tuple(r) for r in spark.table("lw_cat.t").collect()) == [(2, "b"), (3, "c")]

    # A new location re-points the table; the old files stay where they are.
    files.write_parquet(spark.createDataFrame([(4, "d")], "k bigint, v string"), second)
    catalog.register_external_table(spark, "lw_cat.t", schema, second)
    assert [tuple(r) for r in spark.table("lw_cat.t").collect()] == [(4, "d")]
    assert spark.read.parquet(first).count() == 2

    with pytest.raises(ValueError):
        catalog.register_external_table(spark, "lw_cat.u", schema + [("missing", "int")], second)


def test_rename_rejects_unknown_columns(spark):
    from loanwise.operators.cleaning import rename_columns

    df = spark.createDataFrame([(1.0,)], "tot_hi_cred_lim double")
    assert rename_columns(df, {"tot_hi_cred_lim": "total_high_credit_limit"}).columns == ["total_high_credit_limit"]
    with pytest.raises(ValueError):
        rename_columns(df, {"tot_hi_cred_limit": "total_high_credit_limit"})


def test_overview_view_equals_dataframe_overview(spark, fresh_root):
    from loanwise.jobs import job

    source = data_dir("sf0.001")
    snapshot = job("customer_loan_overview")(spark, source)
    database = spark.conf.get("spark.loanwise.database", "loanwise")
    view = spark.table(f"{database}.customers_loan_view")
    f = LoanFrames(read_extract(spark, source))
    frame = joins.customer_loan_overview(
        f.customers_clean, f.loans_clean, f.repayments_clean, f.delinquencies_clean, f.record_details_clean
    )
    expected = sorted(spark_rows(frame), key=repr)
    assert sorted(spark_rows(view), key=repr) == expected
    assert sorted(spark_rows(snapshot), key=repr) == expected


def test_snapshot_table_survives_a_stopped_write(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS lw_snapshot")
    catalog.materialize_table(spark.range(3), "lw_snapshot.t")
    stop = F.when(F.col("id") >= 0, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long")
    with pytest.raises(Exception, match="stopped"):
        catalog.materialize_table(spark.range(5).select(stop.alias("id")), "lw_snapshot.t")
    catalog.materialize_table(spark.range(7), "lw_snapshot.t")
    assert spark.table("lw_snapshot.t").count() == 7
    catalog.materialize_table(spark.range(2).selectExpr("id", "'x' AS name"), "lw_snapshot.t")
    assert spark.table("lw_snapshot.t").columns == ["id", "name"]


def test_overview_rows_by_hand(spark):
    """Repeated keys multiply rows, a missing partner leaves NULLs, in the frame and in the view's SQL."""
    spark.sql("CREATE DATABASE IF NOT EXISTS lw_by_hand")
    keys = {"customer": [("m1", None), ("m2", None)], "loan": [("m1", 1), ("m1", 2)], "loan_repayment": [(None, 1), (None, 1)],
            "loan_defaulter_deling": [("m1", None)], "loan_defaulter_detail_records_enq": [("m2", None), ("m2", None)]}
    frames = []
    for name, key, columns in joins.OVERVIEW_TABLES:
        rows = spark.createDataFrame(keys[name], "member_id string, loan_id long")
        extra = [F.lit(f"{name}.{c}").alias(c) for c in columns if c != "loan_id"]
        frames.append(rows.select("member_id", "loan_id", *extra))
        catalog.materialize_table(frames[-1], f"lw_by_hand.{name}")
    expected = [
        ("m1", 1, True, True, False), ("m1", 1, True, True, False), ("m1", 2, False, True, False),
        ("m2", None, False, False, True), ("m2", None, False, False, True),
    ]
    for table in (joins.customer_loan_overview(*frames), spark.sql(joins.overview_sql("lw_by_hand"))):
        found = [(r.member_id, r.loan_id, r.last_payment_date is not None, r.delinq_amnt is not None, r.pub_rec is not None) for r in table.collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)
