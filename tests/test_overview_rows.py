"""The overview and the scores planned from single rows equal the joins of the cleaned tables."""

from collections import Counter

from pyspark.sql import functions as F

from loanwise.operators import joins, scoring
from loanwise.plans.frames import LoanFrames
from loanwise.sources.tables import read_extract
from tests.conftest import data_dir

AS_OF = "2019-04-01 00:00:00"


def _frames(spark):
    """Loans of which some have no id, share it with another borrower's, or have an amount that can't be read."""
    loans = read_extract(spark, data_dir("sf0.001"))
    n = F.pmod(F.xxhash64("id"), F.lit(1000))
    return LoanFrames(loans.withColumns({
        "id": F.when(n % 31 == 0, None).when(n % 7 == 0, n).otherwise(F.col("id")),
        "total_pymnt": F.when(n % 13 == 0, float("nan")).otherwise(F.col("total_pymnt")),
    }), AS_OF)


def _rows(df):
    return Counter(map(repr, df.collect()))


def test_overview_equals_the_joined_tables(spark):
    f = _frames(spark)
    joined = joins.customer_loan_overview(f.customers_clean, f.loans_clean, f.repayments_clean, f.delinquencies_clean, f.record_details_clean)
    assert f.overview.schema.simpleString() == joined.schema.simpleString()
    assert _rows(f.overview) == _rows(joined)


def test_scoring_inputs_equal_the_join_with_all_repayments(spark):
    f = _frames(spark)
    joined = scoring.single_row_inputs(f.keyed, f.repayments_clean, f.bad_members)
    assert _rows(f.scoring_inputs.select(*joined.columns)) == _rows(joined)
