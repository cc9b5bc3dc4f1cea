"""Point rules, weights and grades on hand-built rows, band edges included."""

from decimal import Decimal

import pytest

from loanwise.operators import scoring
from loanwise.operators.policy import CORRECTED, STANDARD, ScoringPolicy, load_policies, policy_check

D = Decimal
INPUT_SCHEMA = (
    "member_id string, loan_id bigint, funded_amount decimal(18,2), monthly_installment decimal(18,2), "
    "total_payment_received decimal(18,2), last_payment_amount decimal(18,2), loan_status string, "
    "pub_rec int, pub_rec_bankruptcies int, inq_last_6mths int, delinq_2yrs int, home_ownership string, "
    "total_high_credit_limit decimal(18,2), grade string, sub_grade string"
)


def row(**kw):
    base = dict(
        member_id="m", loan_id=1, funded_amount=D("1000.00"), monthly_installment=D("100.00"),
        total_payment_received=D("600.00"), last_payment_amount=D("100.00"), loan_status="Current",
        pub_rec=0, pub_rec_bankruptcies=0, inq_last_6mths=0, delinq_2yrs=0, home_ownership="RENT",
        total_high_credit_limit=D("100000.00"), grade="A", sub_grade="A1",
    )
    base.update(kw)
    return tuple(base[k.split()[0]] for k in INPUT_SCHEMA.split(", "))


def points(spark, rows, name, policy=STANDARD):
    df = spark.createDataFrame(rows, INPUT_SCHEMA)
    return [r[0] for r in scoring.with_points(df, policy, [name]).select(name).collect()]


@pytest.mark.parametrize(
    "paid,expected",
    [("49.99", 100), ("50.00", 100), ("99.99", 100), ("100.00", 500), ("150.00", 650), ("150.01", 800), (None, 0)],
)
def test_last_payment_bands(spark, paid, expected):
    value = None if paid is None else D(paid)
    assert points(spark, [row(last_payment_amount=value)], "last_payment_pts") == [expected]


@pytest.mark.parametrize(
    "total,expected", [("500.00", 650), ("499.99", 500), ("0.01", 500), ("0.00", 0), (None, 0), ("-5.00", None)]
)
def test_total_payment_bands(spark, total, expected):
    value = None if total is None else D(total)
    assert points(spark, [row(total_payment_received=value)], "total_payment_pts") == [expected]


@pytest.mark.parametrize(
    "count,std,corr", [(0, 800, 800), (2, 250, 250), (3, 100, 100), (5, 100, 100), (6, 750, 0), (None, 750, 0), (-1, None, None)]
)
def test_delinquency_bands_and_correction(spark, count, std, corr):
    assert points(spark, [row(delinq_2yrs=count)], "delinq_pts") == [std]
    assert points(spark, [row(delinq_2yrs=count)], "delinq_pts", CORRECTED) == [corr]


@pytest.mark.parametrize("count,records,enq", [(0, 800, 800), (1, 250, 250), (4, 100, 100), (9, 100, 0), (None, 100, 0)])
def test_record_and_inquiry_bands(spark, count, records, enq):
    assert points(spark, [row(pub_rec=count)], "public_records_pts") == [records]
    assert points(spark, [row(pub_rec_bankruptcies=count)], "public_bankruptcies_pts") == [records]
    assert points(spark, [row(inq_last_6mths=count)], "enq_pts") == [enq]


@pytest.mark.parametrize(
    "status,expected",
    [("Fully Paid", 800), ("FULLY PAID", 800), ("current", 500), ("In Grace Period", 250),
     ("Late (16-30 days)", 100), ("Late (31-120 days)", 100), ("Charged Off", 0), ("Default", 0), (None, 0),
     ("Does not meet the credit policy. Status:Fully Paid", 800)],
)
def test_loan_status_points(spark, status, expected):
    assert points(spark, [row(loan_status=status)], "loan_status_pts") == [expected]


@pytest.mark.parametrize(
    "home,expected",
    [("OWN", 800), ("UNKNOWN", 800), ("Own ", None), ("rent", 500), ("MORTGAGE", 250), ("ANY", 100),
     (None, 100), ("OTHER", None), ("NONE", None)],
)
def test_home_points(spark, home, expected):
    assert points(spark, [row(home_ownership=home)], "home_pts") == [expected]


@pytest.mark.parametrize(
    "funded,std,corr",
    [("10000.00", 800, 800), ("20000.00", 650, 650), ("30000.00", 500, 500), ("30000.01", 0, 250),
     ("50000.00", 0, 250), ("70000.00", 100, 100), ("70000.01", 0, 0)],
)
def test_credit_limit_bands(spark, funded, std, corr):
    r = [row(funded_amount=D(funded))]
    assert points(spark, r, "credit_limit_pts") == [std]
    assert points(spark, r, "credit_limit_pts", CORRECTED) == [corr]


def test_credit_limit_unknown_limit_is_lowest(spark):
    assert points(spark, [row(total_high_credit_limit=None)], "credit_limit_pts") == [0]


@pytest.mark.parametrize(
    "grade,sub,expected",
    [("A", "A1", D("800")), ("A", "A2", D("760")), ("B", "B5", D("520")), ("E", "E3", D("90")),
     ("F", "F1", D("0")), ("G", "A9", D("0")), ("A", "B1", None), ("a", "a1", None), ("A", "A9", None), (None, None, None)],
)
def test_grade_points(spark, grade, sub, expected):
    got = points(spark, [row(grade=grade, sub_grade=sub)], "grade_pts")[0]
    assert (got is None and expected is None) or D(got) == expected


def test_weighted_score_and_grade_edges(spark):
    # 0.2*(500+650) + 0.45*(800*4) + 0.35*(500+500+800+800) = 230 + 1440 + 910 = 2580 -> A
    df = spark.createDataFrame([row()], INPUT_SCHEMA)
    out = scoring.score_members(df).collect()[0]
    assert out.payment_history_pts == 230.0
    assert out.defaulters_history_pts == 1440.0
    assert out.financial_health_pts == 910.0
    assert out.loan_score == 2580.0 and out.loan_final_grade == "A"


@pytest.mark.parametrize(
    "score,grade", [("2500.0001", "A"), ("2500", "B"), ("2000", "C"), ("1500", "D"), ("1000", "E"), ("750.0001", "E"), ("750", "F"), (None, None)]
)
def test_grade_cutoffs_are_exact(spark, score, grade):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(None if score is None else D(score),)], "s decimal(20,4)")
    assert df.select(scoring.final_grade(F.col("s"))).collect()[0][0] == grade


def test_null_point_makes_score_null(spark):
    df = spark.createDataFrame([row(home_ownership="OTHER")], INPUT_SCHEMA)
    out = scoring.score_members(df).collect()[0]
    assert out.financial_health_pts is None and out.loan_score is None and out.loan_final_grade is None
    nulls = scoring.null_point_columns(scoring.with_points(df)).collect()
    assert nulls[0].null_columns == ["home_pts"]


def test_policy_values_flow_into_every_rule(spark):
    policy = ScoringPolicy(excellent_rated_pts=900, unacceptable_grade_pts=600)
    assert points(spark, [row(grade="A", sub_grade="A2")], "grade_pts", policy)[0] == D("855")
    assert points(spark, [row(delinq_2yrs=9)], "delinq_pts", policy) == [600]


def test_policy_table_check_and_load(spark):
    names = ["unacceptable_rated_pts", "very_bad_rated_pts", "bad_rated_pts", "good_rated_pts",
             "very_good_rated_pts", "excellent_rated_pts", "unacceptable_grade_pts", "very_bad_grade_pts",
             "bad_grade_pts", "good_grade_pts", "very_good_grade_pts"]
    good = [("p", n, v, "k") for n, v in zip(names, [0, 100, 250, 500, 650, 800, 750, 1000, 1500, 2000, 2500])]
    unordered = [("u", n, v, "k") for n, v in zip(names, [0, 100, 250, 500, 650, 800, 750, 1000, 1000, 2000, 2500])]
    missing = [("m", n, 1, "k") for n in names[:-1]]
    extra = good[:1] and [("x", n, v, "k") for _, n, v, _ in good] + [("x", "bonus_pts", 5, "k")]
    schema = "policy_name string, param_name string, param_value int, param_kind string"
    table = spark.createDataFrame(good + unordered + missing + extra, schema)
    got = {r.policy_name: (r.complete, r.levels_ordered, r.cutoffs_ordered, r.valid) for r in policy_check(table).collect()}
    assert got == {
        "p": (True, True, True, True),
        "u": (True, True, False, False),
        "m": (False, False, False, False),
        "x": (False, False, False, False),
    }
    assert load_policies(spark.createDataFrame(good, schema)) == {"p": STANDARD}
    # Every complete set is scored, in whatever order its values are.
    assert load_policies(table).keys() == {"p", "u"}
    assert load_policies(table)["u"].bad_grade_pts == 1000


def test_reason_codes_rank_weighted_losses(spark):
    from pyspark.sql import functions as F

    rows = [
        row(member_id="best"),
        row(member_id="weak", last_payment_amount=D("10.00"), inq_last_6mths=4, home_ownership="MORTGAGE"),
        row(member_id="null", home_ownership="OTHER", delinq_2yrs=1),
    ]
    pts = scoring.with_points(spark.createDataFrame(rows, INPUT_SCHEMA))
    got = {r.member_id: (r.reason_1, r.reason_2, r.reason_3)
           for r in pts.select("member_id", *scoring.reason_columns()).collect()}
    # best: status and home both lose 300 * 0.35 = 105 (ties keep column order),
    # last payment loses 300 * 0.20 = 60; total paid, counts, credit and grade lose nothing.
    assert got["best"] == ("loan_status_pts", "home_pts", "last_payment_pts")
    # weak: inquiries lose 700 * 0.45 = 315, last payment 700 * 0.20 = 140,
    # home 550 * 0.35 = 192.5, status 300 * 0.35 = 105.
    assert got["weak"] == ("enq_pts", "home_pts", "last_payment_pts")
    assert got["null"][0] == "home_pts" and got["null"][1] == "delinq_pts"
    assert pts.select(scoring.score_column().alias("s")).where(F.col("s").isNull()).count() == 1
