"""Credit scoring: ten point columns, three weighted groups, a score and a grade.

Points are computed per borrower from one repayment paired with its loan, the
borrower's record details and delinquencies, and the cleaned customer row. Every
rule is a literal ``CASE WHEN`` from the policy, and all arithmetic is exact
decimal, so a score on a band edge always lands in the same band.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanwise.functions import first_match
from loanwise.operators.policy import GRADE_CUTOFFS, STANDARD, ScoringPolicy
from loanwise.operators.quality import exclude_keys, split_by_keys

# Weights of the three point groups: payment history, default history and
# financial health.
PAYMENT_WEIGHT = Decimal("0.20")
DEFAULT_WEIGHT = Decimal("0.45")
FINANCIAL_WEIGHT = Decimal("0.35")

# Grade letters scored from a base level, and the level each one uses.
GRADE_BASE_LEVELS = (
    ("A", "excellent_rated_pts"),
    ("B", "very_good_rated_pts"),
    ("C", "good_rated_pts"),
    ("D", "bad_rated_pts"),
    ("E", "very_bad_rated_pts"),
)

# Factor applied to the base for sub-grade digits 1 to 5.
SUB_GRADE_FACTORS = (Decimal("1"), Decimal("0.95"), Decimal("0.90"), Decimal("0.85"), Decimal("0.80"))

# Grades that earn the lowest point level whatever their sub-grade.
LOWEST_GRADES = ("F", "G")

PAYMENT_POINTS = ("last_payment_pts", "total_payment_pts")
DEFAULT_POINTS = ("delinq_pts", "public_records_pts", "public_bankruptcies_pts", "enq_pts")
FINANCIAL_POINTS = ("loan_status_pts", "home_pts", "credit_limit_pts", "grade_pts")
ALL_POINTS = PAYMENT_POINTS + DEFAULT_POINTS + FINANCIAL_POINTS


def _d(value: str) -> Column:
    return F.lit(Decimal(value))


# ------------------------------------------------------------ point rules


def last_payment_pts(policy: ScoringPolicy = STANDARD) -> Column:
    """Last payment P against the monthly installment I."""
    p, i = F.col("last_payment_amount"), F.col("monthly_installment")
    return first_match(
        [
            (p < i * _d("0.5"), policy.very_bad_rated_pts),
            (p < i, policy.very_bad_rated_pts),
            (p == i, policy.good_rated_pts),
            (p <= i * _d("1.5"), policy.very_good_rated_pts),
            (p > i * _d("1.5"), policy.excellent_rated_pts),
        ],
        otherwise=policy.unacceptable_rated_pts,
    )


def total_payment_pts(policy: ScoringPolicy = STANDARD) -> Column:
    """Total paid T against half the funded amount F; a negative total is NULL."""
    t, f = F.col("total_payment_received"), F.col("funded_amount")
    return first_match(
        [
            (t >= f * _d("0.5"), policy.very_good_rated_pts),
            ((t < f * _d("0.5")) & (t > 0), policy.good_rated_pts),
            ((t == 0) | t.isNull(), policy.unacceptable_rated_pts),
        ]
    )


def _count_band(col: str, p: ScoringPolicy, above_five: int) -> Column:
    c = F.col(col)
    return first_match(
        [
            (c == 0, p.excellent_rated_pts),
            (c.between(1, 2), p.bad_rated_pts),
            (c.between(3, 5), p.very_bad_rated_pts),
            ((c > 5) | c.isNull(), above_five),
        ]
    )


def delinq_pts(policy: ScoringPolicy = STANDARD) -> Column:
    return _count_band("delinq_2yrs", policy, policy.heavy_delinquency_pts)


def public_records_pts(policy: ScoringPolicy = STANDARD) -> Column:
    return _count_band("pub_rec", policy, policy.very_bad_rated_pts)


def public_bankruptcies_pts(policy: ScoringPolicy = STANDARD) -> Column:
    return _count_band("pub_rec_bankruptcies", policy, policy.very_bad_rated_pts)


def enq_pts(policy: ScoringPolicy = STANDARD) -> Column:
    return _count_band("inq_last_6mths", policy, policy.unacceptable_rated_pts)


def loan_status_pts(policy: ScoringPolicy = STANDARD) -> Column:
    """Status matched by case-insensitive substring."""
    s = F.lower(F.col("loan_status"))
    return first_match(
        [
            (s.contains("fully paid"), policy.excellent_rated_pts),
            (s.contains("current"), policy.good_rated_pts),
            (s.contains("in grace period"), policy.bad_rated_pts),
            (
                s.contains("late (16-30 days)") | s.contains("late (31-120 days)"),
                policy.very_bad_rated_pts,
            ),
            (s.contains("charged off"), policy.unacceptable_rated_pts),
        ],
        otherwise=policy.unacceptable_rated_pts,
    )


def home_pts(policy: ScoringPolicy = STANDARD) -> Column:
    """Home ownership matched by case-insensitive suffix; an unknown kind is NULL."""
    h = F.lower(F.col("home_ownership"))
    return first_match(
        [
            (h.endswith("own"), policy.excellent_rated_pts),
            (h.endswith("rent"), policy.good_rated_pts),
            (h.endswith("mortgage"), policy.bad_rated_pts),
            (h.endswith("any") | h.isNull(), policy.very_bad_rated_pts),
        ]
    )


def credit_limit_pts(policy: ScoringPolicy = STANDARD) -> Column:
    """Funded amount F against the total high credit limit L."""
    f, lim = F.col("funded_amount"), F.col("total_high_credit_limit")
    return first_match(
        [
            (f <= lim * _d("0.10"), policy.excellent_rated_pts),
            (f <= lim * _d("0.20"), policy.very_good_rated_pts),
            (f <= lim * _d("0.30"), policy.good_rated_pts),
            ((f > lim * _d("0.30")) & (f <= lim * _d("0.50")), policy.mid_credit_band_pts),
            ((f > lim * _d("0.50")) & (f <= lim * _d("0.70")), policy.very_bad_rated_pts),
            (f > lim * _d("0.70"), policy.unacceptable_rated_pts),
        ],
        otherwise=policy.unacceptable_rated_pts,
    )


def grade_pts(policy: ScoringPolicy = STANDARD) -> Column:
    """Base points of grades A to E times the sub-grade factor; F and G earn the
    lowest level; anything else, including a sub-grade of another letter, is NULL.

    The base and the factor are looked up in two small literal maps, so the rule
    compiles to two lookups instead of one branch per sub-grade.
    """
    g, sg = F.col("grade"), F.col("sub_grade")
    bases = F.create_map(*[x for letter, level in GRADE_BASE_LEVELS
                           for x in (F.lit(letter), F.lit(getattr(policy, level)))])
    factors = F.create_map(*[x for digit, factor in enumerate(SUB_GRADE_FACTORS, start=1)
                             for x in (F.lit(str(digit)), F.lit(factor))])
    letter, digit = F.substring(sg, 1, 1), F.substring(sg, 2, 1)
    valid = (F.length(sg) == 2) & (letter == g)
    base, factor = F.element_at(bases, g), F.element_at(factors, digit)
    scored = F.when(valid & base.isNotNull() & factor.isNotNull(), base * factor)
    lowest = F.lit(policy.unacceptable_rated_pts) * F.lit(Decimal("1"))
    return F.when(g.isin(list(LOWEST_GRADES)), lowest).otherwise(scored)


POINT_RULES = {
    "last_payment_pts": last_payment_pts,
    "total_payment_pts": total_payment_pts,
    "delinq_pts": delinq_pts,
    "public_records_pts": public_records_pts,
    "public_bankruptcies_pts": public_bankruptcies_pts,
    "enq_pts": enq_pts,
    "loan_status_pts": loan_status_pts,
    "home_pts": home_pts,
    "credit_limit_pts": credit_limit_pts,
    "grade_pts": grade_pts,
}


# ------------------------------------------------------------ join stages


def loan_payment_pairs(repayments: DataFrame, loans: DataFrame, bad: DataFrame, heavy=None) -> DataFrame:
    """Each cleaned repayment with its cleaned loan, for non-quarantined borrowers.

    Loans of quarantined borrowers are removed before the join, so the join on
    ``loan_id`` shuffles only loans that can score. ``loan_status`` is carried for
    the financial-health points.
    """
    loans_ok = exclude_keys(
        loans.select("loan_id", "member_id", "funded_amount", "monthly_installment", "loan_status"),
        bad,
        heavy=heavy,
    )
    pay = repayments.select("loan_id", "total_payment_received", "last_payment_amount")
    return pay.join(loans_ok, "loan_id").select(
        "loan_id",
        "member_id",
        "funded_amount",
        "monthly_installment",
        "total_payment_received",
        "last_payment_amount",
        "loan_status",
    )


def join_credit_history(pairs: DataFrame, details_final: DataFrame, delinq_final: DataFrame) -> DataFrame:
    """Add each borrower's record details and delinquency count; a borrower
    missing from either table drops out (inner joins on ``member_id``)."""
    details = details_final.select("member_id", "pub_rec", "pub_rec_bankruptcies", "inq_last_6mths")
    delinq = delinq_final.select("member_id", "delinq_2yrs")
    return pairs.join(details, "member_id").join(delinq, "member_id")


def join_financials(history: DataFrame, customers_final: DataFrame) -> DataFrame:
    """Add the borrower attributes the financial-health points read."""
    customers = customers_final.select(
        "member_id", "home_ownership", "total_high_credit_limit", "grade", "sub_grade"
    )
    return history.join(customers, "member_id")


def scoring_inputs(
    pairs: DataFrame, details_final: DataFrame, delinq_final: DataFrame, customers_final: DataFrame
) -> DataFrame:
    """Everything the ten point rules read, one row per pair of a scored borrower.

    All three joins are inner joins on ``member_id``: a borrower missing from the
    record details, the delinquencies or the final customers gets no score. The
    loan columns come with the pair: after quarantine a borrower has exactly one
    loan row, so joining the loans again on ``member_id`` would return the same
    row. Spark plans the three joins over one hash partitioning of ``member_id``.
    """
    return join_financials(join_credit_history(pairs, details_final, delinq_final), customers_final)


def single_row_inputs(
    keyed: DataFrame, repayments: DataFrame, bad: DataFrame, heavy=None, repeated_loans: DataFrame | None = None
) -> DataFrame:
    """The same rows as :func:`scoring_inputs`, planned from the keyed extract.

    A borrower that passes quarantine has exactly one extract row (record details
    hold one row per extract row, so a second row would make it repeat). Its loan,
    record details, delinquency and customer rows are therefore all cleaned
    forms of that one row, and it scores only if that row passes loan cleaning,
    has a delinquency, and has an income. The only rows from elsewhere are the
    repayments of its loan id. So one anti join removes the quarantined
    borrowers, row filters replace three joins on ``member_id``, and a single
    join on ``loan_id`` pairs each loan with its repayments. The borrower's
    state, as masked in the final customers, comes along for reports by state.

    If ``repayments`` are the cleaned ones of ``keyed``, ``repeated_loans`` may list the ``loan_id`` values that
    several of its rows share. Other loans then pair with the repayment of their own row, without the join.
    """
    rows = exclude_keys(keyed, bad, heavy=heavy)
    pay = repayments.select("loan_id", "total_payment_received", "last_payment_amount")
    own = None
    if repeated_loans is not None:
        rows, others = split_by_keys(rows, repeated_loans.select(F.col("loan_id").alias("id")), "id")
        own = own_row_inputs(others.where("id is not null"))
        pay = split_by_keys(pay, repeated_loans, "loan_id")[0]
    paired = pay.join(_scoring_rows(rows).drop("total_payment_received", "last_payment_amount"), "loan_id")
    return paired if own is None else paired.unionByName(own)


def own_row_inputs(keyed: DataFrame, *keep: str) -> DataFrame:
    """Scoring inputs of each row of ``keyed`` as though it were the only one, with the columns ``keep``.

    A row then pairs with its own repayment and nothing is quarantined, so no join is needed. Rows that
    would get no score row are left out.
    """
    from loanwise.operators import cleaning

    return _scoring_rows(keyed.where(cleaning.repayment_kept()), *keep)


def _scoring_rows(rows: DataFrame, *keep: str) -> DataFrame:
    """The rows that pass loan cleaning and have a delinquency and an income, with what scoring reads."""
    from loanwise.operators import cleaning

    delinquent = (cleaning.trunc_count("delinq_2yrs", null_as=0) > 0) | (F.col("mths_since_last_delinq") > 0)
    scored = rows.where(cleaning.loan_missing_field().isNull() & delinquent & F.col("annual_inc").isNotNull())
    return scored.select(
        *keep,
        "member_id",
        F.col("id").alias("loan_id"),
        cleaning.to_money("funded_amnt").alias("funded_amount"),
        cleaning.to_money("installment").alias("monthly_installment"),
        cleaning.cleaned_total().alias("total_payment_received"),
        cleaning.to_money("last_pymnt_amnt").alias("last_payment_amount"),
        "loan_status",
        cleaning.trunc_count("pub_rec", null_as=0).alias("pub_rec"),
        cleaning.trunc_count("pub_rec_bankruptcies", null_as=0).alias("pub_rec_bankruptcies"),
        cleaning.trunc_count("inq_last_6mths", null_as=0).alias("inq_last_6mths"),
        cleaning.trunc_count("delinq_2yrs", null_as=0).alias("delinq_2yrs"),
        "home_ownership",
        cleaning.to_money("tot_hi_cred_lim").alias("total_high_credit_limit"),
        "grade",
        "sub_grade",
        cleaning.mask_overlong("addr_state").alias("address_state"),
    )


def unscored_reasons(keyed: DataFrame, repayments: DataFrame, bad: DataFrame, heavy=None) -> DataFrame:
    """Borrowers that pass quarantine but get no score, with the first missing
    input: ``no_payment`` (no loan and repayment pair), ``no_delinquency`` (no
    delinquency row) or ``no_customer`` (no cleaned customer row).

    As in :func:`single_row_inputs`, such a borrower has exactly one extract row,
    so each reason is a test on that row, plus one lookup of the repayments of
    its loan id.
    """
    from loanwise.operators import cleaning

    rows = exclude_keys(keyed, bad, heavy=heavy)
    paid = repayments.select(F.col("loan_id").alias("id")).distinct().withColumn("__paid", F.lit(True))
    flagged = rows.join(paid, "id", "left")
    delinquent = (cleaning.trunc_count("delinq_2yrs", null_as=0) > 0) | (F.col("mths_since_last_delinq") > 0)
    reason = (
        F.when(cleaning.loan_missing_field().isNotNull() | F.col("__paid").isNull(), "no_payment")
        .when(~F.coalesce(delinquent, F.lit(False)), "no_delinquency")
        .when(F.col("annual_inc").isNull(), "no_customer")
    )
    return flagged.select("member_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def with_points(inputs: DataFrame, policy: ScoringPolicy = STANDARD, points=ALL_POINTS) -> DataFrame:
    """Add the named point columns under ``policy``."""
    return inputs.withColumns({name: POINT_RULES[name](policy) for name in points})


def _group(names, weight: Decimal) -> Column:
    total = F.col(names[0])
    for n in names[1:]:
        total = total + F.col(n)
    return total * F.lit(weight)


def group_exprs(policy: ScoringPolicy = STANDARD) -> list[Column]:
    """The three exact weighted group points under ``policy``, each one expression over the scoring
    inputs, for comparing policies within a single pass."""
    rule = {n: POINT_RULES[n](policy) for n in ALL_POINTS}
    groups = ((PAYMENT_POINTS, PAYMENT_WEIGHT), (DEFAULT_POINTS, DEFAULT_WEIGHT), (FINANCIAL_POINTS, FINANCIAL_WEIGHT))
    return [reduce(Column.__add__, [rule[n] for n in names]) * F.lit(weight) for names, weight in groups]


def score_expr(policy: ScoringPolicy = STANDARD) -> Column:
    """The exact weighted score under ``policy`` as one expression."""
    return reduce(Column.__add__, group_exprs(policy))


def final_grade(score: Column, policy: ScoringPolicy = STANDARD) -> Column:
    """Grade A to F from the exact score; a NULL score has a NULL grade."""
    return first_match(
        [
            (score > policy.very_good_grade_pts, "A"),
            (score > policy.good_grade_pts, "B"),
            (score > policy.bad_grade_pts, "C"),
            (score > policy.very_bad_grade_pts, "D"),
            (score > policy.unacceptable_grade_pts, "E"),
            (score <= policy.unacceptable_grade_pts, "F"),
        ]
    )


def weighted_scores(points: DataFrame, policy: ScoringPolicy = STANDARD, keep=()) -> DataFrame:
    """Weighted group points, their exact sum and the final grade.

    Groups are weighted sums, not averages, and nothing is rounded; any NULL point
    makes its group and the score NULL. Values are exposed as doubles.
    """
    pay = _group(PAYMENT_POINTS, PAYMENT_WEIGHT)
    dflt = _group(DEFAULT_POINTS, DEFAULT_WEIGHT)
    fin = _group(FINANCIAL_POINTS, FINANCIAL_WEIGHT)
    score = pay + dflt + fin
    return points.select(
        "member_id",
        pay.cast("double").alias("payment_history_pts"),
        dflt.cast("double").alias("defaulters_history_pts"),
        fin.cast("double").alias("financial_health_pts"),
        score.cast("double").alias("loan_score"),
        final_grade(score, policy).alias("loan_final_grade"),
        *keep,
    )


def score_members(inputs: DataFrame, policy: ScoringPolicy = STANDARD, keep=()) -> DataFrame:
    """Scores of every borrower in ``inputs`` (see :func:`scoring_inputs`), with
    the input columns named in ``keep``."""
    return weighted_scores(with_points(inputs, policy), policy, keep)


def policy_scores(inputs: DataFrame, policies: dict[str, ScoringPolicy], keep=()) -> DataFrame:
    """``policy_name``, the columns in ``keep``, the exact group points and their sum ``score``, and the policy's
    grade cut-offs: a row for each row of ``inputs`` and each policy, from one pass over the inputs."""
    if not policies:
        raise ValueError("no scoring policies given")
    groups = ("payment", "default", "financial")
    each = F.array(*[
        F.struct(
            F.lit(name).alias("policy_name"),
            *[points.alias(group) for group, points in zip(groups, group_exprs(policy))],
            *[F.lit(getattr(policy, cutoff)).alias(cutoff) for cutoff in GRADE_CUTOFFS],
        )
        for name, policy in sorted(policies.items())
    ])
    return inputs.select(*keep, F.inline(each)).withColumn("score", reduce(Column.__add__, map(F.col, groups)))


def rescore_policies(inputs: DataFrame, policies: dict[str, ScoringPolicy]) -> DataFrame:
    """Scores under each named policy, tagged with ``policy_name``."""
    cutoffs = SimpleNamespace(**{name: F.col(name) for name in GRADE_CUTOFFS})
    return policy_scores(inputs, policies, ["member_id"]).select(
        "policy_name",
        "member_id",
        F.col("payment").cast("double").alias("payment_history_pts"),
        F.col("default").cast("double").alias("defaulters_history_pts"),
        F.col("financial").cast("double").alias("financial_health_pts"),
        F.col("score").cast("double").alias("loan_score"),
        final_grade(F.col("score"), cutoffs).alias("loan_final_grade"),
    )


def null_point_columns(points: DataFrame) -> DataFrame:
    """Borrowers with at least one NULL point column, and the names of those
    columns in point order."""
    names = F.array_compact(
        F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in ALL_POINTS])
    )
    return points.select("member_id", names.alias("null_columns")).where(F.size("null_columns") > 0)


def max_points(policy: ScoringPolicy = STANDARD) -> dict[str, int]:
    """The most each point column can earn under ``policy``."""
    p = policy
    levels = [p.unacceptable_rated_pts, p.very_bad_rated_pts, p.bad_rated_pts, p.good_rated_pts,
              p.very_good_rated_pts, p.excellent_rated_pts]
    top = max(levels)
    return {
        "last_payment_pts": max(p.very_bad_rated_pts, p.good_rated_pts, p.very_good_rated_pts,
                                p.excellent_rated_pts, p.unacceptable_rated_pts),
        "total_payment_pts": max(p.very_good_rated_pts, p.good_rated_pts, p.unacceptable_rated_pts),
        "delinq_pts": max(p.excellent_rated_pts, p.bad_rated_pts, p.very_bad_rated_pts, p.heavy_delinquency_pts),
        "public_records_pts": max(p.excellent_rated_pts, p.bad_rated_pts, p.very_bad_rated_pts),
        "public_bankruptcies_pts": max(p.excellent_rated_pts, p.bad_rated_pts, p.very_bad_rated_pts),
        "enq_pts": max(p.excellent_rated_pts, p.bad_rated_pts, p.very_bad_rated_pts, p.unacceptable_rated_pts),
        "loan_status_pts": top,
        "home_pts": max(p.excellent_rated_pts, p.good_rated_pts, p.bad_rated_pts, p.very_bad_rated_pts),
        "credit_limit_pts": max(p.excellent_rated_pts, p.very_good_rated_pts, p.good_rated_pts,
                                p.mid_credit_band_pts, p.very_bad_rated_pts, p.unacceptable_rated_pts),
        "grade_pts": max(max(getattr(p, level) for _, level in GRADE_BASE_LEVELS), p.unacceptable_rated_pts),
    }


def reason_columns(policy: ScoringPolicy = STANDARD, n: int = 3) -> list[Column]:
    """``reason_1`` .. ``reason_n``: the point columns where a borrower lost the
    most, as reasons for its grade, over a frame holding the point columns.

    A column's loss is the group-weighted shortfall from the most it can earn
    (a point in financial health weighs 0.35, in default history 0.45). A NULL
    point ranks first, as an input that could not be scored. Ties keep the point
    column order; columns with no loss are not reasons. Computed per row with
    array functions, so it adds no shuffle.
    """
    top = max_points(policy)
    weight = {**{c: PAYMENT_WEIGHT for c in PAYMENT_POINTS}, **{c: DEFAULT_WEIGHT for c in DEFAULT_POINTS},
              **{c: FINANCIAL_WEIGHT for c in FINANCIAL_POINTS}}
    entries = F.array(*[
        F.struct(
            F.col(c).isNull().alias("missing"),
            ((F.lit(top[c]) - F.col(c)) * F.lit(weight[c])).cast("double").alias("loss"),
            F.lit(-i).alias("order"),
            F.lit(c).alias("name"),
        )
        for i, c in enumerate(ALL_POINTS)
    ])
    losing = F.filter(entries, lambda e: e["missing"] | (e["loss"] > 0))
    ranked = F.reverse(F.array_sort(losing))
    names = F.transform(F.slice(ranked, 1, n), lambda e: e["name"])
    return [F.get(names, i).alias(f"reason_{i + 1}") for i in range(n)]


def score_column(policy: ScoringPolicy = STANDARD) -> Column:
    """The exact weighted score over a frame holding the point columns."""
    return (
        _group(PAYMENT_POINTS, PAYMENT_WEIGHT)
        + _group(DEFAULT_POINTS, DEFAULT_WEIGHT)
        + _group(FINANCIAL_POINTS, FINANCIAL_WEIGHT)
    )
