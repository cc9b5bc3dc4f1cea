"""policy_rescore against a plain-Python scoring of the same inputs under each
parameter set of the policy table."""

from decimal import Decimal as D

from loanwise.jobs import job
from loanwise.operators.policy import load_policies
from loanwise.plans.frames import LoanFrames
from loanwise.sources.tables import read_extract, read_policies
from tests.conftest import data_dir


def _band(count, p, above_five):
    if count is None:
        return above_five
    if count == 0:
        return p.excellent_rated_pts
    if 1 <= count <= 2:
        return p.bad_rated_pts
    if 3 <= count <= 5:
        return p.very_bad_rated_pts
    if count > 5:
        return above_five
    return None


def _score(r, p):
    P, I, T, F, L = r.last_payment_amount, r.monthly_installment, r.total_payment_received, r.funded_amount, \
        r.total_high_credit_limit
    if P is None or I is None:
        last = p.unacceptable_rated_pts
    elif P < I * D("0.5") or P < I:
        last = p.very_bad_rated_pts
    elif P == I:
        last = p.good_rated_pts
    elif P <= I * D("1.5"):
        last = p.very_good_rated_pts
    else:
        last = p.excellent_rated_pts
    if T is not None and T >= F * D("0.5"):
        total = p.very_good_rated_pts
    elif T is not None and T > 0:
        total = p.good_rated_pts
    elif T is None or T == 0:
        total = p.unacceptable_rated_pts
    else:
        total = None
    s = (r.loan_status or "").lower() if r.loan_status is not None else None
    if s is None:
        status = p.unacceptable_rated_pts
    elif "fully paid" in s:
        status = p.excellent_rated_pts
    elif "current" in s:
        status = p.good_rated_pts
    elif "in grace period" in s:
        status = p.bad_rated_pts
    elif "late (16-30 days)" in s or "late (31-120 days)" in s:
        status = p.very_bad_rated_pts
    else:
        status = p.unacceptable_rated_pts
    h = r.home_ownership.lower() if r.home_ownership is not None else None
    if h is not None and h.endswith("own"):
        home = p.excellent_rated_pts
    elif h is not None and h.endswith("rent"):
        home = p.good_rated_pts
    elif h is not None and h.endswith("mortgage"):
        home = p.bad_rated_pts
    elif h is None or h.endswith("any"):
        home = p.very_bad_rated_pts
    else:
        home = None
    if L is None:
        credit = p.unacceptable_rated_pts
    elif F <= L * D("0.10"):
        credit = p.excellent_rated_pts
    elif F <= L * D("0.20"):
        credit = p.very_good_rated_pts
    elif F <= L * D("0.30"):
        credit = p.good_rated_pts
    elif F <= L * D("0.50"):
        credit = p.unacceptable_rated_pts
    elif F <= L * D("0.70"):
        credit = p.very_bad_rated_pts
    else:
        credit = p.unacceptable_rated_pts
    bases = {"A": p.excellent_rated_pts, "B": p.very_good_rated_pts, "C": p.good_rated_pts,
             "D": p.bad_rated_pts, "E": p.very_bad_rated_pts}
    factors = {"1": D("1"), "2": D("0.95"), "3": D("0.90"), "4": D("0.85"), "5": D("0.80")}
    g, sg = r.grade, r.sub_grade
    if g in ("F", "G"):
        grade = D(p.unacceptable_rated_pts)
    elif g in bases and sg is not None and len(sg) == 2 and sg[0] == g and sg[1] in factors:
        grade = bases[g] * factors[sg[1]]
    else:
        grade = None
    groups = [
        ([last, total], D("0.20")),
        ([_band(r.delinq_2yrs, p, p.unacceptable_grade_pts), _band(r.pub_rec, p, p.very_bad_rated_pts),
          _band(r.pub_rec_bankruptcies, p, p.very_bad_rated_pts),
          _band(r.inq_last_6mths, p, p.unacceptable_rated_pts)], D("0.45")),
        ([status, home, credit, grade], D("0.35")),
    ]
    sums = [None if any(v is None for v in vals) else sum(D(v) for v in vals) * w for vals, w in groups]
    score = None if any(x is None for x in sums) else sum(sums)
    if score is None:
        letter = None
    elif score > p.very_good_grade_pts:
        letter = "A"
    elif score > p.good_grade_pts:
        letter = "B"
    elif score > p.bad_grade_pts:
        letter = "C"
    elif score > p.very_bad_grade_pts:
        letter = "D"
    elif score > p.unacceptable_grade_pts:
        letter = "E"
    else:
        letter = "F"
    return (None if score is None else float(score)), letter


def test_every_policy_matches_plain_scoring(spark, fresh_root):
    source = data_dir("sf0.001")
    policies = load_policies(read_policies(spark, source))
    inputs = LoanFrames(read_extract(spark, source)).scoring_inputs.collect()
    got = {}
    for r in job("policy_rescore")(spark, source).collect():
        got.setdefault((r.policy_name, r.member_id), []).append((r.loan_score, r.loan_final_grade))
    expected = {}
    for name, policy in policies.items():
        for r in inputs:
            expected.setdefault((name, r.member_id), []).append(_score(r, policy))
    assert {k: sorted(v, key=repr) for k, v in got.items()} == {k: sorted(v, key=repr) for k, v in expected.items()}
