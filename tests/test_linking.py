"""Loan link components against a union-find over all pairs."""

import hashlib
import tempfile

import pyarrow.parquet as pq

from loanwise.operators.linking import borrower_components
from loanwise.schemas import KEY_ATTRIBUTES
from tests.conftest import data_dir


def _key(row):
    parts = [repr(row[a]) if isinstance(row[a], float) else row[a] for a in KEY_ATTRIBUTES if row[a] is not None]
    return hashlib.sha256("||".join(parts).encode()).hexdigest()


def brute_force(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in rows:
        find(r["id"])
    by_key = {}
    for r in rows:
        by_key.setdefault(_key(r), []).append(r["id"])
    for ids in by_key.values():
        for i in ids[1:]:
            union(ids[0], i)
    full = [r for r in rows if sum(r[a] is not None for a in KEY_ATTRIBUTES) >= 5]
    for i, x in enumerate(full):
        for y in full[i + 1:]:
            if all(x[a] is None or y[a] is None or x[a] == y[a] for a in KEY_ATTRIBUTES):
                union(x["id"], y["id"])
    labels = {i: find(i) for i in parent}
    sizes = {}
    for lab in labels.values():
        sizes[lab] = sizes.get(lab, 0) + 1
    return {i: (lab, sizes[lab]) for i, lab in labels.items()}


def _run(spark, rows, scratch):
    schema = "id bigint, " + ", ".join(f"{a} {'double' if a == 'annual_inc' else 'string'}" for a in KEY_ATTRIBUTES)
    df = spark.createDataFrame([tuple(r[c] for c in ["id", *KEY_ATTRIBUTES]) for r in rows], schema)
    out = borrower_components(df, tempfile.mkdtemp(dir=scratch))
    return {r.id: (r.component_id, r.component_size) for r in out.collect()}


def test_hand_made_chain_and_blocks(spark, scratch):
    # Made-up applicants: a chain linked only through NULL-tolerant matches,
    # a near miss that must stay apart, and a tuple with too few attributes.
    base = dict(zip(KEY_ATTRIBUTES, ["Nurse", "3 years", "RENT", 50000.0, "123xx", "CA", "A", "A1", "Verified"]))
    rows = [
        {"id": 1, **base},
        {"id": 2, **{**base, "emp_title": None}},
        {"id": 3, **{**base, "emp_title": "Chef", "emp_length": None}},
        {"id": 4, **{**base, "grade": "B", "sub_grade": "B1"}},
        {"id": 5, **{a: None for a in KEY_ATTRIBUTES}, "zip_code": "123xx"},
        {"id": 6, **{a: None for a in KEY_ATTRIBUTES}},
        {"id": 7, **{a: None for a in KEY_ATTRIBUTES}},
        {"id": -3, **{**base, "emp_title": "Chef", "emp_length": None}},
    ]
    assert _run(spark, rows, scratch) == brute_force(rows)


def test_components_on_odd_rows(spark, scratch):
    rows = pq.read_table(f"{data_dir('sf0.001')}/loan_extract.parquet", columns=["id", *KEY_ATTRIBUTES]).to_pylist()
    assert _run(spark, rows, scratch) == brute_force(rows)


def test_components_of_random_graphs(spark, scratch):
    import random

    from loanwise.operators.linking import connected_components, is_star_forest

    def edges(pairs):
        return spark.createDataFrame(pairs, "a string, b string")

    assert not is_star_forest(edges([("5", "1"), ("5", "2")]))
    assert is_star_forest(edges([("5", "1"), ("6", "1")]))
    assert not is_star_forest(edges([("5", "2"), ("2", "1")]))
    rng = random.Random(11)
    for size in (50, 400):
        nodes = [f"{i:04d}" for i in range(size)]
        pairs = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(size)]
        pairs = [(a, b) for a, b in pairs if a != b]
        parent = {}

        def find(x):
            parent.setdefault(x, x)
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for a, b in pairs:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        got = {r.node: r.label for r in connected_components(edges(pairs), tempfile.mkdtemp(dir=scratch)).collect()}
        assert got == {n: find(n) for n in parent}


def test_rare_gaps_cost_little(spark, scratch):
    # Made-up applicants: very many complete ones, and one for each missing attribute.
    def applicant(i):
        return {a: float(i) if a == "annual_inc" else f"{a} {i}" for a in KEY_ATTRIBUTES}

    rows = [{"id": i, **applicant(i)} for i in range(2000)]
    rows += [{"id": 3000 + i, **applicant(i), a: None} for i, a in enumerate(KEY_ATTRIBUTES)]
    schema = "id bigint, " + ", ".join(f"{a} {'double' if a == 'annual_inc' else 'string'}" for a in KEY_ATTRIBUTES)
    work = tempfile.mkdtemp(dir=scratch)
    df = spark.createDataFrame([tuple(r[c] for c in ["id", *KEY_ATTRIBUTES]) for r in rows], schema)
    out = {r.id: r.component_id for r in borrower_components(df, work).collect()}
    assert out == {r["id"]: r["id"] % 3000 for r in rows}
    assert spark.read.parquet(f"{work}/sides").count() < 100
