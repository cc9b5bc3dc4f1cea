"""Erasure of borrowers: nothing of theirs is left in any file, nothing else changes, and a stop does no harm."""

import glob
from collections import Counter

import pyarrow.parquet as pq
import pytest

from loanwise.operators import entities
from loanwise.plans import erasure, pipeline
from loanwise.plans.context import JobContext
from loanwise.plans.erasure import OUTPUTS, erase_borrowers
from loanwise.sources.tables import read_extract
from tests.conftest import data_dir

AS_OF = "2019-04-01 00:00:00"


def outputs(ctx):
    """All rows of every dataset, by name."""
    return {o.name: (o.read(ctx).columns, [tuple(map(repr, r)) for r in o.read(ctx).collect()]) for o in OUTPUTS}


def erased_keys(spark, source):
    """Keys of the borrowers of Texas, and of loans that only they have, in plain Python."""
    rows = entities.add_member_key(read_extract(spark, source)).select("id", "member_id", "addr_state").collect()
    members = {r.member_id for r in rows if r.addr_state == "TX"}
    return members, {r.id for r in rows} - {r.id for r in rows if r.member_id not in members}


def texts_of_all_files(root):
    for path in glob.glob(f"{root}/**/part-*", recursive=True):
        if path.endswith(".parquet"):
            yield path, repr(pq.ParquetFile(path).read().to_pylist())
        else:
            yield path, open(path, encoding="utf-8").read()


@pytest.mark.parametrize("name, stop_at", [("sf0.001", None), ("odd", 9)])
def test_only_rows_of_erased_borrowers_go(spark, fresh_root, monkeypatch, name, stop_at):
    source, database = data_dir(name), f"lw_erase_{name.replace('.', '')}_{stop_at}"
    pipeline.run_pipeline(spark, source, fresh_root, as_of=AS_OF, database=database)
    ctx = JobContext(spark, source, fresh_root, database, AS_OF, _as_of_resolved=True)
    before = outputs(ctx)
    members, loans = erased_keys(spark, source)
    assert members and loans
    if stop_at is not None:
        replace, calls = erasure._replace, []

        def stopped(ctx, output):
            calls.append(output)
            if len(calls) > stop_at:
                # Leaves the dataset half written, as a stop would.
                output.write[0](ctx, ctx.spark.createDataFrame([], output.read(ctx).schema))
                raise KeyboardInterrupt
            replace(ctx, output)

        monkeypatch.setattr(erasure, "_replace", stopped)
        with pytest.raises(KeyboardInterrupt):
            erase_borrowers(ctx, read_extract(spark, source), "TX")
        monkeypatch.setattr(erasure, "_replace", replace)

    report = {r.dataset: (r.rows_removed, r.rows_kept) for r in erase_borrowers(ctx, read_extract(spark, source), "TX").collect()}
    after = outputs(ctx)
    assert set(report) == set(before) and len(report) == 16
    for dataset, (columns, rows) in before.items():
        key, gone = ("member_id", {repr(m) for m in members}) if "member_id" in columns else ("loan_id", {repr(i) for i in loans})
        kept = [row for row in rows if row[columns.index(key)] not in gone]
        assert Counter(after[dataset][1]) == Counter(kept), dataset
        assert report[dataset] == (len(rows) - len(kept), len(kept)), dataset
    assert spark.table(f"{database}.customers_loan_view").count() == report["customer_loan_overview"][1]
    for path, text in texts_of_all_files(fresh_root):
        assert not any(member in text for member in members), path

    again = erase_borrowers(ctx, read_extract(spark, source), "TX").collect()
    assert {r.dataset: (r.rows_removed, r.rows_kept) for r in again} == {d: (0, kept) for d, (_, kept) in report.items()}


def test_a_new_run_forgets_a_stopped_erasure(spark, fresh_root, monkeypatch):
    source = data_dir("odd")
    pipeline.run_pipeline(spark, source, fresh_root, as_of=AS_OF, database="lw_erase_new")
    ctx = JobContext(spark, source, fresh_root, "lw_erase_new", AS_OF, _as_of_resolved=True)
    before = {name: Counter(rows) for name, (_, rows) in outputs(ctx).items()}

    def stop(ctx, report):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(erasure, "_finish", stop)
        erase_borrowers(ctx, read_extract(spark, source), "TX")
    pipeline.run_pipeline(spark, source, fresh_root, as_of=AS_OF, database="lw_erase_new")
    assert {r.rows_removed for r in erase_borrowers(ctx, read_extract(spark, source), "no such state").collect()} == {0}
    assert {name: Counter(rows) for name, (_, rows) in outputs(ctx).items()} == before
