"""Servicer feed operators on hand-made updates, ties and late rows included."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from loanwise.operators import deliveries, history, versions
from loanwise.sources.tables import read_extract
from tests.conftest import data_dir

UPD = ("update_id bigint, loan_id bigint, update_ts timestamp, received_ts timestamp, loan_status string, "
       "total_rec_prncp double, total_rec_int double, total_rec_late_fee double, total_pymnt double, "
       "last_pymnt_amnt double, last_pymnt_d string, next_pymnt_d string, servicer string")


def t(day, hour=0):
    return dt.datetime(2019, 5, day, hour)


def _updates(spark):
    # Made-up servicer updates.
    rows = [
        (1, 10, t(1), t(1), "Current", 1.0, 1.0, 0.0, 2.0, 1.0, "Apr-2019", "May-2019", "svc-a"),
        (2, 10, t(2), t(9), "Late (16-30 days)", None, 1.0, 0.0, 2.0, 1.0, "0.0", None, " Svc-A "),
        (3, 10, t(3), t(3), "Late (16-30 days)", 5.0, 1.0, 0.0, 0.0, 1.0, "0.0", "Jun-2019", "svc-b"),
        (3, 10, t(3), t(3), "Late (16-30 days)", 5.0, 1.0, 0.0, 0.0, 1.0, "0.0", "Jun-2019", "svc-b"),
        (4, 10, t(3), t(4), "Current", 5.0, 2.0, 0.0, 7.0, 1.0, "May-2019", None, "svc-b"),
        (5, 11, t(4), t(4), None, 1.0, 1.0, 1.0, 3.0, 1.0, None, None, "svc-a"),
        (6, 12, t(5), t(1), "Charged Off", 1.0, 1.0, 1.0, 3.0, 1.0, None, None, "svc-c"),
        (7, 12, t(2), t(20), "Fully Paid", 1.0, 1.0, 1.0, 3.0, 1.0, None, None, "svc-c"),
    ]
    return spark.createDataFrame(rows, UPD)


def test_latest_status_ignores_arrival_and_breaks_ties_by_id(spark):
    got = {r.loan_id: r.update_id for r in versions.latest_status(_updates(spark)).collect()}
    assert got == {10: 4, 11: 5, 12: 6}


def test_incremental_merge_resumes_and_replays(spark, scratch):
    extract = read_extract(spark, data_dir("sf0.001"))
    target = tempfile.mkdtemp(dir=scratch)
    batches = sorted(r.batch_id for r in extract.select("batch_id").distinct().collect())
    half = extract.where(F.col("batch_id").isin(batches[: len(batches) // 2]))
    assert deliveries.apply_batches(spark, half, target) == batches[: len(batches) // 2]
    assert deliveries.apply_batches(spark, extract, target) == batches[len(batches) // 2:]
    assert deliveries.apply_batches(spark, extract, target) == []
    got = deliveries.current_table(spark, target, extract.columns)
    expected = versions.latest_by(extract, "id", ["batch_id"]).select(*extract.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))


def test_batch_names_stay_text(spark, scratch):
    target = tempfile.mkdtemp(dir=scratch)
    extract = spark.createDataFrame([(1, "a", "007"), (2, "b", "010")], "id long, v string, batch_id string")
    assert deliveries.apply_batches(spark, extract, target) == ["007", "010"]
    assert sorted(map(tuple, deliveries.current_table(spark, target, extract.columns, extract.schema).collect())) == [
        (1, "a", "007"), (2, "b", "010")
    ]


def test_history_of_a_busy_loan_equals_a_plain_reading(spark):
    # Made-up feed where one loan holds a third of the updates, several at the same time.
    rows = [
        (i, 1 if i % 3 == 0 else 2 + i % 50, dt.datetime(2019, 1, 1) + dt.timedelta(minutes=(i * 7919) % 9000),
         t(28), ["Current", "Late (16-30 days)", "Current", None][(i * 31 // 7) % 4], None, None, None, None,
         None, None, None, "s")
        for i in range(3000)
    ]
    expected, last = [], None
    for update_id, loan, at, _, status, *_ in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        if status is None:
            continue
        if last is None or last[0] != loan or last[2] != status:
            new = last is None or last[0] != loan
            if not new:
                last[4] = at
            last = [loan, 1 if new else last[1] + 1, status, at, None, 0]
            expected.append(last)
        last[5] += 1
    got = history.status_versions(spark.createDataFrame(rows, UPD))
    found = [tuple(r) for r in got.drop("is_current").collect()]
    assert sorted(found) == sorted(map(tuple, expected))
    assert got.where("is_current").count() == len({r[0] for r in expected})
