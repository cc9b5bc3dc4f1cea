"""Loan statuses at month-ends, how they move from one to the next, and where that leads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _month(time: Column, year: int) -> Column:
    """Months from January of ``year`` to ``time``, in UTC whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))
    return (F.year(day) - year) * 12 + F.month(day) - 1


def month_end_statuses(extract: DataFrame, updates: DataFrame, year: int) -> DataFrame:
    """Each loan's ``status`` at each ``month_end`` of ``year``, and ``next_status`` one month-end later (NULL in
    December).

    A loan of the extract is reported by its extract rows and servicer updates with a status. The latest report
    before the month's end counts; an update goes before an extract row of the same time, then the greater id.
    A month-end before the first report gives no row. Each loan is reduced to one report a month before its
    months are brought together, so a loan with very many updates costs no more than others.
    """
    delivered = extract.select(
        F.col("id").alias("loan_id"), F.col("extract_ts").alias("time"), F.lit(False).alias("is_update"),
        F.lit(None).cast("long").alias("update_id"), "batch_id", "loan_status",
    )
    reported = updates.select(
        "loan_id", F.col("update_ts").alias("time"), F.lit(True).alias("is_update"), "update_id",
        F.lit(None).cast("string").alias("batch_id"), "loan_status",
    )
    report = F.struct("time", "is_update", "update_id", "batch_id", F.trim(F.lower("loan_status")).alias("status"))
    months = delivered.unionByName(reported).groupBy(
        "loan_id", F.greatest(F.lit(0), F.least(F.lit(12), _month(F.col("time"), year))).alias("month")
    ).agg(F.max(~F.col("is_update")).alias("known"), F.max(F.when(F.col("loan_status").isNotNull(), report)).alias("last"))
    loans = months.groupBy("loan_id").agg(
        F.max("known").alias("known"), F.collect_list(F.when(F.col("last").isNotNull(), F.struct("month", "last"))).alias("reports")
    ).where("known")
    so_far = lambda month: F.array_max(F.filter("reports", lambda report: report["month"] <= month))["last"]["status"]
    numbers = F.sequence(F.lit(0), F.lit(11))
    statuses = loans.select("loan_id", F.transform(numbers, so_far).alias("statuses"))
    rows = F.transform(numbers, lambda month: F.struct(
        F.last_day(F.make_date(F.lit(year), month + 1, F.lit(1))).alias("month_end"),
        F.get("statuses", month).alias("status"), F.get("statuses", month + 1).alias("next_status"),
    ))
    return statuses.select("loan_id", F.inline(rows)).where("status is not null")


def transition_shares(month_ends: DataFrame) -> DataFrame:
    """Of the loans with ``status`` at a month-end, the ``share`` with ``next_status`` at the next one."""
    moves = month_ends.where("next_status is not null").groupBy("status", "next_status").agg(F.count("*").alias("loans"))
    all_moves = moves.groupBy("status").agg(F.sum("loans").alias("all"))
    return moves.join(all_moves, "status").select("status", "next_status", (F.col("loans") / F.col("all")).alias("share"))


def last_counts(month_ends: DataFrame) -> DataFrame:
    """Loans by status at the last month-end; statuses of earlier ones have 0."""
    last = F.count_if(F.month("month_end") == 12).cast("double")
    return month_ends.groupBy("status").agg(last.alias("loans"))


def month_later(counts: DataFrame, shares: DataFrame) -> DataFrame:
    """``counts`` after one month of moves by ``shares``; a status without shares keeps its loans."""
    moved = counts.join(shares, "status", "left").select(
        F.coalesce("next_status", "status").alias("status"), (F.col("loans") * F.coalesce("share", F.lit(1.0))).alias("loans")
    )
    # Statuses that lose all their loans stay, with 0.
    return moved.unionByName(counts.select("status", F.lit(0.0).alias("loans"))).groupBy("status").agg(F.sum("loans").alias("loans"))
