"""Status versions of each loan from the servicer feed.

Consecutive updates of a loan (by event time, then update id) with the same
status form one version. A window over whole loans would sort every update of a
loan in one task, and one loan can hold a large share of the feed. So changes are
counted within each loan and day, and one summary row per loan and day carries
the version number from day to day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwise.operators.versions import status_updates_dedup


def status_versions(updates: DataFrame) -> DataFrame:
    """``(loan_id, version_no, loan_status, valid_from, valid_to, is_current,
    updates)``, one row per version; updates without a status are left out."""
    rows = status_updates_dedup(updates).where(F.col("loan_status").isNotNull()).select(
        "loan_id", "update_id", "update_ts", "loan_status", F.to_date("update_ts").alias("day")
    )
    order = Window.partitionBy("loan_id", "day").orderBy("update_ts", "update_id")
    changed = F.coalesce(F.lag("loan_status").over(order) != F.col("loan_status"), F.lit(False))
    rows = rows.withColumn("changed", changed.cast("int")).withColumn("changes", F.sum("changed").over(order))

    place = F.struct("update_ts", "update_id")
    days = rows.groupBy("loan_id", "day").agg(
        F.min_by("loan_status", place).alias("first"),
        F.max_by("loan_status", place).alias("last"),
        F.sum("changed").alias("in_day"),
    )
    by_day = Window.partitionBy("loan_id").orderBy("day")
    starts = F.coalesce(F.lag("last").over(by_day) != F.col("first"), F.lit(True)).cast("int")
    days = days.withColumn("starts", starts).select(
        "loan_id", "day", (F.sum(F.col("starts") + F.col("in_day")).over(by_day) - F.col("in_day")).alias("before")
    )

    versions = rows.join(days, ["loan_id", "day"]).groupBy(
        "loan_id", (F.col("before") + F.col("changes")).cast("int").alias("version_no")
    ).agg(
        F.min(F.struct("update_ts", "update_id", "loan_status")).alias("start"),
        F.count(F.lit(1)).alias("updates"),
    )
    # Each version meets its successor by number, so a loan with many versions stays spread out.
    successor = versions.select(
        "loan_id", (F.col("version_no") - 1).alias("version_no"), F.col("start.update_ts").alias("valid_to")
    )
    return versions.join(successor, ["loan_id", "version_no"], "left").select(
        "loan_id",
        "version_no",
        F.col("start.loan_status").alias("loan_status"),
        F.col("start.update_ts").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "updates",
    )
