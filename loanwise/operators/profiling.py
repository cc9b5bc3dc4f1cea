"""Profiles of the wide extract: sizes, keys, NULLs, repeats and redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanwise.schemas import KEY_ATTRIBUTES


def duplicate_key_report(counts: DataFrame, key: str = "member_id") -> DataFrame:
    """Keys with more than one row and their counts, largest first, ties by key."""
    return (
        counts.where(F.col("rows") > 1)
        .select(key, F.col("rows").alias("total_cnt"))
        .orderBy(F.desc("total_cnt"), F.asc(key))
    )


def top_duplicate_keys(counts: DataFrame, key: str = "member_id", n: int = 20) -> DataFrame:
    """The ``n`` most repeated keys with their 1-based rank.

    Spark plans the ordered limit as a per-partition top-n followed by a merge of
    those few rows, so only ``n`` rows per partition move.
    """
    top = counts.where(F.col("rows") > 1).orderBy(F.desc("rows"), F.asc(key)).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("rows"), F.asc(key))).cast("int").alias("rank"),
        key,
        F.col("rows").alias("total_cnt"),
    )


def category_counts(df: DataFrame, col: str, name: str = "total") -> DataFrame:
    """Rows per value of ``col``, largest first, ties by value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name)).orderBy(F.desc(name), F.asc(col))


def extract_profile(keyed: DataFrame) -> DataFrame:
    """One row: rows, distinct borrowers, borrowers with more than one row, and
    distinct loans. Two partial aggregations, combined without a join."""
    per_member = keyed.groupBy("member_id").agg(F.count(F.lit(1)).alias("rows"))
    members = per_member.agg(
        F.sum("rows").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_members"),
        F.count(F.when(F.col("rows") > 1, 1)).alias("repeated_members"),
        F.lit(None).cast("bigint").alias("distinct_loans"),
    )
    loans = keyed.select("id").distinct().agg(
        F.lit(None).cast("bigint").alias("total_rows"),
        F.lit(None).cast("bigint").alias("distinct_members"),
        F.lit(None).cast("bigint").alias("repeated_members"),
        F.count(F.lit(1)).alias("distinct_loans"),
    )
    both = members.unionByName(loans)
    return both.agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("total_rows", "distinct_members", "repeated_members", "distinct_loans")]
    )


def key_collisions(keyed: DataFrame, attrs=KEY_ATTRIBUTES) -> DataFrame:
    """Keys shared by two or more distinct attribute tuples (NULL a value of its own)."""
    tuple_ = F.struct(*[F.col(a) for a in attrs])
    return (
        keyed.groupBy("member_id")
        .agg(F.count_distinct(tuple_).alias("tuples"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("tuples") >= 2)
    )


def column_null_profile(df: DataFrame) -> DataFrame:
    """NULL count of every column, from one pass over the table."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"n{i}") for i, c in enumerate(df.columns)],
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows"))
          for i, c in enumerate(df.columns)]
    )
    return counts.select(F.inline(pairs), F.col("__total").alias("total_rows"))


def exact_duplicate_rows(extract: DataFrame) -> DataFrame:
    """Groups of two or more identical extract rows.

    Rows that share ``id`` and ``batch_id`` are copies of one delivered row, so
    grouping by that pair finds the identical rows without shuffling every column.
    """
    return (
        extract.groupBy("id", "batch_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def redelivered_loans(extract: DataFrame) -> DataFrame:
    """Loans delivered in two or more batches, with first and last delivered
    batch and status (rows ordered by extraction time, then batch)."""
    version = F.struct("extract_ts", "batch_id", "loan_status")
    agg = (
        extract.groupBy("id")
        .agg(
            F.count_distinct("batch_id").alias("versions"),
            F.min(version).alias("first"),
            F.max(version).alias("last"),
        )
        .where(F.col("versions") >= 2)
    )
    return agg.select(
        "id",
        "versions",
        F.col("first.batch_id").alias("first_batch"),
        F.col("last.batch_id").alias("last_batch"),
        F.col("first.loan_status").alias("first_status"),
        F.col("last.loan_status").alias("last_status"),
    )
