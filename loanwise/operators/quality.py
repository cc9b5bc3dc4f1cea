"""Duplicate keys and quarantine.

A borrower whose key repeats in the cleaned customers, delinquencies or record
details is "bad": every one of its rows is removed from the downstream tables and
no survivor is chosen.

Skew: a single key can hold a large share of all rows (for example every row
whose applicant attributes are all withheld hashes to one key). Counting runs with
partial aggregation, so each map task sends one row per key. Before the
exclusion joins, keys holding at least ``1 / HEAVY_KEY_SHARE_LIMIT`` of the rows
are removed map-side with a broadcast anti join: at most
``HEAVY_KEY_SHARE_LIMIT`` keys can pass that bar, which bounds the broadcast.

Volume: few rows are bad, so few need a shuffle. A bitmap of fixed size tells which
rows may hold a bad key (all that do, and a few others); only those go through an
ordinary shuffled anti join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "member_id"

# Keys holding at least 1/HEAVY_KEY_SHARE_LIMIT of the rows are excluded through a
# broadcast; no more than HEAVY_KEY_SHARE_LIMIT keys can qualify.
HEAVY_KEY_SHARE_LIMIT = 10_000

# Bits of the bitmap of a key list: 8 MB at most, whatever the length of the list.
BITMAP_BITS = 1 << 26


def key_counts(df: DataFrame, key: str = KEY, name: str = "rows") -> DataFrame:
    """Rows per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def duplicate_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """Keys held by more than one row."""
    return key_counts(df, key).where(F.col("rows") > 1).select(key)


def distinct_rows(df: DataFrame, repeated: DataFrame, key: str = KEY) -> DataFrame:
    """Remove whole-row repeats; ``repeated`` lists every key that several rows share, and only those rows
    are compared."""
    possible, others = split_by_keys(df, repeated, key)
    return possible.distinct().unionByName(others)


def union_keys(*frames: DataFrame, key: str = KEY) -> DataFrame:
    """Concatenate key lists, keeping repeats (``UNION ALL``)."""
    return reduce(DataFrame.unionByName, [f.select(key) for f in frames])


def heavy_keys(counts: DataFrame, key: str = KEY, limit: int = HEAVY_KEY_SHARE_LIMIT) -> DataFrame:
    """Keys whose count is at least ``1/limit`` of the total; at most ``limit`` rows.

    ``counts`` has one row per key with its count in ``rows``. The total is a
    scalar subquery, so the result stays lazy.
    """
    total = counts.agg(F.sum("rows")).scalar()
    return counts.where(F.col("rows") * F.lit(limit) >= total).select(key)


def split_by_keys(df: DataFrame, keys: DataFrame, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts, without a shuffle of its rows: those whose key may be in ``keys``, and those
    whose key surely isn't.

    Each key of the list sets one bit of a bitmap, which is broadcast. The first part holds every row of a
    listed key and the few others that share a bit with one.
    """
    bit = (F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(BITMAP_BITS)) + 1).alias("__bit")
    part = F.bitmap_bucket_number("__bit").alias("__part")
    bitmap = (
        keys.select(bit).select(part, F.bitmap_bit_position("__bit").alias("__at")).repartition("__part")
        .groupBy("__part").agg(F.bitmap_construct_agg("__at").alias("__bits"))
    )
    byte = "conv(hex(substring(__bits, cast(bitmap_bit_position(__bit) div 8 as int) + 1, 1)), 16, 10)"
    listed = F.expr(f"coalesce(getbit(cast({byte} as int), cast(bitmap_bit_position(__bit) % 8 as int)) = 1, false)")
    marked = df.select("*", bit).select("*", part).join(F.broadcast(bitmap), "__part", "left")
    return marked.where(listed).select(*df.columns), marked.where(~listed).select(*df.columns)


def exclude_keys(df: DataFrame, bad: DataFrame, key: str = KEY, heavy: DataFrame | None = None) -> DataFrame:
    """Remove every row whose key is in ``bad``.

    A left anti join, which unlike ``NOT IN`` is neither emptied by a NULL in the
    list nor forced into a broadcast; only rows that may be bad take part in it.
    ``heavy``, a bounded subset of ``bad``, is removed first through a broadcast so
    that hot keys never reach the shuffle.
    """
    if heavy is not None:
        df = df.join(F.broadcast(heavy.select(key)), key, "left_anti")
    possible, others = split_by_keys(df, bad, key)
    return possible.join(bad.select(key), key, "left_anti").unionByName(others)


def quarantine(tables: dict[str, DataFrame], bad: DataFrame, key: str = KEY, heavy=None) -> dict[str, DataFrame]:
    """Remove every row of a bad key from each table."""
    return {name: exclude_keys(df, bad, key, heavy) for name, df in tables.items()}


def quarantine_reasons(customers: DataFrame, delinq: DataFrame, details: DataFrame, key: str = KEY) -> DataFrame:
    """Per bad key: its row count in each deciding table and which ones repeat.

    The three counts are computed with one aggregation over the tagged union of
    the three key columns.
    """
    tagged = reduce(
        DataFrame.unionByName,
        [
            customers.select(key, F.lit(1).alias("c"), F.lit(0).alias("d"), F.lit(0).alias("r")),
            delinq.select(key, F.lit(0).alias("c"), F.lit(1).alias("d"), F.lit(0).alias("r")),
            details.select(key, F.lit(0).alias("c"), F.lit(0).alias("d"), F.lit(1).alias("r")),
        ],
    )
    counts = tagged.groupBy(key).agg(
        F.sum("c").cast("bigint").alias("customer_rows"),
        F.sum("d").cast("bigint").alias("delinquency_rows"),
        F.sum("r").cast("bigint").alias("record_rows"),
    )
    return counts.select(
        key,
        "customer_rows",
        "delinquency_rows",
        "record_rows",
        (F.col("customer_rows") > 1).alias("in_customers"),
        (F.col("delinquency_rows") > 1).alias("in_delinquencies"),
        (F.col("record_rows") > 1).alias("in_records"),
    ).where(F.col("in_customers") | F.col("in_delinquencies") | F.col("in_records"))


def row_conflicts(df: DataFrame, compare, key: str = KEY) -> DataFrame:
    """For keys with several rows, the columns of ``compare`` that take more than
    one value among them, NULL counted as a value of its own.

    A column differs when its smallest and largest non-NULL values differ, or
    when some rows have a value and others have NULL. That is one aggregation
    with min, max and count per column, instead of one distinct count per
    column (which Spark would plan by copying every row once per column).
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(compare):
        aggs += [F.min(c).alias(f"__lo{i}"), F.max(c).alias(f"__hi{i}"), F.count(c).alias(f"__n{i}")]
    counted = df.groupBy(key).agg(*aggs).where(F.col("rows") > 1)
    differs = [
        (F.col(f"__lo{i}") != F.col(f"__hi{i}")) | ((F.col(f"__n{i}") > 0) & (F.col(f"__n{i}") < F.col("rows")))
        for i in range(len(compare))
    ]
    names = F.array_compact(F.array(*[F.when(d, F.lit(c)) for d, c in zip(differs, compare)]))
    return counted.select(key, "rows", names.alias("differing_columns"))
