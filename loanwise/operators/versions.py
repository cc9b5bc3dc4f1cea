"""Versions of a loan: the latest delivered extract row and the latest servicer
update, chosen with partial aggregation instead of a window over all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwise.operators.quality import duplicate_keys, split_by_keys


def latest_by(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    ``max`` over a struct compares field by field, so the ordering fields come
    first and the wanted columns ride along. Each map task keeps one row per key
    before the shuffle, so a key with very many rows costs no more than one with
    a few. ``columns`` limits the carried columns (default: all).
    """
    columns = [c for c in (columns or df.columns) if c != key]
    carried = [c for c in columns if c not in order]
    latest = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carried])).alias("__v")
    out = df.groupBy(key).agg(latest)
    return out.select(key, *[F.col(f"__v.{c}").alias(c) for c in columns])


def extract_latest_version(extract: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The most recently delivered row of each loan: greatest ``extract_ts``, then
    greatest ``batch_id``. Columns keep their table order.

    Only loans that were delivered several times are compared, so few of the wide rows are shuffled."""
    columns = list(columns or extract.columns)
    wanted = ["id"] + [c for c in columns if c != "id"]
    several, once = split_by_keys(extract, duplicate_keys(extract, "id"), "id")
    out = latest_by(several, "id", ["extract_ts", "batch_id"], wanted)
    return out.select(*wanted).unionByName(once.select(*wanted))


def status_updates_dedup(updates: DataFrame) -> DataFrame:
    """One row per ``update_id``; rows sharing an update id are identical."""
    return updates.dropDuplicates(["update_id"])


def latest_status(updates: DataFrame) -> DataFrame:
    """Latest update per loan by event time, ties broken by the greater update id.

    Arrival time and order play no part, so a late update wins when its event time
    is the latest; repeated copies of one update change nothing.
    """
    out = latest_by(updates, "loan_id", ["update_ts", "update_id"])
    return out.select(*updates.columns)
