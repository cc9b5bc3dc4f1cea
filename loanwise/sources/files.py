"""CSV and Parquet readers and writers.

Writers overwrite by default so that a rerun into the same place replaces its
earlier output instead of failing or adding rows. Spark's file commit protocol
writes into a temporary folder and publishes on job commit, so a reader never
sees the partial files of an interrupted write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

#: What stands for NULL in a CSV file, so that it differs from an empty text. A text of such
#: signs alone gets one more, which the reader takes off again.
NULL_MARK = "\u2400"

# Quote and escape with a double quote, as RFC 4180 does: a doubled quote inside
# a quoted field is one quote. Spark's default escape is a backslash.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": NULL_MARK, "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a dataset of :func:`write_csv` with its column types, bound by position.

    The rows equal those that were written. Fields that do not parse become NULL. Values may
    hold line breaks, so each file is read by one task, as one task wrote it.
    """
    df = spark.read.options(**CSV_OPTIONS, multiLine="true", mode="PERMISSIVE").schema(schema).csv(path)
    return _with_texts(df, f"^{NULL_MARK}{{2,}}\\z", lambda text: F.expr(f"substring({text}, 2)"))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headered CSV that :func:`read_csv_typed` reads back unchanged."""
    marked = _with_texts(df, f"^{NULL_MARK}+\\z", lambda text: F.expr(f"{text} || '{NULL_MARK}'"))
    marked.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def _with_texts(df: DataFrame, pattern: str, change) -> DataFrame:
    """``df`` with ``change`` applied to the texts that match ``pattern``."""
    return df.select(*[
        F.when(F.col(f"`{f.name}`").rlike(pattern), change(f"`{f.name}`")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in df.schema
    ])


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write Parquet with Zstandard, which halves the borrower keys; Snappy leaves such hex digits as they are."""
    df.write.mode(mode).option("compression", "zstd").parquet(path)


def write_dual_format(df: DataFrame, base: str) -> DataFrame:
    """Publish ``df`` as ``<base>_parquet`` and ``<base>_csv``.

    The plan runs once: the CSV copy is written from the Parquet copy, and the
    Parquet copy is returned so later stages read stored data instead of
    recomputing it.
    """
    spark = df.sparkSession
    write_parquet(df, f"{base}_parquet")
    stored = spark.read.parquet(f"{base}_parquet")
    write_csv(stored, f"{base}_csv")
    return stored


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one headered CSV part file, for exports read by people.

    One task writes the file, so use it only for lists whose size is the number of
    flagged keys, and keep a distributed copy for any later stage.
    """
    write_csv(df.coalesce(1), path)
