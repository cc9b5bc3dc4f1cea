"""Intermediate tables of the operators, in the folder that all machines share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder below ``spark.checkpoint.dir``.

    Results are lazy and read these tables, so the caller may remove the folder once the result is
    written. Only a session that runs in one process may do without the setting; it then gets a
    temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="loanwise-llm-")
    return f"{base.rstrip('/')}/llm/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back: later steps neither recompute it nor depend on the
    executors that made it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
