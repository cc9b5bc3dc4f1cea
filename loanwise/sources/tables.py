"""Readers for the job's input tables.

Inputs are Parquet; reads name only the columns a job needs, so Spark prunes
the scan (the wide extract carries long free-text descriptions that most jobs
never read).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

EXTRACT = "loan_extract"
STATUS_UPDATES = "status_updates"
EXTRACT_LINES = "extract_lines"
FOLLOWUP_LINES = "followup_lines"
SCORING_POLICIES = "scoring_policies"


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` in ``source_dir``: ``<dir>/<name>.parquet``."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def read_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide loan extract: one row per loan per weekly delivery."""
    return read_table(spark, source_dir, EXTRACT)


def read_status_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The servicer feed: updates to loans after the extract, in arrival order."""
    return read_table(spark, source_dir, STATUS_UPDATES)


def read_extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw CSV text of a later delivery, one row per physical line."""
    return read_table(spark, source_dir, EXTRACT_LINES)


def read_followup_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw CSV text of the delivery after that of :func:`read_extract_lines`."""
    return read_table(spark, source_dir, FOLLOWUP_LINES)


def read_policies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scoring parameter sets, one row per policy and parameter."""
    return read_table(spark, source_dir, SCORING_POLICIES)
