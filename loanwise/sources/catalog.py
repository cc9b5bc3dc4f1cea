"""Catalog publishing: databases, external tables, views and managed tables.

Everything is plain Spark SQL over the session catalog and works without Hive.
External tables point at absolute locations so they survive the session's
working directory, and they are refreshed after their files are rewritten.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from loanwise.schemas import ddl


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def catalog_is_transient(spark: SparkSession) -> bool:
    """True when the session catalog lives in memory and ends with the application."""
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "in-memory"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if absent, at ``location`` when one is given.

    An existing database is used as it is.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{where}")


def _table_location(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    try:
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect()
    except AnalysisException:
        return None
    for row in rows:
        if row.col_name == "Location":
            return row.data_type
    return None


def _same_location(a: str | None, b: str) -> bool:
    if a is None:
        return False
    return os.path.normpath(_plain_path(a)) == os.path.normpath(_plain_path(b))


def _plain_path(path: str) -> str:
    return path.replace("file:", "").rstrip("/")


def qualified(path: str) -> str:
    """``path`` with a scheme kept as it is, a plain local path made absolute."""
    return path if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", path) else os.path.abspath(path)


def validate_columns(spark: SparkSession, schema, path: str) -> None:
    """Fail if a declared column is missing from the Parquet data at ``path``.

    Parquet binds columns by name, and a missing name would silently read as NULL.
    """
    present = set(spark.read.parquet(path).columns)
    missing = [name for name, _ in schema if name not in present]
    if missing:
        raise ValueError(f"columns {missing} declared for {path} are missing from the data")


def register_external_table(spark: SparkSession, name: str, schema, path: str) -> None:
    """Register ``name`` as an external Parquet table over ``path``.

    The database is created if absent. If the table already points at ``path`` it
    is refreshed so it shows rewritten files; if it points elsewhere it is
    re-created. Dropping an external table never deletes its files.
    """
    path = qualified(path)
    validate_columns(spark, schema, path)
    if "." in name:
        create_database(spark, name.split(".")[0])
    location = _table_location(spark, name)
    if location is not None and _same_location(location, path):
        spark.catalog.refreshTable(name)
        return
    if location is not None:
        spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote(name)} ({ddl(schema)}) "
        f"USING parquet LOCATION '{path}'"
    )


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a persistent view; it is recomputed on every read."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS {query}")


def materialize_table(df: DataFrame, name: str) -> None:
    """Store a snapshot of ``df`` as a managed table, replacing only that table's rows.

    The table exists before its rows are written, so a stop within the write leaves
    no files without a table, and the next run overwrites them.
    """
    spark = df.sparkSession
    wanted = [(f.name, f.dataType) for f in df.schema]
    if spark.catalog.tableExists(name) and [(f.name, f.dataType) for f in spark.table(name).schema] != wanted:
        spark.sql(f"DROP TABLE {quote(name)}")
    columns = ", ".join(f"`{column}` {kind.simpleString()}" for column, kind in wanted)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} ({columns}) USING parquet OPTIONS (compression 'zstd')")
    df.write.insertInto(name, overwrite=True)
