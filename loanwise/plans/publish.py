"""Writing a job's tables into the output zones and the catalog."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from loanwise.plans.context import JobContext
from loanwise.sources import catalog, files


# Independent writes of one stage are submitted as concurrent Spark jobs, so a
# small output does not wait for the others; Spark's scheduler shares the
# executors between them.
PARALLEL_WRITES = 4


def run_all(tasks: Sequence[Callable[[], object]]) -> list:
    """Run independent write steps concurrently; return their results in order.

    The first failure is raised once every step has finished.
    """
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


def prepare_catalog(ctx: JobContext) -> None:
    """Create the job's database if absent.

    An in-memory catalog forgets its tables when the application ends while their
    managed folders stay behind, and Spark refuses to create a managed table over
    a leftover folder. With such a catalog the database is therefore placed in a
    folder of this application under the output root; with a persistent
    metastore the database keeps its own location.
    """
    spark = ctx.spark
    location = None
    if catalog.catalog_is_transient(spark):
        location = f"{ctx.root}/catalog/{spark.sparkContext.applicationId}/{ctx.database}.db"
    catalog.create_database(spark, ctx.database, location)


def publish_dual(ctx: JobContext, df: DataFrame, dataset: str, table: str | None = None, schema=None) -> DataFrame:
    """Write ``df`` as Parquet and CSV, register it if ``table`` is given, and
    return the stored Parquet copy."""
    stored = files.write_dual_format(df, ctx.path(dataset))
    if table is not None:
        prepare_catalog(ctx)
        catalog.register_external_table(ctx.spark, ctx.table(table), schema, ctx.path(dataset) + "_parquet")
    return stored


def publish_parquet(ctx: JobContext, df: DataFrame, dataset: str, table: str | None = None, schema=None) -> DataFrame:
    """Write ``df`` as Parquet, register it if ``table`` is given, and return the
    stored copy."""
    path = ctx.path(dataset)
    files.write_parquet(df, path)
    if table is not None:
        prepare_catalog(ctx)
        catalog.register_external_table(ctx.spark, ctx.table(table), schema, path)
    return ctx.spark.read.parquet(path)
