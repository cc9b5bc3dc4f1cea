"""Deletion of borrowers from all stored outputs of a scoring run.

An erasure first stores what stays of every dataset that holds an erased row, then notes its report, and only
then replaces the datasets. A stop before the report leaves the outputs as they were, and the next call starts
afresh. A stop after it leaves some datasets replaced; the next call goes on from the stored copies. Each
step overwrites its target, so it may be repeated. At the end the working copies and the lists of erased keys
are emptied.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from loanwise import schemas as S
from loanwise.operators import entities, quality
from loanwise.plans.context import JobContext
from loanwise.plans.publish import run_all
from loanwise.sources import catalog, files

WORK = "work/erasure"
REPORT = "state string, dataset string, rows_removed bigint, rows_kept bigint"

#: The job's columns of the input with the borrower key; all zones are made from it.
KEYED_EXTRACT = "work/keyed_extract"

#: Borrowers with several loan rows, and how many.
REPEATED_MEMBERS = "work/repeated_members"

#: Loan ids with several rows.
REPEATED_LOANS = "work/repeated_loans"


@dataclass(frozen=True)
class Output:
    """One dataset of the scoring run: how to read it, the ways in which it is stored, and the column that
    tells whose rows it holds."""

    name: str
    read: Callable[[JobContext], DataFrame]
    write: tuple[Callable[[JobContext, DataFrame], None], ...]
    key: str = "member_id"


def _read_parquet(ctx: JobContext, dataset: str) -> DataFrame:
    return ctx.spark.read.parquet(ctx.path(dataset))


def _write_parquet(ctx: JobContext, df: DataFrame, dataset: str) -> None:
    files.write_parquet(df, ctx.path(dataset))
    for table, stored, _ in S.CATALOG_TABLES:
        if stored == dataset and ctx.spark.catalog.tableExists(ctx.table(table)):
            ctx.spark.catalog.refreshTable(ctx.table(table))


def _write_csv(ctx: JobContext, df: DataFrame, dataset: str) -> None:
    files.write_csv(df, ctx.path(dataset))


def _write_single_csv(ctx: JobContext, df: DataFrame, dataset: str) -> None:
    files.write_single_csv(df, ctx.path(dataset))


def _stored_as(*writers) -> tuple:
    return tuple(partial(write, dataset=dataset) for write, dataset in writers)


def _raw(name: str, split, dataset: str, key: str = "member_id") -> Output:
    def read(ctx: JobContext) -> DataFrame:
        schema = split(_read_parquet(ctx, KEYED_EXTRACT)).schema
        return files.read_csv_typed(ctx.spark, ctx.path(dataset), schema)

    return Output(name, read, _stored_as((_write_csv, dataset)), key)


def _cleaned(name: str, dataset: str, key: str = "member_id") -> Output:
    stored = f"{dataset}_parquet"
    return Output(name, partial(_read_parquet, dataset=stored), _stored_as((_write_parquet, stored), (_write_csv, f"{dataset}_csv")), key)


def _parquet(name: str, dataset: str, *others, key: str = "member_id") -> Output:
    return Output(name, partial(_read_parquet, dataset=dataset), _stored_as((_write_parquet, dataset), *others), key)


def _key_list(name: str, dataset: str) -> Output:
    read = lambda ctx: files.read_csv_typed(ctx.spark, ctx.path(dataset), "member_id string")
    return Output(name, read, _stored_as((_write_csv, dataset)))


OUTPUTS = (
    _raw("raw_customers", entities.split_customers, S.RAW_CUSTOMERS),
    _raw("raw_loans", entities.split_loans, S.RAW_LOANS),
    _raw("raw_repayments", entities.split_repayments, S.RAW_REPAYMENTS, "loan_id"),
    _raw("raw_defaulters", entities.split_defaulters, S.RAW_DEFAULTERS),
    _cleaned("customers_clean", S.CLEAN_CUSTOMERS),
    _cleaned("loans_clean", S.CLEAN_LOANS),
    _cleaned("repayments_clean", S.CLEAN_REPAYMENTS, "loan_id"),
    _cleaned("delinquencies_clean", S.CLEAN_DELINQUENCIES),
    _cleaned("record_details_clean", S.CLEAN_RECORD_DETAILS),
    _cleaned("flagged_members", S.CLEAN_FLAGGED),
    _parquet("bad_members_quarantine", S.BAD_MEMBERS, (_write_single_csv, S.BAD_MEMBERS_CSV)),
    _parquet("customers_final", S.FINAL_CUSTOMERS),
    _parquet("delinquencies_final", S.FINAL_DELINQUENCIES),
    _parquet("record_details_final", S.FINAL_RECORD_DETAILS),
    Output(
        "customer_loan_overview", lambda ctx: ctx.spark.table(ctx.table(S.OVERVIEW_TABLE)),
        (lambda ctx, df: catalog.materialize_table(df, ctx.table(S.OVERVIEW_TABLE)),),
    ),
    _parquet("loan_scores", S.SCORES),
)

#: Copies and lists that the job keeps for itself; they are erased from, but not reported.
INTERNAL = (
    _key_list("customer_duplicates", S.BAD_CUSTOMERS),
    _key_list("delinquency_duplicates", S.BAD_DELINQUENCIES),
    _key_list("record_duplicates", S.BAD_RECORD_DETAILS),
    _parquet("repeated_members", REPEATED_MEMBERS),
    _parquet("repeated_loans", REPEATED_LOANS, key="loan_id"),
    # Last, as the raw extracts take their column types from it.
    _parquet("keyed_extract", KEYED_EXTRACT),
)


def _empty(ctx: JobContext, dataset: str) -> None:
    path = ctx.path(f"{WORK}/{dataset}")
    schema = ctx.spark.read.parquet(path).schema
    files.write_parquet(ctx.spark.createDataFrame([], schema), path)


def open_report(ctx: JobContext) -> list:
    """The report of an erasure that has begun to replace datasets and hasn't ended."""
    try:
        return ctx.spark.read.schema(REPORT).parquet(ctx.path(f"{WORK}/report")).collect()
    except AnalysisException:
        return []


def close_erasure(ctx: JobContext) -> None:
    """Forget an erasure that was stopped; a scoring run, which replaces all outputs, begins with this."""
    if open_report(ctx):
        _empty(ctx, "report")


def _store_erased_keys(ctx: JobContext, extract: DataFrame, state: str) -> dict[str, DataFrame]:
    """The borrowers of ``state``, and the loans that only they have."""
    keyed = entities.add_member_key(extract.select("id", *S.KEY_ATTRIBUTES))
    path = ctx.path(f"{WORK}/member_id")
    files.write_parquet(keyed.where(F.col("addr_state") == state).select("member_id").distinct(), path)
    members = ctx.spark.read.parquet(path)
    # Only the loans of these borrowers are looked at, with all borrowers who have them.
    owned = keyed.select(F.col("id").alias("loan_id"), "member_id")
    theirs = quality.split_by_keys(owned, members)[0].select("loan_id")
    owned = quality.split_by_keys(owned, theirs, "loan_id")[0].join(members.withColumn("erased", F.lit(True)), "member_id", "left")
    loans = owned.groupBy("loan_id").agg(F.every(F.coalesce("erased", F.lit(False))).alias("erased"))
    files.write_parquet(loans.where("erased").select("loan_id"), ctx.path(f"{WORK}/loan_id"))
    return {"member_id": members, "loan_id": ctx.spark.read.parquet(ctx.path(f"{WORK}/loan_id"))}


def _store_kept(ctx: JobContext, output: Output, keys: dict[str, DataFrame], state: str) -> tuple:
    """Store what stays of ``output``; one line of the report."""
    rows = output.read(ctx)
    path = ctx.path(f"{WORK}/kept/{output.name}")
    files.write_parquet(quality.exclude_keys(rows, keys[output.key], output.key).select(*rows.columns), path)
    kept = ctx.spark.read.parquet(path).count()
    return state, output.name, rows.count() - kept, kept


def _replace(ctx: JobContext, output: Output) -> None:
    kept = _read_parquet(ctx, f"{WORK}/kept/{output.name}")
    for write in output.write:
        write(ctx, kept)


def _finish(ctx: JobContext, report: list) -> None:
    """Replace every dataset that held an erased row, and empty the working copies."""
    changed = {line.dataset for line in report if line.rows_removed}
    for output in OUTPUTS + INTERNAL:
        if output.name in changed:
            _replace(ctx, output)
    for keys in ("member_id", "loan_id"):
        _empty(ctx, keys)
    _empty(ctx, "report")
    run_all([partial(_empty, ctx, f"kept/{line.dataset}") for line in report])


def erase_borrowers(ctx: JobContext, extract: DataFrame, state: str) -> DataFrame:
    """Remove the borrowers with an ``extract`` row whose ``addr_state`` is ``state`` from all outputs of the
    finished run in ``ctx.root``: every copy, key list and catalog table.

    Repayments have no borrower; they go if only erased borrowers have their loan. Returns the rows removed
    and kept of each dataset. An erasure that was stopped is completed first, and reported if it had the
    same ``state``.
    """
    report = open_report(ctx)
    if report:
        _finish(ctx, report)
    if not report or report[0].state != state:
        keys = _store_erased_keys(ctx, extract, state)
        lines = run_all([partial(_store_kept, ctx, output, keys, state) for output in OUTPUTS + INTERNAL])
        files.write_parquet(ctx.spark.createDataFrame(lines, REPORT).coalesce(1), ctx.path(f"{WORK}/report"))
        report = open_report(ctx)
        _finish(ctx, report)
    names = {output.name for output in OUTPUTS}
    return ctx.spark.createDataFrame([tuple(line)[1:] for line in report if line.dataset in names], "dataset string, rows_removed bigint, rows_kept bigint")
