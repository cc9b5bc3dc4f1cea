"""The whole batch job: wide extract or delivered CSV lines in; raw, cleaned, bad, cleaned_final and
processed zones plus catalog tables out; the member scores returned.

The columns that the job needs are stored once, with the borrower key, and every
zone is made from that copy. Each later stage is written and read back before the next one starts. That cuts the
lineage (a lost executor recomputes from stored files, not from the extract),
runs every cleaning plan once although its table is published twice, and lets the
quarantine list be computed once and reused by every exclusion.

Every sink overwrites, so a rerun into the same root, after a finished or an
interrupted run, leaves exactly the content of one clean run. Spark's commit
protocol keeps the files of an interrupted write out of the target folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanwise import schemas as S
from loanwise.operators import cleaning, entities, joins
from loanwise.operators.policy import STANDARD, ScoringPolicy, load_policies
from loanwise.plans.context import DEFAULT_DATABASE, JobContext
from loanwise.plans.erasure import KEYED_EXTRACT, REPEATED_LOANS, REPEATED_MEMBERS, close_erasure
from loanwise.plans.frames import LoanFrames, use_stored
from loanwise.plans.publish import prepare_catalog, publish_parquet, run_all
from loanwise.sources import catalog, delivered_csv, files
from loanwise.sources.tables import read_extract, read_extract_lines, read_policies


# Raw entity extracts: name, split of the keyed extract, dataset.
RAW = (
    ("customers", entities.split_customers, S.RAW_CUSTOMERS),
    ("loans", entities.split_loans, S.RAW_LOANS),
    ("repayments", entities.split_repayments, S.RAW_REPAYMENTS),
    ("defaulters", entities.split_defaulters, S.RAW_DEFAULTERS),
)


def write_raw_zone(ctx: JobContext, keyed: DataFrame) -> dict[str, int]:
    """The four raw entity extracts as headered CSV, written concurrently; returns how many rows
    each write saw."""

    def write(name, split, dataset):
        written = Observation(f"raw_{name}")
        files.write_csv(split(keyed).observe(written, F.count(F.lit(1)).alias("rows")), ctx.path(dataset))
        return name, written.get["rows"]

    return dict(run_all([lambda output=output: write(*output) for output in RAW]))


# Cleaned tables: (table of LoanFrames, dataset, catalog table or None, schema).
CLEANED = (
    ("customers_clean", S.CLEAN_CUSTOMERS, "customer", S.CUSTOMERS_CLEAN_SCHEMA),
    ("loans_clean", S.CLEAN_LOANS, "loan", S.LOANS_CLEAN_SCHEMA),
    ("repayments_clean", S.CLEAN_REPAYMENTS, "loan_repayment", S.REPAYMENTS_CLEAN_SCHEMA),
    ("delinquencies_clean", S.CLEAN_DELINQUENCIES, "loan_defaulter_deling", S.DELINQUENCIES_SCHEMA),
    ("record_details_clean", S.CLEAN_RECORD_DETAILS, "loan_defaulter_detail_records_enq",
     S.RECORD_DETAILS_SCHEMA),
    ("flagged_members", S.CLEAN_FLAGGED, None, None),
)

# Quarantined tables: (table of LoanFrames, dataset, catalog table, schema).
FINAL = (
    ("customers_final", S.FINAL_CUSTOMERS, "customer_new", S.CUSTOMERS_CLEAN_SCHEMA),
    ("delinquencies_final", S.FINAL_DELINQUENCIES, "loan_defaulter_deling_new", S.DELINQUENCIES_SCHEMA),
    ("record_details_final", S.FINAL_RECORD_DETAILS, "loan_defaulter_detail_records_enq_new",
     S.RECORD_DETAILS_SCHEMA),
)


def _register(ctx: JobContext, table: str | None, schema, path: str) -> None:
    if table is not None:
        catalog.register_external_table(ctx.spark, ctx.table(table), schema, path)


def store_loans(ctx: JobContext, frames: LoanFrames) -> None:
    """Store the columns that the job needs, with the borrower key, and list the borrowers and the loan ids with
    several rows. Cleaning, quarantine, overview and scoring then only shuffle the rows of these."""
    use_stored(frames, "keyed", publish_parquet(ctx, frames.keyed, KEYED_EXTRACT))
    repeated = publish_parquet(ctx, frames.repeated_members, REPEATED_MEMBERS)
    use_stored(frames, "repeated_members", repeated)
    use_stored(frames, "repeated_loans", publish_parquet(ctx, frames.repeated_loans, REPEATED_LOANS))
    use_stored(frames, "customers_clean", cleaning.clean_customers(frames.keyed, frames.as_of, repeated))


def write_cleaned_zone(ctx: JobContext, frames: LoanFrames) -> None:
    """Each cleaned table as Parquet and CSV, written concurrently, then
    registered in the catalog one after another."""
    plans = [getattr(frames, name) for name, _, _, _ in CLEANED]
    stored = run_all([
        lambda df=df, ds=ds: files.write_dual_format(df, ctx.path(ds))
        for df, (_, ds, _, _) in zip(plans, CLEANED)
    ])
    prepare_catalog(ctx)
    for (name, ds, table, schema), df in zip(CLEANED, stored):
        use_stored(frames, name, df)
        _register(ctx, table, schema, ctx.path(ds) + "_parquet")


def write_bad_zone(ctx: JobContext, frames: LoanFrames) -> DataFrame:
    """The three duplicate-key lists as CSV, and their distinct union once, as a
    Parquet copy that the exclusions read and as a single CSV file for people."""
    lists = [
        (frames.customer_duplicates, S.BAD_CUSTOMERS),
        (frames.delinquency_duplicates, S.BAD_DELINQUENCIES),
        (frames.record_duplicates, S.BAD_RECORD_DETAILS),
    ]
    union = frames.bad_members_union
    results = run_all(
        [lambda df=df, ds=ds: files.write_csv(df, ctx.path(ds)) for df, ds in lists]
        + [lambda: publish_parquet(ctx, union, S.BAD_MEMBERS)]
    )
    bad = results[-1]
    files.write_single_csv(bad, ctx.path(S.BAD_MEMBERS_CSV))
    return use_stored(frames, "bad_members", bad)


def write_final_zone(ctx: JobContext, frames: LoanFrames) -> None:
    """Quarantined customers, delinquencies and record details as Parquet
    tables, written concurrently, then registered."""
    plans = [getattr(frames, name) for name, _, _, _ in FINAL]
    stored = run_all([
        lambda df=df, ds=ds: publish_parquet(ctx, df, ds) for df, (_, ds, _, _) in zip(plans, FINAL)
    ])
    prepare_catalog(ctx)
    for (name, ds, table, schema), df in zip(FINAL, stored):
        use_stored(frames, name, df)
        _register(ctx, table, schema, ctx.path(ds))


def publish_overview(ctx: JobContext, frames: LoanFrames) -> None:
    """The customer overview as a persistent view over the catalog tables and as a
    managed snapshot table; only the snapshot table is replaced."""
    spark = ctx.spark
    prepare_catalog(ctx)
    query = joins.overview_sql(ctx.database)
    catalog.publish_view(spark, ctx.table(S.OVERVIEW_VIEW), query)
    catalog.materialize_table(frames.overview, ctx.table(S.OVERVIEW_TABLE))


def policy_named(policies: DataFrame, name: str) -> ScoringPolicy:
    """The complete parameter set ``name`` of a policy table."""
    complete = load_policies(policies)
    if name not in complete:
        raise ValueError(f"no complete scoring policy {name!r}; there are: {', '.join(complete) or 'none'}")
    return complete[name]


def write_zones(ctx: JobContext, extract: DataFrame, policy: ScoringPolicy = STANDARD) -> DataFrame:
    """Write every zone and catalog table for the loans of ``extract``; return the stored member scores."""
    prepare_catalog(ctx)
    close_erasure(ctx)
    frames = LoanFrames(extract, ctx.as_of)
    store_loans(ctx, frames)
    write_raw_zone(ctx, frames.keyed)
    write_cleaned_zone(ctx, frames)
    write_bad_zone(ctx, frames)
    write_final_zone(ctx, frames)
    publish_overview(ctx, frames)
    return publish_parquet(ctx, frames.scores(policy), S.SCORES)


def run_pipeline(
    spark: SparkSession,
    input_path: str,
    root: str,
    policy: ScoringPolicy = STANDARD,
    as_of: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Run the whole job over the extract in ``input_path`` (a folder holding
    ``loan_extract.parquet``) into ``root``; return the stored member scores."""
    ctx = JobContext(spark, input_path, root.rstrip("/"), database, as_of, _as_of_resolved=True)
    return write_zones(ctx, read_extract(spark, input_path), policy)


def run_csv_pipeline(
    spark: SparkSession,
    input_path: str,
    root: str,
    policy_name: str,
    as_of: str | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """:func:`run_pipeline` over the delivered CSV lines in ``input_path`` (a folder
    holding ``extract_lines.parquet`` and ``scoring_policies.parquet``), read
    tolerantly. An unknown or incomplete policy ends the job before it writes. The
    lines carry no extraction time, so ``as_of`` defaults to the time of the call."""
    as_of = as_of or datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    policy = policy_named(read_policies(spark, input_path), policy_name)
    ctx = JobContext(spark, input_path, root.rstrip("/"), database, as_of, _as_of_resolved=True)
    lines = delivered_csv.parse_lines(read_extract_lines(spark, input_path))
    return write_zones(ctx, delivered_csv.typed_lines(lines), policy)


def run_from_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`run_pipeline` with the root, database, as-of and policy of the session."""
    ctx = JobContext.from_session(spark, source_dir)
    policy = policy_named(read_policies(spark, source_dir), ctx.policy) if ctx.policy else STANDARD
    return run_pipeline(spark, source_dir, ctx.root, policy, ctx.as_of, ctx.database)


def catalog_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """Row count of each of the eight published external tables."""
    parts = [
        spark.table(f"{database}.{name}").groupBy().count().selectExpr(
            f"'{name}' AS table_name", "count AS row_count"
        )
        for name, _, _ in S.CATALOG_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
