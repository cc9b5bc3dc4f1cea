"""Every named job of the library, by name, for the command line and tests.

Each job is a function of ``(spark, source_dir)`` returning a DataFrame; see the
module of each for what it computes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanwise.plans import cycle, deliveries, models, monitoring, outputs, queries, reports, servicing, streams

_MODULES = (queries, outputs, reports, monitoring, servicing, cycle, deliveries, streams, models)

JOB_NAMES = (
    # keys, split and cleaning
    "member_key", "raw_entity_split", "customers_clean", "loans_clean", "repayments_clean",
    "delinquencies_clean", "record_details_clean", "flagged_members", "emp_length_floor_mean",
    "loans_clean_rejects", "repayments_clean_rejects", "repaired_payments", "cleaning_rule_counts",
    # quarantine
    "bad_members_quarantine", "customers_final", "delinquencies_final", "record_details_final",
    "quarantine_reasons", "customer_row_conflicts",
    # scoring
    "loan_payment_pairs", "payment_history_points", "default_history_points", "member_points",
    "loan_scores", "corrected_policy_scores", "policy_rescore", "policy_table_check",
    "grade_distribution", "policy_grade_shift", "unscored_members", "null_score_causes",
    "score_reason_codes",
    # publishing and the whole job
    "customer_loan_overview", "catalog_publish", "loan_scoring_run", "csv_scoring_run", "scoring_restart",
    "csv_readback_check", "borrower_erasure",
    # profiles and reports
    "extract_profile", "member_key_counts", "duplicate_member_report", "top_duplicate_members",
    "purpose_counts", "member_key_collisions", "column_null_profile", "exact_duplicate_extract_rows",
    "redelivered_loans", "extract_latest_version", "portfolio_by_subgrade", "charge_off_rate_by_grade",
    "vintage_performance", "exposure_rollup", "borrowers_by_state", "score_by_state",
    "score_rank_by_state", "top_scored_members", "score_deciles", "repayment_progress",
    "late_fee_by_status", "approx_distinct_members", "approx_distinct_members_by_batch",
    "approx_income_quantiles", "approx_score_percentiles", "approx_top_emp_titles",
    "borrower_link_components",
    # watching deliveries and policies
    "policy_backtest", "grade_cutoff_search", "batch_drift_report", "batch_grade_migration", "quarantined_loan_scores",
    "member_counts_by_batch_range", "customer_overview_totals", "delivery_servicer_status",
    "column_dependency_violations", "portfolio_status_forecast",
    # servicer feed
    "status_updates_dedup", "loan_status_latest", "orphan_status_updates", "update_lag_report",
    "servicer_data_quality", "status_history_scd2", "status_roll_rates", "loan_status_upsert", "repayment_snapshot_upsert",
    "rescore_after_updates", "score_changes", "servicing_cycle_run",
    # deliveries
    "extract_lines_typed", "extract_lines_validated", "extract_lines_rejects", "extract_incremental_merge",
    "delivered_lines_scoring",
    # streaming
    "extract_stream_clean_loans", "extract_stream_dedup", "duplicate_member_stream_alerts",
    "status_stream_latest", "status_stream_daily_counts", "status_stream_watermarked_counts",
    "late_update_alerts_stream", "repayment_stream_upsert",
    # models
    "default_risk_model", "score_weight_fit",
)


def job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The function that runs job ``name``."""
    if name not in JOB_NAMES:
        raise KeyError(f"unknown job {name!r}")
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(f"job {name!r} has no implementation")
