"""Compare every job that can be expressed in SQL against its DuckDB reference query."""

import pytest

from adloom.plans import (
    corrections,
    corrections_sql,
    entities,
    entities_sql,
    extraction,
    extraction_sql,
    landing,
    landing_sql,
    loading,
    loading_sql,
    modelling,
    modelling_sql,
    periods,
    periods_sql,
    quality,
    quality_sql,
    reporting,
    reporting_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql, run_duckdb

EXPECTED_SQL_BY_JOB = {
    extraction.follow_page_cursors: extraction_sql.CHAIN_OUTCOMES,
    extraction.time_bounded_paging: extraction_sql.PAGES_UNTIL_BOUND,
    extraction.daily_series_load: extraction_sql.DAILY_SERIES,
    extraction.unwrap_pages_with_lineage: extraction_sql.UNWRAPPED_ITEMS,
    extraction.api_error_summary: extraction_sql.ERROR_SUMMARY,
    extraction.redact_stored_tokens: extraction_sql.REDACTED_RESPONSES,
    extraction.discover_ad_accounts: extraction_sql.ACCOUNT_BRIDGE,
    extraction.source_validity: extraction_sql.SOURCE_STATUSES,
    extraction.empty_source_markers: extraction_sql.EMPTY_MARKERS,
    extraction.extraction_counts: extraction_sql.RECEIVED_COUNTS,
    extraction.land_extracted_insights: extraction_sql.EXTRACTED_INSIGHTS,
    landing.newest_landing_files: landing_sql.LATEST_FILES,
    landing.clean_newest_batch: landing_sql.CLEAN_BATCH,
    landing.quarantine_bad_lines: landing_sql.MALFORMED_LINES,
    landing.landing_schema_drift: landing_sql.JSON_FIELD_TYPES,
    landing.merge_change_feed: landing_sql.MERGE_CHANGES,
    landing.restatement_history: landing_sql.RESTATEMENTS,
    landing.source_freshness: landing_sql.FRESHNESS,
    loading.refresh_fact_table: loading_sql.REFRESHED_FACT,
    loading.report_on_loaded_warehouse: loading_sql.ACCOUNTS_BEFORE_AND_AFTER_LOAD,
    loading.resume_stopped_load: loading_sql.LOAD_LEDGER,
    loading.repair_and_repartition_fact: loading_sql.REPAIR_REPORT,
    corrections.append_load: corrections_sql.PATCH_LOG,
    corrections.coerce_to_typed_table: corrections_sql.TYPED_PATCHES,
    corrections.upsert_into_new_monthly_table: corrections_sql.PATCHES_BY_MONTH,
    corrections.corrected_metrics: corrections_sql.CORRECTED_METRICS,
    entities.campaign_dimension_load: entities_sql.CAMPAIGN_DIMENSION,
    entities.account_dimension_load: entities_sql.ACCOUNT_DIMENSION,
    entities.campaign_setting_history: entities_sql.SETTING_HISTORY,
    entities.campaign_copy_lineage: entities_sql.COPY_LINEAGE,
    entities.shared_account_groups: entities_sql.MANAGER_GROUPS,
    periods.localise_campaign_times: periods_sql.LOCAL_CAMPAIGN_TIMES,
    periods.standardise_mixed_times: periods_sql.STANDARD_EDIT_TIMES,
    periods.derive_epoch_keys: periods_sql.EPOCH_KEYS,
    periods.export_formatted_fact: periods_sql.FORMATTED_FACT,
    periods.local_day_buckets: periods_sql.LOADS_PER_DAY,
    periods.hourly_response_archive: periods_sql.RESPONSES_PER_HOUR,
    periods.lookback_slice: periods_sql.RECENT_LOADS,
    periods.assign_monthly_periods: periods_sql.MONTHLY_PERIODS,
    periods.shift_periods: periods_sql.SHIFTED_PERIODS,
    periods.off_hours_activity: periods_sql.OFF_HOURS,
    quality.snapshot_gaps: quality_sql.SNAPSHOT_GAPS,
    quality.reported_ratio_check: quality_sql.RATIO_MISMATCHES,
    quality.account_spend_reconciliation: quality_sql.RECONCILED_SPEND,
    reporting.warehouse_sql_report: reporting_sql.TOTALS_AT_CUT_OFF,
    reporting.campaign_scorecard: reporting_sql.SCORECARD,
    reporting.daily_increments: reporting_sql.DAILY_METRICS,
    reporting.top_campaigns_per_account: reporting_sql.TOP_SPENDERS,
    reporting.daily_budget_pacing: reporting_sql.BUDGET_PACING,
    reporting.spend_anomalies: reporting_sql.SPEND_ANOMALIES,
    reporting.account_rolling_week: reporting_sql.ROLLING_WEEK,
    reporting.monthly_account_spend: reporting_sql.MONTHLY_STATEMENT,
    reporting.spend_rollup: reporting_sql.DRILL_DOWN,
    reporting.manager_totals: reporting_sql.TOTALS_PER_MANAGER,
    reporting.action_fact_table: reporting_sql.ACTION_TOTALS,
    reporting.purchase_funnel: reporting_sql.FUNNEL,
    reporting.video_retention_curve: reporting_sql.RETENTION_CURVES,
    streams.stream_pages_to_landing: streams_sql.LANDED_PAGES,
    streams.stream_api_health_windows: streams_sql.API_HEALTH,
    streams.stream_request_timeouts: streams_sql.REQUEST_OUTCOMES,
    streams.stream_account_totals: streams_sql.ACCOUNT_TOTALS,
    streams.stream_budget_alerts: streams_sql.BUDGET_ALERTS,
    streams.stream_fact_refresh: streams_sql.LATEST_RECORDS,
    modelling.spend_response_curves: modelling_sql.RESPONSE_CURVES,
}

# Jobs that iterate over their data or read back an output directory, and so could fail on empty input.
ITERATIVE_JOBS = [
    extraction.follow_page_cursors,
    extraction.daily_series_load,
    loading.report_on_loaded_warehouse,
    loading.resume_stopped_load,
    corrections.corrected_metrics,
    corrections.append_load,
    corrections.upsert_into_new_monthly_table,
    entities.campaign_copy_lineage,
    entities.shared_account_groups,
    periods.export_formatted_fact,
    periods.hourly_response_archive,
    streams.stream_pages_to_landing,
    streams.stream_request_timeouts,
    streams.stream_account_totals,
    streams.stream_fact_refresh,
]


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_matches_sql_on_sample_data(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), EXPECTED_SQL_BY_JOB[job], sample_dir)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, job):
    assert run_duckdb(EXPECTED_SQL_BY_JOB[job], awkward_dir).num_rows > 0
    assert_matches_sql(job(spark, awkward_dir), EXPECTED_SQL_BY_JOB[job], awkward_dir)


@pytest.mark.parametrize("job", ITERATIVE_JOBS)
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), EXPECTED_SQL_BY_JOB[job], empty_dir)
