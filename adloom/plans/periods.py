"""Timestamp conversion, bucketing, filtering and shifting jobs, independent of session time zone."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from adloom.analytics import periods
from adloom.fields import FACT_KEY, FIRST_LOADED
from adloom.functions.times import LOCAL_OFFSET, LOCAL_ZONE
from adloom.plans.facts import read_metrics
from adloom.scratch import scratch_path
from adloom.sources.csv_files import read_csv, write_csv
from adloom.sources.inputs import read_input


def localise_campaign_times(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Convert campaign timestamps from each account's UTC offset to the warehouse time zone."""
    return periods.localise_versions(
        read_input(spark, data_dir, "campaign_payloads"), zone
    )


def standardise_mixed_times(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Standardise the mixed-format edit timestamps in metric patches to one local format."""
    patches = read_input(spark, data_dir, "metric_patches").select(
        "patch_id", "edited_at"
    )
    return periods.standardise_timestamps(patches, "edited_at", "edited_local", zone)


def derive_epoch_keys(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_OFFSET
) -> DataFrame:
    """Convert the local dates and timestamps in metric patches to Unix epoch values."""
    return periods.compute_epoch_keys(
        read_input(spark, data_dir, "metric_patches"), zone
    )


def export_formatted_fact(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    exported_at: datetime = datetime(2024, 5, 2, tzinfo=UTC),
    source: str | None = None,
) -> DataFrame:
    """Export the fact table as CSV, with timestamps formatted for downstream systems."""
    path = path or scratch_path(spark, "export")
    export_df = periods.format_for_export(
        read_metrics(spark, data_dir, source), exported_at
    )
    write_csv(export_df, path)
    return read_csv(spark, path, export_df.schema)


def local_day_buckets(
    spark: SparkSession,
    data_dir: str,
    zone: str = LOCAL_OFFSET,
    source: str | None = None,
) -> DataFrame:
    """Count the fact rows first loaded on each local day, and include the day's boundaries."""
    return periods.count_daily_loads(read_metrics(spark, data_dir, source), zone)


def hourly_response_archive(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    zone: str = LOCAL_OFFSET,
) -> DataFrame:
    """Archive API responses partitioned by local hour, and summarise each partition."""
    responses = read_input(spark, data_dir, "api_responses")
    archive = periods.archive_by_hour(
        responses, path or scratch_path(spark, "archive"), zone
    )
    return periods.summarise_hourly_partitions(archive, zone)


def lookback_slice(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime.fromisoformat("2024-04-27T10:30:00+07:00"),
    zone: str = LOCAL_OFFSET,
    source: str | None = None,
) -> DataFrame:
    """Return fact rows first loaded in the last 25 clock hours, for downstream refreshes."""
    metrics = read_metrics(spark, data_dir, source)
    spend_df = metrics.select(*FACT_KEY, FIRST_LOADED, "account_id", "spend")
    return periods.filter_lookback_window(spend_df, FIRST_LOADED, as_of, zone)


def assign_monthly_periods(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Compute the reporting month and load month boundaries for each fact row."""
    return periods.compute_monthly_periods(read_metrics(spark, data_dir, source))


def shift_periods(
    spark: SparkSession,
    data_dir: str,
    months: int = 1,
    days: int = 1,
    hours: int = 2,
    minutes: int = 30,
    source: str | None = None,
) -> DataFrame:
    """Shift fact dates and timestamps back and forward by an interval for period comparisons."""
    metrics = read_metrics(spark, data_dir, source)
    return periods.compute_comparison_periods(metrics, months, days, hours, minutes)


def off_hours_activity(
    spark: SparkSession, data_dir: str, from_hour: int = 7, to_hour: int = 22
) -> DataFrame:
    """Summarise each token's API traffic and failures outside support hours."""
    requests = read_input(spark, data_dir, "api_requests")
    responses = read_input(spark, data_dir, "api_responses")
    return periods.summarise_off_hours_activity(requests, responses, from_hour, to_hour)
