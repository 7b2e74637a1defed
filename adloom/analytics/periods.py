"""Time-based transformations: local calendars, formatting, epoch keys and comparison periods."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.fields import FACT_KEY, FIRST_LOADED
from adloom.functions import times
from adloom.functions.times import (
    LOCAL_OFFSET,
    LOCAL_ZONE,
    format_wall_time,
    to_instant,
    shift_wall_time,
    to_wall_time,
)
from adloom.ingest.entities import parse_versions
from adloom.ingest.traffic import is_successful
from adloom.operators.joins import lookup_join

HOUR_PARTITION_COLUMNS = ("year", "month", "day", "hour")


def localise_versions(
    campaign_payloads: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Convert each campaign version's timestamps from any offset to strings in `zone`."""

    def format_local_time(event: str) -> Column:
        instant = times.read_instant(F.col(f"{event}_time"))
        return format_wall_time(to_wall_time(instant, zone), times.ISO_FORMAT).alias(
            f"{event}_local"
        )

    events = ("created", "updated", "start")
    return parse_versions(
        campaign_payloads, [f"{event}_time" for event in events]
    ).select(
        "payload_id",
        F.col("id").alias("campaign_id"),
        *map(format_local_time, events),
        format_wall_time(to_wall_time(F.col("fetched_at"), zone)).alias(
            "fetched_local"
        ),
    )


def standardise_timestamps(
    df: DataFrame, column: str, output_column: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Parse a mixed-format time column, adding its `source_format` and an ISO string in `zone`.

    Values with an offset and epoch seconds are converted. Other formats are treated as local time.
    """
    text = F.col(column)
    parsed_by_format = {
        "iso_local": times.parse_wall_time(text),
        "day_first": times.read_day_first(text),
        "iso_offset": to_wall_time(times.read_instant(text), zone),
        "epoch": to_wall_time(times.parse_epoch_seconds(text), zone),
    }
    format_matches = [
        F.when(parsed.isNotNull(), name) for name, parsed in parsed_by_format.items()
    ]
    return df.withColumns(
        {
            "source_format": F.coalesce(*format_matches, F.lit("unreadable")),
            output_column: format_wall_time(
                F.coalesce(*parsed_by_format.values()), times.ISO_FORMAT
            ),
        }
    )


def compute_epoch_keys(patches: DataFrame, zone: str = LOCAL_OFFSET) -> DataFrame:
    """Convert local patch dates and edit times to epoch milliseconds, `received_at` to seconds."""

    def to_epoch_millis(column: str, pattern: str) -> Column:
        return F.unix_millis(
            to_instant(times.parse_wall_time(F.col(column), pattern), zone)
        )

    return patches.select(
        "patch_id",
        to_epoch_millis("date_start", times.DATE_PATTERN).alias("start_ms"),
        to_epoch_millis("date_stop", times.DATE_PATTERN).alias("stop_ms"),
        to_epoch_millis("edited_at", times.SQL_TIME_PATTERN).alias("edited_ms"),
        times.to_epoch_seconds(F.col("received_at")).alias("received_s"),
    )


def format_for_export(metrics: DataFrame, exported_at: datetime) -> DataFrame:
    """Select export columns with UTC time strings, defaulting `updated_time` to `exported_at`."""
    updated_time = to_wall_time(F.coalesce("updated_time", F.lit(exported_at)))
    return metrics.select(
        "campaign_id",
        "campaign_name",
        "account_currency",
        "spend",
        "actions",
        format_wall_time(to_wall_time(F.col("date_start"))).alias("date_start"),
        format_wall_time(to_wall_time(F.col("date_stop"))).alias("date_stop"),
        format_wall_time(to_wall_time(F.col(FIRST_LOADED))).alias("loaded_at"),
        format_wall_time(updated_time, times.API_FORMAT).alias("updated_time"),
    )


def count_daily_loads(metrics: DataFrame, zone: str = LOCAL_OFFSET) -> DataFrame:
    """Count rows, distinct campaigns and distinct accounts by first-load date in `zone`."""
    start = F.col("local_day").cast("timestamp_ntz")
    return (
        metrics.groupBy(times.day_of(F.col(FIRST_LOADED), zone).alias("local_day"))
        .agg(
            F.count("*").alias("loaded_rows"),
            F.count_distinct("campaign_id").alias("campaigns"),
            F.count_distinct("account_id").alias("accounts"),
        )
        .select(
            "local_day",
            *_period_bounds(
                "day", start, shift_wall_time(start, days=1, forward=True), zone
            ),
            "loaded_rows",
            "campaigns",
            "accounts",
        )
    )


def archive_by_hour(
    responses: DataFrame, path: str, zone: str = LOCAL_OFFSET
) -> DataFrame:
    """Write responses partitioned by hour in `zone` and return the full archive.

    Only the partitions present in `responses` are overwritten.
    """
    hour_key = format_wall_time(
        to_wall_time(F.col("fetched_at"), zone), times.HOUR_KEY_FORMAT
    )
    output_df = responses.withColumns(
        {
            name: F.split(hour_key, "/")[index]
            for index, name in enumerate(HOUR_PARTITION_COLUMNS)
        }
    )
    writer = output_df.hint("rebalance", *HOUR_PARTITION_COLUMNS).write.partitionBy(
        *HOUR_PARTITION_COLUMNS
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")
    return responses.sparkSession.read.schema(output_df.schema).parquet(path)


def summarise_hourly_partitions(
    archive: DataFrame, zone: str = LOCAL_OFFSET
) -> DataFrame:
    """Count the responses, distinct requests and body bytes in each hourly partition."""
    partition_values = [F.col(name).cast("int") for name in HOUR_PARTITION_COLUMNS]
    start = F.make_timestamp_ntz(*partition_values, F.lit(0), F.lit(0))
    return (
        archive.groupBy(*HOUR_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("responses"),
            F.count_distinct("request_id").alias("requests"),
            F.sum(F.coalesce(F.octet_length("body"), F.lit(0))).alias("body_bytes"),
        )
        .select(
            format_wall_time(start, times.HOUR_KEY_FORMAT).alias("hour_key"),
            *_period_bounds(
                "hour", start, shift_wall_time(start, hours=1, forward=True), zone
            ),
            "responses",
            "requests",
            "body_bytes",
        )
    )


def filter_by_day(
    df: DataFrame, column: str, day: date, zone: str = LOCAL_OFFSET
) -> DataFrame:
    """Return the rows whose timestamp `column` falls on `day` in `zone`."""
    start = F.lit(day).cast("timestamp_ntz")
    return df.filter(
        _in_time_range(
            column, start, shift_wall_time(start, days=1, forward=True), zone
        )
    )


def filter_lookback_window(
    df: DataFrame, column: str, as_of: datetime, zone: str = LOCAL_OFFSET
) -> DataFrame:
    """Filter `column` to the hour of `as_of` and the preceding 24 hours, and add those bounds."""
    hour_start = times.truncate_to_hour(to_wall_time(F.lit(as_of), zone))
    start = shift_wall_time(hour_start, days=1)
    end = shift_wall_time(hour_start, hours=1, forward=True)
    return df.filter(_in_time_range(column, start, end, zone)).withColumns(
        {
            "period_start": format_wall_time(start, times.DAY_FIRST_FORMAT),
            "period_end": format_wall_time(
                _previous_microsecond(end), times.DAY_FIRST_FORMAT
            ),
        }
    )


def compute_monthly_periods(metrics: DataFrame) -> DataFrame:
    """Compute the first and last day of each row's reporting month and load month.

    Reporting bounds are dates. Load bounds are timestamps that preserve the time of day.
    """
    report_first, report_last = times.month_bounds(to_wall_time(F.col("date_stop")))
    load_first, load_last = times.month_bounds(to_wall_time(F.col(FIRST_LOADED)))
    return metrics.select(
        *FACT_KEY,
        FIRST_LOADED,
        report_first.cast("date").alias("report_month_first"),
        report_last.cast("date").alias("report_month_last"),
        to_instant(load_first).alias("load_month_first"),
        to_instant(load_last).alias("load_month_last"),
    )


def compute_comparison_periods(
    metrics: DataFrame, months: int = 0, days: int = 0, hours: int = 0, minutes: int = 0
) -> DataFrame:
    """Shift each row's load time and stop date backward and forward by the given interval.

    `hours` and `minutes` apply only to the load time.
    """
    loaded_at = to_wall_time(F.col(FIRST_LOADED))
    date_stop = to_wall_time(F.col("date_stop"))
    interval = (months, days, hours, minutes)
    return metrics.select(
        *FACT_KEY,
        FIRST_LOADED,
        to_instant(shift_wall_time(loaded_at, *interval)).alias("loaded_back"),
        to_instant(shift_wall_time(loaded_at, *interval, forward=True)).alias(
            "loaded_forward"
        ),
        shift_wall_time(date_stop, months, days).cast("date").alias("day_back"),
        shift_wall_time(date_stop, months, days, forward=True)
        .cast("date")
        .alias("day_forward"),
    )


def summarise_off_hours_activity(
    requests: DataFrame,
    responses: DataFrame,
    from_hour: int = 7,
    to_hour: int = 22,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Count responses, off-hours responses and off-hours failures per token and local day."""
    local_time = to_wall_time(F.col("fetched_at"), zone)
    off_hours = times.is_off_hours(local_time, from_hour, to_hour)
    return (
        lookup_join(
            responses, requests.select("request_id", "token_ref"), ["request_id"]
        )
        .groupBy("token_ref", local_time.cast("date").alias("local_day"))
        .agg(
            F.count("*").alias("responses"),
            F.count_if(off_hours).alias("off_hours"),
            F.count_if(off_hours & ~is_successful()).alias("off_hours_failures"),
        )
    )


def _in_time_range(column: str, start: Column, end: Column, zone: str) -> Column:
    """Check whether `column` is in the range [`start`, `end`), given as wall times in `zone`.

    Converting the constant bounds instead of the column allows predicate pushdown.
    """
    return (F.col(column) >= to_instant(start, zone)) & (
        F.col(column) < to_instant(end, zone)
    )


def _previous_microsecond(wall_time: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.lit(-1), wall_time)


def _period_bounds(period: str, start: Column, end: Column, zone: str) -> list[Column]:
    """Return a half-open period's inclusive bounds as local time strings and epoch milliseconds."""
    return [
        format_wall_time(start).alias(f"{period}_start"),
        format_wall_time(_previous_microsecond(end)).alias(f"{period}_end"),
        F.unix_millis(to_instant(start, zone)).alias("start_ms"),
        (F.unix_millis(to_instant(end, zone)) - 1).alias("end_ms"),
    ]
