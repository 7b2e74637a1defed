"""Streaming backfills that replay stored tables in slices, restarting between slices."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.fields import MEASURES
from adloom.ingest.fact_table import read_facts
from adloom.ingest.records import join_file_metadata
from adloom.scratch import materialise, scratch_path
from adloom.sources.inputs import read_for_parsing, read_input
from adloom.sources.landing import read_insights
from adloom.sources.versioned import VERSION_COLUMN
from adloom.sources.warehouse import Warehouse
from adloom.streaming import deliveries, traffic
from adloom.streaming.running import NUM_REPLAY_SLICES, replay, assign_replay_slices


def stream_pages_to_landing(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Stream deduplicated campaign pages from API responses to the landing zone."""
    warehouse, path = Warehouse.open(spark, database), path or scratch_path(
        spark, "landing"
    )
    requests = read_input(spark, data_dir, "api_requests")
    replay(
        lambda responses: traffic.land_campaign_pages(
            responses, requests, path, warehouse
        ),
        assign_replay_slices(
            read_input(spark, data_dir, "api_responses"), "response_id"
        ),
    )
    return read_insights(spark, path, "run_id bigint, request_id bigint").select(
        "run_id",
        "request_id",
        "campaign_id",
        "account_id",
        "date_start",
        "date_stop",
        *MEASURES,
        "actions",
    )


def stream_api_health_windows(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Track API volume, throttling, timeouts and latency in 30-minute windows."""
    health_table = Warehouse.open(spark, database).table(
        "api_health", traffic.WINDOW_MONTH_PARTITIONING
    )
    responses = read_input(spark, data_dir, "api_responses").drop("url", "body")
    replay(
        lambda stream: traffic.track_api_health(stream, health_table),
        assign_replay_slices(responses, "response_id"),
    )
    return health_table.read().drop(traffic.WINDOW_MONTH_PARTITIONING.column)


def stream_request_timeouts(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    timeout_seconds: int = 300,
) -> DataFrame:
    """Match the request and response streams to detect requests that timed out."""
    warehouse = Warehouse.open(spark, database)
    outcomes_table = warehouse.table(
        "request_outcomes", traffic.REQUEST_DAY_PARTITIONING
    )
    early_responses_table = warehouse.table("early_replies")
    requests = read_input(spark, data_dir, "api_requests")
    replay(
        lambda *streams: traffic.track_request_outcomes(
            *streams, outcomes_table, early_responses_table, timeout_seconds
        ),
        assign_replay_slices(
            requests.select("request_id", "token_ref", "requested_at"), "request_id"
        ),
        assign_replay_slices(
            read_input(spark, data_dir, "api_responses").drop("url", "body"),
            "response_id",
        ),
    )
    return outcomes_table.read().drop(traffic.REQUEST_DAY_PARTITIONING.column)


def stream_account_totals(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Maintain lifetime totals per account as newer records supersede older ones."""
    warehouse = Warehouse.open(spark, database)
    files = read_input(spark, data_dir, "landing_files")
    replay(
        lambda lines: deliveries.maintain_account_totals(lines, files, warehouse),
        assign_replay_slices(
            read_for_parsing(spark, data_dir, "landing_lines"), "file_id", "line_no"
        ),
    )
    return (
        deliveries.get_account_totals_table(warehouse)
        .read()
        .filter("campaigns > 0")
        .drop(VERSION_COLUMN)
    )


def stream_budget_alerts(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Raise one alert when a campaign has spent 80% of its lifetime budget, and one at 100%."""
    warehouse = Warehouse.open(spark, database)
    files = read_input(spark, data_dir, "landing_files")
    payloads = read_input(spark, data_dir, "campaign_payloads")
    budgets = materialise(deliveries.get_lifetime_budgets(payloads))
    replay(
        lambda lines: deliveries.maintain_budget_alerts(
            lines, files, budgets, warehouse
        ),
        assign_replay_slices(
            read_for_parsing(spark, data_dir, "landing_lines"), "file_id", "line_no"
        ),
    )
    return deliveries.get_budget_alerts_table(warehouse).read().drop(VERSION_COLUMN)


def stream_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    first_batch_at: datetime = datetime(2024, 5, 2, tzinfo=UTC),
) -> DataFrame:
    """Build and maintain a fact table by upserting records that may arrive out of order.

    Each file's lines are distributed across all batches, which are timestamped 30 minutes apart.
    """
    warehouse = Warehouse.open(spark, database)
    files = read_input(spark, data_dir, "landing_files")
    lines = join_file_metadata(
        read_for_parsing(spark, data_dir, "landing_lines"), files
    )

    def get_batch_timestamp(batch_id: int) -> datetime:
        return first_batch_at + batch_id * timedelta(minutes=30)

    slice_id = F.pmod(
        F.col("file_id").bitwiseXOR(F.col("line_no")), F.lit(NUM_REPLAY_SLICES)
    )
    replay(
        lambda stream: deliveries.refresh_fact(stream, warehouse, get_batch_timestamp),
        (lines, slice_id),
    )
    return read_facts(warehouse)
