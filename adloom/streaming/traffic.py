"""Streaming jobs over API requests and responses."""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from adloom.functions.times import day_of, month_of
from adloom.ingest.extraction import CAMPAIGNS_SUFFIX, flatten_insights
from adloom.ingest.traffic import is_successful
from adloom.operators.joins import lookup_join
from adloom.scratch import resolve_hadoop_path, staged
from adloom.sources.landing import JSON_LINES_OPTIONS
from adloom.sources.warehouse import (
    Partitioning,
    Table,
    Warehouse,
    identity_partitioning,
)
from adloom.streaming.sinks import build_upsert_sink

WINDOW_MONTH_PARTITIONING = Partitioning("month", "window_start", month_of)
REQUEST_DAY_PARTITIONING = Partitioning("request_day", "requested_at", day_of)

_PAGE_SCHEMA = "digest binary, batch string, run_id bigint"
_REQUEST_COLUMNS = ("request_id", "token_ref", "requested_at")
_RESPONSE_COLUMNS = ("request_id", "fetched_at")
_OUTCOME_SCHEMA = (
    "request_id bigint, token_ref string, requested_at timestamp, answered_at timestamp,"
    " wait_ms bigint, timed_out boolean"
)


def land_campaign_pages(
    responses: DataFrame, requests: DataFrame, prefix: str, warehouse: Warehouse
) -> DataStreamWriter:
    """Deduplicate campaign pages and write their insights as JSON Lines, partitioned by run.

    The `landed_pages` table tracks pages by digest, and each batch reads only its own runs'
    partitions. Deduplication runs on digests, so response bodies are shuffled only once. Batch
    directories are named by content hash, so a retry overwrites its previous output.
    """
    is_campaign_request = F.col("path_id").endswith(CAMPAIGNS_SUFFIX)
    campaign_requests = requests.filter(is_campaign_request).select(
        "request_id", "run_id"
    )
    digest = F.unhex(
        F.sha2(F.concat_ws(" ", "request_id", F.sha2("url", 256), "body"), 256)
    )
    landed_pages = warehouse.table("landed_pages", identity_partitioning("run_id"))
    landed_pages.create(StructType.fromDDL(_PAGE_SCHEMA))

    def write_insights(pages: DataFrame) -> None:
        writer = flatten_insights(pages, ["run_id", "batch", "request_id"]).write
        writer.options(partitionOverwriteMode="dynamic", **JSON_LINES_OPTIONS)
        writer.partitionBy("run_id", "batch").json(prefix, mode="overwrite")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        valid_df = batch_df.filter(is_successful() & F.col("body").isNotNull())
        digests = valid_df.groupBy("request_id", digest.alias("digest")).agg(
            F.min("response_id").alias("response_id")
        )
        observation = Observation()
        pages = lookup_join(digests, campaign_requests, ["request_id"]).observe(
            observation,
            F.hex(F.bit_xor(F.xxhash64("digest", "response_id"))).alias("name"),
            F.collect_set(F.array("run_id")).alias("runs"),
        )
        # Force a sort-merge join: bodies compress so well that Spark would underestimate their
        # size and broadcast them.
        bodies = valid_df.select("response_id", "body").hint("merge")
        row_num = F.row_number().over(
            Window.partitionBy("response_id").orderBy("response_id")
        )
        with staged(pages) as staging:
            batch_hash = observation.get["name"]
            runs = observation.get["runs"]
            existing_df = landed_pages.read_partitions([run_id for (run_id,) in runs])
            unseen_df = staging.rows.join(
                existing_df.filter(F.col("batch") != batch_hash), "digest", "left_anti"
            )
            with staged(
                unseen_df.withColumn("batch", F.lit(batch_hash).cast("string"))
            ) as (_, new_pages):
                write_insights(
                    new_pages.join(bodies, "response_id")
                    .withColumn("copy", row_num)
                    .filter("copy = 1")
                )
                landed_pages.append(new_pages)

    file_system, output_dir = resolve_hadoop_path(warehouse.spark, prefix)
    file_system.mkdirs(output_dir)
    return responses.writeStream.foreachBatch(process_batch)


def track_api_health(
    responses: DataFrame, health_table: Table, window_duration: str = "30 minutes"
) -> DataStreamWriter:
    """Maintain API volume, failure and latency metrics per tumbling window."""
    status = F.col("status_code")
    metrics = responses.groupBy(F.window("fetched_at", window_duration)).agg(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.count("*").alias("responses"),
        F.count_if(status == 200).alias("succeeded"),
        F.count_if(status == 429).alias("throttled"),
        F.count_if(status.isNull()).alias("timed_out"),
        F.count_if(~status.isin(200, 429)).alias("other_errors"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )
    return build_upsert_sink(metrics.drop("window"), health_table, ["window_start"])


def track_request_outcomes(
    requests: DataFrame,
    responses: DataFrame,
    outcomes: Table,
    response_buffer: Table,
    timeout_seconds: int = 300,
) -> DataStreamWriter:
    """Track each request's first successful response within the timeout, if any.

    An outer stream-stream join needs a watermark, which would drop late responses and never emit
    the last requests. Instead, each request is stored immediately and marked as timed out until a
    matching response arrives. `outcomes` uses `REQUEST_DAY_PARTITIONING`. A response can only match
    a request made shortly before it, so its timestamp determines which partitions a batch rewrites.
    Responses that arrive before their request stay in `response_buffer` until the request arrives.
    """
    successful_df = responses.filter(is_successful()).select(*_RESPONSE_COLUMNS)
    outcomes.create(StructType.fromDDL(_OUTCOME_SCHEMA))
    response_buffer.create(successful_df.schema)
    lookback_start = F.timestamp_micros(
        F.unix_micros("fetched_at") - timeout_seconds * 1_000_000
    )
    candidate_times = F.array_append(
        F.sequence(lookback_start, "fetched_at", F.expr("INTERVAL 12 HOURS")),
        F.col("fetched_at"),
    )
    request_times = F.explode(F.coalesce(candidate_times, F.array("requested_at")))

    def update_outcomes(events: DataFrame, _: int) -> None:
        with staged(events) as staging:
            new_requests = staging.rows.filter("requested_at IS NOT NULL").select(
                *_REQUEST_COLUMNS
            )
            new_responses = staging.rows.filter("requested_at IS NULL").select(
                *_RESPONSE_COLUMNS
            )
            response_buffer.create(successful_df.schema)
            pending_responses = new_responses.union(response_buffer.read())
            days = outcomes.partitions_of(
                staging.rows.select(request_times.alias("requested_at"))
            )

            def merge_outcomes(existing_df: DataFrame) -> DataFrame:
                known_requests = (
                    existing_df.select(*_REQUEST_COLUMNS).union(new_requests).distinct()
                )
                candidates = pending_responses.union(
                    existing_df.select("request_id", "answered_at")
                )
                return _join_first_responses(
                    known_requests, candidates, timeout_seconds
                )

            outcomes.rewrite(days, merge_outcomes)
            with staged(
                find_unmatched_responses(
                    pending_responses, outcomes.read_partitions(days)
                )
            ) as unmatched:
                # Look up these few IDs in all partitions: a response may be late rather than early.
                ids = unmatched.rows.select("request_id").distinct()
                late_matches = outcomes.read().join(ids, "request_id", "left_semi")
                response_buffer.replace(
                    lookup_join(
                        unmatched.rows, late_matches, ["request_id"], "left_anti"
                    )
                )

    events = requests.select(*_REQUEST_COLUMNS).unionByName(
        successful_df, allowMissingColumns=True
    )
    return events.writeStream.foreachBatch(update_outcomes)


def find_unmatched_responses(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Return distinct responses with no matching request. A skewed ID may span multiple tasks."""
    return lookup_join(responses, requests, ["request_id"], "left_anti").distinct()


def _join_first_responses(
    requests: DataFrame, responses: DataFrame, timeout_seconds: int
) -> DataFrame:
    wait_micros = F.unix_micros("fetched_at") - F.unix_micros("requested_at")
    first_responses = (
        lookup_join(responses, requests, ["request_id"])
        .filter(wait_micros.between(0, timeout_seconds * 1_000_000))
        .groupBy("request_id")
        .agg(
            F.min("fetched_at").alias("answered_at"), F.min(wait_micros).alias("waited")
        )
    )
    return requests.join(first_responses, "request_id", "left").selectExpr(
        *_REQUEST_COLUMNS,
        "answered_at",
        "waited DIV 1000 AS wait_ms",
        "waited IS NULL AS timed_out",
    )
