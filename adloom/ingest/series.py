"""Flatten the insights endpoint's daily time series into one row per data point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.binding import evaluate_once
from adloom.functions.json_text import (
    parse_json_fields,
    parse_json,
    escape_strings,
    unescape_object,
)
from adloom.functions.numbers import read_amount
from adloom.functions.times import month_of, read_instant
from adloom.ingest.extraction import LIST_SHAPE
from adloom.ingest.traffic import (
    filter_responses_by_requests,
    walk_bounded_chains,
    with_until_bound,
)
from adloom.operators.joins import lookup_join
from adloom.operators.merge import merge_rows
from adloom.operators.picking import last_per_key
from adloom.scratch import staged
from adloom.sources.warehouse import Partitioning, Table

SERIES_KEY = ("object_id", "metric", "period", "end_time")
BY_END_MONTH = Partitioning("end_month", "end_time", month_of)


def extract_series_points(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one value per object, metric, period and end time from fully paginated requests.

    Points are deduplicated by keeping the last occurrence in the latest request.
    """
    object_id = F.regexp_extract("path_id", r"^([0-9]+)/insights\z", 1)
    series_requests = requests.withColumn("object_id", object_id).filter(
        "object_id != ''"
    )
    pages = walk_bounded_chains(with_until_bound(series_requests), responses).select(
        "response_id", "step"
    )
    # Bodies compress so well that Spark would underestimate their size and broadcast them.
    bodies = filter_responses_by_requests(series_requests, responses).select(
        "response_id", "request_id", "body"
    )
    entries = parse_json(escape_strings(F.col("body")), LIST_SHAPE)["data"]
    values = parse_json(F.col("entry"), "struct<values:array<string>>")["values"]
    points = (
        pages.join(bodies.hint("merge"), "response_id")
        .select("request_id", "step", F.posexplode(entries).alias("entry_no", "entry"))
        .withColumn(
            "series",
            evaluate_once(
                parse_json_fields(unescape_object(F.col("entry")), ["name", "period"])
            ),
        )
        .select("*", F.posexplode(values).alias("value_no", "point"))
        .withColumn(
            "point",
            evaluate_once(
                parse_json_fields(
                    unescape_object(F.col("point")), ["end_time", "value"]
                )
            ),
        )
        .select(
            F.col("series.name").alias("metric"),
            "series.period",
            read_instant(F.col("point.end_time")).alias("end_time"),
            "request_id",
            F.struct("step", "entry_no", "value_no").alias("place"),
            F.col("point.value").alias("value_text"),
        )
        .dropna(subset=["metric", "period", "end_time"])
    )
    keyed_points = lookup_join(
        points, series_requests.select("request_id", "object_id"), ["request_id"]
    )
    latest_points = last_per_key(
        keyed_points, SERIES_KEY, ["request_id", "place"], ["request_id", "value_text"]
    )
    return latest_points.withColumn("metric_value", read_amount(F.col("value_text")))


def load_series(table: Table, points: DataFrame) -> None:
    """Upsert `extract_series_points` output by end month, ignoring updates from older requests."""

    def is_stale(incoming: Column) -> Column:
        return incoming["request_id"] < F.col("request_id")

    table.create(points.schema)
    with staged(points) as staging:
        table.rewrite(
            table.partitions_of(staging.rows),
            lambda existing_df: merge_rows(
                existing_df, staging.rows, SERIES_KEY, unless=is_stale
            ),
        )
