"""The API traffic log: one table of paginated requests and one of all HTTP attempts.

A request's *page* at a URL is its latest attempt for that URL, provided it has status 200 and a
JSON object body. Its *chain* is the sequence of pages from the first URL, following `paging.next`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions import json_text
from adloom.functions.binding import let, evaluate_once
from adloom.functions.json_text import parse_json_map, parse_json_fields, parse_json
from adloom.functions.numbers import positive_or_null, read_count
from adloom.functions.tokens import TOKEN_PARAMETER, count_tokens, redact_tokens
from adloom.operators.chains import MISSING, walk_chains
from adloom.operators.joins import lookup_join
from adloom.operators.picking import last_per_key
from adloom.scratch import materialise

COMPLETE = "complete"
_ATTEMPT_ORDER = ("fetched_at", "response_id")


def is_successful() -> Column:
    """Return whether a response has status 200. A timeout yields false rather than null."""
    return F.col("status_code").eqNullSafe(200)


def filter_responses_by_requests(
    requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Keep only the responses to `requests`, to avoid parsing unrelated bodies."""
    return lookup_join(
        responses, requests.select("request_id"), ["request_id"], "left_semi"
    )


def extract_page_links(
    requests: DataFrame, responses: DataFrame, **extra_columns: Column
) -> DataFrame:
    """Return one link per request and URL for `walk_chains`, based on the latest attempt.

    Bodies are projected to their pagination links and `extra_columns` at read time,
    so they are never shuffled. All other columns of `requests` are passed through.
    """
    paging = F.when(is_successful(), _parse_paging_links(F.col("body")))
    attempts = responses.withColumn("paging", evaluate_once(paging)).select(
        "request_id",
        F.col("url").alias("node"),
        *_ATTEMPT_ORDER,
        F.when(F.col("status_code").isNull(), "timeout")
        .when(~is_successful(), "http_error")
        .when(F.col("paging").isNull(), "bad_body")
        .otherwise(COMPLETE)
        .alias("outcome"),
        "paging.*",
        *(column.alias(name) for name, column in extra_columns.items()),
    )
    latest_attempts = last_per_key(
        attempts, ["request_id", "node"], _ATTEMPT_ORDER, attempts=F.count("*")
    )
    paging_key = F.col("paging_key")
    next_url = F.when(
        F.array_contains(F.map_keys("nested_next"), paging_key),
        F.col("nested_next")[paging_key],
    ).otherwise(F.col("own_next"))
    return (
        lookup_join(latest_attempts, requests, ["request_id"])
        .withColumn("is_first", F.col("node") == F.col("first_url"))
        .withColumn("next_node", F.nullif(next_url, F.lit("")))
        .drop("fetched_at", "own_next", "nested_next", "first_url", "paging_key")
    )


def _parse_paging_links(body: Column) -> Column:
    """Return the top-level and per-member `paging.next`, or null if the body is not an object.

    Which link applies depends on the request, which is joined later.
    """

    def extract_url(member: Column, *path: str) -> Column:
        may_contain_path = member.startswith("{") & member.contains(f'"{path[0]}"')
        url = F.get_json_object(
            json_text.unescape_object(member), ".".join(["$", *path])
        )
        return F.when(may_contain_path, url)

    def extract_links(members: Column) -> Column:
        top_level_url = extract_url(members["paging"], "next")
        nested_urls = F.transform_values(
            members, lambda _, member: extract_url(member, "paging", "next")
        )
        links = F.struct(
            top_level_url.alias("own_next"), nested_urls.alias("nested_next")
        )
        return F.when(members.isNotNull(), links)

    escaped_body = json_text.escape_strings(body)
    return let(
        parse_json(escaped_body, "map<string,string>", as_written=False), extract_links
    )


def summarise_pagination(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the page count, attempt count and pagination outcome of each request."""
    start_urls = requests.select("request_id", "first_url", "paging_key")
    links = extract_page_links(start_urls, responses).withColumn(
        "is_page", F.col("outcome") == COMPLETE
    )
    chain_stats = (
        walk_chains(links, "request_id")
        .groupBy("request_id", "outcome")
        .agg(
            F.count_if("is_page").alias("page_count"),
            F.max_by("response_id", F.when(F.col("is_page"), F.col("step"))).alias(
                "last"
            ),
            F.sum("attempts").alias("attempts"),
        )
    )
    return (
        start_urls.join(chain_stats, "request_id", "left")
        .selectExpr(
            "request_id",
            "page_count",
            "last AS last_response_id",
            "attempts",
            "outcome",
        )
        .fillna({"page_count": 0, "attempts": 0, "outcome": MISSING})
    )


def with_until_bound(requests: DataFrame) -> DataFrame:
    """Add `bound`: the request's `until` parameter if it is a positive integer, otherwise null."""
    parsed_df = requests.withColumn(
        "params", evaluate_once(parse_json_fields(F.col("params_json"), ["until"]))
    )
    return parsed_df.withColumn(
        "bound", positive_or_null(read_count(F.col("params.until")))
    ).drop("params")


def walk_bounded_chains(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return complete chains, stopping when a next link reaches `bound` (see `with_until_bound`)."""
    start_urls = requests.select("request_id", "first_url", "paging_key", "bound")
    until_digits = F.regexp_extract("next_node", r"until=(\d+)", 1)
    links = (
        extract_page_links(
            start_urls, filter_responses_by_requests(start_urls, responses)
        )
        .withColumn(
            "next_until",
            F.when(F.length(until_digits) <= 18, until_digits.try_cast("bigint")),
        )
        .withColumn(
            "hit_bound", F.coalesce(F.col("next_until") >= F.col("bound"), F.lit(False))
        )
        .withColumn("next_node", F.when(~F.col("hit_bound"), F.col("next_node")))
    )
    return walk_chains(links, "request_id").filter(F.col("outcome") == COMPLETE)


def get_pages_until_bound(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the pages of requests with an `until` bound, stopping when a next link reaches it."""
    return walk_bounded_chains(
        with_until_bound(requests).filter("bound IS NOT NULL"), responses
    ).selectExpr(
        "request_id", "int(step) AS page_no", "response_id", "next_until", "hit_bound"
    )


def explode_response_items(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Explode successful responses into one row per record, with the request's parameters.

    Records are the elements of the array at the request's `data_key`. A non-array value is a
    single record, and a missing value becomes `{}`. Without a `data_key`, the body is the record.
    """
    lineage = requests.select(
        "request_id",
        "data_key",
        _public_parameters(F.col("params_json")).alias("params"),
    )
    has_fractions = F.col("fractions")
    data = F.col("data")
    body = parse_json(F.col("tagged"), "map<string,string>", fractions=has_fractions)
    payload = F.coalesce(
        F.col("members")[json_text.tag_name(F.col("data_key"))], F.lit("{}")
    )
    array_items = parse_json(data, "array<string>", fractions=has_fractions)
    items = F.when(data.startswith("["), array_items).otherwise(F.array(data))
    return (
        lookup_join(responses.filter(is_successful()), lineage, ["request_id"])
        .withColumn("tagged", json_text.tag_strings(F.btrim("body", F.lit(" \t\r\n"))))
        .withColumn("fractions", json_text.has_fractions(F.col("body")))
        .withColumn("members", evaluate_once(body))
        .filter(F.col("members").isNotNull())
        .withColumn(
            "data", F.when(F.col("data_key") != "", payload).otherwise(F.col("tagged"))
        )
        .select("*", F.posexplode(items).alias("index", "item"))
        .withColumn("item_json", json_text.untag_json(F.col("item")))
        .select(
            "response_id",
            (F.col("index") + 1).alias("item_no"),
            "request_id",
            parse_json_fields(F.col("item_json"), ["id"], has_fractions)["id"].alias(
                "item_id"
            ),
            "item_json",
            "params",
        )
    )


def _public_parameters(params_json: Column) -> Column:
    public_params = F.map_filter(
        parse_json_map(params_json), lambda name, _: name != TOKEN_PARAMETER
    )
    sorted_params = F.map_from_entries(F.sort_array(F.map_entries(public_params)))
    return F.coalesce(F.to_json(sorted_params), F.lit("{}"))


def redact_responses(responses: DataFrame) -> DataFrame:
    """Redact access tokens from `url` and `body`, counting them in `tokens_removed`."""
    url, body = F.col("url"), F.col("body")
    counted_df = responses.withColumn(
        "tokens_removed", count_tokens(url) + count_tokens(body)
    )
    return counted_df.withColumns(
        {"url": redact_tokens(url), "body": redact_tokens(body)}
    )


def summarise_errors(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Count failed attempts by run, endpoint and error, including how many recovered on retry."""
    body = parse_json(F.col("body"), "struct<error:struct<code:string>>")
    is_failure = ~is_successful() | F.col("parsed").isNull()
    attempt_stats = (
        responses.withColumn("parsed", evaluate_once(body))
        .groupBy(
            "request_id",
            "url",
            "status_code",
            F.col("parsed.error.code").alias("error_code"),
            is_failure.alias("failed"),
        )
        .agg(
            F.count("*").alias("attempts"),
            F.max(F.struct(*_ATTEMPT_ORDER)).alias("last"),
        )
    )
    attempt_stats = materialise(attempt_stats)
    final_outcomes = last_per_key(
        attempt_stats, ["request_id", "url"], ["last"], ["failed"]
    ).selectExpr("request_id", "url", "NOT failed AS has_page")
    request_metadata = requests.select(
        "request_id",
        "run_id",
        "token_ref",
        F.substring_index("path_id", "/", -1).alias("endpoint"),
    )
    failures = lookup_join(
        attempt_stats.filter("failed"), final_outcomes, ["request_id", "url"]
    )
    return (
        lookup_join(failures, request_metadata, ["request_id"])
        .groupBy("run_id", "endpoint", "status_code", "error_code")
        .agg(
            F.sum("attempts").alias("failures"),
            F.count_distinct("request_id").alias("requests"),
            F.count_distinct("token_ref").alias("tokens"),
            F.sum(F.when(F.col("has_page"), F.col("attempts")).otherwise(0)).alias(
                "recovered"
            ),
        )
    )
