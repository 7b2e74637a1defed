"""Live API extraction: fetch identities, then ad accounts, then campaigns with insights."""

import json
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.fields import INSIGHT_FIELDS
from adloom.functions.binding import evaluate_once
from adloom.functions.json_text import (
    parse_json_fields,
    parse_json,
    escape_strings,
    unescape_object,
)
from adloom.ingest.extraction import (
    ACCOUNTS_PATH,
    CAMPAIGNS_SUFFIX,
    IDENTITY_PATH,
    LIST_SHAPE,
    Extraction,
    create_single_run_df,
)
from adloom.operators.joins import lookup_join
from adloom.scratch import materialise
from adloom.sources.api import ApiClient

_RUN_AND_TOKEN = ["run_id", "token_ref"]
_CALL = [*_RUN_AND_TOKEN, "path_id"]


class Traffic(NamedTuple):
    """API requests and their HTTP attempts, in the traffic log schema."""

    requests: DataFrame
    responses: DataFrame

    def plus(self, other: "Traffic") -> "Traffic":
        """Return the union of this traffic log and `other`."""
        return Traffic(*(left.unionByName(right) for left, right in zip(self, other)))


class LiveRun(NamedTuple):
    """The result of a live run. Its inputs are materialised, so using it triggers no API calls."""

    traffic: Traffic
    extraction: Extraction
    insights: DataFrame


def extract_live(
    client: ApiClient, sources: DataFrame, run_id: int, started_at: datetime
) -> LiveRun:
    """Fetch the lifetime insights of all campaigns accessible to `sources` (`bm_id, token_ref`).

    Each batch of requests is a DataFrame derived from the previous batch's responses. Calls are
    deduplicated across business managers that share a token. An account is included only if all
    its pages were fetched, including the nested pages of each campaign's insights.
    """
    run_df = create_single_run_df(sources.sparkSession, run_id, started_at)
    tokens = sources.select(
        F.lit(run_id).cast("bigint").alias("run_id"), "token_ref"
    ).distinct()
    traffic = _fetch(
        client,
        _build_requests(client, tokens, F.lit(IDENTITY_PATH)).unionByName(
            _build_requests(
                client, tokens, F.lit(ACCOUNTS_PATH), "adaccounts", "adaccounts"
            )
        ),
    )
    discovery = Extraction(run_df, sources, *traffic)
    campaign_requests = _build_requests(
        client,
        discovery.token_accounts(),
        F.concat("ad_account_id", F.lit(CAMPAIGNS_SUFFIX)),
        data_key="data",
        fields="insights.date_preset(maximum){" + ",".join(INSIGHT_FIELDS) + "}",
        limit=client.page_size,
    )
    campaign_traffic = _fetch(client, campaign_requests)
    traffic = traffic.plus(campaign_traffic)
    pages = discovery.pages.unionByName(
        Extraction(run_df, sources, *campaign_traffic).pages
    )
    extraction = Extraction(run_df, sources, *traffic).with_pages(pages)
    cursors = materialise(_extract_insight_cursors(extraction.campaign_pages()))
    if cursors.isEmpty():
        return LiveRun(traffic, extraction, extraction.insights())

    links = cursors.drop("path_id").distinct()
    nested_traffic = _fetch(
        client, _build_requests(client, links, F.col("inner"), "data", url=F.col("url"))
    )
    nested_pages = Extraction(run_df, sources, *nested_traffic).pages.withColumnRenamed(
        "path_id", "inner"
    )
    cursor_pages = lookup_join(
        cursors, nested_pages, [*_RUN_AND_TOKEN, "inner"], "left"
    )
    extraction = extraction.with_pages(
        materialise(_apply_nested_pagination(pages, cursor_pages))
    )
    valid_pages = lookup_join(
        cursor_pages, extraction.pages.select(*_CALL).distinct(), _CALL, "left_semi"
    )
    paginated_insights = _extract_paginated_insights(
        lookup_join(valid_pages, sources, ["token_ref"]), nested_traffic.responses
    )
    return LiveRun(
        traffic.plus(nested_traffic),
        extraction,
        extraction.insights().unionByName(paginated_insights),
    )


def _build_requests(
    client: ApiClient,
    df: DataFrame,
    path: Column,
    data_key: str | None = None,
    paging_key: str | None = None,
    url: Column | None = None,
    **query_params: object,
) -> DataFrame:
    return df.select(
        F.xxhash64("run_id", "token_ref", path).alias("request_id"),
        "run_id",
        "token_ref",
        path.alias("path_id"),
        (F.concat(F.lit(f"{client.base_url}/"), path) if url is None else url).alias(
            "first_url"
        ),
        F.lit(data_key).cast("string").alias("data_key"),
        F.lit(paging_key).cast("string").alias("paging_key"),
        F.lit(json.dumps(query_params)).alias("params_json"),
        F.current_timestamp().alias("requested_at"),
    )


def _fetch(client: ApiClient, requests: DataFrame) -> Traffic:
    requests = materialise(requests)
    return Traffic(requests, materialise(client.fetch(requests)))


def _extract_insight_cursors(campaign_pages: DataFrame) -> DataFrame:
    """Return the next-page `url` and `inner` path of each call's nested insights cursors."""
    campaigns = parse_json(F.col("body"), LIST_SHAPE, as_written=False)["data"]
    cursors = F.transform(
        campaigns,
        lambda campaign: F.get_json_object(campaign, "$.insights.paging.next"),
    )
    return (
        campaign_pages.filter(F.col("body").contains('"next"'))
        .select(
            *_CALL, F.explode(F.filter(cursors, lambda url: url != "")).alias("url")
        )
        .distinct()
        .withColumn("inner", F.concat(F.sha1("url"), F.lit("/insights")))
    )


def _apply_nested_pagination(pages: DataFrame, cursor_pages: DataFrame) -> DataFrame:
    """Drop calls with incomplete nested pagination, and add nested insight counts to the rest."""
    call_stats = cursor_pages.groupBy(*_CALL).agg(
        F.bool_or(F.isnull("response_id")).alias("broken"),
        F.sum(F.array_size("listed")).alias("further"),
    )
    nested_count = F.zeroifnull(F.when(F.col("step") == 1, F.col("further")))
    return (
        lookup_join(pages, call_stats, _CALL, "left")
        .filter("broken IS NOT TRUE")
        .withColumn("insights", F.zeroifnull("insights") + nested_count)
        .select(*pages.columns)
    )


def _extract_paginated_insights(pages: DataFrame, responses: DataFrame) -> DataFrame:
    bodies = responses.select(
        "response_id", escape_strings(F.col("body")).alias("body")
    )
    return (
        pages.join(bodies.hint("merge"), "response_id")
        .withColumn("insight", F.explode(parse_json(F.col("body"), LIST_SHAPE)["data"]))
        .withColumn(
            "fields",
            evaluate_once(
                parse_json_fields(unescape_object(F.col("insight")), INSIGHT_FIELDS)
            ),
        )
        .select("run_id", "bm_id", "fields.*")
    )
