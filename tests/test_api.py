"""Tests for the API client and end-to-end sync, using a fake HTTP transport.

The host, tokens and responses in these tests are synthetic.
"""

import json
import sys
from operator import itemgetter
from unittest.mock import Mock
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from adloom.fields import FACT_KEY
from adloom.ingest.fact_table import LoadAudit, open_fact_table
from adloom.ingest.live import extract_live
from adloom.ingest.sync import sync
from adloom.plans import loading, loading_sql
from adloom.sources import api
from adloom.sources.api import ApiClient, ApiResponse
from tests import support
from tests.support import parse_timestamp, compact, make_df, rows, run_duckdb

for module in (sys.modules[__name__], support):
    cloudpickle.register_pickle_by_value(module)

BASE_URL = "https://api.invalid/v1"


def make_page_response(next_query=None, **fields):
    paging = (
        {"next": f"{BASE_URL}/x?access_token=fake-token&{next_query}"}
        if next_query
        else {}
    )
    return ApiResponse(200, compact({**fields, "paging": paging}))


def follow(responses, parameters=None, token="fake-token", **options):
    """Run one paginated request and return its attempts, requested URLs and sleep durations."""
    requested_urls, delays, responses = [], [], iter(responses)

    def transport(url, timeout):
        assert timeout == 300
        requested_urls.append(url)
        return next(responses)

    client = ApiClient(
        BASE_URL, lambda _: token, transport, sleep=delays.append, **options
    )
    request = {
        "request_id": 1,
        "token_ref": "t",
        "first_url": f"{BASE_URL}/x",
        "paging_key": None,
    }
    attempts = list(
        client.follow({**request, "params_json": compact(parameters or {})})
    )
    return attempts, requested_urls, delays


def test_pagination_sends_token_without_logging_it():
    attempts, requested_urls, _ = follow(
        [make_page_response("after=1"), make_page_response()], {"limit": 300}
    )
    assert requested_urls == [
        f"{BASE_URL}/x?limit=300&access_token=fake-token",
        f"{BASE_URL}/x?after=1&access_token=fake-token",
    ]
    assert attempts[1]["url"] in attempts[0]["body"]
    assert "fake-token" not in str(attempts)


def test_redacts_token_from_error_body():
    attempts, _, _ = follow(
        [ApiResponse(400, '{"error":{"message":"Malformed token fake-token"}}')]
    )
    assert "fake-token" not in str(attempts)


def test_retries_transient_failures_with_exponential_backoff():
    attempts, _, delays = follow(
        [
            ApiResponse(None, None),
            ApiResponse(429, "{}"),
            ApiResponse(200, '{"da'),
            make_page_response(),
        ]
    )
    assert [attempt["status_code"] for attempt in attempts] == [None, 429, 200, 200]
    assert delays == [2, 4, 8]


@pytest.mark.parametrize(("status", "tries"), [(502, 4), (403, 1)])
def test_limits_retries_and_does_not_retry_permanent_errors(status, tries):
    assert len(follow([ApiResponse(status, "{}")] * 9)[0]) == tries


def test_pagination_throttles_after_every_fifth_page():
    assert follow(
        [*(make_page_response(f"after={n}") for n in range(11)), make_page_response()]
    )[2] == [5, 5]


def test_pagination_stops_at_until_timestamp():
    assert (
        len(
            follow(
                [
                    make_page_response("until=100"),
                    make_page_response("until=200"),
                    make_page_response(),
                ],
                {"until": 200},
            )[0]
        )
        == 2
    )


def get_error_codes(attempts):
    unsent = [
        attempt for attempt in attempts if attempt["status_code"] == api.STATUS_NOT_SENT
    ]
    return [json.loads(attempt["body"])["error"]["code"] for attempt in unsent]


def test_pagination_stops_on_cycles_external_hosts_and_unknown_tokens():
    external_link_response = ApiResponse(
        200, compact({"paging": {"next": "https://api.invalid.elsewhere.invalid/x"}})
    )
    assert len(follow([make_page_response("after=1")] * 9)[0]) == 2
    attempts, requested_urls, _ = follow([external_link_response, make_page_response()])
    assert (get_error_codes(attempts), len(requested_urls)) == (["foreign_link"], 1)
    attempts, requested_urls, _ = follow([make_page_response()], token=None)
    assert (get_error_codes(attempts), requested_urls) == (["unknown_token"], [])


def make_requests_df(spark, parameters):
    defaults = {"token_ref": "t", "first_url": f"{BASE_URL}/x"}
    requests = [
        defaults | {"request_id": n, "params_json": params_json}
        for n, params_json in enumerate(parameters)
    ]
    return make_df(spark, "api_requests", requests)


def test_invalid_request_yields_error_row_without_failing_batch(spark):
    client = ApiClient(
        BASE_URL,
        lambda _: "fake-token",
        lambda *_: make_page_response(),
        parallel_requests=1,
    )
    attempts = client.fetch(
        make_requests_df(spark, ["{", "[]", '{"until":"soon"}', "{}"])
    ).collect()
    assert get_error_codes(attempts) == ["bad_parameters"] * 3
    assert [
        attempt.request_id for attempt in attempts if attempt.status_code == 200
    ] == [3]


def test_throttles_across_requests_and_limits_partitions_per_token(spark):
    sleep_count = spark.sparkContext.accumulator(0)
    options = {
        "parallel_requests": 8,
        "lanes_per_token": 2,
        "sleep": lambda _: sleep_count.add(1),
    }
    client = ApiClient(
        BASE_URL, lambda _: "fake-token", lambda *_: make_page_response(), **options
    )
    responses_df = client.fetch(make_requests_df(spark, ["{}"] * 60))
    partition_counts = rows(responses_df.groupBy(F.spark_partition_id()).count())
    assert len(partition_counts) <= 2
    assert (
        sleep_count.value
        == sum((pages - 1) // 5 for _, pages in partition_counts)
        >= 10
    )


def test_reuses_connection_until_it_fails(monkeypatch):
    def make_response(status, body):
        return Mock(status=status, read=lambda: body)

    side_effects = [
        make_response(200, b"{}"),
        make_response(429, b"slow down"),
        ConnectionResetError(),
    ]
    side_effects += [make_response(200, b"[]"), TimeoutError()]
    connection = Mock(getresponse=Mock(side_effect=side_effects))
    monkeypatch.setattr(
        api.client, "HTTPSConnection", connect := Mock(return_value=connection)
    )
    transport = api.HttpTransport()
    responses = [transport(f"{BASE_URL}/x?a=1", 1) for _ in range(4)]
    assert responses == [(200, "{}"), (429, "slow down"), (200, "[]"), (None, None)]
    assert connect.call_count == 2
    connection.request.assert_called_with("GET", "/v1/x?a=1")


def test_reads_tokens_from_environment(monkeypatch):
    monkeypatch.setenv("ADLOOM_TOKEN_SHOP_EU", "fake-token")
    assert api.token_from_environment("shop-eu") == "fake-token"


def small_api(url, timeout):
    """Serve two pages of accounts (one account fails) and a campaign with paginated insights."""

    def make_insight(campaign, day):
        return {
            "campaign_id": campaign,
            "date_start": "2024-01-01",
            "date_stop": f"2024-01-0{day}",
        }

    path = urlsplit(url).path
    query = parse_qs(urlsplit(url).query)
    if query["access_token"] != ["fake-token"] or "act_1" in path:
        return ApiResponse(403, '{"error":{"code":53}}')
    if query.get("after") == ["accounts"]:
        return make_page_response(data=[{"id": "act_2"}])
    if query.get("after") == ["insights"]:
        return make_page_response(data=[make_insight("a", 2)])
    if query.get("after") == ["campaigns"]:
        return make_page_response(
            data=[
                {"id": "idle"},
                {"insights": {"data": [make_insight("b", 1), make_insight(None, 1)]}},
            ]
        )
    if query.get("fields") == ["adaccounts"]:
        return ApiResponse(
            200,
            f'{{"adaccounts":{make_page_response("after=accounts", data=[{"id": "act_1"}]).body}}}',
        )
    if path.endswith("/campaigns"):
        assert query["limit"] == ["300"] and query["fields"][0].count(",") == 95
        paging = {
            "next": f"{BASE_URL}/a/insights?access_token=fake-token&after=insights"
        }
        campaign = {"insights": {"data": [make_insight("a", 1)], "paging": paging}}
        return make_page_response("after=campaigns", data=[campaign])
    return make_page_response(id="user")


def test_sync_extracts_lands_and_loads(spark, warehouse, tmp_path, leftovers):
    tokens = {"good": "fake-token", "revoked": "fake-revoked"}
    client = ApiClient(BASE_URL, tokens.get, small_api, parallel_requests=2)
    sources = make_df(
        spark, "bm_id string, token_ref string", [("m1", "good"), ("m2", "revoked")]
    )
    prefixes = [str(tmp_path / "new"), str(tmp_path / "never_written")]

    audit = sync(warehouse, client, sources, prefixes, 1, parse_timestamp("2024-02-01"))

    assert audit == LoadAudit(0, 3, 3, 0, 3)
    assert not leftovers()
    assert rows(open_fact_table(warehouse).read(), "campaign_id", "date_stop") == [
        ("a", parse_timestamp("2024-01-01")),
        ("a", parse_timestamp("2024-01-02")),
        ("b", parse_timestamp("2024-01-01")),
    ]
    assert rows(warehouse.table("source_status").read(), "bm_id", "reason") == [
        ("m2", "no_identity")
    ]
    assert rows(warehouse.table("rejected_lines").read(), "reason") == [
        ("no_campaign",)
    ]
    for log_table in ("api_requests", "api_responses"):
        assert "fake-" not in str(rows(warehouse.table(log_table).read()))


@pytest.mark.parametrize(
    ("last_page", "counts", "status"),
    [
        (ApiResponse(403, "{}"), (1, 0), "no_campaigns"),
        (make_page_response(data=[{}]), (0, 5), "delivered"),
    ],
)
def test_account_succeeds_only_if_nested_pagination_completes(
    spark, last_page, counts, status
):
    def api_with_extra_page(url, timeout):
        if "after=insights" in url:
            return make_page_response("after=last", data=[{"campaign_id": "a"}])
        return last_page if "after=last" in url else small_api(url, timeout)

    client = ApiClient(
        BASE_URL, lambda _: "fake-token", api_with_extra_page, parallel_requests=2
    )
    sources = make_df(spark, "bm_id string, token_ref string", [("m1", "good")])
    _, extraction, insights = extract_live(
        client, sources, 1, parse_timestamp("2024-02-01")
    )
    account_counts_df = extraction.counts().filter("ad_account_id = 'act_2'")
    assert rows(account_counts_df, "failed_accounts", "insights") == [counts]
    assert insights.count() == counts[1]
    assert rows(extraction.source_statuses(), "status") == [(status,)]


def test_disabled_sync_makes_no_api_calls(spark, warehouse, tmp_path):
    client = ApiClient(BASE_URL, lambda _: "fake-token", small_api)
    sources = make_df(spark, "bm_id string, token_ref string", [("m1", "good")])
    disabled_config = '{"campaign_metrics": {"run": false}}'
    audit = sync(
        warehouse,
        client,
        sources,
        [str(tmp_path)],
        1,
        parse_timestamp("2024-02-01"),
        disabled_config,
    )
    assert audit.rows_after == 0 and not warehouse.table("api_requests").exists()


def test_rebuild_keeps_record_from_latest_run_per_key(spark, awkward_dir):
    delivered = run_duckdb(loading_sql.LAST_DELIVERED_RECORDS, awkward_dir).to_pylist()
    loaded = loading.rebuild_from_traffic(spark, awkward_dir).toArrow().to_pylist()
    get_key = itemgetter(*FACT_KEY)
    assert loaded and sorted(map(get_key, loaded)) == sorted(
        set(map(get_key, delivered))
    )
    assert all(row in delivered for row in loaded)
