"""Test streaming jobs with a controlled arrival order and a replayed micro-batch."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from adloom.fields import INSIGHT_FIELDS
from adloom.ingest.fact_table import read_facts
from adloom.ingest.records import join_file_metadata
from adloom.streaming import deliveries, running, traffic
from adloom.streaming.running import replay
from tests.support import (
    ReadCounter,
    parse_timestamp,
    compact,
    get_input_files,
    make_df,
    make_landed_line,
    rows,
)

NOON = parse_timestamp("2024-05-01T12:00:00")
FILES = [(n, "p/", 1, "m", f"p/{n}", NOON - timedelta(hours=n)) for n in range(3)]


@pytest.fixture(autouse=True)
def first_commit_is_lost(monkeypatch):
    """Simulate a crash between the first run's batch write and its checkpoint commit."""
    run_available = running.run_available
    deleted_commits = []

    def run_and_drop_first_commit(job, checkpoint):
        run_available(job, checkpoint)
        if not deleted_commits:
            deleted_commits.extend(
                Path(checkpoint.removeprefix("file:"), "commits").iterdir()
            )
            for commit in deleted_commits:
                commit.unlink()

    monkeypatch.setattr(running, "run_available", run_and_drop_first_commit)
    yield
    assert deleted_commits


def test_campaign_is_counted_once_under_latest_account(spark, warehouse):
    lines = [
        (0, 1, make_landed_line("c", 1, account_id="left", spend="5")),
        (1, 1, make_landed_line("c", 2, account_id="joined", spend="7")),
        (2, 1, make_landed_line("c", 2, account_id="stale", spend="9")),
    ]
    totals = deliveries.get_account_totals_table(warehouse)
    files = make_df(spark, "landing_files", FILES)
    replay(
        lambda stream: deliveries.maintain_account_totals(stream, files, warehouse),
        (make_df(spark, "landing_lines", lines), F.col("file_id")),
    )
    assert rows(totals.read(), "account_id", "campaigns", "spend") == [
        ("joined", 1, 7),
        ("left", 0, 0),
    ]


def test_small_batch_writes_only_changed_totals_and_alerts(spark, warehouse):
    lines = [
        (1, n, make_landed_line(f"c{n}", 0, account_id=f"a{n}", spend="80"))
        for n in range(50)
    ]
    lines += [(0, 0, make_landed_line("c0", 1, account_id="a0", spend="100"))]
    replay_source = make_df(spark, "landing_lines", lines), 1 - F.col("file_id")
    files = make_df(spark, "landing_files", FILES)
    budgets = spark.range(50).selectExpr(
        "'c' || id AS campaign_id", "100.0 AS lifetime_budget"
    )
    replay(
        lambda stream: deliveries.maintain_account_totals(stream, files, warehouse),
        replay_source,
    )
    replay(
        lambda stream: deliveries.maintain_budget_alerts(
            stream, files, budgets, warehouse
        ),
        replay_source,
    )
    for table in (
        deliveries.get_account_totals_table(warehouse),
        deliveries.get_budget_alerts_table(warehouse),
    ):
        assert rows(table.log.read().groupBy("layer").count()) == [
            ("base", 50),
            ("recent", 1),
        ]


def test_late_file_preserves_newer_facts_and_records_rejected_lines(spark, warehouse):
    # The truncated JSON lines are synthetic test cases.
    lines = [
        (0, 1, make_landed_line("a", 0, spend="new")),
        (0, 2, "{"),
        (1, 1, make_landed_line("a", 0, spend="old")),
    ]
    lines += [(1, 2, make_landed_line("b", 0, spend="only")), (1, 3, "{")]
    lines_with_metadata = join_file_metadata(
        make_df(spark, "landing_lines", lines), make_df(spark, "landing_files", FILES)
    )
    replay(
        lambda stream: deliveries.refresh_fact(
            stream, warehouse, lambda batch_id: NOON + timedelta(batch_id)
        ),
        (lines_with_metadata, F.col("file_id")),
    )
    assert rows(read_facts(warehouse), "spend", "extraction_timestamp") == [
        ("new", NOON),
        ("only", NOON + timedelta(1)),
    ]
    assert rows(warehouse.table("rejected_lines").read(), "file_path", "reason") == [
        ("p/0", "malformed"),
        ("p/1", "malformed"),
    ]


def test_late_arriving_record_corrects_budget_alert(spark, warehouse):
    lines = [
        (n, 1, make_landed_line("c", 0, spend=spend))
        for n, spend in enumerate(["100", "80", "79.99"])
    ]
    budgets = make_df(
        spark,
        "campaign_id string, lifetime_budget decimal(18,6)",
        [("c", Decimal(100))],
    )
    alerts = deliveries.get_budget_alerts_table(warehouse)
    files = make_df(spark, "landing_files", FILES)
    replay(
        lambda stream: deliveries.maintain_budget_alerts(
            stream, files, budgets, warehouse
        ),
        (make_df(spark, "landing_lines", lines), F.col("file_id")),
    )
    assert rows(alerts.read(), "threshold_pct", "spend", "reached_at") == [
        (100, 100, NOON),
        (80, 80, NOON - timedelta(hours=1)),
    ]


def test_responses_match_requests_regardless_of_arrival_order(spark, warehouse):
    requests = [
        {"request_id": n, "token_ref": "t", "requested_at": NOON} for n in (1, 2, 3)
    ]
    # Each tuple is (replay slice, request ID, latency in seconds).
    arrivals = [
        (0, 1, 300),
        (0, 2, 9),
        (2, 2, 4),
        (0, 3, -1),
        (2, 3, 300.001),
        (0, 4, 1),
    ]
    responses = [
        (slice_id, request_id, "u", NOON + timedelta(seconds=latency), 200, 1, None)
        for slice_id, request_id, latency in arrivals
    ]
    tables = warehouse.table(
        "outcomes", traffic.REQUEST_DAY_PARTITIONING
    ), warehouse.table("early")
    replay(
        lambda *streams: traffic.track_request_outcomes(*streams, *tables),
        (make_df(spark, "api_requests", requests), F.lit(1)),
        (make_df(spark, "api_responses", responses), F.col("response_id")),
    )
    assert rows(tables[0].read(), "request_id", "wait_ms", "timed_out") == [
        (1, 300_000, False),
        (2, 4000, False),
        (3, None, True),
    ]
    assert rows(tables[1].read(), "request_id") == [(4,)]


def test_response_rewrites_only_candidate_request_day_partitions(
    spark, warehouse, monkeypatch
):
    midnight = parse_timestamp("2024-05-01")
    requests = [
        {"request_id": n, "token_ref": "t", "requested_at": midnight - timedelta(n, 1)}
        for n in range(9)
    ]
    responses = [(n, n, "u", midnight, 200, 1, None) for n in (0, 8)]
    tables = warehouse.table(
        "outcomes", traffic.REQUEST_DAY_PARTITIONING
    ), warehouse.table("early")
    files_per_run = []
    run_available = running.run_available

    def run_and_record_files(*args):
        run_available(*args)
        files_per_run.append(get_input_files(tables[0].read()))

    monkeypatch.setattr(running, "run_available", run_and_record_files)
    replay(
        lambda *streams: traffic.track_request_outcomes(*streams, *tables),
        (make_df(spark, "api_requests", requests), F.lit(0)),
        (make_df(spark, "api_responses", responses), F.lit(2)),
    )
    assert len(files_per_run[1] - files_per_run[2]) == 1
    assert rows(tables[0].read().filter("NOT timed_out"), "request_id", "wait_ms") == [
        (0, 1000)
    ]
    assert tables[1].read().isEmpty()


def test_duplicate_pages_are_written_once_with_all_fields(spark, warehouse, tmp_path):
    body = compact({"data": [{"insights": {"data": [{"spend": "1"}, {"spend": "1"}]}}]})
    requests = make_df(
        spark,
        "api_requests",
        [{"request_id": 1, "run_id": 5, "path_id": "a/campaigns"}],
    )
    responses = [(slice_id, 1, "u", NOON, 200, 1, body) for slice_id in (0, 0, 2)]
    replay(
        lambda stream: traffic.land_campaign_pages(
            stream, requests, str(tmp_path), warehouse
        ),
        (make_df(spark, "api_responses", responses), F.col("response_id")),
    )
    result = spark.read.json(str(tmp_path))
    assert set(result.columns) == {"run_id", "batch", "request_id", *INSIGHT_FIELDS}
    assert rows(result, "run_id", "spend") == [(5, "1"), (5, "1")]


def make_page(spend):
    return compact({"data": [{"insights": {"data": [{"spend": spend}]}}]})


def run_landing_job(warehouse, output_dir, run_ids, arrivals):
    """Replay responses through the landing job and return the `(run_id, spend)` rows written.

    Each arrival is `(slice_id, response_id, request_id, url, body)`. Request `n` belongs to
    run `run_ids[n]`.
    """
    spark = warehouse.spark
    request_rows = [
        {"request_id": n, "run_id": run_id, "path_id": "a/campaigns"}
        for n, run_id in enumerate(run_ids)
    ]
    requests = make_df(spark, "api_requests", request_rows)
    responses = [(*ids, NOON, 200, slice_id, body) for slice_id, *ids, body in arrivals]
    replay(
        lambda stream: traffic.land_campaign_pages(
            stream, requests, str(output_dir), warehouse
        ),
        (make_df(spark, "api_responses", responses), F.col("latency_ms")),
    )
    return rows(spark.read.json(str(output_dir)), "run_id", "spend")


def test_batch_scans_previously_written_pages_once(
    spark, warehouse, tmp_path, monkeypatch
):
    counter = ReadCounter(spark)
    counter.watch_tables(monkeypatch)
    arrivals = [(1, n, 0, "u", make_page(str(n))) for n in range(5)] + [
        (2, 5, 0, "u", make_page("5"))
    ]
    assert run_landing_job(
        warehouse, tmp_path, [7], [(0, 9, 0, "u", None), *arrivals]
    ) == [(7, str(n)) for n in range(6)]
    assert counter.rows == 5


def test_landing_deduplicates_responses_with_null_run_id_or_url(warehouse, tmp_path):
    # The truncated response body is a synthetic test case.
    pages = [
        (0, "u", make_page("1")),
        (1, None, make_page("2")),
        (1, "u", "{"),
        (9, "u", make_page("unasked")),
    ]
    initial = [(0, n, *page) for n, page in enumerate(pages)]
    redelivered = [(2, 10 + n, *page) for n, page in enumerate(pages)]
    assert run_landing_job(
        warehouse, tmp_path, [None, 5], initial * 2 + redelivered
    ) == [(None, "1"), (5, "2")]
