"""Test the physical plan properties that jobs rely on to scale to large datasets."""

import re

import pytest

from adloom.analytics.actions import compute_action_totals
from adloom.plans import extraction, landing, periods, reporting
from adloom.streaming.traffic import find_unmatched_responses
from tests.support import (
    SKEW_JOIN_CONF,
    parse_timestamp,
    compact,
    get_executed_plan,
    make_fact_row,
    make_df,
    make_landed_line,
    rows,
    settings,
    write_inputs,
)


def test_report_prunes_columns_and_pushes_down_null_key_filter(spark, sample_dir):
    plan = get_executed_plan(reporting.spend_rollup(spark, sample_dir))
    assert re.search(r"ReadSchema: struct<(.*?)>", plan)[1].count(":") == 10
    assert "IsNotNull(campaign_id)" in plan


def test_lookback_filter_is_pushed_down(spark, sample_dir):
    plan = get_executed_plan(periods.lookback_slice(spark, sample_dir))
    assert "GreaterThanOrEqual(extraction_timestamp," in plan
    assert "LessThan(extraction_timestamp," in plan


def test_cutoff_filter_is_pushed_down(spark, sample_dir):
    assert "LessThan(date_stop," in get_executed_plan(
        reporting.warehouse_sql_report(spark, sample_dir)
    )


def test_top_campaigns_limits_before_shuffle_and_scans_once(spark, sample_dir):
    plan = get_executed_plan(reporting.top_campaigns_per_account(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert plan.count("FileScan") == 1


def test_action_totals_avoid_hash_aggregate(spark):
    def make_actions_json(*entries):
        return compact(
            [
                {"action_type": action_type, "value": value}
                for action_type, value in entries
            ]
        )

    # The invalid values and the truncated JSON array are synthetic test cases.
    actions_json = make_actions_json(
        ("b", "1"), ("a", "2"), ("b", "3"), (None, "4"), ("c", "nan"), ("B", "0")
    )
    fact_rows = [
        make_fact_row(
            "c",
            0,
            spend="8",
            actions=actions_json,
            action_values=make_actions_json(("d", "5"), ("b", "6")),
        ),
        make_fact_row(
            "c",
            1,
            actions=actions_json[:-1],
            action_values=make_actions_json(*[("e", "1")] * 5000),
        ),
        make_fact_row("c", 2, actions="[]"),
    ]
    totals = compute_action_totals(make_df(spark, "campaign_metrics", fact_rows))
    assert rows(
        totals, "action_type", "action_total", "action_value", "cost_per_action"
    ) == [
        ("B", 0, None, None),
        ("a", 2, None, 4.0),
        ("b", 4, 6, 2.0),
        ("d", None, 5, None),
        ("e", None, 5000, None),
    ]
    assert "HashAggregate" not in get_executed_plan(totals)


def test_find_unmatched_responses_uses_skew_join_for_hot_key(spark):
    responses = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS request_id",
        "timestamp_micros(xxhash64(id) >> 16) AS fetched_at",
    )
    requests = spark.range(59_000).toDF("request_id")
    with settings(spark, SKEW_JOIN_CONF):
        naive_join = responses.join(requests, "request_id", "left_anti").distinct()
        assert "skew=true" not in get_executed_plan(naive_join)
        assert "skew=true" in get_executed_plan(
            find_unmatched_responses(responses, requests)
        )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (landing.merge_change_feed, "campaign_metrics"),
        (landing.clean_newest_batch, "landing_lines"),
    ],
)
def test_rows_outside_batch_are_filtered_before_shuffle(spark, sample_dir, job, table):
    with settings(spark, SKEW_JOIN_CONF):
        plan = get_executed_plan(job(spark, sample_dir))
    scan_stage = plan.partition(f"{table}.parquet")[0].rpartition("Exchange")[2]
    assert re.search("BroadcastHashJoin .* LeftSemi", scan_stage)


@pytest.mark.parametrize("word_no_bits", [19, 1])
def test_change_feed_is_exact_regardless_of_bloom_filter_saturation(
    spark, tmp_path, monkeypatch, word_no_bits
):
    monkeypatch.setattr("adloom.operators.joins._WORD_NO_BITS", word_no_bits)
    latest_ts = parse_timestamp("2024-06-01")
    fact_rows = [make_fact_row(f"c{n}", 0, spend="1") for n in range(400)] * 2
    fact_rows += [
        make_fact_row("c0", 0, spend="2", extraction_timestamp=latest_ts),
        make_fact_row(None, 0),
    ]
    json_lines = [
        *(make_landed_line(f"c{n}", 0, spend="1") for n in range(200)),
        make_landed_line("c1", 0),
        make_landed_line("new", 0),
    ]
    lines = [
        (1, *numbered_line)
        for numbered_line in enumerate([*json_lines, make_landed_line(None, 0), None])
    ] * 2
    lines += [
        (2, 1, make_landed_line("superseded", 0)),
        (None, 1, make_landed_line("unlisted", 0)),
    ]
    files = [
        (1, "p/", 1, "m", "p/1", latest_ts),
        (2, "p/", 1, "m", "p/2", parse_timestamp("2024-05-01")),
    ]
    tables = {
        "campaign_metrics": fact_rows,
        "landing_lines": lines,
        "landing_files": files,
    }
    changes = landing.merge_change_feed(spark, write_inputs(tmp_path, tables))
    assert rows(changes, "campaign_id", "field_name", "old_value", "new_value") == [
        ("c0", "spend", "2", "1"),
        ("c1", "spend", "1", None),
        ("new", "*", None, None),
    ]


@pytest.mark.parametrize("job", [landing.clean_newest_batch, landing.source_freshness])
def test_lines_are_parsed_by_one_operator(spark, sample_dir, job):
    operators = get_executed_plan(job(spark, sample_dir)).splitlines()
    assert sum("from_json" in operator for operator in operators) == 1


@pytest.mark.parametrize(
    "job",
    [
        extraction.source_validity,
        extraction.unwrap_pages_with_lineage,
        reporting.daily_budget_pacing,
        reporting.manager_totals,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, awkward_dir, job):
    plan = get_executed_plan(job(spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan)
