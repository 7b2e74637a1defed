"""End-to-end job tests on a small dataset with hand-computed expected results.

The tokens and truncated JSON strings are synthetic test data.
"""

from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate

import pytest

from adloom.fields import INSIGHT_FIELDS
from adloom.plans import (
    corrections,
    extraction,
    landing,
    loading,
    modelling,
    quality,
    reporting,
)
from tests.support import (
    parse_timestamp,
    compact,
    make_fact_row,
    make_landed_line,
    rows,
    write_inputs,
)

MAY_FIRST = parse_timestamp("2024-05-01")
DATE_RANGE = {"date_start": "2024-01-01", "date_stop": "2024-01-02"}


def make_actions_json(*entries):
    return compact(
        [{"action_type": action_type, "value": value} for action_type, value in entries]
    )


def _make_metrics():
    eur_account = {"account_id": "1", "account_currency": "EUR"}
    campaign_a_metrics = {
        "objective": "SALES",
        "spend": "30",
        "impressions": "1000",
        "clicks": "20",
        "actions": make_actions_json(
            ("link_click", "10"), ("purchase", "1"), ("purchase", "2")
        ),
        "action_values": make_actions_json(("purchase", "120")),
        "video_play_actions": make_actions_json(("video_view", "30")),
        "video_play_curve_actions": make_actions_json(("video_view", [100, 60])),
    }
    campaign_b_metrics = {
        "spend": "10",
        "impressions": "nan",
        "clicks": "5",
        "actions": make_actions_json(("link_click", "5"), ("purchase", "x")),
        "video_play_actions": make_actions_json(("video_view", "10")),
        "video_play_curve_actions": make_actions_json(("video_view", [100, 20, 5])),
    }
    return [
        make_fact_row("a", 0, **eur_account, spend="999"),
        make_fact_row("a", 1, **eur_account, **campaign_a_metrics),
        make_fact_row("b", 1, **eur_account, **campaign_b_metrics),
        make_fact_row(
            "c", 1, account_id="2", account_currency="EUR", spend="7", actions="[{"
        ),
    ]


def _make_traffic():
    def make_series_body(*values):
        points = [
            {"end_time": f"2024-01-0{day}", "value": value} for day, value in values
        ]
        return {"data": [{"name": "reach", "period": "day", "values": points}]}

    campaigns = {
        "data": [{"id": "a", "insights": {"data": [{}, {}]}}],
        "paging": {"next": "v"},
    }
    accounts = {"data": [{"id": "act_1"}, {"id": "act_2"}]}
    api_calls = [
        ("me", None, [("u", 200, {"id": "user"})]),
        ("me?fields=adaccounts", "data", [("u", 200, accounts)]),
        (
            "act_1/campaigns",
            "data",
            [
                ("u", 429, {"error": {"code": 4}}),
                ("u", 200, campaigns),
                ("v", 200, {"data": [{}]}),
            ],
        ),
        ("act_2/campaigns", "data", [("u", 429, {"error": {"code": 4}})] * 2),
        ("9/insights", "other", [("u", 200, make_series_body((1, 5), (2, 6)))]),
        ("9/insights", "other", [("u", 200, make_series_body((2, 7), (2, "n/a")))]),
        (
            "9/insights",
            "other",
            [("u", 200, make_series_body((1, 0)) | {"paging": {"next": "lost"}})],
        ),
    ]
    requests, responses = [], []
    for request_id, (path, data_key, attempts) in enumerate(api_calls):
        requests.append(
            (
                request_id,
                1,
                "t",
                path,
                "u",
                data_key,
                None,
                '{"z":1,"access_token":"x"}',
                MAY_FIRST,
            )
        )
        for url, status, body in attempts:
            responses.append(
                (len(responses), request_id, url, MAY_FIRST, status, 1, compact(body))
            )
    return {"api_requests": requests, "api_responses": responses}


def _make_patch(patch_id, campaign_id, tag):
    string_fields = {
        name: f"{name} {tag}"
        for name in ("account_id", "campaign_name", "spend", "clicks")
    }
    return (
        DATE_RANGE
        | string_fields
        | {
            "patch_id": patch_id,
            "campaign_id": campaign_id,
            "impressions": "nan",
            "frequency": 1.5,
            "actions": [{"action_type": tag, "value": "1"}],
            "received_at": MAY_FIRST,
        }
    )


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    manager_accounts = [
        ("m1", "1", "40.4"),
        ("m1", "2", "9"),
        ("m2", "2", "9"),
        ("gone", "1", "40.4"),
    ]
    tables = {
        "sync_runs": [(1, MAY_FIRST, None)],
        "roster_rows": [(2, "m1", "t"), (3, "m2", "revoked")],
        "campaign_metrics": _make_metrics(),
        "account_payloads": [
            (
                n,
                bm_id,
                MAY_FIRST,
                compact(
                    {
                        "id": f"act_{account_id}",
                        "account_id": account_id,
                        "amount_spent": spent,
                    }
                ),
            )
            for n, (bm_id, account_id, spent) in enumerate(manager_accounts)
        ],
        "campaign_payloads": [
            (n, "m1", MAY_FIRST, compact({"id": "a", "status": status}))
            for n, status in enumerate(["PAUSED", "ACTIVE"])
        ],
        "landing_files": [
            (n, "p/", 1, "m1", f"p/{n}", MAY_FIRST + timedelta(n)) for n in range(3)
        ],
        "landing_lines": [
            (0, 1, make_landed_line("c", 1, spend="7")),
            (1, 1, make_landed_line("c", 1, spend="7.00")),
            (
                2,
                1,
                make_landed_line(
                    "c", 1, account_id="2", account_currency="EUR", spend="8.5"
                ),
            ),
            (2, 2, make_landed_line("d", 1)),
            (2, 3, "{"),
        ],
        "metric_patches": [
            _make_patch(n, *args)
            for n, args in enumerate([("a", "p"), ("a", "q"), ("z", "r"), (None, "s")])
        ],
        **_make_traffic(),
    }
    input_dir = write_inputs(tmp_path_factory.mktemp("by_hand"), tables)
    return lambda job, *columns, **options: rows(
        job(spark, input_dir, **options), *columns
    )


def test_manager_totals(run):
    assert run(reporting.manager_totals) == [
        ("m1", "EUR", 2, 3, 47, 7, 1000, 25),
        ("m2", "EUR", 1, 1, 7, 7, 0, 0),
    ]


def test_purchase_funnel(run):
    assert run(reporting.purchase_funnel) == [
        ("1", "EUR", 40, 15, 0, 0, 0, 3, 120, 0.2, 40 / 3, 3.0),
        ("2", "EUR", 7, 0, 0, 0, 0, 0, 0, None, None, 0.0),
    ]


def test_video_retention_curve(run):
    assert run(reporting.video_retention_curve) == [
        ("1", 0, 2, 40, 100.0),
        ("1", 1, 2, 40, 50.0),
        ("1", 2, 1, 10, 5.0),
    ]


def test_action_fact_table(run):
    day = date(2024, 1, 2)
    assert run(reporting.action_fact_table) == [
        ("a", day, "link_click", "EUR", 10, None, 3.0),
        ("a", day, "purchase", "EUR", 3, 120, 10.0),
        ("b", day, "link_click", "EUR", 5, None, 2.0),
    ]


def test_spend_rollup(run):
    assert run(
        reporting.spend_rollup, "grain", "account_id", "objective", "spend", "cpm"
    ) == [
        ("account", "1", None, 40, 40.0),
        ("account", "2", None, 7, None),
        ("currency", None, None, 47, 47.0),
        ("objective", "1", None, 10, None),
        ("objective", "1", "SALES", 30, 30.0),
        ("objective", "2", None, 7, None),
    ]


def test_campaign_scorecard(run):
    assert run(
        reporting.campaign_scorecard, "campaign_id", "status", "ctr", "cpm", "cpc"
    ) == [
        ("a", "ACTIVE", 2.0, 30.0, 1.5),
        ("b", None, None, None, 2.0),
        ("c", None, None, None, None),
    ]


def test_account_spend_reconciliation(run):
    assert run(quality.account_spend_reconciliation) == [
        ("1", 2, 40, Decimal("40.4"), Decimal("0.4"), "match"),
        ("2", 1, 7, 9, 2, "under_loaded"),
    ]


def test_merge_change_feed(run):
    columns = "campaign_id", "field_name", "old_value", "new_value"
    assert run(landing.merge_change_feed, *columns) == [
        ("c", "actions", "[{", None),
        ("c", "spend", "7", "8.5"),
        ("d", "*", None, None),
    ]


def test_restatement_history(run):
    columns = "campaign_id", "delivery_no", "file_id", "spend_change", "clicks_change"
    assert run(landing.restatement_history, *columns) == [
        ("c", 3, 2, Decimal("1.5"), None)
    ]


def test_report_on_loaded_warehouse(run, warehouse):
    columns = "stage", "account_id", "campaigns", "active_campaigns", "spend"
    assert run(
        loading.report_on_loaded_warehouse, *columns, database=warehouse.database
    ) == [
        ("after", None, 1, 0, 0),
        ("after", "1", 2, 1, 40),
        ("after", "2", 1, 0, Decimal("8.5")),
        ("before", "1", 2, 1, 40),
        ("before", "2", 1, 0, 7),
    ]
    assert rows(warehouse.sql("SELECT reason FROM rejected_lines")) == [("malformed",)]


def test_api_error_summary(run):
    assert run(extraction.api_error_summary) == [(1, "campaigns", 429, "4", 3, 2, 1, 1)]


def test_extraction_counts(run):
    assert run(extraction.extraction_counts) == [
        (1, "m1", None, 1, 2, 2, 2),
        (1, "m1", "act_1", 0, 2, 2, 2),
        (1, "m1", "act_2", 1, 0, 0, 0),
    ]


def test_source_validity_filters_by_run_range(run):
    assert run(extraction.source_validity, "status") == [
        ("delivered",),
        ("no_identity",),
    ]
    assert run(extraction.source_validity, first_run=2) == []


def test_unwrap_pages_with_lineage(run):
    actual = run(
        extraction.unwrap_pages_with_lineage,
        "response_id",
        "item_no",
        "item_id",
        "params",
    )
    items = [(0, 1, "user"), (1, 1, "act_1"), (1, 2, "act_2"), (3, 1, "a")]
    items += [(response_id, 1, None) for response_id in (4, 7, 8, 9)]
    assert actual == [(*item, '{"z":"1"}') for item in items]


def test_daily_series_load_is_idempotent(run, warehouse):
    for _ in range(2):
        assert run(extraction.daily_series_load, database=warehouse.database) == [
            ("9", "reach", "day", parse_timestamp("2024-01-01"), 4, "5", 5),
            ("9", "reach", "day", parse_timestamp("2024-01-02"), 5, "n/a", None),
        ]


def test_corrections_upsert_all_supplied_columns(run, warehouse):
    def get_expected_values(tag):
        string_values = (f"{name} {tag}" for name in patched_columns[:4])
        return *string_values, None, "1.5", make_actions_json((tag, "1"))

    patched_columns = (
        "account_id campaign_name spend clicks impressions frequency actions".split()
    )
    columns = "campaign_id", *patched_columns, "objective", "extraction_timestamp"
    actual = run(corrections.corrected_metrics, *columns, database=warehouse.database)
    assert len(actual) == 5
    assert (
        "a",
        *get_expected_values("q"),
        "SALES",
        parse_timestamp("2024-01-02"),
    ) in actual
    assert ("z", *get_expected_values("r"), None, MAY_FIRST) in actual
    assert rows(warehouse.table("rejected_corrections").read(), "patch_id") == [(3,)]


def test_new_monthly_table_has_full_schema_and_rejects_null_keys(run, warehouse):
    job = corrections.upsert_into_new_monthly_table
    assert run(job, "spend", database=warehouse.database) == [
        ("spend q",),
        ("spend r",),
    ]
    assert warehouse.table("patched_metrics").read().columns == [
        *INSIGHT_FIELDS,
        "start_month",
    ]
    assert rows(warehouse.table("rejected_patches").read(), "patch_id") == [(3,)]


def test_elasticity_is_one_half_when_impressions_scale_with_sqrt_of_spend(
    spark, tmp_path
):
    metrics = [
        make_fact_row(
            campaign_id,
            day,
            account_id="1",
            spend=str(spend),
            impressions=str(scale * impressions),
        )
        for campaign_id, scale in [("a", 10), ("b", 700)]
        for day, (spend, impressions) in enumerate(
            zip(accumulate(n * n for n in range(7)), accumulate(range(7)))
        )
    ]
    input_dir = write_inputs(tmp_path, {"campaign_metrics": metrics})
    actual = rows(modelling.spend_response_curves(spark, input_dir))
    assert actual == [("1", 12, 2, pytest.approx(0.5), pytest.approx(1))]
