"""Test reports against hand-computed results on small inputs, mostly boundary cases."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate

from adloom.analytics import accounts, campaigns, fact_checks, landing_checks
from tests.support import (
    parse_timestamp,
    compact,
    make_fact_row,
    make_df,
    make_landed_line,
    rows,
)


def make_metrics_df(spark, *fact_rows):
    return make_df(spark, "campaign_metrics", fact_rows)


def make_spend_history_df(spark, totals_by_day):
    history = [
        make_fact_row("c", day, spend=total) for day, total in totals_by_day.items()
    ]
    return make_metrics_df(spark, *history)


def test_daily_deltas_span_gaps_and_are_null_around_invalid_total(spark):
    metrics = make_spend_history_df(
        spark, {0: "10", 1: "8", 4: "20", 5: "nan", 6: "30"}
    )
    assert rows(
        campaigns.compute_daily_metrics(metrics),
        "snapshot_day",
        "days_covered",
        "spend",
    ) == [
        (date(2024, 1, 1), None, 10),
        (date(2024, 1, 2), 1, -2),
        (date(2024, 1, 5), 3, 12),
        (date(2024, 1, 6), 1, None),
        (date(2024, 1, 7), 1, None),
    ]
    gap = ("c", date(2024, 1, 3), date(2024, 1, 4), 2, None)
    assert rows(fact_checks.find_snapshot_gaps(metrics)) == [gap]


def test_rolling_window_spans_seven_calendar_days_not_seven_rows(spark):
    weekly_totals = accounts.compute_rolling_weekly_totals(
        make_spend_history_df(spark, {0: "1", 6: "11", 7: "111"})
    )
    assert rows(weekly_totals, "day_spend", "week_spend") == [
        (1, 1),
        (10, 11),
        (100, 110),
    ]


def test_monthly_growth_requires_consecutive_months(spark):
    monthly_totals = accounts.compute_monthly_totals(
        make_spend_history_df(spark, {0: "10", 31: "25", 100: "55"})
    )
    assert rows(monthly_totals, "month_last", "spend_growth") == [
        (date(2024, 1, 31), None),
        (date(2024, 2, 29), 0.5),
        (date(2024, 4, 30), None),
    ]


def test_spend_exactly_five_mads_from_median_is_not_anomalous(spark):
    # The median (0.7) and median absolute deviation (0.1) are not exactly representable as doubles.
    daily_spend = map(Decimal, "0 0.2 0.6 0.6 0.6 0.7 0.7 0.8 0.8 1.2 1.200001".split())
    metrics = make_spend_history_df(
        spark, dict(enumerate(map(str, accumulate(daily_spend))))
    )
    assert rows(campaigns.detect_spend_anomalies(metrics), "day_spend") == [
        (Decimal("1.200001"),)
    ]


def test_ratio_exactly_at_tolerance_is_not_flagged(spark):
    reported_ctrs = ["10.011", "9.989", "10.011001", "nan"]
    fact_rows = [
        make_fact_row(ctr, 0, clicks="10", impressions="100", ctr=ctr)
        for ctr in reported_ctrs
    ]
    mismatches = fact_checks.find_ratio_mismatches(make_metrics_df(spark, *fact_rows))
    assert rows(mismatches, "campaign_id", "computed") == [
        ("10.011001", 10.0),
        ("nan", 10.0),
    ]


def test_budget_applies_if_fetched_before_end_of_local_day(spark):
    day_end = parse_timestamp("2024-01-03T00:00:00+07:00")
    fetches = [(day_end - timedelta(microseconds=1), "10"), (day_end, "0")]
    payloads = [
        (n, "m", fetched_at, compact({"id": "c", "daily_budget": budget}))
        for n, (fetched_at, budget) in enumerate(fetches)
    ]
    pacing = campaigns.compute_budget_pacing(
        make_spend_history_df(spark, {0: "0", 1: "10", 2: "30"}),
        make_df(spark, "campaign_payloads", payloads),
    )
    assert rows(pacing, "payload_id", "budget_used", "over_budget") == [
        (0, 1.0, False),
        (1, None, None),
    ]


def test_source_becomes_stale_at_one_day_plus_one_minute(spark):
    now = parse_timestamp("2024-05-01")
    age_seconds = {"fresh": 86_459, "stale": 86_460, "never": -1}
    files = [
        (n, "p/", 1, name, name, now - timedelta(seconds=age))
        for n, (name, age) in enumerate(age_seconds.items())
    ]
    result = landing_checks.compute_source_freshness(
        make_df(spark, "bm_id string", [(name,) for name in age_seconds]),
        make_df(spark, "landing_files", files),
        make_df(
            spark, "landing_lines", [(n, 1, make_landed_line("c", 0)) for n in range(3)]
        ),
        now,
    )
    assert rows(result, "bm_id", "freshness") == [
        (name, name) for name in sorted(age_seconds)
    ]
