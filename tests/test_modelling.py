"""Check approximate aggregates against exact results and evaluate models on held-out days."""

import math
from datetime import date
from statistics import fmean

import pytest

from adloom.analytics import estimates, forecasts, peers
from adloom.operators.profile import profile_columns
from adloom.plans import loading, modelling, modelling_sql
from tests.support import (
    assert_matches_sql,
    make_fact_row,
    make_df,
    rows,
    run_duckdb,
    settings,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_expected_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_duckdb(sql, data_dir).to_pylist()]


def test_profile_has_exact_counts_and_approximate_cardinality(spark, data_dir):
    table = run_duckdb("FROM campaign_metrics", data_dir)
    profile = rows(loading.fact_table_profile(spark, data_dir))
    assert len(profile) == table.num_columns
    for name, position, data_type, row_count, null_count, approx_distinct in profile:
        column = table.column(position - 1)
        assert (name, row_count, null_count) == (
            table.column_names[position - 1],
            len(column),
            column.null_count,
        )
        assert str(column.type).startswith(data_type)
        assert approx_distinct == pytest.approx(
            len(column.drop_null().unique()), rel=0.05
        )


def test_profile_handles_empty_table(spark):
    assert rows(profile_columns(make_df(spark, "`a b` string", []))) == [
        ("a b", 1, "string", 0, 0, 0)
    ]


def test_approx_active_counts_are_within_tolerance(spark, data_dir):
    expected = sorted(query_expected_rows(modelling_sql.EXACT_ACTIVE_COUNTS, data_dir))
    actual = rows(modelling.approx_active_campaigns(spark, data_dir))
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[:2] == expected_row[:2] and actual_row[2:] == pytest.approx(
            expected_row[2:], rel=0.03
        )


def test_cpm_percentiles_are_within_rank_tolerance(spark, data_dir):
    expected = {
        row[:2]: row[2]
        for row in query_expected_rows(modelling_sql.SORTED_CPMS, data_dir)
    }
    for currency, objective, row_count, *percentiles in rows(
        modelling.approx_cpm_benchmarks(spark, data_dir)
    ):
        cpms = expected.pop((currency, objective))
        assert row_count == len(cpms)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), percentiles):
            low = cpms[max(math.floor((quantile - 0.005) * row_count), 1) - 1]
            high = cpms[min(math.ceil((quantile + 0.005) * row_count), row_count - 1)]
            assert low * (1 - 1e-9) <= estimate <= high * (1 + 1e-9)
    assert not expected


def test_finds_all_heavy_hitter_accounts(spark, data_dir):
    counts = dict(query_expected_rows(modelling_sql.RECORDS_PER_ACCOUNT, data_dir))
    total = sum(counts.values())
    for account, estimate, reported_total in rows(
        modelling.approx_heavy_accounts(spark, data_dir)
    ):
        count = counts.pop(account)
        assert reported_total == total and count >= 0.005 * total >= abs(
            estimate - count
        )
    assert all(count < 0.01 * total for count in counts.values())


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    account_expr = (
        "IF(id % 100 = 0, 'heavy', IF(id % 250 = 1, 'light', string(id))) AS account_id"
    )
    record_expr = f"struct(id AS campaign_id, day AS date_start, day AS date_stop, {account_expr})"
    lines = spark.range(60_000).selectExpr(
        "0L AS file_id", "'2024-01-01' AS day", f"to_json({record_expr}) AS line_text"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = rows(
            estimates.find_heavy_hitter_accounts(lines, spark.range(1).toDF("file_id"))
        )
    assert actual == [("heavy", pytest.approx(600, abs=100), 60_000)]


@pytest.mark.parametrize(
    "job",
    [
        modelling.approx_active_campaigns,
        modelling.approx_heavy_accounts,
        modelling.forecast_next_day_spend,
        modelling.predict_purchase_days,
        modelling.segment_campaigns,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert rows(job(spark, empty_dir)) == []


def test_spend_forecast_beats_naive_baseline(spark, sample_dir):
    result = modelling.forecast_next_day_spend(spark, sample_dir)
    assert_matches_sql(
        result.drop("predicted_spend"), modelling_sql.SPEND_TEST_DAYS, sample_dir
    )
    log_spends = [[math.log1p(value) for value in row[2:]] for row in rows(result)]
    baseline_mae = fmean(abs(previous - actual) for previous, actual, _ in log_spends)
    assert (
        fmean(abs(predicted - actual) for _, actual, predicted in log_spends)
        < 0.85 * baseline_mae
    )


def test_purchase_probability_beats_base_rate(spark, sample_dir):
    result = modelling.predict_purchase_days(spark, sample_dir)
    query_prefix = f"FROM ({modelling_sql.PURCHASE_DAYS}) WHERE snapshot_day"
    assert_matches_sql(
        result.drop("purchase_chance"), f"{query_prefix} >= '2024-04-08'", sample_dir
    )
    base_rate = fmean(
        row[2]
        for row in query_expected_rows(f"{query_prefix} < '2024-04-08'", sample_dir)
    )
    outcomes = rows(result, "purchased", "purchase_chance")
    baseline_brier_score = fmean(
        (base_rate - purchased) ** 2 for purchased, _ in outcomes
    )
    assert (
        fmean((probability - purchased) ** 2 for purchased, probability in outcomes)
        < 0.8 * baseline_brier_score
    )


def make_series_df(spark, last_day_spike=0):
    """Build 20 daily snapshots for each of two campaigns, with invalid totals on the first day."""
    history = []
    for campaign, growth_rate in (("a", 3), ("b", 1)):
        for day in range(20):
            total = day * day * growth_rate // 20 + (last_day_spike if day == 19 else 0)
            actions = f'[{{"action_type":"purchase","value":{total}}}]'
            metrics = (
                {"spend": str(total + day), "actions": actions}
                if day
                else {"spend": "nan"}
            )
            history.append(make_fact_row(campaign, day, **metrics))
    return make_df(spark, "campaign_metrics", history)


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_spend, forecasts.forecast_purchases]
)
def test_predictions_have_no_target_leakage(spark, forecast):
    original, spiked = (
        [
            row[-1]
            for row in rows(
                forecast(make_series_df(spark, spike), date(2024, 1, 15)).predictions
            )
        ]
        for spike in (0, 1000)
    )
    assert len(original) == 12 and original == pytest.approx(spiked)


def test_forecasts_fall_back_to_baseline_without_training_data(spark):
    spend = forecasts.forecast_spend(make_series_df(spark), date(2023, 1, 1))
    assert spend.model_error == spend.baseline_error > 0
    purchases = forecasts.forecast_purchases(make_series_df(spark), date(2023, 1, 1))
    assert set(rows(purchases.predictions, "purchase_chance")) == {(0.5,)}


@pytest.mark.parametrize("test_from", [date(2024, 1, 4), date(2024, 1, 15)])
def test_forecasts_fit_constant_rate_campaigns_with_short_history(spark, test_from):
    def make_snapshot(campaign, day, purchases):
        actions = f'[{{"action_type":"purchase","value":{purchases}}}]'
        return make_fact_row(campaign, day, spend=str(10 * day), actions=actions)

    history = [make_snapshot("always", day, day) for day in range(20)]
    history += [make_snapshot("never", day, 0) for day in range(20)]
    metrics = make_df(spark, "campaign_metrics", history)
    assert forecasts.forecast_spend(metrics, test_from).model_error == pytest.approx(
        0, abs=1e-9
    )
    assert forecasts.forecast_purchases(metrics, test_from).model_error < 0.01


def test_five_segments_explain_most_variance(spark, sample_dir):
    result = modelling.segment_campaigns(spark, sample_dir)
    assert_matches_sql(
        result.drop("segment"), modelling_sql.PEER_LEVELS, sample_dir, 1.1e-6
    )
    pdf = result.toPandas()
    features = pdf[["price_level", "click_level"]]
    residuals = features - features.groupby(pdf.segment).transform("mean")
    assert set(pdf.segment) == set(range(5))
    assert (residuals**2).values.sum() < 0.15 * (
        (features - features.mean()) ** 2
    ).values.sum()


def test_segments_ignore_currency_scale_and_exclude_invalid_campaigns(spark):
    def make_campaign(campaign_id, currency, spend, clicks):
        fields = {"spend": str(spend), "impressions": "10000", "clicks": str(clicks)}
        return make_fact_row(campaign_id, 0, account_currency=currency, **fields)

    metrics = [
        make_campaign(
            f"{cluster} {currency} {jitter}",
            currency,
            scale * 3**cluster,
            4**cluster * (10 + jitter),
        )
        for cluster in range(5)
        for currency, scale in (("USD", 1), ("VND", 25_000))
        for jitter in range(2)
    ]
    invalid_cases = [(None, 1, 1), ("USD", "nan", 1), ("USD", -1, 1), ("USD", 1, 0)]
    metrics += [
        make_campaign(f"x{n}", *values) for n, values in enumerate(invalid_cases)
    ]
    actual = rows(peers.cluster_campaigns(make_df(spark, "campaign_metrics", metrics)))
    assert len(actual) == 20
    assert (
        len({(row[0][0], row[-1]) for row in actual})
        == len({row[-1] for row in actual})
        == 5
    )
