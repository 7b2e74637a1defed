"""Estimation, forecasting and clustering jobs."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adloom.analytics import estimates, forecasts, peers
from adloom.plans.facts import read_metrics
from adloom.sources.inputs import repartition_for_parsing, read_for_parsing, read_input

_LOG = logging.getLogger(__name__)
_TEST_START_DATE = date(2024, 4, 8)


def _log_and_get_predictions(
    forecast_name: str, forecast: forecasts.Forecast
) -> DataFrame:
    _LOG.info(
        "%s: model error %s, baseline error %s",
        forecast_name,
        forecast.model_error,
        forecast.baseline_error,
    )
    return forecast.predictions


def approx_active_campaigns(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Estimate distinct campaigns and accounts with spend in each day's trailing 28-day window."""
    return estimates.estimate_active_counts(read_metrics(spark, data_dir, source))


def approx_cpm_benchmarks(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Estimate daily CPM percentiles by currency and objective as benchmarks for buyers."""
    return estimates.estimate_cpm_percentiles(read_metrics(spark, data_dir, source))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter accounts that dominate landing volume and therefore API quota usage."""
    return estimates.find_heavy_hitter_accounts(
        read_for_parsing(spark, data_dir, "landing_lines"),
        read_input(spark, data_dir, "landing_files"),
    )


def forecast_next_day_spend(
    spark: SparkSession,
    data_dir: str,
    test_from: date = _TEST_START_DATE,
    source: str | None = None,
) -> DataFrame:
    """Forecast next-day spend per campaign. Log model and naive baseline errors."""
    metrics = read_metrics(spark, data_dir, source)
    return _log_and_get_predictions(
        "Next-day spend", forecasts.forecast_spend(metrics, test_from)
    )


def predict_purchase_days(
    spark: SparkSession,
    data_dir: str,
    test_from: date = _TEST_START_DATE,
    source: str | None = None,
) -> DataFrame:
    """Predict next-day purchase probability per campaign. Log model and naive baseline errors."""
    metrics = repartition_for_parsing(read_metrics(spark, data_dir, source))
    return _log_and_get_predictions(
        "Next-day purchase", forecasts.forecast_purchases(metrics, test_from)
    )


def segment_campaigns(
    spark: SparkSession, data_dir: str, segments: int = 5, source: str | None = None
) -> DataFrame:
    """Cluster campaigns into peer groups by CPM and click-through rate, across currencies."""
    return peers.cluster_campaigns(read_metrics(spark, data_dir, source), segments)


def spend_response_curves(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Fit each account's spend elasticity of impressions; below 1 means diminishing returns."""
    return peers.fit_response_curves(read_metrics(spark, data_dir, source))
