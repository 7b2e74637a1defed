"""Next-day forecasts per campaign, evaluated with a chronological train/test split.

All features come from the calendar or from windows over the campaign's earlier snapshots, which
prevents target leakage.
"""

from datetime import date
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.analytics.snapshots import (
    campaign_window,
    days_covered,
    snapshot_delta,
    get_daily_snapshots,
)
from adloom.functions.actions import parse_action_entries, action_total
from adloom.functions.numbers import TOTAL_TYPE, array_median, positive_or_null
from adloom.scratch import materialise

# Maximum log-spend deviation of a feature or label from the level, to limit outlier influence.
_CLIP = 0.5


class Forecast(NamedTuple):
    """Test set predictions with model and naive baseline errors (None if the test set is empty)."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None


def forecast_spend(metrics: DataFrame, test_from: date) -> Forecast:
    """Forecast daily spend, scored by the mean absolute error of `ln(1 + spend)`.

    Spend is modelled as a drifting level with multiplicative weekly seasonality and outliers.
    Seasonality is estimated and removed first. The level is then a trailing median, corrected by a
    linear model over shorter and longer trailing medians. The baseline is the previous day's spend.
    """
    is_training = F.col("snapshot_day") < test_from
    spend_series = materialise(
        get_daily_snapshots(metrics, "spend")
        .withColumn(
            "actual_spend",
            F.when(days_covered() == 1, snapshot_delta("spend")).cast(TOTAL_TYPE),
        )
        .withColumn("previous_spend", F.lag("actual_spend").over(campaign_window()))
        .withColumn("log_spend", F.log(positive_or_null(F.col("actual_spend"))))
        .withColumn(
            "surprise", F.col("log_spend") - _trailing_aggregate(F.avg("log_spend"), 7)
        )
    )
    seasonality = _weekly_seasonality(spend_series.filter(is_training))
    deseasonalised = F.col("adjusted")
    level = F.col("level")
    lag_features = [F.lag(deseasonalised).over(campaign_window())]
    lag_features += [
        _trailing_median(deseasonalised, window_size) for window_size in (3, 14, 28)
    ]
    examples = materialise(
        spend_series.withColumn("adjusted", F.col("log_spend") - seasonality)
        .withColumn("level", _trailing_median(deseasonalised, 7))
        .withColumn(
            "features",
            F.array(*(_clip_difference(feature - level) for feature in lag_features)),
        )
        .filter("actual_spend >= 0 AND previous_spend > 0")
    )

    train_df = examples.filter(is_training & deseasonalised.isNotNull())
    test_df = examples.filter(~is_training)
    if train_df.isEmpty():
        predicted_spend = F.col("previous_spend").cast("double")
    else:
        correction = _fit_linear_predictor(
            train_df.withColumn("label", _clip_difference(deseasonalised - level)),
            "gaussian",
        )
        predicted_spend = F.exp(level + correction + seasonality)
    predictions = test_df.select(
        "campaign_id",
        "snapshot_day",
        "previous_spend",
        "actual_spend",
        predicted_spend.alias("predicted_spend"),
    )
    errors = [
        F.avg(F.abs(F.log1p(prediction) - F.log1p("actual_spend")))
        for prediction in ("predicted_spend", "previous_spend")
    ]
    return Forecast(predictions, *predictions.agg(*errors).first())


def forecast_purchases(metrics: DataFrame, test_from: date) -> Forecast:
    """Forecast daily purchase probability, scored by mean squared error (Brier score).

    Fits a logistic regression on the campaign's past purchase frequency and volume, and the day of
    the week. The baseline always predicts the fraction of training days with a purchase.
    """
    is_training = F.col("snapshot_day") < test_from
    label = F.col("label")

    def trailing_log_odds(window_size: int) -> Column:
        positives = F.coalesce(_trailing_aggregate(F.sum(label), window_size), F.lit(0))
        return F.log(
            (positives + 0.5)
            / (_trailing_aggregate(F.count(label), window_size) - positives + 0.5)
        )

    def log1p_count(purchases: Column) -> Column:
        return F.log1p(F.greatest(purchases.cast("double"), F.lit(0.0)))

    weekday_angle = F.weekday("snapshot_day") * (2 * F.pi() / 7)
    features = F.array(
        trailing_log_odds(7),
        trailing_log_odds(56),
        log1p_count(_trailing_median(F.col("day_purchases"), 14)),
        log1p_count(F.lag("purchases").over(campaign_window())),
        F.sin(weekday_angle),
        F.cos(weekday_angle),
    )
    purchases = action_total(parse_action_entries(F.col("actions")), "purchase")
    examples = materialise(
        get_daily_snapshots(metrics.withColumn("purchases", purchases), "purchases")
        .withColumn(
            "day_purchases", F.when(days_covered() == 1, snapshot_delta("purchases"))
        )
        .withColumn("label", (F.col("day_purchases") > 0).cast("double"))
        .select("campaign_id", "snapshot_day", label, features.alias("features"))
        .filter(label.isNotNull())
    )

    train_df = examples.filter(is_training)
    test_df = examples.filter(~is_training)
    base_rate = train_df.agg(F.coalesce(F.avg(label), F.lit(0.5))).first()[0]
    if base_rate in (0, 1) or train_df.isEmpty():
        probability = F.lit(base_rate)
    else:
        probability = 1 / (1 + F.exp(-_fit_linear_predictor(train_df, "binomial")))
    predictions = test_df.select(
        "campaign_id",
        "snapshot_day",
        (label == 1).alias("purchased"),
        probability.alias("purchase_chance"),
    )
    errors = [
        F.avg((prediction - F.col("purchased").cast("double")) ** 2)
        for prediction in (F.col("purchase_chance"), F.lit(base_rate))
    ]
    return Forecast(predictions, *predictions.agg(*errors).first())


def _fit_linear_predictor(train_df: DataFrame, family: str) -> Column:
    """Fit a GLM of `label` on the `features` array and return its linear predictor as a Column."""
    vector_df = train_df.select(
        "label", array_to_vector(F.col("features")).alias("features")
    )
    model = GeneralizedLinearRegression(family=family, regParam=0.001, tol=0.001).fit(
        vector_df
    )
    terms = (
        F.col("features")[i] * weight
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))


def _trailing_aggregate(aggregate: Column, window_size: int) -> Column:
    return aggregate.over(campaign_window().rowsBetween(-window_size, -1))


def _trailing_median(value: Column, window_size: int) -> Column:
    return array_median(_trailing_aggregate(F.collect_list(value), window_size))


def _clip_difference(difference: Column) -> Column:
    return F.greatest(F.least(difference, F.lit(_CLIP)), F.lit(-_CLIP))


def _weekly_seasonality(train_df: DataFrame) -> Column:
    """Return the weekday effect: mean clipped deviation of log spend from the prior week's mean."""
    weekday = F.weekday("snapshot_day")
    residuals = train_df.filter("surprise IS NOT NULL")
    weekday_effects = dict(
        residuals.groupBy(weekday)
        .agg(F.avg(_clip_difference(F.col("surprise"))))
        .collect()
    )
    return F.get(F.lit([weekday_effects.get(day, 0.0) for day in range(7)]), weekday)
