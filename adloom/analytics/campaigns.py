"""Reports at campaign or campaign-day grain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.analytics.snapshots import (
    compute_snapshot_deltas,
    get_latest_snapshots,
    compute_daily_deltas,
)
from adloom.fields import MEASURES
from adloom.functions.binding import evaluate_once
from adloom.functions.numbers import (
    TOTAL_TYPE,
    array_median,
    positive_or_null,
    safe_divide,
    read_amount,
)
from adloom.functions.times import LOCAL_OFFSET, day_of
from adloom.ingest.entities import VERSION_ORDER, get_current_versions, parse_versions
from adloom.operators.joins import lookup_join
from adloom.operators.picking import last_per_key


def click_through_rate() -> Column:
    """Return the `ctr` column: clicks per hundred impressions."""
    return safe_divide(F.col("clicks"), F.col("impressions"), 100).alias("ctr")


def cost_per_mille() -> Column:
    """Return the `cpm` column: spend per thousand impressions."""
    return safe_divide(F.col("spend"), F.col("impressions"), 1000).alias("cpm")


def build_scorecard(metrics: DataFrame, campaign_payloads: DataFrame) -> DataFrame:
    """Return each campaign's current totals, ratios and status."""
    dimension_cols = ("account_id", "account_currency", "campaign_name", "objective")
    campaign_statuses = get_current_versions(campaign_payloads, ["status"]).toDF(
        "campaign_id", "status"
    )
    return (
        get_latest_snapshots(metrics, *dimension_cols, *MEASURES)
        .join(campaign_statuses, "campaign_id", "left")
        .select(
            "campaign_id",
            "snapshot_day",
            *dimension_cols,
            "status",
            *MEASURES,
            click_through_rate(),
            cost_per_mille(),
            safe_divide(F.col("spend"), F.col("clicks")).alias("cpc"),
        )
    )


def compute_daily_metrics(metrics: DataFrame) -> DataFrame:
    """Return additive measures per campaign and day."""
    dimension_cols = ("account_id", "account_currency")
    return (
        compute_snapshot_deltas(metrics, *dimension_cols, *MEASURES)
        .withColumn("spend", F.col("spend").cast(TOTAL_TYPE))
        .select(
            "campaign_id", "snapshot_day", *dimension_cols, "days_covered", *MEASURES
        )
    )


def get_top_spenders(metrics: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each account's `top_n` campaigns by spend, with their share of account spend."""
    account_keys = ["account_id", "account_currency"]
    campaign_spend = get_latest_snapshots(
        metrics, *account_keys, "campaign_name", "spend"
    ).filter("account_id IS NOT NULL AND spend > 0")
    # Spark applies the rank limit within each task before the shuffle. A windowed sum would
    # prevent that optimisation, so the totals are aggregated separately.
    rank_window = Window.partitionBy(*account_keys).orderBy(
        F.desc("spend"), "campaign_id"
    )
    ranked = campaign_spend.withColumn("spend_rank", F.row_number().over(rank_window))
    account_totals = campaign_spend.groupBy(*account_keys).agg(
        F.sum("spend").alias("total")
    )
    return lookup_join(
        ranked.filter(F.col("spend_rank") <= top_n), account_totals, account_keys
    ).select(
        *account_keys,
        "spend_rank",
        "campaign_id",
        "campaign_name",
        "spend",
        safe_divide(F.col("spend"), F.col("total")).alias("spend_share"),
    )


def compute_budget_pacing(
    metrics: DataFrame, campaign_payloads: DataFrame, time_zone: str = LOCAL_OFFSET
) -> DataFrame:
    """Compare daily spend with the last daily budget fetched before the day ended in `time_zone`.

    The as-of join is implemented as a union and a forward fill. Both sides are first reduced to
    at most one row per campaign and day, so there is no fan-out.
    """
    budget_versions = parse_versions(campaign_payloads, ["daily_budget"]).select(
        F.col("id").alias("campaign_id"),
        day_of(F.col("fetched_at"), time_zone).alias("snapshot_day"),
        *VERSION_ORDER,
        F.struct("payload_id", "daily_budget").alias("version"),
    )
    daily_budgets = last_per_key(
        budget_versions, ["campaign_id", "snapshot_day"], VERSION_ORDER, ["version"]
    )
    forward_fill_window = (
        Window.partitionBy("campaign_id")
        .orderBy("snapshot_day", F.col("version").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    spend = F.col("spend")
    budget = F.col("daily_budget")
    return (
        compute_daily_deltas(metrics, "spend")
        .unionByName(daily_budgets, allowMissingColumns=True)
        .withColumn(
            "in_force", F.last("version", ignorenulls=True).over(forward_fill_window)
        )
        .filter(spend.isNotNull())
        .withColumn(
            "daily_budget",
            positive_or_null(read_amount(F.col("in_force.daily_budget"))),
        )
        .select(
            "campaign_id",
            "snapshot_day",
            spend.cast(TOTAL_TYPE).alias("day_spend"),
            "in_force.payload_id",
            budget,
            safe_divide(spend, budget).alias("budget_used"),
            (spend > budget).alias("over_budget"),
        )
    )


def detect_spend_anomalies(
    metrics: DataFrame, min_days: int = 10, mad_threshold: int = 5
) -> DataFrame:
    """Detect daily spend outliers using the median absolute deviation (MAD).

    Returns days whose spend is more than `mad_threshold` MADs from the campaign's median.
    """
    history = F.col("history")
    median = F.col("median")
    deviation = F.col("spend") - median
    abs_deviations = F.transform(history["spend"], lambda spend: F.abs(spend - median))
    return (
        compute_daily_deltas(metrics, "spend")
        .groupBy("campaign_id")
        .agg(F.collect_list(F.struct("snapshot_day", "spend")).alias("history"))
        .filter(F.size(history) >= min_days)
        .withColumn("median", evaluate_once(array_median(history["spend"])))
        .withColumn("typical", evaluate_once(array_median(abs_deviations)))
        .filter("typical > 0")
        .select("campaign_id", median, "typical", F.inline(history))
        .filter(F.abs(deviation) > F.col("typical") * mad_threshold)
        .select(
            "campaign_id",
            "snapshot_day",
            F.col("spend").cast(TOTAL_TYPE).alias("day_spend"),
            median.cast("double").alias("median_spend"),
            F.col("typical").cast("double").alias("typical_deviation"),
            safe_divide(deviation, F.col("typical")).alias("score"),
        )
    )
