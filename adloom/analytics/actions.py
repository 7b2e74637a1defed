"""Reports from the action lists, which the fact table stores as JSON strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.analytics.accounts import ACCOUNT
from adloom.analytics.snapshots import get_latest_snapshots, get_daily_snapshots
from adloom.functions.actions import (
    parse_action_entries,
    action_total,
    sum_by_action_type,
    values_of_type,
)
from adloom.functions.binding import evaluate_once
from adloom.functions.numbers import (
    TOTAL_TYPE,
    sum_amounts,
    positive_or_null,
    safe_divide,
    read_amount,
)

# Maps each funnel stage to its action type.
FUNNEL_STAGES = {
    "link_clicks": "link_click",
    "page_views": "landing_page_view",
    "carts": "add_to_cart",
    "checkouts": "initiate_checkout",
    "purchases": "purchase",
}


def compute_action_totals(metrics: DataFrame) -> DataFrame:
    """Return the lifetime event count, value and cost per action by snapshot and action type.

    Entries are aggregated within each row, so no task holds aggregation state for many snapshots.
    """
    totals = sum_by_action_type(
        action_total=parse_action_entries(F.col("actions")),
        action_value=parse_action_entries(F.col("action_values")),
    )
    base_cols = [
        "campaign_id",
        "snapshot_day",
        "action_type",
        "account_currency",
        "spend",
    ]
    return (
        get_daily_snapshots(
            metrics, "account_currency", "spend", "actions", "action_values"
        )
        .select("*", F.inline(totals))
        .select(*base_cols, "action_total", "action_value")
        .withColumn("cost_per_action", _column_ratio("spend", "action_total"))
        .drop("spend")
    )


def build_conversion_funnel(metrics: DataFrame) -> DataFrame:
    """Return each account's lifetime funnel from link click to purchase, with spend and revenue."""
    stage_totals = [
        sum_amounts(action_total(F.col("entries"), action_type)).alias(stage)
        for stage, action_type in FUNNEL_STAGES.items()
    ]
    revenue = action_total(parse_action_entries(F.col("action_values")), "purchase")
    return (
        get_latest_snapshots(metrics, *ACCOUNT, "spend", "actions", "action_values")
        .filter("spend IS NOT NULL")
        .withColumn("entries", evaluate_once(parse_action_entries(F.col("actions"))))
        .groupBy(*ACCOUNT)
        .agg(
            sum_amounts("spend").alias("spend"),
            *stage_totals,
            sum_amounts(revenue).alias("revenue")
        )
        .withColumns(
            {
                "purchase_rate": _column_ratio("purchases", "link_clicks"),
                "cost_per_purchase": _column_ratio("spend", "purchases"),
                "roas": _column_ratio("revenue", "spend"),
            }
        )
    )


def compute_retention_curves(metrics: DataFrame) -> DataFrame:
    """Return viewer retention per account and video position, weighted by play count."""
    plays = action_total(
        parse_action_entries(F.col("video_play_actions")), "video_view"
    )
    curve_entries = parse_action_entries(
        F.col("video_play_curve_actions"), "array<string>"
    )
    curve = F.get(values_of_type(curve_entries, "video_view"), 0)
    retention_pct = F.col("watching").cast("double")
    return (
        get_latest_snapshots(
            metrics, "account_id", "video_play_actions", "video_play_curve_actions"
        )
        .withColumn("plays", evaluate_once(plays))
        .filter("plays > 0")
        .select(
            "account_id", "plays", F.posexplode(curve).alias("point_no", "watching")
        )
        .withColumn("watching", read_amount(F.col("watching")))
        .filter("watching IS NOT NULL")
        .groupBy("account_id", "point_no")
        .agg(
            F.count("*").alias("campaigns"),
            F.sum("plays").cast(TOTAL_TYPE).alias("plays"),
            safe_divide(F.sum(retention_pct * F.col("plays")), F.sum("plays")).alias(
                "watching_pct"
            ),
        )
    )


def _column_ratio(numerator_col: str, denominator_col: str) -> Column:
    return safe_divide(F.col(numerator_col), positive_or_null(F.col(denominator_col)))
