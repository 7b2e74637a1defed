"""Account-level and manager-level reports. Amounts are never summed across currencies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.analytics.campaigns import click_through_rate, cost_per_mille
from adloom.analytics.snapshots import compute_snapshot_deltas, get_latest_snapshots
from adloom.fields import MEASURES
from adloom.functions.numbers import (
    sum_amounts,
    positive_or_null,
    sum_measures,
    safe_divide,
)
from adloom.ingest.entities import get_dimension_table, parse_versions
from adloom.ingest.fact_table import read_facts
from adloom.operators.joins import lookup_join
from adloom.sources.warehouse import Warehouse

ACCOUNT = ("account_id", "account_currency")


def build_account_overview(warehouse: Warehouse) -> DataFrame:
    """Return each account's name, campaign counts and lifetime totals from warehouse tables only."""
    campaign_statuses = (
        get_dimension_table(warehouse, "campaign")
        .read()
        .selectExpr("id AS campaign_id", "status")
    )
    account_names = (
        get_dimension_table(warehouse, "account")
        .read()
        .selectExpr("id", "name AS account_name")
    )
    summary_cols = ["campaigns", "active_campaigns", "latest_day", *MEASURES]
    return (
        get_latest_snapshots(read_facts(warehouse), *ACCOUNT, *MEASURES)
        .join(campaign_statuses, "campaign_id", "left")
        .groupBy(*ACCOUNT)
        .agg(
            F.count("*").alias("campaigns"),
            F.count_if(F.col("status") == "ACTIVE").alias("active_campaigns"),
            F.max("snapshot_day").alias("latest_day"),
            *sum_measures(),
        )
        .join(
            account_names, F.col("id") == F.concat(F.lit("act_"), "account_id"), "left"
        )
        .select(
            *ACCOUNT,
            "account_name",
            *summary_cols,
            click_through_rate(),
            cost_per_mille(),
        )
    )


def compute_rolling_weekly_totals(metrics: DataFrame) -> DataFrame:
    """Return each account's daily spend and rolling 7-day totals, including the current day."""
    week_window = (
        Window.partitionBy(*ACCOUNT)
        .orderBy(F.unix_date("snapshot_day"))
        .rangeBetween(-6, 0)
    )
    return (
        compute_snapshot_deltas(metrics, *ACCOUNT, *MEASURES)
        .groupBy(*ACCOUNT, "snapshot_day")
        .agg(F.count("*").alias("campaigns"), *sum_measures())
        .select(
            *ACCOUNT,
            "snapshot_day",
            "campaigns",
            F.col("spend").alias("day_spend"),
            *(F.sum(name).over(week_window).alias(f"week_{name}") for name in MEASURES),
        )
        .withColumn(
            "week_ctr",
            safe_divide(
                F.col("week_clicks"), positive_or_null(F.col("week_impressions")), 100
            ),
        )
    )


def compute_monthly_totals(metrics: DataFrame) -> DataFrame:
    """Return each account's monthly totals and spend growth over the previous calendar month."""
    month_window = Window.partitionBy(*ACCOUNT).orderBy("month_first")
    is_consecutive = F.add_months(F.lag("month_first").over(month_window), 1) == F.col(
        "month_first"
    )
    previous_spend = F.col("previous_spend")
    return (
        compute_snapshot_deltas(metrics, *ACCOUNT, *MEASURES)
        .groupBy(
            "campaign_id",
            *ACCOUNT,
            F.trunc("snapshot_day", "month").alias("month_first"),
        )
        .agg(*sum_measures())
        .groupBy(*ACCOUNT, "month_first")
        .agg(
            F.last_day("month_first").alias("month_last"),
            F.count("*").alias("campaigns"),
            *sum_measures(),
        )
        .withColumn(
            "previous_spend", F.when(is_consecutive, F.lag("spend").over(month_window))
        )
        .withColumn(
            "spend_growth",
            safe_divide(
                F.col("spend") - previous_spend, positive_or_null(previous_spend)
            ),
        )
    )


def rollup_lifetime_totals(metrics: DataFrame) -> DataFrame:
    """Roll up lifetime totals over the currency, account and objective hierarchy."""
    rollup_cols = ["account_currency", "account_id", "objective"]
    grain = (
        F.when(F.grouping("account_id") == 1, "currency")
        .when(F.grouping("objective") == 1, "account")
        .otherwise("objective")
    )
    return (
        get_latest_snapshots(metrics, *rollup_cols, *MEASURES)
        .groupingSets([rollup_cols, rollup_cols[:2], rollup_cols[:1]], *rollup_cols)
        .agg(grain.alias("grain"), F.count("*").alias("campaigns"), *sum_measures())
        .select(
            "grain",
            *rollup_cols,
            "campaigns",
            *MEASURES,
            cost_per_mille(),
            click_through_rate(),
        )
    )


def compute_manager_totals(
    metrics: DataFrame, account_payloads: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return lifetime totals per manager in `sources`. Shared accounts count in full for each."""
    account_versions = parse_versions(account_payloads, ["account_id"]).select(
        "bm_id", "account_id"
    )
    manager_accounts = lookup_join(
        account_versions.dropna().distinct(), sources, ["bm_id"], "left_semi"
    )
    manager_counts = manager_accounts.groupBy("account_id").agg(
        F.count("*").alias("holders")
    )
    account_totals = (
        get_latest_snapshots(metrics, *ACCOUNT, *MEASURES)
        .groupBy(*ACCOUNT)
        .agg(F.count("*").alias("campaigns"), *sum_measures())
    )
    spend, impressions, clicks = sum_measures()
    return (
        lookup_join(
            manager_accounts,
            lookup_join(account_totals, manager_counts, ["account_id"]),
            ["account_id"],
        )
        .groupBy("bm_id", "account_currency")
        .agg(
            F.count("*").alias("accounts"),
            F.sum("campaigns").alias("campaigns"),
            spend,
            sum_amounts(F.when(F.col("holders") > 1, F.col("spend"))).alias(
                "shared_spend"
            ),
            impressions,
            clicks,
        )
    )
