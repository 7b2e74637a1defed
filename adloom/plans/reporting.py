"""Reporting jobs that build dashboard datasets from the fact table."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from adloom.analytics import accounts, actions, campaigns
from adloom.plans.facts import read_metrics
from adloom.sources.inputs import read_input
from adloom.sources.roster import get_roster_sources
from adloom.sources.warehouse import Warehouse, run_sql

TOTALS_AT_CUT_OFF = r"""
WITH latest AS (
    SELECT max_by(
        struct(account_currency, objective, spend, impressions, clicks),
        struct(floor(unix_seconds(date_stop) / 86400), extraction_timestamp, date_stop, date_start)
    ) AS it
    FROM campaign_metrics
    WHERE campaign_id IS NOT NULL AND date_start IS NOT NULL AND date_stop < :cut_off_end
    GROUP BY campaign_id
)
SELECT
    it.account_currency,
    it.objective,
    count(*) AS campaigns,
    sum(try_cast(it.spend AS DECIMAL(28, 6)))
        FILTER (WHERE it.spend RLIKE r'^ *-?\d{1,12}(\.\d{1,6})? *\z') AS spend,
    sum(try_cast(it.impressions AS BIGINT))
        FILTER (WHERE it.impressions RLIKE r'^ *\d{1,12} *\z') AS impressions,
    sum(try_cast(it.clicks AS BIGINT))
        FILTER (WHERE it.clicks RLIKE r'^ *\d{1,12} *\z') AS clicks
FROM latest
GROUP BY ALL
"""


def warehouse_sql_report(
    spark: SparkSession,
    data_dir: str,
    statement: str = TOTALS_AT_CUT_OFF,
    cut_off: date = date(2024, 3, 31),
    source: str | None = None,
    **parameters: object,
) -> DataFrame:
    """Run a SQL statement on `campaign_metrics`, defaulting to lifetime totals as of `cut_off`.

    If `source` is set, the statement can query any table in that database. It can reference
    `:cut_off` and `:cut_off_end`, the exclusive end of that UTC day, which enables file skipping.
    """
    cut_off_end = datetime.combine(cut_off + timedelta(days=1), time(), UTC)
    parameters = {"cut_off": cut_off, "cut_off_end": cut_off_end, **parameters}
    if source:
        return Warehouse(spark, source).sql(statement, parameters)
    views = {"campaign_metrics": read_metrics(spark, data_dir, source)}
    return run_sql(spark, statement, parameters, views)


def campaign_scorecard(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Write the main dashboard table with each campaign's current totals, ratios and status."""
    payloads = read_input(spark, data_dir, "campaign_payloads")
    scorecard = campaigns.build_scorecard(
        read_metrics(spark, data_dir, source), payloads
    )
    return (
        Warehouse.open(spark, database).table("campaign_scorecard").replace(scorecard)
    )


def daily_increments(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Write daily metrics for dashboards. Unlike lifetime totals, these are additive over time."""
    daily_metrics = campaigns.compute_daily_metrics(
        read_metrics(spark, data_dir, source)
    )
    return Warehouse.open(spark, database).table("campaign_days").replace(daily_metrics)


def top_campaigns_per_account(
    spark: SparkSession, data_dir: str, count: int = 5, source: str | None = None
) -> DataFrame:
    """Return each account's highest-spending campaigns and their share of account spend."""
    return campaigns.get_top_spenders(read_metrics(spark, data_dir, source), count)


def daily_budget_pacing(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Compare each campaign's daily spend with the budget in effect on that day."""
    payloads = read_input(spark, data_dir, "campaign_payloads")
    return campaigns.compute_budget_pacing(
        read_metrics(spark, data_dir, source), payloads
    )


def spend_anomalies(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Detect days with unusually high or low spend for each campaign."""
    return campaigns.detect_spend_anomalies(read_metrics(spark, data_dir, source))


def account_rolling_week(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Compute each account's daily spend and rolling seven-day totals."""
    return accounts.compute_rolling_weekly_totals(read_metrics(spark, data_dir, source))


def monthly_account_spend(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Compute each account's monthly totals and month-over-month spend growth."""
    return accounts.compute_monthly_totals(read_metrics(spark, data_dir, source))


def spend_rollup(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Roll up lifetime totals by currency, account and objective for drill-down reports."""
    return accounts.rollup_lifetime_totals(read_metrics(spark, data_dir, source))


def manager_totals(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Compute each manager's lifetime totals and spend on accounts shared with other managers."""
    return accounts.compute_manager_totals(
        read_metrics(spark, data_dir, source),
        read_input(spark, data_dir, "account_payloads"),
        get_roster_sources(read_input(spark, data_dir, "roster_rows")),
    )


def action_fact_table(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Flatten the JSON action arrays and write one row per snapshot and action type."""
    action_totals = actions.compute_action_totals(read_metrics(spark, data_dir, source))
    return (
        Warehouse.open(spark, database).table("campaign_actions").replace(action_totals)
    )


def purchase_funnel(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Build each account's funnel from link click to purchase, with its return on ad spend."""
    return actions.build_conversion_funnel(read_metrics(spark, data_dir, source))


def video_retention_curve(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Compute each account's video retention curve, weighting campaigns by play count."""
    return actions.compute_retention_curves(read_metrics(spark, data_dir, source))
