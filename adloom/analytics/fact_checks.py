"""Fact table consistency checks and reconciliation against account-reported totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.analytics.snapshots import compute_snapshot_deltas, get_latest_snapshots
from adloom.fields import FACT_KEY, FIRST_LOADED, MEASURES
from adloom.functions.numbers import (
    TOTAL_TYPE,
    sum_amounts,
    safe_divide,
    read_amount,
    parse_measure,
)
from adloom.ingest.entities import VERSION_ORDER, parse_versions
from adloom.operators.picking import last_per_key

# Ratios reported by the API, as (scale, dividend, divisor).
REPORTED_RATIOS = {
    "ctr": (100, "clicks", "impressions"),
    "cpm": (1000, "spend", "impressions"),
    "cpc": (1, "spend", "clicks"),
    "frequency": (1, "impressions", "reach"),
}


def find_snapshot_gaps(metrics: DataFrame) -> DataFrame:
    """Return the missing date ranges between consecutive snapshots of each campaign."""
    missing_days = F.col("days_covered") - 1
    return (
        compute_snapshot_deltas(metrics, "account_id")
        .filter(missing_days > 0)
        .select(
            "campaign_id",
            F.date_sub("snapshot_day", missing_days).alias("gap_first"),
            F.date_sub("snapshot_day", 1).alias("gap_last"),
            missing_days.alias("missing_days"),
            "account_id",
        )
    )


def find_ratio_mismatches(metrics: DataFrame) -> DataFrame:
    """Return reported ratios that cannot be parsed or do not match the recomputed value.

    The tolerance is 0.001 plus 0.1% of the recomputed value.
    """

    def build_ratio_struct(
        name: str, scale: int, dividend_col: str, divisor_col: str
    ) -> Column:
        return F.struct(
            F.lit(name).alias("ratio_name"),
            read_amount(F.col(name)).alias("reported"),
            (F.col(dividend_col) * scale).cast("decimal(22,6)").alias("dividend"),
            F.col(divisor_col).cast("decimal(12,0)").alias("divisor"),
        )

    reported = F.col("reported")
    dividend = F.col("dividend")
    divisor = F.col("divisor")
    # Multiply both sides of the tolerance check by 1000 * divisor to keep the comparison exact.
    exceeds_tolerance = F.abs(reported * divisor - dividend) * 1000 > divisor + F.abs(
        dividend
    )
    ratio_structs = F.array(
        *(build_ratio_struct(name, *spec) for name, spec in REPORTED_RATIOS.items())
    )
    return (
        metrics.withColumns(
            {name: parse_measure(name) for name in (*MEASURES, "reach")}
        )
        .select(*FACT_KEY, FIRST_LOADED, F.inline(ratio_structs))
        .filter(
            dividend.isNotNull()
            & (divisor != 0)
            & (reported.isNull() | exceeds_tolerance)
        )
        .withColumn("computed", safe_divide(dividend, divisor))
        .drop("dividend", "divisor")
    )


def reconcile_spend(
    metrics: DataFrame, account_payloads: DataFrame, tolerance_pct: int = 1
) -> DataFrame:
    """Reconcile each account's reported lifetime spend with the sum over its loaded campaigns."""
    loaded_spend = (
        get_latest_snapshots(metrics, "account_id", "spend")
        .filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(
            F.count("*").alias("campaigns"), sum_amounts("spend").alias("loaded_spend")
        )
    )
    account_versions = parse_versions(account_payloads, ["account_id", "amount_spent"])
    reported_spend = last_per_key(
        account_versions.filter("account_id IS NOT NULL"),
        ["account_id"],
        VERSION_ORDER,
        ["amount_spent"],
    ).select("account_id", read_amount(F.col("amount_spent")).alias("reported_spend"))
    difference = F.col("difference")
    reconciliation_status = (
        F.when(difference.isNull(), "unreported")
        .when(
            F.abs(difference) * 100 <= F.abs("reported_spend") * tolerance_pct, "match"
        )
        .when(difference > 0, "under_loaded")
        .otherwise("over_loaded")
    )
    return (
        loaded_spend.join(reported_spend, "account_id", "full")
        .fillna(0, ["campaigns", "loaded_spend"])
        .withColumn(
            "difference",
            (F.col("reported_spend") - F.col("loaded_spend")).cast(TOTAL_TYPE),
        )
        .withColumn("verdict", reconciliation_status)
    )
