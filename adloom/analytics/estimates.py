"""Approximate aggregations using sketches whose size is independent of the input row count."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.analytics.campaigns import cost_per_mille
from adloom.analytics.snapshots import compute_snapshot_deltas, compute_daily_deltas
from adloom.functions.sketches import distinct_sketch, merge_group_key
from adloom.ingest.records import parse_records
from adloom.operators.joins import lookup_join

# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
_CPM_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_counts(metrics: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct campaigns and accounts with spend over the trailing `window_days`.

    Returns one row per day with spend. One HyperLogLog sketch is built per day and merged into
    every window containing that day, which avoids replicating the underlying rows.
    """

    def estimate_distinct(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))

    day = F.col("day")
    return (
        compute_snapshot_deltas(metrics, "account_id", "spend")
        .filter("spend > 0")
        .groupBy(F.col("snapshot_day").alias("day"))
        .agg(
            F.count("*").alias("active"),
            *(
                distinct_sketch(name).alias(name)
                for name in ("campaign_id", "account_id")
            ),
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .groupBy(F.date_add(day, F.col("offset")).alias("snapshot_day"))
        .agg(
            F.max(F.when(F.col("offset") == 0, F.col("active"))).alias("active_today"),
            estimate_distinct("campaign_id").alias(f"campaigns_{window_days}d"),
            estimate_distinct("account_id").alias(f"accounts_{window_days}d"),
        )
        .filter("active_today IS NOT NULL")
    )


def estimate_cpm_percentiles(metrics: DataFrame) -> DataFrame:
    """Estimate percentiles of daily CPM by currency and objective."""
    group_cols = ["account_currency", "objective"]
    quantiles = F.percentile_approx(
        "cpm", list(_CPM_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        compute_daily_deltas(metrics, *group_cols, "spend", "impressions")
        .filter("spend > 0 AND impressions > 0")
        .select(*group_cols, cost_per_mille())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("observations"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_CPM_QUANTILES)
            ),
        )
    )


def find_heavy_hitter_accounts(
    lines: DataFrame, files: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return all accounts with at least `min_share` of landed records, and none below half that.

    The frequent-items sketch's error is well below a quarter of `min_share`, so a threshold
    midway between the two bounds satisfies both guarantees.
    """
    num_candidates = math.ceil(2 / min_share)
    max_items_tracked = 20 * num_candidates
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {num_candidates})"
    records = parse_records(lines, ["account_id"]).filter("account_id IS NOT NULL")
    return (
        lookup_join(records, files.select("file_id"), ["file_id"])
        .groupBy(merge_group_key())
        .agg(
            F.expr(
                f"approx_top_k_accumulate(account_id, {max_items_tracked}) AS sketch"
            ),
            F.count("*").alias("records"),
        )
        # Group by a constant: a global aggregation fails when there are no sketches to combine.
        .groupBy(F.lit("all"))
        .agg(F.expr(top_k_expr).alias("top"), F.sum("records").alias("total_records"))
        .select(
            F.inline("top").alias("account_id", "records_estimate"), "total_records"
        )
        .filter(
            F.col("records_estimate") >= F.col("total_records") * (0.75 * min_share)
        )
    )
