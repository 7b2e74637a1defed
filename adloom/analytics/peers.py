"""Currency-independent comparisons of spend efficiency across campaigns and accounts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.analytics.snapshots import get_latest_snapshots, compute_daily_deltas
from adloom.fields import MEASURES
from adloom.functions.numbers import safe_divide
from adloom.operators.joins import lookup_join
from adloom.scratch import materialise, materialise_and_count

_FEATURE_COLUMNS = ("price_level", "click_level")
# Campaigns within about 1% in cost per impression and CTR are binned into one weighted point.
_CELL_WIDTH = 0.01
_MIN_VARIATION = 0.000001


def cluster_campaigns(
    metrics: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster campaigns by log cost per impression, centred per currency, and by log CTR.

    K-means trains on a weighted grid of the two features, so iteration cost is independent of the
    campaign count. It is fitted with `num_runs` seeds, keeping the lowest training cost.
    """
    log_features = materialise(
        get_latest_snapshots(metrics, "account_currency", *MEASURES)
        .filter(
            "account_currency IS NOT NULL AND spend > 0 AND impressions > 0 AND clicks > 0"
        )
        .select(
            "campaign_id",
            "account_currency",
            F.log(safe_divide(F.col("spend"), F.col("impressions"))).alias("price"),
            F.log(safe_divide(F.col("clicks"), F.col("impressions"))).alias("click"),
        )
    )
    mean_log_prices = log_features.groupBy("account_currency").agg(
        F.avg("price").alias("usual_price")
    )
    mean_log_ctr = log_features.agg(F.avg("click")).scalar()
    centred_features = lookup_join(
        log_features, mean_log_prices, ["account_currency"]
    ).select(
        "campaign_id",
        F.round(F.col("price") - F.col("usual_price"), 6).alias("price_level"),
        F.round(F.col("click") - mean_log_ctr, 6).alias("click_level"),
    )
    grid, cell_count = materialise_and_count(
        centred_features.groupBy(
            *(F.floor(F.col(name) / _CELL_WIDTH) for name in _FEATURE_COLUMNS)
        )
        .agg(
            F.array(*map(F.avg, _FEATURE_COLUMNS)).alias("centre"),
            F.count("*").alias("weight"),
        )
        .select("centre", "weight"),
        F.lit(True),
    )
    if not cell_count:
        return centred_features.withColumn("segment", F.lit(0))
    train_df = grid.withColumn("features", array_to_vector(F.col("centre")))
    k_means = KMeans(
        k=num_clusters, tol=_CELL_WIDTH, weightCol="weight", predictionCol="segment"
    )
    models = (k_means.setSeed(seed).fit(train_df) for seed in range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    campaign_vectors = centred_features.withColumn(
        "features", array_to_vector(F.array(*_FEATURE_COLUMNS))
    )
    return best_model.transform(campaign_vectors).drop("features")


def fit_response_curves(metrics: DataFrame, min_observations: int = 10) -> DataFrame:
    """Regress log daily impressions on log daily spend per account, with campaign fixed effects.

    Least squares needs only each campaign's centred sums, so two aggregations fit the models for
    all accounts, regardless of how many campaigns each has.
    """
    x, y = F.log("spend"), F.log("impressions")
    sxx = F.col("xx")
    sxy = F.col("xy")
    syy = F.col("yy")
    return (
        compute_daily_deltas(metrics, "account_id", "spend", "impressions")
        .filter("account_id IS NOT NULL AND spend > 0 AND impressions > 0")
        .groupBy("campaign_id", "account_id")
        .agg(
            F.count("*").alias("observations"),
            F.regr_sxx(y, x).alias("xx"),
            F.regr_sxy(y, x).alias("xy"),
            F.regr_syy(y, x).alias("yy"),
        )
        .groupBy("account_id")
        .agg(
            F.count("*").alias("campaigns"),
            *(F.sum(name).alias(name) for name in ("observations", "xx", "xy", "yy")),
        )
        .filter((F.col("observations") >= min_observations) & (sxx > _MIN_VARIATION))
        .select(
            "account_id",
            "observations",
            "campaigns",
            (sxy / sxx).alias("elasticity"),
            F.when(syy > _MIN_VARIATION, sxy / sxx * sxy / syy).alias("r_squared"),
        )
    )
