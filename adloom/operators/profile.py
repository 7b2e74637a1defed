"""Single-pass column profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.sketches import distinct_sketch, merge_group_key


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, exact row and null counts, and estimated cardinality."""
    aggregates = [
        F.count("*").alias("size"),
        F.array(*map(F.count, df.columns)).alias("filled"),
        F.array(*map(distinct_sketch, df.columns)).alias("sketches"),
    ]
    # The zero-row aggregate leaves totals unchanged but ensures an empty table still gets a profile.
    partial_stats = df.groupBy(merge_group_key()).agg(*aggregates).drop("merge_group")
    partial_stats = partial_stats.union(df.limit(0).agg(*aggregates))
    names, types = (F.lit(list(values)) for values in zip(*df.dtypes))
    return (
        partial_stats.select(
            "size", "filled", F.posexplode("sketches").alias("index", "sketch")
        )
        .groupBy(
            F.get(names, "index").alias("column_name"),
            (F.col("index") + 1).alias("column_no"),
            F.get(types, "index").alias("data_type"),
        )
        .agg(
            F.sum("size").alias("table_rows"),
            F.sum(F.col("size") - F.get("filled", "index")).alias("null_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
