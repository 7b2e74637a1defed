"""Helpers for aggregating into sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers per sketch: a standard error of about 0.8%.
_SKETCH_BITS = 14
_MERGE_GROUPS = 512


def distinct_sketch(name: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch."""
    # Hash first to support every data type and to count empty strings, which a sketch would skip.
    quoted_name = "`" + name.replace("`", "``") + "`"
    return F.expr(
        f"hll_sketch_agg(IF({quoted_name} IS NULL, NULL, xxhash64({quoted_name})), {_SKETCH_BITS})"
    )


def merge_group_key() -> Column:
    """Return a grouping key for two-stage aggregation, so no single task merges all sketches."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
