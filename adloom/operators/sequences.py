"""Skew-tolerant row number, lag and lead for keys that are too large for one task.

A window partitioned by key sends all rows of a key to one task. Here the rows are first
range-partitioned by (key, order) into similarly sized blocks. Windows run within each block, and a
summary of the few keys that span blocks supplies row offsets and lag/lead values at the boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.operators.joins import lookup_join
from adloom.scratch import materialise


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Range-partition by `keys` and then `order_col`, and add the partition ID as `block`.

    `df` is read twice, since Spark samples it first to find the range boundaries.
    """
    partitioned = df.repartitionByRange(*keys, order_col)
    # Materialise the block IDs before use, since resampling could change the boundaries.
    return materialise(partitioned.withColumn("block", F.spark_partition_id()))


def with_neighbours(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add the row number, row count and lag/lead values within each key.

    `df` is the output of `assign_range_blocks`, or any subset of it. `order_col` must be unique
    within a key and `value_col` must be a struct. Adds `position` (1-based), `key_rows` (the key's
    row count), and `previous` and `following` (lag and lead of `value_col`, null at either end).
    """
    key_window = Window.partitionBy(*keys)
    cross_block_window = key_window.orderBy("block")
    boundary_stats = (
        df.groupBy(*keys, "block")
        .agg(
            F.count("*").alias("size"),
            F.min_by(value_col, order_col).alias("head"),
            F.max_by(value_col, order_col).alias("tail"),
        )
        .withColumn(
            "_across",
            F.struct(
                (F.sum("size").over(cross_block_window) - F.col("size")).alias(
                    "offset"
                ),
                F.sum("size").over(key_window).alias("key_rows"),
                F.lag("tail").over(cross_block_window).alias("previous"),
                F.lead("head").over(cross_block_window).alias("following"),
            ),
        )
        .filter(F.col("_across.key_rows") > F.col("size"))
        .select(*keys, "block", "_across")
    )
    block_window = Window.partitionBy(*keys, "block")
    ordered_block_window = block_window.orderBy(order_col)
    # Only a block's first and last keys can span blocks, so at most two rows per block are broadcast.
    joined = lookup_join(df, F.broadcast(boundary_stats), [*keys, "block"], "left")
    return joined.withColumns(
        {
            "position": F.row_number().over(ordered_block_window)
            + F.coalesce("_across.offset", F.lit(0)),
            "key_rows": F.coalesce("_across.key_rows", F.count("*").over(block_window)),
            "previous": F.coalesce(
                F.lag(value_col).over(ordered_block_window), "_across.previous"
            ),
            "following": F.coalesce(
                F.lead(value_col).over(ordered_block_window), "_across.following"
            ),
        }
    ).drop("_across")
