"""Distributed prefix sums for ordered groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.operators.joins import lookup_join
from adloom.operators.sequences import assign_range_blocks


def with_exclusive_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add a column for each entry in `values`, summing it over preceding rows with the same key.

    `order_by` must be unique within a key. With no keys, all rows form one group. Rows are
    range-partitioned into blocks of similar size, summed within each block, and offset by the
    totals of the key's preceding blocks. `df` is read twice, so it should be materialised.
    """
    blocked = assign_range_blocks(
        df.withColumn("_order", F.struct(*order_by)), keys, "_order"
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    across_blocks = Window.partitionBy(*keys).orderBy("block")
    block_offsets = (
        blocked.groupBy(*keys, "block")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            *keys,
            "block",
            F.row_number().over(across_blocks).alias("_block_no"),
            F.struct(
                *(
                    F.sum(name)
                    .over(across_blocks.rowsBetween(*preceding_frame))
                    .alias(name)
                    for name in values
                )
            ).alias("_carried"),
        )
        .filter("_block_no > 1")
    )
    within_block = (
        Window.partitionBy(*keys, "block")
        .orderBy("_order")
        .rowsBetween(*preceding_frame)
    )
    # Only a block's first key can have earlier blocks, so at most one row per block is broadcast.
    joined = lookup_join(blocked, F.broadcast(block_offsets), [*keys, "block"], "left")
    prefix_sums = {
        name: F.zeroifnull(F.sum(value).over(within_block))
        + F.zeroifnull(f"_carried.{name}")
        for name, value in values.items()
    }
    return joined.withColumns(prefix_sums).drop(
        "_order", "_block_no", "_carried", "block"
    )
