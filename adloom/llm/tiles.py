"""Skew-tolerant pairwise comparison of the members of each bucket.

Large buckets are hash-partitioned into parts, and each pair of parts forms a tile of bounded size.
Each pair of members belongs to exactly one tile. Pairs are generated in batches within a task and
are never materialised as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.operators.joins import lookup_join
from adloom.scratch import materialise


def build_tiles(postings: DataFrame, part_size: int) -> DataFrame:
    """Group distinct `(table_no, bucket, member)` rows into `(table_no, members, n_left)` tiles.

    If `n_left` is 0, all members are paired with each other. Otherwise, the first `n_left` members
    are paired with the rest.
    """
    bucket_keys = ["table_no", "bucket"]
    part_counts = postings.groupBy(*bucket_keys).agg(
        F.ceil(F.count("*") / part_size).alias("parts")
    )
    with_part_counts = lookup_join(
        postings, materialise(part_counts.filter("parts > 1")), bucket_keys, "left"
    )
    n_parts = F.coalesce("parts", F.lit(1))
    replicated = with_part_counts.withColumn(
        "own", F.pmod(F.xxhash64("member"), n_parts)
    ).withColumn("other", F.explode(F.sequence(F.lit(0), n_parts - 1)))
    is_left = F.col("own") < F.col("other")
    tiles = replicated.groupBy(
        *bucket_keys,
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
    ).agg(
        F.collect_list(F.when(is_left, F.col("member"))).alias("left"),
        F.collect_list(F.when(~is_left, F.col("member"))).alias("right"),
    )
    has_pairs = F.when(F.col("low") == F.col("high"), F.size("right") > 1).otherwise(
        (F.size("left") > 0) & (F.size("right") > 0)
    )
    return tiles.filter(has_pairs).select(
        "table_no",
        F.concat("left", "right").alias("members"),
        F.size("left").alias("n_left"),
    )


def iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs into the flattened members, at most one per left member each."""
    sizes = tiles["members"].value_lengths().to_numpy()
    tile_ends = np.repeat(np.cumsum(sizes), sizes)
    n_left = np.repeat(tiles["n_left"].to_numpy(), sizes)
    right_starts = tile_ends - np.repeat(sizes, sizes) + n_left
    left_indices = np.flatnonzero(
        (n_left == 0) | (np.arange(len(tile_ends)) < right_starts)
    )
    right_indices = np.where(
        n_left[left_indices] == 0, left_indices + 1, right_starts[left_indices]
    )
    while (in_bounds := right_indices < tile_ends[left_indices]).any():
        left_indices = left_indices[in_bounds]
        right_indices = right_indices[in_bounds]
        yield left_indices, right_indices
        right_indices = right_indices + 1
