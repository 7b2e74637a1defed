"""Joins that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Bloom filter is capped at 2**19 64-bit words, regardless of the number of keys.
_WORD_NO_BITS = 19


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have hot keys, to `lookup_df`, which has few rows per key.

    The join is null-safe. Adaptive query execution (AQE) broadcasts `lookup_df` if it is small, and
    otherwise splits each hot key of `df` across as many tasks as needed. AQE will not split a plain
    equi-join that shares its shuffle with an upstream or downstream aggregation on the same keys.
    A null-safe join is planned on derived keys, so it shares no shuffle and can be split.

    Hot keys are split at map task boundaries, so no join task receives more of a key's rows than
    a single upstream task held. For finer splits, repartition `df` first.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without a shuffle, into rows that may match `lookup_df` and rows that cannot.

    Only the first result needs to be joined. It is selected by a broadcast Bloom filter of bounded
    size, so it contains every match, including null keys, but false positives grow with key count.
    """
    bloom_words, join_condition, might_match = _build_bloom_filter(df, lookup_df, keys)
    probed = df.join(bloom_words, join_condition, "left")
    return probed.filter(might_match).drop(*bloom_words.columns), probed.filter(
        ~might_match
    ).drop(*bloom_words.columns)


def bloom_semi_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the first result of `split_by_bloom_filter` using a semi join.

    Spark pushes the semi join down below a repartition.
    """
    bloom_words, join_condition, might_match = _build_bloom_filter(df, lookup_df, keys)
    return df.join(bloom_words, join_condition & might_match, "left_semi")


def _build_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column, Column]:
    """Return the Bloom filter words for `lookup_df`, the join condition and the membership test."""
    # Skip collated columns: strings that are equal under a collation may hash differently.
    fields = [
        field
        for field in df.select(*keys).schema
        if "collate" not in field.dataType.simpleString()
    ]
    key_casts = [
        f"try_cast(`{field.name}` AS {field.dataType.simpleString()})"
        for field in fields
    ]
    key_hash = f"xxhash64({', '.join(key_casts) or 0})"
    word_index = F.expr(f"shiftrightunsigned({key_hash}, {64 - _WORD_NO_BITS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_words = lookup_df.groupBy(word_index.alias("_word_no")).agg(
        F.bit_or(bitmask).alias("_word")
    )
    might_match = F.col("_word").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return F.broadcast(bloom_words), word_index == F.col("_word_no"), might_match
