"""Weighted SimHash fingerprints and near-neighbour search within a Hamming radius.

Each 128-bit fingerprint is split into blocks for indexing. Two fingerprints within the radius
differ in at most that many blocks, so the remaining blocks match exactly. One hash table is built
per combination of matching blocks, using those blocks as the bucket key (Manku et al., 2007).
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.llm.runtime import map_batches, stored_steps
from adloom.llm.texts import map_text_batches, mix_bits, hash_shingles, to_utf8_bytes
from adloom.llm.tiles import build_tiles, iter_tile_pairs
from adloom.operators.joins import lookup_join
from adloom.scratch import materialise

FINGERPRINT_BITS = 128
_HALVES = ("high", "low")
_VOTE_BATCH_SIZE = 1 << 14


def fingerprint(text: Column, shingle_size: int = 2) -> Column:
    """Compute the SimHash fingerprint of a text as a struct of two 64-bit halves.

    Terms are shingles of `shingle_size` ASCII-lowercased words; a shorter text is a single term.
    Each distinct term votes on every bit with weight 1 + floor(log2(term frequency)). Ties resolve
    to 0, so null, empty and blank texts have fingerprint 0. The result is deterministic.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        halves = np.array(list(map(_compute_simhash, _hash_terms(texts, shingle_size))))
        return pa.StructArray.from_arrays(list(halves.T), _HALVES)

    return map_text_batches(
        F.coalesce(text, F.lit("")), fingerprint_batch, "high bigint, low bigint"
    )


def _hash_terms(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    lowercased = [text.lower() for text in to_utf8_bytes(texts)]
    for text, shingles in zip(lowercased, hash_shingles(lowercased, shingle_size)):
        yield (
            shingles
            if len(shingles)
            else hash_shingles([text], len(text.split()) or 1)[0]
        )


def _compute_simhash(shingles: np.ndarray) -> np.ndarray:
    terms, counts = np.unique(shingles, return_counts=True)
    hashes = np.column_stack([terms, mix_bits(~terms)])
    weights = np.frexp(counts)[1]
    weighted_hashes = np.repeat(hashes, weights, axis=0).view(np.uint8)
    set_bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(weighted_hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(weighted_hashes[start : start + _VOTE_BATCH_SIZE])
        set_bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(
            axis=0, dtype=np.uint16
        )
    return np.packbits(set_bit_counts > len(weighted_hashes) - set_bit_counts).view(
        np.int64
    )


def as_hex(bits: Column) -> Column:
    """Format a fingerprint as 32 lowercase hexadecimal digits."""
    return F.format_string("%016x%016x", bits["high"], bits["low"])


def hamming_distance(a: Column, b: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return sum(F.bit_count(a[half].bitwiseXOR(b[half])) for half in _HALVES)


def hamming_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(a, b) / FINGERPRINT_BITS


def search(
    queries: DataFrame, corpus: DataFrame, radius: int = 6, key_blocks: int = 2
) -> DataFrame:
    """Find all pairs within `radius` between the `fingerprint` columns of two DataFrames.

    Returns one `(query, fingerprint, distance)` row per distinct pair. Nulls never match. Raising
    `key_blocks` creates more hash tables with smaller buckets but does not change the result.
    """
    masks = _build_table_masks(radius, key_blocks)
    query_postings, corpus_postings = (
        _build_postings(
            df.select(F.col("fingerprint").alias("member")).dropna().distinct(), masks
        )
        for df in (queries, corpus)
    )
    candidates = lookup_join(
        corpus_postings,
        query_postings.withColumnRenamed("member", "query"),
        ["table_no", "bucket"],
    )
    distances = candidates.select(
        "query",
        F.col("member").alias("fingerprint"),
        hamming_distance(F.col("query"), F.col("member")).alias("distance"),
    )
    return distances.filter(F.col("distance") <= radius).distinct()


def count_neighbours(
    df: DataFrame, radius: int = 6, key_blocks: int = 2, part_size: int = 256
) -> DataFrame:
    """Count the other rows within `radius` of each distinct `fingerprint`, as `n_neighbours`.

    Duplicate rows count as neighbours. Null fingerprints and other columns are ignored, and empty
    input returns no rows. Fingerprints are deduplicated before indexing, and pairs are counted
    within each task.
    """
    masks = _build_table_masks(radius, key_blocks)
    with stored_steps(df.sparkSession) as persist_result:
        fingerprint_counts = materialise(
            df.select("fingerprint.*").dropna().groupBy(*_HALVES).count()
        )
        postings = _build_postings(
            fingerprint_counts.select(F.struct("*").alias("member")), masks
        )
        neighbour_counts = map_batches(
            build_tiles(postings, part_size),
            partial(_count_tile_neighbours, masks=masks, radius=radius),
            "high bigint, low bigint, count bigint",
        )
        totals = (
            fingerprint_counts.unionByName(neighbour_counts)
            .groupBy(*_HALVES)
            .agg(F.sum("count").alias("rows"))
        )
        return persist_result(
            totals.select(
                F.struct(*_HALVES).alias("fingerprint"),
                (F.col("rows") - 1).alias("n_neighbours"),
            )
        )


def _build_table_masks(radius: int, key_blocks: int) -> np.ndarray:
    """Return the bitmask that selects each hash table's key blocks, as two 64-bit halves."""
    num_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or num_blocks > FINGERPRINT_BITS:
        raise ValueError(
            f"radius and key_blocks must add up to between 1 and {FINGERPRINT_BITS} blocks."
        )
    block_ids = np.arange(FINGERPRINT_BITS) * num_blocks // FINGERPRINT_BITS
    masks = [
        np.isin(block_ids, key_ids)
        for key_ids in combinations(range(num_blocks), key_blocks)
    ]
    return np.packbits(masks, axis=1).view(np.int64)


def _build_postings(members: DataFrame, masks: np.ndarray) -> DataFrame:
    table_masks = F.array(
        *(F.lit(mask).cast("array<bigint>") for mask in masks.tolist())
    )
    key_bits = [
        F.col("member")[half].bitwiseAND(F.col("mask")[i])
        for i, half in enumerate(_HALVES)
    ]
    return members.select(
        "member", F.posexplode(table_masks).alias("table_no", "mask")
    ).select("table_no", F.xxhash64(*key_bits).alias("bucket"), "member")


def _count_tile_neighbours(
    tiles: pa.RecordBatch, masks: np.ndarray, radius: int
) -> Iterator[list[np.ndarray]]:
    members = tiles["members"].flatten()
    bits = np.column_stack([members.field(half).to_numpy() for half in _HALVES])
    row_counts = members.field("count").to_numpy()
    table_no = np.repeat(
        tiles["table_no"].to_numpy(), tiles["members"].value_lengths().to_numpy()
    )
    neighbour_counts = np.zeros(len(members), np.int64)
    for left, right in iter_tile_pairs(tiles):
        diff_bits = bits[left] ^ bits[right]
        in_radius = np.flatnonzero(
            np.bitwise_count(diff_bits.view(np.uint64)).sum(axis=1) <= radius
        )
        # A pair can collide in several hash tables; count it only in the first.
        collisions = ~(diff_bits[in_radius, None, :] & masks).any(axis=2)
        unique_pairs = in_radius[collisions.argmax(axis=1) == table_no[left[in_radius]]]
        np.add.at(neighbour_counts, left[unique_pairs], row_counts[right[unique_pairs]])
        np.add.at(neighbour_counts, right[unique_pairs], row_counts[left[unique_pairs]])
    yield [*bits[neighbour_counts > 0].T, neighbour_counts[neighbour_counts > 0]]
