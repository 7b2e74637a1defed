"""Find near-duplicate documents using SimHash and an inverted index of fingerprint bytes.

Fingerprints that differ in at most d bits match in at least 8 - d of their 8 bytes. The index is
keyed by byte position and value. Fingerprints in the same posting list form candidate pairs. Pairs
with at least 8 - d matching bytes are then verified by Hamming distance.

Each posting list holds about 1/256 of the fingerprints, so for a large corpus two or more lists are
intersected at a time. This keeps buckets small and finds exactly the same near-duplicate pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.llm.runtime import map_batches, stored_steps
from adloom.llm.texts import (
    hash_values,
    map_text_batches,
    row_key,
    join_documents_by_row_key,
    sanitise_text,
    to_utf8_bytes,
)
from adloom.llm.tiles import build_tiles, iter_tile_pairs
from adloom.operators.graphs import connected_components
from adloom.operators.joins import lookup_join
from adloom.scratch import materialise, materialise_and_count

_FINGERPRINT_BYTES = 8
_SEED = 42
_LIST_LENGTH = 64
_SHINGLES_PER_CHUNK = 1 << 15


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. ASCII letters are lowercased,
    and every occurrence of a shingle counts. A text with fewer than `shingle_words` words is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list[int]:
        return [
            _compute_fingerprint(text.lower().split(), shingle_words)
            for text in to_utf8_bytes(texts)
        ]

    return map_text_batches(text, fingerprint_batch, "bigint")


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    hashes = hash_values(map(b" ".join, zip(*shifted_words)), _SEED)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns `doc_id`, `fingerprint`, `component_id`, `row_key` and `is_first` for every input row,
    including duplicates. Other columns are ignored, and empty input returns no rows.

    Documents are connected if their fingerprints differ in at most `max_distance` bits.
    `component_id` is the smallest `doc_id` in the component, and `is_first` flags that document.
    Null and empty texts have fingerprint 0 and are matched like any other text. A null `doc_id`
    sorts last, so `component_id` is null only if every ID in the component is null.
    """
    with stored_steps(documents.sparkSession) as persist_result:
        fingerprints = materialise(
            documents.select(
                "doc_id",
                simhash(sanitise_text(), shingle_words).alias("fingerprint"),
                row_key("doc_id"),
            )
        )
        components = connected_components(
            build_similarity_edges(fingerprints, max_distance)
        )
        with_components = lookup_join(
            fingerprints,
            components.withColumnRenamed("node", "fingerprint"),
            ["fingerprint"],
            "left",
        ).withColumn("component", F.coalesce("component", "fingerprint"))
        representatives = with_components.groupBy("component").agg(
            F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key")).alias("first")
        )
        return persist_result(
            lookup_join(with_components, representatives, ["component"]).select(
                "doc_id",
                "fingerprint",
                F.col("first.doc_id").alias("component_id"),
                "row_key",
                (F.col("row_key") == F.col("first.row_key")).alias("is_first"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one copy of the first document in each near-duplicate group, with all its columns."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    representative_keys = groups.filter("is_first").select("row_key").distinct()
    return join_documents_by_row_key(
        documents, row_key("doc_id"), representative_keys
    ).select("row.*")


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    key_bytes: int | None = None,
    part_size: int = 256,
) -> DataFrame:
    """Return edges `(a, b)` with the same connectivity as all pairs within `max_distance` bits.

    Fingerprints are deduplicated before indexing, and each task emits only a spanning forest of its
    matches. `key_bytes` is the number of bytes in a bucket key, i.e. the number of posting lists to
    intersect. By default it is chosen to keep buckets small.
    """
    min_matching_bytes = _FINGERPRINT_BYTES - max_distance
    if not 1 <= (key_bytes or 1) <= min_matching_bytes <= _FINGERPRINT_BYTES:
        raise ValueError(
            "max_distance must be 0 to 7, and depth at most 8 - max_distance."
        )
    distinct_fingerprints, n_distinct = materialise_and_count(
        fingerprints.select("fingerprint").distinct(), F.lit(True)
    )
    key_bytes = key_bytes or next(
        (
            n
            for n in range(1, min_matching_bytes)
            if n_distinct <= _LIST_LENGTH * 256**n
        ),
        min_matching_bytes,
    )
    # At most max_distance bytes differ, so at least key_bytes of the first
    # max_distance + key_bytes bytes must match.
    masks = [
        int.from_bytes(
            bytes(255 * (n in byte_positions) for n in range(_FINGERPRINT_BYTES)),
            "little",
            signed=True,
        )
        for byte_positions in combinations(range(max_distance + key_bytes), key_bytes)
    ]
    postings = distinct_fingerprints.select(
        F.col("fingerprint").alias("member"),
        F.posexplode(F.lit(masks)).alias("table_no", "mask"),
    ).select(
        "table_no", F.col("member").bitwiseAND(F.col("mask")).alias("bucket"), "member"
    )
    build_forest = partial(_build_spanning_forest, max_distance=max_distance)
    return map_batches(
        build_tiles(postings, part_size), build_forest, "a bigint, b bigint"
    )


def _build_spanning_forest(
    tiles: pa.RecordBatch, max_distance: int
) -> Iterator[list[np.ndarray]]:
    members = tiles["members"].flatten().to_numpy()
    nodes, node_indices = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    for left_indices, right_indices in iter_tile_pairs(tiles):
        diff_bits = (members[left_indices] ^ members[right_indices]).view(np.uint64)
        n_matching_bytes = (
            diff_bits.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) == 0
        ).sum(axis=1)
        candidates = np.flatnonzero(
            n_matching_bytes >= _FINGERPRINT_BYTES - max_distance
        )
        matches = candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        roots = _union_components(
            roots,
            node_indices[left_indices[matches]],
            node_indices[right_indices[matches]],
        )
    has_parent = roots != np.arange(len(nodes))
    yield [nodes[roots[has_parent]], nodes[has_parent]]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge components along edges `(a, b)` and map each node to its component's smallest node."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
