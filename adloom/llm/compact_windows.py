"""Executor-side helpers for `passages`: compact windows and intervals over shingle hash arrays.

For a given hash function, a text's Cartesian tree has the minimum-hash shingle as its root, and the
trees of the left and right subarrays as children. All subsequences that contain a node and lie in
its subtree have that node as their min-hash, so one compact window represents them all. A text of n
shingles has only about 2n / w subtrees of size w or more (Peng, Wang and Deng, 2023).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from adloom.llm.texts import ROLLING_HASH_BASE, mix_bits

_LOW_32_MASK = (1 << 32) - 1
# Break ties between equal shingles by position times this, to keep trees shallow on repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_STARTS_PER_BATCH = 1 << 14


class Windows(NamedTuple):
    """In the text at index `owner`, subsequences starting in [first, stop) have min-hash `key`."""

    owner: np.ndarray
    key: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def build_compact_windows(
    texts: list[np.ndarray], width: int, num_hashes: int
) -> Windows:
    """Build compact windows for all `width`-shingle subsequences under `num_hashes` hash functions.

    The trees of all texts are built together, level by level. Keys differ between hash functions.
    Adjacent windows with the same key, which occur in repetitive text, are merged.
    """
    sizes = np.array([len(text) for text in texts])
    offsets = np.cumsum(sizes) - sizes
    shingles = np.concatenate(texts).view(np.uint64)
    positions = (np.arange(len(shingles)) - np.repeat(offsets, sizes)).astype(np.uint64)
    tie_breaks = positions * _HASH_MULTIPLIER & _LOW_32_MASK
    # Pad by one element so that a subtree can end at the last shingle.
    ranks = np.zeros(len(shingles) + 1, np.uint64)
    windows_per_hash = []
    for multiplier in mix_bits(np.arange(1, num_hashes + 1, dtype=np.uint64)) | 1:
        shingle_ranks = np.multiply(shingles, multiplier, out=ranks[:-1])
        shingle_ranks &= _LOW_32_MASK << 32
        shingle_ranks |= tie_breaks
        text_idx = np.arange(len(texts))
        left = offsets
        right = offsets + sizes
        levels = [np.empty((4, 0), np.int64)]
        while (fits_window := right - left >= width).any():
            text_idx = text_idx[fits_window]
            left = left[fits_window]
            right = right[fits_window]
            min_rank = np.minimum.reduceat(ranks, _interleave(left, right))[::2]
            offset = offsets[text_idx]
            root = offset + (min_rank * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK).astype(
                np.int64
            )
            first = np.maximum(left, root - width + 1)
            last = np.minimum(root, right - width)
            key = (shingles[root] * multiplier).view(np.int64)
            levels.append([text_idx, key, first - offset, last + 1 - offset])
            text_idx = np.repeat(text_idx, 2)
            left = _interleave(left, root + 1)
            right = _interleave(root, right)
        nodes = np.concatenate(levels, axis=1)
        text_idx, key, first, stop = nodes[
            :, np.argsort(offsets[nodes[0]] + nodes[2], kind="stable")
        ]
        is_run_start = (first == 0) | (key != np.roll(key, 1))
        windows_per_hash.append(
            [
                text_idx[is_run_start],
                key[is_run_start],
                first[is_run_start],
                stop[np.roll(is_run_start, -1)],
            ]
        )
    return Windows(*np.concatenate(windows_per_hash, axis=1))


def _interleave(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.column_stack([a, b]).ravel()


def find_covered_ranges(
    starts: np.ndarray, stops: np.ndarray, min_coverage: int = 1
) -> np.ndarray:
    """Return the maximal (start, stop) ranges covered by at least `min_coverage` input ranges."""
    if len(starts) < min_coverage:
        return np.empty((0, 2), np.int64)
    offset = starts.min()
    size = stops.max() - offset + 1
    deltas = np.bincount(starts - offset, minlength=size) - np.bincount(
        stops - offset, minlength=size
    )
    return find_true_runs(np.cumsum(deltas) >= min_coverage) + offset


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the runs of consecutive true values as (start, stop) rows."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def find_colliding_ranges(
    starts: np.ndarray, stops: np.ndarray, min_collisions: int, width: int
) -> np.ndarray:
    """Return the shingle ranges of subsequences represented by at least `min_collisions` windows."""
    start_ranges = find_covered_ranges(starts, stops, min_collisions)
    return find_covered_ranges(start_ranges[:, 0], start_ranges[:, 1] + width - 1)


def find_similar_ranges(
    query: np.ndarray, reference: np.ndarray, width: int, min_overlap: int
) -> Iterator[tuple[int, int, int, int, float]]:
    """Find ranges of `query` whose subsequences share `min_overlap` shingles with `reference`.

    Each subsequence is verified against an exact match in `reference`, or else the subsequence that
    most of its shingles align with. Yields the start and stop in both texts, trimmed to shared
    shingles, and the mean Jaccard similarity of the subsequences.
    """
    if min(len(query), len(reference)) < width:
        return
    match_positions = _first_index(query, reference)
    is_candidate = _sliding_sums(match_positions >= 0, width) >= min_overlap
    if not is_candidate.any():
        return
    aligned_starts = _first_index(
        _sliding_sums(query, width), _sliding_sums(reference, width)
    )
    overlaps = np.where(aligned_starts >= 0, width, 0)
    candidate_starts = np.flatnonzero((aligned_starts < 0) & is_candidate)
    shifts = np.where(
        match_positions >= 0, match_positions - np.arange(len(query)), len(reference)
    )
    for batch_offset in range(0, len(candidate_starts), _STARTS_PER_BATCH):
        starts = candidate_starts[batch_offset : batch_offset + _STARTS_PER_BATCH]
        dominant_shift = np.sort(sliding_window_view(shifts, width)[starts])[
            :, min_overlap // 2
        ]
        aligned_starts[starts] = np.clip(
            starts + dominant_shift, 0, len(reference) - width
        )
        overlaps[starts] = _multiset_overlap(
            sliding_window_view(query, width)[starts],
            sliding_window_view(reference, width)[aligned_starts[starts]],
        )
    similar_starts = np.flatnonzero(overlaps >= min_overlap)
    for low, high in find_covered_ranges(similar_starts, similar_starts + width):
        starts = similar_starts[slice(*np.searchsorted(similar_starts, [low, high]))]
        first, last = low + np.flatnonzero(match_positions[low:high] >= 0)[[0, -1]]
        inner_starts = starts[(starts >= first) & (starts + width <= last + 1)]
        counts = overlaps[inner_starts if len(inner_starts) else starts]
        yield (
            first,
            last + 1,
            aligned_starts[starts].min() + first - low,
            aligned_starts[starts].max() + width - (high - last - 1),
            float(np.mean(counts / (2 * width - counts))),
        )


def find_bursts(shingles: np.ndarray, width: int) -> list[np.ndarray]:
    """Return the shingle, start, stop and count of each burst of nearby occurrences."""
    order, first_idx, last_idx = _group_nearby(
        shingles, np.arange(len(shingles)), width
    )
    return [
        shingles[order[first_idx]],
        order[first_idx],
        order[last_idx] + 1,
        last_idx - first_idx + 1,
    ]


def select_prefix_shingles(
    shingles: np.ndarray, doc_freqs: np.ndarray, width: int, min_overlap: int
) -> Iterator[list[np.ndarray]]:
    """Apply prefix filtering: select each subsequence's `width - min_overlap + 1` rarest shingles.

    Yields those shingles, the start and stop of the subsequences that selected them, and how often
    a similar subsequence must contain them. Shingles with zero `doc_freqs` rank as rarest but have
    no matches, so common text shorter than a passage yields nothing, however frequent it is.
    """
    max_mismatches = width - min_overlap
    candidate_starts = np.flatnonzero(
        _sliding_sums(doc_freqs == 0, width) <= max_mismatches
    )
    for batch_offset in range(0, len(candidate_starts), _STARTS_PER_BATCH):
        starts = candidate_starts[batch_offset : batch_offset + _STARTS_PER_BATCH]
        freq_order = np.argsort(
            sliding_window_view(doc_freqs, width)[starts], kind="stable"
        )
        prefix_positions = starts[:, None] + freq_order[:, : max_mismatches + 1]
        subsequences = sliding_window_view(shingles, width)[starts]
        required_counts = (
            subsequences[:, None, :] == shingles[prefix_positions][:, :, None]
        ).sum(axis=2) - max_mismatches
        row, column = np.nonzero(doc_freqs[prefix_positions])
        probes = shingles[prefix_positions[row, column]]
        probe_starts = starts[row]
        order, first_idx, last_idx = _group_nearby(probes, probe_starts, width)
        min_counts = np.minimum.reduceat(required_counts[row, column][order], first_idx)
        yield [
            probes[order[first_idx]],
            probe_starts[order[first_idx]],
            probe_starts[order[last_idx]] + width,
            min_counts,
        ]


def _group_nearby(
    values: np.ndarray, positions: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return the sort order by value and position, and each burst's first and last index in it."""
    order = np.argsort(values, kind="stable")
    breaks = np.flatnonzero(
        (np.diff(values[order]) != 0) | (np.diff(positions[order]) >= width)
    )
    return [order, np.append(0, breaks + 1), np.append(breaks, len(order) - 1)]


def _first_index(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in `reference`, or -1 if absent."""
    order = np.argsort(reference, kind="stable")
    indices = order[
        np.minimum(np.searchsorted(reference[order], values), len(reference) - 1)
    ]
    return np.where(reference[indices] == values, indices, -1)


def _sliding_sums(values: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    return prefix_sums[width:] - prefix_sums[:-width]


def _multiset_overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the size of the row-wise multiset intersection of `a` and `b`."""

    def hash_with_occurrence_index(rows: np.ndarray) -> np.ndarray:
        rows = np.sort(rows).view(np.uint64)
        column = np.arange(rows.shape[1], dtype=np.uint64)
        run_start = np.maximum.accumulate(
            column * (rows != np.roll(rows, 1, axis=1)), axis=1
        )
        return rows + (column - run_start) * ROLLING_HASH_BASE

    merged = np.sort(
        np.hstack([hash_with_occurrence_index(a), hash_with_occurrence_index(b)])
    )
    return (merged[:, 1:] == merged[:, :-1]).sum(axis=1)
