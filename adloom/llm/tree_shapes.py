"""Simple tree matching on deduplicated subtree shapes, to align long sibling lists in full.

Text found in only one of the two trees cannot affect the score, so subtrees that differ only in
such text share a shape and are compared once. Time is quadratic only in the siblings left after
removing anchors and the common prefix and suffix. Memory usage stays linear.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Sequence

import numpy as np

Pairs = list[tuple[int, int]]

_SMALL_TABLE = 1024
_SCORE_CACHE_SIZE = 1 << 18


class TreeShapeIndex:
    """An index of the subtree shapes of two trees that have `shared_checksums` in common.

    If `anchored`, siblings with the same label and text are matched first, regardless of position.
    """

    def __init__(self, shared_checksums: set[int], anchored: bool):
        self._shared = shared_checksums
        self._anchored = anchored
        self._shapes = []
        self._numbers = {}
        self._scores = {}

    def number(self, label: str, checksum: int, child_ids: Iterable[int]) -> int:
        """Get or assign the shape ID of a node, given the shape IDs of its children."""
        shape = label, checksum if checksum in self._shared else None, tuple(child_ids)
        if shape not in self._numbers:
            self._numbers[shape] = len(self._shapes)
            self._shapes.append(shape)
        return self._numbers[shape]

    def pair_children(self, left_id: int, right_id: int) -> Pairs:
        """Return the index pairs of matching children for two shapes with the same label."""
        left = self._shapes[left_id][2]
        right = self._shapes[right_id][2]
        if not left or not right:
            return []
        anchors = self._anchors(left, right) if self._anchored else []
        rows = sorted(set(range(len(left))) - {row for row, _ in anchors})
        columns = sorted(set(range(len(right))) - {column for _, column in anchors})
        remaining_pairs = self._in_order(
            [left[n] for n in rows], [right[n] for n in columns]
        )
        return anchors + [
            (rows[row], columns[column]) for row, column in remaining_pairs
        ]

    def _anchors(self, left: Sequence[int], right: Sequence[int]) -> Pairs:
        unmatched_rows = defaultdict(deque)
        for row, shape_id in enumerate(left):
            if self._shapes[shape_id][1] is not None:
                unmatched_rows[self._shapes[shape_id][:2]].append(row)
        candidate_rows = (
            unmatched_rows.get(self._shapes[shape_id][:2]) for shape_id in right
        )
        return [
            (rows.popleft(), column)
            for column, rows in enumerate(candidate_rows)
            if rows
        ]

    def _score(self, left_id: int, right_id: int) -> int:
        left_label, left_checksum, left = self._shapes[left_id]
        right_label, right_checksum, right = self._shapes[right_id]
        if left_label != right_label:
            return 0
        if (score := self._scores.get((left_id, right_id))) is None:
            child_scores = (
                self._score(left[a], right[b])
                for a, b in self.pair_children(left_id, right_id)
            )
            score = (
                2
                + (left_checksum is not None and left_checksum == right_checksum)
                + sum(child_scores)
            )
            if len(self._scores) >= _SCORE_CACHE_SIZE:
                self._scores.clear()
            self._scores[left_id, right_id] = score
        return score

    def _in_order(self, left: list[int], right: list[int]) -> Pairs:
        """Return the highest-scoring order-preserving alignment.

        No match outscores an identical shape, so the common prefix and suffix are paired directly.
        """
        max_pairs, prefix_len, suffix_len = min(len(left), len(right)), 0, 0
        while prefix_len < max_pairs and left[prefix_len] == right[prefix_len]:
            prefix_len += 1
        while (
            prefix_len + suffix_len < max_pairs
            and left[-1 - suffix_len] == right[-1 - suffix_len]
        ):
            suffix_len += 1
        pairs = [(n, n) for n in range(prefix_len)]
        pairs += [(len(left) - 1 - n, len(right) - 1 - n) for n in range(suffix_len)]
        if prefix_len + suffix_len == max_pairs:
            return pairs
        left, right = (
            left[prefix_len : len(left) - suffix_len],
            right[prefix_len : len(right) - suffix_len],
        )
        is_small = len(left) == 1 or len(left) * len(right) <= _SMALL_TABLE
        middle_pairs = (
            self._by_table(left, right) if is_small else self._by_halves(left, right)
        )
        return pairs + [
            (prefix_len + row, prefix_len + column) for row, column in middle_pairs
        ]

    def _by_table(self, left: list[int], right: list[int]) -> Pairs:
        # Each dynamic programming cell holds the best score so far and a linked list of its matches.
        prev_cells = [(0, None)] * (len(right) + 1)
        for row, left_id in enumerate(left):
            cells = [prev_cells[0]]
            for column, right_id in enumerate(right):
                best = (
                    cells[-1]
                    if cells[-1][0] >= prev_cells[column + 1][0]
                    else prev_cells[column + 1]
                )
                if (
                    score := prev_cells[column][0] + self._score(left_id, right_id)
                ) > best[0]:
                    best = (score, ((row, column), prev_cells[column][1]))
                cells.append(best)
            prev_cells = cells
        pairs, backpointer = [], prev_cells[-1][1]
        while backpointer:
            pair, backpointer = backpointer
            pairs.append(pair)
        return pairs

    def _by_halves(self, left: list[int], right: list[int]) -> Pairs:
        """Align recursively by halving `left` and splitting `right` optimally (Hirschberg, 1975)."""
        midpoint = len(left) // 2
        forward_scores = self._prefix_scores(left[:midpoint], right)
        backward_scores = self._prefix_scores(left[midpoint:][::-1], right[::-1])[::-1]
        split = int(np.argmax(forward_scores + backward_scores))
        suffix_pairs = self._in_order(left[midpoint:], right[split:])
        return self._in_order(left[:midpoint], right[:split]) + [
            (midpoint + a, split + b) for a, b in suffix_pairs
        ]

    def _prefix_scores(self, left: list[int], right: list[int]) -> np.ndarray:
        distinct_ids, inverse_indices = np.unique(right, return_inverse=True)
        scores = np.zeros(len(right) + 1, np.int64)
        for left_id in left:
            match_scores = np.array(
                [self._score(left_id, right_id) for right_id in distinct_ids.tolist()]
            )[inverse_indices]
            np.maximum.accumulate(
                np.maximum(scores[1:], scores[:-1] + match_scores), out=scores[1:]
            )
        return scores
