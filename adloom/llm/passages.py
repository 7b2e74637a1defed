"""Substring deduplication: find passages that are near-duplicates of one in an earlier document.

1. Reduce each text to compact windows under several MinHash functions. A region where enough
   overlapping windows share keys with other documents becomes a candidate segment (`stretch`).
   The remaining text, which is most of the corpus, is pruned.
2. Join each window of a segment to the earliest window with the same key. Where the intervals
   matched to one source overlap under enough hashes, verify the pair shingle by shingle. A passage
   with a million copies therefore needs a million comparisons rather than one for every pair.
3. The earliest occurrence of a key may share only a fragment and mask the true source. Subsequences
   that collided but overlap no verified passage are therefore joined on their rarest shingles
   (prefix filtering: any match must contain at least one), first to each shingle's earliest
   occurrence and then to all others.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.binding import let
from adloom.llm.compact_windows import (
    find_bursts,
    find_colliding_ranges,
    build_compact_windows,
    select_prefix_shingles,
    find_true_runs,
    find_similar_ranges,
)
from adloom.llm.runtime import map_batches, map_groups, stored_steps
from adloom.llm.texts import (
    BATCH_BYTES,
    WORD_PATTERN,
    to_numpy_views,
    hash_shingles,
    slice_by_bytes,
    sanitise_text,
    to_utf8_bytes,
    replace_document_text,
)
from adloom.operators.joins import lookup_join
from adloom.scratch import materialise

# A segment is keyed by its document and the offset of its first shingle (`stretch`). Offsets count
# shingles from the start of the document, and ranges are half-open: [first, stop). A segment's
# `shingles` column stores its shingle hashes as packed bytes.
_SEGMENT_KEY = ["doc_id", "stretch"]
_SOURCE_KEY = ["source_doc_id", "source_stretch"]
_RANGE_SCHEMA = "doc_id bigint, stretch int, first int, stop int"
_PAIR_SCHEMA = f"{_RANGE_SCHEMA}, source_doc_id bigint, source_stretch int, source_first int, source_stop int"


@dataclass(frozen=True)
class Likeness:
    """Similarity threshold and MinHash settings for matching subsequences of `min_words` words.

    Two subsequences match if their multisets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `similarity`. They become a candidate pair if `min_collisions` of their
    `hashes` MinHash values agree. With the defaults, this is guaranteed for identical subsequences
    and has a 99% probability for a single subsequence at similarity 0.8.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 8
    min_collisions: int = 4

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("shingle_words must be between 1 and min_words.")
        if not (1 <= self.min_collisions <= self.hashes and 0 < self.similarity <= 1):
            raise ValueError(
                "min_collisions must be 1 to hashes, and similarity in (0, 1]."
            )

    @property
    def width(self) -> int:
        """Number of shingles in a subsequence of `min_words` words."""
        return self.min_words - self.shingle_words + 1

    @property
    def needed(self) -> int:
        """Minimum number of shingles that two subsequences must share to match."""
        return math.ceil(
            round(2 * self.width * self.similarity / (1 + self.similarity), 9)
        )


def find_repeated_passages(
    documents: DataFrame, likeness: Likeness = Likeness()
) -> DataFrame:
    """Return one row per passage that is a near-duplicate of one with a lower `doc_id`.

    The output has `doc_id`, `start_word` and `end_word` (zero-based, end-exclusive), the same three
    columns prefixed with `source_` for the earlier passage, and `similarity`. Passages with
    different sources may overlap. A first occurrence appears only as a source, and duplicates
    within a single document are not reported.

    Null, empty and short texts produce no passages, nor do rows with a null `doc_id`. Rows are
    deduplicated by `doc_id`, keeping the text that sorts first. Other columns are ignored, and
    empty input returns an empty result.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitise_text().alias("text")
    ).dropna()
    with stored_steps(documents.sparkSession, 4 * BATCH_BYTES) as persist_result:
        segments = materialise(_find_candidate_segments(texts, likeness))
        collisions = materialise(_find_collisions(segments, likeness))
        candidate_ranges = collisions.filter("source_doc_id IS NULL")
        matches = materialise(_verify(collisions.dropna(), segments, likeness))
        matches = _find_remaining_passages(
            candidate_ranges, matches, segments, likeness
        )
        end_word_offset = likeness.shingle_words - 1
        return persist_result(
            matches.select(
                "doc_id",
                F.col("first").alias("start_word"),
                (F.col("stop") + end_word_offset).alias("end_word"),
                "source_doc_id",
                F.col("source_first").alias("source_start_word"),
                (F.col("source_stop") + end_word_offset).alias("source_end_word"),
                "similarity",
            ).distinct()
        )


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the words covered by `passages`, along with each word's trailing whitespace.

    Texts without passages are unchanged. Rows are deduplicated by `doc_id` as in
    `find_repeated_passages`, and rows with a null `doc_id` pass through.
    """
    removal_bounds = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("start_word")).alias("starts"),
        F.sort_array(F.collect_list("end_word")).alias("ends"),
    )

    def join_remaining_words(words: Column) -> Column:
        # Keep the words between the k-th smallest end and the next start.
        gaps = F.zip_with(
            F.array_prepend("ends", 0),
            F.array_append("starts", F.size(words)),
            lambda start, end: F.slice(
                words, start + 1, F.greatest(end - start, F.lit(0))
            ),
        )
        return F.array_join(F.flatten(gaps), "")

    whitespace = r"[\x20\x09-\x0D]*+"
    words = F.regexp_extract_all(
        "text", F.lit(f"{whitespace}{WORD_PATTERN}{whitespace}"), 0
    )
    text = F.when(F.isnull("starts"), F.col("row.text")).otherwise(
        let(words, join_remaining_words)
    )
    keyed = documents.select(
        "doc_id", sanitise_text().alias("text"), F.struct("*").alias("row")
    )
    joined = _deduplicate_by_doc_id(keyed.dropna(subset="doc_id")).join(
        removal_bounds, "doc_id", "left"
    )
    return replace_document_text(joined, text).union(documents.filter("doc_id IS NULL"))


def _deduplicate_by_doc_id(texts: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return texts.withColumn("copy_no", row_number).filter("copy_no = 1").drop("copy_no")


def _find_candidate_segments(texts: DataFrame, likeness: Likeness) -> DataFrame:
    """Return `(doc_id, stretch, shingles)` where enough windows share keys with other documents."""
    windows = map_batches(
        texts,
        partial(_build_corpus_windows, likeness=likeness),
        "key bigint, doc_id bigint, first int, stop int, shared boolean",
    )
    by_key = Window.partitionBy("key")
    in_multiple_docs = F.min("doc_id").over(by_key) < F.max("doc_id").over(by_key)
    shared_windows = (
        windows.withColumn("shared", F.col("shared") | in_multiple_docs)
        .filter("shared")
        .distinct()
        .select("doc_id", "first", "stop")
    )

    def find_segment_bounds(ranges: np.ndarray) -> Iterator[tuple]:
        if len(
            bounds := find_colliding_ranges(
                *ranges.T, likeness.min_collisions, likeness.width
            )
        ):
            yield (bounds.ravel().tolist(),)

    bounds_by_doc = map_groups(
        shared_windows,
        ["doc_id"],
        find_segment_bounds,
        "doc_id bigint, bounds array<int>",
    )
    return map_batches(
        _deduplicate_by_doc_id(texts).join(materialise(bounds_by_doc), "doc_id"),
        partial(_extract_segments, likeness=likeness),
        "doc_id bigint, stretch int, shingles binary",
    )


def _build_corpus_windows(
    batch: pa.RecordBatch, likeness: Likeness
) -> Iterator[list[np.ndarray]]:
    """Build compact windows for full texts, flagging keys shared by documents within the batch.

    Only one document keeps a shared key, so that other batches can still match it. The rest are
    salted with their `doc_id` to prevent partition skew from very common passages.
    """
    for row_slice in slice_by_bytes(batch["text"]):
        shingles = hash_shingles(
            to_utf8_bytes(batch["text"][row_slice]), likeness.shingle_words
        )
        row_idx, key, first, stop = build_compact_windows(
            shingles, likeness.width, likeness.hashes
        )
        doc_id = batch["doc_id"][row_slice].to_numpy()[row_idx]
        _, first_idx, group_idx = np.unique(key, return_index=True, return_inverse=True)
        is_other_doc = doc_id != doc_id[first_idx][group_idx]
        is_shared = np.bincount(group_idx, is_other_doc, len(first_idx))[group_idx] > 0
        # Other rows with the same doc_id as the key's first row are redundant.
        keep_mask = is_other_doc | (row_idx == row_idx[first_idx][group_idx])
        salted_key = np.where(is_other_doc, key + doc_id + 1, key)
        yield [
            column[keep_mask] for column in (salted_key, doc_id, first, stop, is_shared)
        ]


def _extract_segments(batch: pa.RecordBatch, likeness: Likeness) -> Iterator[zip]:
    for row_slice in slice_by_bytes(batch["text"]):
        chunk = batch[row_slice]
        shingles = hash_shingles(to_utf8_bytes(chunk["text"]), likeness.shingle_words)
        documents = zip(
            chunk["doc_id"].to_pylist(), shingles, to_numpy_views(chunk["bounds"])
        )
        rows = [
            (doc_id, first, doc_shingles[first:stop].tobytes())
            for doc_id, doc_shingles, bounds in documents
            for first, stop in bounds.reshape(-1, 2)
        ]
        yield zip(*rows)


def _find_collisions(stretches: DataFrame, likeness: Likeness) -> DataFrame:
    """Return colliding range pairs, plus null-source rows for collisions pooled over all sources."""

    def build_segment_windows(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
        for row_slice in slice_by_bytes(batch["shingles"]):
            shingles = _unpack_shingles(batch["shingles"][row_slice])
            row_idx, key, first, stop = build_compact_windows(
                shingles, likeness.width, likeness.hashes
            )
            doc_id, segment_start = (
                batch[name][row_slice].to_numpy()[row_idx] for name in _SEGMENT_KEY
            )
            yield [
                key,
                doc_id,
                segment_start,
                segment_start + first,
                segment_start + stop,
            ]

    windows = materialise(
        map_batches(stretches, build_segment_windows, f"key bigint, {_RANGE_SCHEMA}")
    )
    earliest = (
        windows.groupBy("key")
        .agg(
            F.min(F.struct(*_SEGMENT_KEY, "first", "stop")).alias("source"),
            F.max("doc_id").alias("last_doc_id"),
        )
        .filter("source.doc_id < last_doc_id")
    )
    source_cols = (
        F.col("source")[name].alias(f"source_{name}")
        for name in (*_SEGMENT_KEY, "first", "stop")
    )
    links = (
        lookup_join(windows, earliest, ["key"])
        .filter("source.doc_id < doc_id")
        .select(*_SEGMENT_KEY, *source_cols, "first", "stop")
    )
    return map_groups(
        links, _SEGMENT_KEY, partial(_join_intervals, likeness=likeness), _PAIR_SCHEMA
    )


def _join_intervals(links: np.ndarray, likeness: Likeness) -> Iterator[tuple]:
    """Yield one segment's colliding ranges, given the links from its windows to earlier ones."""
    min_collisions = likeness.min_collisions
    width = likeness.width
    for bounds in find_colliding_ranges(
        links[:, 4], links[:, 5], min_collisions, width
    ):
        yield *bounds, None, None, None, None
    links = links[np.lexsort((links[:, 1], links[:, 0]))]
    group_starts = np.flatnonzero((links[1:, :2] != links[:-1, :2]).any(axis=1)) + 1
    for source_links in (
        group for group in np.split(links, group_starts) if len(group) >= min_collisions
    ):
        _, _, source_first, source_stop, first, stop = source_links.T
        for low, high in find_colliding_ranges(first, stop, min_collisions, width):
            overlaps = (first < high) & (stop > low)
            source_bounds = (
                source_first[overlaps].min(),
                source_stop[overlaps].max() + width - 1,
            )
            yield low, high, *source_links[0, :2], *source_bounds


def _get_segment_keys(batch: pa.RecordBatch) -> zip:
    return zip(*(batch[name].to_pylist() for name in _SEGMENT_KEY))


def _unpack_shingles(shingles: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(packed.as_buffer(), np.int64) for packed in shingles]


def _slice_shingles(shingles_col: str, offset: Column, count: Column) -> Column:
    return F.substring(shingles_col, 8 * offset + 1, 8 * count)


def _verify(pairs: DataFrame, stretches: DataFrame, likeness: Likeness) -> DataFrame:
    """Return the similar subranges of candidate pairs, padding each end by one subsequence."""
    for prefix in ("source_", ""):
        segments = stretches.toDF(*(prefix + name for name in stretches.columns))
        segment_start = F.col(f"{prefix}stretch")
        first = F.greatest(F.col(f"{prefix}first") - likeness.width, segment_start)
        length = F.col(f"{prefix}stop") + likeness.width - first
        pairs = lookup_join(
            pairs, segments, [prefix + name for name in _SEGMENT_KEY]
        ).withColumns(
            {
                f"{prefix}first": first,
                f"{prefix}shingles": _slice_shingles(
                    f"{prefix}shingles", first - segment_start, length
                ),
            }
        )

    def compare_pairs(batch: pa.RecordBatch) -> Iterator[zip]:
        pair_keys = zip(
            *(
                batch[c].to_pylist()
                for c in (*_SEGMENT_KEY, "first", *_SOURCE_KEY, "source_first")
            )
        )
        shingle_pairs = zip(
            _unpack_shingles(batch["shingles"]),
            _unpack_shingles(batch["source_shingles"]),
        )
        rows = [
            (
                *key,
                pos + first,
                pos + stop,
                src_doc,
                src_segment,
                src_pos + src_first,
                src_pos + src_stop,
                similarity,
            )
            for (*key, pos, src_doc, src_segment, src_pos), shingles in zip(
                pair_keys, shingle_pairs
            )
            for first, stop, src_first, src_stop, similarity in find_similar_ranges(
                *shingles, likeness.width, likeness.needed
            )
        ]
        yield zip(*rows)

    return map_batches(pairs, compare_pairs, f"{_PAIR_SCHEMA}, similarity double")


def _find_remaining_passages(
    candidate_ranges: DataFrame,
    matches: DataFrame,
    stretches: DataFrame,
    likeness: Likeness,
) -> DataFrame:
    """Extend `matches` with passages in candidate ranges that the earliest-window join missed."""
    unresolved = materialise(
        _get_unresolved_ranges(candidate_ranges, matches, stretches, likeness)
    )
    if unresolved.isEmpty():
        return matches
    occurrences = materialise(
        _find_shingle_occurrences(unresolved, matches, stretches, likeness)
    )
    # A subsequence made up of one repeated shingle is compared with the earliest such subsequence.
    earliest = materialise(
        occurrences.groupBy(
            "shingle", (F.col("times") >= likeness.width).alias("fills")
        ).agg(
            F.min("source").alias("source"),
            F.min_by("times", "source").alias("times"),
            F.count("*").alias("holders"),
        )
    )
    probes = materialise(_build_prefix_probes(unresolved, earliest, likeness))
    if probes.isEmpty():
        return matches
    probe_hits = lookup_join(
        occurrences, probes.select("shingle").distinct(), ["shingle"], "left_semi"
    )
    segment_keys = (
        probe_hits.select("source.*")
        .select(*_SEGMENT_KEY)
        .union(probes.select(*_SEGMENT_KEY))
    )
    stretches = materialise(
        stretches.join(segment_keys.distinct(), _SEGMENT_KEY, "left_semi")
    )
    earliest_matches = materialise(
        _verify(_pair_up(probes, earliest), stretches, likeness)
    )
    unresolved = materialise(
        _get_unresolved_ranges(probes, earliest_matches, stretches, likeness)
    )
    remaining_pairs = _pair_up(
        _build_prefix_probes(unresolved, earliest, likeness), occurrences
    )
    return matches.union(earliest_matches).union(
        _verify(remaining_pairs, stretches, likeness)
    )


def _get_unresolved_ranges(
    ranges: DataFrame, matches: DataFrame, stretches: DataFrame, likeness: Likeness
) -> DataFrame:
    """Return the parts of `ranges` not covered by `matches`, with their `shingles`."""
    range_shingles = _slice_shingles(
        "shingles", F.expr("first - stretch"), F.expr("stop - first")
    )
    unresolved = _subtract_ranges(ranges, matches, likeness)
    return lookup_join(unresolved, stretches, _SEGMENT_KEY).withColumn(
        "shingles", range_shingles
    )


def _find_range_bursts(ranges: DataFrame, likeness: Likeness) -> DataFrame:
    """Apply `find_bursts` to each range's `shingles`, offsetting positions by its `origin`."""

    def explode_bursts(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
        for row_slice in slice_by_bytes(batch["shingles"]):
            bursts = [
                find_bursts(hashes, likeness.width)
                for hashes in _unpack_shingles(batch["shingles"][row_slice])
            ]
            shingle, first, stop, counts = np.concatenate(bursts, axis=1)
            doc_id, segment_start, origin = (
                np.repeat(
                    batch[name][row_slice].to_numpy(),
                    [len(row_bursts[0]) for row_bursts in bursts],
                )
                for name in (*_SEGMENT_KEY, "origin")
            )
            yield [
                doc_id,
                segment_start,
                origin + first,
                origin + stop,
                origin,
                shingle,
                counts,
            ]

    return map_batches(
        ranges,
        explode_bursts,
        f"{_RANGE_SCHEMA}, origin int, shingle bigint, times int",
    )


def _find_shingle_occurrences(
    unresolved: DataFrame, matches: DataFrame, stretches: DataFrame, likeness: Likeness
) -> DataFrame:
    """Find occurrences of the unresolved shingles, skipping exact duplicates of earlier segments."""
    unresolved_bursts = _find_range_bursts(
        unresolved.withColumnRenamed("first", "origin"), likeness
    )
    exact_duplicates = matches.filter("similarity = 1 AND first = stretch").select(
        *_SEGMENT_KEY, "stop"
    )
    originals = stretches.withColumns(
        {"origin": F.col("stretch"), "stop": F.expr("stretch + length(shingles) DIV 8")}
    ).join(exact_duplicates, [*_SEGMENT_KEY, "stop"], "left_anti")
    return (
        _find_range_bursts(originals, likeness)
        .join(
            materialise(unresolved_bursts.select("shingle").distinct()),
            "shingle",
            "left_semi",
        )
        .select(
            "shingle", "times", F.struct(*_SEGMENT_KEY, "first", "stop").alias("source")
        )
    )


def _subtract_ranges(
    ranges: DataFrame, matches: DataFrame, likeness: Likeness
) -> DataFrame:
    """Subtract `matches` from `ranges`, keeping remainders at least one subsequence long."""

    def compute_remainders(batch: pa.RecordBatch) -> Iterator[zip]:
        rows = []
        for (doc_id, offset), intervals in zip(
            _get_segment_keys(batch), to_numpy_views(batch["marks"])
        ):
            is_unresolved = np.zeros(intervals[2::3].max() - offset, bool)
            for is_match, first, stop in intervals.reshape(-1, 3).tolist():
                is_unresolved[first - offset : stop - offset] = not is_match
            remainders = (offset + find_true_runs(is_unresolved)).tolist()
            rows += [
                (doc_id, offset, start, end)
                for start, end in remainders
                if end - start >= likeness.width
            ]
        yield zip(*rows)

    range_marks, match_marks = (
        df.select(
            *_SEGMENT_KEY, F.array(F.lit(is_match), "first", "stop").alias("mark")
        )
        for is_match, df in enumerate((ranges, matches))
    )
    marks = F.flatten(F.sort_array(F.collect_set("mark"))).alias("marks")
    return map_batches(
        range_marks.union(match_marks).groupBy(*_SEGMENT_KEY).agg(marks),
        compute_remainders,
        _RANGE_SCHEMA,
    )


def _build_prefix_probes(
    unresolved: DataFrame, earliest: DataFrame, likeness: Likeness
) -> DataFrame:
    """Return the prefix (rarest) shingles of unresolved ranges, each with the range it covers."""
    key_cols = [*_SEGMENT_KEY, "origin"]
    width = likeness.width
    min_overlap = likeness.needed
    ranges = unresolved.withColumnRenamed("first", "origin")
    shingle_counts = (
        lookup_join(
            _find_range_bursts(ranges, likeness), earliest.drop("times"), ["shingle"]
        )
        .filter("source.doc_id < doc_id")
        .groupBy(*key_cols)
        .agg(F.sort_array(F.collect_set(F.struct("shingle", "holders"))).alias("held"))
    )

    def select_probes(batch: pa.RecordBatch) -> Iterator[zip]:
        rows = []
        range_keys = zip(*(batch[column].to_pylist() for column in key_cols))
        lookups = zip(
            to_numpy_views(batch["held"], "shingle"),
            to_numpy_views(batch["held"], "holders"),
        )
        for (*key, origin), shingles, (hashes, counts) in zip(
            range_keys, _unpack_shingles(batch["shingles"]), lookups
        ):
            idx = np.searchsorted(hashes, shingles, side="right") - 1
            frequencies = np.where(hashes[idx] == shingles, counts[idx], 0)
            for shingle, first, stop, min_count in select_prefix_shingles(
                shingles, frequencies, width, min_overlap
            ):
                rows += [
                    (*key, *probe)
                    for probe in zip(origin + first, origin + stop, shingle, min_count)
                ]
        yield zip(*rows)

    return map_batches(
        ranges.join(shingle_counts, key_cols),
        select_probes,
        f"{_RANGE_SCHEMA}, shingle bigint, fewest int",
    )


def _pair_up(probes: DataFrame, holders: DataFrame) -> DataFrame:
    """Pair each probe's range with earlier ranges containing its shingle at least `fewest` times."""
    return (
        lookup_join(probes, holders, ["shingle"])
        .filter("source.doc_id < doc_id AND times >= fewest")
        .groupBy(
            *_SEGMENT_KEY,
            *(F.col("source")[name].alias(f"source_{name}") for name in _SEGMENT_KEY),
        )
        .agg(
            F.min("first").alias("first"),
            F.max("stop").alias("stop"),
            F.min("source.first").alias("source_first"),
            F.max("source.stop").alias("source_stop"),
        )
    )
