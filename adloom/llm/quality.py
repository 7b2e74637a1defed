"""Repetition-based quality filters: measure how much of a text is duplicate lines and n-grams.

Word n-grams are compared by rolling hash, vectorised over a batch of texts. An n-gram can repeat
only if its first n - 1 words do, so each pass extends only the repeated (n - 1)-grams.
"""

from collections.abc import Iterator, Mapping
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.binding import evaluate_once
from adloom.llm.texts import (
    ROLLING_HASH_BASE,
    map_text_batches,
    mix_bits,
    sanitise_text,
    to_utf8_bytes,
    find_word_offsets,
    hash_words,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Maximum value of each metric, as a fraction of the text's word characters. The thresholds are from
# Rae et al. (2021), except for dup_3gram and dup_4gram, which catch short repeated phrases.
MAX_REPETITION_FRACTIONS = {
    "dup_line_chars": 0.20,
    "top_2gram_chars": 0.20,
    "top_3gram_chars": 0.18,
    "top_4gram_chars": 0.16,
    "dup_3gram_chars": 0.60,
    "dup_4gram_chars": 0.50,
    "dup_5gram_chars": 0.15,
    "dup_6gram_chars": 0.14,
    "dup_7gram_chars": 0.13,
    "dup_8gram_chars": 0.12,
    "dup_9gram_chars": 0.11,
    "dup_10gram_chars": 0.10,
}
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    *MAX_REPETITION_FRACTIONS,
)
_MAX_NGRAM_SIZE = 10


def compute_repetition_metrics(text: Column) -> Column:
    """Return a struct of `QUALITY_METRICS`. Character counts are code points within words.

    `n_dup_lines` and `dup_line_chars` cover non-blank lines that duplicate an earlier line.
    `dup_Ngram_chars` covers n-grams after their first occurrence. `top_Ngram_chars` covers all
    occurrences of the most frequent repeated n-gram, with ties broken by greatest coverage.
    `n_repeat_words` counts the words in 8-grams that occur at least twice, including the first
    occurrence. Words in overlapping n-grams are counted once.
    """
    return map_text_batches(
        text,
        _compute_batch_metrics,
        ", ".join(f"{name} bigint" for name in QUALITY_METRICS),
    )


def score_documents(
    documents: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_fractions: Mapping[str, float] = MAX_REPETITION_FRACTIONS,
    tolerated_chars: int = 60,
) -> DataFrame:
    """Return each document as a `row` struct with its `QUALITY_METRICS`, `base_failed` and `kept`.

    `base_failed` is true if the text has fewer than `min_words` words or more than
    `max_repeat_percent` percent of them are repeated. Otherwise the document is kept unless a
    metric exceeds both its `max_fractions` threshold and `tolerated_chars`, which allows a short
    text to repeat a sentence. A metric exactly at its threshold passes.

    Null and empty texts score 0 and fail. Each row, including duplicates, is scored independently
    on its full text, and empty input returns an empty result. Only `text` is read, so other column
    names cannot conflict.
    """
    with_metrics = documents.select(
        F.struct("*").alias("row"),
        evaluate_once(compute_repetition_metrics(sanitise_text())).alias("measures"),
    ).select("row", "measures.*")
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    violations = (
        F.col(name) > F.greatest(fraction * F.col("word_chars"), F.lit(tolerated_chars))
        for name, fraction in max_fractions.items()
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~reduce(or_, violations, base_failed)}
    )


def drop_low_quality(documents: DataFrame, **thresholds) -> DataFrame:
    """Return, unmodified, the documents that pass `score_documents` with the given `thresholds`."""
    return score_documents(documents, **thresholds).filter("kept").select("row.*")


def _compute_batch_metrics(batch: pa.Array) -> pa.Array:
    texts = to_utf8_bytes(batch)
    word_hashes, n_words = hash_words(texts)
    text_idx = np.repeat(np.arange(len(texts)), n_words)
    word_lengths = _compute_word_lengths(b" ".join(texts))
    char_offsets = np.concatenate([[0], np.cumsum(word_lengths)])

    def sum_by_text(positions: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx[positions], weights, len(texts))

    metrics = {
        "n_words": n_words,
        "word_chars": np.bincount(text_idx, word_lengths, len(texts)),
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
    }
    metrics["n_dup_lines"], metrics["dup_line_chars"] = zip(
        *map(_count_duplicate_lines, texts)
    )
    for n, starts, is_first in _find_repeated_ngrams(word_hashes, n_words):
        dup_starts = np.sort(starts[~is_first])
        dup_chars = (
            char_offsets[dup_starts + _count_non_overlapping_words(dup_starts, n)]
            - char_offsets[dup_starts]
        )
        metrics[f"dup_{n}gram_chars"] = sum_by_text(dup_starts, dup_chars)
        if n == REPEAT_WINDOW:
            all_starts = np.sort(starts)
            metrics["n_repeat_words"] = sum_by_text(
                all_starts, _count_non_overlapping_words(all_starts, n)
            )
        if f"top_{n}gram_chars" in QUALITY_METRICS:
            metrics[f"top_{n}gram_chars"] = sum_by_text(
                *_find_top_ngrams(starts, is_first, n, text_idx, char_offsets)
            )
    return pa.StructArray.from_arrays(
        [np.array(metrics[m], np.int64) for m in QUALITY_METRICS], QUALITY_METRICS
    )


def _find_repeated_ngrams(
    word_hashes: np.ndarray, n_words: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield n, the offsets of repeated n-grams grouped by n-gram, and a first-occurrence mask."""
    starts = np.arange(len(word_hashes))
    remaining_words = np.repeat(np.cumsum(n_words), n_words) - starts
    ngram_hashes = word_hashes + np.repeat(
        mix_bits(np.arange(len(n_words), dtype=np.uint64)), n_words
    )
    for n in range(2, _MAX_NGRAM_SIZE + 1):
        in_bounds = remaining_words[starts] >= n
        starts = starts[in_bounds]
        ngram_hashes = (
            ngram_hashes[in_bounds] * ROLLING_HASH_BASE + word_hashes[starts + n - 1]
        )
        _, ngram_ids, counts = np.unique(
            ngram_hashes, return_inverse=True, return_counts=True
        )
        repeated = np.flatnonzero(counts[ngram_ids] > 1)
        order = repeated[np.lexsort((starts[repeated], ngram_ids[repeated]))]
        starts = starts[order]
        ngram_hashes = ngram_hashes[order]
        yield n, starts, np.diff(ngram_ids[order], prepend=-1) != 0


def _count_non_overlapping_words(starts: np.ndarray, n: int) -> np.ndarray:
    """Count the words in each n-gram that do not overlap the next n-gram."""
    return np.minimum(np.diff(starts, append=starts[-1:] + n), n)


def _find_top_ngrams(
    starts: np.ndarray,
    is_first: np.ndarray,
    n: int,
    text_idx: np.ndarray,
    char_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first offset and character coverage of each text's most repeated n-gram."""
    ngram_ids = np.cumsum(is_first) - 1
    covered_words = np.where(
        np.roll(is_first, -1), n, _count_non_overlapping_words(starts, n)
    )
    covered_chars = np.bincount(
        ngram_ids, char_offsets[starts + covered_words] - char_offsets[starts]
    )
    first_starts = starts[is_first]
    ranked_ids = np.lexsort(
        (-covered_chars, -np.bincount(ngram_ids), text_idx[first_starts])
    )
    top_ids = ranked_ids[np.diff(text_idx[first_starts[ranked_ids]], prepend=-1) != 0]
    return first_starts[top_ids], covered_chars[top_ids]


def _compute_word_lengths(text: bytes) -> np.ndarray:
    """Return each word's length in code points: its byte count minus UTF-8 continuation bytes."""
    raw_bytes = np.frombuffer(text, np.uint8)
    starts, ends = find_word_offsets(text)
    continuation_word_idx = np.searchsorted(
        ends, np.flatnonzero(raw_bytes & 0xC0 == 0x80)
    )
    return ends - starts - np.bincount(continuation_word_idx, minlength=len(ends))


def _count_duplicate_lines(text: bytes) -> tuple[int, int]:
    seen, n_lines, n_chars = set(), 0, 0
    for line in text.split(b"\n"):
        if line in seen and (words := line.split()):
            n_lines += 1
            n_chars += len(b"".join(words).decode())
        seen.add(line)
    return n_lines, n_chars
