import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adloom.llm import jobs
from adloom.llm.packing import (
    BestFit,
    build_sequences,
    chunk_documents,
    assign_chunks_to_sequences,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_BPE_PATH,
    make_documents_df,
    table,
    text,
)


def compute_expected_chunks(rows, max_length):
    tokenizer = Tokenizer.from_file(WORD_BPE_PATH)
    for doc_id, doc_text, *_ in rows:
        ids = [*tokenizer.encode(doc_text or "", add_special_tokens=False).ids, 1]
        yield from (
            (doc_id, start, ids[start : start + max_length])
            for start in range(0, len(ids), max_length)
        )


def assert_packed(actual, input_rows, max_length):
    """Validate chunk contents, offsets and sequence lengths, and return the sequence count."""
    assert Counter(row[:5] for row in actual) == Counter(
        (
            doc_id,
            start // max_length,
            start,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )
        for doc_id, start, ids in compute_expected_chunks(input_rows, max_length)
    )
    sequence_lengths = Counter()
    for row in sorted(actual, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= max_length
    return len(sequence_lengths)


@pytest.fixture(scope="module")
def odd_rows():
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64]
    texts += [*(text(n, n % 25) for n in range(300)), text(0, 9000)]
    rows = [(n, doc_text, None) for n, doc_text in enumerate(texts)]
    return [*rows, *[rows[30]] * 40, (None, "no id", None), (30, "same id", None)]


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=40), st.sampled_from(["norm", "dot"]))
def test_chunks_are_assigned_to_best_fit_sequence_within_all_capacities(lengths, rule):
    config = BestFit(16, 4, attention_share=0.5, weights=(1, 0.5, 0.25), rule=rule)
    capacities = (16, 4, 128)
    sizes_by_sequence = defaultdict(list)

    def compute_utilisation(sizes):
        used = sum(sizes), len(sizes), sum(size**2 for size in sizes)
        return np.array(used) / capacities

    for length, sequence_id, offset in zip(
        lengths, *config.place(np.array(lengths, int))
    ):
        residuals = {
            n: 1 - compute_utilisation([*sizes, length])
            for n, sizes in sizes_by_sequence.items()
        }
        slack = {
            n: (config.weights * residual)
            @ (residual if rule == "norm" else compute_utilisation([length]))
            for n, residual in residuals.items()
            if residual.min() >= 0
        }
        assert sequence_id == min(slack, key=slack.get, default=len(sizes_by_sequence))
        assert offset == sum(sizes_by_sequence[sequence_id])
        sizes_by_sequence[sequence_id].append(length)


def test_sharded_packing_of_edge_cases_is_independent_of_row_order(spark, odd_rows):
    chunks_df = chunk_documents(table(spark, odd_rows), WORD_BPE_PATH, 1, 64)
    baseline, repartitioned = (
        assign_chunks_to_sequences(df, BestFit(64), shard_size=100).collect()
        for df in (chunks_df, chunks_df.repartition(5))
    )
    assert (
        assert_packed(baseline, odd_rows, 64)
        < 1.06 * sum(row.length for row in baseline) / 64
    )
    assert Counter(baseline) == Counter(repartitioned)


def test_sequences_preserve_all_document_chunks(spark, odd_rows):
    actual = Counter()
    for row in build_sequences(
        table(spark, odd_rows), WORD_BPE_PATH, 1, BestFit(64, 3)
    ).collect():
        assert len(row.ids) <= 64 and len(row.doc_ids) <= 3
        ends = [*row.offsets[1:], None]
        actual.update(
            (doc_id, *row.ids[start:end])
            for doc_id, start, end in zip(row.doc_ids, row.offsets, ends)
        )
    assert actual == Counter(
        (doc_id, *ids) for doc_id, _, ids in compute_expected_chunks(odd_rows, 64)
    )


def test_sample_sequence_count_is_near_optimal(spark, sample_dir, sample_texts):
    actual = jobs.build_packing_layout(spark, sample_dir).collect()
    min_sequences = -(-sum(row.length for row in actual) // 4096)
    assert assert_packed(actual, sample_texts.items(), 4096) <= min_sequences + 1


def test_empty_table(spark):
    assert build_sequences(make_documents_df(spark, []), WORD_BPE_PATH, 1).count() == 0
