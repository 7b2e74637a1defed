import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adloom.llm import jobs, passages
from adloom.llm.compact_windows import build_compact_windows
from adloom.llm.passages import Likeness, find_repeated_passages, remove_passages
from adloom.llm.texts import mix_bits
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    table,
    text,
    split_words,
)


def collect_repeated_spans(spark, word_lists, likeness=Likeness()):
    corpus_df = make_documents_df(spark, [" ".join(words) for words in word_lists])
    return sorted(
        tuple(row) for row in find_repeated_passages(corpus_df, likeness).collect()
    )


def bags(words):
    shingles = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    return [Counter(shingles[i : i + 46]) for i in range(len(shingles) - 45)]


def is_similar(a, b):
    return (a & b).total() >= 0.8 * (a | b).total()


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 30), max_size=40), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_windows_cover_each_subsequence_once_with_its_minhash(values, width):
    hashed_texts = [mix_bits(np.array(doc_values, np.uint64)) for doc_values in values]
    multiplier = mix_bits(np.ones(1, np.uint64)) | 1
    windows = build_compact_windows(hashed_texts, width, 1)
    actual = [
        (text_index, start, key)
        for text_index, key, first, stop in zip(
            *windows._replace(key=windows.key.view(np.uint64))
        )
        for start in range(first, stop)
    ]
    assert sorted(actual) == [
        (text_index, start, (hashes[start : start + width] * multiplier).min())
        for text_index, hashes in enumerate(hashed_texts)
        for start in range(len(hashes) - width + 1)
    ]


def test_text_of_identical_shingles_has_one_window():
    assert len(build_compact_windows([np.ones(100_000, np.uint64)], 46, 1).key) == 1


def test_finds_exact_and_near_duplicate_passages_and_ignores_short_ones(spark):
    passage = generate_words("passage", 80)
    short_passage = generate_words("short", 40)
    edited_passage = [*passage[:40], "changed", *passage[41:]]
    actual = collect_repeated_spans(
        spark,
        [
            generate_words(0, 30) + passage + generate_words(1, 20) + short_passage,
            generate_words(2, 100) + passage + generate_words(3, 10),
            edited_passage + generate_words(4, 50),
            generate_words(5, 60) + short_passage + generate_words(6, 60),
            generate_words(7, 5) + passage[10:60],
        ],
    )
    assert [row[:6] for row in actual] == [
        (1, 100, 180, 0, 30, 110),
        (2, 0, 80, 0, 30, 110),
        (4, 5, 55, 0, 40, 90),
    ]
    assert [row[6] for row in actual] == [1, pytest.approx(41 / 51), 1]


def test_finds_source_despite_earlier_partial_matches(spark):
    passage = generate_words("passage", 50)
    fragments = [
        [
            word
            for i in range(start, 46, 9)
            for word in (*passage[i : i + 5], f"gap{start}")
        ]
        + generate_words(start, 40)
        for start in range(9)
    ]
    actual = collect_repeated_spans(spark, [*fragments, *fragments, passage, passage])
    assert (19, 0, 50, 18, 0, 50, 1.0) in actual
    assert not [row for row in actual if row[0] == 18]


def test_repeated_passages_match_brute_force(spark):
    rng, corpus = random.Random(4), []
    for doc_id in range(14):
        words = generate_words(doc_id, 20)
        for source in rng.sample(corpus, min(len(corpus), 2)):
            start = rng.randrange(len(source))
            for word in source[start : start + rng.randint(30, 90)]:
                words += rng.choices(
                    [[word], [], [word, "extra"], ["other"]], [150, 1, 1, 1]
                )[0]
        corpus.append(words + generate_words(f"end{doc_id}", 45))
    bags_by_doc = list(map(bags, corpus))
    actual = collect_repeated_spans(
        spark, corpus, Likeness(hashes=16, min_collisions=4)
    )
    assert len(actual) > 3
    for doc_id, start, end, source, src_start, src_end, _ in actual:
        doc_bags, src_bags = (
            bags_by_doc[doc_id][max(start - 5, 0) : end - 44],
            bags_by_doc[source][max(src_start - 5, 0) :],
        )
        assert source < doc_id and any(
            is_similar(a, b) for a in doc_bags for b in src_bags[: src_end - src_start]
        )
    for doc_id, doc_bags in enumerate(bags_by_doc):
        reported_spans = [(row[1], row[2]) for row in actual if row[0] == doc_id]
        for offset, bag in enumerate(doc_bags):
            if not any(
                offset < end and start < offset + 50 for start, end in reported_spans
            ):
                assert not any(
                    is_similar(bag, b)
                    for earlier_bags in bags_by_doc[:doc_id]
                    for b in earlier_bags
                )


def test_candidate_pairs_scale_linearly_with_duplicates(spark, monkeypatch):
    pair_counts = []
    original_verify = passages._verify

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(passages, "_verify", verify_spy)
    passage = generate_words("passage", 60)
    notice = generate_words("notice", 40)
    corpus = [
        generate_words(n, 30)
        + (passage if n % 2 else notice)
        + generate_words(~n / 2, 30)
        for n in range(600)
    ]
    actual = collect_repeated_spans(spark, corpus)
    assert [(row[0], row[3]) for row in actual] == [(n, 1) for n in range(3, 600, 2)]
    assert sum(pair_counts) < 2 * len(corpus)


def test_repetitive_texts_are_matched_without_join_explosion(spark, monkeypatch):
    join_row_counts = []
    original_pair_up = passages._pair_up

    def pair_up_spy(probes_df, postings_df):
        join_row_counts.append(probes_df.join(postings_df, "shingle").count())
        return original_pair_up(probes_df, postings_df)

    monkeypatch.setattr(passages, "_pair_up", pair_up_spy)
    near_misses = [["a"] * 44 + generate_words(n, 6) for n in range(25)] * 2
    corpus = [
        *near_misses,
        *(generate_words(n, 3) + ["a"] * 2000 for n in range(50, 80)),
    ]
    # When all hashes must collide, one key first seen in a near miss is enough to mask the source.
    strict_config = Likeness(min_collisions=8)
    actual = {
        row[:4]
        for row in collect_repeated_spans(spark, corpus, strict_config)
        if row[0] >= 50
    }
    assert actual == {(n, 3, 2003, 50) for n in range(51, 80)}
    assert 0 < sum(join_row_counts) < 10 * len(corpus)


def test_handles_edge_case_rows(spark):
    long_text = text("long", 60_000)
    other_text = text("other", 70)
    rows = [(n, doc_text, None) for n, doc_text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, long_text, ""),
        (21, long_text, ""),
        (22, "a " * 200, ""),
        (None, long_text, ""),
    ]
    rows += [
        (23, other_text, ""),
        (23, other_text, ""),
        (-5, f"{text(1, 60)} {text(1, 60)}", ""),
    ]
    actual = find_repeated_passages(table(spark, rows)).collect()
    assert sorted(row[:4] for row in actual) == [(21, 0, 60_000, 20), (22, 0, 200, 9)]


def test_empty_table(spark):
    corpus_df = make_documents_df(spark, [])
    assert remove_passages(corpus_df, find_repeated_passages(corpus_df)).count() == 0


def test_removes_only_specified_spans(spark):
    rows = [
        (1, " a b\n c d e  f g", ""),
        (2, None, ""),
        (None, "x", ""),
        (3, "p q", ""),
    ]
    corpus_df = table(spark, rows + rows[:1])
    spans = [(1, 1, 3), (1, 2, 4), (1, 6, 7), (3, 0, 2)]
    schema = "doc_id long, start_word int, end_word int"
    result_df = remove_passages(corpus_df, spark.createDataFrame(spans, schema))
    assert result_df.columns == corpus_df.columns
    assert Counter(row[:2] for row in result_df.collect()) == Counter(
        [(1, " a e  f "), (2, None), (None, "x"), (3, "")]
    )


def test_every_exact_repeat_in_sample_overlaps_a_reported_span(
    spark, sample_dir, sample_texts
):
    reported_positions = defaultdict(set)
    first_doc_by_hash = {}
    for row in jobs.build_repeated_passages_report(spark, sample_dir).collect():
        reported_positions[row.doc_id].update(range(row.start_word, row.end_word))
    assert 0 < len(reported_positions) < len(sample_texts) / 4
    for doc_id, words in sorted(
        (n, split_words(doc_text)) for n, doc_text in sample_texts.items()
    ):
        for start in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                < doc_id
            ):
                assert not reported_positions[doc_id].isdisjoint(
                    range(start, start + 50)
                )
