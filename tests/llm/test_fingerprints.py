import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adloom.llm.fingerprints import (
    as_hex,
    count_neighbours,
    fingerprint,
    hamming_similarity,
    search,
)
from adloom.llm.texts import mix_bits, hash_shingles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    table,
    text,
    split_words,
)

SCHEMA = "fingerprint struct<high bigint, low bigint>"


def plain_fingerprint(one):
    words = [word.encode().lower() for word in split_words(one)]
    term_counts = Counter(
        hash_shingles([b" ".join(words)], min(2, len(words)) or 1)[0].tolist()
    )
    low_halves = mix_bits(~np.array(list(term_counts), np.uint64)).tolist()
    weighted_hashes = [
        (term << 64 | low, term_counts[term].bit_length())
        for term, low in zip(term_counts, low_halves)
    ]
    bit_sums = [
        sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) for bit in range(128)
    ]
    return (
        f"{sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0):032x}"
    )


def hamming_distance(a, b):
    return sum(((x ^ y) % (1 << 64)).bit_count() for x, y in zip(a, b))


@pytest.fixture(scope="module")
def clusters():
    rng, fingerprints = random.Random(1), []
    for size in [120, *[4] * 30]:
        centre = rng.getrandbits(128)
        for _ in range(size):
            value = centre ^ sum(
                1 << bit for bit in rng.sample(range(128), rng.randint(0, 5))
            )
            fingerprints.append(
                tuple(half - (1 << 63) for half in divmod(value, 1 << 64))
            )
    return fingerprints


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        text(1, 200),
        "go on " * 9 + text(2, 10),
        text("long", 20_000),
    ]
    actual = (
        make_documents_df(spark, texts)
        .select(as_hex(fingerprint(F.col("text"))))
        .collect()
    )
    assert [row[0] for row in actual] == list(map(plain_fingerprint, texts))
    assert actual[0][0] == "0" * 32


def test_similarity_decreases_as_more_text_is_replaced(spark):
    words = generate_words(0, 1000)
    edited_texts = [
        " ".join(generate_words(1, n) + words[n:]) for n in (0, 20, 400, 1000)
    ]
    original = fingerprint(F.lit(" ".join(words)))
    scores_df = make_documents_df(spark, edited_texts).select(
        hamming_similarity(fingerprint(F.col("text")), original)
    )
    identical, near_duplicate, partial_match, unrelated = (
        row[0] for row in scores_df.collect()
    )
    assert 1 == identical > near_duplicate > 0.9 > partial_match > unrelated > 0.35


@pytest.mark.parametrize("radius, key_blocks", [(6, 2), (0, 1), (4, 3)])
def test_neighbour_counts_match_brute_force(spark, clusters, radius, key_blocks):
    fingerprints_df = table(spark, [(value,) for value in [*clusters, None]], SCHEMA)
    actual = count_neighbours(
        fingerprints_df, radius, key_blocks, part_size=16
    ).collect()
    assert {tuple(row.fingerprint): row.n_neighbours for row in actual} == {
        a: sum(hamming_distance(a, b) <= radius for b in clusters) - 1 for a in clusters
    }


def test_search_returns_all_matches_within_radius(spark, clusters):
    queries_df, corpus_df = (
        table(spark, [(value,) for value in [*values, None]], SCHEMA)
        for values in (clusters[::7], clusters)
    )
    actual = [
        (tuple(a), tuple(b), distance)
        for a, b, distance in search(queries_df, corpus_df).collect()
    ]
    pairs = {(a, b, hamming_distance(a, b)) for a in clusters[::7] for b in clusters}
    assert sorted(actual) == sorted(pair for pair in pairs if pair[2] <= 6)


def test_empty_table(spark):
    fingerprints_df = make_documents_df(spark, []).select(
        fingerprint(F.col("text")).alias("fingerprint")
    )
    assert (
        count_neighbours(fingerprints_df).count()
        == search(fingerprints_df, fingerprints_df).count()
        == 0
    )
