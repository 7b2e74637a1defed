import random

import pytest
import xxhash

from adloom.llm import jobs
from adloom.llm.simhash_dedup import (
    drop_near_duplicates,
    build_similarity_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
    table,
    text,
    split_words,
)


def plain_simhash(one):
    words = [word.encode().lower() for word in split_words(one)]
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_groups_match_brute_force_comparison(spark, run_job):
    words = generate_words("base", 600)
    variants = [
        " ".join(generate_words("new", 4 * n) + words[4 * n :]) for n in range(25)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        text("long", 40_000),
        variants[3].upper(),
        "two words",
    ]
    simhashes = dict(enumerate(map(plain_simhash, texts)))
    edges = [
        (a, b)
        for a in simhashes
        for b in simhashes
        if (simhashes[a] ^ simhashes[b]).bit_count() <= 4
    ]
    groups = find_connected_components(simhashes, edges)
    actual = collect_by_id(
        run_job(jobs.simhash_groups, make_documents_df(spark, texts))
    )
    assert {n: row[1:] for n, row in actual.items()} == {
        n: (f"{simhashes[n]:016x}", groups[n]) for n in simhashes
    }
    assert any((simhashes[n] ^ simhashes[groups[n]]).bit_count() > 4 for n in simhashes)


@pytest.mark.parametrize("depth", [1, 2, 4])
def test_split_buckets_preserve_components_at_each_depth(spark, depth):
    rng, fingerprints = random.Random(depth), set()
    for cluster_size in [200, *[4] * 60]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            fingerprints.add((centre ^ flip_mask) - (1 << 63))
    expected_edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % (1 << 64)).bit_count() <= 4
    ]
    df = spark.createDataFrame(
        [(value,) for value in fingerprints] * 2, "fingerprint bigint"
    )
    edges = build_similarity_edges(df, 4, depth, part_size=16).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected_edges
    )


def test_deduplicates_to_one_row_per_group(spark):
    a, b, c = (text(seed, 50) for seed in "abc")
    rows = [
        (5, a, "x"),
        (3, a, None),
        (3, a, None),
        (None, a, "x"),
        (None, b, "x"),
        (3, c, "x"),
    ]
    corpus = table(spark, [*rows, (8, None, "x"), (9, "", "x")])
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    assert sorted(map(str, (row[:2] for row in deduplicated_df.collect()))) == sorted(
        map(str, [(3, a), (None, b), (3, c), (8, None)])
    )
    components = [
        row.component_id for row in find_near_duplicate_groups(corpus).collect()
    ]
    assert sorted(components, key=str) == [3, 3, 3, 3, 3, 8, 8, None]


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_rejects_hamming_distance_too_large_for_byte_blocking(spark):
    with pytest.raises(ValueError):
        build_similarity_edges(spark.range(1).toDF("fingerprint"), 8)
