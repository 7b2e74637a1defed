from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from adloom.llm.runtime import map_groups
from adloom.llm.texts import hash_shingles, hash_words
from tests import support

TEXT_FRAGMENTS = st.sampled_from(
    [b" ", b"\t\n", b"\x00", b"\x1c", b"a", b"abcdefgh", "é".encode()]
)
TEXTS = st.lists(st.lists(TEXT_FRAGMENTS, max_size=30).map(b"".join), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, length):
    pairs = set()
    for text, hashes in zip(texts, hash_shingles(texts, length), strict=True):
        shingles = zip(*(text.split()[offset:] for offset in range(length)))
        pairs.update(zip(shingles, hashes.tolist(), strict=True))
        assert hashes.tolist() == hash_shingles([text], length)[0].tolist()
    assert (
        len(pairs)
        == len({words for words, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_word_hash_depends_on_every_byte():
    words = {
        b"x" * prefix_length + bytes([byte]) + b"x" * suffix_length
        for prefix_length in range(26)
        for suffix_length in range(26)
        for byte in (0, 1, 0x78, 0x79, 0xF8)
    }
    hashes, n_words = hash_words([b" ".join(words)])
    assert len(set(hashes.tolist())) == n_words[0] == len(words)


def test_map_groups_handles_groups_spanning_arrow_batches(spark):
    df = spark.range(500).selectExpr("id", "int(id % 3) AS a", "id * id % 7 AS b")
    expected = defaultdict(list)
    for row in df.collect():
        expected[row.a, row.b].append(row.id)
    schema = "a int, b bigint, ids array<bigint>"
    result_df = map_groups(df, ["a", "b"], lambda ids: [(sorted(ids[:, 0]),)], schema)
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert sorted(result_df.collect()) == sorted(
            (*key, ids) for key, ids in expected.items()
        )
