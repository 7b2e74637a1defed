import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from adloom.llm import jobs
from adloom.llm.runtime import WorkerResource, get_vocabulary_path
from adloom.llm.texts import slice_by_bytes
from adloom.llm.tokenizing import count_tokens, rank_encoding, broadcast_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_BPE_PATH,
    collect_by_id,
    make_documents_df,
    table,
    text,
)

VOCABULARIES = [
    "word_bpe_49k.json",
    "byte_bpe_50k.json",
    "piece_bpe_32k.model",
    "byte_bpe_multi_50k.tiktoken",
]


def load_reference_encoder(path):
    if path.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        return lambda doc_text: tokenizer.encode(doc_text, add_special_tokens=False).ids
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    return rank_encoding(Path(path).read_bytes()).encode_ordinary


def generate_edge_case_texts():
    rng = random.Random(0)
    parts = [
        *"  \t\n\x0b\x0c\r\x1c\x85\u00a0\u0301▁'sΣİ1.😀",
        "the",
        "'ll",
        "<|endoftext|>",
        "</s>",
    ]
    return ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(500)]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_counts_match_full_text_encoding(spark, name):
    encode = load_reference_encoder(get_vocabulary_path(name))
    texts = [*EDGE_CASE_TEXTS, *generate_edge_case_texts(), text("long", 40_000)]
    actual = count_tokens(
        make_documents_df(spark, texts), get_vocabulary_path(name)
    ).collect()
    assert [(row.n_bytes, row.n_tokens) for row in actual] == [
        (len((doc_text or "").encode()), len(encode(doc_text or "")))
        for doc_text in texts
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_token_ids_are_correct_after_cache_overflow(spark, name):
    path = get_vocabulary_path(name)
    encode = load_reference_encoder(path)
    encoder = broadcast_encoder(path).get()
    encoder.memory_bytes, encoder.batch_bytes = 2000, 64
    texts = pa.array(generate_edge_case_texts())
    for batch in slice_by_bytes(texts, 1000):
        assert encoder.ids(texts[batch]).to_pylist() == list(
            map(encode, texts[batch].to_pylist())
        )


def test_encodes_full_text_when_tokenizer_merges_across_spaces(spark, tmp_path):
    config = json.loads(Path(WORD_BPE_PATH).read_text())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": " "},
        "content": "",
    }
    config["truncation"] = {"max_length": 1, "stride": 0, "strategy": "LongestFirst"}
    (path := tmp_path / "joining.json").write_text(json.dumps(config))
    assert (
        count_tokens(make_documents_df(spark, ["t h e 1"]), str(path)).first().n_tokens
        == 2
    )


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["éé", "a", "", "x" * 20, "bb", "cc", "dd"])
    bounds = [(batch.start, batch.stop) for batch in slice_by_bytes(texts, 5)]
    assert bounds == [(0, 3), (3, 4), (4, 6), (6, 7)]


def test_oversized_vocabulary_is_not_broadcast(spark):
    with pytest.raises(ValueError):
        WorkerResource(WORD_BPE_PATH, bytes, max_bytes=1000)


def test_duplicate_rows_and_empty_table(spark):
    counts_df = count_tokens(table(spark, [(None, "a b", None)] * 2), WORD_BPE_PATH)
    assert [row.n_tokens for row in counts_df.collect()] == [2, 2]
    assert count_tokens(make_documents_df(spark, []), WORD_BPE_PATH).count() == 0


def test_sample_counts(spark, sample_dir, sample_texts):
    encode = load_reference_encoder(WORD_BPE_PATH)
    actual = collect_by_id(jobs.count_document_tokens(spark, sample_dir))
    counts = {
        doc_id: len(encode(doc_text)) for doc_id, doc_text in sample_texts.items()
    }
    assert {n: row[2:] for n, row in actual.items()} == {
        n: (c, c > 2048) for n, c in counts.items()
    }
