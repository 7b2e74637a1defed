"""Helpers for building small test corpora. All texts, addresses and keys are synthetic."""

import random
import re

from adloom.llm.runtime import get_vocabulary_path

SCHEMA = "doc_id bigint, text string, source string"
WORD_BPE_PATH = get_vocabulary_path("word_bpe_49k.json")
BPE_RANKS_PATH = get_vocabulary_path("byte_bpe_50k.tiktoken")

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row row_key row_no copy_no copies size spans fingerprint kept key first stop length rank"
    " block weight host n_words n_tokens measures text_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "no\u00a0break\u2003or\x1cother\x85space",
    "É é İ ß ΟΔΟΣ e\u0301 \u0301x 😀😀 漢字 \ufeffmark",
    "it's  they'll\r\n<|endoftext|> a<|startoftext|>b <s> ▁ x▁ y",
    "nul\x00byte " * 3,
    "a " * 300,
    "x" * 3000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, count):
    """Generate a seeded list of pronounceable, mostly unique words."""
    rng = random.Random(seed)
    syllables = [c + v for c in "bdfklmnprst" for v in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def text(seed, count):
    return " ".join(generate_words(seed, count))


def table(spark, rows, schema=SCHEMA):
    """Create a three-partition DataFrame with extra columns named like the operators' own."""
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in schema.split()
    ]
    extra_schema = ", ".join(f"{name} string" for name in extra_columns)
    padded_rows = [(*row, *extra_columns) for row in rows]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(padded_rows, 3), f"{schema}, {extra_schema}"
    )


def make_documents_df(spark, texts):
    return table(
        spark, [(doc_id, doc_text, "web") for doc_id, doc_text in enumerate(texts)]
    )


def collect_by_id(rows, key="doc_id"):
    return {row[key]: row for row in rows.collect()}
