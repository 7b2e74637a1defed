"""Word splitting, hashing and row key helpers shared by all corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Words are delimited by ASCII whitespace only, matching `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_BYTES = 2 << 20
ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def sanitise_text(column: str = "text") -> Column:
    """Return the text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def digest(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, for use as a join or grouping key."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def row_key(*columns: str) -> Column:
    """Hash a document's text and `columns` into a key. Rows with the same key are duplicates."""
    return digest(F.concat(F.to_json(F.struct(*columns)), sanitise_text())).alias(
        "row_key"
    )


def join_documents_by_row_key(
    documents: DataFrame, join_key: Column, selected_rows: DataFrame
) -> DataFrame:
    """Join `selected_rows`, which must be unique on `row_key`, to documents as a `row` struct."""
    keyed_documents = documents.select(join_key, F.struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return (
        keyed_documents.withColumn("copy_no", row_number)
        .where("copy_no = 1")
        .join(selected_rows, "row_key")
    )


def replace_document_text(rows: DataFrame, text: Column) -> DataFrame:
    """Unpack the `row` struct with its text replaced, recomputing `n_chars` if present."""
    updated = rows.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    if "n_chars" not in updated.columns:
        return updated
    return updated.withColumn("n_chars", F.length("text").cast("bigint"))


def slice_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of `texts` totalling at most `max_bytes`. A larger text gets its own slice."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = max_bytes + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield slice(start, stop)
        start = stop


def map_text_batches(
    text: Column,
    batch_fn: Callable[[pa.Array], Any],
    result_ddl: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `batch_fn` to size-limited batches. It must return one `result_ddl` value per text."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = slice_by_bytes(texts, max_bytes)
        return pa.concat_arrays(
            [pa.array(batch_fn(texts[chunk]), arrow_type) for chunk in chunks]
        )

    return F.arrow_udf(process_batch, result_type)(text)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow string array to a list of UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).to_pylist()


def hash_values(values: Iterable[bytes], seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value."""
    return np.fromiter(map(xxhash.xxh64_intdigest, values, repeat(seed)), np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def find_word_offsets(text: bytes) -> np.ndarray:
    """Return the start and end byte offsets of the words as a two-row array."""
    raw = np.frombuffer(text, np.uint8)
    in_word = (raw != 0x20) & ((raw < 0x09) | (raw > 0x0D))
    return (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, in order, and the word count of each text.

    To avoid creating a Python object per word, words are read in 8-byte chunks. Each chunk is mixed
    with its distance from the end of the word, and the results are summed per word.
    """
    joined = b" ".join([*texts, b" " * 8])
    starts, ends = find_word_offsets(joined)
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    n_chunks = (ends - starts + 7) >> 3
    first_chunk_indices = np.cumsum(n_chunks) - n_chunks
    offsets = np.repeat(starts - 8 * first_chunk_indices, n_chunks) + np.arange(
        0, 8 * n_chunks.sum(), 8
    )
    bytes_left = (np.repeat(ends, n_chunks) - offsets).view(np.uint64)
    values = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)[offsets]
    values <<= 64 - 8 * np.minimum(bytes_left, 8)
    values += bytes_left * ROLLING_HASH_BASE
    return np.add.reduceat(mix_bits(values), first_chunk_indices), np.diff(
        np.searchsorted(starts, text_starts)
    )


def hash_shingles(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return each text's shingle hashes. Texts with fewer than `shingle_words` words have none."""
    word_hashes, n_words = hash_words(texts)
    shingle_hashes = word_hashes[: max(len(word_hashes) - shingle_words + 1, 0)].copy()
    for offset in range(1, shingle_words):
        shingle_hashes *= ROLLING_HASH_BASE
        shingle_hashes += word_hashes[offset : offset + len(shingle_hashes)]
    shingle_hashes = mix_bits(shingle_hashes)
    starts = np.cumsum(n_words) - n_words
    counts = np.maximum(n_words - shingle_words + 1, 0)
    return [
        shingle_hashes[start : start + count] for start, count in zip(starts, counts)
    ]


def to_numpy_views(column: pa.ListArray, field: str | None = None) -> list[np.ndarray]:
    """Return a NumPy view of each list in an Arrow column, selecting `field` for struct elements."""
    values = column.flatten() if field is None else column.flatten().field(field)
    return np.split(values.to_numpy(), np.cumsum(column.value_lengths().to_numpy()))[
        :-1
    ]
