"""Pack documents into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacities: tokens, documents and attention cost, which is the sum of squared
chunk lengths under intra-document attention. Chunks are placed longest first, each in the
tightest-fitting sequence that satisfies all three constraints.

Chunks are sorted by length and assigned round-robin to shards with balanced sizes and length
distributions, which are packed in parallel. Only chunk metadata is shuffled, and each shard leaves
about one sequence partially filled.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.prefix_sums import with_exclusive_prefix_sums
from adloom.llm.runtime import map_batches, stored_steps
from adloom.llm.texts import to_numpy_views, slice_by_bytes, sanitise_text
from adloom.llm.tokenizing import MAX_CHUNK_BYTES, broadcast_encoder
from adloom.operators.joins import lookup_join
from adloom.scratch import materialise_and_count

_CHUNK_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_CHUNK_KEY = ["doc_id", "piece", "length", "ids_crc32"]


@dataclass(frozen=True)
class BestFit:
    """Sequence capacities and the scoring rule for best-fit packing.

    `attention_share` is the attention budget as a fraction of the cost of one full-length chunk. A
    chunk that exceeds it alone gets its own sequence. `weights` apply to tokens, documents and
    attention, each normalised by its capacity. The `norm` rule minimises the weighted norm of the
    residual capacity, and `dot` minimises the weighted dot product of the residual and the demand.
    """

    max_tokens: int = 4096
    max_documents: int = 128
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if min(self.max_tokens, self.max_documents, self.attention_share) <= 0:
            raise ValueError("Every capacity must be positive.")
        if self.rule not in ("norm", "dot"):
            raise ValueError("rule must be 'norm' or 'dot'.")

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign each length a sequence and offset, in order. Ties go to the earliest sequence."""
        max_attention = max(1, int(self.attention_share * self.max_tokens**2))
        capacity = np.array([self.max_tokens, self.max_documents, max_attention])
        scale = np.array(self.weights) / capacity.astype(float) ** 2
        available = np.repeat(capacity[:, None], len(lengths), axis=1)
        sequences, offsets = np.zeros((2, len(lengths)), np.int64)
        num_sequences = 0
        for i, length in enumerate(lengths.tolist()):
            demand = np.array([length, 1, length**2])
            candidates = np.flatnonzero(available[0, :num_sequences] >= length)
            residual = available[:, candidates] - demand[:, None]
            fits = (residual >= 0).all(axis=0)
            if fits.any():
                slack = (
                    scale @ (residual * 1.0) ** 2
                    if self.rule == "norm"
                    else scale * demand @ residual
                )
                selected = candidates[np.where(fits, slack, np.inf).argmin()]
            else:
                selected = num_sequences
                num_sequences = num_sequences + 1
            sequences[i], offsets[i] = (
                selected,
                self.max_tokens - available[0, selected],
            )
            available[:, selected] -= demand
        return sequences, offsets


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_tokens: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into chunks of at most `max_tokens`.

    Returns `doc_id`, `piece`, `start`, `length`, `ids_crc32` (computed over little-endian 32-bit
    token ids) and, if `with_ids` is set, `ids`.
    """
    encoder = broadcast_encoder(tokenizer_path)

    def iter_chunks(doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        ids_with_eos = np.append(ids, eos_id).astype("<i4")
        for chunk_index, start in enumerate(range(0, len(ids_with_eos), max_tokens)):
            chunk = ids_with_eos[start : start + max_tokens]
            metadata = (doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk))
            yield (*metadata, chunk) if with_ids else metadata

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[zip]:
        for row_slice in slice_by_bytes(batch["text"], MAX_CHUNK_BYTES):
            ids = to_numpy_views(encoder.get().ids(batch["text"][row_slice]))
            chunks_by_document = map(
                iter_chunks, batch["doc_id"][row_slice].to_pylist(), ids
            )
            yield zip(*(chunk for chunks in chunks_by_document for chunk in chunks))

    texts = documents.select("doc_id", sanitise_text().alias("text"))
    return map_batches(
        texts,
        chunk_batch,
        f"{_CHUNK_SCHEMA}, ids array<int>" if with_ids else _CHUNK_SCHEMA,
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, config: BestFit = BestFit(), shard_size: int = 8192
) -> DataFrame:
    """Assign each `chunk_documents` row a `sequence_id` and a contiguous, zero-based `offset`."""

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        sequences, offsets = config.place(shard["length"].to_numpy())
        sequence_ids = sequences + shard["shard"][0].as_py() * shard_size
        assigned = shard.drop_columns(["rank", "shard"]).append_column(
            "sequence_id", [sequence_ids]
        )
        return assigned.append_column("offset", [offsets])

    # Keep batches just under MAX_CHUNK_BYTES so each is tokenized in a single call.
    with stored_steps(chunks.sparkSession, MAX_CHUNK_BYTES * 7 // 8) as persist_result:
        numbered = chunks.drop("ids").withColumn(
            "row_no", F.monotonically_increasing_id()
        )
        materialised, num_chunks = materialise_and_count(numbered, F.lit(True))
        num_shards = max(1, -(-num_chunks // shard_size))
        sort_keys = [-F.col("length"), "doc_id", "piece", "ids_crc32", "row_no"]
        ranked = with_exclusive_prefix_sums(
            materialised, [], sort_keys, rank=F.lit(1)
        ).drop("row_no")
        by_shard = ranked.withColumn("shard", F.col("rank") % num_shards).groupBy(
            "shard"
        )
        return persist_result(
            by_shard.applyInArrow(
                pack_shard, f"{_CHUNK_SCHEMA}, sequence_id bigint, offset bigint"
            )
        )


def pack_documents(
    documents: DataFrame, tokenizer_path: str, eos_id: int, config: BestFit = BestFit()
) -> DataFrame:
    """Return one row per chunk with the `chunk_documents` columns, `sequence_id` and `offset`.

    A null or empty text yields one chunk containing only `eos_id`. Only documents longer than a
    sequence are split. Every row is packed, including duplicates and rows with a null `doc_id`.
    Length ties are broken by `doc_id`, so the result is deterministic. Other columns are ignored,
    and empty input returns no rows.
    """
    return assign_chunks_to_sequences(
        chunk_documents(documents, tokenizer_path, eos_id, config.max_tokens), config
    )


def build_sequences(
    documents: DataFrame, tokenizer_path: str, eos_id: int, config: BestFit = BestFit()
) -> DataFrame:
    """Build packed sequences with `sequence_id`, `ids`, and per-chunk `doc_ids` and `offsets`.

    Texts are tokenized twice, which is cheaper than carrying token ids through the packing step.
    """
    assignments = pack_documents(documents, tokenizer_path, eos_id, config)
    chunks = chunk_documents(
        documents, tokenizer_path, eos_id, config.max_tokens, with_ids=True
    )
    joined = lookup_join(
        assignments, chunks.drop("start").dropDuplicates(_CHUNK_KEY), _CHUNK_KEY
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return joined.groupBy("sequence_id").agg(
        F.flatten(sorted_chunks["ids"]).alias("ids"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["offset"].alias("offsets"),
    )
