"""Compute token counts and token IDs for full texts in size-limited batches.

Texts are split into segments at safe boundaries, which the tokenizer never merges across, so
encoding the segments gives exactly the same tokens as encoding the full text. Only segments missing
from the worker's cache are encoded, in batches balanced by byte size. No special tokens, truncation
or padding are applied.
"""

import base64
import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.runtime import WorkerResource
from adloom.llm.texts import map_text_batches, slice_by_bytes, sanitise_text

MAX_CHUNK_BYTES = 16 << 20

# Pre-tokenization patterns for byte-level vocabularies and those with end-of-word markers.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_END_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Safe split boundaries. SentencePiece encodes a space as U+2581 and prepends one to every text.
_BEFORE_LONE_SPACE = r"(?<=\S)(?= \S)"
_LONE_SPACE = r"(?<=[^\s▁]) (?=[^\s▁])"
_NEVER_MATCH = r"(?!)"

# Normalisers that do not depend on context across whitespace.
_WORD_LEVEL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

Splitter = Callable[[pa.Array], pa.ListArray]


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or overwrite the `n_bytes` and `n_tokens` columns.

    The tokenizer is a `.json` (tokenizers), `.model` (sentencepiece) or `.tiktoken` file. The UDF
    returns only counts, and no shuffle is needed. Null and empty texts count as 0. A text with no
    safe boundary is encoded as one segment. Duplicate rows are kept; empty input returns no rows.
    """
    encoder = broadcast_encoder(tokenizer_path)
    n_tokens = map_text_batches(
        sanitise_text(),
        lambda batch: encoder.get().lengths(batch),
        "bigint",
        MAX_CHUNK_BYTES,
    )
    return documents.withColumns(
        {
            "n_bytes": F.octet_length(sanitise_text()).cast("bigint"),
            "n_tokens": n_tokens,
        }
    )


class CachingEncoder:
    """A tokenizer that caches the token IDs of encoded segments, up to `memory_bytes`."""

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        split: Splitter,
        batch_bytes: int = 2 << 10,
        memory_bytes: int = 64 << 20,
    ):
        self._encode, self._split = encode, split
        self.batch_bytes = batch_bytes
        self.memory_bytes = memory_bytes
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return self.ids(texts).value_lengths().to_numpy()

    def ids(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token IDs of each text."""
        segments_by_text = self._split(texts)
        segments = segments_by_text.flatten().cast(pa.string())
        id_chunks = [
            self._look_up(segments[chunk])
            for chunk in slice_by_bytes(segments, MAX_CHUNK_BYTES)
        ]
        ids_by_segment = pa.concat_arrays([self._ids[:0], *id_chunks])
        return pa.LargeListArray.from_arrays(
            ids_by_segment.offsets.take(segments_by_text.offsets), ids_by_segment.values
        )

    def _look_up(self, segments: pa.Array) -> pa.ListArray:
        while self._pieces.nbytes + self._ids.nbytes > self.memory_bytes:
            # Evict the newer half, since the earliest segments tend to be the most frequent.
            midpoint = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:midpoint], self._ids[:midpoint]
        dict_encoded = segments.dictionary_encode()
        # Build the hash table from this batch's segments so that it does not grow with the cache.
        dict_indices = (
            pc.index_in(self._pieces, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        pa.default_memory_pool().release_unused()
        encoded_batches = [
            pa.array(self._encode(cache_misses[batch].to_pylist()), self._ids.type)
            for batch in slice_by_bytes(cache_misses, self.batch_bytes)
        ]
        self._pieces = pa.concat_arrays([self._pieces, cache_misses])
        self._ids = pa.concat_arrays([self._ids, *encoded_batches])
        return self._ids.take(cache_indices).take(dict_encoded.indices)


def broadcast_encoder(path: str) -> WorkerResource:
    """Return a worker resource that loads a tokenizer file as a `CachingEncoder` inside tasks."""
    loaders = {
        ".json": _load_huggingface_encoder,
        ".model": _load_sentencepiece_encoder,
        ".tiktoken": _load_tiktoken_encoder,
    }
    if Path(path).suffix not in loaders:
        raise ValueError(f"{path} must end in one of {', '.join(loaders)}.")
    return WorkerResource(path, loaders[Path(path).suffix])


def rank_encoding(content: bytes) -> tiktoken.Encoding:
    """Build a byte-level encoding from the contents of a `.tiktoken` rank file."""
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    return tiktoken.Encoding(
        "ranks", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )


def _load_tiktoken_encoder(content: bytes) -> CachingEncoder:
    encode = rank_encoding(content).encode_ordinary
    return CachingEncoder(
        lambda texts: list(map(encode, texts)),
        _build_regex_splitter(_BEFORE_LONE_SPACE),
    )


def _load_sentencepiece_encoder(content: bytes) -> CachingEncoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    has_multiword_pieces = any("▁" in piece.lstrip("▁") for piece in pieces)
    adds_prefix_space = model.encode("a b") == model.encode("a") + model.encode("b")
    boundary_pattern = (
        _LONE_SPACE if adds_prefix_space and not has_multiword_pieces else _NEVER_MATCH
    )
    return CachingEncoder(
        lambda texts: model.encode(texts, num_threads=1),
        _build_regex_splitter(boundary_pattern),
    )


def _load_huggingface_encoder(content: bytes) -> CachingEncoder:
    # Each task has one core, but by default the library starts a thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return CachingEncoder(encode, _build_huggingface_splitter(json.loads(content)))


def _build_huggingface_splitter(config: dict) -> Splitter:
    """Return the finest splitter known to be safe for the tokenizer config, or a no-op splitter."""
    normaliser = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normaliser_steps = normaliser.get("normalizers", [normaliser]) if normaliser else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    added_tokens_match_whitespace = any(
        token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
        for token in config["added_tokens"]
    )
    if added_tokens_match_whitespace or any(
        step.get("type") != "ByteLevel" for step in remaining_steps
    ):
        return _build_regex_splitter(_NEVER_MATCH)
    drops_whitespace = first_step.get("type") in (
        "Whitespace",
        "WhitespaceSplit",
    ) or first_step == {
        "type": "Split",
        "pattern": {"Regex": WORD_END_SPLIT},
        "behavior": "Removed",
        "invert": True,
    }
    if drops_whitespace and all(
        step in _WORD_LEVEL_NORMALISERS for step in normaliser_steps
    ):
        return pc.ascii_split_whitespace
    is_byte_level = first_step.get("type") == "ByteLevel" and first_step.get(
        "use_regex", True
    )
    return _build_regex_splitter(
        _BEFORE_LONE_SPACE if is_byte_level and not normaliser_steps else _NEVER_MATCH
    )


def _build_regex_splitter(boundary_pattern: str) -> Splitter:
    split = re.compile(boundary_pattern).split
    return lambda texts: pa.array(map(split, texts.to_pylist()), pa.list_(pa.string()))
