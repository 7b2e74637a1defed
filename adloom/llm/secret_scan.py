"""Detect secrets in text using known patterns and a characters-per-token heuristic.

A vocabulary trained on ordinary text encodes words and identifiers as a few long tokens, but needs
a token for every one or two characters of a random key. A long string with few characters per token
is therefore flagged, unless it matches a known digest or identifier format.
"""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.binding import evaluate_once
from adloom.llm.runtime import WorkerResource
from adloom.llm.spans import replace_spans
from adloom.llm.texts import map_text_batches, sanitise_text, replace_document_text
from adloom.llm.tokenizing import rank_encoding

SHAPED_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"
REDACTED = "[SECRET]"

# Known secret patterns: assignments to credential-like names, access key IDs and long hex strings.
_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile("[0-9a-f]{24,}")

# Allowlist of random-looking strings that are not secrets: MD5 and SHA hex digests, digests with an
# algorithm prefix, UUIDs, numbers and timestamps.
_DIGEST_OR_ID_PATTERN = re.compile(
    r"(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|(?:md5|sha1|sha224|sha256|sha384|sha512)-.+"
    r"|(?:[\w/-]*[_/-])?[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}/?"
    r"|[0-9tz+/_-]+",
    re.IGNORECASE,
)
# Matches the words in a path or a snake_case, kebab-case or camelCase identifier.
_IDENTIFIER_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_UNPRONOUNCEABLE_PATTERN = re.compile("[^aeiouy]{6}|^[^aeiouy]{4,}$", re.IGNORECASE)
_IDENTIFIER_WORD_FRACTION = 0.75
# Any sequence of same-case letters counts as a word unless it uses more than half the alphabet.
_MAX_WORD_LENGTH = 13


def detect_secret_spans(
    text: Column,
    ranks_path: str,
    min_length: int = 20,
    max_chars_per_token: float = 1.8,
) -> Column:
    """Return secret spans sorted by start, then kind (`SHAPED_KINDS` first, `RANDOM_KIND` last).

    A sequence of at least `min_length` base64 characters is flagged as random if other spans do not
    fully cover it and it averages fewer than `max_chars_per_token` characters per token under the
    `.tiktoken` vocabulary at `ranks_path`. Surrounding words can mask a key, as in a URL path, so
    candidates that are not flagged as a whole are also checked segment by segment.
    """
    encoding = WorkerResource(ranks_path, rank_encoding)
    candidate_pattern = re.compile(
        f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{min_length},}}"
    )
    segment_pattern = re.compile(f"[A-Za-z0-9+]{{{min_length},}}")

    def scan_batch(texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        encode = encoding.get().encode_ordinary

        def is_random(value: str) -> bool:
            if _DIGEST_OR_ID_PATTERN.fullmatch(value) or _looks_like_identifier(value):
                return False
            return len(value) < max_chars_per_token * _count_tokens(value, encode)

        return [
            _scan_text(text, candidate_pattern, segment_pattern, is_random)
            for text in texts.to_pylist()
        ]

    return map_text_batches(
        text, scan_batch, "array<struct<kind string, start int, end int>>"
    )


def find_secrets(documents: DataFrame, ranks_path: str, **thresholds) -> DataFrame:
    """Add or overwrite the `spans` column with the result of `detect_secret_spans`.

    Null and empty texts have no spans. Every row, including duplicates, is scanned independently
    and in full, in time linear in its length. No shuffle is needed. Empty input returns no rows.
    """
    return documents.withColumn(
        "spans",
        evaluate_once(detect_secret_spans(sanitise_text(), ranks_path, **thresholds)),
    )


def redact_secrets(documents: DataFrame, ranks_path: str, **thresholds) -> DataFrame:
    """Return all documents with detected secrets replaced by `REDACTED`. Null texts stay null."""
    with_spans = find_secrets(
        documents.select("text", F.struct("*").alias("row")), ranks_path, **thresholds
    )
    return replace_document_text(
        with_spans,
        replace_spans(F.col("text"), F.col("spans"), lambda _: F.lit(REDACTED)),
    )


def _scan_text(
    text: str,
    candidate_pattern: re.Pattern,
    segment_pattern: re.Pattern,
    is_random: Callable[[str], bool],
) -> list[tuple[str, int, int]]:
    spans = list(_find_pattern_spans(text))
    covered_mask = bytearray(len(text))
    for _, start, end in spans:
        covered_mask[start:end] = b"\x01" * (end - start)

    def is_new_secret(match: re.Match) -> bool:
        return 0 in covered_mask[match.start() : match.end()] and is_random(match[0])

    for candidate in candidate_pattern.finditer(text):
        if _DIGEST_OR_ID_PATTERN.fullmatch(candidate[0]):
            continue
        matches = (
            [candidate]
            if is_new_secret(candidate)
            else filter(
                is_new_secret, segment_pattern.finditer(text, *candidate.span())
            )
        )
        for match in matches:
            padding = text[match.end() : match.end() + 2]
            end = match.end() + len(padding) - len(padding.lstrip("="))
            spans.append((RANDOM_KIND, match.start(), end))
    return sorted(spans, key=lambda span: span[1])


def _find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    assignments = (
        m for m in _ASSIGNMENT_PATTERN.finditer(text) if len(m[1]) >= _MIN_VALUE_LENGTH
    )
    matches_by_kind = (
        assignments,
        _ACCESS_KEY_PATTERN.finditer(text),
        _HEX_PATTERN.finditer(text),
    )
    for kind, matches in zip(SHAPED_KINDS, matches_by_kind):
        yield from ((kind, *match.span()) for match in matches)


def _looks_like_identifier(value: str) -> bool:
    """Return whether the string is a single word or consists mostly of pronounceable words."""
    parts = _IDENTIFIER_PART_PATTERN.findall(value)
    if len(parts) < 2 and len(set(value)) <= _MAX_WORD_LENGTH:
        return True
    words = [
        p
        for p in parts
        if len(p) > 2 and p.isalpha() and not _UNPRONOUNCEABLE_PATTERN.search(p)
    ]
    return len("".join(words)) >= _IDENTIFIER_WORD_FRACTION * len("".join(parts))


def _count_tokens(
    value: str, encode: Callable[[str], list[int]], chunk_size: int = 1024
) -> int:
    """Count tokens in chunks, since BPE merging is quadratic in the length of an unsplit string."""
    return sum(
        len(encode(value[start : start + chunk_size]))
        for start in range(0, len(value), chunk_size)
    )
