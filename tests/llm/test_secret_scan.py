"""All keys, passwords and digests in these tests are synthetic."""

import base64
import hashlib
import random
import re
import string
import uuid

from adloom.llm import jobs
from adloom.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    BPE_RANKS_PATH,
    collect_by_id,
    make_documents_df,
    table,
)

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
RULES = {
    "assign": (
        rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def plain_spans(one):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, one or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def generate_random_key(seed, size=24):
    return base64.b64encode(random.Random(seed).randbytes(size)).decode()


def test_known_patterns_match_reference_regexes(spark, run_job):
    rng = random.Random(0)
    parts = [
        *" \"':=😀\n",
        "token",
        "API_key",
        "paſſwd",
        "to\u212aen",
        "AKIA",
        "0" * 8,
        "abcdef12",
    ]
    fuzz_texts = ["".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(500)]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "token=token = abcdefgh",
        "f" * 500_000,
        "token" + " " * 500_000,
    ]
    actual = collect_by_id(run_job(jobs.secret_report, make_documents_df(spark, texts)))
    for doc_id, spans in enumerate(map(plain_spans, texts)):
        row = actual[doc_id]
        assert [s for s in row.spans.split(",") if s.startswith(tuple(RULES))] == spans
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(s.startswith(kind) for s in spans) for kind in RULES
        )


def test_detects_random_keys_by_tokenization(spark):
    keys = [generate_random_key(seed, 18 + seed % 30) for seed in range(300)] + [
        generate_random_key(0, 300_000)
    ]
    actual = find_secrets(
        make_documents_df(spark, [f"é {key}." for key in keys]), BPE_RANKS_PATH
    ).collect()
    hits = [
        list(map(tuple, row.spans)) == [("random", 2, len(row.text) - 1)]
        for row in actual
    ]
    assert hits[-1] and sum(hits) > 0.95 * len(keys)


def test_detects_prefixed_and_uppercase_keys(spark):
    rng = random.Random(0)
    alphanumeric = string.ascii_letters + string.digits
    cases = [
        ("https://hooks.example.com/services/incoming/webhook/", alphanumeric, 0.95),
        ("production_signing_credential_", alphanumeric, 0.95),
        ("key ", string.ascii_uppercase, 0.75),
    ]
    for prefix, alphabet, min_recall in cases:
        texts = [prefix + "".join(rng.choices(alphabet, k=32)) for _ in range(200)]
        secrets_df = find_secrets(make_documents_df(spark, texts), BPE_RANKS_PATH)
        covers_key = (
            f"exists(spans, s -> s.start <= {len(prefix)} AND s.end = length(text))"
        )
        assert secrets_df.filter(covers_key).count() > min_recall * len(texts)


def test_does_not_flag_digests_or_identifiers_as_random_keys(spark):
    non_secrets = [
        hashlib.sha256(b"x").hexdigest().upper(),
        f"sha384-{generate_random_key(1, 48)}",
        str(uuid.UUID(int=random.Random(0).getrandbits(128))),
        f"/orders/{uuid.UUID(int=random.Random(1).getrandbits(128))}",
        "AbstractSingletonProxyFactoryBean",
        "MAX_CONCURRENT_HTTP2_STREAMS",
        "usr/local/lib/python3/site-packages",
        "Donaudampfschifffahrtsgesellschaft",
        "Ahhhhhjjjjjjjjjjjjjjjjqqqqqqqqqq",
        f"releases/download/latest/{hashlib.sha1(b'x').hexdigest().upper()}/{'documentation/' * 4}",
        "2024-05-01T10-15-30-123456Z",
    ]
    assert [
        row.spans
        for row in find_secrets(
            make_documents_df(spark, non_secrets), BPE_RANKS_PATH
        ).collect()
    ] == [[] for _ in non_secrets]


def test_sample_has_no_false_positives(spark, sample_dir, sample_texts):
    actual = {
        row.doc_id: row.spans for row in jobs.secret_report(spark, sample_dir).collect()
    }
    assert actual == {
        doc_id: ",".join(plain_spans(doc_text))
        for doc_id, doc_text in sample_texts.items()
    }


def test_redaction_preserves_rows_and_removes_all_secrets(spark):
    row_with_secrets = (
        None,
        f'😀 token = "{"ab12" * 8}" and {generate_random_key(3)}',
        0,
    )
    rows = [row_with_secrets, row_with_secrets, (1, None, 5), (2, "fine", 4)]
    corpus = table(spark, rows, "doc_id long, text string, n_chars long")
    redacted_df = redact_secrets(corpus, BPE_RANKS_PATH)
    assert redacted_df.dtypes == corpus.dtypes
    assert [row[:3] for row in redacted_df.collect()] == [
        *[(None, '😀 [SECRET]" and [SECRET]', 24)] * 2,
        (1, None, None),
        (2, "fine", 4),
    ]
    assert find_secrets(redacted_df, BPE_RANKS_PATH).filter("size(spans) > 0").isEmpty()


def test_empty_table(spark):
    assert redact_secrets(make_documents_df(spark, []), BPE_RANKS_PATH).count() == 0
