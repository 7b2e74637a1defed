"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from adloom.llm import jobs
from adloom.llm.personal_data import find_personal_data, sanitise
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    table,
    text,
)
from tests.support import get_executed_plan, settings

CARD_NUMBER = "4111 1111-1111 1111"


def is_valid_card_number(digits):
    luhn_sum = sum(sum(divmod(int(d) << i % 2, 10)) for i, d in enumerate(digits[::-1]))
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, _: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", lambda _, digits: is_valid_card_number(digits)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
}


def compute_expected_spans(doc_text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, doc_text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def assert_report_matches(report_df, texts):
    rows_by_id = collect_by_id(report_df)
    assert len(rows_by_id) == len(texts)
    for doc_id, doc_text in texts.items():
        spans, row = compute_expected_spans(doc_text), rows_by_id[doc_id]
        assert [s for s in row.spans.split(",") if s.startswith(tuple(RULES))] == spans
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(s.startswith(kind) for s in spans) for kind in RULES
        )


def test_detected_spans_match_reference_regexes(spark, run_job):
    rng = random.Random(0)
    fragments = [
        *"a.@+- _(😀\n0",
        "1.",
        "255.",
        "256.",
        "007.",
        "00",
        "b@c.d",
        "+1 555",
        "0100",
        CARD_NUMBER,
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "a@b.c_d@e.f",
        f"😀 {CARD_NUMBER}, 1.2.3.4.5.6.7.8",
        "1.1.1.2551",
    ]
    report_df = run_job(jobs.personal_data_report, make_documents_df(spark, texts))
    assert_report_matches(report_df, dict(enumerate(texts)))


def test_sample_report_matches_reference_regexes(spark, sample_dir, sample_texts):
    assert_report_matches(jobs.personal_data_report(spark, sample_dir), sample_texts)


def test_report_does_not_shuffle_text_for_span_join(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(jobs.personal_data_report(spark, sample_dir))
    shuffled_columns = re.search(
        r"Exchange hashpartitioning.*\n.*Project \[(.*)", plan
    )[1]
    assert re.match(r"doc_id#\d+L, substring\(unhex\(sha2", shuffled_columns)


def test_very_long_inputs_run_in_linear_time_without_stack_overflow(spark):
    texts = [
        "1" * 500_000,
        "a" * 500_000 + "@",
        "a@b" + ".c" * 200_000,
        "é a@b.c " * 30_000,
    ]
    actual = sanitise(make_documents_df(spark, texts)).collect()
    assert [row.text for row in sorted(actual)] == [
        *texts[:2],
        "[EMAIL]",
        "é [EMAIL] " * 30_000,
    ]


@pytest.fixture
def letters():
    """Return three texts by one author, followed by many unrelated texts.

    Of the author's terms, only `harbour` is common in the rest of the corpus.
    """
    author_texts = [
        f"Quill {text(n, 60)} harbour Quill Balimar q@example.org" for n in range(3)
    ]
    return [*author_texts, *(f"harbour banner {text(n, 5)}" for n in range(10, 70))]


def test_quasi_identifiers_are_generalised_or_removed(spark, letters):
    actual = [
        row.text
        for row in sorted(sanitise(make_documents_df(spark, letters)).collect())
    ]
    assert actual[:3] == [
        f"[REMOVED] {text(n, 60)} harbour [REMOVED] ba* [EMAIL]" for n in range(3)
    ]
    assert actual[3:] == letters[3:]


@pytest.mark.parametrize("strictness, sanitised", [(1.25, False), (1.5, True)])
def test_disclosure_threshold_depends_on_corpus_frequencies(
    spark, letters, strictness, sanitised
):
    # In three more documents, the term discloses log2(11) of the entity's log2(22) bits: 1 / 1.29.
    corpus_df = make_documents_df(spark, [*letters, "Quill a", "Quill b", "Quill c"])
    rows_by_id = collect_by_id(sanitise(corpus_df, strictness=strictness))
    assert ("Quill" not in rows_by_id[0].text) == sanitised
    assert rows_by_id[len(letters)].text == "Quill a"


@pytest.mark.parametrize("near", [0, 2])
def test_name_far_from_email_is_generalised(spark, near):
    filler = "and so on " * 50
    author_texts = [
        f"Quill {n} {filler}{'Quill ' * (n < near)}q@example.org" for n in range(20)
    ]
    other_texts = [f"{filler}quay {n}" for n in range(200)]
    actual = [
        row.text
        for row in sorted(
            sanitise(make_documents_df(spark, author_texts + other_texts)).collect()
        )
    ]
    redacted = [
        doc_text.replace("Quill", "qu*").replace("q@example.org", "[EMAIL]")
        for doc_text in author_texts
    ]
    assert actual == redacted + other_texts


def test_duplicate_texts_do_not_inflate_cooccurrence_counts(spark, letters):
    rows = [(None, letters[0], None)] * 5 + [
        (1, doc_text, "x") for doc_text in letters[3:]
    ]
    actual = find_personal_data(table(spark, rows)).filter("size(spans) > 0").collect()
    assert [[span.kind for span in row.spans] for row in actual] == [["email"]] * 5


def test_redacts_custom_entity_patterns(spark):
    texts = ["has Fevrosis, +1 202 555 0100", None, "x1.2.3.4@example.org!"]
    result_df = sanitise(
        make_documents_df(spark, texts), also_protected={"illness": "(?i)fevrosis"}
    )
    expected = ["has [ILLNESS], [PHONE]", None, "[EMAIL]!"]
    assert [row.text for row in sorted(result_df.collect())] == expected


def test_empty_table(spark):
    assert sanitise(make_documents_df(spark, [])).count() == 0
