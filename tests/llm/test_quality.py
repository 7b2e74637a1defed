import random
from collections import defaultdict

from adloom.llm import jobs
from adloom.llm.quality import QUALITY_METRICS, drop_low_quality, score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
    table,
    text,
    split_words,
)


def plain_measures(one):
    words = split_words(one)
    lines = (one or "").split("\n")
    duplicate_lines = [
        line for i, line in enumerate(lines) if split_words(line) and line in lines[:i]
    ]
    metrics = {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in one or ""),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": len("".join(split_words(" ".join(duplicate_lines)))),
    }
    for n in range(2, 11):
        ngram_starts = defaultdict(list)
        for i in range(len(words) - n + 1):
            ngram_starts[tuple(words[i : i + n])].append(i)
        repeated = [starts for starts in ngram_starts.values() if len(starts) > 1]

        def get_covered_indices(groups, n=n):
            return {
                i + offset for starts in groups for i in starts for offset in range(n)
            }

        def count_chars(groups):
            return sum(len(words[i]) for i in get_covered_indices(groups))

        metrics[f"dup_{n}gram_chars"] = count_chars(starts[1:] for starts in repeated)
        metrics[f"top_{n}gram_chars"] = max(
            [(len(s), count_chars([s])) for s in repeated] or [(0, 0)]
        )[1]
        if n == 8:
            metrics["n_repeat_words"] = len(get_covered_indices(repeated))
    return {name: metrics[name] for name in QUALITY_METRICS}


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    parts = ["a ", "bé ", "😀 ", "#| ", "\n", "a\n", " \n", "\r\n", "a bé 😀 "]
    repetitive_texts = [
        "".join(rng.choices(parts, k=rng.randint(0, 120))) for _ in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        text(1, 30),
        text(1, 30),
        f"{text(2, 30_000)}\n" * 2,
    ]
    actual = score_documents(make_documents_df(spark, texts)).collect()
    assert [{name: row[name] for name in QUALITY_METRICS} for row in actual] == list(
        map(plain_measures, texts)
    )


def test_rejects_each_repetition_type(spark):
    phrase = generate_words("refrain", 15)
    cases = {
        text(0, 19): (True, False),
        text(0, 20): (False, True),
        " ".join(phrase + generate_words(1, 69) + phrase): (True, False),
        " ".join(phrase + generate_words(1, 70) + phrase): (False, False),
        " ".join(phrase + generate_words(1, 300) + phrase): (False, True),
        " ".join(word for word in generate_words(2, 12) for _ in range(5)): (
            False,
            False,
        ),
        "\n".join(f"{text(n, 4)}\nsubscribe-to-the-newsletter" for n in range(9)): (
            False,
            False,
        ),
    }
    actual = score_documents(make_documents_df(spark, cases)).collect()
    assert [(row.base_failed, row.kept) for row in actual] == list(cases.values())


def test_allows_duplicate_line_within_char_tolerance(spark):
    sixty_chars = " ".join(f"words{n}" for n in range(10))
    corpus = make_documents_df(
        spark,
        [f"{line}\n{text(1, 50)}\n{line}" for line in (sixty_chars, sixty_chars + ".")],
    )
    assert [row.kept for row in score_documents(corpus).collect()] == [True, False]
    assert drop_low_quality(corpus, tolerated_chars=0).count() == 0


def test_preserves_passing_rows_with_duplicates_and_nulls(spark):
    valid_row = (None, text(0, 40), None)
    corpus = table(spark, [valid_row, valid_row, (1, None, "x"), (2, "", "x")])
    assert drop_low_quality(corpus).collect() == corpus.collect()[:2]


def test_empty_table(spark):
    assert drop_low_quality(make_documents_df(spark, [])).count() == 0


def test_retains_sample_documents_labelled_high_quality(
    spark, sample_dir, sample_texts
):
    actual = collect_by_id(jobs.build_repetition_report(spark, sample_dir))
    for doc_id, doc_text in sample_texts.items():
        assert {
            name: actual[doc_id][name] for name in QUALITY_METRICS
        } == plain_measures(doc_text)
    positives = (
        spark.read.parquet(f"{sample_dir}/labels.parquet")
        .filter("quality = 1")
        .collect()
    )
    kept_flags = [
        actual[row.doc_id].kept
        for row in positives
        if not actual[row.doc_id].base_failed
    ]
    assert sum(kept_flags) > 0.98 * len(kept_flags)
