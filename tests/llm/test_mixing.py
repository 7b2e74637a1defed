import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adloom.llm import jobs
from adloom.llm.mixing import cyclic_weights, mix_documents, named_weights, plan_mix
from adloom.llm.prefix_sums import with_exclusive_prefix_sums
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    table,
    text,
    split_words,
)


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sources)}
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weight for name, weight in uncapped.items()}
        capped |= newly_capped


def test_source_mix_meets_reference_targets(spark, run_job):
    rng = random.Random(0)
    shares = {"B": 1, "a": 60, "é": 2, "😀": 20, "\uffff": 4, "": 9, None: 3}
    texts = [
        *EDGE_CASE_TEXTS,
        *(text(n, rng.randint(1, 60)) for n in range(400)),
        text(0, 30_000),
    ]
    rows = [
        (n, doc_text, *rng.choices(list(shares), shares.values()))
        for n, doc_text in enumerate(texts)
    ]
    rows += [rows[20], rows[20], (None, "no id", "a"), (999, None, "wordless")]
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, doc_text, source in rows:
        sizes[source] += len(split_words(doc_text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(doc_text)))
    targets = compute_expected_targets(sizes)
    actual = run_job(jobs.source_mix, table(spark, rows)).collect()
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(
        (n, len(split_words(doc_text))) for n, doc_text, _ in rows
    )
    for row in actual:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size <= 3 * row.size
        assert row.copies - row.target // max(row.source_size, 1) in (0, 1)
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name] / 2
        for name in sizes
    )
    assert sum(targets[name] == 3 * sizes[name] for name in sizes) > 2


def test_target_is_met_despite_long_document_at_cutoff(spark):
    rng = random.Random(0)
    sizes = [*[4000] * 5, *(rng.randint(1, 99) for _ in range(200))]
    rows = [
        (n, f"{n} {size}", f"s{source}")
        for source in range(6)
        for n, size in enumerate(sizes)
    ]
    size_col = F.split("text", " ")[1]
    plan_df = plan_mix(
        table(spark, rows), cyclic_weights(1), 0.3, size=size_col, quality=F.lit(1.0)
    )
    totals = (
        plan_df.groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
    )
    assert len(totals) == 6
    assert all(abs(row.taken - row.target) < 5 for row in totals)


@pytest.mark.parametrize(
    "budget_share, copies", [(0.4, 0), (0.5, 0), (0.6, 1), (2.9, 3)]
)
def test_single_document_copy_count_rounds_to_nearest(spark, budget_share, copies):
    plan_df = plan_mix(
        make_documents_df(spark, [text(0, 10)]), cyclic_weights(1), budget_share
    )
    assert plan_df.first().copies == copies


def test_sampling_rate_follows_quality_weights(spark):
    corpus_df = make_documents_df(spark, ["word"] * 4000)
    quality_col = F.when(F.col("doc_id") % 2 == 0, 0.9).otherwise(0.3)
    plan_df = plan_mix(
        corpus_df, named_weights({"web": 1}), budget_share=0.3, quality=quality_col
    )
    high_rate, low_rate = (
        plan_df.filter(f"doc_id % 2 = {n} AND copies = 1").count() / 2000
        for n in (0, 1)
    )
    assert high_rate + low_rate == pytest.approx(0.6)
    assert 1 - high_rate == pytest.approx((1 - low_rate) ** 3, abs=0.05)


def test_plan_depends_on_seed_but_not_partitioning(spark):
    corpus_df = table(spark, [(n, text(n, 10), f"s{n % 4}") for n in range(200)])
    plans = [
        sorted(plan_mix(df, cyclic_weights(5, 2, 1), seed=seed).collect())
        for df, seed in [(corpus_df, 0), (corpus_df.repartition(7), 0), (corpus_df, 1)]
    ]
    assert plans[0] == plans[1] != plans[2]


def test_mix_emits_planned_number_of_copies(spark):
    rows = [
        (1, "a b", "up"),
        (1, "a b", "up"),
        (2, "c d e f g h i j", "out"),
        (3, None, None),
    ]
    corpus_df = table(spark, rows)
    assert (
        mix_documents(corpus_df, named_weights({"up": 1})).collect()
        == [corpus_df.first()] * 6
    )


def test_empty_table(spark):
    assert mix_documents(make_documents_df(spark, []), cyclic_weights(1)).count() == 0


def test_prefix_sums_carry_across_blocks_of_skewed_key(spark):
    df = spark.range(3000).selectExpr("id", "nullif(greatest(id % 10, 7), 7) AS source")
    prefix_sums_df = with_exclusive_prefix_sums(
        df, ["source"], [-F.col("id")], before=F.col("id")
    )
    totals = Counter()
    for row in sorted(prefix_sums_df.collect(), reverse=True):
        assert row.before == totals[row.source]
        totals[row.source] += row.id
