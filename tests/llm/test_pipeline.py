from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from adloom import scratch
from adloom.llm import jobs
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, table, text


def test_each_stage_processes_previous_stage_output(spark):
    # The password is synthetic test data.
    rows = [
        (1, text(1, 900), "a"),
        (2, text(1, 900).upper() + " end", "a"),
        (3, f"{text(3, 40)} password=hunter22", "b"),
        (None, text(4, 40), None),
        *[(5, text(5, 20_000), "c")] * 2,
        *((10 + n, doc_text, "a") for n, doc_text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs_df = input_df = table(spark, rows)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = scratch.materialise(stage(spark, docs_df, "unused"))
        results.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, packed = results
    assert Counter(row.doc_id for row in filtered) == {1: 1, 2: 1, 3: 1, None: 1, 5: 2}
    assert Counter(row.doc_id for row in deduplicated) == {1: 1, 3: 1, None: 1, 5: 1}
    assert [row.text for row in set(redacted) - set(deduplicated)] == [
        f"{text(3, 40)} [SECRET]"
    ]
    assert Counter(row.doc_id for row in mixed) == {1: 3, 3: 3, None: 3, 5: 1}
    assert Counter(row.doc_id for row in packed if row.piece == 0) == {
        1: 3,
        3: 3,
        None: 3,
        5: 1,
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, stage):
    rows = [(None, doc_text, None) for doc_text in EDGE_CASE_TEXTS] * 2
    expected = {"quality_rules": 0, "simhash_near_dedup": len(EDGE_CASE_TEXTS) - 2}
    assert stage(spark, table(spark, rows), "unused").count() == expected.get(
        name, len(rows)
    )


def test_empty_table(spark, run_job):
    assert run_job(corpus_pipeline.run, make_documents_df(spark, [])).count() == 0


def test_run_retains_only_latest_stage_output(
    spark, sample_dir, leftovers, monkeypatch
):
    scratch_dir_counts = []

    def stage_spy(stage, *args):
        scratch_dir_counts.append(len(leftovers()))
        return stage(*args)

    wrapped_stages = [
        (name, partial(stage_spy, stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", wrapped_stages)
    assert corpus_pipeline.run(spark, sample_dir).count() > 500
    assert scratch_dir_counts == [0, 1, 1, 1, 1]
    assert len(leftovers()) == 1


@pytest.mark.parametrize("job", [jobs.personal_data_report, jobs.source_mix])
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, run_job, monkeypatch, job
):
    plans = []
    original_write = scratch._write_and_reopen

    def write_spy(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "_write_and_reopen", write_spy)
    # The email address is synthetic test data.
    texts = [f"{n} Quill q@example.org" for n in range(3)] + ["other"] * 9
    scratch.materialise(run_job(job, make_documents_df(spark, texts)))
    for keyword in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop"):
        assert keyword not in "".join(plans)
