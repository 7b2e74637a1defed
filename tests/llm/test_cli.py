import pytest
from pyspark.errors import AnalysisException

from adloom.llm.cli import main
from tests.llm.corpus import BPE_RANKS_PATH, WORD_BPE_PATH, make_documents_df, text

# The password and email address are synthetic test data.
LONG = text(1, 60)
SHORT = "password=hunter22 q@example.org"


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    """Make the CLI reuse the shared SparkSession, as building one would change its config."""
    monkeypatch.setattr("adloom.llm.cli.build_session", lambda: spark)


@pytest.fixture
def run(spark, tmp_path):
    make_documents_df(spark, [LONG, LONG, SHORT]).write.parquet(str(tmp_path / "in"))

    def run_command(command, *options, output="out"):
        main([command, str(tmp_path / "in"), str(tmp_path / output), *options])
        return spark.read.parquet(str(tmp_path / output))

    return run_command


@pytest.mark.parametrize(
    "arguments, column, expected",
    [
        (["filter-quality"], "text", [LONG, LONG]),
        (["dedup-documents", "--max-distance", "3"], "text", [LONG, SHORT]),
        (["dedup-passages"], "text", [LONG, "", SHORT]),
        (["sanitise"], "text", [LONG, LONG, "password=hunter22 [EMAIL]"]),
        (
            ["redact-secrets", "--ranks", BPE_RANKS_PATH],
            "text",
            [LONG, LONG, "[SECRET] q@example.org"],
        ),
        (["fingerprint"], "n_neighbours", [1, 1, 0]),
        (
            ["count", "--tokenizer", WORD_BPE_PATH],
            "n_bytes",
            [len(LONG), len(LONG), len(SHORT)],
        ),
        (
            ["mix", "--weights", '{"web": 1}', "--budget-share", "2"],
            "doc_id",
            [0, 0, 1, 1, 2, 2],
        ),
    ],
)
def test_command_writes_output_and_cleans_up_scratch_dirs(
    run, leftovers, arguments, column, expected
):
    assert [
        row[column] for row in run(*arguments).orderBy("doc_id").collect()
    ] == expected
    assert not leftovers()


def test_packing_writes_sequences(run):
    (sequence,) = run("pack", "--tokenizer", WORD_BPE_PATH, "--end-id", "1").collect()
    assert sequence.doc_ids == [0, 1, 2] and sequence.ids.count(1) == 3


def test_existing_table_is_not_overwritten(run):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("filter-quality", output="in")
