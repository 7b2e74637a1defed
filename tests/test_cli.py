import pytest

from adloom import cli
from adloom.ingest.fact_table import open_fact_table
from tests.support import make_landed_line, rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    assert set(cli.get_jobs()) <= set(capsys.readouterr().out.split())


def test_accepts_job_parameters_as_cli_options(spark, sample_dir, tmp_path):
    output = str(tmp_path / "top")
    cli.main(
        [
            "run",
            "top_campaigns_per_account",
            sample_dir,
            "--count",
            "2",
            "--output",
            output,
        ]
    )
    assert set(rows(spark.read.parquet(output), "spend_rank")) == {(1,), (2,)}


def test_follow_upserts_new_landing_files_after_initial_load(warehouse, tmp_path):
    def write_landing_file(run_dir, *lines):
        (tmp_path / "landing" / run_dir).mkdir(parents=True)
        (tmp_path / "landing" / run_dir / "m.jsonl").write_text("\n".join(lines))

    common_args = [
        "--landing",
        str(tmp_path / "landing"),
        "--database",
        warehouse.database,
    ]
    write_landing_file("2024-01-01 07:00:00", make_landed_line("a", 0, spend="1"))
    cli.main(["load", *common_args])
    assert rows(open_fact_table(warehouse).read(), "campaign_id", "spend") == [
        ("a", "1")
    ]
    write_landing_file(
        "2024-01-01 07:30:00",
        make_landed_line("a", 0, spend="2"),
        make_landed_line("b", 0),
        make_landed_line("a", 0, spend="3"),
    )
    cli.main(["follow", *common_args, "--checkpoint", str(tmp_path / "checkpoint")])
    assert rows(open_fact_table(warehouse).read(), "campaign_id", "spend") == [
        ("a", "3"),
        ("b", None),
    ]


def test_reports_and_sql_read_loaded_data(spark, warehouse, tmp_path, capsys):
    (tmp_path / "1").mkdir()
    (tmp_path / "1" / "m.jsonl").write_text(
        make_landed_line("a", 0, account_currency="EUR", spend="12.5")
    )
    cli.main(["load", "--landing", str(tmp_path), "--database", warehouse.database])
    for job in ("spend_rollup", "warehouse_sql_report"):
        cli.main(["run", job, "unused", "--source", warehouse.database])
        assert "12.500000" in capsys.readouterr().out
    statement = "SELECT account_currency FROM campaign_metrics"
    cli.main(["sql", statement, "--database", warehouse.database])
    assert "EUR" in capsys.readouterr().out
    assert (
        cli.get_jobs()["fact_table_profile"](
            spark, "unused", warehouse.database
        ).count()
        == 97
    )
