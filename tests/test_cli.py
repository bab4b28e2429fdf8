"""End-to-end CLI tests, from raw data to a scored topic."""

from pathlib import Path

import pytest

from tests.support import parse_utc, sql
from tillguard import cli
from tillguard.queries.catalog import all_queries, sql_definitions
from tillguard.sources.topics import FolderTopic


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)

    def run_cli(command_line: str) -> str:
        cli.main(command_line.split())
        return capsys.readouterr().out

    return run_cli


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: tillguard {command}" in capsys.readouterr().out


def test_clean_fit_replay_and_score(spark, run, learnable_history, tmp_path):
    assert (
        run(f"prepare --source {learnable_history} --target {tmp_path}/prepared") == ""
    )
    run(f"compact --table {tmp_path}/prepared --target {tmp_path}/copy")
    assert (
        spark.read.parquet(f"{tmp_path}/prepared").count()
        == spark.read.parquet(f"{tmp_path}/copy").count()
        > 0
    )

    store_option = f"--model-store {tmp_path}/models"
    assert "models/" in run(
        f"fit --data {tmp_path}/prepared {store_option} --run-log {tmp_path}/runs --params 2,2,1"
    )
    assert (
        run(
            f"replay --source {tmp_path}/prepared --target {tmp_path}/input --batch-size 30"
        )
        == ""
    )
    run(
        f"stream-score --source {tmp_path}/input --sink {tmp_path}/results {store_option} --output {tmp_path}/out --catch-up"
    )
    assert FolderTopic(f"{tmp_path}/results").read(spark).count() == 30


def test_invalid_input_exits_with_error_message(run, awkward_dir, tmp_path):
    for store, expected_error in [
        (f"{awkward_dir}/saved_models.parquet", "refused: transaction_id"),
        (tmp_path, "no model"),
    ]:
        with pytest.raises(SystemExit, match=expected_error):
            run(f"answer-one --body {{}} --model-store {store}")


def test_readme_lists_every_command_and_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in [*cli.COMMANDS, *all_queries()] if f"`{name}`" not in readme
    ] == []
