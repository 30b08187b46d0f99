"""Tests for CLI output and exit codes."""

import json

import pytest

from stayhouse.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        exit_code = main(list(map(str, args)))
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_sync_prints_counts(run, drop, tmp_path):
    folder = drop({"dim_date.csv": "date_key\n1\n2\n"})
    exit_code, (result,) = run(
        "sync",
        folder.root,
        tmp_path / "warehouse",
        "--file=dim_date.csv",
        "--retries=0",
    )
    assert (exit_code, result["status"], result["counts"]["inserted"]) == (0, "ok", 2)


def test_error_result_returns_nonzero_exit_code(run, tmp_path):
    exit_code, (result,) = run("check", tmp_path / "absent")
    assert (exit_code, result["status"]) == (1, "error")


def test_query_writes_parquet_output(spark, run, sample_dir, tmp_path):
    exit_code, _ = run(
        "query", "build_calendar", sample_dir, "--output", tmp_path / "calendar"
    )
    assert (exit_code, spark.read.parquet(str(tmp_path / "calendar")).count()) == (
        0,
        1095,
    )
