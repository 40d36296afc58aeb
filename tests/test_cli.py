"""End-to-end tests of warehouse workflows through the CLI."""

import uuid

import pyarrow.parquet as pq
import pytest

from tests.made_up import (
    make_arrow_table,
    make_figure_csv,
    make_revision,
    write_files,
    write_release,
)
from tidebook import cli, schema


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command on an isolated warehouse and returns its exit status and stdout."""
    databases = [f"{layer}_{uuid.uuid4().hex}" for layer in ("raw", "staging", "marts")]

    def run_command(*arguments: str) -> tuple[int, str]:
        status = cli.main(
            [
                "--warehouse",
                str(tmp_path / "warehouse"),
                "--databases",
                *databases,
                *arguments,
            ]
        )
        return status, capsys.readouterr().out

    return run_command


def test_refresh_ask_and_revise(run, tmp_path):
    release = write_release(
        tmp_path / "release",
        ["E 001 F1 2020 A 5", "E 002 F1 2020 A 3"],
        ["E 001 F1 2020 A 1"],
    )
    assert run("refresh", release, "--run-id", "first week")[0] == 0
    assert "Aldora" in run("ask", "Which country exported the most shrimp?")[1]

    pq.write_table(
        make_arrow_table(
            schema.REVISIONS, [make_revision(1, "value", "E 002 F1 2020 A 8", 1)]
        ),
        tmp_path / "late.parquet",
    )
    assert run("revise", str(tmp_path / "late.parquet")) == (0, "Rebuilt years: 2020\n")
    status, output = run(
        "sql",
        "SELECT * FROM mart_top_exporters ORDER BY total_export_value_usd DESC",
        "--limit",
        "1",
    )
    assert (status, "Brevia" in output, "Aldora" in output) == (0, True, False)
    assert run("sql", "DROP TABLE mart_top_exporters")[0] == 1
    assert run("report", "trade_balance") == (0, "trade_balance: 2 rows\n")
    assert "13000" in run("sql", "SELECT sum(balance_usd) FROM trade_balance")[1]
    assert "Value in US dollars" in run("docs")[1]


def test_invalid_figures_load_and_build_but_fail_data_tests(run, tmp_path):
    release = write_release(tmp_path / "release", ["? 001 F1 2020 A 5"], [])
    assert [run("load", release)[0], run("build")[0], run("test")[0]] == [0, 0, 1]
    assert "2020" in run("backfill", release, "--years", "2020", "2020")[1]


def test_release_with_renamed_column_reports_failure(run, tmp_path):
    release = write_release(tmp_path / "release", ["E 1 F1 2020 A 5"], [])
    assert run("load", release, "--checked")[0] == 0
    write_files(
        tmp_path / "release",
        {
            "TRADE_VALUE.csv": make_figure_csv("E 001 F1 2020 A 5").replace(
                "PERIOD", "YEAR"
            )
        },
    )
    status, output = run("load", release, "--checked")
    assert (status, "TRADE_VALUE.csv lacks PERIOD" in output) == (1, True)
    assert run("star") == (
        0,
        "fact_trade: 1 rows\ndim_country: 3 rows\ndim_commodity: 2 rows\n",
    )
    assert "raw_trade_value_repaired: 1 rows" in run("repair")[1]

    assert run("load", release)[0] == 1
    assert [run("refresh", release, "--run-id", "same")[0] for _ in range(2)] == [1, 1]


def test_stream_processes_available_files(run, tmp_path):
    source = write_files(
        tmp_path / "arrivals",
        {"a.csv": make_figure_csv("E 001 F1 2020 A 5", "E 001 F1 2021 A 6")},
    )
    status, output = run("stream", "value-files", source)
    assert (status, output.endswith(": 2 rows\n")) == (0, True)
