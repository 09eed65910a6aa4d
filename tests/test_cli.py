"""Tests for CLI options, output and exit codes."""

from __future__ import annotations

import pytest

from latewatch import cli
from tests.comparing import run_reference_query


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for args in ([], *([job.__name__] for job in cli.JOBS)):
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*args, "--help"])
        assert exc_info.value.code == 0
    assert "--files-per-batch" in capsys.readouterr().out


def test_options_match_job_parameters():
    options = cli.build_parser().parse_args(
        ["score_scenario_grid", "tables", "--months", "1", "12", "--conf", "a=b=c"]
    )
    assert (options.source, options.model, options.months, options.conf) == (
        "tables",
        None,
        [1, 12],
        [("a", "b=c")],
    )
    options = cli.build_parser().parse_args(
        ["what_if_promised_days", "x", "--order", "n_items=3", "payment_type=a"]
    )
    assert options.order == {"n_items": "3", "payment_type": "a"}


def test_result_is_printed_and_written(spark, small_data, tmp_path, capsys):
    output_path = str(tmp_path / "states")
    assert (
        cli.main(
            [
                "late_rate_by_state",
                small_data,
                "--min-rows",
                "1",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert "overall_late_rate" in capsys.readouterr().out
    states = {
        row["customer_state"]
        for row in run_reference_query(small_data, "fct_delivery_performance")
    }
    assert {
        row.customer_state for row in spark.read.parquet(output_path).collect()
    } == states - {None}


@pytest.mark.usefixtures("spark")
def test_failures_return_nonzero_exit_code(small_data, tmp_path, capsys, caplog):
    assert cli.main(["headline_kpis", str(tmp_path)]) == 1
    assert "there is no table raw_" in caplog.text
    assert cli.main(["weekly_refresh", small_data, "--target", str(tmp_path)]) == 1
    assert "skipped" in capsys.readouterr().out
