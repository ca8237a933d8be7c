"""Tests that the CLI exposes every job and its options."""

from datetime import date

import pytest

from tests.frames import assert_same_rows, collect, run_sql
from tickfold import cli
from tickfold.plans import prices_sql
from tickfold.sources.store import StoredTable


def parse_args(command_line):
    return vars(cli.build_parser().parse_args(command_line.split()))


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.find_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_result_is_printed_or_written_to_out_dir(spark, odd_dir, tmp_path, capsys):
    cli.main(["symbol_performance_stats", odd_dir, "--period", "1y"])
    assert "max_drawdown" in capsys.readouterr().out
    cli.main(["symbol_performance_stats", odd_dir, "--out-dir", str(tmp_path)])
    stored_df = StoredTable(spark, f"{tmp_path}/symbol_performance_stats").read()
    assert_same_rows(
        collect(stored_df), run_sql(odd_dir, prices_sql.SYMBOL_PERFORMANCE)
    )
