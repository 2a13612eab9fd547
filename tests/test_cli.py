"""Tests that the CLI exposes every job and forwards its options."""

import pytest

from lexmill import cli
from lexmill.plans.catalog import JOBS


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in ["", *JOBS]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*name.split(), "--help"])
    assert "search_movies" in capsys.readouterr().out


def test_combines_tables_raw_files_and_options(spark, small, tmp_path):
    (tmp_path / "queries.txt").write_text("The Storm")
    input_arg = f"search_queries={tmp_path / 'queries.txt'}"
    output_path = str(tmp_path / "saved")
    cli.main(
        ["route_queries", "--data", small, "--input", input_arg, "--save", output_path]
    )
    assert spark.read.parquet(output_path).collect() == [
        (1, "the storm", "cosine", ["storm"])
    ]


def test_shows_result_by_default(spark, small, capsys):
    cli.main(
        ["train_test_split", "--data", small, "--train-percent", "0", "--show", "3"]
    )
    assert capsys.readouterr().out.count(" test|") == 3
