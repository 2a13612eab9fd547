"""Run any job from the command line: ``python -m lexmill JOB --data FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lexmill.plans.catalog import JOBS
from lexmill.session import build_session
from lexmill.sources import tables
from lexmill.storage import files

FORMATS = ("parquet", "orc", "json", "csv")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save or show its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job_name, data_dir, inputs = map(options.pop, ("job", "data", "input"))
    save_path, file_format, n_rows = map(options.pop, ("save", "format", "show"))
    if data_dir is None and not inputs:
        parser.error("name the inputs with --data or --input")

    spark = SparkSession.getActiveSession() or build_session(f"lexmill {job_name}")
    result = JOBS[job_name](
        spark, {**_find_tables(spark, data_dir), **dict(inputs)}, **options
    )
    if save_path is None:
        _sort_by_rank(result).show(n_rows, truncate=60)
    else:
        result.write.save(save_path, file_format, header=True, escape='"')


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one flag per keyword-only job parameter."""
    parser = argparse.ArgumentParser(
        prog="lexmill", description="Text analytics on Apache Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name, help=docstring.split("\n")[0], description=docstring
        )
        command.add_argument("--data", help="a folder of <table>.parquet inputs")
        command.add_argument(
            "--input",
            type=_parse_input_arg,
            action="append",
            default=[],
            metavar="TABLE=PATH",
            help="one input, as Parquet or as raw files; wins over --data",
        )
        command.add_argument(
            "--save", help="a new folder for the result, instead of showing it"
        )
        command.add_argument(
            "--format", choices=FORMATS, default=FORMATS[0], help="for --save"
        )
        command.add_argument(
            "--show", type=int, default=20, help="how many rows to show"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                _add_option(command, param.name, param.default)
    return parser


def _add_option(command: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if isinstance(default, bool):
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif name == "output":
        command.add_argument(
            flag, help="the folder for stored tables, models and checkpoints"
        )
    else:
        arg_type = str if isinstance(default, str) else json.loads
        command.add_argument(
            flag, type=arg_type, default=default, help=f"default: {default}"
        )


def _sort_by_rank(df: DataFrame) -> DataFrame:
    """Sort by rank for display. Top-k results (int rank) sort by their group columns first."""
    rank_type = dict(df.dtypes).get("rank")
    if rank_type is None:
        return df
    group_cols = df.columns[: df.columns.index("rank")] if rank_type == "int" else []
    return df.orderBy(*group_cols, "rank")


def _parse_input_arg(argument: str) -> tuple[str, str]:
    table, _, path = argument.partition("=")
    if table not in tables.SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH, from {sorted(tables.SCHEMAS)}"
        )
    return table, path


def _find_tables(spark: SparkSession, data_dir: str | None) -> dict[str, str]:
    if data_dir is None:
        return {}
    paths = {table: tables.resolve_source(data_dir, table) for table in tables.SCHEMAS}
    return {table: path for table, path in paths.items() if files.exists(spark, path)}
