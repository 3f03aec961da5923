"""Command-line interface with one subcommand per job. Options are derived from the job's signature."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from centroidal.catalog import JOBS
from centroidal.plans.staging import (
    import_files,
    load_result_files,
    order_standard_tiers,
)
from centroidal.session import build_session

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "import_files": import_files,
    "load_result_files": load_result_files,
    "order_standard_tiers": order_standard_tiers,
    **JOBS,
}


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    if annotation is bool:
        options = {"action": "store_true"}
    elif typing.get_origin(annotation) is Sequence:
        options = {"nargs": "+", "type": typing.get_args(annotation)[0]}
    else:
        options = {"type": (typing.get_args(annotation) or [annotation])[0]}
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        help_text = f"default: {parameter.default}" if parameter.default else None
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            help=help_text,
            **options,
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="centroidal", description="K-means clustering and benchmark analytics."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of the environment"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default: 20)",
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="also write the whole result to this new Parquet folder",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    command, master, show_rows, output_path = (
        args.pop(name) for name in ("command", "master", "show", "save")
    )
    spark = spark or build_session(f"centroidal {command}", master)
    result_df = COMMANDS[command](spark, **args)
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.schema(result_df.schema).parquet(output_path)
    if show_rows:
        result_df.show(show_rows, truncate=60)
