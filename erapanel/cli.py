"""Run a job: `python -m erapanel <job> <data folder> [options]`.

A job's options are its keyword arguments. Lists, grids and booster settings are given as JSON.
"""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from erapanel.catalog import JOBS
from erapanel.models.params import BoostParams


def _get_option_parser(param: inspect.Parameter) -> Callable[[str], object] | None:
    """Return the parser for an option's string value, or None if its type is unsupported."""
    if isinstance(param.default, BoostParams):
        return lambda text: replace(param.default, **json.loads(text))
    if isinstance(param.default, (Mapping, tuple)):
        return json.loads
    param_types = typing.get_args(param.annotation) or (param.annotation,)
    return next((type_ for type_ in (int, float, str) if type_ in param_types), None)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job, using its docstring as help text."""
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "erapanel", description=__doc__, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc, formatter_class=formatter
        )
        command.add_argument("data_dir", help="the folder with the input tables")
        command.add_argument(
            "--result", help="write the result to this new folder as Parquet"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is not param.KEYWORD_ONLY:
                continue
            flag = f"--{param.name.replace('_', '-')}"
            default = param.default
            if param.annotation is bool:
                command.add_argument(
                    flag, action=argparse.BooleanOptionalAction, default=default
                )
            elif parse := _get_option_parser(param):
                command.add_argument(
                    flag, type=parse, default=default, help=f"default: {default}"
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the requested job, then show its first rows or write the full result as Parquet."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, data_dir, result_path = (
        options.pop(key) for key in ("job", "data_dir", "result")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    log = logging.getLogger("erapanel")
    log.setLevel(logging.INFO)
    if "output" in options and options["output"] is None:
        log.warning(
            "Without --output, files may go to scratch space that ends with this run."
        )
    spark = SparkSession.builder.appName(f"erapanel {name}").getOrCreate()
    result = jobs[name](spark, data_dir, **options)
    if result_path is None:
        result.show(truncate=False)
    else:
        result.write.parquet(result_path)
