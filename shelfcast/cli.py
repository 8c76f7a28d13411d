"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from pathlib import Path

from pyspark.sql import DataFrame

from shelfcast.errors import ShelfcastError
from shelfcast.plans import (
    custom_scoring,
    data_checks,
    end_to_end,
    estimates,
    evaluation,
    feature_analysis,
    forecast_analysis,
    forecasting,
    model_lifecycle,
    preparation,
    refresh,
    requests,
    training,
)
from shelfcast.session import build_session
from shelfcast.sources.database import Database
from shelfcast.sources.inputs import Source
from shelfcast.sources.layout import Layout
from shelfcast.sources.scratch import scratch_scope
from shelfcast.streaming import forecasts, sales

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    end_to_end,
    model_lifecycle,
    training,
    forecasting,
    custom_scoring,
    requests,
    forecast_analysis,
    evaluation,
    preparation,
    data_checks,
    feature_analysis,
    estimates,
    refresh,
    sales,
    forecasts,
)

JOBS: dict[str, Job] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_PARAMETER_HELP = {
    "source": "a data folder, or a .json file that describes a database",
    "data_dir": "a data folder",
    "store_dir": "the folder of a model store, which is the output folder of a training job",
    "model": 'which model to use, as in {"name": "candidate"} or {"store": "FOLDER"}',
    "output_dir": "the folder in which the job keeps what it stores",
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run the selected job, print or save its result, and return the exit code."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            result_df = job(spark, **options)
            if output_path:
                result_df.write.parquet(output_path)
            else:
                result_df.orderBy(result_df.columns[:2]).show(num_rows, truncate=False)
    except ShelfcastError as error:
        print(f"shelfcast: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="NEW_FOLDER", help="write the result as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=60, help="or else print this many rows"
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    if default is parameter.empty:
        parser.add_argument(
            name, type=_source if name == "source" else str, help=_PARAMETER_HELP[name]
        )
        return

    def json_fields(text: str) -> object:
        return replace(default, **json.loads(text))

    if is_dataclass(default):
        kwargs = {"type": json_fields, "metavar": "JSON"}
    elif isinstance(default, tuple):
        kwargs = {"type": int, "nargs": "+"}
    else:
        kwargs = {"type": str if default is None else type(default)}
    help_text = _PARAMETER_HELP.get(name, "default: %(default)s")
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=default, help=help_text, **kwargs
    )


def _source(argument: str) -> Source:
    """Parse a source argument as a data directory or a JSON database config file.

    Using a config file keeps the database password off the command line.
    """
    if not argument.endswith(".json"):
        return argument
    try:
        config = json.loads(Path(argument).read_text(encoding="utf-8"))
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return Database(**{**config, "layout": Layout(**config.get("layout", {}))})
