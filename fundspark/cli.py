"""Command-line interface: `python -m fundspark JOB DATA_DIR [options]`."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from fundspark.jobs import JOBS, Jobs
from fundspark.session import build_session


def _parse_json_arg(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            'expected JSON, such as 5 or ["a", "b"]'
        ) from error


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a job's keyword argument as an option. Types other than str and bool parse as JSON."""
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if parameter.annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif parameter.annotation in (str, str | None):
        kwargs = {"metavar": "TEXT"}
    else:
        kwargs = {"metavar": "JSON", "type": _parse_json_arg}
    parser.add_argument(
        flag, default=default, help=f"default: {json.dumps(default)}", **kwargs
    )


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fundspark", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder to read")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as new Parquet"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run a job, print the first rows and optionally save the full result."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("fundspark").setLevel(logging.INFO)

    spark = build_session()
    try:
        result = job(spark, options.pop("data_dir"), **options)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"fundspark: {error}") from error
    if output_path:
        result.write.parquet(output_path)
        result = spark.read.parquet(output_path)
    if num_rows:
        result.show(num_rows, truncate=40)
