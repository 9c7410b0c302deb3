"""Run any job from the command line: `python -m colophon JOB --input FOLDER`."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from colophon.jobs import Job, discover_jobs
from colophon.sources.catalog import Catalog
from colophon.sources.output import Output

_COMMON_PARAMETERS = ("spark", "source", "output", "strict_years")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in _COMMON_PARAMETERS
    ]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, int | float | str):
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )
    else:
        parser.add_argument(flag, type=json.loads, default=default, metavar="JSON")


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    repeated = {"type": _parse_key_value, "action": "append", "default": []}
    common.add_argument(
        "--input", required=True, help="the folder that holds the input tables"
    )
    common.add_argument(
        "--format", default="parquet", help="their format (default: parquet)"
    )
    common.add_argument(
        "--table", metavar="NAME=LOCATION", help="a table elsewhere", **repeated
    )
    common.add_argument(
        "--option", metavar="KEY=VALUE", help="a reader option", **repeated
    )
    common.add_argument(
        "--location-option", default="path", help="a connector's name for 'path'"
    )
    common.add_argument(
        "--stored-areas", action="store_true", help="use the areas in the input"
    )
    common.add_argument(
        "--strict-years", action="store_true", help="stop at unreadable years"
    )
    common.add_argument("--output", help="the folder to store the job's tables in")
    common.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )

    parser = argparse.ArgumentParser("colophon", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_parameter(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job. If it writes no tables itself, `--output` saves its result under its name."""
    args = _build_parser(jobs or discover_jobs()).parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("colophon").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"colophon {args.name}").getOrCreate()
    source = Catalog(
        folder=args.input,
        format=args.format,
        options=dict(args.option),
        locations=dict(args.table),
        location_option=args.location_option,
        stored_areas=args.stored_areas,
        strict_years=args.strict_years,
    )
    job_kwargs = {p.name: getattr(args, p.name) for p in _get_job_parameters(args.job)}

    if "output" in inspect.signature(args.job).parameters:
        result = args.job(spark, source, output=args.output, **job_kwargs)
    elif args.output:
        table = Output(spark, args.output, source).table(args.name)
        result = table.publish(args.job(spark, source, **job_kwargs))
    else:
        result = args.job(spark, source, **job_kwargs)
    if args.show:
        result.show(args.show, truncate=60)
