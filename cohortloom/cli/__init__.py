"""Command-line interface. Run with ``python -m cohortloom <job> ...`` or through ``spark-submit``."""

import argparse
import json
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from cohortloom.catalog import all_queries
from cohortloom.cli.commands import COMMANDS
from cohortloom.cli.inputs import Inputs, add_input_options
from cohortloom.errors import InputError
from cohortloom.session import build_session
from cohortloom.workspace import temporary_scratch


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortloom", description="Research tables from health-record extracts."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    subparsers.add_parser("list", help="Show the ready-made queries.")
    for name, (handler, options) in COMMANDS.items():
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, settings in options:
            job_parser.add_argument(flag, **settings)
        add_input_options(job_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its report as JSON. On invalid input, print an error and return exit code 2."""
    args = build_parser().parse_args(argv)
    if args.job == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:28} {query.__doc__}")
        return 0
    try:
        inputs = Inputs(build_session(f"cohortloom {args.job}"), args)
        inputs.protect_from(args.output)
        with temporary_scratch():
            report = COMMANDS[args.job].run(inputs, args)
    except (InputError, AnalysisException) as error:
        print(f"cohortloom: {str(error).splitlines()[0]}", file=sys.stderr)
        return 2
    print(json.dumps(report, indent=2))
    return 0
