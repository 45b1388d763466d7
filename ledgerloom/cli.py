"""Command-line interface: ``python -m ledgerloom <job> <input directory> [options]``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Iterable, Mapping, Sequence

from ledgerloom.catalog import Job, get_all_jobs
from ledgerloom.session import build_session
from ledgerloom.storage.versions import WRITE_OPTIONS, publish


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each of a job's keyword arguments. Omitted options fall back to the job's default.

    The exception is ``end``, which defaults to the current time on the command line.
    """
    _, input_dir_param, *params = inspect.signature(job).parameters.values()
    parser.add_argument(input_dir_param.name)
    for param in params:
        if param.annotation is bool:
            arg_kwargs = {"action": "store_true"}
        elif Iterable[str] in (param.annotation, *typing.get_args(param.annotation)):
            arg_kwargs = {"nargs": "+"}
        else:
            arg_kwargs = {
                "type": param.annotation if param.annotation in (int, float) else str
            }
        default = argparse.SUPPRESS
        help_text = f"default: {param.default}" if param.default else None
        if param.name == "end":
            default, help_text = None, "default: now"
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            default=default,
            help=help_text,
            **arg_kwargs,
        )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to all jobs in the catalog."""
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="On-chain and crypto-market analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--output",
            help="folder to publish the result in; without it, the first rows are printed",
        )
        subparser.add_argument(
            "--format", choices=list(WRITE_OPTIONS), default="parquet"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job, and print its first rows or the path of its published result."""
    args = vars(build_parser(jobs).parse_args(argv))
    job, output, file_format, master = (
        args.pop(name) for name in ("job", "output", "format", "master")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = job(build_session(master), **args)
    if output is None:
        result.show(truncate=False)
    else:
        print(publish(result, output, file_format))
