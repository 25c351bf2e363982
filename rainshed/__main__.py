"""Command-line entry point: `python -m rainshed JOB DATA_DIR [--output DIR] [--set NAME=VALUE ...]`."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from rainshed.jobs import JOBS, Job
from rainshed.session import build_session
from rainshed.settings import parse_assignment, typed_settings
from rainshed.sources.storage import JobFolder, temporary_staging

_POSITIONAL_PARAMS = ("spark", "data_dir", "output_dir")


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    program: str = "rainshed",
) -> None:
    parser = _build_parser(jobs, program)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        settings = typed_settings(
            job, dict(map(parse_assignment, args.settings)), given=_POSITIONAL_PARAMS
        )
    except ValueError as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rainshed").setLevel(logging.INFO)
    spark = build_session(args.master)
    with temporary_staging(spark):
        if "output_dir" in inspect.signature(job).parameters:
            result = job(spark, args.data_dir, args.output, **settings)
        else:
            result = job(spark, args.data_dir, **settings)
            if args.output:
                result = JobFolder.open(spark, args.output, args.job).store(
                    args.job, result
                )
        result.show(args.show, truncate=40)


def _build_parser(jobs: Mapping[str, Job], program: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            epilog=_describe_settings(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="the folder that holds the input")
        subparser.add_argument("--output", help="the folder to write to")
        subparser.add_argument(
            "--set", dest="settings", action="append", default=[], metavar="NAME=VALUE"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--show", type=int, default=10, metavar="ROWS", help="result rows to print"
        )
    return parser


def _describe_settings(job: Job) -> str | None:
    parameters = inspect.signature(job).parameters.values()
    lines = [
        f"  {param.name} = {param.default}"
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    ]
    return "\n".join(["settings and their defaults:", *lines]) if lines else None


if __name__ == "__main__":
    main()
