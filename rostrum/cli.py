"""Command-line interface: run a job on a data folder or CSV export, then write or show the result."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from rostrum.plans import (
    corpus,
    drift,
    feed,
    keywords,
    lexicon,
    loading,
    party,
    phrases,
    similarity,
    terms,
    topics,
)
from rostrum.session import build_session
from rostrum.sources.csv_export import write_csv

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: job
    for module in (
        loading,
        corpus,
        terms,
        phrases,
        keywords,
        lexicon,
        similarity,
        drift,
        topics,
        party,
        feed,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name:<31}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="rostrum",
        description=__doc__,
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "input",
        help="a folder of tables, a loading job's work folder, or CSV with a header",
    )
    parser.add_argument(
        "--output", help="a new folder for the whole result; without it, rows are shown"
    )
    parser.add_argument(
        "--format",
        choices=["parquet", "csv", "json"],
        default="parquet",
        help="of the output",
    )
    parser.add_argument("--rows", type=int, default=50, help="how many rows to show")
    parser.add_argument(
        "--work-dir",
        help="where the job keeps its tables, models and progress between runs",
    )
    parser.add_argument(
        "--exports",
        help="further CSV exports to archive: a file or a folder, plain or compressed",
    )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    options = {
        name: value
        for name in ("work_dir", "exports")
        if (value := getattr(args, name))
    }
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")

    result = job(build_session(f"rostrum {args.job}"), args.input, **options)
    if args.output is None:
        result.show(args.rows, truncate=100)
    elif args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.format(args.format).save(args.output)
