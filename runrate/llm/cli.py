"""Run a corpus job over a folder of Parquet tables, and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from runrate.llm import queries
from runrate.session import get_session

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and not name.startswith("_")
}


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    parser = ArgumentParser(description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="job", metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument("--data", required=True, help="folder of input tables")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        if "cache_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--cache-dir", help="folder that keeps the counts between runs"
            )
    options = vars(parser.parse_args(argv))
    job, data_dir, output_dir = (
        options.pop(name) for name in ("job", "data", "output")
    )
    jobs[job](get_session(), data_dir, **options).write.parquet(output_dir)
