"""Command-line interface: ``python -m tableferry migrate | run | jobs | show``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import MigrationError
from tableferry.jobs import (
    audits,
    bulk_text,
    constraints,
    fleet,
    indexing,
    loading,
    migration,
    profiling,
    progress,
    referential,
    repair,
    stages,
)
from tableferry.plans.configured import migrate
from tableferry.session import build_session
from tableferry.sources.store import StoredTable, Workspace

log = logging.getLogger("tableferry")

_ROW_MODULES = (
    migration,
    stages,
    loading,
    bulk_text,
    constraints,
    referential,
    repair,
    audits,
    profiling,
    indexing,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (*_ROW_MODULES, fleet, progress)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = _parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = arguments.action(build_session(arguments.master), arguments)
    except MigrationError as error:
        log.error("%s", error)
        return 1
    result.show(arguments.rows, truncate=80)
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tableferry", description="Move relational databases with Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit chose"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    subparser = subparsers.add_parser(
        "migrate", help="migrate the database of a configuration file, or resume that"
    )
    subparser.add_argument("config", type=Path)
    subparser.set_defaults(
        action=lambda spark, arguments: migrate(
            spark, json.loads(arguments.config.read_bytes())
        )
    )

    subparser = subparsers.add_parser(
        "run", help="run a ready-made job over a folder of Parquet tables"
    )
    subparser.add_argument("job", choices=JOBS, metavar="job")
    subparser.add_argument("data_dir")
    subparser.add_argument(
        "--output", help="the folder for the job's tables and for its result"
    )
    subparser.set_defaults(action=_run_job)

    subparsers.add_parser("jobs", help="list the ready-made jobs")

    subparser = subparsers.add_parser("show", help="print a stored table")
    subparser.add_argument("path")
    subparser.set_defaults(
        action=lambda spark, arguments: StoredTable(spark, arguments.path).read()
    )
    return parser


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = JOBS[arguments.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result = job(
        spark,
        arguments.data_dir,
        **({"output_dir": arguments.output} if accepts_output_dir else {}),
    )
    return (
        Workspace(spark, arguments.output).table("result").replace(result)
        if arguments.output
        else result
    )
