"""Command-line entry point: ``python -m tableferry.llm JOB DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tableferry.llm import jobs
from tableferry.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.extract_articles,
        jobs.filter_urls,
        jobs.identify_languages,
        jobs.classify_quality,
        jobs.group_near_duplicates,
        jobs.cut_repeated_passages,
        jobs.report_contamination,
        jobs.pack_documents,
        jobs.find_neighbours,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job over a folder of tables and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tableferry.llm",
        description="Run a corpus job with Spark.",
        epilog="\n".join(f"{name:23}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data_dir", help="the folder of Parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit chose"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.master), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
