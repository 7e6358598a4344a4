"""Run a text job from the command line: `python -m fleetledger.llm JOB SOURCE TARGET`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from fleetledger.catalog import discover_jobs
from fleetledger.llm import jobs
from fleetledger.session import create_session
from fleetledger.sources.outputs import publish


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = discover_jobs(jobs)
    parser = argparse.ArgumentParser(
        prog="fleetledger.llm", description="Run a text job and publish its result."
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument(
        "source", help="the folder with the tables documents, pages and benchmark"
    )
    parser.add_argument("target", help="where the result is published, as Parquet")
    args = parser.parse_args(argv)
    spark = create_session(f"fleetledger {args.job}")
    with publish(spark, args.target, [args.source]) as output:
        jobs_by_name[args.job](spark, args.source).write.parquet(output.folder)
