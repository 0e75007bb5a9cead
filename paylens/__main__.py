"""Command line: run one job over a star folder and write its result.

    python -m paylens list
    python -m paylens run JOB --input FOLDER --output PATH [--master local[8]] [--set NAME=VALUE]

Jobs whose result is a maintained table write it the way that table is
meant to be kept: the transactions partitioned by source year, the customer
tables clustered by customer, the monthly summary partitioned by year and
month, repeated rows to a quarantine table. The lookup check prints its rows
and then fails the run if any lookup key is NULL or repeated. Every write
replaces what an earlier run of the same job wrote.
"""

from __future__ import annotations

import argparse
import ast
import logging
import sys

from paylens import jobs
from paylens.plans import activity, customers, quality, rfm
from paylens.session import build_session
from paylens.sources.star import write_transactions

WRITERS = {
    "labelled_transactions": activity.write_labelled_transactions,
    "load_transactions": write_transactions,
    "repeated_fact_rows": quality.write_quarantine,
    "customer_profile": customers.write_customer_table,
    "customer_monthly_summary": customers.write_customer_monthly_summary,
    "rfm_segments": rfm.write_segment_table,
}


def parameter(text: str) -> tuple[str, object]:
    """``name=value``, the value being a Python literal or else plain text."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("give parameters as NAME=VALUE")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paylens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(jobs.JOBS))
    run.add_argument("--input", required=True, help="folder with <table>.parquet files")
    run.add_argument("--output", required=True, help="where to write the result")
    run.add_argument("--master", default=None, help="Spark master; leave unset on a cluster")
    run.add_argument("--state", default=None,
                     help="folder of a streaming job's progress; the next run with it goes on from there")
    run.add_argument("--set", action="append", default=[], type=parameter, metavar="NAME=VALUE",
                     help="a parameter of the analysis, such as category=Telco, k=5 or table=dim_status")
    args = parser.parse_args(argv)

    if args.command == "run" and args.state and not args.job.startswith("stream_"):
        parser.error("--state is for streaming jobs only")
    if args.command == "list":
        for name in jobs.JOBS:
            print(name)
        return 0

    spark = build_session(args.master, app_name=f"paylens-{args.job}")
    # Findings that a job reports beside its result.
    logging.basicConfig()
    logging.getLogger("paylens").setLevel(logging.INFO)
    parameters = dict(args.set)
    if args.state:
        parameters["state"] = args.state
    result = jobs.JOBS[args.job](spark, args.input, **parameters)
    if args.job == "dimension_key_check":
        result.write.mode("overwrite").parquet(args.output)
        for row in result.collect():
            print(row.asDict())
        quality.assert_lookup_keys(result)
        return 0
    writer = WRITERS.get(args.job)
    if writer is not None:
        writer(result, args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
