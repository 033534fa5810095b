"""Command line: ``python -m loglens`` (or ``spark-submit`` this module).

Examples::

    python -m loglens report /data/raw-logs /data/reports/run-1 --mode grid
    python -m loglens job level_counts /data/tables
    python -m loglens job error_bursts /data/tables --output /data/out/bursts
    python -m loglens rank /data/reports/run-1/job2
    python -m loglens records /data/tables /data/records
    python -m loglens jobs

``report`` reads a folder of text logs and writes the five report folders; options set the
time range, the intervals and the regexes. ``rank`` orders a saved interval
report by count. ``records`` adds the line records that a table lacks to it.
``job`` runs one job of ``loglens.jobs`` over a folder of Parquet tables and
prints its rows, or writes them as Parquet with ``--output``. The Spark
session comes from the environment (``spark-submit`` settings or defaults).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from loglens import jobs
from loglens.operators.intervals import rank_intervals
from loglens.operators.records import log_records
from loglens.plans.incremental import merge_new_rows
from loglens.plans.report import log_report
from loglens.settings import JobSettings
from loglens.sources.reports import read_interval_counts
from loglens.sources.tables import read_log_lines


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


CLOCK_OPTIONS = ("range_start", "range_end", "first_start", "first_end")
REGEX_OPTIONS = ("time_regex", "level_regex", "pattern_regex", "error_regex")


def settings_of(args: argparse.Namespace) -> JobSettings:
    """The parameter set that the options give; the rest keeps its defaults."""
    given = {name: getattr(args, name) for name in (*CLOCK_OPTIONS, "interval_minutes", *REGEX_OPTIONS)}
    return JobSettings.from_clock(**{name: value for name, value in given.items() if value is not None})


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m loglens", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    report = commands.add_parser("report", help="five reports from a folder of text logs")
    report.add_argument("input")
    report.add_argument("output")
    report.add_argument("--mode", choices=["grid", "cursor"], default="cursor")
    for name in CLOCK_OPTIONS:
        report.add_argument(f"--{name.replace('_', '-')}", metavar="HH:mm:ss")
    report.add_argument("--interval-minutes", type=int)
    for name in REGEX_OPTIONS:
        report.add_argument(f"--{name.replace('_', '-')}")
    rank = commands.add_parser("rank", help="order a saved interval report by count")
    rank.add_argument("path")
    records = commands.add_parser("records", help="add new line records to a table")
    records.add_argument("tables")
    records.add_argument("path")
    job = commands.add_parser("job", help="run one job over a folder of Parquet tables")
    job.add_argument("name", choices=job_names())
    job.add_argument("tables")
    job.add_argument("--output", help="write the rows as Parquet here instead of printing")
    commands.add_parser("jobs", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(job_names()))
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("loglens").getOrCreate()
    if args.command == "report":
        rows = log_report(spark, args.input, args.output, settings_of(args), args.mode)
        rows.orderBy("report", "position").show(1000, truncate=False)
    elif args.command == "rank":
        rank_intervals(read_interval_counts(spark, args.path)).show(1000, truncate=False)
    elif args.command == "records":
        found = log_records(read_log_lines(spark, args.tables))
        print(merge_new_rows(spark, found, args.path, ["source", "offset"]).count())
    else:
        result = getattr(jobs, args.name)(spark, args.tables)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(1000, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
