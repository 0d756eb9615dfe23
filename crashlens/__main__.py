"""Command line: run the collision job and its follow-up outputs.

    python -m crashlens job --tables DIR --output DIR [--start-year 2023] [--num-years 0] [--region US-NY] [--end-year Y]
    python -m crashlens job --csv FILE --landed DIR --tables DIR --output DIR
    python -m crashlens star --final DIR --output DIR
    python -m crashlens quarantine --tables DIR --output DIR
    python -m crashlens report NAME --final DIR --output DIR [--tables DIR]
    python -m crashlens publish --final DIR --tables DIR --output DIR

``job`` writes the final collision table (Parquet, partitioned by
crash_year, replacing earlier output); with ``--csv`` it first lands the city's
export as a table in the new folder ``--landed``. ``star``, ``report`` and
``publish`` read that written table, so the cleaning and zone join run once.
``publish`` writes all standing reports, each as a table in the new folder
``--output``. Reports on holidays or zone areas also read the landed ``--tables``;
give them the job's ``--start-year``, ``--num-years`` and ``--region``. The Spark
session comes from ``spark-submit`` / the cluster defaults.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from crashlens.plans import models, networks, reports, sketches, stages, trends
from crashlens.plans.etl import JobParams, read_final_table, run_csv_job, run_job
from crashlens.plans.publish import publish
from crashlens.plans.quality import write_quarantine
from crashlens.plans.star import star_schema, write_star_schema

REPORTS = {
    name: fn.on_written
    for module in (reports, trends, sketches, networks, stages, models)
    for name, fn in vars(module).items()
    if callable(fn) and hasattr(fn, "on_written")
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crashlens")
    sub = parser.add_subparsers(dest="command", required=True)
    years = argparse.ArgumentParser(add_help=False)
    years.add_argument("--start-year", type=int, default=2023)
    years.add_argument("--num-years", type=int, default=0)
    years.add_argument("--region", default="US-NY")
    years.add_argument("--end-year", type=int, default=None)
    job = sub.add_parser("job", parents=[years])
    job.add_argument("--tables", required=True)
    job.add_argument("--output", required=True)
    job.add_argument("--csv", default=None)
    job.add_argument("--landed", default=None)
    star = sub.add_parser("star")
    star.add_argument("--final", required=True)
    star.add_argument("--output", required=True)
    quarantine = sub.add_parser("quarantine")
    quarantine.add_argument("--tables", required=True)
    quarantine.add_argument("--output", required=True)
    report = sub.add_parser("report", parents=[years])
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--final", required=True)
    report.add_argument("--tables", default=None)
    report.add_argument("--output", required=True)
    published = sub.add_parser("publish", parents=[years])
    published.add_argument("--final", required=True)
    published.add_argument("--tables", required=True)
    published.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    if args.command == "job" and bool(args.csv) != bool(args.landed):
        parser.error("--csv and --landed go together")

    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"crashlens-{args.command}").getOrCreate()
    if args.command in ("job", "report", "publish"):
        params = JobParams(args.start_year, args.num_years, args.region, args.end_year)
    if args.command == "job":
        if args.csv:
            run_csv_job(spark, args.csv, args.tables, args.landed, args.output, params)
        else:
            run_job(spark, args.tables, args.output, params)
    elif args.command == "star":
        write_star_schema(star_schema(read_final_table(spark, args.final)), args.output)
    elif args.command == "quarantine":
        write_quarantine(spark, args.tables, args.output)
    elif args.command == "publish":
        publish(read_final_table(spark, args.final), args.tables, args.output, params)
    else:
        report = REPORTS[args.name](read_final_table(spark, args.final), args.tables, params)
        report.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
