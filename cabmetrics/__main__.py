"""Run one job from the command line.

    spark-submit --py-files cabmetrics.zip -m cabmetrics JOB TABLES_DIR [--output DIR] [--show N]
    python -m cabmetrics zone_efficiency /data/tables --show 20

The job's result is written as Parquet to ``--output`` (a new folder) or,
with ``--show``, its first rows are printed.  The session comes from
``spark-submit`` (or a local one when run with plain Python).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cabmetrics.plans import cleaning_jobs, kpi_jobs, model_jobs, report_jobs, source_jobs, step_jobs
from cabmetrics.streaming import trip_stream

JOB_MODULES = (cleaning_jobs, kpi_jobs, report_jobs, source_jobs, model_jobs, trip_stream, step_jobs)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public job functions taking (spark, tables_dir), by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                params = getattr(fn, "__code__", None)
                if params and params.co_varnames[:2] == ("spark", "tables_dir"):
                    jobs.setdefault(name, fn)
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="cabmetrics", description="Run one trip-analytics job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding taxi_trips.parquet, zones.parquet, ...")
    parser.add_argument("--output", help="new folder to write the result to, as Parquet")
    parser.add_argument("--workdir", help="folder for the tables the job keeps; give it again to resume a stopped load or stream")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cabmetrics-{args.job}").getOrCreate()
    kept = {"output_dir": args.workdir} if args.workdir else {}
    result = jobs[args.job](spark, args.tables_dir, **kept)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
