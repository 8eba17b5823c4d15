"""Command-line runner for the jobs.

    python -m civicflow JOB --data-dir DIR [--warehouse DIR] [--output DIR] [--show N] [--master URL]
    spark-submit --py-files civicflow.zip civicflow/__main__.py JOB --data-dir DIR --output DIR

Every job of ``civicflow.plans`` that needs nothing beyond ``(spark, data_dir)``
can be run by name; ``python -m civicflow --list`` prints them.  Settings that
the cluster (or ``spark-submit --conf``) already gives are kept; the
recommended settings fill in only what is unset, and the master defaults to
``local[*]`` only when none is configured.  Jobs that keep tables between runs
(the daily run, loaders, streams, published reports) write below
``--warehouse``; without it they use a fresh folder below the session's
checkpoint folder.  With ``--output`` the result is written as Parquet (never
collected); otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

from civicflow.plans import analytics, audits, core, dashboard, ingest, insights, patterns, quality, streams
from civicflow.session import RECOMMENDED_CONF

JOB_MODULES = (core, dashboard, quality, audits, analytics, patterns, insights, ingest, streams)


def runnable_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public job functions whose only required arguments are ``spark`` and ``data_dir``."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] != ["spark", "data_dir"]:
                continue
            if all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


def session_for(job: str, master: str | None) -> SparkSession:
    """A session that keeps every configured setting and adds the recommended ones where unset."""
    conf = SparkConf()
    for key, value in RECOMMENDED_CONF.items():
        if not conf.contains(key):
            conf.set(key, value)
    if master:
        conf.setMaster(master)
    elif not conf.contains("spark.master"):
        conf.setMaster("local[*]")
    return SparkSession.builder.appName(f"civicflow-{job}").config(conf=conf).getOrCreate()


def main(argv: Sequence[str] | None = None) -> int:
    jobs = runnable_jobs()
    parser = argparse.ArgumentParser(prog="civicflow", description="Run one civicflow job by name.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--data-dir", help="folder holding the input tables, one <name>.parquet each")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master URL, when not given by the cluster")
    parser.add_argument("--warehouse", help="folder of published tables, raw stores, run log and stream "
                                            "state, for jobs that keep them between runs")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(jobs):
            print(name)
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error("a job name from --list and --data-dir are required")
    spark = session_for(args.job, args.master)
    try:
        job = jobs[args.job]
        options = {}
        if args.warehouse:
            if "warehouse" not in inspect.signature(job).parameters:
                parser.error(f"{args.job} takes no --warehouse")
            options["warehouse"] = args.warehouse
        result = job(spark, args.data_dir, **options)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
