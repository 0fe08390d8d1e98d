"""Run one job from the command line.

    python -m tripflow <job> <tables_folder> [--output PATH] [--show N] [--scale]
    spark-submit --py-files tripflow.zip tripflow/__main__.py gold_reports.daily_summary /data/warehouse --output /data/gold/daily

``<job>`` is ``<module>.<function>`` from ``tripflow.jobs`` (or just the function name when
it is unique). The result is written as Parquet to ``--output`` (replacing it), or its
first rows are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession

from tripflow import session

JOB_MODULES = ["gold_reports", "trip_checks", "medallion_jobs", "zone_jobs", "approx_reports"]


def available_jobs() -> dict[str, object]:
    """Every job function, by ``module.function`` and by bare name when unique."""
    jobs: dict[str, object] = {}
    bare: dict[str, list] = {}
    for m in JOB_MODULES:
        mod = importlib.import_module(f"tripflow.jobs.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables"]:
                jobs[f"{m}.{name}"] = fn
                bare.setdefault(name, []).append(fn)
    for name, fns in bare.items():
        if len(fns) == 1:
            jobs[name] = fns[0]
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tripflow", description="Run one tripflow job.")
    parser.add_argument("job", nargs="?", help="module.function or function name; omit to list jobs")
    parser.add_argument("tables", nargs="?", help="folder holding taxi_trips.parquet, taxi_zones.parquet, ...")
    parser.add_argument("--output", help="write the result here as Parquet, replacing what is there")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--scale", action="store_true", help="apply the large-cluster session settings")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if not args.job:
        for name in sorted(k for k in jobs if "." in k):
            print(name)
        return 0
    if args.job not in jobs or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    spark = SparkSession.builder.appName(f"tripflow {args.job}").getOrCreate()
    if args.scale:
        session.apply_scale_conf(spark)
    result = jobs[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
