"""Run one report from the command line.

    python -m adpulse list
    python -m adpulse latest_budget_plan --root /data/marketing --show 20
    python -m adpulse kpi_campaign_by_id --root /data/marketing --out /data/out/kpi --format csv

Reports are the functions ``f(spark, root)`` of the ``adpulse.plans`` modules.
Without ``--out`` the first rows are printed; with it the whole result is
written as Parquet (default) or CSV with a header.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from adpulse.plans import (ad_reports, budget_trials, fact_jobs, kpi_reports, learning, margin, marts, product_reports, profit,
                           table_jobs)

MODULES = [ad_reports, budget_trials, kpi_reports, marts, margin, product_reports, profit, learning, fact_jobs, table_jobs]


def reports() -> dict:
    """Every public ``f(spark, root, ...)`` function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m adpulse", description=__doc__.splitlines()[0])
    parser.add_argument("report", help="report name, or 'list'")
    parser.add_argument("--root", help="folder holding <table>.parquet for each table")
    parser.add_argument("--out", help="write the whole result here instead of printing")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    args = parser.parse_args(argv)

    known = reports()
    if args.report == "list":
        for name, fn in sorted(known.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.report not in known or not args.root:
        parser.error(f"unknown report {args.report!r} or missing --root; try 'list'")

    from adpulse.sources.sinks import write_csv, write_parquet
    spark = _session(args.master)
    df = known[args.report](spark, args.root)
    if args.out:
        (write_csv if args.format == "csv" else write_parquet)(df, args.out)
        print(f"wrote {args.report} to {args.out}")
    else:
        df.show(args.show, truncate=False)
    return 0


def _session(master: str | None):
    """A session with the library's settings; a master set by spark-submit is kept."""
    from pyspark import SparkConf
    from pyspark.sql import SparkSession

    from adpulse.session import DEFAULT_CONF
    builder = SparkSession.builder.appName("adpulse")
    if master:
        builder = builder.master(master)
    elif not SparkConf().contains("spark.master"):
        builder = builder.master("local[*]")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


if __name__ == "__main__":
    sys.exit(main())
