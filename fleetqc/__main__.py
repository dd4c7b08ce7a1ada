"""Run one named job and write its result: ``python -m fleetqc JOB TABLES_DIR OUTPUT``.

Also usable with ``spark-submit --py-files fleetqc.zip -m fleetqc ...``-style
launchers.  ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

from pyspark.sql import SparkSession

import fleetqc.plans


def jobs() -> dict:
    """Every job of :mod:`fleetqc.plans`: functions of ``(spark, tables_dir)``, and of ``run_dir`` for streams."""
    found = {}
    for info in pkgutil.iter_modules(fleetqc.plans.__path__):
        module = importlib.import_module(f"fleetqc.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters) in (["spark", "tables_dir"], ["spark", "tables_dir", "run_dir"]):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetqc", description="Run a fleet quality job and write its result.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder with the fleet tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--run-dir", help="shared folder from which a job that keeps state, such as a stream, resumes")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            print(f"{name}: {(available[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    options = {"run_dir": args.run_dir} if args.run_dir else {}
    if options and "run_dir" not in inspect.signature(available[args.job]).parameters:
        parser.error(f"{args.job} keeps no state; leave out --run-dir")
    spark = SparkSession.builder.appName(f"fleetqc-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir, **options)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").option("escape", '"').csv(args.output)
    else:
        getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
