"""Command line: run a warehouse load, or any job, against a source folder.

    python -m shopfloor load SOURCE_DIR WAREHOUSE_DIR 2021-01-01T00:00:00
    python -m shopfloor run  JOB SOURCE_DIR OUTPUT_DIR

``load`` publishes one run of the warehouse (calendar, product dimension,
work-order fact, rejects, watermarks). ``run`` writes the result of one job
(for example ``reports.step_durations_by_location``) as Parquet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib

from shopfloor.session import build_session


def _job(name: str):
    module, _, func = name.rpartition(".")
    if not module:
        raise SystemExit("name a job as <module>.<function>, e.g. reports.step_durations_by_location")
    return getattr(importlib.import_module(f"shopfloor.plans.{module}" if "." not in module else f"shopfloor.{module}"), func)


def main(argv=None) -> None:
    """Parse the command line and run a load or a job."""
    parser = argparse.ArgumentParser(prog="python -m shopfloor")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="publish one warehouse run")
    load.add_argument("source_dir")
    load.add_argument("warehouse_dir")
    load.add_argument("run_ts", type=dt.datetime.fromisoformat)
    run = sub.add_parser("run", help="write the result of one job as Parquet")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("output_dir")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "load":
        from shopfloor.plans.warehouse import run_load

        print(run_load(spark, args.source_dir, args.warehouse_dir, args.run_ts))
    else:
        _job(args.job)(spark, args.source_dir).write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()
