"""Run a job from the command line and write its result as Parquet.

    python -m medledger list
    python -m medledger <job> <tables-folder> <output-folder> [--master local[8]]

Jobs are the ``run_<name>`` entry points of the job modules, with their documented default
parameters.  Set ``spark.checkpoint.dir`` (``--conf spark.checkpoint.dir=...``) on a cluster.
"""

from __future__ import annotations

import argparse
import importlib
import sys

MODULES = ["medledger.plans.depression", "medledger.plans.diagnoses", "medledger.plans.billing",
           "medledger.plans.reports", "medledger.plans.supply", "medledger.plans.text_fields",
           "medledger.plans.safetynet", "medledger.plans.panel", "medledger.plans.labs",
           "medledger.plans.histories", "medledger.plans.summary", "medledger.streaming.charges",
           "medledger.streaming.lab_collections", "medledger.streaming.screenings"]


def jobs() -> dict:
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[len("run_"):]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="medledger", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables or not args.output:
        parser.error(f"unknown job or missing folders; jobs: {', '.join(sorted(available))}")
    from medledger.session import build_session

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, f"medledger-{args.job}", conf)
    available[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
