"""Run one job over a folder of tables and write its result as Parquet.

    python -m touchline remaining_bonus_report /data/tables --out /data/out/report
    python -m touchline --list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from touchline.plans import history, ingest, models, pages, report, seasons
from touchline.session import CHECKPOINT_CONF, RECOMMENDED_CONF
from touchline.streaming import jobs as streaming

MODULES = (pages, report, history, ingest, models, seasons, streaming)


def jobs() -> dict:
    """Every public job ``(spark, tables_dir) -> DataFrame`` of the plan modules."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and code is not None
                    and getattr(fn, "__module__", "") == module.__name__
                    and code.co_varnames[:2] == ("spark", "tables_dir")):
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m touchline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder of <table>.parquet inputs")
    parser.add_argument("--out", help="where to write the result (Parquet)")
    parser.add_argument("--checkpoint-dir", help="folder that all executors share")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir or not args.out:
        parser.error("give a known job, a tables folder and --out")
    builder = SparkSession.builder.appName(f"touchline {args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if args.checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, args.checkpoint_dir)
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
