"""Run one job from the command line.

    python -m reelflow list
    python -m reelflow run <job> <base_dir> [--checkpoint-dir DIR] [--show N] [--out DIR]
    python -m reelflow import <ratings_csv> <movies_csv> <out_dir>

``run`` prints the first N rows of the job's result, or writes the whole
result as Parquet to ``--out`` (a folder that must not exist yet). ``import``
turns CSV exports into tables and prints their folder, the <base_dir> of ``run``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reelflow.plans import crawling, exploration, history, ingest, recommender


def _jobs() -> dict:
    jobs = {}
    for module in (exploration, history, recommender, crawling):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn).parameters
            params = list(signature)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "base_dir"] \
                    and not name.startswith("_") \
                    and not any(p.default is p.empty and p.kind is not p.VAR_KEYWORD for p in list(signature.values())[2:]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("base_dir", help="folder holding <table>.parquet files")
    run.add_argument("--checkpoint-dir", help="shared folder, when the session has none")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out", help="write the result here instead of printing it")
    load = sub.add_parser("import", help="turn CSV exports into tables")
    load.add_argument("ratings_csv")
    load.add_argument("movies_csv")
    load.add_argument("out_dir")
    args = parser.parse_args(argv)
    if args.command == "import":
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName("reelflow-import").getOrCreate()
        ingest.import_csv(spark, args.ratings_csv, args.movies_csv, args.out_dir).show()
        print(ingest.imported_tables(spark, args.out_dir))
        return 0
    jobs = _jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job}; see 'list'")
    from pyspark.sql import SparkSession

    from reelflow.session import distribute_package
    builder = SparkSession.builder.appName(f"reelflow-{args.job}")
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    distribute_package(spark)
    result = jobs[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
