"""Command line: run one job over an input folder.

    python -m tillroll <job> <input-folder> [--show N] [--out PATH]

``--show`` prints the first N rows; ``--out`` writes the result as Parquet to a
path that must not exist yet.
``python -m tillroll --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job from --list and an input folder")
    from pyspark.sql import SparkSession

    # A batch run needs no web UI; keep it off so the run opens no port of its own.
    spark = (SparkSession.builder.appName(f"tillroll {args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        # Never replaces existing data: the write fails if the path already exists.
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
