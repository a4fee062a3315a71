"""Run one job from the command line.

    python -m carbonledger JOB DATA_DIR [--show N] [--out PATH]
    spark-submit carbonledger/__main__.py JOB DATA_DIR ...

JOB is any function of ``carbonledger.plans.jobs`` or
``carbonledger.streaming.jobs``; DATA_DIR holds the raw tables. The result is
shown, or written as Parquet to ``--out`` (replacing what is there).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from carbonledger.plans import jobs
from carbonledger.streaming import jobs as stream_jobs


def find_job(name: str):
    for module in (jobs, stream_jobs):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="carbonledger", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    args = parser.parse_args(argv)
    fn = find_job(args.job)
    spark = SparkSession.builder.appName(f"carbonledger {args.job}").getOrCreate()
    result = fn(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
