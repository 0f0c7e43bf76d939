"""Run one job from the command line.

    python -m cinelex JOB FOLDER [--out PATH] [--show N] [--state PATH]

FOLDER holds the tables as ``{FOLDER}/{name}.parquet``. With ``--out`` the
result is written there as Parquet (the folder must not exist); otherwise the
first ``--show`` rows are printed. Files the job keeps (reports, models,
checkpoints) go under the session's ``spark.checkpoint.dir``. Jobs that keep a
table or a stream current go on from the folder given with ``--state``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cinelex import jobs


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if not n.startswith("_") and f.__module__ == jobs.__name__
    )


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m cinelex", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--state", help="folder from which a maintenance or streaming job goes on")
    args = parser.parse_args()
    job = getattr(jobs, args.job)
    if args.state and "state" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no state")

    spark = SparkSession.builder.appName(f"cinelex-{args.job}").getOrCreate()
    result = job(spark, args.folder, **({"state": args.state} if args.state else {}))
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
