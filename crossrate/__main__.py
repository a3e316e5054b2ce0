"""Run one job from the command line.

    python -m crossrate build_country_profiles /data/ratings --output /out/profiles
    python -m crossrate --list

The job reads ``<data_dir>/<table>.parquet`` and, with ``--output``, its
result is written there (Parquet by default); without it the first rows are
shown.  Jobs that keep files of their own put them in the folder ``--store``.
Nothing that exists is overwritten.  Any ``--conf key=value`` is passed to the
Spark session, e.g. the shared ``spark.checkpoint.dir`` on a cluster.

Profiles straight from a review export and a country file:

    python -m crossrate profiles_from_files --reviews reviews.csv --countries countries.csv --output /out/profiles
"""

from __future__ import annotations

import argparse
import inspect
import sys

from crossrate import jobs
from crossrate.plans.profiles import profiles_from_files

FROM_FILES = "profiles_from_files"


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m crossrate", description="Run a crossrate job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--store", help="folder for the files a job keeps, e.g. the refreshed review table")
    parser.add_argument("--reviews", help="review export read by profiles_from_files")
    parser.add_argument("--countries", help="country file read by profiles_from_files")
    parser.add_argument("--format",default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default: the cluster's")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        for name in job_names():
            doc = (inspect.getdoc(getattr(jobs, name)) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    from_files = args.job == FROM_FILES
    if from_files:
        if not (args.reviews and args.countries and args.output):
            parser.error(f"{FROM_FILES} needs --reviews, --countries and --output")
    elif args.job not in job_names() or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    elif args.store and "store" not in inspect.signature(getattr(jobs, args.job)).parameters:
        parser.error(f"{args.job} keeps no files")

    from pyspark.sql import SparkSession

    from crossrate.session import build_session, intermediate_tables_removed

    extra = dict(item.split("=", 1) for item in args.conf)
    owned = SparkSession.getActiveSession() is None
    spark = build_session(master=args.master, app_name=f"crossrate-{args.job}", extra_conf=extra)
    with intermediate_tables_removed(spark):
        if from_files:
            profiles_from_files(spark, args.reviews, args.countries, args.output)
        else:
            result = getattr(jobs, args.job)(spark, args.data_dir, **({"store": args.store} if args.store else {}))
            if args.output:
                result.write.format(args.format).option("header", True).save(args.output)
            else:
                result.show(20, truncate=False)
    if owned:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
