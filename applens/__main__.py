"""Run one applens job from the command line.

    python -m applens JOB TABLES_DIR [--out PATH] [--show N] [--master URL]
    python -m applens dashboard_from_csv /exports/apps
    spark-submit --py-files applens.zip -m applens kpi_summary /data/catalogue --out /tables/kpis

Without --out the first rows are shown; with --out the result is written
as parquet. `python -m applens --list` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from applens.jobs.registry import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="applens", description="Run one applens job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding app_listings.parquet and the other tables, or the CSV files for dashboard_from_csv")
    parser.add_argument("--out", help="write the result here as parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", help="Spark master, when not launched by spark-submit")
    parser.add_argument("--categories", help="comma-separated categories to keep, for jobs over the user filter")
    parser.add_argument("--min-rating", type=float, help="lowest rating to keep, for the same jobs")
    parser.add_argument("--min-installs", type=int, help="fewest installs to keep, for the same jobs")
    parser.add_argument("--cleaned", help="table written by listings_by_category to read instead of the landed text, for the same jobs")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list:
        print("\n".join(available))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"give a job ({', '.join(available)}) and a tables folder")

    picked = {name: getattr(args, name) for name in ("min_rating", "min_installs", "cleaned") if getattr(args, name) is not None}
    if args.categories:
        picked["categories"] = args.categories.split(",")
    accepted = inspect.signature(available[args.job]).parameters
    if picked and "picked" not in accepted and "categories" not in accepted:
        parser.error(f"{args.job} takes no user filter")

    builder = SparkSession.builder.appName(f"applens-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.tables_dir, **picked)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
