"""Run one job over a folder of tables and show or save its result.

    python -m aerolog <job> <tables-folder> [--day YYYY-MM-DD] [--end-day YYYY-MM-DD] [--zone NAME] [--out PATH] [--show N]

Uses the session's ``spark.checkpoint.dir`` for the folders jobs write to.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from aerolog.plans.catalog import JOBS


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="aerolog")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables")
    parser.add_argument("--day", help="first local day, by default today")
    parser.add_argument("--end-day", help="last local day, for jobs over a range")
    parser.add_argument("--zone", dest="tz", help="time zone of local days")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    chosen = {name: value for name in ("day", "end_day", "tz") if (value := getattr(args, name)) is not None}
    if unknown := chosen.keys() - inspect.signature(JOBS[args.job]).parameters:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"aerolog-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.tables, **chosen)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
