"""Command line: run one job over a folder of raw extracts.

    python -m spark_cohorts JOB --source DIR [--format parquet|csv] [--as-of YYYY-MM-DD]
                                 [--output DIR] [--show N]

The result is written as Parquet to --output when given, else the first rows are shown.
Jobs that write (staging, export, publishing, the daily run) put their tables under the
session's `spark.checkpoint.dir`.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from spark_cohorts.plans import jobs
from spark_cohorts.session import AS_OF_CONF, configure


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spark_cohorts", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("--source", required=True, help="folder holding <extract>.<format> for the five extracts")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--as-of", default=None, help="reporting date, YYYY-MM-DD")
    parser.add_argument("--output", default=None, help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"spark_cohorts {args.job}").getOrCreate())
    if args.as_of:
        spark.conf.set(AS_OF_CONF, args.as_of)
    result = getattr(jobs, args.job)(spark, args.source, fmt=args.format)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    if args.job == "run_daily_refresh" and not result.where("status = 'failed'").isEmpty():
        raise SystemExit(1)


if __name__ == "__main__":
    main()
