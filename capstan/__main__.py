"""Command line: list jobs, run one over a data folder, or answer a metric request.

    python -m capstan jobs
    python -m capstan run nightly_transform_run /data/postings --out /data/out/fact
    python -m capstan metrics /data/postings --metrics avg_salary --group-by category,metric_time__month \\
        --order=-avg_salary
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from capstan.session import configure


def _emit(df: DataFrame, out: str | None, show: int) -> None:
    if out:
        df.write.mode("errorifexists").parquet(out)
    else:
        df.show(show, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m capstan")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("job")
    run.add_argument("data_dir")
    metrics = sub.add_parser("metrics", help="aggregate metrics over the fact rows")
    metrics.add_argument("data_dir")
    metrics.add_argument("--metrics", default="active_postings,avg_salary")
    metrics.add_argument("--group-by", default="")
    metrics.add_argument("--order", default="", help="columns to sort by, '-' prefix for descending")
    for p in (run, metrics):
        p.add_argument("--out", help="write the result as Parquet to this new folder")
        p.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    from capstan.plans.catalogue import JOBS

    if args.command == "jobs":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = configure(SparkSession.builder.appName("capstan")).getOrCreate()
    if args.command == "run":
        if args.job not in JOBS:
            parser.error(f"unknown job {args.job!r}; see `python -m capstan jobs`")
        _emit(JOBS[args.job](spark, args.data_dir), args.out, args.show)
    else:
        from capstan.operators.metrics import query_metrics
        from capstan.plans.models import enriched

        names = [m for m in args.metrics.split(",") if m]
        group_by = [g for g in args.group_by.split(",") if g]
        order = [o for o in args.order.split(",") if o]
        result = query_metrics(enriched(spark, args.data_dir), names, group_by, order_by=order)
        _emit(result, args.out, args.show)
    return 0


if __name__ == "__main__":
    sys.exit(main())
