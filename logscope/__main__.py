"""Command line: run one analysis job over a dataset folder.

    python -m logscope --list
    python -m logscope cron_avg_by_hour /data/cluster-logs
    python -m logscope noisy_nodes /data/cluster-logs --output /reports/noisy --format parquet
    python -m logscope day_report /data/cluster-logs --set month=Dec --set day=24
    python -m logscope convert_log_file /logs/messages --output /data/log-table

Without ``--output`` the first ``--show`` rows are printed; with it the whole
result is written (Parquet by default, replacing earlier output).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from logscope import jobs


def available_jobs() -> dict:
    """Public ``(spark, dataset)`` job functions of :mod:`logscope.jobs`."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "dataset"] and name not in {"logs", "lines", "feed"}:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logscope", description="Run a logscope job over a dataset folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("dataset", nargs="?", help="folder holding syslog_lines/node_logs/syslog_feed .parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--output", help="write the whole result here instead of printing")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=50, help="rows to print without --output")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    args = parser.parse_args(argv)

    if args.job == "convert_log_file":
        if not args.dataset or not args.output:
            parser.error("convert_log_file takes the path of a text log and --output")
        jobs.convert_log_file(SparkSession.builder.appName("logscope-convert").getOrCreate(), args.dataset, args.output)
        return
    registry = available_jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if args.job not in registry or not args.dataset:
        parser.error(f"unknown job {args.job!r} or missing dataset; use --list")

    spark = SparkSession.builder.appName(f"logscope-{args.job}").getOrCreate()
    chosen = dict(x.split("=", 1) for x in args.set)
    result = registry[args.job](spark, args.dataset, **{k: int(v) if v.isdigit() else v for k, v in chosen.items()})
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
