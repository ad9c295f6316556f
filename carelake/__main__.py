"""Command line: list the jobs or run one and write its result.

    python -m carelake list
    python -m carelake run readmission_rate --data /data/extracts [--out /data/reports/rate]
        [--format parquet|csv] [--master local[*]] [--cluster-cores N] [--conf key=value]

Under spark-submit, run this file with the package on the Python path and pass
--cluster-cores (the master then comes from spark-submit).

Without --out the first rows are printed; --out must name a folder that does not exist yet. Jobs that keep state or publish tables need the
session's spark.checkpoint.dir (pass it with --conf spark.checkpoint.dir=<shared folder>).
"""

from __future__ import annotations

import argparse
import inspect

from carelake import jobs
from carelake.session import build_session, cluster_conf

HELPERS = {"star_tables", "staging_tables", "dashboard_pages"}


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and name not in HELPERS}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="carelake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder of <table>.parquet extracts")
    run.add_argument("--out", help="folder to write the result to")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--master", default=None,
                     help="Spark master; leave out under spark-submit (default: local[*])")
    run.add_argument("--cluster-cores", type=int, default=None,
                     help="total executor cores; applies the large-run settings sized for them")
    run.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.command == "list":
        for name, fn in sorted(found.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see `python -m carelake list`")
    extra = cluster_conf(args.cluster_cores) if args.cluster_cores else {}
    extra.update(dict(item.split("=", 1) for item in args.conf))
    master = args.master or (None if args.cluster_cores else "local[*]")
    spark = build_session(master, extra=extra)
    result = found[args.job](spark, args.data)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
