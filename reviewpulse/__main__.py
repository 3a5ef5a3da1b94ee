"""Run one report from the command line.

    python -m reviewpulse <report> <source_dir> [--out PATH] [--format parquet|csv] [--show N]

``source_dir`` holds the source tables (``app_reviews.parquet`` and so on).
With ``--out`` the result is written to a new folder at PATH; otherwise the
first rows are printed.
"""

from __future__ import annotations

import argparse

from reviewpulse import jobs
from reviewpulse.session import build_session


def report_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reviewpulse", description="Run an app-review NPS report.")
    parser.add_argument("report", choices=report_names())
    parser.add_argument("source_dir")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None, help="Spark master; by default the one spark-submit gives")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    df = getattr(jobs, args.report)(spark, args.source_dir)
    if args.out:
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
