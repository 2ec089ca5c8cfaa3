"""Run the pipeline from the command line.

    python -m meterline --landing s3a://bucket/landing --lookup s3a://bucket/lookup/zones.csv \\
        --out s3a://bucket/lake --first 2024-01 --last 2024-12

Landing files are expected as ``<landing>/trips_YYYY-MM.parquet`` (the name
pattern is configurable); a period whose file is absent is reported as
missing. Layers are written under ``<out>/bronze``, ``silver``, ``quality``
and ``gold``. The exit status is non-zero when any stage fails.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from meterline.plans import jobs
from meterline.plans.trip_plan import RunStamp
from meterline.session import build_session
from meterline.sources.landing import LandingFile
from meterline.sources.lookup import read_lookup_csv


def _month(text: str) -> tuple[int, int]:
    year, month = text.split("-")
    return int(year), int(month)


def _periods(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    out = []
    y, m = first
    while (y, m) <= last:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meterline", description="Run bronze, silver, quality and gold.")
    parser.add_argument("--landing", required=True, help="folder of monthly landing files")
    parser.add_argument("--lookup", required=True, help="zone lookup CSV with a header")
    parser.add_argument("--out", required=True, help="root of the bronze, silver, quality and gold layers")
    parser.add_argument("--first", required=True, type=_month, help="first period, YYYY-MM")
    parser.add_argument("--last", required=True, type=_month, help="last period, YYYY-MM")
    parser.add_argument("--name", default="trips_{year}-{month:02d}.parquet", help="landing file name pattern")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=None,
                        help="as-of day for the future-date rule (default: today)")
    parser.add_argument("--max-files", type=int, default=0,
                        help="cap on files per period for bronze and silver; 0 for no cap")
    args = parser.parse_args(argv)

    existing = SparkSession.getActiveSession()
    spark = build_session("meterline")
    files = []
    for y, m in _periods(args.first, args.last):
        path = f"{args.landing.rstrip('/')}/{args.name.format(year=y, month=m)}"
        files.append(LandingFile(y, m, path))
    out = args.out.rstrip("/")
    config = jobs.PipelineConfig(
        tuple(files), f"{out}/bronze", f"{out}/silver", f"{out}/quality", f"{out}/gold",
        args.as_of, args.max_files or None,
    )
    try:
        jobs.run_pipeline(spark, config, read_lookup_csv(spark, args.lookup), RunStamp())
    except Exception as error:  # reported as the exit status; the manifests hold the details
        print(f"meterline: {error}", file=sys.stderr)
        return 1
    finally:
        if existing is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
