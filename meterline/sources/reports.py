"""Sinks for run records: JSON reports kept as history, and whole-table
replacement of small unpartitioned tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame


def report_name(name: str, now: dt.datetime) -> str:
    """``<name>_YYYYMMDD_HHMMSS`` in UTC."""
    if now.tzinfo is not None:
        now = now.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return f"{name}_{now.strftime('%Y%m%d_%H%M%S')}"


def write_json_report(df: DataFrame, root: str, name: str, now: dt.datetime) -> str:
    """Save a (small) report as one JSON-lines file in a folder named for its
    UTC time, and return that folder. Earlier reports are kept: an existing
    folder of the same name is an error, never overwritten. NULL fields are
    written as JSON nulls, so every field is present."""
    path = f"{root.rstrip('/')}/{report_name(name, now)}"
    df.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned (small) table as a whole with one file."""
    df.coalesce(1).write.mode("overwrite").parquet(path)
