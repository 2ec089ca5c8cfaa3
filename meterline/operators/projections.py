"""Column-level operators: lineage, periods, optional columns, typing,
calendar columns, duration, processing stamps and the silver column contract.

Each takes and returns a DataFrame and adds no shuffle; Catalyst fuses them
into the scan's whole-stage-codegen span.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.trips import (
    OPTIONAL_RAW_COLUMNS,
    REQUIRED_RAW_COLUMNS,
    SILVER_FIELDS,
    TRIP_COLUMN_MAPPING,
    spark_type,
    trip_duration_minutes,
)


class MissingColumnError(ValueError):
    """A landing input lacks a column silver cannot do without."""


def find_column(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` whose name equals ``name`` ignoring case."""
    lowered = name.lower()
    for column in df.columns:
        if column.lower() == lowered:
            return column
    return None


def add_lineage(
    df: DataFrame, batch_id: str, now: dt.datetime | Column, source_file: Column | None = None
) -> DataFrame:
    """Stamp ingestion time, source file and the run's batch id on each row.

    ``source_file`` defaults to the path of the file each row was read from,
    taken from the scan's file metadata."""
    source = source_file if source_file is not None else F.col("_metadata.file_path")
    return df.withColumns(
        {
            "ingestion_timestamp": F.lit(now).cast("timestamp"),
            "source_file": source,
            "batch_id": F.lit(batch_id),
        }
    )


def add_period(df: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Add ``pickup_year`` and ``pickup_month`` of the pickup instant (UTC)."""
    return df.withColumns({"pickup_year": F.year(ts), "pickup_month": F.month(ts)})


def add_missing_columns(
    df: DataFrame, optional: Sequence[str] = OPTIONAL_RAW_COLUMNS
) -> DataFrame:
    """Supply optional columns as NULL doubles where absent.

    The presence test ignores letter case, so a column spelled ``Airport_fee``
    keeps its values under the canonical name."""
    for name in optional:
        found = find_column(df, name)
        if found is None:
            df = df.withColumn(name, F.lit(None).cast("double"))
        elif found != name:
            df = df.withColumnRenamed(found, name)
    return df


def require_columns(df: DataFrame, required: Iterable[str] = REQUIRED_RAW_COLUMNS) -> None:
    """Raise MissingColumnError naming every required column ``df`` lacks."""
    missing = [name for name in required if find_column(df, name) is None]
    if missing:
        raise MissingColumnError(f"missing required columns: {', '.join(missing)}")


def _typed(column: Column, type_name: str | None) -> Column:
    if type_name is None:
        return column
    return column.try_cast(spark_type(type_name))


def standardize(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename and type the trip columns to their silver names in one select.

    Codes become int (fractions truncated toward zero; values outside the int
    range, NaN or unparsable text become NULL), amounts become double and
    timestamps timestamp; the flag is passed through. ``keep`` names extra
    columns carried after the trip columns; everything else is dropped."""
    df = add_missing_columns(df)
    require_columns(df)
    columns = [
        _typed(F.col(find_column(df, raw)), type_name).alias(name)
        for name, raw, type_name in TRIP_COLUMN_MAPPING
    ]
    return df.select(*columns, *[F.col(c) for c in keep])


def add_calendar_columns(df: DataFrame) -> DataFrame:
    """Add pickup and dropoff dates and the pickup day of month (UTC)."""
    return df.withColumns(
        {
            "pickup_date": F.to_date("pickup_datetime"),
            "dropoff_date": F.to_date("dropoff_datetime"),
            "pickup_day": F.dayofmonth("pickup_datetime"),
        }
    )


def add_duration(
    df: DataFrame, start: str = "pickup_datetime", end: str = "dropoff_datetime"
) -> DataFrame:
    """Add ``trip_duration_minutes`` from whole epoch seconds, rounded to 2."""
    return df.withColumn("trip_duration_minutes", trip_duration_minutes(start, end))


def add_trip_period(df: DataFrame) -> DataFrame:
    """Add ``pickup_year`` and ``pickup_month`` from the typed pickup time."""
    return add_period(df, "pickup_datetime")


def derive_trip_columns(df: DataFrame) -> DataFrame:
    """Calendar, period and duration columns of typed trips in one project."""
    return add_duration(add_trip_period(add_calendar_columns(df)))


def add_processed_timestamp(df: DataFrame, layer: str, now: dt.datetime) -> DataFrame:
    """Stamp ``<layer>_processed_timestamp`` with one run time for all rows."""
    return df.withColumn(f"{layer}_processed_timestamp", F.lit(now).cast("timestamp"))


def select_contract(
    df: DataFrame, fields: Sequence[tuple[str, str]] = SILVER_FIELDS
) -> DataFrame:
    """Fix the output to the named columns, in order and with their types."""
    return df.select(*[F.col(name).cast(spark_type(t)).alias(name) for name, t in fields])
