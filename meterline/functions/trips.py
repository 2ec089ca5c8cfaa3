"""Trip schema, trip key and the column expressions every stage shares.

The silver layer renames and types the raw landing columns; these tuples are
the single statement of that mapping, so readers, rules and writers agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Landing-to-silver mapping in silver order: (silver name, raw landing name,
# silver type). A type of None passes the raw value through uncast.
TRIP_COLUMN_MAPPING: tuple[tuple[str, str, str | None], ...] = (
    ("vendor_id", "VendorID", "int"),
    ("pickup_datetime", "tpep_pickup_datetime", "timestamp"),
    ("dropoff_datetime", "tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "passenger_count", "double"),
    ("trip_distance", "trip_distance", "double"),
    ("rate_code_id", "RatecodeID", "int"),
    ("store_and_forward_flag", "store_and_fwd_flag", None),
    ("pickup_location_id", "PULocationID", "int"),
    ("dropoff_location_id", "DOLocationID", "int"),
    ("payment_type", "payment_type", "int"),
    ("fare_amount", "fare_amount", "double"),
    ("extra", "extra", "double"),
    ("mta_tax", "mta_tax", "double"),
    ("tip_amount", "tip_amount", "double"),
    ("tolls_amount", "tolls_amount", "double"),
    ("improvement_surcharge", "improvement_surcharge", "double"),
    ("total_amount", "total_amount", "double"),
    ("congestion_surcharge", "congestion_surcharge", "double"),
    ("airport_fee", "airport_fee", "double"),
)

# Raw fee columns that older files may lack; they are supplied as NULL doubles.
OPTIONAL_RAW_COLUMNS: tuple[str, ...] = ("congestion_surcharge", "airport_fee")

STANDARD_COLUMNS: tuple[str, ...] = tuple(name for name, _, _ in TRIP_COLUMN_MAPPING)
REQUIRED_RAW_COLUMNS: tuple[str, ...] = tuple(
    raw for _, raw, _ in TRIP_COLUMN_MAPPING if raw not in OPTIONAL_RAW_COLUMNS
)

# Eight columns that identify one reported trip; rows equal on all of them are
# copies of the same trip.
TRIP_KEY: tuple[str, ...] = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "trip_distance",
    "fare_amount",
    "total_amount",
)

# Columns computed from key columns alone, hence constant within a group of
# rows sharing the trip key; ordering by them cannot change a survivor.
KEY_DETERMINED: tuple[str, ...] = (
    "pickup_date",
    "dropoff_date",
    "pickup_year",
    "pickup_month",
    "pickup_day",
    "trip_duration_minutes",
)

PERIOD: tuple[str, str] = ("pickup_year", "pickup_month")
FILE_PERIOD: tuple[str, str] = ("file_year", "file_month")
LINEAGE_COLUMNS: tuple[str, ...] = ("ingestion_timestamp", "source_file", "batch_id")
ZONE_NAME_FIELDS: tuple[str, ...] = ("borough", "zone", "service_zone")

# Columns of cleaned trips before zone enrichment, in output order.
CLEAN_COLUMNS: tuple[str, ...] = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_date",
    "dropoff_date",
    "pickup_year",
    "pickup_month",
    "pickup_day",
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "rate_code_id",
    "store_and_forward_flag",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "total_amount",
)

_T = {
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "timestamp": TimestampType(),
    "date": DateType(),
}

# The 35 silver columns, their order and types.
SILVER_FIELDS: tuple[tuple[str, str], ...] = (
    ("vendor_id", "int"),
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("pickup_date", "date"),
    ("dropoff_date", "date"),
    ("pickup_year", "int"),
    ("pickup_month", "int"),
    ("pickup_day", "int"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("trip_duration_minutes", "double"),
    ("rate_code_id", "int"),
    ("store_and_forward_flag", "string"),
    ("pickup_location_id", "int"),
    ("pickup_borough", "string"),
    ("pickup_zone", "string"),
    ("pickup_service_zone", "string"),
    ("dropoff_location_id", "int"),
    ("dropoff_borough", "string"),
    ("dropoff_zone", "string"),
    ("dropoff_service_zone", "string"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("total_amount", "double"),
    ("ingestion_timestamp", "timestamp"),
    ("source_file", "string"),
    ("batch_id", "string"),
    ("silver_processed_timestamp", "timestamp"),
)
SILVER_COLUMNS: tuple[str, ...] = tuple(name for name, _ in SILVER_FIELDS)
SILVER_SCHEMA = StructType([StructField(n, _T[t], True) for n, t in SILVER_FIELDS])


def spark_type(name: str):
    return _T[name]


def trip_duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Minutes between two instants, each cut to whole epoch seconds, rounded
    half up to two decimals; NULL when either end is NULL."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    seconds = F.unix_seconds(end) - F.unix_seconds(start)
    return F.round(seconds / F.lit(60.0), 2)


def pickup_period(ts: str | Column = "pickup_datetime") -> list[Column]:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return [F.year(ts).alias("pickup_year"), F.month(ts).alias("pickup_month")]


def in_period(ts: str | Column, year: str | Column, month: str | Column) -> Column:
    """TRUE when the instant lies in the given calendar month (UTC session);
    NULL, hence not kept by a filter, when the instant is NULL."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    year = F.col(year) if isinstance(year, str) else year
    month = F.col(month) if isinstance(month, str) else month
    return (F.year(ts) == year) & (F.month(ts) == month)
