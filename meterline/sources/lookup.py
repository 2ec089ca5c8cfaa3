"""The zone lookup as delivered: a CSV file with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.zones import checked_lookup

ZONE_SCHEMA = "LocationID int, Borough string, Zone string, service_zone string"


def read_lookup_csv(spark: SparkSession, path: str, schema: str | None = ZONE_SCHEMA) -> DataFrame:
    """Read the lookup with its header; an empty unquoted field is NULL and
    every other value is kept byte for byte (no trimming). With
    ``schema=None`` types are inferred. Raises when an id is NULL or
    repeats, since a repeated id would multiply trips in the zone joins."""
    reader = spark.read.option("header", True).option("encoding", "UTF-8").option("mode", "FAILFAST")
    frame = reader.schema(schema).csv(path) if schema else reader.option("inferSchema", True).csv(path)
    checked_lookup(frame)
    return frame
