"""Readers for the delivered tables: landing trip rows of both layouts, the
republished files, the zone lookup and the list of expected periods.

A landing table holds the rows of many monthly files, with the file's period
in ``file_year`` and ``file_month``. Each layout keeps its own column types,
so each is read by its own scan and typed before the two are combined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import use_utc

LANDING_TABLES: tuple[tuple[str, str], ...] = (
    ("legacy", "landing_trips_legacy"),
    ("current", "landing_trips"),
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def landing_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The raw landing rows of each layout, keyed by layout name."""
    return {layout: read_table(spark, root, name) for layout, name in LANDING_TABLES}


def expected_periods(spark: SparkSession, root: str) -> DataFrame:
    """The expected periods as (year, month, file_name, file_layout,
    delivered_at), one row each."""
    periods = read_table(spark, root, "landing_periods")
    return periods.select(
        F.col("period_year").cast("int").alias("year"),
        F.col("period_month").cast("int").alias("month"),
        "file_name",
        "file_layout",
        "delivered_at",
    ).dropDuplicates(["year", "month"])


def period_range(spark: SparkSession, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """Consecutive calendar months from ``first`` to ``last`` inclusive, as
    (year, month)."""
    months = F.sequence(
        F.lit(dt.date(first[0], first[1], 1)),
        F.lit(dt.date(last[0], last[1], 1)),
        F.expr("INTERVAL 1 MONTH"),
    )
    return (
        spark.range(1)
        .select(F.explode(months).alias("d"))
        .select(F.year("d").alias("year"), F.month("d").alias("month"))
    )
