"""Profiles of delivered data: late rows, copies, rejections, republished
files, delivery times and column layouts.

Each is an aggregate with map-side combine; none gathers a group in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.functions.money import exact_sum, sum_parts
from meterline.functions.trips import (
    CLEAN_COLUMNS,
    OPTIONAL_RAW_COLUMNS,
    TRIP_COLUMN_MAPPING,
    TRIP_KEY,
)
from meterline.operators.cleaning import rejection_reason, survivor_order
from meterline.operators.projections import add_missing_columns, find_column


def late_arrival_profile(
    df: DataFrame, ts: str = "pickup_datetime", year: str = "file_year", month: str = "file_month"
) -> DataFrame:
    """Per file period: all rows, rows of the period itself, late rows of the
    month just before, other strays, NULL pickups, and the largest lateness in
    hours before the file month's first instant."""
    start = F.make_timestamp(F.col(year), F.col(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    prev = F.add_months(F.make_date(F.col(year), F.col(month), F.lit(1)), -1)
    pickup = F.col(ts)
    in_period = (F.year(pickup) == F.col(year)) & (F.month(pickup) == F.col(month))
    late = (F.year(pickup) == F.year(prev)) & (F.month(pickup) == F.month(prev))
    hours = (F.unix_micros(start) - F.unix_micros(pickup)) / F.lit(3.6e9)
    return df.groupBy(F.col(year).alias("year"), F.col(month).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(in_period).cast("bigint").alias("in_period"),
        F.count_if(late).cast("bigint").alias("late_prev_month"),
        F.count_if(pickup.isNotNull() & ~in_period & ~late).cast("bigint").alias("other_period"),
        F.count_if(pickup.isNull()).cast("bigint").alias("null_pickup"),
        F.max(F.when(late, hours)).cast("double").alias("max_late_hours"),
    )


def period_spread(
    df: DataFrame, ts: str = "pickup_datetime", year: str = "file_year", month: str = "file_month"
) -> DataFrame:
    """Rows per (file period, pickup period), NULL pickup periods included."""
    return df.groupBy(
        F.col(year).alias("file_year"),
        F.col(month).alias("file_month"),
        F.year(ts).alias("pickup_year"),
        F.month(ts).alias("pickup_month"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def duplicate_trip_groups(clean: DataFrame, keys: Sequence[str] = TRIP_KEY) -> DataFrame:
    """Per period, trips reported more than once: groups, their rows, the rows
    a dedup removes, and groups whose copies agree in every column.

    Exact copies collapse first in an aggregate over all columns (combined on
    the map side, so even a huge group of copies stays one row per task); a
    second aggregate over the key then counts variants."""
    columns = [c for c in CLEAN_COLUMNS if c in clean.columns]
    variants = clean.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    groups = variants.groupBy(*keys).agg(
        F.first("pickup_year").alias("year"),
        F.first("pickup_month").alias("month"),
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("variants"),
    )
    dup = groups.where(F.col("rows") > 1)
    return dup.groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("dup_groups"),
        F.sum("rows").cast("bigint").alias("dup_rows"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("removed_rows"),
        F.count_if(F.col("variants") == 1).cast("bigint").alias("exact_groups"),
    )


def rejected_rows(
    derived: DataFrame, keys: Sequence[str] = TRIP_KEY, year: str = "file_year", month: str = "file_month"
) -> DataFrame:
    """The typed, derived rows that do not reach silver, each with ``reason``:
    the first validity rule it breaks, or 'duplicate' when it is valid but
    another row with the same trip key survives the dedup.

    Valid rows are first counted by key alone, and only those of repeated keys
    go on. Equal ones among them become one row with a count, the variants of a
    key are ranked in the order the dedup uses, and all but one row of the first
    variant are rejected. So a trip reported a million times is one row to shuffle."""
    rows = derived.withColumn("reason", rejection_reason(year, month))
    valid = rows.where(F.col("reason").isNull()).drop("reason")
    names = [F.col(key).alias(f"repeated_{key}") for key in keys]
    repeated = valid.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"repeated_{key}"))
    variants = valid.join(repeated, same, "left_semi").groupBy(*valid.columns).agg(F.count(F.lit(1)).alias("copies"))
    order = survivor_order([c for c in CLEAN_COLUMNS if c in derived.columns], keys)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order]))
    surplus = F.col("copies") - F.when(F.col("place") == 1, 1).otherwise(0)
    ranked = variants.withColumn("place", place).withColumn("surplus", surplus).where("surplus > 0")
    duplicates = ranked.select(*valid.columns, F.explode(F.sequence(F.lit(1).cast("bigint"), "surplus")).alias("copy")).drop("copy")
    return rows.where(F.col("reason").isNotNull()).unionByName(duplicates.withColumn("reason", F.lit("duplicate")))


def reason_counts(rejected: DataFrame, year: str = "file_year", month: str = "file_month") -> DataFrame:
    """Rejected rows per file period and reason."""
    return rejected.groupBy(F.col(year).alias("year"), F.col(month).alias("month"), "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def redelivery_diff(
    first: DataFrame, redelivered: DataFrame, columns: Sequence[str], year: str = "file_year", month: str = "file_month"
) -> DataFrame:
    """Multiset comparison of two deliveries of the same periods on whole rows
    (NULL equal to NULL): rows only in the first, only in the redelivery, and
    kept.

    Both sides are tagged and grouped together by every column, so equal rows
    meet in one aggregate without a join; a row present twice counts twice."""
    cols = list(columns)
    tagged = first.select(*cols, F.lit(1).alias("__a"), F.lit(0).alias("__b")).unionByName(
        redelivered.select(*cols, F.lit(0).alias("__a"), F.lit(1).alias("__b"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("__a").alias("a"), F.sum("__b").alias("b"))
    return per_row.groupBy(F.col(year).alias("year"), F.col(month).alias("month")).agg(
        F.sum("a").cast("bigint").alias("first_rows"),
        F.sum("b").cast("bigint").alias("redelivered_rows"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).cast("bigint").alias("only_first"),
        F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).cast("bigint").alias("only_redelivered"),
        F.sum(F.least("a", "b")).cast("bigint").alias("both"),
    )


def changed_periods(
    periods: DataFrame, redeliveries: DataFrame, last_run: dt.datetime
) -> DataFrame:
    """Periods whose latest delivery is after ``last_run``. ``periods`` has
    (year, month, delivered_at); ``redeliveries`` (year, month, delivered_at),
    possibly one row per republished trip row, so it is reduced per period
    first."""
    latest_re = redeliveries.groupBy("year", "month").agg(F.max("delivered_at").alias("re_at"))
    joined = periods.select("year", "month", F.col("delivered_at").alias("first_at")).join(
        latest_re, ["year", "month"], "full"
    )
    latest = F.greatest("first_at", "re_at")
    return (
        joined.select(
            "year",
            "month",
            latest.alias("latest_delivery"),
            (F.col("re_at").isNotNull() & (F.col("re_at") == latest)).alias("redelivered"),
        )
        .where(F.col("latest_delivery") > F.lit(last_run))
    )


def optional_column_report(df: DataFrame, input_name: str, optional: Sequence[str] = OPTIONAL_RAW_COLUMNS) -> DataFrame:
    """Per optional fee column: the input column that matches it ignoring
    case, and the non-NULL values it holds after NULL doubles are supplied
    for absent columns."""
    patched = add_missing_columns(df, optional)
    counts = patched.agg(*[F.count(name).cast("bigint").alias(name) for name in optional])
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(find_column(df, name)).cast("string").alias("matched_name"),
            F.col(name).alias("non_null"),
            F.lit(patched.schema[name].dataType.simpleString()).alias("result_type"),
        )
        for name in optional
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select(F.lit(input_name).alias("input_name"), "e.*")


def schema_drift(schema: StructType, layout: str, ignore: Sequence[str] = ("file_year", "file_month")) -> list[tuple]:
    """Rows (layout, column_name, raw_type, silver_column, status) describing
    one landing layout against the silver mapping. Works on the schema alone."""
    by_lower = {raw.lower(): (silver, raw) for silver, raw, _ in TRIP_COLUMN_MAPPING}
    optional = {c.lower() for c in OPTIONAL_RAW_COLUMNS}
    rows = []
    seen = set()
    for field in schema.fields:
        if field.name in ignore:
            continue
        match = by_lower.get(field.name.lower())
        if match is None:
            rows.append((layout, field.name, field.dataType.simpleString(), None, "extra"))
            continue
        silver, raw = match
        seen.add(raw.lower())
        status = "ok" if field.name == raw else "case_differs"
        rows.append((layout, field.name, field.dataType.simpleString(), silver, status))
    for silver, raw, _ in TRIP_COLUMN_MAPPING:
        if raw.lower() not in seen:
            status = "missing_optional" if raw.lower() in optional else "missing_required"
            rows.append((layout, raw, None, silver, status))
    return rows


SCHEMA_DRIFT_COLUMNS = "layout string, column_name string, raw_type string, silver_column string, status string"


AMOUNT_COLUMNS: tuple[str, ...] = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee",
)


def refund_profile(typed: DataFrame, year: str = "file_year", month: str = "file_month") -> DataFrame:
    """Per file period: rows, refunds (fare and total negative and no amount
    positive), the exact refunded total, and rows where only some amounts are
    negative. Silver drops both kinds through its non-negative rules."""
    no_positive = F.lit(True)
    for c in AMOUNT_COLUMNS:
        no_positive = no_positive & F.coalesce(F.col(c) <= 0, F.lit(True))
    refund = (F.col("fare_amount") < 0) & (F.col("total_amount") < 0) & no_positive
    some_negative = F.lit(False)
    for c in AMOUNT_COLUMNS:
        some_negative = some_negative | F.coalesce(F.col(c) < 0, F.lit(False))
    refund = F.coalesce(refund, F.lit(False))
    grouped = typed.groupBy(F.col(year).alias("year"), F.col(month).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(refund).cast("bigint").alias("refund_rows"),
        *sum_parts(F.when(refund, -F.col("total_amount")), "refunded"),
        F.count_if(some_negative & ~refund).cast("bigint").alias("partial_negative_rows"),
    )
    return grouped.select(
        "year", "month", "rows", "refund_rows",
        F.coalesce(exact_sum("refunded"), F.lit(0.0)).alias("refunded_total"),
        "partial_negative_rows",
    )
