"""Row filters of the silver stage and the fixed-survivor deduplication.

A row survives a filter only when its predicate is TRUE, so a NULL in a
compared column rejects the row without an explicit null test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.trips import CLEAN_COLUMNS, KEY_DETERMINED, LINEAGE_COLUMNS, TRIP_KEY, in_period

MAX_DURATION_MINUTES = 24 * 60


def keep_in_period_rule(
    ts: str = "pickup_datetime", year: str = "file_year", month: str = "file_month"
) -> Column:
    return in_period(ts, year, month)


def not_null_rule(columns: Sequence[str]) -> Column:
    rule = F.lit(True)
    for name in columns:
        rule = rule & F.col(name).isNotNull()
    return rule


def positive_rule(column: str) -> Column:
    return F.col(column) > 0


def non_negative_rule(columns: Sequence[str]) -> Column:
    rule = F.lit(True)
    for name in columns:
        rule = rule & (F.col(name) >= 0)
    return rule


def range_rule(column: str, above: float, at_most: float) -> Column:
    return (F.col(column) > above) & (F.col(column) <= at_most)


def keep_in_period(
    df: DataFrame, ts: str = "pickup_datetime", year: str = "file_year", month: str = "file_month"
) -> DataFrame:
    """Keep rows whose pickup falls in the month of their file; strays and NULL
    pickups are dropped, never moved to another month."""
    return df.where(keep_in_period_rule(ts, year, month))


def require_not_null(
    df: DataFrame,
    columns: Sequence[str] = (
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_location_id",
        "dropoff_location_id",
    ),
) -> DataFrame:
    return df.where(not_null_rule(columns))


def require_positive(df: DataFrame, column: str = "trip_distance") -> DataFrame:
    return df.where(positive_rule(column))


def require_non_negative(
    df: DataFrame, columns: Sequence[str] = ("fare_amount", "total_amount")
) -> DataFrame:
    return df.where(non_negative_rule(columns))


def require_range(
    df: DataFrame,
    column: str = "trip_duration_minutes",
    above: float = 0.0,
    at_most: float = MAX_DURATION_MINUTES,
) -> DataFrame:
    """Keep rows with ``above < column <= at_most``."""
    return df.where(range_rule(column, above, at_most))


def _ok(rule: Column) -> Column:
    return F.coalesce(rule, F.lit(False))


# Rejection reasons of the silver stage, in the order they are tested; a row
# carries the first that applies.
REJECTION_REASONS: tuple[str, ...] = (
    "pickup_null",
    "outside_file_period",
    "dropoff_null",
    "distance_not_positive",
    "fare_negative",
    "total_negative",
    "duration_out_of_range",
    "location_null",
)


def rejection_reason(
    year: str = "file_year", month: str = "file_month", distance_rule: Column | None = None
) -> Column:
    """The first silver validity rule a typed, derived trip row breaks, or NULL
    when it passes all eleven. ``distance_rule`` may stand in for the rule that
    distances are positive."""
    if distance_rule is None:
        distance_rule = positive_rule("trip_distance")
    return (
        F.when(F.col("pickup_datetime").isNull(), "pickup_null")
        .when(~_ok(in_period("pickup_datetime", year, month)), "outside_file_period")
        .when(F.col("dropoff_datetime").isNull(), "dropoff_null")
        .when(~_ok(distance_rule), "distance_not_positive")
        .when(~_ok(F.col("fare_amount") >= 0), "fare_negative")
        .when(~_ok(F.col("total_amount") >= 0), "total_negative")
        .when(
            ~_ok(range_rule("trip_duration_minutes", 0.0, MAX_DURATION_MINUTES)),
            "duration_out_of_range",
        )
        .when(
            F.col("pickup_location_id").isNull() | F.col("dropoff_location_id").isNull(),
            "location_null",
        )
    )


def clean_rule(year: str = "file_year", month: str = "file_month") -> Column:
    """All eleven silver validity predicates as one conjunction."""
    return (
        not_null_rule(("pickup_datetime", "dropoff_datetime"))
        & in_period("pickup_datetime", year, month)
        & positive_rule("trip_distance")
        & non_negative_rule(("fare_amount", "total_amount"))
        & range_rule("trip_duration_minutes", 0.0, MAX_DURATION_MINUTES)
        & not_null_rule(("pickup_location_id", "dropoff_location_id"))
    )


def clean_trips(df: DataFrame, year: str = "file_year", month: str = "file_month") -> DataFrame:
    """Keep typed, derived trip rows that pass every silver validity rule."""
    return df.where(clean_rule(year, month))


def survivor_order(columns: Sequence[str], keys: Sequence[str] = TRIP_KEY) -> list[str]:
    """Non-key, non-lineage columns in their given order: the tie-break that
    picks the surviving copy. For the trip key, columns computed from the key
    alone are left out: they are equal within a group, so the survivor is the
    same and the sort compares fewer fields."""
    skip = set(keys) | set(LINEAGE_COLUMNS) | {"silver_processed_timestamp"}
    if tuple(keys) == TRIP_KEY:
        skip |= set(KEY_DETERMINED)
    return [c for c in columns if c not in skip]


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] = TRIP_KEY,
    order_by: Sequence[str] | None = None,
    place: str | None = None,
) -> DataFrame:
    """One row per key (NULL keys match each other). Rows that are distributed by
    ``place``, a column that follows from the key, stay where they are.

    The survivor is the first row in ascending order of ``order_by`` (default:
    the remaining columns in output order), NULLs last, so reruns and any
    partitioning keep the same row. ``row_number() = 1`` lets Spark insert a
    partial group limit before the shuffle, so a key with many copies sends at
    most one row per map task across the network."""
    order = list(order_by) if order_by is not None else survivor_order([c for c in df.columns if c != place], keys)
    window = Window.partitionBy(*([place] if place else []), *keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("__survivor", F.row_number().over(window)).where(
        F.col("__survivor") == 1
    ).drop("__survivor")


def without_trips(trips: DataFrame, others: DataFrame, keys: Sequence[str] = TRIP_KEY) -> DataFrame:
    """``trips`` whose key is not among ``others``."""
    others = others.select(*[F.col(key).alias(f"other_{key}") for key in keys])
    rule = F.lit(True)
    for key in keys:
        rule = rule & F.col(key).eqNullSafe(F.col(f"other_{key}"))
    return trips.join(others, rule, "left_anti")


def clean_output(df: DataFrame) -> DataFrame:
    """The cleaned-trip columns in their contract order."""
    return df.select(*CLEAN_COLUMNS)
