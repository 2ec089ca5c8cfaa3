"""Aggregations: the gold summaries, row counts per period and profiles.

Every summary is one ``groupBy().agg()``; Spark plans a partial aggregate
before the shuffle, so a hot group (an airport zone, a busy month) is combined
on each map task and only one row per group and task crosses the network.
Money and distance are summed as exact integer cents (see
``meterline.functions.money``), so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.money import exact_mean, exact_sum, half_up_ratio, sum_parts
from meterline.functions.trips import PERIOD, STANDARD_COLUMNS, TRIP_KEY, ZONE_NAME_FIELDS

# Measures of the gold tables: (output name, kind, input column).
MEASURES: tuple[tuple[str, str, str], ...] = (
    ("total_revenue", "sum", "total_amount"),
    ("avg_total_amount", "mean", "total_amount"),
    ("avg_fare_amount", "mean", "fare_amount"),
    ("avg_trip_distance", "mean", "trip_distance"),
    ("avg_trip_duration_minutes", "mean", "trip_duration_minutes"),
    ("total_trip_distance", "sum", "trip_distance"),
)
MEASURE_NAMES: tuple[str, ...] = ("total_trips",) + tuple(m for m, _, _ in MEASURES)


def measure_parts(measures: Sequence[str], combine: bool = False) -> tuple[list[Column], list[Column]]:
    """Aggregate expressions and the final projection for the named measures.
    With ``combine``, the input rows hold such aggregates already (``trip_parts``)."""
    wanted = [m for m in MEASURES if m[0] in measures]
    inputs = sorted({column for _, _, column in wanted})
    if combine:
        names = ["total_trips", *(f"{column}__{part}" for column in inputs for part in ("sum", "n"))]
        aggs = [F.sum(name).alias(name) for name in names]
    else:
        aggs = [F.count(F.lit(1)).alias("total_trips")]
        for column in inputs:
            aggs.extend(sum_parts(column, column))
    finals = [F.col("total_trips").cast("bigint").alias("total_trips")]
    for name, kind, column in wanted:
        expr = exact_sum(column) if kind == "sum" else exact_mean(column)
        finals.append(expr.alias(name))
    return aggs, finals


def summarize(
    df: DataFrame, keys: Sequence[str | Column], measures: Sequence[str] = MEASURE_NAMES, combine: bool = False
) -> DataFrame:
    """Trips and exact rounded measures per group of ``keys``, from trips or,
    with ``combine``, from the rows of ``trip_parts``."""
    aggs, finals = measure_parts(measures, combine)
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    grouped = df.groupBy(*key_cols).agg(*aggs)
    return grouped.select(*grouped.columns[: len(key_cols)], *finals)


def trip_parts(silver: DataFrame) -> DataFrame:
    """Trip counts and exact sums per pickup day and pickup zone names: the
    finest groups that the three gold tables share. Sums of whole cents add up
    without rounding, so a table built from these equals one built from trips."""
    names = [f"pickup_{field}" for field in ZONE_NAME_FIELDS]
    return silver.groupBy(*PERIOD, "pickup_date", *names).agg(*measure_parts(MEASURE_NAMES)[0])


def daily_trip_summary(silver: DataFrame, combine: bool = False) -> DataFrame:
    """One row per pickup day with trips, with its period and all measures."""
    return summarize(silver, [*PERIOD, "pickup_date"], combine=combine)


def monthly_revenue_summary(silver: DataFrame, periods: DataFrame | None = None, combine: bool = False) -> DataFrame:
    """One row per period. With ``periods`` (columns pickup_year,
    pickup_month), a period without trips still gets a row: 0 trips and NULL
    measures."""
    summary = summarize(silver, list(PERIOD), combine=combine)
    if periods is None:
        return summary
    joined = periods.select(*PERIOD).join(summary, on=list(PERIOD), how="left")
    return joined.withColumn("total_trips", F.coalesce("total_trips", F.lit(0)).cast("bigint"))


ZONE_MEASURES = tuple(m for m in MEASURE_NAMES if m != "total_trip_distance")


def zone_trip_summary(silver: DataFrame, role: str = "pickup", combine: bool = False) -> DataFrame:
    """Trips and means per period and zone names of one role. Groups by the
    names, so ids sharing all names merge and unknown ids form one NULL group."""
    names = [f"{role}_borough", f"{role}_zone", f"{role}_service_zone"]
    return summarize(silver, [*PERIOD, *names], ZONE_MEASURES, combine)


def borough_monthly_revenue(silver: DataFrame) -> DataFrame:
    """Trips, revenue and revenue share per period and pickup borough.

    The share divides exact cent sums, so the shares of a period are stable;
    the period total comes from a window over the (small) grouped result."""
    grouped = silver.groupBy(*PERIOD, "pickup_borough").agg(
        F.count(F.lit(1)).alias("total_trips"), *sum_parts("total_amount", "rev")
    )
    period_total = F.sum("rev__sum").over(Window.partitionBy(*PERIOD))
    return grouped.withColumn("period__sum", period_total).select(
        *PERIOD,
        "pickup_borough",
        F.col("total_trips").cast("bigint").alias("total_trips"),
        exact_sum("rev").alias("total_revenue"),
        half_up_ratio("rev__sum", "period__sum", 4).alias("revenue_share"),
    )


def partition_row_counts(
    df: DataFrame, periods: DataFrame, year: str, month: str, layer: str | None = None
) -> DataFrame:
    """Rows per expected period, 0 for periods without rows. ``periods`` has
    columns ``year`` and ``month``."""
    counts = df.groupBy(F.col(year).alias("year"), F.col(month).alias("month")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    out = periods.select("year", "month").join(counts, ["year", "month"], "left").select(
        "year", "month", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )
    if layer is not None:
        out = out.select(F.lit(layer).alias("layer"), "*")
    return out


def layer_counts(derived: DataFrame, clean: Column, in_month: Column, year: str = "file_year", month: str = "file_month") -> DataFrame:
    """Per landing file period (``year``, ``month``), its landing, bronze and silver rows, from one read.

    Bronze keeps the rows of the file's own month (``in_month``), silver one row
    for each trip key among those that are ``clean``. Rows are first combined by
    period and key, with an empty key for the rest, then counted by period."""
    ok, own = (F.coalesce(rule, F.lit(False)) for rule in (clean, in_month))
    key = F.when(ok, F.struct(*TRIP_KEY)).alias("key")
    rows = derived.select(F.col(year).alias("year"), F.col(month).alias("month"), key, own.alias("own"))
    trips = rows.groupBy("year", "month", "key").agg(F.count(F.lit(1)).alias("n"), F.count_if("own").alias("own"))
    return trips.groupBy("year", "month").agg(
        F.sum("n").alias("landing"), F.sum("own").alias("bronze"), F.count("key").alias("silver")
    )


def null_profile(
    df: DataFrame, columns: Sequence[str] = STANDARD_COLUMNS, year: str = "file_year", month: str = "file_month"
) -> DataFrame:
    """NULL counts of many columns per period in one pass: one aggregate with
    a ``count_if`` per column, unpivoted to one row per column."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
    wide = df.groupBy(F.col(year).alias("year"), F.col(month).alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"), *aggs
    )
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
          for i, c in enumerate(columns)]
    )
    return wide.select("year", "month", "row_count", F.explode(entries).alias("e")).select(
        "year",
        "month",
        F.col("e.column_name").alias("column_name"),
        F.col("e.null_count").cast("bigint").alias("null_count"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def reconcile_row_counts(counts: DataFrame, periods: DataFrame) -> DataFrame:
    """Bronze rows against silver rows for each of ``periods``, from
    ``layer_counts``; rejected rows include collapsed copies."""
    bronze, silver = (F.coalesce(layer, F.lit(0)).cast("bigint") for layer in ("bronze", "silver"))
    return periods.select("year", "month").join(counts, ["year", "month"], "left").select(
        "year", "month", bronze.alias("bronze_rows"), silver.alias("silver_rows"), (bronze - silver).alias("rejected_rows")
    )


def kept_and_dropped(df: DataFrame, rule: Column, year: str = "file_year", month: str = "file_month") -> DataFrame:
    """Per period, rows a filter keeps and drops (a NULL predicate drops)."""
    return df.groupBy(F.col(year).alias("year"), F.col(month).alias("month")).agg(
        F.count_if(F.coalesce(rule, F.lit(False))).cast("bigint").alias("kept_rows"),
        F.count_if(~F.coalesce(rule, F.lit(False))).cast("bigint").alias("dropped_rows"),
    )


def approx_fare_percentiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per period, approximate 50th/90th/99th percentiles of fare and total.

    ``percentile_approx`` keeps a bounded quantile sketch per group that merges
    in partial aggregation, so a large month costs memory in the sketch size,
    not in its row count; each answer is a value of the group."""
    qs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    grouped = silver.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("fare_amount", qs, accuracy).alias("f"),
        F.percentile_approx("total_amount", qs, accuracy).alias("t"),
    )
    return grouped.select(
        *PERIOD,
        F.col("trips").cast("bigint").alias("trips"),
        *[F.col("f")[i].alias(f"fare_p{p}") for i, p in enumerate((50, 90, 99))],
        *[F.col("t")[i].alias(f"total_p{p}") for i, p in enumerate((50, 90, 99))],
    )


def approx_duration_by_zone(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pickup zone id over all periods, approximate median and 95th
    percentile of the duration. The hot airport zone is one group, but its
    sketch is built partially on every map task and merged, never gathered."""
    grouped = silver.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx(
            "trip_duration_minutes", F.array(F.lit(0.5), F.lit(0.95)), accuracy
        ).alias("q"),
    )
    return grouped.select(
        "pickup_location_id",
        F.col("trips").cast("bigint").alias("trips"),
        F.col("q")[0].alias("duration_p50"),
        F.col("q")[1].alias("duration_p95"),
    )


def approx_zone_pairs_daily(silver: DataFrame) -> DataFrame:
    """Per pickup day, distinct (pickup, dropoff) zone pairs and distinct
    pickup zones, counted exactly with a two-level aggregate: trips are first
    combined per (day, pair) on the map side, then pairs are counted per day.

    A HyperLogLog sketch misestimates days with few zones by one through
    register collisions, more than a 5% bound allows; the pairs of a day are
    bounded by the zone ids, so the exact count costs one small shuffle."""
    pairs = silver.groupBy("pickup_date", "pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return pairs.groupBy("pickup_date").agg(
        F.sum("n").cast("bigint").alias("trips"),
        F.count(F.lit(1)).cast("bigint").alias("zone_pairs"),
        F.countDistinct("pickup_location_id").cast("bigint").alias("pickup_zones"),
    )


def borough_flow_monthly(silver: DataFrame) -> DataFrame:
    """Trips, exact revenue, and mean distance and duration per period and
    (pickup borough, dropoff borough) pair; unknown zones form NULL groups."""
    aggs, finals = measure_parts(("total_trips", "total_revenue", "avg_trip_distance", "avg_trip_duration_minutes"))
    grouped = silver.groupBy(*PERIOD, "pickup_borough", "dropoff_borough").agg(*aggs)
    return grouped.select(*PERIOD, "pickup_borough", "dropoff_borough", *finals)


def payment_mix_monthly(silver: DataFrame) -> DataFrame:
    """Per period and payment type: trips, their share of the period's trips
    (half up to 4 places), exact revenue and the exact mean tip."""
    grouped = silver.groupBy(*PERIOD, "payment_type").agg(
        F.count(F.lit(1)).alias("total_trips"),
        *sum_parts("total_amount", "rev"),
        *sum_parts("tip_amount", "tip"),
    )
    period_trips = F.sum("total_trips").over(Window.partitionBy(*PERIOD))
    return grouped.withColumn("period_trips", period_trips).select(
        *PERIOD,
        "payment_type",
        F.col("total_trips").cast("bigint").alias("total_trips"),
        half_up_ratio("total_trips", "period_trips", 4).alias("trip_share"),
        exact_sum("rev").alias("total_revenue"),
        exact_mean("tip").alias("avg_tip_amount"),
    )


def revenue_cube(silver: DataFrame) -> DataFrame:
    """Trips and revenue for every subset of month, pickup borough and payment
    type, from all three down to the grand total.

    Trips are combined by all three first; the grouping sets are built from these
    few rows. A dimension outside a grouping is NULL and flagged, so a NULL without
    the flag is a group of its own. Means are over trips, not over subtotals."""
    measures = ("total_revenue", "avg_total_amount", "avg_trip_duration_minutes")
    parts = silver.groupBy(*PERIOD, "pickup_borough", "payment_type").agg(*measure_parts(measures)[0])
    dimensions = {"months": list(PERIOD), "boroughs": ["pickup_borough"], "payment_types": ["payment_type"]}
    columns = [c for names in dimensions.values() for c in names]
    subsets = [[c for names in chosen for c in names] for k in range(4) for chosen in combinations(dimensions.values(), k)]
    aggs, finals = measure_parts(measures, combine=True)
    flags = [F.grouping(names[0]).cast("boolean").alias(f"all_{flag}") for flag, names in dimensions.items()]
    return parts.groupingSets(subsets, *columns).agg(*aggs, *flags).select(*columns, *[f"all_{flag}" for flag in dimensions], *finals)
