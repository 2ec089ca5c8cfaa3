"""Reports over the delivered tables, each a function of (spark, root).

``root`` is the folder holding the delivered tables (``landing_trips``,
``landing_trips_legacy``, ``landing_redeliveries``, ``taxi_zones``,
``landing_periods``, one Parquet dataset each). Trips are never collected. Most
reports are lazy; those that join the zone lookup check it first, and those that
save files (a quarantine table, a validation report) write them under the
session's shared checkpoint folder when they are called.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.trips import (
    CLEAN_COLUMNS,
    FILE_PERIOD,
    STANDARD_COLUMNS,
    TRIP_KEY,
)
from meterline.operators import cleaning, demand, duration_model, fare_store, profiles, quality, routes, summaries, zones
from meterline.operators.projections import add_calendar_columns, add_duration, derive_trip_columns
from meterline.plans import config, corrections, history
from meterline.plans.trip_plan import (
    RunStamp,
    cleaned,
    deduplicated,
    silver_from_typed,
    silver_trips as build_silver,
    trip_key_rows,
    trip_keys,
    typed_landing,
    typed_trips,
)
from meterline.session import run_folder
from meterline.sources.partitions import compact_partitions, overwrite_partitions
from meterline.sources.reports import write_json_report
from meterline.sources.tables import (
    expected_periods,
    landing_tables,
    period_range,
    read_table,
)


def _published(spark: SparkSession) -> DataFrame:
    return period_range(spark, config.PUBLISHED_FIRST, config.PUBLISHED_LAST)


def published_days() -> tuple[dt.date, dt.date]:
    """The first and the last published day."""
    year, month = config.PUBLISHED_LAST
    return dt.date(*config.PUBLISHED_FIRST, 1), dt.date(year, month, calendar.monthrange(year, month)[1])


def published_rule() -> Column:
    """Whether a silver trip lies in the published periods."""
    at = F.col("pickup_year") * 12 + F.col("pickup_month")
    first, last = (year * 12 + month for year, month in (config.PUBLISHED_FIRST, config.PUBLISHED_LAST))
    return at.between(first, last)


def with_silver_period(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.col("pickup_year")).withColumn("month", F.col("pickup_month"))


# ---------------------------------------------------------------- typing


def standardize_trips(spark: SparkSession, root: str) -> DataFrame:
    """Both landing layouts renamed and typed to the silver names and types,
    with the file period carried."""
    return typed_landing(spark, root)


def add_calendar_columns_report(spark: SparkSession, root: str) -> DataFrame:
    """Pickup and dropoff dates and pickup day of every typed landing row."""
    return add_calendar_columns(typed_landing(spark, root)).select(
        "pickup_datetime", "dropoff_datetime", "pickup_date", "dropoff_date", "pickup_day"
    )


def trip_duration_minutes_report(spark: SparkSession, root: str) -> DataFrame:
    """Duration in minutes of every typed landing row."""
    return add_duration(typed_landing(spark, root)).select(
        "pickup_datetime", "dropoff_datetime", "trip_duration_minutes"
    )


def add_period_report(spark: SparkSession, root: str) -> DataFrame:
    """How the rows of each landing file spread over pickup periods."""
    return profiles.period_spread(typed_landing(spark, root))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: rows of its month, late rows of the month before,
    other strays and NULL pickups."""
    return profiles.late_arrival_profile(typed_landing(spark, root))


def landing_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Columns of each landing layout against the silver mapping."""
    rows = []
    for layout, raw in landing_tables(spark, root).items():
        rows.extend(profiles.schema_drift(raw.schema, layout))
    return spark.createDataFrame(rows, profiles.SCHEMA_DRIFT_COLUMNS)


# ---------------------------------------------------------------- filters


def _filter_counts(spark: SparkSession, root: str, rule) -> DataFrame:
    return summaries.kept_and_dropped(derive_trip_columns(typed_landing(spark, root)), rule)


def keep_in_period_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file period, rows whose pickup lies in the file's month and others."""
    return _filter_counts(spark, root, cleaning.keep_in_period_rule())


def require_not_null_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file period, rows with both times and both location ids present."""
    return _filter_counts(
        spark,
        root,
        cleaning.not_null_rule(
            ("pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id")
        ),
    )


def require_positive_distance_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file period, rows with a positive distance and others."""
    return _filter_counts(spark, root, cleaning.positive_rule("trip_distance"))


def require_non_negative_amounts_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file period, rows whose fare and total are zero or more."""
    return _filter_counts(spark, root, cleaning.non_negative_rule(("fare_amount", "total_amount")))


def require_duration_range_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file period, rows with a duration in (0, 1440] minutes."""
    return _filter_counts(
        spark, root, cleaning.range_rule("trip_duration_minutes", 0.0, cleaning.MAX_DURATION_MINUTES)
    )


def clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """Typed landing rows that pass all eleven validity rules, copies kept."""
    return cleaned(typed_landing(spark, root)).select(*CLEAN_COLUMNS)


def deduplicate_trips(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned trips collapsed to one fixed survivor per trip key."""
    return deduplicated(cleaned(typed_landing(spark, root)))


def _enrich_role(spark: SparkSession, root: str, role: str) -> DataFrame:
    trips = cleaned(typed_landing(spark, root)).select(*TRIP_KEY).distinct()
    lookup, broadcastable = zones.checked_lookup(read_table(spark, root, "taxi_zones"))
    out = zones.enrich(trips, lookup, role, broadcastable)
    return out.select(*TRIP_KEY, f"{role}_borough", f"{role}_zone", f"{role}_service_zone")


def enrich_pickup_zone(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated trip keys with the pickup zone's names."""
    return _enrich_role(spark, root, "pickup")


def enrich_dropoff_zone(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated trip keys with the dropoff zone's names."""
    return _enrich_role(spark, root, "dropoff")


def silver_trips(spark: SparkSession, root: str) -> DataFrame:
    """The silver table built from the delivered tables."""
    return build_silver(spark, root)


def select_contract_report(spark: SparkSession, root: str) -> DataFrame:
    """Position, name and type of every silver column, per landing layout."""
    stamp = RunStamp()
    lookup = read_table(spark, root, "taxi_zones")
    rows = []
    for layout in ("current", "legacy"):
        silver = silver_from_typed(typed_landing(spark, root, stamp, (layout,)), lookup, stamp)
        for i, field in enumerate(silver.schema.fields, start=1):
            rows.append((layout, i, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "layout string, position int, column_name string, data_type string")


# ---------------------------------------------------------------- zones


def alias_dimension_report(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup in the pickup and the dropoff role, stacked."""
    lookup = read_table(spark, root, "taxi_zones")
    parts = []
    for role in ("pickup", "dropoff"):
        aliased = zones.alias_dimension(lookup, role)
        parts.append(
            aliased.select(
                F.lit(role).alias("role"),
                *[F.col(f"{role}_{c}").alias(c) for c in ("location_id", "borough", "zone", "service_zone")],
            )
        )
    return parts[0].unionByName(parts[1])


def lookup_validation(spark: SparkSession, root: str) -> DataFrame:
    """Checks of the zone lookup before any join."""
    return zones.lookup_validation(read_table(spark, root, "taxi_zones"))


def unmatched_zone_ids(spark: SparkSession, root: str) -> DataFrame:
    """Location ids used by silver trips that the lookup does not know."""
    lookup, broadcastable = zones.checked_lookup(read_table(spark, root, "taxi_zones"))
    trips = trip_keys(spark, root, with_zones=False).select("pickup_location_id", "dropoff_location_id")
    return zones.unmatched_zone_ids(trips, lookup, broadcastable)


# ---------------------------------------------------------------- gold


def landing_to_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per day straight from landing rows, without files.

    Uses distinct trip keys only: every measure is a function of the key."""
    return summaries.summarize(trip_key_rows(spark, root), ["pickup_date"])


def daily_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """The daily gold table: trips, revenue, means and distance per pickup day, stamped with one run time."""
    stamp = RunStamp()
    return summaries.daily_trip_summary(trip_keys(spark, root, with_zones=False)).withColumn(
        "gold_processed_timestamp", F.lit(stamp.now).cast("timestamp")
    )


def monthly_revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    """The monthly gold table for the published periods; a period without trips still has a row with 0 trips."""
    stamp = RunStamp()
    periods = _published(spark).select(F.col("year").alias("pickup_year"), F.col("month").alias("pickup_month"))
    return summaries.monthly_revenue_summary(trip_keys(spark, root, with_zones=False), periods).withColumn(
        "gold_processed_timestamp", F.lit(stamp.now).cast("timestamp")
    )


def zone_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """The zone gold table: trips, revenue and means per month and pickup zone names (ids sharing names merge)."""
    stamp = RunStamp()
    return summaries.zone_trip_summary(trip_keys(spark, root), "pickup").withColumn(
        "gold_processed_timestamp", F.lit(stamp.now).cast("timestamp")
    )


def dropoff_zone_summary(spark: SparkSession, root: str) -> DataFrame:
    """The zone summary keyed by dropoff zone names."""
    return summaries.zone_trip_summary(trip_keys(spark, root), "dropoff")


def borough_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Trips, exact revenue and revenue share per month and pickup borough."""
    return summaries.borough_monthly_revenue(trip_keys(spark, root))


def gold_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Summed trips of each gold table against the silver row count, over the
    published periods. One plan: the silver shuffle is shared by the four branches."""
    silver = trip_keys(spark, root).where(published_rule())
    silver_rows = silver.agg(F.count(F.lit(1)).alias("silver_rows"))
    tables = {
        "daily_trip_summary": summaries.daily_trip_summary(silver),
        "monthly_revenue_summary": summaries.monthly_revenue_summary(silver),
        "zone_trip_summary": summaries.zone_trip_summary(silver),
    }
    parts = [
        t.agg(F.sum("total_trips").cast("bigint").alias("gold_trips")).select(F.lit(name).alias("table_name"), "gold_trips")
        for name, t in tables.items()
    ]
    parts.append(silver_rows.select(F.lit(None).cast("string").alias("table_name"), "silver_rows"))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    # Four rows: the silver count is spread to the three gold rows by a
    # window over the whole (tiny) stack.
    everything = Window.partitionBy()
    return stacked.withColumn("silver_total", F.max("silver_rows").over(everything)).where(
        F.col("table_name").isNotNull()
    ).select(
        "table_name",
        F.coalesce("gold_trips", F.lit(0)).cast("bigint").alias("gold_trips"),
        F.col("silver_total").cast("bigint").alias("silver_rows"),
        (F.coalesce("gold_trips", F.lit(0)) == F.col("silver_total")).alias("consistent"),
    )


def approx_fare_percentiles_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of fare and total per month (1% rank error)."""
    return summaries.approx_fare_percentiles(trip_keys(spark, root, with_zones=False))


def approx_duration_median_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile duration per pickup zone id over all months."""
    return summaries.approx_duration_by_zone(trip_keys(spark, root, with_zones=False))


def approx_distinct_zone_pairs_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct pickup-dropoff zone pairs and pickup zones per day."""
    return summaries.approx_zone_pairs_daily(trip_keys(spark, root, with_zones=False))


# ---------------------------------------------------------------- counts


def _landing_periods(spark: SparkSession, root: str) -> DataFrame:
    return expected_periods(spark, root)


def _layer_counts(spark: SparkSession, root: str) -> DataFrame:
    rows = derive_trip_columns(typed_landing(spark, root))
    return summaries.layer_counts(rows, cleaning.clean_rule(), cleaning.keep_in_period_rule())


def partition_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per expected period in the landing, bronze and silver layers."""
    counts = _landing_periods(spark, root).select("year", "month").join(_layer_counts(spark, root), ["year", "month"], "left")
    layers = [F.struct(F.lit(name).alias("layer"), F.coalesce(name, F.lit(0)).cast("bigint").alias("row_count"))
              for name in ("landing", "bronze", "silver")]
    return counts.select("year", "month", F.inline(F.array(*layers))).select("layer", "year", "month", "row_count")


def reconcile_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bronze against silver rows per published period."""
    return summaries.reconcile_row_counts(_layer_counts(spark, root), _published(spark))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the 19 standardized columns per landing file period."""
    return summaries.null_profile(typed_landing(spark, root), STANDARD_COLUMNS)


def empty_periods(spark: SparkSession, root: str) -> DataFrame:
    """Expected periods whose landing data holds no row of their own month."""
    periods = _landing_periods(spark, root)
    kept = (
        cleaning.keep_in_period(typed_landing(spark, root))
        .groupBy(F.col("file_year").alias("year"), F.col("file_month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return periods.join(kept, ["year", "month"], "left_anti").select(
        "year", "month", F.when(F.col("file_name").isNull(), "missing").otherwise("0 rows").alias("error")
    )


def duplicate_trip_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per month, trips reported more than once among cleaned rows: groups, rows, removed rows, exact groups."""
    return profiles.duplicate_trip_groups(cleaned(typed_landing(spark, root)).select(*CLEAN_COLUMNS))


def rejected_trip_reasons(spark: SparkSession, root: str, quarantine_root: str | None = None) -> DataFrame:
    """Every landing row that does not reach silver, with the first reason it
    fails, written to a quarantine table partitioned by file period; returns
    the counts per period and reason, read back from that table."""
    target = quarantine_root or run_folder(spark, "quarantine")
    rejected = profiles.rejected_rows(derive_trip_columns(typed_landing(spark, root, RunStamp())))
    overwrite_partitions(compact_partitions(rejected, None, period=FILE_PERIOD), target, FILE_PERIOD)
    return profiles.reason_counts(spark.read.parquet(target))


def redelivery_diff(spark: SparkSession, root: str) -> DataFrame:
    """Republished files against their first delivery, as multisets of rows."""
    first = read_table(spark, root, "landing_trips")
    again = read_table(spark, root, "landing_redeliveries")
    columns = first.columns
    chosen = None
    for y, m in config.REDELIVERED_PERIODS:
        cond = (F.col("file_year") == y) & (F.col("file_month") == m)
        chosen = cond if chosen is None else chosen | cond
    return profiles.redelivery_diff(first.where(chosen), again.where(chosen), columns)


def changed_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods delivered or republished after the last run."""
    periods = _landing_periods(spark, root)
    again = read_table(spark, root, "landing_redeliveries").select(
        F.col("file_year").alias("year"), F.col("file_month").alias("month"), "delivered_at"
    )
    return profiles.changed_periods(periods, again, config.LAST_RUN)


# ---------------------------------------------------------------- quality


def _landing_rule_input(spark: SparkSession, root: str) -> DataFrame:
    typed = derive_trip_columns(typed_landing(spark, root))
    return typed.withColumn("year", F.col("file_year")).withColumn("month", F.col("file_month"))


def _landing_rules(spark: SparkSession, root: str, names: tuple[str, ...] | None, as_of: dt.date) -> DataFrame:
    rules = quality.trip_rules(as_of)
    if names is not None:
        rules = [r for r in rules if r.name in names]
    return quality.evaluate_rules(_landing_rule_input(spark, root), rules, _landing_periods(spark, root))


def landing_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """All sixteen rules over uncleaned typed landing rows, per file period."""
    return _landing_rules(spark, root, None, config.REVIEW_AS_OF)


def _single_rule(name: str):
    def report(spark: SparkSession, root: str) -> DataFrame:
        return _landing_rules(spark, root, (name,), config.REVIEW_AS_OF)

    report.__name__ = name
    report.__doc__ = f"The {name} rule over uncleaned typed landing rows, per file period."
    return report


row_count_positive = _single_rule("row_count_positive")
trip_distance_positive = _single_rule("trip_distance_positive")
fare_amount_non_negative = _single_rule("fare_amount_non_negative")
total_amount_non_negative = _single_rule("total_amount_non_negative")
duration_positive = _single_rule("duration_positive")
duration_reasonable = _single_rule("duration_reasonable")
no_future_pickup_dates = _single_rule("no_future_pickup_dates")
expected_year_month = _single_rule("expected_year_month")


def not_null_checks(spark: SparkSession, root: str) -> DataFrame:
    """The eight not-NULL rules over uncleaned typed landing rows."""
    names = tuple(f"{c}_not_null" for c in quality.NOT_NULL_COLUMNS)
    return _landing_rules(spark, root, names, config.REVIEW_AS_OF)


def _silver_rules(spark: SparkSession, root: str, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    silver = with_silver_period(trip_keys(spark, root, with_zones=False))
    periods = _published(spark)
    results = quality.evaluate_rules(silver, quality.trip_rules(as_of), periods)
    counts = summaries.partition_row_counts(silver, periods, "year", "month")
    return results, counts


def evaluate_rules(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen rules for every published silver period in one pass."""
    return _silver_rules(spark, root, config.REVIEW_AS_OF)[0]


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per silver period: row count and checks passed and failed."""
    results, counts = _silver_rules(spark, root, config.REVIEW_AS_OF)
    return quality.quality_summary(results, counts)


def quality_gate(spark: SparkSession, root: str, report_root: str | None = None) -> DataFrame:
    """The verdict on clean silver and on uncleaned landing rows. Each case's
    report is saved before the gate decides."""
    target = report_root or run_folder(spark, "quality-gate")
    now = RunStamp().now
    rows = []
    cases = {
        "silver": (with_silver_period(trip_keys(spark, root, with_zones=False)), _published(spark), config.PUBLISH_AS_OF),
        "landing": (_landing_rule_input(spark, root), _landing_periods(spark, root), config.REVIEW_AS_OF),
    }
    for name, (df, periods, as_of) in cases.items():
        results = quality.evaluate_rules(df, quality.trip_rules(as_of), periods)
        counts = summaries.partition_row_counts(df, periods, "year", "month")
        summary = quality.quality_summary(results, counts)
        months = periods.count()
        report = quality.validation_report(summary, results, [], months, now, name)
        saved = write_json_report(report, f"{target}/{name}", "validation_report", now)
        stored = spark.read.json(saved)
        try:
            quality.quality_gate(stored)
            allowed = True
        except quality.QualityGateError:
            allowed = False
        status, failed = stored.select("overall_status", "months_failed").first()
        rows.append((name, status, allowed, int(failed)))
    return spark.createDataFrame(
        rows, "case_name string, overall_status string, gold_allowed boolean, failed_periods bigint"
    )


def borough_flow_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per month between pickup and dropoff boroughs."""
    return summaries.borough_flow_monthly(trip_keys(spark, root))


def payment_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Trips, share, revenue and mean tip per month and payment type."""
    return summaries.payment_mix_monthly(build_silver(spark, root))


def refund_profile(spark: SparkSession, root: str) -> DataFrame:
    """Refunds per landing file period: rows that negate every amount, their
    exact refunded total, and rows with only some negative amounts."""
    return profiles.refund_profile(typed_landing(spark, root))


def charge_gap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Silver totals against the sum of their charges, per month and payment type."""
    return demand.charge_gap_audit(deduplicated(cleaned(typed_landing(spark, root))))


def weekly_zone_demand(spark: SparkSession, root: str) -> DataFrame:
    """Typical demand of the published years per pickup zone, weekday and hour."""
    first, last = published_days()
    trips = trip_key_rows(spark, root).where(F.col("pickup_date").between(first, last))
    return demand.weekly_zone_demand(trips, read_table(spark, root, "taxi_zones"), first, last)


def peak_trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """The largest number of trips under way at once, per date."""
    return demand.peak_trips_under_way(trip_key_rows(spark, root))


# ---------------------------------------------------------------- routes and cubes


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """All totals and subtotals by month, pickup borough and payment type."""
    return summaries.revenue_cube(build_silver(spark, root))


def route_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per published month, routes gained and lost since the month before and their trips."""
    return routes.route_turnover(trip_key_rows(spark, root), _published(spark))


def route_fare_outliers(spark: SparkSession, root: str, outlier_root: str | None = None) -> DataFrame:
    """What each route usually costs, and how many of its trips cost far more or
    less; these trips are written to a table with their route's median fare."""
    trips = trip_key_rows(spark, root)
    target = run_folder(spark, "route-fares")
    routes.route_fares(trips).write.mode("overwrite").parquet(target)
    usual = spark.read.parquet(target)
    routes.fare_outliers(trips, usual).write.mode("overwrite").parquet(outlier_root or run_folder(spark, "fare-outliers"))
    return usual


def zone_importance(spark: SparkSession, root: str) -> DataFrame:
    """Per published month, where cabs end up if they keep following demand."""
    return routes.zone_importance(trip_key_rows(spark, root), read_table(spark, root, "taxi_zones"), _published(spark))


def fare_quantile_store(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Daily fare summaries, stored, and the percentiles of every 30 days that they give."""
    target = store_root or run_folder(spark, "daily-fares")
    fare_store.store_daily_fares(trip_key_rows(spark, root), target)
    first, last = published_days()
    return fare_store.rolling_fares(spark.read.parquet(target), first, last)


def quarantine_reprocess(spark: SparkSession, root: str, accepted_root: str | None = None) -> DataFrame:
    """What the quarantined rows would become if trips of no distance were valid;
    rows that would pass are written as silver rows to a table of their own."""
    quarantine = run_folder(spark, "quarantine")
    rejected_trip_reasons(spark, root, quarantine)
    return corrections.reprocess_quarantine(
        spark, quarantine, trip_key_rows(spark, root), accepted_root or run_folder(spark, "accepted-trips"),
        read_table(spark, root, "taxi_zones"), F.col("trip_distance") >= 0)


def published_revenue_history(spark: SparkSession, root: str, history_root: str | None = None) -> DataFrame:
    """Every version of each published month's trips and revenue. First deliveries
    are recorded first, then republished files, as they would arrive."""
    target = history_root or run_folder(spark, "revenue-history")
    months = _published(spark).select(F.col("year").alias("pickup_year"), F.col("month").alias("pickup_month"))
    times = expected_periods(spark, root).select(F.col("year").alias("file_year"), F.col("month").alias("file_month"), "delivered_at")
    first = typed_landing(spark, root).join(F.broadcast(times), list(FILE_PERIOD), "left").withColumn("revision", F.lit(0))
    due = months.join(times.withColumnsRenamed(dict(zip(FILE_PERIOD, ("pickup_year", "pickup_month")))), ["pickup_year", "pickup_month"], "left")
    history.record_deliveries(first, due.withColumn("revision", F.lit(0)), target)
    again = typed_trips(read_table(spark, root, "landing_redeliveries"), (*FILE_PERIOD, "delivered_at")).withColumn("revision", F.lit(1))
    sent = again.select(F.col("file_year").alias("pickup_year"), F.col("file_month").alias("pickup_month"), "delivered_at", "revision").distinct()
    history.record_deliveries(again, sent.join(months, ["pickup_year", "pickup_month"], "left_semi"), target)
    return history.versions(spark.read.parquet(target))


def wait_for_next_fare(spark: SparkSession, root: str) -> DataFrame:
    """How soon the next rider gets in where a trip ends, per zone and hour."""
    return demand.wait_for_next_fare(trip_key_rows(spark, root))


def predict_trip_duration(spark: SparkSession, root: str) -> DataFrame:
    """Predicted against actual minutes of the trips after the training months."""
    trips = trip_key_rows(spark, root).where(published_rule())
    month = F.col("pickup_year") * 12 + F.col("pickup_month")
    last = config.TRAINED_UNTIL[0] * 12 + config.TRAINED_UNTIL[1]
    target = run_folder(spark, "duration-model")
    duration_model.learn_durations(trips.where(month <= last)).write.mode("overwrite").parquet(target)
    later = trips.where(month > last).select(*TRIP_KEY, F.col("trip_duration_minutes").alias("actual_minutes"))
    return duration_model.predict_durations(later, spark.read.parquet(target))
