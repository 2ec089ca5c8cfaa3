"""Declarative data-quality rules evaluated in one pass.

A rule is a name, a per-row violation predicate (or a per-period test on the
row count) and a description. ``evaluate_rules`` computes every rule of every
period in a single ``groupBy().agg()`` of ``count_if`` expressions and then
unpivots, so the cost is one scan however many rules or periods there are.
A check passes only with zero violations; a NULL predicate is not a violation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL_COLUMNS: tuple[str, ...] = (
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_date",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "pickup_location_id",
    "dropoff_location_id",
)


@dataclass(frozen=True)
class Rule:
    name: str
    description: str
    violation: Column | None = None  # None: the rule tests the row count


def row_count_positive() -> Rule:
    return Rule("row_count_positive", "row count > 0")


def not_null(column: str) -> Rule:
    return Rule(f"{column}_not_null", f"{column} is not null", F.col(column).isNull())


def _compared(name: str, column: str, condition: str) -> Rule:
    """A rule that every value of ``column`` meets ``condition``; NULLs pass."""
    text = f"{column} {condition}"
    return Rule(name, text, ~F.expr(text))


def trip_distance_positive() -> Rule:
    return _compared("trip_distance_positive", "trip_distance", "> 0")


def fare_amount_non_negative() -> Rule:
    return _compared("fare_amount_non_negative", "fare_amount", ">= 0")


def total_amount_non_negative() -> Rule:
    return _compared("total_amount_non_negative", "total_amount", ">= 0")


def duration_positive() -> Rule:
    return _compared("duration_positive", "trip_duration_minutes", "> 0")


def duration_reasonable() -> Rule:
    return _compared("duration_reasonable", "trip_duration_minutes", f"<= {24 * 60}")


def no_future_pickup_dates(as_of: dt.date | None = None) -> Rule:
    limit = F.lit(as_of) if as_of is not None else F.current_date()
    return Rule("no_future_pickup_dates", "pickup_date <= as-of date",
                F.col("pickup_date") > limit)


def expected_year_month(year: str = "year", month: str = "month") -> Rule:
    """Rows whose pickup year or month differs from the period they are
    stored under; the period comes from the folder or file, never from the
    pickup itself."""
    ts = F.col("pickup_datetime")
    return Rule(
        "expected_year_month",
        "pickup year and month = those of the period",
        (F.year(ts) != F.col(year)) | (F.month(ts) != F.col(month)),
    )


def trip_rules(as_of: dt.date | None = None, year: str = "year", month: str = "month") -> list[Rule]:
    """The sixteen checks of a trip period, in report order."""
    return [
        row_count_positive(),
        *[not_null(c) for c in NOT_NULL_COLUMNS],
        trip_distance_positive(),
        fare_amount_non_negative(),
        total_amount_non_negative(),
        duration_positive(),
        duration_reasonable(),
        no_future_pickup_dates(as_of),
        expected_year_month(year, month),
    ]


def count_violations(
    df: DataFrame, rules: Sequence[Rule], periods: DataFrame, year: str = "year", month: str = "month"
) -> DataFrame:
    """The wide, one-row-per-period aggregate behind ``evaluate_rules``:
    ``year``, ``month``, ``row_count`` and one violation count per rule
    (column ``r<i>``). Small enough to materialize and reuse."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, rule in enumerate(rules):
        if rule.violation is not None:
            aggs.append(F.count_if(rule.violation).alias(f"r{i}"))
    wide = df.groupBy(F.col(year).alias("year"), F.col(month).alias("month")).agg(*aggs)
    joined = periods.select("year", "month").join(wide, ["year", "month"], "left")
    return joined.withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("bigint"))


def rule_results(wide: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Unpivot ``count_violations`` output to one row per period and rule."""
    entries = []
    for i, rule in enumerate(rules):
        if rule.violation is None:
            failed = F.when(F.col("row_count") > 0, 0).otherwise(1)
        else:
            failed = F.coalesce(F.col(f"r{i}"), F.lit(0))
        entries.append(
            F.struct(
                F.lit(rule.name).alias("rule_name"),
                failed.cast("bigint").alias("failed_count"),
                F.lit(rule.description).alias("description"),
            )
        )
    long = wide.select("year", "month", F.explode(F.array(*entries)).alias("e"))
    return long.select(
        "year",
        "month",
        F.col("e.rule_name").alias("rule_name"),
        F.when(F.col("e.failed_count") == 0, "PASS").otherwise("FAIL").alias("status"),
        F.col("e.failed_count").alias("failed_count"),
        F.col("e.description").alias("description"),
    )


def evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], periods: DataFrame, year: str = "year", month: str = "month"
) -> DataFrame:
    """One row per period of ``periods`` (columns year, month) and rule:
    ``(year, month, rule_name, status, failed_count, description)``.

    ``df`` carries its period in columns ``year`` and ``month``; an expected
    period without rows counts 0 violations (and fails row_count_positive)."""
    return rule_results(count_violations(df, rules, periods, year, month), rules)


def quality_summary(results: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Per period: row count, checks run, passed and failed, and PASS only
    when no check failed. ``row_counts`` has columns year, month, row_count."""
    per_period = results.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("status") == "PASS").alias("passed_checks"),
    )
    joined = per_period.join(row_counts.select("year", "month", "row_count"), ["year", "month"], "left")
    return joined.select(
        F.col("year").cast("bigint").alias("year"),
        F.col("month").cast("bigint").alias("month"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.when(F.col("total_checks") == F.col("passed_checks"), "PASS").otherwise("FAIL").alias("status"),
        F.col("total_checks").cast("bigint").alias("total_checks"),
        F.col("passed_checks").cast("bigint").alias("passed_checks"),
        (F.col("total_checks") - F.col("passed_checks")).cast("bigint").alias("failed_checks"),
    )


def validation_report(
    summary: DataFrame,
    results: DataFrame,
    failures: Sequence[tuple[int, int, str]],
    months_expected: int,
    now: dt.datetime,
    source: str,
    layer: str = "silver",
) -> DataFrame:
    """The one-row run record of a validation.

    ``summary`` is ``quality_summary``'s output, ``results`` the per-rule rows
    and ``failures`` the (year, month, error) of periods that could not be
    read, as found on the driver while opening them.
    The status is PASS only with no failed period and no runtime failure. The
    nested lists hold one entry per period, so they grow with the number of
    periods, never with the data."""
    checks = results.groupBy("year", "month").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("rule_name"), F.col("status"), F.col("failed_count"), F.col("description")
                )
            )
        ).alias("checks")
    )
    per_period = summary.join(
        checks.select(
            F.col("year").cast("bigint").alias("year"), F.col("month").cast("bigint").alias("month"), "checks"
        ),
        ["year", "month"],
        "left",
    )
    period_struct = F.struct(
        "year", "month", "row_count", "status", "total_checks", "passed_checks", "failed_checks", "checks"
    )
    totals = per_period.agg(
        F.count(F.lit(1)).alias("months_validated"),
        F.count_if(F.col("status") == "PASS").alias("months_passed"),
        F.count_if(F.col("status") == "FAIL").alias("months_failed"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("total_rows_validated"),
        F.sort_array(F.collect_list(period_struct)).alias("results"),
    )
    failure_list = failure_array(failures)
    report = totals.withColumn("runtime_failures", failure_list)
    return report.select(
        F.lit("meterline_trip_pipeline").alias("pipeline"),
        F.lit(layer).alias("layer"),
        F.lit("meterline declarative rules").alias("validation_tooling"),
        F.lit(source).alias("source"),
        F.when((F.col("months_failed") == 0) & (F.size("runtime_failures") == 0), "PASS")
        .otherwise("FAIL")
        .alias("overall_status"),
        F.lit(months_expected).cast("bigint").alias("months_expected"),
        F.col("months_validated").cast("bigint").alias("months_validated"),
        F.col("months_passed").cast("bigint").alias("months_passed"),
        F.col("months_failed").cast("bigint").alias("months_failed"),
        "runtime_failures",
        F.col("total_rows_validated").cast("bigint").alias("total_rows_validated"),
        "results",
        F.lit(now).cast("timestamp").alias("created_at_utc"),
    )


FAILURE_TYPE = "array<struct<year:int,month:int,error:string>>"


def failure_array(failures: Sequence[tuple[int, int, str]]) -> Column:
    """A literal array of (year, month, error) structs."""
    items = [
        F.struct(F.lit(int(y)).cast("int").alias("year"), F.lit(int(m)).cast("int").alias("month"),
                 F.lit(str(e)).alias("error"))
        for y, m, e in sorted(failures)
    ]
    return F.array(*items).cast(FAILURE_TYPE) if items else F.array().cast(FAILURE_TYPE)


class QualityGateError(RuntimeError):
    """Validation failed; downstream publication must not run."""


def quality_gate(report: DataFrame) -> str:
    """Read the report's overall status; raise QualityGateError on FAIL."""
    status = report.select("overall_status").first()["overall_status"]
    if status != "PASS":
        raise QualityGateError(f"data quality validation status is {status}")
    return status
