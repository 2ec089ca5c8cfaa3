"""Quality rules on uncleaned rows built here, and the gate."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.operators import quality

COLS = ("year int, month int, pickup_datetime timestamp, dropoff_datetime timestamp, pickup_date date, "
        "trip_distance double, fare_amount double, total_amount double, pickup_location_id int, "
        "dropoff_location_id int, trip_duration_minutes double")


def row(year=2024, month=1, pickup=dt.datetime(2024, 1, 5, 10), distance=1.0, fare=5.0, total=7.0,
        duration=10.0, pu=1, do=2):
    return (year, month, pickup, pickup, pickup.date() if pickup else None, distance, fare, total, pu, do, duration)


def test_each_rule_counts_its_violations(spark):
    rows = [
        row(),
        row(pickup=None),
        row(distance=0.0),
        row(distance=None),
        row(distance=float("nan")),
        row(fare=-1.0),
        row(fare=None),
        row(total=-0.5),
        row(duration=0.0),
        row(duration=1440.0),
        row(duration=1440.02),
        row(pickup=dt.datetime(2024, 7, 1)),
        row(pickup=dt.datetime(2023, 12, 31, 23)),
        row(pu=None),
    ]
    df = spark.createDataFrame(rows, COLS)
    periods = spark.createDataFrame([(2024, 1), (2024, 2)], "year int, month int")
    out = quality.evaluate_rules(df, quality.trip_rules(dt.date(2024, 6, 30)), periods)
    got = {(r.month, r.rule_name): (r.failed_count, r.status) for r in out.collect()}
    assert got[(1, "row_count_positive")] == (0, "PASS")
    assert got[(2, "row_count_positive")] == (1, "FAIL")
    assert got[(1, "pickup_datetime_not_null")] == (1, "FAIL")
    assert got[(1, "pickup_date_not_null")] == (1, "FAIL")
    assert got[(1, "trip_distance_not_null")] == (1, "FAIL")
    assert got[(1, "trip_distance_positive")] == (1, "FAIL")  # NaN and NULL pass
    assert got[(1, "fare_amount_non_negative")] == (1, "FAIL")
    assert got[(1, "fare_amount_not_null")] == (1, "FAIL")
    assert got[(1, "total_amount_non_negative")] == (1, "FAIL")
    assert got[(1, "duration_positive")] == (1, "FAIL")
    assert got[(1, "duration_reasonable")] == (1, "FAIL")
    assert got[(1, "no_future_pickup_dates")] == (1, "FAIL")
    assert got[(1, "expected_year_month")] == (2, "FAIL")
    assert got[(1, "pickup_location_id_not_null")] == (1, "FAIL")
    assert got[(2, "expected_year_month")] == (0, "PASS")
    assert len(got) == 32


def test_as_of_day_itself_passes(spark):
    df = spark.createDataFrame([row(pickup=dt.datetime(2024, 1, 31, 23))], COLS)
    periods = spark.createDataFrame([(2024, 1)], "year int, month int")
    rules = [quality.no_future_pickup_dates(dt.date(2024, 1, 31))]
    assert quality.evaluate_rules(df, rules, periods).first().failed_count == 0
    rules = [quality.no_future_pickup_dates(dt.date(2024, 1, 30))]
    assert quality.evaluate_rules(df, rules, periods).first().failed_count == 1


def test_summary_report_and_gate(spark):
    df = spark.createDataFrame([row(), row(fare=-1.0, month=1)], COLS)
    periods = spark.createDataFrame([(2024, 1)], "year int, month int")
    wide = quality.count_violations(df, quality.trip_rules(dt.date(2030, 1, 1)), periods)
    results = quality.rule_results(wide, quality.trip_rules(dt.date(2030, 1, 1)))
    summary = quality.quality_summary(results, wide.select("year", "month", "row_count"))
    s = summary.first()
    assert (s.row_count, s.total_checks, s.passed_checks, s.failed_checks, s.status) == (2, 16, 15, 1, "FAIL")
    report = quality.validation_report(summary, results, [(2024, 2, "no data")], 2, dt.datetime(2026, 1, 1), "x")
    r = report.first()
    assert r.overall_status == "FAIL" and r.months_validated == 1 and len(r.runtime_failures) == 1
    with pytest.raises(quality.QualityGateError):
        quality.quality_gate(report)
    clean = quality.validation_report(
        summary.withColumn("status", F.lit("PASS")).withColumn("failed_checks", F.lit(0).cast("bigint")),
        results, [], 1, dt.datetime(2026, 1, 1), "x")
    assert quality.quality_gate(clean) == "PASS"
