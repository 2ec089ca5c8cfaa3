"""Physical plans: broadcast zone joins, a partial limit before the dedup
shuffle, filters and column pruning at the scan, one scan per layout for
all rules."""

import io
import os
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from meterline.functions.trips import CLEAN_COLUMNS, FILE_PERIOD, SILVER_FIELDS, STANDARD_COLUMNS
from meterline.plans import reports
from meterline.plans.trip_plan import cleaned, deduplicated
from meterline.session import OPEN_FILES
from meterline.sources.partitions import overwrite_partitions


def plan_of(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_silver_plan_shape(spark, data_dir):
    plan = plan_of(reports.silver_trips(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    # The dedup keeps one row per key on the map side before the shuffle.
    assert plan.count("WindowGroupLimit") == 2
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("PushedFilters: [IsNotNull(file_year), IsNotNull(file_month), IsNotNull(trip_distance)") == 2


def test_flagship_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(reports.landing_to_daily_summary(spark, os.path.join(data_dir, "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 2
    for scan in scans:
        schema = scan.split("ReadSchema:", 1)[1]
        assert "passenger_count" not in schema and "tip_amount" not in schema
    assert "Window" not in plan


def test_all_rules_in_one_scan_per_layout(spark, data_dir):
    plan = plan_of(reports.landing_quality_checks(spark, os.path.join(data_dir, "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "landing_trips" in line]
    assert len(scans) == 2
    # Partial and final aggregates: one pair for all rules, one pair for the
    # distinct expected periods.
    assert plan.count("HashAggregate") == 4


def test_copies_are_removed_without_columns_that_follow_from_the_key(spark):
    types = dict(SILVER_FIELDS) | dict.fromkeys(FILE_PERIOD, "int")
    typed = spark.range(9).select(*[F.col("id").cast(types[n]).alias(n) for n in (*STANDARD_COLUMNS, *FILE_PERIOD)])
    unique = deduplicated(cleaned(typed))
    assert unique.columns == list(CLEAN_COLUMNS)
    plan = unique._jdf.queryExecution().optimizedPlan().toString()
    before_removal = plan[plan.index("Window ["):]
    assert "pickup_datetime#" in before_removal and "AS pickup_date#" not in before_removal


def test_months_are_written_without_sorting_them(spark, tmp_path):
    spark.conf.unset(OPEN_FILES)
    frame = spark.range(12).selectExpr("id", "2024 as pickup_year", "cast(id as int) + 1 as pickup_month").coalesce(1)
    overwrite_partitions(frame, str(tmp_path / "t"))
    assert int(spark.conf.get(OPEN_FILES)) > 0
    assert {(r[0], r[2]) for r in spark.read.parquet(str(tmp_path / "t")).collect()} == {(i, i + 1) for i in range(12)}
