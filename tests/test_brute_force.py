"""Reports without a registered statement, checked against brute force:
exact quantile ranks and distinct counts for the approximate reports, and
DuckDB over the shared stages for tables that carry run-time stamps."""

import math
import os

import duckdb
import pytest

from meterline.plans import reports
from meterline.plans.sql import stages, statement

TABLES = ("landing_trips", "landing_trips_legacy", "landing_redeliveries", "taxi_zones", "landing_periods")


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    c.execute(f"CREATE TABLE silver_rows AS {stages()} SELECT * FROM silver")
    return c


def _norm(row):
    return tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in row)


def _rows(rows):
    return sorted((_norm(r) for r in rows), key=repr)


def test_silver_rows_match_apart_from_run_values(spark, folder, con):
    silver = reports.silver_trips(spark, folder).drop(
        "ingestion_timestamp", "source_file", "batch_id", "silver_processed_timestamp")
    cols = ", ".join(silver.columns)
    assert _rows(silver.collect()) == _rows(con.execute(f"SELECT {cols} FROM silver_rows").fetchall())


def _rank_ok(values, v, q):
    n = len(values)
    at_most = sum(1 for x in values if x <= v) / n
    below = sum(1 for x in values if x < v) / n
    return at_most >= q - 0.01 and below <= q + 0.01


def test_approx_percentiles_within_rank_error(spark, folder, con):
    groups = {}
    for y, m, fare, total in con.execute(
            "SELECT pickup_year, pickup_month, fare_amount, total_amount FROM silver_rows").fetchall():
        groups.setdefault((y, m), ([], []))
        groups[(y, m)][0].append(fare)
        groups[(y, m)][1].append(total)
    for r in reports.approx_fare_percentiles_monthly(spark, folder).collect():
        fares, totals = groups[(r.pickup_year, r.pickup_month)]
        assert r.trips == len(fares)
        for q, f, t in ((0.5, r.fare_p50, r.total_p50), (0.9, r.fare_p90, r.total_p90), (0.99, r.fare_p99, r.total_p99)):
            assert f in fares and _rank_ok(fares, f, q)
            assert t in totals and _rank_ok(totals, t, q)


def test_approx_duration_by_zone_within_rank_error(spark, folder, con):
    groups = {}
    for zone, d in con.execute("SELECT pickup_location_id, trip_duration_minutes FROM silver_rows").fetchall():
        groups.setdefault(zone, []).append(d)
    for r in reports.approx_duration_median_by_zone(spark, folder).collect():
        values = groups[r.pickup_location_id]
        assert r.trips == len(values)
        assert _rank_ok(values, r.duration_p50, 0.5) and _rank_ok(values, r.duration_p95, 0.95)


def test_approx_distinct_pairs_within_five_percent(spark, folder, con):
    exact = {d: (n, pairs, zones) for d, n, pairs, zones in con.execute("""
        SELECT pickup_date, count(*), count(DISTINCT (pickup_location_id, dropoff_location_id)),
               count(DISTINCT pickup_location_id) FROM silver_rows GROUP BY ALL""").fetchall()}
    got = reports.approx_distinct_zone_pairs_daily(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        n, pairs, zones = exact[r.pickup_date]
        assert r.trips == n
        assert abs(r.zone_pairs - pairs) <= 0.05 * pairs
        assert abs(r.pickup_zones - zones) <= 0.05 * zones
