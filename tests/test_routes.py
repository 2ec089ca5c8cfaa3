"""Route, zone and fare reports on rows built here."""

import datetime as dt
import random
from statistics import median

import numpy as np

from meterline.operators.fare_store import rolling_fares, store_daily_fares
from meterline.operators.routes import fare_outliers, route_fares, route_turnover, zone_importance

TRIPS = "pickup_year int, pickup_month int, pickup_location_id int, dropoff_location_id int, fare_amount double"


def months(spark, *names):
    return spark.createDataFrame(list(names), "year int, month int")


def test_routes_gained_and_lost(spark):
    rows = [(2023, 12, 1, 2)] * 3 + [(2023, 12, 2, 1)] + [(2024, 1, 1, 2)] * 2 + [(2024, 1, 1, 1)] * 4
    trips = spark.createDataFrame([(*r, 1.0) for r in rows], TRIPS)
    out = route_turnover(trips, months(spark, (2023, 12), (2024, 1), (2024, 2)))
    assert sorted(tuple(r) for r in out.collect()) == [
        (2023, 12, 4, 2, None, None, None, None), (2024, 1, 6, 2, 1, 1, 4, 1), (2024, 2, 0, 0, 0, 2, 0, 6)]


def test_fares_far_from_the_median(spark):
    even = [10.0, 10.01, 10.01, 10.02, 10.03, 10.03, 10.04, 10.05, 10.06, 99.0]
    routes = {(1, 2): even, (1, 3): [5.0] * 12 + [9.0], (2, 2): [1.0, 2.0, 50.0]}
    trips = spark.createDataFrame([(2024, 1, *route, fare) for route, fares in routes.items() for fare in fares], TRIPS)
    usual = route_fares(trips)
    got = {(r[0], r[1]): tuple(r)[2:] for r in usual.collect()}
    for route, fares in routes.items():
        middle = median(fares)
        assert abs(got[route][1] - middle) < 1e-9 and abs(got[route][2] - median(abs(f - middle) for f in fares)) < 1e-9
    assert [got[r][3] for r in routes] == [1, None, None]
    assert [(r.fare_amount, r.median_fare) for r in fare_outliers(trips, usual).collect()] == [(99.0, 10.03)]


def test_importance_solves_the_equations(spark):
    pick = random.Random(2)
    zones = spark.createDataFrame([(i,) for i in (3, 5, 8, 9, 40)], "LocationID int")
    rows = [(2024, 1, pick.choice((3, 5, 8, 77)), pick.choice((3, 5, 8, 9, 77)), 1.0) for _ in range(200)]
    out = zone_importance(spark.createDataFrame(rows, TRIPS), zones, months(spark, (2024, 1), (2024, 2))).collect()
    ids = [3, 5, 8, 9, 40]
    share = np.zeros((5, 5))
    for _, _, start, end, _ in rows:
        if start != 77 and end != 77:
            share[ids.index(start), ids.index(end)] += 1
    leaving = share.sum(axis=1, keepdims=True)
    share = np.where(leaving > 0, share / np.maximum(leaving, 1), 1 / 5)
    expected = np.linalg.solve(np.eye(5) - 0.85 * share.T, np.full(5, 0.15 / 5))
    got = {(r.pickup_month, r.location_id): r.score for r in out}
    assert np.allclose([got[1, i] for i in ids], expected, rtol=1e-6) and np.allclose([got[2, i] for i in ids], 0.2)


def test_stored_days_answer_every_window(spark, tmp_path):
    pick = random.Random(3)
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    rows = [(d.year, d.month, d, round(pick.gammavariate(2, 10), 2)) for d in (day(pick.randrange(45)) for _ in range(6000))]
    rows += [(2024, 4, dt.date(2024, 4, 1), 7.0)]
    schema = "pickup_year int, pickup_month int, pickup_date date, fare_amount double"
    store = str(tmp_path / "days")
    store_daily_fares(spark.createDataFrame(rows, schema), store)
    out = rolling_fares(spark.read.parquet(store), dt.date(2024, 1, 10), dt.date(2024, 4, 2)).collect()
    assert {r.window_end for r in out} == {day(n) for n in range(9, 74)} | {dt.date(2024, 4, 1), dt.date(2024, 4, 2)}
    for r in out:
        fares = [f for _, _, d, f in rows if r.window_end - dt.timedelta(days=29) <= d <= r.window_end]
        assert r.trips == len(fares)
        for q, value in ((0.5, r.fare_p50), (0.9, r.fare_p90), (0.99, r.fare_p99)):
            assert value in fares
            assert sum(f <= value for f in fares) >= (q - 0.01) * len(fares) and sum(f < value for f in fares) <= (q + 0.01) * len(fares)
    # Processing a month again replaces its own days only.
    store_daily_fares(spark.createDataFrame([(2024, 2, dt.date(2024, 2, 1), 1.0)], schema), store)
    assert {r.pickup_month: r.trips for r in spark.read.parquet(store).groupBy("pickup_month").sum("trips").withColumnRenamed("sum(trips)", "trips").collect()}[2] == 1
    assert spark.read.parquet(store).where("pickup_month = 1").count() == 31
