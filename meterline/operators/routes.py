"""Reports on routes and zones: what they usually cost, how demand moves
between months, and where it leads.

A route is a pickup and a dropoff zone, in that direction. Trips are combined
by route before anything else, so later steps see a table that grows with the
pairs of zones and not with the trips.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.money import cents
from meterline.functions.trips import PERIOD

ROUTE: tuple[str, str] = ("pickup_location_id", "dropoff_location_id")
#: Trips that a route needs before it is judged, and how many median deviations are far.
LEAST_TRIPS, FAR = 10, 5
#: Share of cabs that follow demand rather than start anywhere.
FOLLOW = 0.85


def route_turnover(trips: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period, routes gained and lost since the month before, with their trips.

    Each route's monthly count is entered for its own month and for the next, so
    one aggregate by month and route shows both months side by side. ``periods``
    holds consecutive months (``year``, ``month``); the first has no month before."""
    at = F.col(PERIOD[0]) * 12 + F.col(PERIOD[1])
    monthly = trips.groupBy(at.alias("at"), *ROUTE).agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("bigint")
    entries = F.array(F.struct(F.col("at"), F.col("n").alias("now"), none.alias("before")),
                      F.struct((F.col("at") + 1).alias("at"), none.alias("now"), F.col("n").alias("before")))
    both = monthly.select(*ROUTE, F.inline(entries)).groupBy("at", *ROUTE).agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    gained, lost = F.col("before") == 0, F.col("now") == 0
    changes = both.groupBy("at").agg(
        F.sum("now").alias("trips"), F.count_if(F.col("now") > 0).alias("routes"), F.count_if(gained).alias("gained_routes"), F.count_if(lost).alias("lost_routes"),
        F.sum(F.when(gained, F.col("now")).otherwise(0)).alias("gained_trips"), F.sum(F.when(lost, F.col("before")).otherwise(0)).alias("lost_trips"))
    months = periods.select(F.col("year").alias(PERIOD[0]), F.col("month").alias(PERIOD[1]), (F.col("year") * 12 + F.col("month")).alias("at"))
    first = months.agg(F.min("at").alias("first"))
    joined = months.join(changes, "at", "left").join(F.broadcast(first), F.col("at") == F.col("first"), "left")
    count = lambda c: F.coalesce(c, none).alias(c)
    return joined.select(
        *PERIOD, count("trips"), count("routes"),
        *[F.when(F.col("first").isNull(), F.coalesce(c, none)).alias(c) for c in ("gained_routes", "lost_routes", "gained_trips", "lost_trips")])


def route_fares(trips: DataFrame) -> DataFrame:
    """Per route: trips, median fare, median deviation from it and outliers.

    Trips are counted by route and fare, and both medians come from these
    counts. Fares are whole cents, so a median is a whole number of half cents
    and a median deviation of quarter cents, and no comparison is rounded.
    ``outliers`` is NULL for routes that cannot be judged."""
    fares = trips.groupBy(*ROUTE, cents("fare_amount").alias("fare")).agg(F.count(F.lit(1)).alias("n"))
    route = Window.partitionBy(*ROUTE)  # at most one row for each fare
    middle = lambda value: (F.expr(f"percentile({value}, 0.5, n)").over(route) * 2).cast("bigint")
    away = fares.withColumn("median", middle("fare")).withColumn("away", F.abs(F.col("fare") * 2 - F.col("median")))
    judged = away.withColumn("deviation", middle("away"))
    far = F.sum(F.when(F.col("away") * 2 > F.col("deviation") * FAR, F.col("n")).otherwise(0))
    routes = judged.groupBy(*ROUTE).agg(F.sum("n").alias("trips"), F.first("median").alias("median"), F.first("deviation").alias("deviation"), far.alias("far"))
    outliers = F.when((F.col("trips") >= LEAST_TRIPS) & (F.col("deviation") > 0), F.col("far"))
    return routes.select(*ROUTE, "trips", (F.col("median") / 200.0).alias("median_fare"), (F.col("deviation") / 400.0).alias("median_deviation"), outliers.alias("outliers"))


def fare_outliers(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """The outlying trips of the routes in ``routes`` (from ``route_fares``), with their route's median fare."""
    limits = routes.where("outliers > 0").select(
        *[F.col(c).alias(f"of_{c}") for c in ROUTE], "median_fare", F.round(F.col("median_fare") * 200).alias("median"), F.round(F.col("median_deviation") * 400).alias("deviation"))
    same = F.col(ROUTE[0]).eqNullSafe(F.col(f"of_{ROUTE[0]}")) & F.col(ROUTE[1]).eqNullSafe(F.col(f"of_{ROUTE[1]}"))
    far = F.abs(cents("fare_amount") * 2 - F.col("median")) * 2 > F.col("deviation") * FAR
    return trips.join(limits, same & far).select(*[trips[c] for c in trips.columns], "median_fare")


def _settle(start: np.ndarray, end: np.ndarray, share: np.ndarray, n: int) -> np.ndarray:
    """Scores of ``n`` zones that no further step changes. Each step shrinks the error to 85 percent."""
    stuck = np.bincount(start, share, n) == 0
    score = np.full(n, 1 / n)
    while True:
        flow = np.bincount(end, score[start] * share, n) + score[stuck].sum() / n
        new = (1 - FOLLOW) / n + FOLLOW * flow
        if np.abs(new - score).sum() < 1e-12:
            return new
        score = new


def zone_importance(trips: DataFrame, zones: DataFrame, periods: DataFrame) -> DataFrame:
    """Where cabs end up if they keep following demand, per period and zone.

    A score is the share of time in a zone of a cab that takes a random trip from
    each zone it reaches, and starts anew anywhere in 15 percent of cases. Trips
    are combined to flows between zones first. The flows of a month are at most
    as many as pairs of zones, and each month is settled in a task of its own."""
    ids = sorted(r[0] for r in zones.select(F.col("LocationID").cast("int")).distinct().collect())  # the lookup alone
    known = F.broadcast(zones.select(F.col("LocationID").cast("int").alias("id")).distinct())
    flows = trips.groupBy(*PERIOD, *ROUTE).agg(F.count(F.lit(1)).alias("n"))
    for name in ROUTE:
        flows = flows.join(known.withColumnRenamed("id", name), name, "left_semi")
    # An empty flow for each period gives months without trips a group too.
    months = periods.select(F.col("year").alias(PERIOD[0]), F.col("month").alias(PERIOD[1]))
    marks = months.select(*PERIOD, *[F.lit(ids[0] if ids else None).cast("int").alias(name) for name in ROUTE], F.lit(0).cast("bigint").alias("n"))
    flows = flows.join(F.broadcast(months), list(PERIOD), "left_semi").select(*marks.columns).unionByName(marks)

    def score(flow: pd.DataFrame) -> pd.DataFrame:
        start, end = (np.searchsorted(ids, flow[name]) for name in ROUTE)
        n = flow["n"].to_numpy(float)
        leaving = np.bincount(start, n, len(ids))[start]
        scores = _settle(start, end, np.divide(n, leaving, out=np.zeros_like(n), where=leaving > 0), len(ids))
        return pd.DataFrame({PERIOD[0]: flow[PERIOD[0]].iloc[0], PERIOD[1]: flow[PERIOD[1]].iloc[0], "location_id": ids, "score": scores})

    return flows.groupBy(*PERIOD).applyInPandas(score, f"{PERIOD[0]} int, {PERIOD[1]} int, location_id int, score double")

