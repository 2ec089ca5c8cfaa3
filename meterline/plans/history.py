"""Every published version of a month's figures.

The stored table holds one row per delivery of a month, with the trips and
revenue that this delivery alone gives. Rows are only ever added. Which version
a row is, until when it was valid and what it changed follow from the deliveries
around it, so a new delivery closes the version before it without touching it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.money import cents
from meterline.functions.trips import FILE_PERIOD, PERIOD, TRIP_KEY
from meterline.plans.trip_plan import cleaned
from meterline.sources.landing import existing_periods

#: What tells one delivery of a month from another; ``revision`` decides between equal times.
DELIVERY = ("delivered_at", "revision")


def _same_delivery(other: DataFrame, mine: DataFrame, period: tuple[str, str]) -> Column:
    rule = F.lit(True)
    for left, right in zip((*period, *DELIVERY), (*PERIOD, *DELIVERY)):
        rule = rule & other[left].eqNullSafe(mine[right])
    return rule


def record_deliveries(typed: DataFrame, deliveries: DataFrame, root: str) -> int:
    """Add the figures of deliveries that the table at ``root`` lacks; returns how many these are.

    ``deliveries`` has one row per month and delivery (``pickup_year``,
    ``pickup_month`` and DELIVERY), ``typed`` their landing rows in silver types
    with the file period and DELIVERY. A delivery without valid trips counts 0."""
    spark = typed.sparkSession
    new = deliveries.select(*PERIOD, *DELIVERY).distinct()
    if existing_periods(spark, root):
        known = spark.read.parquet(root).select(*PERIOD, *DELIVERY)
        new = new.join(known, _same_delivery(new, known, PERIOD), "left_anti")
    new = spark.createDataFrame(new.collect(), new.schema)  # one row for each delivered file
    count = new.count()
    if count:
        chosen = typed.join(F.broadcast(new), _same_delivery(typed, new, FILE_PERIOD), "left_semi")
        trips = cleaned(chosen).select(*PERIOD, *DELIVERY, *TRIP_KEY).distinct()
        figures = trips.groupBy(*[F.col(c).alias(f"of_{c}") for c in (*PERIOD, *DELIVERY)]).agg(
            F.count(F.lit(1)).alias("total_trips"), F.sum(cents("total_amount")).alias("revenue_cents"))
        same = F.lit(True)
        for c in (*PERIOD, *DELIVERY):
            same = same & F.col(c).eqNullSafe(F.col(f"of_{c}"))
        rows = new.join(figures, same, "left").select(*PERIOD, *DELIVERY, "total_trips", "revenue_cents").na.fill(0, ["total_trips", "revenue_cents"])
        rows.coalesce(1).write.mode("append").partitionBy(*PERIOD).parquet(root)
    return count


def versions(history: DataFrame) -> DataFrame:
    """Each version of a month's figures, with the times between which it was valid
    and its changes against the version before."""
    order = Window.partitionBy(*PERIOD).orderBy(F.asc_nulls_first("delivered_at"), "revision")
    before = lambda c: F.col(c) - F.lag(c).over(order)
    return history.select(
        *PERIOD, F.row_number().over(order).alias("version"), F.col("delivered_at").alias("valid_from"), F.lead("delivered_at").over(order).alias("valid_to"),
        "total_trips", (F.col("revenue_cents") / 100.0).alias("total_revenue"), before("total_trips").alias("trips_change"), (before("revenue_cents") / 100.0).alias("revenue_change"))
