"""How long a trip will take, from what is known at pickup.

The model is a set of tables of median durations: by route and part of the day,
by route, by pickup zone, by dropoff zone and over all trips. A trip gets the
median of the most specific group that training saw often enough. All tables
come from one count of trips by route, part of the day and duration, so
training reads trips once, and their size follows the number of routes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Groups, the most specific first, and the trips that each needs to be trusted.
GROUPS = ((("pickup_location_id", "dropoff_location_id", "part"), 30), (("pickup_location_id", "dropoff_location_id"), 5),
          (("pickup_location_id",), 30), (("dropoff_location_id",), 30))


def part_of_day(pickup: str = "pickup_datetime") -> Column:
    """Weekday or weekend, and a span of four hours."""
    return (F.weekday(pickup) >= 5).cast("int") * 6 + F.floor(F.hour(pickup) / 4).cast("int")


def learn_durations(trips: DataFrame) -> DataFrame:
    """Median minutes of each group, with ``level`` (0: most specific) and NULL for columns outside the group.
    The last level, over all trips, has one row; without trips it holds one minute."""
    counts = trips.groupBy("pickup_location_id", "dropoff_location_id", part_of_day().alias("part"), "trip_duration_minutes").agg(F.count(F.lit(1)).alias("n"))
    columns = GROUPS[0][0]
    median = F.expr("percentile(trip_duration_minutes, 0.5, n)").alias("minutes")
    out = None
    for level, (names, least) in enumerate(GROUPS):
        table = counts.groupBy(*names).agg(F.sum("n").alias("n"), median).where(F.col("n") >= least)
        table = table.select(F.lit(level).alias("level"), *[F.col(c) if c in names else F.lit(None).cast("int").alias(c) for c in columns], "minutes")
        out = table if out is None else out.unionByName(table)
    everything = counts.agg(F.coalesce(median, F.lit(1.0)).alias("minutes"))
    return out.unionByName(everything.select(F.lit(len(GROUPS)).alias("level"), *[F.lit(None).cast("int").alias(c) for c in columns], "minutes"))


def predict_durations(trips: DataFrame, model: DataFrame) -> DataFrame:
    """``trips`` with ``predicted_minutes``, which depends on pickup time and both zones alone."""
    out = trips.withColumn("part", part_of_day())
    levels = []
    for level, (names, _) in enumerate(GROUPS):
        known = model.where(F.col("level") == level).select(*[F.col(c).alias(f"of_{c}") for c in names], F.col("minutes").alias(f"minutes_{level}"))
        same = F.lit(True)
        for c in names:
            same = same & (F.col(c) == F.col(f"of_{c}"))
        out = out.join(known, same, "left").drop(*[f"of_{c}" for c in names])
        levels.append(F.col(f"minutes_{level}"))
    overall = model.where(F.col("level") == len(GROUPS)).first()["minutes"]
    return out.select(*trips.columns, F.coalesce(*levels, F.lit(overall)).alias("predicted_minutes"))
