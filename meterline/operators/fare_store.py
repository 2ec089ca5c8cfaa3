"""Daily fare summaries that answer percentiles for any span of days.

A day's fares are kept as a quantile sketch whose size is bounded however many
trips the day has. Sketches of several days merge into that of the whole span, so
trips are read once, when their month is processed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.trips import PERIOD
from meterline.sources.partitions import compact_partitions, overwrite_partitions

#: Size parameter of a sketch; with it, a rank is off by about 0.3 percent, and by 1 percent practically never.
SKETCH_SIZE = 1000
QUANTILES = (0.5, 0.9, 0.99)


def store_daily_fares(trips: DataFrame, root: str) -> None:
    """Write one row per pickup date: trips and the sketch of their fares. Only
    the months that ``trips`` has rows for are replaced."""
    days = trips.groupBy(*PERIOD, "pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), F.kll_sketch_agg_double("fare_amount", F.lit(SKETCH_SIZE)).alias("fares"))
    overwrite_partitions(compact_partitions(days, 1), root)


def rolling_fares(days: DataFrame, first: dt.date, last: dt.date, length: int = 30) -> DataFrame:
    """Trips and fare percentiles of every window of ``length`` days that ends on
    ``first`` to ``last`` and holds a trip, from stored days alone."""
    ends = F.sequence(F.greatest("pickup_date", F.lit(first)), F.least(F.date_add("pickup_date", length - 1), F.lit(last)))
    reached = days.where(F.col("pickup_date").between(first - dt.timedelta(days=length - 1), last))
    windows = reached.select(F.explode(ends).alias("window_end"), "trips", "fares").groupBy("window_end").agg(
        F.sum("trips").alias("trips"), F.kll_merge_agg_double("fares", F.lit(SKETCH_SIZE)).alias("fares"))
    values = [F.kll_sketch_get_quantile_double("fares", F.lit(q)).alias(f"fare_p{round(100 * q)}") for q in QUANTILES]
    return windows.select("window_end", "trips", *values)
