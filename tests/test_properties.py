"""Properties over generated trips: the dedup is idempotent and ignores
partitioning, and every gold table accounts for every silver row."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterline.operators import cleaning, summaries
from meterline.operators.projections import derive_trip_columns, standardize
from tests.test_operators import RAW

BASE = dt.datetime(2024, 3, 1)

trip_rows = st.lists(
    st.tuples(
        st.sampled_from([1, 2, None]),
        st.integers(0, 40),  # pickup hour offset
        st.integers(-60, 2000),  # duration in seconds
        st.sampled_from([0.0, 0.5, 1.25, 3.0]),
        st.sampled_from([0.0, 5.0, 7.5, -2.0]),
        st.sampled_from([1, 2, 3]),
        st.sampled_from([0.0, 1.0, 2.5]),
        st.sampled_from([1.0, 2.0, None]),
    ),
    min_size=1,
    max_size=40,
)


def build(spark, rows):
    data = []
    for vendor, hour, seconds, distance, fare, pu, tip, passengers in rows:
        pickup = BASE + dt.timedelta(hours=hour)
        data.append((vendor, pickup, pickup + dt.timedelta(seconds=seconds), passengers, distance, 1.0, "N",
                     pu, 2, 1, fare, 0.5, 0.5, tip, 0.0, 1.0, fare + 3.0, 2.5, 0.0, 2024, 3))
    typed = derive_trip_columns(standardize(spark.createDataFrame(data, RAW), keep=("file_year", "file_month")))
    return cleaning.clean_output(cleaning.clean_trips(typed))


def key(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=trip_rows)
def test_dedup_idempotent_and_partition_free(spark, rows):
    clean = build(spark, rows)
    once = cleaning.deduplicate(clean.repartition(3))
    assert key(cleaning.deduplicate(once).collect()) == key(once.collect())
    assert key(cleaning.deduplicate(clean.coalesce(1)).collect()) == key(once.collect())
    assert once.count() == clean.select(*cleaning.TRIP_KEY).distinct().count()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=trip_rows)
def test_gold_tables_account_for_silver(spark, rows):
    silver = cleaning.deduplicate(build(spark, rows)).withColumns(
        {"pickup_borough": F.lit("B"), "pickup_zone": F.lit("Z"), "pickup_service_zone": F.lit("S")}
    )
    n = silver.count()
    for table in (summaries.daily_trip_summary(silver), summaries.monthly_revenue_summary(silver),
                  summaries.zone_trip_summary(silver)):
        total = table.agg(F.sum("total_trips")).first()[0]
        assert (total or 0) == n
