"""Operator semantics on small rows built here, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.functions.money import exact_mean, exact_sum, half_up_ratio, sum_parts
from meterline.operators import cleaning, profiles, summaries, zones
from meterline.operators.projections import (
    MissingColumnError,
    add_missing_columns,
    derive_trip_columns,
    standardize,
)

RAW = (
    "VendorID bigint, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, airport_fee double, file_year int, file_month int"
)

T0 = dt.datetime(2024, 1, 10, 12, 0, 0)


def raw_row(pickup=T0, seconds=600, distance=1.5, fare=10.0, total=12.5, tip=1.0, passengers=1.0,
            pu=132, do=48, vendor=2, rate=1.0, flag="N", year=2024, month=1, dropoff=None):
    drop = dropoff if dropoff is not None else (pickup + dt.timedelta(seconds=seconds) if pickup else None)
    return (vendor, pickup, drop, passengers, distance, rate, flag, pu, do, 1, fare, 0.5, 0.5, tip,
            0.0, 1.0, total, 2.5, 0.0, year, month)


def typed(spark, rows):
    return derive_trip_columns(standardize(spark.createDataFrame(rows, RAW), keep=("file_year", "file_month")))


def test_duration_bounds_keep_only_one_second_and_one_day(spark):
    rows = [raw_row(seconds=s) for s in (-1, 0, 1, 86400, 86401)]
    kept = cleaning.clean_trips(typed(spark, rows)).select("trip_duration_minutes").collect()
    assert sorted(r[0] for r in kept) == [0.02, 1440.0]


def test_duration_counts_whole_seconds(spark):
    start = dt.datetime(2024, 1, 10, 0, 0, 0, 900000)
    end = dt.datetime(2024, 1, 10, 0, 0, 1, 100000)
    out = typed(spark, [raw_row(pickup=start, dropoff=end)]).select("trip_duration_minutes").first()[0]
    assert out == 0.02


def test_month_boundary_and_strays(spark):
    jan31 = dt.datetime(2024, 1, 31, 23, 50)
    dec = dt.datetime(2023, 12, 31, 23, 0)
    rows = [raw_row(pickup=jan31, seconds=1200), raw_row(pickup=dec), raw_row(pickup=None)]
    kept = cleaning.clean_trips(typed(spark, rows)).select("pickup_date", "dropoff_date").collect()
    assert kept == [(dt.date(2024, 1, 31), dt.date(2024, 2, 1))]


def test_null_amounts_dropped_negative_tip_kept(spark):
    rows = [raw_row(fare=None), raw_row(total=None), raw_row(tip=-3.0), raw_row(passengers=0.0),
            raw_row(fare=0.0), raw_row(fare=-1.0)]
    kept = cleaning.clean_trips(typed(spark, rows)).collect()
    assert len(kept) == 3


def test_code_casts_truncate_and_null_out_of_range(spark):
    rows = [raw_row(rate=1.9), raw_row(rate=float(2**40)), raw_row(rate=None)]
    out = [r[0] for r in typed(spark, rows).select("rate_code_id").collect()]
    assert out == [1, None, None]


def test_flag_kept_verbatim(spark):
    rows = [raw_row(flag=" Y"), raw_row(flag="n"), raw_row(flag=None)]
    out = [r[0] for r in typed(spark, rows).select("store_and_forward_flag").collect()]
    assert out == [" Y", "n", None]


def test_optional_columns_supplied_and_case_kept(spark):
    df = spark.createDataFrame([(1.75,)], "Airport_fee double")
    patched = add_missing_columns(df)
    assert patched.columns == ["airport_fee", "congestion_surcharge"]
    assert patched.first()["airport_fee"] == 1.75
    assert patched.first()["congestion_surcharge"] is None


def test_missing_required_column_raises(spark):
    df = spark.createDataFrame([(1,)], "VendorID bigint")
    with pytest.raises(MissingColumnError):
        standardize(df)


def test_dedup_fixed_survivor_and_idempotent(spark):
    rows = [raw_row(tip=3.0), raw_row(tip=1.0), raw_row(tip=1.0), raw_row(passengers=None, tip=0.0),
            raw_row(vendor=None), raw_row(vendor=None, tip=0.5)]
    clean = cleaning.clean_output(cleaning.clean_trips(typed(spark, rows)))
    once = cleaning.deduplicate(clean)
    got = sorted((r.vendor_id or 0, r.tip_amount, r.passenger_count) for r in once.collect())
    # Passenger count orders first (NULLs last), then the lower tip survives.
    assert got == [(0, 0.5, 1.0), (2, 1.0, 1.0)]
    twice = cleaning.deduplicate(once)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_dedup_ignores_partitioning(spark):
    rows = [raw_row(tip=t / 10, pu=100 + (i % 3)) for i, t in enumerate(range(40))]
    clean = cleaning.clean_output(cleaning.clean_trips(typed(spark, rows)))
    a = cleaning.deduplicate(clean.repartition(1)).collect()
    b = cleaning.deduplicate(clean.repartition(7)).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_exact_mean_half_up(spark):
    df = spark.createDataFrame([(1, 1.00), (1, 1.01), (2, 0.01), (2, None), (3, -1.00), (3, -1.01)], "g int, x double")
    out = df.groupBy("g").agg(*sum_parts("x", "x")).select(
        "g", exact_mean("x").alias("mean"), exact_sum("x").alias("total")
    )
    got = {r.g: (r.mean, r.total) for r in out.collect()}
    assert got[1] == (1.01, 2.01)
    assert got[2] == (0.01, 0.01)
    assert got[3] == (-1.01, -2.01)


def test_exact_mean_matches_brute_force(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    rng = random.Random(7)
    values = [round(rng.uniform(0, 200), 2) for _ in range(2000)]
    df = spark.createDataFrame([(i % 13, v) for i, v in enumerate(values)], "g int, x double")
    got = {r.g: r.m for r in df.groupBy("g").agg(*sum_parts("x", "x")).select("g", exact_mean("x").alias("m")).collect()}
    for g in range(13):
        group = [Decimal(str(v)) for i, v in enumerate(values) if i % 13 == g]
        want = (sum(group) / len(group)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[g] == float(want)


def test_half_up_ratio(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (0, 5), (1, 0)], "a long, b long")
    got = [r[0] for r in df.select(half_up_ratio("a", "b", 4)).collect()]
    assert got == [0.3333, 0.6667, 0.125, 0.0, None]


def test_lookup_repeat_raises_and_na_stays(spark):
    good = spark.createDataFrame([(1, "N/A", None, "N/A"), (2, "Queens", "Zone ", None)],
                                 "LocationID int, Borough string, Zone string, service_zone string")
    _, ok = zones.checked_lookup(good)
    assert ok
    bad = good.unionByName(good)
    with pytest.raises(zones.ZoneLookupError):
        zones.checked_lookup(bad)
    trips = spark.createDataFrame([(1,), (2,), (300,)], "pickup_location_id int")
    out = sorted(zones.enrich(trips, good, "pickup").collect(), key=lambda r: r[0])
    assert out[0]["pickup_borough"] == "N/A" and out[1]["pickup_zone"] == "Zone "
    assert out[2]["pickup_borough"] is None


def test_zone_summary_merges_shared_names(spark):
    rows = [(2024, 1, "B", "Z", "S", 10.0, 8.0, 1.0, 5.0), (2024, 1, "B", "Z", "S", 20.0, 16.0, 2.0, 6.0),
            (2024, 1, None, None, None, 5.0, 4.0, 1.0, 3.0)]
    df = spark.createDataFrame(rows, "pickup_year int, pickup_month int, pickup_borough string, "
                                     "pickup_zone string, pickup_service_zone string, total_amount double, "
                                     "fare_amount double, trip_distance double, trip_duration_minutes double")
    got = {r.pickup_borough: (r.total_trips, r.total_revenue) for r in summaries.zone_trip_summary(df).collect()}
    assert got == {"B": (2, 30.0), None: (1, 5.0)}


def test_redelivery_diff_counts_multisets(spark):
    first = spark.createDataFrame([(1, 1.0), (1, 1.0), (2, None), (3, 5.0)], "file_year int, x double")
    again = spark.createDataFrame([(1, 1.0), (2, None), (3, 6.0), (3, 6.0)], "file_year int, x double")
    first = first.withColumn("file_month", F.lit(3))
    again = again.withColumn("file_month", F.lit(3))
    out = profiles.redelivery_diff(first, again, ["file_year", "file_month", "x"]).collect()
    totals = {r.year: (r.first_rows, r.redelivered_rows, r.only_first, r.only_redelivered, r.both) for r in out}
    assert totals[1] == (2, 1, 1, 0, 1)
    assert totals[2] == (1, 1, 0, 0, 1)
    assert totals[3] == (1, 2, 1, 2, 0)


def test_rejected_rows_partition_the_input(spark):
    rows = [raw_row(), raw_row(), raw_row(tip=2.0), raw_row(fare=-1.0), raw_row(pickup=None),
            raw_row(pickup=dt.datetime(2023, 12, 30)), raw_row(distance=0.0), raw_row(pu=None)]
    derived = typed(spark, rows)
    rejected = profiles.rejected_rows(derived)
    reasons = sorted(r.reason for r in rejected.collect())
    assert reasons == sorted(["duplicate", "duplicate", "fare_negative", "pickup_null",
                              "outside_file_period", "distance_not_positive", "location_null"])
    kept = cleaning.deduplicate(cleaning.clean_output(cleaning.clean_trips(derived))).count()
    assert kept + rejected.count() == len(rows)


def test_duplicate_groups_exact_and_near(spark):
    rows = [raw_row(), raw_row(), raw_row(pu=1), raw_row(pu=1, tip=9.0), raw_row(pu=2)]
    clean = cleaning.clean_output(cleaning.clean_trips(typed(spark, rows)))
    row = profiles.duplicate_trip_groups(clean).first()
    assert (row.dup_groups, row.dup_rows, row.removed_rows, row.exact_groups) == (2, 4, 2, 1)


def test_changed_periods_pick_latest_delivery(spark):
    periods = spark.createDataFrame(
        [(2025, 6, dt.datetime(2025, 8, 1)), (2025, 7, dt.datetime(2025, 8, 22)),
         (2025, 8, dt.datetime(2025, 10, 1)), (2026, 2, None)],
        "year int, month int, delivered_at timestamp")
    again = spark.createDataFrame(
        [(2025, 6, dt.datetime(2025, 8, 20)), (2025, 7, dt.datetime(2025, 10, 2)),
         (2025, 7, dt.datetime(2025, 10, 2)), (2025, 8, dt.datetime(2025, 9, 15))],
        "year int, month int, delivered_at timestamp")
    out = {(r.year, r.month): (r.latest_delivery, r.redelivered)
           for r in profiles.changed_periods(periods, again, dt.datetime(2025, 9, 1)).collect()}
    assert out == {(2025, 7): (dt.datetime(2025, 10, 2), True), (2025, 8): (dt.datetime(2025, 10, 1), False)}
