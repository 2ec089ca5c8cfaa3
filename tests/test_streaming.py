"""Streams over landing files built here, stopped and restarted."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from meterline.plans.trip_plan import RunStamp
from meterline.sources import partitions
from meterline.streaming import landing_stream as ls

SCHEMA = (
    "VendorID bigint, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, airport_fee double"
)


def trip(pickup, pu=1, tip=1.0):
    return (2, pickup, pickup + dt.timedelta(minutes=12), 1.0, 2.0, 1.0, "N", pu, 2, 1, 10.0, 0.5, 0.5, tip,
            0.0, 1.0, 14.0, 2.5, 0.0)


def arrive(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_staging/{name}")
    files = spark.read.parquet(f"{folder}/_staging/{name}").inputFiles()
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(files[0])
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.rename(path, jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}"))


def test_streams_survive_restart_and_dedup_across_batches(spark, tmp_path):
    base = str(tmp_path)
    folder = f"{base}/landing"
    schema = spark.createDataFrame([], SCHEMA).schema
    zones = spark.createDataFrame([(1, "B", "Z", "S")], "LocationID int, Borough string, Zone string, service_zone string")
    stamp = RunStamp()
    jan = [trip(dt.datetime(2024, 1, d, 8), pu=d) for d in (2, 3, 4)]
    jan_again = [trip(dt.datetime(2024, 1, 4, 8), pu=4, tip=7.0), trip(dt.datetime(2024, 1, 5, 8), pu=5)]
    feb = [trip(dt.datetime(2024, 2, 1, 8)), trip(dt.datetime(2024, 1, 31, 23))]
    waves = [[("trips_2024-01.parquet", jan)],
             [("resent_2024-01.parquet", jan_again), ("trips_2024-02.parquet", feb)]]
    for wave in waves:
        for name, rows in wave:
            arrive(spark, folder, name, rows)
        # A fresh query on the same checkpoints: the stop and restart.
        stream = ls.landing_stream(spark, folder, schema)
        ls.write_partitioned(ls.bronze_stream(stream, stamp), f"{base}/bronze", f"{base}/ck_bronze").awaitTermination()
        stream = ls.landing_stream(spark, folder, schema)
        ls.keep_silver_current(stream, f"{base}/silver", zones, f"{base}/ck_silver").awaitTermination()
    bronze = {(r[0], r[1]): r[2] for r in spark.read.parquet(f"{base}/bronze").groupBy("pickup_year", "pickup_month").count().collect()}
    assert bronze == {(2024, 1): 5, (2024, 2): 1}
    silver = spark.read.parquet(f"{base}/silver")
    per_period = {(r[0], r[1]): r[2] for r in silver.groupBy("pickup_year", "pickup_month").count().collect()}
    assert per_period == {(2024, 1): 4, (2024, 2): 1}
    assert silver.where(F.col("pickup_location_id") == 4).count() == 1
    assert silver.where(F.col("pickup_location_id") == 1).first()["pickup_zone"] == "Z"


def test_file_without_period_stops_the_stream(spark, tmp_path):
    base = str(tmp_path)
    folder = f"{base}/landing"
    schema = spark.createDataFrame([], SCHEMA).schema
    arrive(spark, folder, "unlabelled.parquet", [trip(dt.datetime(2024, 1, 2, 8))])
    stream = ls.landing_stream(spark, folder, schema)
    query = ls.write_partitioned(ls.bronze_stream(stream, RunStamp()), f"{base}/bronze", f"{base}/ck")
    with pytest.raises(Exception, match="no period"):
        query.awaitTermination()


def zone_table(spark):
    return spark.createDataFrame([(1, "B", "Z", "S")], "LocationID int, Borough string, Zone string, service_zone string")


def test_a_new_month_is_written_once(spark, tmp_path, monkeypatch):
    base = str(tmp_path)
    written = []
    monkeypatch.setattr(ls, "replace_from_itself", lambda df, root: written.append(root) or partitions.replace_from_itself(df, root))
    for name, copies in (("trips_2024-01.parquet", 0), ("resent_2024-01.parquet", 1)):
        arrive(spark, f"{base}/landing", name, [trip(dt.datetime(2024, 1, 2, 8))])
        stream = ls.landing_stream(spark, f"{base}/landing", spark.createDataFrame([], SCHEMA).schema)
        ls.keep_silver_current(stream, f"{base}/silver", zone_table(spark), f"{base}/ck").awaitTermination()
        assert len(written) == copies and spark.read.parquet(f"{base}/silver").count() == 1


def test_a_file_of_an_old_month_still_counts(spark, tmp_path):
    base = str(tmp_path)
    schema = spark.createDataFrame([], SCHEMA).schema
    refresh = ls.refresh_daily_summary(f"{base}/silver", f"{base}/daily")
    for month, days in ((4, (1, 2)), (5, (1,)), (1, (8, 9, 9))):  # January comes last
        rows = [trip(dt.datetime(2024, month, d, 8), tip=float(i)) for i, d in enumerate(days)]
        arrive(spark, f"{base}/landing", f"trips_2024-{month:02d}.parquet", rows)
        stream = ls.landing_stream(spark, f"{base}/landing", schema)
        ls.keep_silver_current(stream, f"{base}/silver", zone_table(spark), f"{base}/ck", refresh=refresh).awaitTermination()
    daily = {str(r.pickup_date): r.total_trips for r in spark.read.parquet(f"{base}/daily").collect()}
    assert daily == {"2024-01-08": 1, "2024-01-09": 1, "2024-04-01": 1, "2024-04-02": 1, "2024-05-01": 1}
    assert spark.read.parquet(f"{base}/silver").where("pickup_day = 9").first()["tip_amount"] == 1.0


def test_latest_delivery_wins_in_any_order(spark, tmp_path):
    base = str(tmp_path)
    schema = spark.createDataFrame([], SCHEMA + ", delivered_at timestamp, revision int").schema
    days = lambda month, *ds: [trip(dt.datetime(2024, month, d, 8)) for d in ds]
    files = [
        ("b_2024-01.parquet", days(1, 1, 2, 3), dt.datetime(2024, 3, 1), 1),
        ("a_2024-01.parquet", days(1, 4), dt.datetime(2024, 2, 1), 0),
        ("a_2024-02.parquet", days(2, 5, 6), None, 0),
        ("b_2024-02.parquet", days(7, 5), dt.datetime(2024, 3, 2), 0),  # no valid trip: the month ends empty
        ("c_2024-01.parquet", days(1, 7), dt.datetime(2024, 3, 1), 0),
    ]
    for name, rows, delivered, revision in files:
        frame = spark.createDataFrame([(*r, delivered, revision) for r in rows], schema)
        frame.coalesce(1).write.parquet(f"{base}/made/{name}")
        jvm = spark.sparkContext._jvm
        source = jvm.org.apache.hadoop.fs.Path(spark.read.parquet(f"{base}/made/{name}").inputFiles()[0])
        target = jvm.org.apache.hadoop.fs.Path(f"{base}/landing/{name}")
        fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.mkdirs(target.getParent())
        fs.rename(source, target)
        stream = ls.landing_stream(spark, f"{base}/landing", schema)
        ls.keep_latest_deliveries(stream, f"{base}/silver", f"{base}/ledger", zone_table(spark), f"{base}/ck").awaitTermination()
    kept = [(r.pickup_month, r.pickup_day) for r in spark.read.parquet(f"{base}/silver").orderBy("pickup_month", "pickup_day").collect()]
    assert kept == [(1, 1), (1, 2), (1, 3)]


def test_a_stop_while_a_month_is_replaced_loses_no_trip(spark, tmp_path, monkeypatch):
    base = str(tmp_path)
    schema = spark.createDataFrame([], SCHEMA).schema

    def run(name, days):
        if days:
            arrive(spark, f"{base}/landing", name, [trip(dt.datetime(2024, 1, d, 8)) for d in days])
        stream = ls.landing_stream(spark, f"{base}/landing", schema)
        ls.keep_silver_current(stream, f"{base}/silver", zone_table(spark), f"{base}/ck").awaitTermination()

    def stop(df, root, period):
        shutil.rmtree(f"{root}/pickup_year=2024/pickup_month=1")  # made by this test
        raise RuntimeError("stopped in mid-write")

    run("a_2024-01.parquet", (1, 2))
    with monkeypatch.context() as patch:
        patch.setattr(partitions, "overwrite_partitions", stop)
        with pytest.raises(Exception, match="stopped in mid-write"):
            run("b_2024-01.parquet", (2, 3))
    assert not os.path.exists(f"{base}/silver/pickup_year=2024/pickup_month=1")
    run("b_2024-01.parquet", ())  # the batch is tried again
    assert sorted(r.pickup_day for r in spark.read.parquet(f"{base}/silver").collect()) == [1, 2, 3]
