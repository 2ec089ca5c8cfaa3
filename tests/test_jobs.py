"""Stage jobs on landing files built here: drift, reruns, empty and bad
periods, and the quality gate."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.operators.quality import QualityGateError
from meterline.plans import jobs
from meterline.plans.trip_plan import RunStamp
from meterline.sources.landing import LandingFile

CURRENT = (
    "VendorID bigint, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, airport_fee double"
)
LEGACY = CURRENT.replace("passenger_count double", "passenger_count bigint").replace(
    "RatecodeID double", "RatecodeID bigint").replace("airport_fee double", "Airport_fee double")


def trip(pickup, minutes=10, pu=1, tip=1.0, legacy=False, extra_fee=None):
    passengers = 1 if legacy else 1.0
    rate = 1 if legacy else 1.0
    return (2, pickup, pickup + dt.timedelta(minutes=minutes), passengers, 2.0, rate, "N", pu, 2, 1,
            10.0, 0.5, 0.5, tip, 0.0, 1.0, 14.0, 2.5, 1.75)


def write_file(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return path


@pytest.fixture()
def landing(spark, tmp_path):
    base = str(tmp_path)
    dec = [trip(dt.datetime(2023, 12, d, 8), legacy=True) for d in (1, 2, 2)]
    dec.append(trip(dt.datetime(2023, 11, 30, 23), legacy=True))  # a late row of November
    jan = [trip(dt.datetime(2024, 1, d, 9), pu=d) for d in (3, 4, 5)]
    jan.append(trip(dt.datetime(2024, 1, 3, 9), pu=3, tip=5.0))  # a near copy
    feb = [trip(dt.datetime(2024, 1, 31, 22))]  # only a late row
    files = [
        LandingFile(2023, 12, write_file(spark, dec, LEGACY, f"{base}/landing/trips_2023-12.parquet")),
        LandingFile(2024, 1, write_file(spark, jan, CURRENT, f"{base}/landing/trips_2024-01.parquet")),
        LandingFile(2024, 2, write_file(spark, feb, CURRENT, f"{base}/landing/trips_2024-02.parquet")),
        LandingFile(2024, 3, None),
    ]
    zones = spark.createDataFrame([(1, "B", "Z1", "S"), (2, "B", "Z2", "S")],
                                  "LocationID int, Borough string, Zone string, service_zone string")
    return base, files, zones


def roots(base):
    return {k: f"{base}/{k}" for k in ("bronze", "silver", "quality", "gold", "logs")}


def test_bronze_keeps_own_month_and_types(spark, landing):
    base, files, _ = landing
    r = roots(base)
    with pytest.raises(jobs.StageError) as raised:
        jobs.bronze_ingestion(spark, files, r["bronze"], RunStamp())
    rows = {(x[0], x[1]): x for x in raised.value.result.rows}
    assert rows[(2023, 12)][2:4] == ("SUCCESS", 3)
    assert rows[(2024, 1)][2:4] == ("SUCCESS", 4)
    assert rows[(2024, 2)][2:5] == ("FAILED", None, "0 rows")
    assert rows[(2024, 3)][2] == "FAILED"
    legacy = spark.read.parquet(f"{r['bronze']}/pickup_year=2023/pickup_month=12")
    assert dict(legacy.dtypes)["passenger_count"] == "bigint"
    assert {"ingestion_timestamp", "source_file", "batch_id"} <= set(legacy.columns)


def test_pipeline_rerun_is_idempotent_and_gate_blocks_gold(spark, landing):
    base, files, zones = landing
    r = roots(base)
    good = files[:2]
    cfg = jobs.PipelineConfig(tuple(good), r["bronze"], r["silver"], r["quality"], r["gold"], dt.date(2030, 1, 1))
    for _ in range(2):
        jobs.run_pipeline(spark, cfg, zones)
        silver = spark.read.parquet(r["silver"])
        counts = {(x[0], x[1]): x[2] for x in silver.groupBy("pickup_year", "pickup_month").count().collect()}
        assert counts == {(2023, 12): 2, (2024, 1): 3}
        monthly = spark.read.parquet(f"{r['gold']}/monthly_revenue_summary")
        assert monthly.agg(F.sum("total_trips")).first()[0] == 5
    files_per_period = spark.read.parquet(f"{r['gold']}/daily_trip_summary").select(
        "pickup_year", "pickup_month", F.col("_metadata.file_path").alias("f")
    ).groupBy("pickup_year", "pickup_month").agg(F.countDistinct("f").alias("n")).collect()
    assert all(x.n == 1 for x in files_per_period)
    fresh = roots(base + "/second")
    blocked = jobs.PipelineConfig(tuple(good), fresh["bronze"], fresh["silver"], fresh["quality"], fresh["gold"],
                                  dt.date(2023, 12, 1))
    with pytest.raises(QualityGateError):
        jobs.run_pipeline(spark, blocked, zones)
    assert spark.read.json(f"{fresh['quality']}/validation_reports/*").first().overall_status == "FAIL"
    with pytest.raises(Exception):
        spark.read.parquet(fresh["gold"] + "/monthly_revenue_summary").count()


def test_emptied_period_is_rewritten_empty(spark, landing, tmp_path):
    base, files, zones = landing
    r = roots(base)
    jobs.bronze_ingestion(spark, files[:2], r["bronze"], RunStamp())
    jobs.silver_transformation(spark, [(2023, 12), (2024, 1)], r["bronze"], r["silver"], zones)
    # A rerun where every January row is rejected (negative fares).
    bad = [trip(dt.datetime(2024, 1, 3, 9))[:10] + (-1.0,) + trip(dt.datetime(2024, 1, 3, 9))[11:]]
    path = write_file(spark, bad, CURRENT, f"{tmp_path}/again/trips_2024-01.parquet")
    jobs.bronze_ingestion(spark, [LandingFile(2024, 1, path)], r["bronze"], RunStamp())
    out = jobs.silver_transformation(spark, [(2024, 1)], r["bronze"], r["silver"], zones)
    assert out.rows[0][2:5] == ("SUCCESS", 1, 0)
    silver = spark.read.parquet(r["silver"])
    counts = {(x[0], x[1]): x[2] for x in silver.groupBy("pickup_year", "pickup_month").count().collect()}
    assert counts.get((2024, 1), 0) == 0 and counts[(2023, 12)] == 2


def test_bad_files_fail_only_their_period(spark, landing, tmp_path):
    base, files, zones = landing
    r = roots(base)
    # Made up for the test: a landing "file" of plain text, not Parquet.
    junk = f"{tmp_path}/junk/trips_2024-01.parquet"
    spark.createDataFrame([("not parquet",)], "value string").write.text(junk)
    stripped_rows = [trip(dt.datetime(2023, 12, 4, 8), legacy=True)]
    stripped = spark.createDataFrame(stripped_rows, LEGACY).drop("trip_distance")
    stripped.coalesce(1).write.parquet(f"{tmp_path}/stripped/trips_2023-12.parquet")
    chosen = [LandingFile(2023, 12, f"{tmp_path}/stripped/trips_2023-12.parquet"), LandingFile(2024, 1, junk)]
    bronze = jobs.bronze_ingestion(spark, chosen, r["bronze"], RunStamp(), raise_on_failure=False)
    status = {(x[0], x[1]): x[2] for x in bronze.rows}
    assert status == {(2023, 12): "SUCCESS", (2024, 1): "FAILED"}
    silver = jobs.silver_transformation(spark, [(2023, 12), (2024, 1)], r["bronze"], r["silver"], zones,
                                        raise_on_failure=False)
    status = {(x[0], x[1]): (x[2], x[6]) for x in silver.rows}
    assert status[(2023, 12)][0] == "FAILED" and "trip_distance" in status[(2023, 12)][1]
    assert status[(2024, 1)][0] == "FAILED"


def test_period_listed_twice_is_read_once(spark, landing):
    base, files, _ = landing
    r = roots(base)
    twice = [files[1], files[1]]
    result = jobs.bronze_ingestion(spark, twice, r["bronze"], RunStamp())
    assert [row[2:4] for row in result.rows] == [("SUCCESS", 4)]
    conflicting = [files[1], LandingFile(2024, 1, files[0].path)]
    with pytest.raises(jobs.StageError):
        jobs.bronze_ingestion(spark, conflicting, r["bronze"] + "2", RunStamp())


def damage(path):
    """Overwrite the data pages of a file, made up for the test, and leave its footer readable."""
    import glob

    for name in glob.glob(f"{path}/*.parquet"):
        with open(name, "r+b") as file:
            file.seek(4)
            file.write(b"\xff" * 600)
        checksum = name.rsplit("/", 1)
        checksum = f"{checksum[0]}/.{checksum[1]}.crc"
        if glob.glob(checksum):
            with open(checksum, "wb"):
                pass


def test_corrupt_page_fails_only_its_landing_period(spark, landing, tmp_path):
    base, _, _ = landing
    files = []
    for month in (1, 2, 3, 4):
        rows = [trip(dt.datetime(2024, month, d, 9), pu=d) for d in range(1, 20)]
        files.append(LandingFile(2024, month, write_file(spark, rows, CURRENT, f"{tmp_path}/more/trips_{month}.parquet")))
    damage(files[2].path)
    result = jobs.bronze_ingestion(spark, files, roots(base)["bronze"], RunStamp(), raise_on_failure=False)
    assert [(r[1], r[2], r[3]) for r in result.rows] == [(1, "SUCCESS", 19), (2, "SUCCESS", 19), (3, "FAILED", None), (4, "SUCCESS", 19)]
    assert "Caused by" in result.rows[2][4]


def test_unreadable_silver_month_is_reported(spark, landing):
    base, files, zones = landing
    r = roots(base)
    jobs.bronze_ingestion(spark, files[:2], r["bronze"], RunStamp())
    jobs.silver_transformation(spark, [(2023, 12), (2024, 1)], r["bronze"], r["silver"], zones)
    damage(f"{r['silver']}/pickup_year=2023/pickup_month=12")
    with pytest.raises(QualityGateError):
        jobs.data_quality_checks(spark, [(2023, 12), (2024, 1)], r["silver"], r["quality"], as_of=dt.date(2030, 1, 1))
    report = spark.read.json(f"{r['quality']}/validation_reports/*").first()
    assert [(f.year, f.month) for f in report.runtime_failures] == [(2023, 12)]
    assert (report.months_validated, report.months_passed, report.overall_status) == (1, 1, "FAIL")
    assert [(s.year, s.month) for s in spark.read.parquet(f"{r['quality']}/silver_summary_table").collect()] == [(2024, 1)]


@pytest.fixture()
def unmerged(spark):
    """Partitions as small as those of a test stay apart, as large ones do."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_large_months_fill_several_files(spark, tmp_path, landing, unmerged):
    _, _, zones = landing
    rows = [trip(dt.datetime(2024, 1, 1 + i % 28, i % 24, i % 60), pu=i) for i in range(400)]
    files = [LandingFile(2024, 1, write_file(spark, rows, CURRENT, str(tmp_path / "big/trips_2024-01.parquet")))]
    r = roots(str(tmp_path / "big"))
    jobs.bronze_ingestion(spark, files, r["bronze"], max_files=4, file_bytes=1000)
    jobs.silver_transformation(spark, [(2024, 1)], r["bronze"], r["silver"], zones, max_files=4, file_bytes=1000)
    for layer in ("bronze", "silver"):
        table = spark.read.parquet(r[layer])
        assert 2 <= len(table.inputFiles()) <= 4 and table.count() == 400


def test_gold_tables_share_one_read_of_trips(spark, landing, monkeypatch):
    base, files, zones = landing
    r = roots(base)
    jobs.bronze_ingestion(spark, files[:2], r["bronze"])
    jobs.silver_transformation(spark, [(2023, 12), (2024, 1)], r["bronze"], r["silver"], zones)
    reads = []
    parts = jobs.summaries.trip_parts
    monkeypatch.setattr(jobs.summaries, "trip_parts", lambda silver: reads.append(silver) or parts(silver))
    frames = jobs._gold_frames
    plans = []

    def kept(*args):
        out = frames(*args)
        plans.extend(f._jdf.queryExecution().optimizedPlan().toString() for f in out.values())
        return out

    monkeypatch.setattr(jobs, "_gold_frames", kept)
    jobs.gold_analytics(spark, [(2023, 12), (2024, 1), (2024, 1)], r["silver"], r["gold"], r["logs"])
    assert len(reads) == 1 and len(plans) == 3 and not any("pickup_datetime" in plan for plan in plans)
    for table in jobs.GOLD_TABLES:
        assert jobs.read_gold(spark, r["gold"], table).agg({"total_trips": "sum"}).first()[0] == 5


def test_months_of_one_file_are_written_where_they_are_read(spark, landing, monkeypatch):
    base, files, _ = landing
    monkeypatch.setattr(jobs, "compact_partitions", lambda *args: pytest.fail("rows were shuffled"))
    result = jobs.bronze_ingestion(spark, files[:2], f"{base}/whole", max_files=4)
    assert [row[3] for row in result.rows] == [3, 4]
    assert len(spark.read.parquet(f"{base}/whole").inputFiles()) == 2


def test_month_delivered_in_parts_becomes_one_file(spark, tmp_path):
    rows = [trip(dt.datetime(2024, 1, 1 + i % 28, 9), pu=i) for i in range(60)]
    path = f"{tmp_path}/landing/trips_2024-01.parquet"
    spark.createDataFrame(rows, CURRENT).repartition(6).write.parquet(path)
    jobs.bronze_ingestion(spark, [LandingFile(2024, 1, path)], f"{tmp_path}/bronze")
    bronze = spark.read.parquet(f"{tmp_path}/bronze")
    assert len(bronze.inputFiles()) == 1 and bronze.count() == 60


@pytest.mark.parametrize("frequent_rows", [5, 100_000])
def test_silver_rows_move_once(spark, tmp_path, landing, monkeypatch, frequent_rows):
    """Also where a trip has many copies, which are reduced before they are sent."""
    _, _, zones = landing
    monkeypatch.setattr(jobs, "FREQUENT_ROWS", frequent_rows)
    rows = [trip(dt.datetime(2024, 1, 1 + i, 9), pu=i, tip=float(copy)) for i in range(20) for copy in range(9, 0 if i == 7 else 7, -1)]
    files = [LandingFile(2024, 1, write_file(spark, rows, CURRENT, f"{tmp_path}/copies/trips_2024-01.parquet"))]
    plans = []
    write = jobs.overwrite_partitions
    monkeypatch.setattr(jobs, "overwrite_partitions", lambda df, root: plans.append(df) or write(df, root))
    jobs.bronze_ingestion(spark, files, f"{tmp_path}/bronze")
    jobs.silver_transformation(spark, [(2024, 1)], f"{tmp_path}/bronze", f"{tmp_path}/silver", zones, file_bytes=2000)
    silver = spark.read.parquet(f"{tmp_path}/silver")
    assert {(r.pickup_location_id, r.tip_amount) for r in silver.collect()} == {(i, 1.0 if i == 7 else 8.0) for i in range(20)} and silver.count() == 20
    shuffles = plans[-1]._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert shuffles == (1 if frequent_rows == 5 else 0)  # only copies of the frequent trip are also sent by key
