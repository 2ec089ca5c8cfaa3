"""Sources and sinks: the lookup CSV, reports, whole-table replacement."""

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from meterline.operators.zones import ZoneLookupError
from meterline.plans.trip_plan import RunStamp
from meterline.sources.lookup import read_lookup_csv
from meterline.sources.reports import overwrite_table, report_name, write_json_report


def test_lookup_csv_keeps_values_and_rejects_repeats(spark, tmp_path):
    path = tmp_path / "zones.csv"
    # Made up for the test: names with a trailing space, a slash, non-ASCII
    # letters, the literal N/A and empty fields.
    path.write_text(
        'LocationID,Borough,Zone,service_zone\n'
        '1,EWR,Newark Airport,EWR\n'
        '2,Queens,"Jamaica Bay ",Boro Zone\n'
        '3,Bronx,Allerton/Pelham Gardens,Boro Zone\n'
        '4,Manhattan,Café Zürich,Yellow Zone\n'
        '264,Unknown,,N/A\n'
        '265,N/A,Outside the city,\n',
        encoding="utf-8",
    )
    rows = {r.LocationID: r for r in read_lookup_csv(spark, str(path)).collect()}
    assert rows[2].Zone == "Jamaica Bay "
    assert rows[4].Zone == "Café Zürich"
    assert rows[264].Zone is None and rows[264].service_zone == "N/A"
    assert rows[265].Borough == "N/A" and rows[265].service_zone is None
    repeated = tmp_path / "repeated.csv"
    repeated.write_text("LocationID,Borough,Zone,service_zone\n1,A,B,C\n1,A,B,C\n", encoding="utf-8")
    with pytest.raises(ZoneLookupError):
        read_lookup_csv(spark, str(repeated))


def test_reports_keep_history_and_null_fields(spark, tmp_path):
    df = spark.createDataFrame([("FAIL", None)], "overall_status string, source string")
    first = write_json_report(df, str(tmp_path), "validation_report", dt.datetime(2026, 1, 5, 1, 2, 3))
    second = write_json_report(df, str(tmp_path), "validation_report", dt.datetime(2026, 1, 6, 4, 5, 6))
    assert first.endswith("validation_report_20260105_010203")
    assert second.endswith("validation_report_20260106_040506")
    lines = [json.loads(x) for f in glob.glob(f"{tmp_path}/*/part-*.json") for x in open(f)]
    assert len(lines) == 2 and all("source" in x and x["source"] is None for x in lines)
    with pytest.raises(Exception):
        write_json_report(df, str(tmp_path), "validation_report", dt.datetime(2026, 1, 5, 1, 2, 3))
    aware = dt.datetime(2026, 1, 5, 2, 2, 3, tzinfo=dt.timezone(dt.timedelta(hours=1)))
    assert report_name("r", aware) == "r_20260105_010203"


def test_overwrite_table_replaces_whole_table(spark, tmp_path):
    path = str(tmp_path / "summary")
    overwrite_table(spark.createDataFrame([(1, "FAIL"), (2, "FAIL")], "month bigint, status string"), path)
    overwrite_table(spark.createDataFrame([(1, "PASS")], "month bigint, status string"), path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, "PASS")]
    assert len(glob.glob(f"{path}/part-*.parquet")) == 1


def test_landing_paths_with_spaces_and_percent_signs(spark, tmp_path):
    from pyspark.sql import functions as F

    from meterline.sources.landing import LandingFile, read_landing

    folder = tmp_path / "landing drop %20 files"
    paths = {}
    for month in (1, 2):
        path = str(folder / f"trips 2024-{month:02d}.parquet")
        spark.range(3 * month).withColumn("tpep_pickup_datetime", F.current_timestamp()).coalesce(1).write.parquet(path)
        paths[month] = path
    read = read_landing(spark, [LandingFile(2024, m, p) for m, p in paths.items()])
    counts = {(r[0], r[1]): r[2] for r in read.groups[0].frame.groupBy("file_year", "file_month").count().collect()}
    assert counts == {(2024, 1): 3, (2024, 2): 6}


def test_a_run_stamp_is_an_exact_utc_instant(spark):
    stamp = RunStamp().now
    row = spark.range(1).select(F.lit(stamp).cast("timestamp").cast("string").alias("t")).first()
    assert stamp.utcoffset() == dt.timedelta(0)
    assert dt.datetime.fromisoformat(row.t) == stamp.replace(tzinfo=None)
