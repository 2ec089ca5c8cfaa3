"""The command-line run over landing files and a lookup CSV built here."""

import datetime as dt

from meterline.__main__ import main
from tests.test_jobs import CURRENT, LEGACY, trip, write_file


def test_cli_runs_pipeline_and_reports_failure(spark, tmp_path):
    base = str(tmp_path)
    write_file(spark, [trip(dt.datetime(2023, 12, 3, 8), legacy=True)], LEGACY, f"{base}/landing/trips_2023-12.parquet")
    write_file(spark, [trip(dt.datetime(2024, 1, 3, 8))], CURRENT, f"{base}/landing/trips_2024-01.parquet")
    (tmp_path / "zones.csv").write_text("LocationID,Borough,Zone,service_zone\n1,B,Z1,S\n2,B,Z2,S\n")
    args = ["--landing", f"{base}/landing", "--lookup", f"{base}/zones.csv", "--out", f"{base}/lake",
            "--first", "2023-12", "--last", "2024-01", "--as-of", "2030-01-01"]
    assert main(args) == 0
    monthly = spark.read.parquet(f"{base}/lake/gold/monthly_revenue_summary")
    assert sorted((r.pickup_year, r.pickup_month, r.total_trips) for r in monthly.collect()) == [
        (2023, 12, 1), (2024, 1, 1)]
    # February has no landing file: bronze fails that period and the run stops.
    later = args[:-4] + ["--last", "2024-02", "--as-of", "2030-01-01"]
    assert main(later) == 1
