"""Changes to stored trips, on landing files built here."""

import datetime as dt
import os
import shutil

import pytest
from test_jobs import landing, roots, trip

from meterline.plans import jobs
from meterline.sources import partitions


@pytest.fixture()
def stored(spark, landing):
    """Silver and gold of December and January; January's late trip came in February."""
    base, files, zones = landing
    r = roots(base)
    jobs.bronze_ingestion(spark, files[:2], r["bronze"])
    jobs.silver_transformation(spark, [(2023, 12), (2024, 1)], r["bronze"], r["silver"], zones)
    jobs.gold_analytics(spark, [(2023, 12), (2024, 1)], r["silver"], r["gold"], r["logs"])
    return r, files, zones


def state(root):
    """Modification times of a table's files."""
    return {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for folder, _, names in os.walk(root) for n in names if n.endswith(".parquet")}


def refuse(*_, **__):
    raise AssertionError("stored rows were moved more often than needed")


def test_a_stop_between_delete_and_rename_loses_nothing(spark, stored, monkeypatch):
    r, _, _ = stored
    rows = lambda: sorted(map(str, spark.read.parquet(r["silver"]).collect()))
    before = rows()

    def stop(df, root, period):
        shutil.rmtree(f"{root}/pickup_year=2024/pickup_month=1")  # made by this test
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(partitions, "overwrite_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            partitions.replace_from_itself(spark.read.parquet(r["silver"]), r["silver"])
    assert len(rows()) < len(before)
    assert partitions.finish_replacements(spark, r["silver"]) == 1 and rows() == before
    assert partitions.finish_replacements(spark, r["silver"]) == 0
