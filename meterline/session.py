"""Session settings and the shared work folder.

Every timestamp rule (periods, dates, durations) is defined in UTC, so the
builder pins the session time zone. Jobs that must write intermediate tables
use the folder named by ``spark.checkpoint.dir``: on a cluster that is a
shared file system every executor can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "meterline",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder. Only when none is configured
    (a local session, as in tests) is a fresh local folder taken and set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = sc.getConf().get("spark.checkpoint.dir")
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir() or current
    if not current:
        local = tempfile.mkdtemp(prefix="meterline-checkpoint-")
        sc.setCheckpointDir(local)
        current = sc.getCheckpointDir() or local
    return current


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, uniquely named folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


# Files that one task may have open at a time while it writes period folders.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_unsorted(spark: SparkSession) -> None:
    """Let tasks write rows to their period folders as they come. Unless a task may
    have several files open, Spark sorts its rows by folder first, which holds a
    whole month in memory or spills it. A task with more folders sorts the rest."""
    if spark.conf.get(OPEN_FILES, "0") == "0":
        spark.conf.set(OPEN_FILES, "8")


@contextmanager
def whole_files(spark: SparkSession, size: int) -> Iterator[None]:
    """Within this block, a task reads one file, or about ``size`` bytes of a larger
    one, and nothing else. Spark takes both settings when a scan starts."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, str(size))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: periods, dates and durations are
    defined on UTC instants, and a host zone would shift them (a daylight
    saving night changes a duration by an hour)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
