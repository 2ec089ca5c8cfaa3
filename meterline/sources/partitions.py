"""Partitioned sinks: replace chosen periods, cap files per period.

Writes use dynamic partition overwrite, so a run replaces exactly the period
folders its rows map to and leaves every other period untouched; a rerun
never appends. A period that must end empty (every row rejected on a rerun)
gets no rows from a dynamic write, so it is overwritten explicitly with an
empty file of the table's schema.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import write_unsorted
from meterline.sources.landing import Period, period_path

PERIOD_COLUMNS: tuple[str, str] = ("pickup_year", "pickup_month")


# Aim for output files of about this size when the file count follows size.
TARGET_FILE_BYTES = 512 * 1024 * 1024


def input_bytes(spark: SparkSession, paths: dict[Period, str]) -> dict[Period, int]:
    """Bytes under each period's input path (file-system metadata only)."""
    sc = spark.sparkContext
    jvm = sc._jvm
    conf = sc._jsc.hadoopConfiguration()
    out = {}
    for period, path in paths.items():
        try:
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            out[period] = int(hpath.getFileSystem(conf).getContentSummary(hpath).getLength())
        except Exception:  # a path that cannot be measured gets one file
            out[period] = 0
    return out


def files_per_period(
    sizes: dict[Period, int], max_files: int | None, target_bytes: int = TARGET_FILE_BYTES
) -> dict[Period, int]:
    """Files to write per period: enough for files of about ``target_bytes``,
    at most ``max_files`` when a cap is set."""
    out = {}
    for period, size in sizes.items():
        need = max(1, -(-size // target_bytes))
        out[period] = need if max_files is None else max(1, min(max_files, need))
    return out


def compact_partitions(
    df: DataFrame,
    max_files: int | None | dict[Period, int],
    spread_by: Sequence[str] = (),
    period: Sequence[str] = PERIOD_COLUMNS,
) -> DataFrame:
    """Route rows so each period is written by a bounded number of tasks,
    hence that many files per period folder at most.

    ``max_files`` is one cap for every period, or a per-period count (from
    ``files_per_period``), so a large month gets many files and a small one
    few. Rows of a period are spread over its buckets by a hash of
    ``spread_by`` (default: every column). With ``max_files=None`` adaptive
    execution sizes the files instead (a rebalance)."""
    if max_files is None:
        return df.hint("rebalance", *period)
    if max_files == 1:
        return df.repartition(*[F.col(c) for c in period])
    columns = list(spread_by) or df.columns
    return df.repartition(*[F.col(c) for c in period], period_part(max_files, columns, period))


def period_part(files: int | dict[Period, int], columns: Sequence[str], period: Sequence[str] = PERIOD_COLUMNS) -> Column:
    """Which of its period's ``files`` a row belongs to, by a hash of ``columns``."""
    if isinstance(files, dict):
        pairs = []
        for (y, m), n in sorted(files.items()):
            pairs.extend([F.lit(y * 100 + m), F.lit(int(n))])
        lookup = F.create_map(*pairs)
        count = F.coalesce(F.element_at(lookup, F.col(period[0]) * 100 + F.col(period[1])), F.lit(1))
    else:
        count = F.lit(files)
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), count)


def file_number(files: dict[Period, int], columns: Sequence[str], period: Sequence[str] = PERIOD_COLUMNS) -> Column:
    """Number of a row's file, counted from 0 over the ``files`` of all periods."""
    pairs, first = [], 0
    for (y, m), n in sorted(files.items()):
        pairs.extend([F.lit(y * 100 + m), F.lit(first)])
        first += n
    start = F.element_at(F.create_map(*pairs), F.col(period[0]) * 100 + F.col(period[1]))
    return (start + period_part(files, columns, period)).cast("int")


def overwrite_partitions(
    df: DataFrame, root: str, period: Sequence[str] = PERIOD_COLUMNS
) -> None:
    """Replace the period folders that ``df`` has rows for; others stay."""
    write_unsorted(df.sparkSession)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*period)
        .parquet(root)
    )


# Folder inside a table for rows that will replace some of its periods, and the file that says they have.
PENDING, APPLIED = "_pending", "_APPLIED"


def replace_from_itself(df: DataFrame, root: str, period: Sequence[str] = PERIOD_COLUMNS) -> None:
    """Replace the periods of ``df``, whose rows were computed from the same table.

    A period is deleted before its new folder takes the place, so a stop between
    the two would lose rows that exist nowhere else. The new rows are therefore
    stored beside the table first; after a stop, ``finish_replacements`` puts
    them in place."""
    spark = df.sparkSession
    write_unsorted(spark)
    pending = f"{root.rstrip('/')}/{PENDING}/{uuid.uuid4().hex}"
    df.write.partitionBy(*period).parquet(pending)
    _apply(spark, pending, root, period)
    path, fs = _file_system(spark, pending)
    fs.delete(path, True)  # made by this call


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _apply(spark: SparkSession, pending: str, root: str, period: Sequence[str]) -> None:
    overwrite_partitions(spark.read.parquet(pending), root, period)
    path, fs = _file_system(spark, f"{pending}/{APPLIED}")
    fs.create(path, True).close()


def finish_replacements(spark: SparkSession, root: str, period: Sequence[str] = PERIOD_COLUMNS) -> int:
    """Put rows in place that a stopped ``replace_from_itself`` had stored completely;
    returns how many such calls it finished. To be called before the table is read for another change."""
    pattern, fs = _file_system(spark, f"{root.rstrip('/')}/{PENDING}/*/_SUCCESS")
    finished = 0
    for status in sorted(fs.globStatus(pattern) or [], key=lambda s: s.getModificationTime()):
        folder = status.getPath().getParent().toString()
        if not fs.exists(_file_system(spark, f"{folder}/{APPLIED}")[0]):
            _apply(spark, folder, root, period)
            finished += 1
    return finished


def write_empty_periods(
    spark: SparkSession,
    schema_of: DataFrame,
    root: str,
    periods: Iterable[Period],
    period: Sequence[str] = PERIOD_COLUMNS,
) -> None:
    """Overwrite each listed period folder with an empty file carrying the
    table's columns (without the period columns, which live in the path)."""
    data_schema = schema_of.drop(*period).schema
    for p in periods:
        empty = spark.createDataFrame([], data_schema)
        empty.coalesce(1).write.mode("overwrite").parquet(period_path(root, p, period))


def written_counts(
    spark: SparkSession,
    root: str,
    periods: Iterable[Period],
    stamp_column: str,
    stamp_value,
    period: Sequence[str] = PERIOD_COLUMNS,
) -> dict[Period, int]:
    """Rows of this run per period, counted from what was written: one scan
    of the chosen period folders reading only the run-stamp column, keeping
    rows stamped by this run (a batch id or processing time), so rows an
    earlier run left in a period this run could not replace are not counted."""
    from meterline.sources.landing import existing_periods

    periods = [(int(y), int(m)) for y, m in periods]
    present = existing_periods(spark, root, period)
    paths = [period_path(root, p, period) for p in periods if p in present]
    if not paths:
        return {p: 0 for p in periods}
    frame = spark.read.option("basePath", root).parquet(*paths).select(*period, stamp_column)
    rows = (
        frame.where(F.col(stamp_column) == F.lit(stamp_value))
        .groupBy(F.col(period[0]).alias("y"), F.col(period[1]).alias("m"))
        .count()
        .collect()
    )
    found = {(int(r["y"]), int(r["m"])): int(r["count"]) for r in rows}
    return {p: found.get(p, 0) for p in periods}
