"""Landing files as they arrive, processed with Structured Streaming.

The file source reads new files of a folder with a declared schema; each
row's period is parsed from its file's name. Progress is checkpointed, so a
restarted query resumes after the last committed micro-batch: no file is
skipped and none counts twice.

Bronze is appended through the Parquet file sink. Silver is merged: a batch
replaces the stored periods that its files belong to and leaves the others
alone. The stored table is the only state, so no file is ever too late and
nothing has to be kept in memory between batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterline.functions.trips import CLEAN_COLUMNS, LINEAGE_COLUMNS, PERIOD
from meterline.operators.cleaning import clean_trips, keep_in_period
from meterline.operators.projections import (
    add_lineage,
    derive_trip_columns,
    find_column,
    standardize,
)
from meterline.operators.summaries import daily_trip_summary
from meterline.operators.zones import checked_lookup
from meterline.plans.trip_plan import RunStamp, silver_from_clean
from meterline.session import use_utc
from meterline.sources.landing import Period, existing_periods, period_path, read_partitions, union_groups
from meterline.sources.partitions import (
    compact_partitions,
    finish_replacements,
    overwrite_partitions,
    replace_from_itself,
    write_empty_periods,
    written_counts,
)

# Period of a landing file from its name, e.g. trips_2024-03.parquet.
FILE_PERIOD_PATTERN = r"(\d{4})-(\d{2})\.parquet$"

# What tells one delivered file from another, and the ledger of files seen.
DELIVERY = ("file_year", "file_month", "delivered_at", "revision")
LEDGER = "file_year int, file_month int, delivered_at timestamp, revision int, batch bigint"


def landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    pattern: str = FILE_PERIOD_PATTERN,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New landing files of ``folder`` as a stream, with the file's period
    in ``file_year``/``file_month`` and its path in ``source_path``. A batch
    takes all new files, or at most ``max_files_per_trigger``."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(folder)
    path = F.col("_metadata.file_path")
    year = F.regexp_extract(path, pattern, 1)
    # A file whose name carries no period stops the query rather than
    # losing its rows to the period filter.
    unnamed = F.raise_error(F.concat(F.lit("landing file name has no period: "), path))
    return raw.withColumns(
        {
            "file_year": F.when(year == "", unnamed.cast("string")).otherwise(year).cast("int"),
            "file_month": F.regexp_extract(path, pattern, 2).cast("int"),
            "source_path": path,
        }
    )


def _lineage(stream: DataFrame, stamp: RunStamp) -> DataFrame:
    return add_lineage(stream, stamp.batch_id, F.current_timestamp(), F.col("source_path")).drop("source_path")


def bronze_stream(stream: DataFrame, stamp: RunStamp) -> DataFrame:
    """Bronze rows of a landing stream: rows of their file's own month, every
    landing column, lineage, and the period as partition columns."""
    pickup = find_column(stream, "tpep_pickup_datetime")
    kept = keep_in_period(_lineage(stream, stamp), pickup, "file_year", "file_month")
    return kept.withColumnsRenamed({"file_year": PERIOD[0], "file_month": PERIOD[1]})


def _silver_rows(arrived: DataFrame, stamp: RunStamp) -> DataFrame:
    """Typed, valid trips of arrived landing rows, with lineage."""
    typed = standardize(_lineage(arrived, stamp), keep=("file_year", "file_month", *LINEAGE_COLUMNS))
    return clean_trips(derive_trip_columns(typed)).select(*CLEAN_COLUMNS, *LINEAGE_COLUMNS)


def _publish(
    trips: DataFrame, zones: DataFrame, broadcastable: bool, silver_root: str, replace: Callable[[DataFrame, str], None] = overwrite_partitions
) -> None:
    """Replace the periods of ``trips`` with their distinct trips, zone names joined on."""
    now = dt.datetime.now(dt.timezone.utc)
    replace(silver_from_clean(trips, zones, now, broadcastable, lambda rows: compact_partitions(rows, None)), silver_root)


def keep_silver_current(
    stream: DataFrame,
    silver_root: str,
    zones: DataFrame,
    checkpoint: str,
    stamp: RunStamp | None = None,
    refresh: Callable[[SparkSession, list[Period]], None] | None = None,
) -> StreamingQuery:
    """Merge each arriving landing file into the stored silver table.

    The trips of a batch join the stored trips of the same periods, copies are
    removed over both, and those periods are replaced. So a file may arrive at
    any time, however late, and a batch that is run again after a stop changes
    nothing. A stop while periods are being replaced loses no trip: the next batch
    puts the merged rows in place. The surviving copy is the one that the batch job keeps. ``refresh``
    is called after each batch with the periods that changed."""
    stamp = stamp or RunStamp()
    lookup, broadcastable = checked_lookup(zones)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        finish_replacements(spark, silver_root)
        arrived = [(r[0], r[1]) for r in batch.select("file_year", "file_month").distinct().collect()]
        trips = _silver_rows(batch, stamp)
        stored = read_partitions(spark, silver_root, existing_periods(spark, silver_root) & set(arrived), uniform=True)
        if stored.failures:
            raise RuntimeError(f"stored silver periods cannot be read: {stored.failures}")
        if stored.groups:
            trips = trips.unionByName(union_groups(stored).select(*trips.columns))
            _publish(trips, lookup, broadcastable, silver_root, replace_from_itself)
        else:  # new periods only: nothing stored can be lost, so they are written once
            _publish(trips, lookup, broadcastable, silver_root)
        if refresh:
            refresh(spark, arrived)

    return _each_batch(stream, merge, checkpoint)


def keep_latest_deliveries(
    stream: DataFrame, silver_root: str, ledger_root: str, zones: DataFrame, checkpoint: str, stamp: RunStamp | None = None
) -> StreamingQuery:
    """Keep each silver period at its latest delivery, in whatever order files arrive.

    Landing rows carry their file's ``delivered_at`` (NULL: earliest) and
    ``revision``, which decides between equal times. A later delivery replaces
    its period whole, also with nothing if none of its trips is valid; an older
    one that arrives later changes nothing. The ledger table holds one row per
    file seen; ``latest_deliveries`` reads it. It is written after silver and
    one folder per batch, so a batch that is run again repeats the same steps."""
    stamp = stamp or RunStamp()
    lookup, broadcastable = checked_lookup(zones)

    def replace(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = batch.select(*DELIVERY).distinct().withColumn("batch", F.lit(batch_id))
        files = spark.createDataFrame(files.collect(), LEDGER)  # one row per file
        known = spark.read.schema(LEDGER).parquet(ledger_root).where(F.col("batch") < batch_id) if batch_id else files.limit(0)
        newest = latest_deliveries(known.unionByName(files)).where(F.col("batch") == batch_id).collect()
        if newest:
            chosen = F.broadcast(spark.createDataFrame(newest, LEDGER).drop("batch"))
            same = [batch[c].eqNullSafe(chosen[c]) for c in DELIVERY]
            _publish(_silver_rows(batch.join(chosen, same, "left_semi"), stamp), lookup, broadcastable, silver_root)
            periods = [(r["file_year"], r["file_month"]) for r in newest]
            counts = written_counts(spark, silver_root, periods, "batch_id", stamp.batch_id)
            stale = existing_periods(spark, silver_root) & {p for p, n in counts.items() if n == 0}
            if stale:
                template = spark.read.option("basePath", silver_root).parquet(*[period_path(silver_root, p) for p in stale])
                write_empty_periods(spark, template, silver_root, stale)
        overwrite_partitions(files.coalesce(1), ledger_root, ("batch",))

    return _each_batch(stream, replace, checkpoint)


def latest_deliveries(ledger: DataFrame) -> DataFrame:
    """The latest delivery of each period among the files of a ledger."""
    order = Window.partitionBy("file_year", "file_month").orderBy(F.desc_nulls_last("delivered_at"), F.desc("revision"), "batch")
    return ledger.withColumn("place", F.row_number().over(order)).where("place = 1").drop("place")


def refresh_daily_summary(silver_root: str, daily_root: str) -> Callable[[SparkSession, list[Period]], None]:
    """A ``refresh`` step that rebuilds the daily trip summary of changed periods."""
    def refresh(spark: SparkSession, periods: list[Period]) -> None:
        silver = union_groups(read_partitions(spark, silver_root, existing_periods(spark, silver_root) & set(periods), uniform=True))
        if silver is not None:
            overwrite_partitions(compact_partitions(daily_trip_summary(silver), 1), daily_root)

    return refresh


def _each_batch(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Run ``step`` on every batch of what is available now, then stop."""
    return stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def write_partitioned(
    frame: DataFrame, target: str, checkpoint: str, query_name: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table partitioned by period, processing
    everything available now and then stopping."""
    writer = (
        frame.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*PERIOD)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
