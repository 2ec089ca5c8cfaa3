"""The silver plan over delivered tables, as one lazy DataFrame.

typed landing rows -> calendar, period and duration columns -> eleven
validity rules -> fixed-survivor dedup on the trip key -> pickup and dropoff
zone names -> the 35-column silver contract.

All months are one plan: the period is a column, not a loop variable, so the
whole history costs one scan per layout and one shuffle (the dedup), and the
zone joins are broadcast.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.trips import (
    CLEAN_COLUMNS,
    FILE_PERIOD,
    KEY_DETERMINED,
    LINEAGE_COLUMNS,
    TRIP_KEY,
    trip_duration_minutes,
)
from meterline.operators.cleaning import clean_trips, deduplicate
from meterline.operators.projections import (
    add_lineage,
    add_processed_timestamp,
    add_trip_period,
    derive_trip_columns,
    select_contract,
    standardize,
)
from meterline.operators.zones import checked_lookup, enrich
from meterline.sources.landing import LandingFile, Period, read_landing
from meterline.sources.partitions import compact_partitions, file_number
from meterline.sources.tables import landing_tables, read_table


@dataclass(frozen=True)
class RunStamp:
    """Values fixed once per run: the batch id and one clock reading."""

    batch_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    now: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))


def typed_trips(raw: DataFrame, keep: tuple[str, ...] = FILE_PERIOD) -> DataFrame:
    """Standardized trip columns of one raw layout plus the ``keep`` columns."""
    return standardize(raw, keep=keep)


def typed_landing(
    spark: SparkSession, root: str, stamp: RunStamp | None = None, layouts: tuple[str, ...] | None = None
) -> DataFrame:
    """Typed rows of every landing layout, with the file period carried; with
    ``stamp``, lineage columns are added at the scan."""
    parts = []
    for layout, raw in landing_tables(spark, root).items():
        if layouts is not None and layout not in layouts:
            continue
        keep = FILE_PERIOD
        if stamp is not None:
            raw = add_lineage(raw, stamp.batch_id, stamp.now)
            keep = FILE_PERIOD + LINEAGE_COLUMNS
        parts.append(typed_trips(raw, keep))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def typed_files(spark: SparkSession, files: Iterable[LandingFile], stamp: RunStamp) -> DataFrame | None:
    """Typed rows of landing files with their period and lineage, whatever their layouts; None if no file can be read."""
    out = None
    for group in read_landing(spark, list(files)).groups:
        raw = add_lineage(group.frame, stamp.batch_id, stamp.now, F.col("source_path"))
        part = typed_trips(raw, FILE_PERIOD + LINEAGE_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def derived(typed: DataFrame) -> DataFrame:
    """Typed rows with calendar, period and duration columns."""
    return derive_trip_columns(typed)


def cleaned(typed: DataFrame, year: str = "file_year", month: str = "file_month") -> DataFrame:
    """Derived rows that pass the eleven silver validity rules."""
    return clean_trips(derived(typed), year, month)


@dataclass(frozen=True)
class FilePlan:
    """How many files each period of a silver table gets, and hashes of the trip
    keys that very many input rows share."""

    files: dict[Period, int]
    frequent: tuple[int, ...] = ()


# Input rows of one trip in a period from which its copies are removed before rows are distributed.
FREQUENT_ROWS = 100_000


def trip_hash() -> Column:
    return F.xxhash64(*TRIP_KEY)


def survivors_by_file(trips: DataFrame, plan: FilePlan) -> DataFrame:
    """One survivor per trip key, each in the task that writes its file.

    Copies have the same pickup and so the same file: rows are sent to their file's
    task once, and copies are removed there. A trip with very many rows would fill
    that task, so it is first reduced to one row, of which each task sends one at most."""
    trips = add_trip_period(trips)
    if plan.frequent:
        frequent = trip_hash().isin(*plan.frequent)
        trips = trips.where(~frequent).unionByName(deduplicate(trips.where(frequent)))
    placed = trips.withColumn("file", file_number(plan.files, ("pickup_datetime", "dropoff_datetime")))
    return deduplicate(placed.repartitionById(sum(plan.files.values()), "file"), place="file").drop("file")


def deduplicated(
    clean: DataFrame, extra: tuple[str, ...] = (), arrange: Callable[[DataFrame], DataFrame] | FilePlan | None = None
) -> DataFrame:
    """One fixed survivor per trip key, in clean-column order. ``arrange`` may
    distribute the survivors, which have their period columns, for a write, or
    name the files that they are written to.

    Columns that follow from the key are computed again afterwards, so that
    they are neither sorted nor sent across the network."""
    carried = [c for c in CLEAN_COLUMNS if c not in KEY_DETERMINED]
    trips = clean.select(*carried, *extra)
    if isinstance(arrange, FilePlan):
        unique = survivors_by_file(trips, arrange)
    else:
        unique = deduplicate(trips, TRIP_KEY)
        if arrange is not None:
            unique = arrange(add_trip_period(unique))
    return derive_trip_columns(unique).select(*CLEAN_COLUMNS, *extra)


def enriched(trips: DataFrame, zones: DataFrame, broadcastable: bool | None = None) -> DataFrame:
    """Pickup and dropoff zone names joined onto trips. The lookup is checked
    (and its broadcast decided) unless ``broadcastable`` says it already was."""
    if broadcastable is None:
        zones, broadcastable = checked_lookup(zones)
    return enrich(enrich(trips, zones, "pickup", broadcastable), zones, "dropoff", broadcastable)


def silver_from_typed(
    typed: DataFrame,
    zones: DataFrame,
    stamp: RunStamp,
    year: str = "file_year",
    month: str = "file_month",
    broadcastable: bool | None = None,
    arrange: Callable[[DataFrame], DataFrame] | FilePlan | None = None,
) -> DataFrame:
    """The silver contract from typed rows that carry lineage columns, its rows
    distributed by ``arrange`` if given."""
    return silver_from_clean(cleaned(typed, year, month), zones, stamp.now, broadcastable, arrange)


def silver_from_clean(
    clean: DataFrame,
    zones: DataFrame,
    now: dt.datetime,
    broadcastable: bool | None = None,
    arrange: Callable[[DataFrame], DataFrame] | FilePlan | None = None,
) -> DataFrame:
    """The silver contract from valid trips. A broadcast lookup leaves rows where
    they are, so they are distributed before they get their zone names."""
    early = arrange if broadcastable else None
    unique = deduplicated(clean, LINEAGE_COLUMNS, early)
    silver = select_contract(add_processed_timestamp(enriched(unique, zones, broadcastable), "silver", now))
    if arrange is early:
        return silver
    if isinstance(arrange, FilePlan):
        return compact_partitions(silver, arrange.files, ("pickup_datetime", "dropoff_datetime"))
    return arrange(silver)


def silver_trips(spark: SparkSession, root: str, stamp: RunStamp | None = None) -> DataFrame:
    """Silver rows built straight from the delivered tables under ``root``."""
    stamp = stamp or RunStamp()
    zones = read_table(spark, root, "taxi_zones")
    return silver_from_typed(typed_landing(spark, root, stamp), zones, stamp)


def trip_keys(spark: SparkSession, root: str, with_zones: bool = True) -> DataFrame:
    """One row per distinct trip key of cleaned landing rows, with every
    column computed from the key: dates, period, day, duration, and (with
    ``with_zones``) pickup and dropoff zone names.

    Gold measures, their group keys and the silver quality rules use only
    these columns, so they need the set of trips, not which copy survives:
    a hash aggregate over eight narrow columns, combined on the map side,
    instead of a sorted window over full rows. A trip reported a million
    times is one row per map task before the shuffle."""
    clean = cleaned(typed_landing(spark, root))
    keys = clean.select(*TRIP_KEY).distinct().select(
        *TRIP_KEY,
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.to_date("dropoff_datetime").alias("dropoff_date"),
        F.year("pickup_datetime").alias("pickup_year"),
        F.month("pickup_datetime").alias("pickup_month"),
        F.dayofmonth("pickup_datetime").alias("pickup_day"),
        trip_duration_minutes("pickup_datetime", "dropoff_datetime").alias("trip_duration_minutes"),
    )
    if not with_zones:
        return keys
    return enriched(keys, read_table(spark, root, "taxi_zones"))


def trip_key_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trip keys with their key-determined columns, without zones."""
    return trip_keys(spark, root, with_zones=False)
