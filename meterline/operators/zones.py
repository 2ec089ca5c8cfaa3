"""The zone dimension: role aliasing, validation and enrichment joins.

The lookup is a dimension (hundreds of rows), so trips are enriched through a
broadcast hash join: no shuffle of the trip side and no skew from a hot zone.
The broadcast is taken only after the lookup's row count is checked against a
bound; a larger lookup falls back to a shuffled join, where adaptive execution
splits skewed partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ZONE_ID = "LocationID"
ZONE_NAMES = (("Borough", "borough"), ("Zone", "zone"), ("service_zone", "service_zone"))

# Upper bound on lookup rows for a broadcast join; well under what the
# default broadcast memory allows for rows of four short strings.
MAX_BROADCAST_ROWS = 2_000_000


class ZoneLookupError(ValueError):
    """The zone lookup is unusable: NULL or repeated ids."""


@dataclass(frozen=True)
class LookupStats:
    rows: int
    null_ids: int
    repeated_ids: int


def lookup_stats(zones: DataFrame) -> LookupStats:
    """Row count, NULL ids and rows beyond the first per repeated id, in one
    aggregate over the lookup."""
    per_id = zones.groupBy(ZONE_ID).agg(F.count(F.lit(1)).alias("n"))
    row = per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col(ZONE_ID).isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(
            F.sum(F.when(F.col(ZONE_ID).isNotNull() & (F.col("n") > 1), F.col("n") - 1)),
            F.lit(0),
        ).alias("repeats"),
    ).first()
    return LookupStats(int(row["rows"]), int(row["nulls"]), int(row["repeats"]))


def checked_lookup(zones: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Validate the lookup and decide whether it may be broadcast.

    Raises when an id is NULL or repeats, since a repeated id would multiply
    trips in a left join."""
    stats = lookup_stats(zones)
    if stats.null_ids or stats.repeated_ids:
        raise ZoneLookupError(
            f"zone lookup has {stats.null_ids} NULL ids and {stats.repeated_ids} repeated ids"
        )
    return zones, stats.rows <= max_broadcast_rows


def alias_dimension(zones: DataFrame, role: str) -> DataFrame:
    """The lookup with role-prefixed names: ``<role>_location_id``,
    ``<role>_borough``, ``<role>_zone``, ``<role>_service_zone``."""
    return zones.select(
        F.col(ZONE_ID).cast("int").alias(f"{role}_location_id"),
        *[F.col(raw).alias(f"{role}_{name}") for raw, name in ZONE_NAMES],
    )


def enrich(
    trips: DataFrame, zones: DataFrame, role: str, broadcastable: bool = True
) -> DataFrame:
    """Left-join the zone names of one role onto trips. An unknown id keeps its
    trip with NULL names. ``broadcastable`` comes from ``checked_lookup``."""
    dim = alias_dimension(zones, role)
    if broadcastable:
        dim = F.broadcast(dim)
    return trips.join(dim, on=f"{role}_location_id", how="left")


def enrich_pickup_zone(trips: DataFrame, zones: DataFrame, broadcastable: bool = True) -> DataFrame:
    return enrich(trips, zones, "pickup", broadcastable)


def enrich_dropoff_zone(trips: DataFrame, zones: DataFrame, broadcastable: bool = True) -> DataFrame:
    return enrich(trips, zones, "dropoff", broadcastable)


def lookup_validation(zones: DataFrame) -> DataFrame:
    """One row per lookup check: NULL ids, repeated ids (both blocking) and
    ids whose three non-NULL names equal another id's (these merge in the
    zone summary)."""
    per_id = zones.groupBy(ZONE_ID).agg(F.count(F.lit(1)).alias("n"))
    not_null = per_id.agg(
        F.coalesce(F.sum(F.when(F.col(ZONE_ID).isNull(), F.col("n"))), F.lit(0)).alias("failed")
    ).select(F.lit("location_id_not_null").alias("check_name"), "failed", F.lit(True).alias("blocking"))
    unique = per_id.agg(
        F.coalesce(
            F.sum(F.when(F.col(ZONE_ID).isNotNull() & (F.col("n") > 1), F.col("n") - 1)),
            F.lit(0),
        ).alias("failed")
    ).select(F.lit("location_id_unique").alias("check_name"), "failed", F.lit(True).alias("blocking"))
    names = [raw for raw, _ in ZONE_NAMES]
    shared = (
        zones.where(F.col(ZONE_ID).isNotNull())
        .where(F.col(names[0]).isNotNull() & F.col(names[1]).isNotNull() & F.col(names[2]).isNotNull())
        .groupBy(*names)
        .agg(F.countDistinct(ZONE_ID).alias("ids"))
        .agg(F.coalesce(F.sum(F.when(F.col("ids") > 1, F.col("ids"))), F.lit(0)).alias("failed"))
        .select(F.lit("names_shared").alias("check_name"), "failed", F.lit(False).alias("blocking"))
    )
    return not_null.unionByName(unique).unionByName(shared).select(
        "check_name",
        F.col("failed").cast("bigint").alias("failed_count"),
        F.when(F.col("failed") > 0, "FAIL").otherwise("PASS").alias("status"),
        "blocking",
    )


def unmatched_zone_ids(trips: DataFrame, zones: DataFrame, broadcastable: bool = True) -> DataFrame:
    """Per role, location ids used by trips that match no lookup id, with
    their trip counts. Both roles come from one scan; trips are
    pre-aggregated per (role, id) before the anti join, so only one row per
    distinct id meets the lookup."""
    ids = zones.select(F.col(ZONE_ID).cast("int").alias("location_id"))
    if broadcastable:
        ids = F.broadcast(ids)
    roles = trips.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pickup_location_id").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_location_id").alias("location_id")),
            )
        ).alias("r")
    ).select("r.role", "r.location_id")
    used = (
        roles.where(F.col("location_id").isNotNull())
        .groupBy("role", "location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return used.join(ids, on="location_id", how="left_anti").select("role", "location_id", "trips")
