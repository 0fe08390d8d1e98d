"""Zone enrichment: the lookup in its pickup and dropoff roles, joined to trips.

The lookup is a small dimension. It is broadcast only after its size has been
checked against a row bound; a larger lookup goes through a shuffle join, where
adaptive execution splits hot pickup zones. A lookup id held by several rows
yields one trip row per match, as a plain left join does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions import columns as C

# Largest lookup (in rows) that is broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000

ROLES = {
    "pickup": (C.PU_ID, "pickup_borough", "pickup_zone"),
    "dropoff": (C.DO_ID, "dropoff_borough", "dropoff_zone"),
}


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads no more than that)."""
    return df.limit(max_rows + 1).count() <= max_rows


def zone_role_projection(zones: DataFrame, role: str = "pickup") -> DataFrame:
    """The lookup's key and names renamed for one role, every row kept as is."""
    key, borough, zone = ROLES[role]
    return zones.select(
        F.col(C.ZONE_ID).alias(key),
        F.col(C.ZONE_BOROUGH).alias(borough),
        F.col(C.ZONE_NAME).alias(zone),
    )


def _maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def join_zone_role(trips: DataFrame, zones: DataFrame, role: str, small: bool | None = None) -> DataFrame:
    """Left join of one role; trips keep their column order and gain two name columns."""
    key, borough, zone = ROLES[role]
    small = fits_broadcast(zones) if small is None else small
    side = _maybe_broadcast(zone_role_projection(zones, role).withColumnRenamed(key, "_zone_key"), small)
    joined = trips.join(side, trips[key] == side["_zone_key"], "left")
    return joined.select(*[trips[f"`{c}`"] for c in trips.columns], side[borough], side[zone])


def enrich_zones(trips: DataFrame, zones: DataFrame, small: bool | None = None) -> DataFrame:
    """Add pickup_borough, pickup_zone, dropoff_borough, dropoff_zone."""
    small = fits_broadcast(zones) if small is None else small
    return join_zone_role(join_zone_role(trips, zones, "pickup", small), zones, "dropoff", small)


def zone_match_counts(zones: DataFrame) -> DataFrame:
    """(LocationID, matches): how many lookup rows hold each id."""
    return zones.where(F.col(C.ZONE_ID).isNotNull()).groupBy(C.ZONE_ID).agg(F.count(F.lit(1)).alias("matches"))


def with_match_weight(trips: DataFrame, zone_matches: DataFrame, small: bool | None = None) -> DataFrame:
    """Add ``_weight``: the rows a trip becomes after both left joins (at least 1 per role)."""
    small = fits_broadcast(zone_matches) if small is None else small
    pu = _maybe_broadcast(zone_matches.select(F.col(C.ZONE_ID).alias("_pu_key"), F.col("matches").alias("_pu_m")), small)
    do = _maybe_broadcast(zone_matches.select(F.col(C.ZONE_ID).alias("_do_key"), F.col("matches").alias("_do_m")), small)
    out = trips.join(pu, trips[C.PU_ID] == pu["_pu_key"], "left")
    out = out.join(do, out[C.DO_ID] == do["_do_key"], "left")
    weight = F.coalesce(F.col("_pu_m"), F.lit(1)) * F.coalesce(F.col("_do_m"), F.lit(1))
    return out.withColumn("_weight", weight).drop("_pu_key", "_pu_m", "_do_key", "_do_m")
