"""Checks and maintenance of the zone lookup dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import columns as C
from tripflow.operators.enrich import fits_broadcast

LOOKUP_COLUMNS = [C.ZONE_ID, C.ZONE_BOROUGH, C.ZONE_NAME, C.ZONE_SERVICE]


def lookup_key_check(zones: DataFrame) -> DataFrame:
    """Ids held by two or more rows, with their distinct non-NULL zone names sorted."""
    return (
        zones.groupBy(C.ZONE_ID)
        .agg(F.count(F.lit(1)).alias("row_count"), F.array_sort(F.collect_set(C.ZONE_NAME)).alias("zone_names"))
        .where(F.col("row_count") >= 2)
    )


def revision_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids whose set of (Borough, Zone, service_zone) rows differ: added, removed or changed.

    Set differences compare NULL equal to NULL and values exactly.
    """
    o = old.select(*LOOKUP_COLUMNS).distinct()
    n = new.select(*LOOKUP_COLUMNS).distinct()
    differing = o.subtract(n).select(C.ZONE_ID).union(n.subtract(o).select(C.ZONE_ID)).distinct()
    o_ids = o.select(C.ZONE_ID).distinct().withColumn("_in_old", F.lit(True))
    n_ids = n.select(C.ZONE_ID).distinct().withColumn("_in_new", F.lit(True))
    tagged = differing.join(o_ids, differing[C.ZONE_ID].eqNullSafe(o_ids[C.ZONE_ID]), "left").select(
        differing[C.ZONE_ID], "_in_old"
    )
    tagged = tagged.join(n_ids, tagged[C.ZONE_ID].eqNullSafe(n_ids[C.ZONE_ID]), "left").select(
        tagged[C.ZONE_ID], "_in_old", "_in_new"
    )
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return tagged.select(C.ZONE_ID, change.alias("change"))


def refresh_lookup(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert by id: every id in ``new`` takes its new rows; other stored rows stay."""
    fresh = new.select(*LOOKUP_COLUMNS, F.lit("new").alias("origin"))
    new_ids = new.select(C.ZONE_ID).where(F.col(C.ZONE_ID).isNotNull()).distinct()
    kept = stored.join(new_ids, stored[C.ZONE_ID].eqNullSafe(new_ids[C.ZONE_ID]), "left_anti").select(
        *[stored[c] for c in LOOKUP_COLUMNS], F.lit("stored").alias("origin")
    )
    return fresh.unionByName(kept)


def lookup_history(old: DataFrame, new: DataFrame, since: Column) -> DataFrame:
    """Every row of two lookup revisions with the time it was in force, from ``valid_from`` until before ``valid_to``.

    A row that the new revision replaces ends at ``since``; one that it adds begins then.
    Rows in both, and rows whose id the new revision lacks, stay in force: NULL is an open
    bound. NULL equals NULL, and repeated rows count once.
    """
    both = old.select(*LOOKUP_COLUMNS, F.lit(False).alias("_new")).union(new.select(*LOOKUP_COLUMNS, F.lit(True)))
    rows = both.groupBy(*LOOKUP_COLUMNS).agg(F.bool_and("_new").alias("_added"), F.bool_or("_new").alias("_kept"))
    revised = F.bool_or("_kept").over(Window.partitionBy(C.ZONE_ID))
    return rows.select(
        *LOOKUP_COLUMNS,
        F.when(F.col("_added"), since).alias("valid_from"),
        F.when(~F.col("_kept") & revised, since).alias("valid_to"),
    )


def count_trips_in_force(trips: DataFrame, history: DataFrame) -> DataFrame:
    """``history`` with ``trip_count``, the trips that began in each row's zone while the row was in force.

    A history of proven size is broadcast. Trips are counted before they are shuffled, so
    busy zones don't gather in one task; rows without trips count 0.
    """
    side = F.broadcast(history) if fits_broadcast(history) else history
    pickup = trips[C.PICKUP]
    began = side["valid_from"].isNull() | (side["valid_from"] <= pickup)
    ended = side["valid_to"].isNotNull() & (side["valid_to"] <= pickup)
    found = trips.join(side, (trips[C.PU_ID] == side[C.ZONE_ID]) & began & ~ended)
    counted = found.select(*[side[c] for c in history.columns], F.lit(1).alias("_n")).union(history.select("*", F.lit(0)))
    return counted.groupBy(*history.columns).agg(F.sum("_n").alias("trip_count"))
