"""The whole flow: landing, Bronze, Silver and Gold, stage by stage.

Stages share data only through storage: a stage reads what the previous one wrote,
so each can also run as a scheduled job of its own, in a process of its own, and be
run again after it was killed. A failing stage raises
:class:`StageFailed` and the later stages do not run. Running the flow again over
the same work folder lands nothing new (the batch exists), ingests nothing new
(the checkpoint has every file) and rebuilds Silver and Gold to the same result.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import gold, quality
from tripflow.operators.enrich import fits_broadcast, zone_match_counts
from tripflow.plans.silver import silver_trips
from tripflow.sources import landing
from tripflow.sources.tables import TableStore
from tripflow.streaming import bronze

log = logging.getLogger(__name__)

GOLD_TABLES = {
    "daily_summary": gold.daily_summary,
    "revenue_by_zone": gold.revenue_by_zone,
    "hourly_patterns": gold.hourly_patterns,
    "payment_type_breakdown": gold.payment_type_breakdown,
}


# Silver is stored partitioned by pickup day, so day-scoped reads (an incremental
# merge, a one-day replay) touch only their days. The column starts with "_", so it
# is bookkeeping, never a business column.
SILVER_DAY = "_pickup_day"


def read_silver(store: TableStore, name: str = "silver") -> DataFrame:
    """Silver as stored, without its partition bookkeeping column."""
    return store.read(name).drop(SILVER_DAY)


class StageFailed(RuntimeError):
    """A stage of the flow failed; later stages were not run."""


def build_silver(store: TableStore, bronze_df: DataFrame, zones: DataFrame, year: int, month: int) -> dict:
    """Store the lookup, replace Silver in full, and report the quality funnel.

    The funnel comes from a narrow scan of Bronze and of the written Silver, and the
    dedup deals rows out by day, so the build shuffles Bronze only once.
    """
    lookup = store.write(zones, "zone_lookup")
    small = fits_broadcast(lookup)
    silver = silver_trips(bronze_df, lookup, year, month, small_zones=small, day=SILVER_DAY)
    if not small:  # joining a large lookup deals the rows out anew
        silver = silver.hint("rebalance", SILVER_DAY)
    written = store.write(silver, "silver", partition_by=[SILVER_DAY])
    funnel = quality.funnel_counts_from_silver(bronze_df, written, zone_match_counts(lookup), year, month, small=small)
    log.info("silver funnel for %04d-%02d: %s", year, month, funnel)
    return funnel


def build_gold(store: TableStore) -> None:
    """Replace the four Gold tables from the stored Silver table.

    Silver is scanned once: a single grouping-sets aggregate yields the sums and
    counts of all four tables, is written once (it is small), and each Gold table
    is cut from it.
    """
    sets = store.write(gold.gold_grouping_sets(read_silver(store)), "_gold_sets")
    for name, table in gold.split_gold_sets(sets).items():
        store.write(table, name)


def land_stage(source: DataFrame, work_root: str, batch_id: str = "0001") -> None:
    """Check the source's schema against the stored one, then land it by pickup day."""
    # The landed files hold exactly the source's columns and types.
    bronze.track_schema(source.sparkSession, f"{work_root}/_bronze_schema", source.schema)
    landing.land_by_day(source, f"{work_root}/landing", batch_id)


def bronze_stage(spark: SparkSession, work_root: str, store: TableStore | None = None) -> None:
    """Append what has landed since the last run to Bronze."""
    schema = bronze.stored_schema(spark, f"{work_root}/_bronze_schema")
    bronze.ingest_bronze(spark, f"{work_root}/landing", f"{work_root}/bronze", f"{work_root}/_bronze_checkpoint", schema)
    # Readers of the named table, like Spark path reads, see committed micro-batches only.
    store = store or TableStore(spark, f"{work_root}/tables")
    store.register("bronze", f"{work_root}/bronze", bronze.bronze_schema(schema))


def silver_stage(spark: SparkSession, work_root: str, zones: DataFrame, year: int, month: int, store: TableStore | None = None) -> dict:
    """Rebuild Silver from all of Bronze and return its quality funnel."""
    schema = bronze.stored_schema(spark, f"{work_root}/_bronze_schema")
    rows = bronze.read_bronze(spark, f"{work_root}/bronze", schema)
    return build_silver(store or TableStore(spark, f"{work_root}/tables"), rows, zones, year, month)


def gold_stage(spark: SparkSession, work_root: str, store: TableStore | None = None) -> None:
    """Replace the Gold tables from the stored Silver."""
    build_gold(store or TableStore(spark, f"{work_root}/tables"))


def run_medallion(
    spark: SparkSession,
    source: DataFrame,
    zones: DataFrame,
    work_root: str,
    year: int,
    month: int,
    batch_id: str = "0001",
    store: TableStore | None = None,
) -> TableStore:
    """Land ``source``, ingest it into Bronze, rebuild Silver and Gold; return the table store."""
    root = work_root.rstrip("/")
    store = store or TableStore(spark, f"{root}/tables")
    stages = {
        "land": lambda: land_stage(source, root, batch_id),
        "bronze": lambda: bronze_stage(spark, root, store),
        "silver": lambda: silver_stage(spark, root, zones, year, month, store),
        "gold": lambda: gold_stage(spark, root, store),
    }
    for name, stage in stages.items():
        try:
            stage()
        except Exception as exc:
            raise StageFailed(f"stage {name!r} failed: {exc}") from exc
    return store
