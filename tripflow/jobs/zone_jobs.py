"""Zone lookup jobs: load the published CSV, validate keys, diff and upsert revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow import session
from tripflow.jobs import common
from tripflow.operators import zones as Z
from tripflow.sources import zone_csv
from tripflow.sources.tables import TableStore


def published_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """The newly published lookup revision, parsed from its CSV lines."""
    return zone_csv.parse_csv_lines(common.table(spark, tables, common.ZONE_CSV_LINES))


def zone_lookup_load(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the published CSV, reject repeated ids and store it as the lookup table."""
    parsed = zone_csv.require_unique_ids(published_lookup(spark, tables))
    store = TableStore(spark, session.run_folder(spark, "zone_lookup_load"))
    return store.write(parsed.select(*Z.LOOKUP_COLUMNS), "zone_lookup")


def zone_lookup_key_check(spark: SparkSession, tables: str) -> DataFrame:
    """Ids of the stored lookup held by more than one row, with their zone names."""
    return Z.lookup_key_check(common.zones(spark, tables))


ZONE_LOOKUP_KEY_CHECK_SQL = """
SELECT LocationID, count(*) AS row_count,
       coalesce(list_sort(list(DISTINCT Zone) FILTER (WHERE Zone IS NOT NULL)), []) AS zone_names
FROM taxi_zones GROUP BY 1 HAVING count(*) >= 2
"""


def zone_lookup_revision_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Ids added, removed or changed between the stored lookup and the published revision."""
    return Z.revision_diff(common.zones(spark, tables), published_lookup(spark, tables))


def zone_dimension_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the published revision into the stored lookup and replace the table."""
    new = zone_csv.require_unique_ids(published_lookup(spark, tables))
    refreshed = Z.refresh_lookup(common.zones(spark, tables), new)
    store = TableStore(spark, session.run_folder(spark, "zone_dimension_refresh"))
    return store.write(refreshed, "zone_lookup")


def load_zone_csv(spark: SparkSession, tables: str) -> DataFrame:
    """The stored lookup after a round trip through CSV files: written, then loaded back typed."""
    path = f"{session.run_folder(spark, 'load_zone_csv')}/zones_csv"
    zone_csv.write_zone_csv(common.zones(spark, tables), path)
    return zone_csv.read_zone_csv(spark, path)


LOAD_ZONE_CSV_SQL = "SELECT * FROM taxi_zones"
