"""Jobs over the history of tables and deliveries: versions, changes, replaced and rejected rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import session
from tripflow.functions import columns as C
from tripflow.functions import time_parts as TP
from tripflow.jobs import common
from tripflow.jobs.sql_parts import BUSINESS_LIST, MONTH_2024_01, VALID_RULES
from tripflow.jobs.zone_jobs import published_lookup
from tripflow.operators import quality
from tripflow.operators import zones as Z
from tripflow.plans import incremental
from tripflow.plans.silver import silver_business
from tripflow.sources import zone_csv
from tripflow.sources.tables import UTC, TableStore

#: When the table is written anew, each time with what had landed by then, and when it is cleaned up.
WRITTEN_AT = [dt.datetime(2024, 1, 11, tzinfo=UTC), dt.datetime(2024, 1, 21, tzinfo=UTC), dt.datetime(2024, 3, 1, tzinfo=UTC)]
CLEANED_AT, RETENTION = dt.datetime(2024, 3, 3, tzinfo=UTC), dt.timedelta(days=7)
#: When the published lookup revision takes effect, in local time.
REVISED_AT = "2024-01-16 00:00:00"
NAMES = ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, session.run_folder(spark, label))


def _landed_before(trips: DataFrame, when: dt.datetime) -> DataFrame:
    return trips.where(F.col(C.LANDED_AT) < TP.instant(when.isoformat()))


def table_version_cleanup(spark: SparkSession, tables: str) -> DataFrame:
    """Write a table three times, remove versions replaced over a week ago, and tell what is left of each."""
    store, trips = _store(spark, "table_version_cleanup"), common.trips(spark, tables)
    for at in WRITTEN_AT:
        store.write(_landed_before(trips, at), "trips", at=at)
    written = {v.number: store.read_version(v).count() for v in store.versions("trips")}
    store.clean_up("trips", RETENTION, CLEANED_AT)
    rows = []
    for v in store.versions("trips"):
        status = "removed" if v.removed else "retained" if v.until else "current"
        rows.append((v.number, written[v.number], status, 0 if v.removed else store.read_version(v).count()))
    return spark.createDataFrame(rows, "version int, written_rows bigint, status string, stored_rows bigint")


def silver_change_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The rows that late files and a revised zone lookup remove from Silver and add to it."""
    store, trips = _store(spark, "silver_change_feed"), common.trips(spark, tables)
    deliveries = [(_landed_before(trips, WRITTEN_AT[1]), common.zones(spark, tables)), (trips, published_lookup(spark, tables))]
    for rows, zones in deliveries:
        store.write(silver_business(rows, zones, common.TARGET_YEAR, common.TARGET_MONTH), "silver")
    before, after = [store.read_version(v) for v in store.versions("silver")]
    return store.write(incremental.change_feed(before, after), "silver_changes")


def silver_latest_delivery(spark: SparkSession, tables: str) -> DataFrame:
    """Silver from the latest delivery of each feed and day, so that corrected trips count once."""
    trips = incremental.latest_deliveries(common.trips(spark, tables))
    silver = silver_business(trips, common.zones(spark, tables), common.TARGET_YEAR, common.TARGET_MONTH)
    return _store(spark, "silver_latest_delivery").write(silver, "silver")


def quarantine_rejected_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Every row that fails a rule, with all its reasons; the others go on to Silver.

    Bronze is read once: each row is routed to one of two folders of the same write.
    """
    store, trips = _store(spark, "quarantine_rejected_trips"), common.trips(spark, tables)
    routed = trips.withColumn("reasons", quality.rejection_reasons(common.TARGET_YEAR, common.TARGET_MONTH))
    checked = store.write(routed.withColumn("_rejected", (F.size("reasons") > 0).cast("int")), "checked_trips", partition_by=["_rejected"])
    passed = checked.where("_rejected = 0").select(*[F.col(f"`{c}`") for c in trips.columns])
    store.write(quality.dedup_business_rows(passed), "silver")
    return checked.where("_rejected = 1").select(*[F.col(f"`{c}`") for c in C.business_columns(trips.columns)], C.SOURCE_FILE, "reasons")


def zone_name_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each lookup row with the time it was in force and the clean trips picked up under it.

    The history is stored as a table, so later renames leave the names of earlier trips as they were.
    A revision that repeats an id is rejected.
    """
    revision = zone_csv.require_unique_ids(published_lookup(spark, tables))
    history = Z.lookup_history(common.zones(spark, tables), revision, TP.ntz(REVISED_AT))
    stored = _store(spark, "zone_name_history").write(history, "zone_history")
    trips = quality.clean_business_trips(common.trips(spark, tables), common.TARGET_YEAR, common.TARGET_MONTH)
    return Z.count_trips_in_force(trips, stored)


# -- DuckDB reference SQL over the same tables ----------------------------------

TABLE_VERSION_CLEANUP_SQL = """
WITH w AS (
  SELECT 1 AS version, 'removed' AS status, count(*) AS n FROM taxi_trips WHERE _landed_at < TIMESTAMPTZ '2024-01-11 00:00:00+00'
  UNION ALL SELECT 2, 'retained', count(*) FROM taxi_trips WHERE _landed_at < TIMESTAMPTZ '2024-01-21 00:00:00+00'
  UNION ALL SELECT 3, 'current', count(*) FROM taxi_trips WHERE _landed_at < TIMESTAMPTZ '2024-03-01 00:00:00+00'
)
SELECT version, n AS written_rows, status, CASE WHEN status = 'removed' THEN 0 ELSE n END AS stored_rows FROM w
"""

_NAMED = """
SELECT c.*, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone
FROM {trips} c LEFT JOIN {zones} pz ON c.PULocationID = pz.LocationID LEFT JOIN {zones} dz ON c.DOLocationID = dz.LocationID
"""

SILVER_LATEST_DELIVERY_SQL = f"""
WITH f AS (
  SELECT DISTINCT _source_file, nullif(regexp_extract(_source_file, 'feed=([^/]*)/', 1), '') AS feed,
         TRY_CAST(regexp_extract(_source_file, 'batch=([0-9]+)/', 1) AS BIGINT) AS batch,
         nullif(regexp_extract(_source_file, '(?:^|/)taxi_(\\d{{4}}-\\d{{2}}-\\d{{2}})-p\\d+\\.parquet$', 1), '') AS day
  FROM taxi_trips
), kept AS (
  SELECT _source_file FROM f
  QUALIFY feed IS NULL OR batch IS NULL OR day IS NULL OR batch = max(batch) OVER (PARTITION BY feed, day)
), clean AS (
  SELECT DISTINCT {BUSINESS_LIST} FROM taxi_trips WHERE _source_file IN (SELECT _source_file FROM kept) AND {MONTH_2024_01} AND {VALID_RULES}
)
{_NAMED.format(trips="clean", zones="taxi_zones")}
"""

QUARANTINE_REJECTED_TRIPS_SQL = f"""
WITH r AS (
  SELECT {BUSINESS_LIST}, _source_file, list_filter([
    CASE WHEN coalesce({MONTH_2024_01}, false) THEN NULL ELSE 'month' END,
    CASE WHEN coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false) THEN NULL ELSE 'dropoff' END,
    CASE WHEN coalesce(trip_distance >= 0, false) THEN NULL ELSE 'distance' END,
    CASE WHEN coalesce(fare_amount >= 0, false) THEN NULL ELSE 'fare' END,
    CASE WHEN coalesce(passenger_count >= 1, false) THEN NULL ELSE 'passengers' END], lambda x: x IS NOT NULL) AS reasons
  FROM taxi_trips
)
SELECT * FROM r WHERE len(reasons) > 0
"""

_FIELD = '("(?:[^"]|"")*"|[^",]*)'

ZONE_NAME_HISTORY_SQL = f"""
WITH lines AS (
  SELECT regexp_extract(rtrim(line, chr(13)), '^{_FIELD},{_FIELD},{_FIELD},{_FIELD}$', ['a', 'b', 'c', 'd']) AS f FROM zone_csv_lines
  WHERE line_no > (SELECT min(line_no) FROM zone_csv_lines) AND rtrim(line, chr(13)) <> ''
), fields AS (
  SELECT list_transform([f.a, f.b, f.c, f.d], lambda x:
    nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS v FROM lines
), revision AS (
  SELECT CAST(v[1] AS INT) AS LocationID, v[2] AS Borough, v[3] AS Zone, v[4] AS service_zone FROM fields
), history AS (
  SELECT *, NULL::TIMESTAMP AS valid_from, NULL::TIMESTAMP AS valid_to FROM (SELECT * FROM taxi_zones INTERSECT SELECT * FROM revision)
  UNION ALL
  SELECT *, NULL, CASE WHEN LocationID IN (SELECT LocationID FROM revision) THEN TIMESTAMP '2024-01-16 00:00:00' END
  FROM (SELECT * FROM taxi_zones EXCEPT SELECT * FROM revision)
  UNION ALL
  SELECT *, TIMESTAMP '2024-01-16 00:00:00', NULL FROM (SELECT * FROM revision EXCEPT SELECT * FROM taxi_zones)
), clean AS (SELECT DISTINCT {BUSINESS_LIST} FROM taxi_trips WHERE {MONTH_2024_01} AND {VALID_RULES})
SELECT h.*, (
  SELECT count(*) FROM clean c WHERE c.PULocationID = h.LocationID
  AND (h.valid_from IS NULL OR h.valid_from <= c.tpep_pickup_datetime) AND (h.valid_to IS NULL OR c.tpep_pickup_datetime < h.valid_to)
) AS trip_count FROM history h
"""
