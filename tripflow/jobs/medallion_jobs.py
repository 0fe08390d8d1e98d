"""Jobs that write tables: Gold publication, Silver rebuilds and merges, landing,
Bronze ingestion and the whole flow.

Each run works in a fresh folder under the shared checkpoint folder and names
its tables in a database of its own, so runs never overwrite each other.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import session
from tripflow.functions import columns as C
from tripflow.functions import schema as S
from tripflow.functions import time_parts as TP
from tripflow.jobs import common
from tripflow.jobs import gold_reports as _gr
from tripflow.jobs.gold_reports import silver_for_gold
from tripflow.jobs.sql_parts import BUSINESS_LIST, MONTH_2024_01, PAYMENT_LABEL, VALID_RULES, mean, total, units
from tripflow.operators import gold, quality
from tripflow.plans import medallion
from tripflow.plans.incremental import merge_into_silver
from tripflow.plans.silver import silver_business
from tripflow.sources import landing
from tripflow.sources.tables import TableStore
from tripflow.streaming import bronze

# Landing files that arrived before this instant were seen by the previous run.
PREVIOUS_RUN_CUTOFF = "2024-01-21T00:00:00Z"
RELAND_DAY = _dt.date(2024, 1, 15)
RELAND_PAYMENT_TYPE = 2

def gold_order(name: str) -> list:
    """How each Gold table is ordered when read back."""
    return {
        "daily_summary": [F.asc("trip_date")],
        "revenue_by_zone": [F.desc("total_revenue"), F.asc_nulls_last("pickup_borough"), F.asc_nulls_last("pickup_zone")],
        "hourly_patterns": [F.asc("pickup_hour")],
        "payment_type_breakdown": [F.desc("trip_count"), F.asc_nulls_last("payment_type_label")],
    }[name]


def gold_rows(store: TableStore) -> DataFrame:
    """The rows of all four Gold tables: table, its one or two groups as text, trips and revenue."""
    groups = {
        "daily_summary": ["trip_date"],
        "revenue_by_zone": ["pickup_borough", "pickup_zone"],
        "hourly_patterns": ["pickup_hour"],
        "payment_type_breakdown": ["payment_type_label"],
    }
    out = None
    for name, columns in groups.items():
        table = store.read(name)
        first, second = [F.col(c).cast("string") for c in columns] + [F.lit(None).cast("string")] * (2 - len(columns))
        revenue = F.col("total_revenue") if "total_revenue" in table.columns else F.lit(None).cast("double")
        part = table.select(
            F.lit(name).alias("table_name"), first.alias("group_1"), second.alias("group_2"), "trip_count", revenue.alias("total_revenue")
        )
        out = part if out is None else out.unionByName(part)
    return out


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, session.run_folder(spark, label))


def _publish_gold(spark: SparkSession, tables: str, name: str) -> DataFrame:
    store = _store(spark, f"gold_{name}")
    store.write(medallion.GOLD_TABLES[name](silver_for_gold(spark, tables)), name)
    return store.read(name).orderBy(*gold_order(name))


def gold_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Replace the daily_summary Gold table and read it back in date order."""
    return _publish_gold(spark, tables, "daily_summary")


def gold_revenue_by_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Replace the revenue_by_zone Gold table and read it back, revenue descending."""
    return _publish_gold(spark, tables, "revenue_by_zone")


def gold_hourly_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Replace the hourly_patterns Gold table and read it back by hour."""
    return _publish_gold(spark, tables, "hourly_patterns")


def gold_payment_type_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Replace the payment_type_breakdown Gold table and read it back, trips descending."""
    return _publish_gold(spark, tables, "payment_type_breakdown")


def silver_transform(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild Silver from all of Bronze: store the lookup, report the funnel, replace Silver."""
    store = _store(spark, "silver_transform")
    medallion.build_silver(store, common.trips(spark, tables), common.zones(spark, tables), common.TARGET_YEAR, common.TARGET_MONTH)
    return medallion.read_silver(store)


def _full_run(spark: SparkSession, tables: str, label: str) -> TableStore:
    store = _store(spark, label)
    store.register("bronze", f"{tables.rstrip('/')}/{common.TRIPS}.parquet")
    medallion.build_silver(store, store.read("bronze"), common.zones(spark, tables), common.TARGET_YEAR, common.TARGET_MONTH)
    medallion.build_gold(store)
    return store


LAYER_TABLES = ["bronze", "zone_lookup", "silver", "daily_summary", "revenue_by_zone", "hourly_patterns", "payment_type_breakdown"]


def layer_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of each of the seven tables after a full Bronze, Silver and Gold run."""
    store = _full_run(spark, tables, "layer_row_counts")
    parts = [store.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in LAYER_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Each Gold table's trip counts against the Silver row count."""
    store = _store(spark, "gold_reconciliation")
    silver = store.write(silver_for_gold(spark, tables), "silver")
    silver_rows = silver.count()
    parts = gold.split_gold_sets(store.write(gold.gold_grouping_sets(silver), "_gold_sets"))
    sums = [
        table.agg(F.sum("trip_count").cast("bigint").alias("trip_count_sum")).select(
            F.lit(name).alias("table_name"), F.coalesce("trip_count_sum", F.lit(0)).cast("bigint").alias("trip_count_sum")
        )
        for name, table in parts.items()
    ]
    out = sums[0]
    for p in sums[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        "trip_count_sum",
        F.lit(silver_rows).cast("bigint").alias("silver_rows"),
        (F.col("trip_count_sum") == F.lit(silver_rows)).alias("balanced"),
    )


def safe_table_overwrite(spark: SparkSession, tables: str) -> DataFrame:
    """Create a named table with every trip, then replace it with the month's trips."""
    store = _store(spark, "safe_table_overwrite")
    trips = common.trips(spark, tables)
    created = store.write(trips, "trips").count()
    replaced = store.write(quality.filter_target_month(trips, common.TARGET_YEAR, common.TARGET_MONTH), "trips").count()
    return spark.createDataFrame([("created", created), ("replaced", replaced)], "stage string, row_count bigint")


def gold_rebuild_after_late_files(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild Silver and the daily summary before and after the late files land."""
    trips = common.trips(spark, tables)
    zones = common.zones(spark, tables)
    runs = {1: trips.where(F.col(C.LANDED_AT) < TP.instant(PREVIOUS_RUN_CUTOFF)), 2: trips}
    parts = []
    store = _store(spark, "gold_rebuild_after_late_files")
    for run, bronze_rows in runs.items():
        medallion.build_silver(store, bronze_rows, zones, common.TARGET_YEAR, common.TARGET_MONTH)
        daily = store.write(gold.daily_summary(medallion.read_silver(store)), f"daily_summary_run{run}")
        parts.append(daily.select(F.lit(run).alias("run"), "trip_date", "trip_count", "total_revenue"))
    return parts[0].unionByName(parts[1])


def silver_incremental_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Build Silver from the earlier files, then merge in only the rows of newer files."""
    trips = common.trips(spark, tables)
    zones = common.zones(spark, tables)
    cutoff = TP.instant(PREVIOUS_RUN_CUTOFF)
    store = _store(spark, "silver_incremental_merge")
    medallion.build_silver(store, trips.where(F.col(C.LANDED_AT) < cutoff), zones, common.TARGET_YEAR, common.TARGET_MONTH)
    merge_into_silver(store, trips.where(F.col(C.LANDED_AT) >= cutoff), store.read("zone_lookup"), common.TARGET_YEAR, common.TARGET_MONTH)
    return medallion.read_silver(store)


def _with_drift(spark: SparkSession, tables: str) -> DataFrame:
    trips = common.trips(spark, tables)
    return S.union_by_name_ci(trips, common.drift_trips(spark, tables), keep=C.business_columns(trips.columns))


def silver_for_month(spark: SparkSession, tables: str) -> DataFrame:
    """Silver for February 2024 from the original and the schema-drifted batches."""
    return silver_business(_with_drift(spark, tables), common.zones(spark, tables), 2024, 2)


def daily_summary_with_drift_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Daily summary of the target month over the original and the drifted batches."""
    return gold.daily_summary(silver_business(_with_drift(spark, tables), common.zones(spark, tables), common.TARGET_YEAR, common.TARGET_MONTH))


def _source(spark: SparkSession, tables: str) -> DataFrame:
    return S.business_frame(common.trips(spark, tables))


def land_month_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Land the monthly source by pickup day and count the landed rows per day."""
    root = f"{session.run_folder(spark, 'land_month_by_day')}/landing"
    landing.land_by_day(_source(spark, tables), root, "0001")
    return landing.landed_day_counts(spark, root)


def reland_batch_replace(spark: SparkSession, tables: str) -> DataFrame:
    """Land the month, then land a corrected delivery of one day in its place."""
    root = f"{session.run_folder(spark, 'reland_batch_replace')}/landing"
    source = _source(spark, tables)
    landing.land_by_day(source, root, "0001")
    correction = quality.filter_pickup_day(source, RELAND_DAY).where(F.col(C.PAYMENT) == F.lit(RELAND_PAYMENT_TYPE))
    landing.land_by_day(correction, root, "0001", replace=True)
    return landing.landed_day_counts(spark, root)


def medallion_end_to_end(spark: SparkSession, tables: str) -> DataFrame:
    """Run landing, Bronze, Silver and Gold and read the daily summary back."""
    root = session.run_folder(spark, "medallion_end_to_end")
    store = medallion.run_medallion(
        spark, _source(spark, tables), common.zones(spark, tables), root, common.TARGET_YEAR, common.TARGET_MONTH
    )
    return store.read("daily_summary").orderBy("trip_date")


def stream_schema_tracking(spark: SparkSession, tables: str) -> DataFrame:
    """Store the first batch's schema, then report how the later batch drifts from it."""
    schema_dir = f"{session.run_folder(spark, 'stream_schema_tracking')}/_schema"
    bronze.track_schema(spark, schema_dir, common.trips(spark, tables).schema)
    stored = bronze.stored_schema(spark, schema_dir)
    drift = S.compare_schemas(stored, common.drift_trips(spark, tables).schema)
    return spark.createDataFrame(drift, "column_name string, stored_type string, new_type string, change string")


def bronze_schema_drift_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the original batch, widen the stored schema for the drifted batch, ingest it too."""
    root = session.run_folder(spark, "bronze_schema_drift_ingest")
    land, bronze_path, cp, schema_dir = f"{root}/landing", f"{root}/bronze", f"{root}/_checkpoint", f"{root}/_schema"
    for source in (common.TRIPS, common.DRIFT_TRIPS):
        batch = S.business_frame(common.table(spark, tables, source))
        # A batch that the stored schema can't take must not land.
        schema, _ = bronze.track_schema(spark, schema_dir, batch.schema)
        landing.land_by_day(batch, land, source)
        bronze.ingest_bronze(spark, land, bronze_path, cp, schema)
    rows = bronze.read_bronze(spark, bronze_path, schema)
    source = F.regexp_extract(F.col(C.SOURCE_FILE), r"/batch=([^/]+)/", 1)
    return rows.groupBy(source.alias("source")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("cbd_congestion_fee").alias("cbd_fee_rows"),
        F.count(C.AIRPORT_FEE).alias("airport_fee_rows"),
    )


# -- DuckDB reference SQL -------------------------------------------------------


GOLD_DAILY_SUMMARY_SQL = _gr.DAILY_SUMMARY_SQL
GOLD_REVENUE_BY_ZONE_SQL = _gr.REVENUE_BY_ZONE_SQL
GOLD_HOURLY_PATTERNS_SQL = _gr.HOURLY_PATTERNS_SQL
GOLD_PAYMENT_TYPE_BREAKDOWN_SQL = _gr.PAYMENT_TYPE_BREAKDOWN_SQL
MEDALLION_END_TO_END_SQL = _gr.DAILY_SUMMARY_SQL

LAYER_ROW_COUNTS_SQL = f"""
WITH {_gr.SILVER_CTES}
SELECT 'bronze' AS table_name, count(*) AS row_count FROM taxi_trips
UNION ALL SELECT 'zone_lookup', count(*) FROM taxi_zones
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'daily_summary', count(DISTINCT CAST(tpep_pickup_datetime AS DATE)) FROM silver
UNION ALL SELECT 'revenue_by_zone', count(*) FROM (SELECT DISTINCT pickup_borough, pickup_zone FROM silver)
UNION ALL SELECT 'hourly_patterns', count(DISTINCT hour(tpep_pickup_datetime)) FROM silver
UNION ALL SELECT 'payment_type_breakdown', count(DISTINCT {PAYMENT_LABEL}) FROM silver
"""

GOLD_RECONCILIATION_SQL = f"""
WITH {_gr.SILVER_CTES}
SELECT t AS table_name, n AS trip_count_sum, n AS silver_rows, true AS balanced
FROM (SELECT count(*) AS n FROM silver),
     (SELECT unnest(['daily_summary', 'revenue_by_zone', 'hourly_patterns', 'payment_type_breakdown']) AS t)
"""

SAFE_TABLE_OVERWRITE_SQL = f"""
SELECT 'created' AS stage, count(*) AS row_count FROM taxi_trips
UNION ALL SELECT 'replaced', count(*) FROM taxi_trips WHERE {MONTH_2024_01}
"""

GOLD_REBUILD_AFTER_LATE_FILES_SQL = f"""
WITH runs AS (
  SELECT 1 AS run, * FROM taxi_trips WHERE _landed_at < TIMESTAMPTZ '2024-01-21 00:00:00+00'
  UNION ALL SELECT 2 AS run, * FROM taxi_trips
), clean AS (
  SELECT DISTINCT run, {BUSINESS_LIST} FROM runs WHERE {MONTH_2024_01} AND {VALID_RULES}
), silver AS (
  SELECT c.* FROM clean c
  LEFT JOIN taxi_zones pz ON c.PULocationID = pz.LocationID
  LEFT JOIN taxi_zones dz ON c.DOLocationID = dz.LocationID
), g AS (
  SELECT run, CAST(tpep_pickup_datetime AS DATE) AS trip_date, count(*) AS trip_count, {units('total_amount')} AS t
  FROM silver GROUP BY 1, 2
)
SELECT CAST(run AS INTEGER) AS run, trip_date, trip_count, {total('t')} AS total_revenue FROM g
"""

_BOTH_BATCHES = f"SELECT {BUSINESS_LIST} FROM taxi_trips UNION ALL SELECT {BUSINESS_LIST} FROM taxi_trips_drift"

SILVER_FOR_MONTH_SQL = f"""
WITH clean AS (
  SELECT DISTINCT * FROM ({_BOTH_BATCHES})
  WHERE tpep_pickup_datetime >= TIMESTAMP '2024-02-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2024-03-01 00:00:00'
    AND {VALID_RULES}
)
SELECT c.*, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone
FROM clean c
LEFT JOIN taxi_zones pz ON c.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON c.DOLocationID = dz.LocationID
"""

DAILY_SUMMARY_WITH_DRIFT_BATCH_SQL = f"""
WITH clean AS (
  SELECT DISTINCT * FROM ({_BOTH_BATCHES}) WHERE {MONTH_2024_01} AND {VALID_RULES}
), silver AS (
  SELECT c.* FROM clean c
  LEFT JOIN taxi_zones pz ON c.PULocationID = pz.LocationID
  LEFT JOIN taxi_zones dz ON c.DOLocationID = dz.LocationID
), g AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, count(*) AS trip_count,
         {units('total_amount')} AS t, {units('fare_amount')} AS f, count(fare_amount) AS nf,
         {units('trip_distance')} AS d, count(trip_distance) AS nd
  FROM silver GROUP BY 1
)
SELECT trip_date, trip_count, {total('t')} AS total_revenue, {mean('f', 'nf')} AS avg_fare, {mean('d', 'nd')} AS avg_distance
FROM g ORDER BY trip_date
"""

LAND_MONTH_BY_DAY_SQL = "SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS row_count FROM taxi_trips GROUP BY 1"

RELAND_BATCH_REPLACE_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS row_count FROM taxi_trips
WHERE CAST(tpep_pickup_datetime AS DATE) IS DISTINCT FROM DATE '2024-01-15' OR payment_type = 2
GROUP BY 1
"""

BRONZE_SCHEMA_DRIFT_INGEST_SQL = """
SELECT 'taxi_trips' AS source, count(*) AS row_count, 0::BIGINT AS cbd_fee_rows, count(Airport_fee) AS airport_fee_rows FROM taxi_trips
UNION ALL
SELECT 'taxi_trips_drift', count(*), count(cbd_congestion_fee), count(airport_fee) FROM taxi_trips_drift
"""
