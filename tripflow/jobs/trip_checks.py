"""Row-level views of the landed trips: filters, dedup, time parts, labels and
per-file quality, all over every row of ``taxi_trips``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import session
from tripflow.functions import columns as C
from tripflow.functions import labels as L
from tripflow.functions import time_parts as TP
from tripflow.jobs import common
from tripflow.jobs.sql_parts import BUSINESS_LIST, MONTH_2024_01, PAYMENT_LABEL, VALID_RULES, mean, total, units
from tripflow.operators import audit, enrich, gold, quality
from tripflow.sources.tables import TableStore

REPLAY_DAY = _dt.date(2024, 1, 15)


def filter_target_month(spark: SparkSession, tables: str) -> DataFrame:
    """Rows whose pickup lies in the target month, all columns unchanged."""
    return quality.filter_target_month(common.trips(spark, tables), common.TARGET_YEAR, common.TARGET_MONTH)


FILTER_TARGET_MONTH_SQL = f"SELECT * FROM taxi_trips WHERE {MONTH_2024_01}"


def filter_valid_trips(spark: SparkSession, tables: str) -> DataFrame:
    """In-month rows passing all four validity rules."""
    return quality.filter_valid_trips(filter_target_month(spark, tables))


FILTER_VALID_TRIPS_SQL = f"SELECT * FROM taxi_trips WHERE {MONTH_2024_01} AND {VALID_RULES}"


def filter_pickup_day(spark: SparkSession, tables: str) -> DataFrame:
    """Rows picked up on the replay day, as a one-day landing or replay reads them."""
    return quality.filter_pickup_day(common.trips(spark, tables), REPLAY_DAY)


FILTER_PICKUP_DAY_SQL = (
    "SELECT * FROM taxi_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-15 00:00:00' "
    "AND tpep_pickup_datetime < TIMESTAMP '2024-01-16 00:00:00'"
)


def dedup_business_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct combination of business columns, lineage from one copy."""
    return quality.dedup_business_rows(common.trips(spark, tables))


def pickup_time_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Pickup date, year, month and hour of every row (wall clock)."""
    return common.trips(spark, tables).select(
        C.PICKUP,
        TP.pickup_date().alias("pickup_date"),
        TP.pickup_year().alias("pickup_year"),
        TP.pickup_month().alias("pickup_month"),
        TP.pickup_hour().alias("pickup_hour"),
    )


PICKUP_TIME_PARTS_SQL = """
SELECT tpep_pickup_datetime, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour
FROM taxi_trips
"""


def payment_type_label(spark: SparkSession, tables: str) -> DataFrame:
    """Each payment code present, its label and its rows."""
    return common.trips(spark, tables).groupBy(C.PAYMENT).agg(F.count(F.lit(1)).alias("row_count")).select(
        C.PAYMENT, L.payment_label().alias("payment_type_label"), "row_count"
    )


PAYMENT_TYPE_LABEL_SQL = f"""
SELECT payment_type, {PAYMENT_LABEL} AS payment_type_label, count(*) AS row_count
FROM taxi_trips GROUP BY payment_type
"""


def round_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Exact revenue and mean tip per dropoff zone id over every row."""
    return gold.summarize(
        common.trips(spark, tables),
        [F.col(C.DO_ID)],
        [("total_revenue", "sum", C.TOTAL), ("avg_tip", "mean", C.TIP)],
    )


ROUND_MEASURES_SQL = f"""
WITH g AS (
  SELECT DOLocationID, {units('total_amount')} AS t, {units('tip_amount')} AS p, count(tip_amount) AS np
  FROM taxi_trips GROUP BY 1
)
SELECT DOLocationID, {total('t')} AS total_revenue, {mean('p', 'np')} AS avg_tip FROM g
"""


def zone_role_projection(spark: SparkSession, tables: str) -> DataFrame:
    """The zone lookup in its pickup role."""
    return enrich.zone_role_projection(common.zones(spark, tables), "pickup")


ZONE_ROLE_PROJECTION_SQL = "SELECT LocationID AS PULocationID, Borough AS pickup_borough, Zone AS pickup_zone FROM taxi_zones"


def business_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The business columns of the trip records, in table order."""
    names = C.business_columns(common.trips(spark, tables).columns)
    return spark.createDataFrame(list(zip(range(1, len(names) + 1), names)), "position int, column_name string")


BUSINESS_COLUMNS_SQL = """
SELECT CAST(column_index AS INTEGER) AS position, column_name FROM (
  SELECT row_number() OVER (ORDER BY ordinal) AS column_index, column_name FROM (
    SELECT column_name, row_number() OVER () AS ordinal FROM (DESCRIBE SELECT * FROM taxi_trips)
  ) WHERE NOT starts_with(column_name, '_')
)
"""


def distinct_pickup_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct calendar pickup date, stray dates included, NULL last."""
    return (
        common.trips(spark, tables)
        .select(TP.pickup_date().alias("pickup_date"))
        .distinct()
        .orderBy(F.asc_nulls_last("pickup_date"))
    )


DISTINCT_PICKUP_DATES_SQL = (
    "SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM taxi_trips ORDER BY 1 NULLS LAST"
)


def source_month_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per pickup month ('YYYY-MM') of the monthly source, with NULL passenger counts."""
    src = common.trips(spark, tables).select(*[F.col(f"`{c}`") for c in C.business_columns(common.trips(spark, tables).columns)])
    return src.groupBy(F.date_format(C.PICKUP, "yyyy-MM").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(C.PASSENGERS).isNull()).alias("null_passenger_rows")
    )


SOURCE_MONTH_SCAN_SQL = """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS row_count,
       count(*) FILTER (WHERE passenger_count IS NULL) AS null_passenger_rows
FROM taxi_trips GROUP BY 1
"""


def quality_rule_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Per validity rule, the in-month rows failing it."""
    return quality.quality_rule_failures(common.trips(spark, tables), common.TARGET_YEAR, common.TARGET_MONTH)


QUALITY_RULE_FAILURES_SQL = f"""
WITH m AS (SELECT * FROM taxi_trips WHERE {MONTH_2024_01})
SELECT 'dropoff_after_pickup' AS rule, count(*) FILTER (WHERE NOT coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false)) AS failed_rows FROM m
UNION ALL SELECT 'distance_non_negative', count(*) FILTER (WHERE NOT coalesce(trip_distance >= 0, false)) FROM m
UNION ALL SELECT 'fare_non_negative', count(*) FILTER (WHERE NOT coalesce(fare_amount >= 0, false)) FROM m
UNION ALL SELECT 'passengers_at_least_one', count(*) FILTER (WHERE NOT coalesce(passenger_count >= 1, false)) FROM m
"""


def quality_by_pickup_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per pickup day of the month: rows, invalid rows and each rule's failures."""
    return quality.quality_by_pickup_day(common.trips(spark, tables), common.TARGET_YEAR, common.TARGET_MONTH)


QUALITY_BY_PICKUP_DAY_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce({VALID_RULES}, false)) AS invalid_rows,
       count(*) FILTER (WHERE NOT coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false)) AS dropoff_fail,
       count(*) FILTER (WHERE NOT coalesce(trip_distance >= 0, false)) AS distance_fail,
       count(*) FILTER (WHERE NOT coalesce(fare_amount >= 0, false)) AS fare_fail,
       count(*) FILTER (WHERE NOT coalesce(passenger_count >= 1, false)) AS passenger_fail
FROM taxi_trips WHERE {MONTH_2024_01} GROUP BY 1
"""


def quality_by_source_file(spark: SparkSession, tables: str) -> DataFrame:
    """Per landing file: rows, rows outside the month, in-month rows failing a rule."""
    return quality.quality_by_source_file(common.trips(spark, tables), common.TARGET_YEAR, common.TARGET_MONTH)


QUALITY_BY_SOURCE_FILE_SQL = f"""
SELECT _source_file, count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce({MONTH_2024_01}, false)) AS out_of_month_rows,
       count(*) FILTER (WHERE coalesce({MONTH_2024_01}, false) AND NOT coalesce({VALID_RULES}, false)) AS invalid_rows
FROM taxi_trips GROUP BY 1
"""


def quality_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Silver's funnel: rows in, dropped by month, rules and copies, rows out, rows after enrichment."""
    return quality.quality_funnel(
        common.trips(spark, tables),
        common.TARGET_YEAR,
        common.TARGET_MONTH,
        zone_matches=enrich.zone_match_counts(common.zones(spark, tables)),
    )


QUALITY_FUNNEL_SQL = f"""
WITH m AS (SELECT * FROM taxi_trips WHERE {MONTH_2024_01}),
v AS (SELECT * FROM m WHERE {VALID_RULES}),
d AS (SELECT DISTINCT {BUSINESS_LIST} FROM v),
e AS (
  SELECT count(*) AS n FROM d
  LEFT JOIN taxi_zones pz ON d.PULocationID = pz.LocationID
  LEFT JOIN taxi_zones dz ON d.DOLocationID = dz.LocationID
)
SELECT (SELECT count(*) FROM taxi_trips) AS input_rows,
       (SELECT count(*) FROM taxi_trips) - (SELECT count(*) FROM m) AS dropped_month,
       (SELECT count(*) FROM m) - (SELECT count(*) FROM v) AS dropped_invalid,
       (SELECT count(*) FROM v) - (SELECT count(*) FROM d) AS dropped_duplicate,
       (SELECT count(*) FROM d) AS silver_rows,
       (SELECT n FROM e) AS enriched_rows
"""


def unmatched_zone_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Zone ids on clean trips with no lookup entry, per role, with trip counts."""
    clean = quality.clean_business_trips(common.trips(spark, tables), common.TARGET_YEAR, common.TARGET_MONTH)
    ids = enrich.zone_match_counts(common.zones(spark, tables)).select(C.ZONE_ID)
    small = enrich.fits_broadcast(ids)
    side = F.broadcast(ids) if small else ids
    parts = []
    for role, col in (("pickup", C.PU_ID), ("dropoff", C.DO_ID)):
        missing = clean.select(F.col(col).alias("location_id")).join(
            side, F.col("location_id") == side[C.ZONE_ID], "left_anti"
        )
        parts.append(
            missing.groupBy("location_id")
            .agg(F.count(F.lit(1)).alias("trip_count"))
            .select(F.lit(role).alias("role"), "location_id", "trip_count")
        )
    return parts[0].unionByName(parts[1])


UNMATCHED_ZONE_IDS_SQL = f"""
WITH clean AS (SELECT DISTINCT {BUSINESS_LIST} FROM taxi_trips WHERE {MONTH_2024_01} AND {VALID_RULES})
SELECT 'pickup' AS role, PULocationID AS location_id, count(*) AS trip_count FROM clean
WHERE PULocationID IS NULL OR PULocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'dropoff', DOLocationID, count(*) FROM clean
WHERE DOLocationID IS NULL OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL) GROUP BY 2
"""


def landing_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Per landing file: its day, batch, rows and landing time."""
    return audit.landing_inventory(common.trips(spark, tables))


LANDING_INVENTORY_SQL = """
SELECT _source_file,
       CAST(nullif(regexp_extract(_source_file, '(?:^|/)taxi_(\\d{4}-\\d{2}-\\d{2})-p\\d+\\.parquet$', 1), '') AS DATE) AS pickup_date,
       CASE WHEN regexp_matches(_source_file, 'batch=([^/]*)/') THEN regexp_extract(_source_file, 'batch=([^/]*)/', 1) END AS batch,
       count(*) AS row_count, max(_landed_at) AS landed_at
FROM taxi_trips GROUP BY 1
"""


def late_file_report(spark: SparkSession, tables: str) -> DataFrame:
    """Files that landed more than two days after the day they hold."""
    return audit.late_file_report(common.trips(spark, tables), 2)


LATE_FILE_REPORT_SQL = """
WITH f AS (
  SELECT _source_file,
         CAST(nullif(regexp_extract(_source_file, '(?:^|/)taxi_(\\d{4}-\\d{2}-\\d{2})-p\\d+\\.parquet$', 1), '') AS DATE) AS file_date,
         max(_landed_at) AS landed_at, count(*) AS rows
  FROM taxi_trips GROUP BY 1
)
SELECT _source_file, file_date, landed_at,
       CAST(CAST(timezone('UTC', landed_at) AS DATE) - file_date AS INTEGER) AS lateness_days, rows
FROM f WHERE file_date IS NOT NULL AND CAST(timezone('UTC', landed_at) AS DATE) - file_date > 2
"""


def lineage_file_day_check(spark: SparkSession, tables: str) -> DataFrame:
    """Per landing file: rows whose pickup date is not the day in the file's name."""
    return audit.lineage_file_day_check(common.trips(spark, tables))


LINEAGE_FILE_DAY_CHECK_SQL = """
WITH t AS (
  SELECT *, CAST(nullif(regexp_extract(_source_file, '(?:^|/)taxi_(\\d{4}-\\d{2}-\\d{2})-p\\d+\\.parquet$', 1), '') AS DATE) AS fd
  FROM taxi_trips
)
SELECT _source_file, any_value(fd) AS file_date, count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce(CAST(tpep_pickup_datetime AS DATE) = fd, false)) AS misfiled_rows
FROM t GROUP BY 1
"""


def relanded_day_report(spark: SparkSession, tables: str) -> DataFrame:
    """Days landed in two or more batches, with their rows and distinct rows."""
    return audit.relanded_day_report(common.trips(spark, tables))


RELANDED_DAY_REPORT_SQL = f"""
WITH t AS (
  SELECT *, CAST(nullif(regexp_extract(_source_file, '(?:^|/)taxi_(\\d{{4}}-\\d{{2}}-\\d{{2}})-p\\d+\\.parquet$', 1), '') AS DATE) AS d,
         CASE WHEN regexp_matches(_source_file, 'batch=([^/]*)/') THEN regexp_extract(_source_file, 'batch=([^/]*)/', 1) END AS b
  FROM taxi_trips
), days AS (
  SELECT d, count(DISTINCT b) AS batch_count, count(DISTINCT _source_file) AS file_count, count(*) AS rows
  FROM t GROUP BY d HAVING count(DISTINCT b) >= 2
)
SELECT days.d AS pickup_date, batch_count, file_count, rows,
       (SELECT count(*) FROM (SELECT DISTINCT {BUSINESS_LIST} FROM t WHERE t.d IS NOT DISTINCT FROM days.d)) AS distinct_rows
FROM days
"""


def duplicate_copy_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per landing file: copies inside the file and rows also found in other files."""
    return audit.duplicate_copy_audit(common.trips(spark, tables))


DUPLICATE_COPY_AUDIT_SQL = f"""
WITH g AS (
  SELECT {BUSINESS_LIST}, _source_file, count(*) AS n FROM taxi_trips GROUP BY ALL
), s AS (
  SELECT _source_file, n, count(*) OVER (PARTITION BY {BUSINESS_LIST}) AS files FROM g
)
SELECT _source_file, sum(n) AS rows, sum(n - 1) AS same_file_copies,
       sum(CASE WHEN files > 1 THEN n ELSE 0 END) AS cross_file_rows
FROM s GROUP BY 1
"""


def trip_correction_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Trips delivered in more than one version, with version and file counts."""
    return audit.trip_correction_versions(common.trips(spark, tables))


TRIP_CORRECTION_VERSIONS_SQL = f"""
WITH v AS (SELECT DISTINCT {BUSINESS_LIST}, _source_file FROM taxi_trips)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
       fare_amount, payment_type,
       count(DISTINCT ({BUSINESS_LIST})) AS versions, count(DISTINCT _source_file) AS files
FROM v GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
                trip_distance, fare_amount, payment_type
HAVING count(DISTINCT ({BUSINESS_LIST})) >= 2
"""


def checkpoint_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files against the files an earlier ingest run committed."""
    return audit.checkpoint_coverage(common.trips(spark, tables), common.table(spark, tables, common.INGEST_COMMITS))


CHECKPOINT_COVERAGE_SQL = """
WITH l AS (SELECT _source_file AS file_path, count(*) AS n FROM taxi_trips GROUP BY 1),
c AS (SELECT file_path, min(batch_id) AS batch_id FROM ingest_commits GROUP BY 1)
SELECT coalesce(l.file_path, c.file_path) AS file_path,
       CASE WHEN l.n IS NOT NULL AND c.batch_id IS NOT NULL THEN 'committed' WHEN l.n IS NOT NULL THEN 'pending' ELSE 'removed' END AS status,
       coalesce(l.n, 0) AS rows, c.batch_id
FROM l FULL OUTER JOIN c ON l.file_path = c.file_path
"""


def stream_late_rows_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Per landing file, rows picked up more than 48 hours before the latest pickup
    of the files that landed before it: what a windowed stream would drop."""
    return audit.late_rows_by_file(common.trips(spark, tables), 48)


STREAM_LATE_ROWS_BY_FILE_SQL = """
WITH f AS (
  SELECT _source_file, max(_landed_at) AS landed_at, count(*) AS rows, max(tpep_pickup_datetime) AS mp
  FROM taxi_trips GROUP BY 1
), a AS (SELECT landed_at, max(mp) AS mp FROM f GROUP BY 1),
m AS (SELECT landed_at, max(mp) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM a)
SELECT f._source_file, f.landed_at, f.rows,
       (SELECT count(*) FROM taxi_trips t WHERE t._source_file = f._source_file
          AND t.tpep_pickup_datetime < m.mark - INTERVAL 48 HOURS) AS late_rows
FROM f JOIN m ON f.landed_at = m.landed_at
"""


def bronze_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per column of the landed trips: rows, NULLs and an estimate of distinct values."""
    return quality.column_profile(common.trips(spark, tables))


def join_pickup_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Every trip row with the borough and zone of its pickup id."""
    return enrich.join_zone_role(common.trips(spark, tables), common.zones(spark, tables), "pickup")


JOIN_PICKUP_ZONE_SQL = """
SELECT t.*, z.Borough AS pickup_borough, z.Zone AS pickup_zone
FROM taxi_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
"""


def join_dropoff_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Every trip row with the names of both its pickup and its dropoff zone."""
    return enrich.enrich_zones(common.trips(spark, tables), common.zones(spark, tables))


JOIN_DROPOFF_ZONE_SQL = """
SELECT t.*, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone
FROM taxi_trips t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
"""


def table_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The trips read back through a named table over their files."""
    store = TableStore(spark, session.run_folder(spark, "table_scan"))
    store.register("trips", f"{tables.rstrip('/')}/{common.TRIPS}.parquet")
    return spark.table(store.qualified("trips"))


TABLE_SCAN_SQL = "SELECT * FROM taxi_trips"


def store_and_fwd_flag_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Raw spellings of the store-and-forward flag, what each stands for, and their rows."""
    return quality.flag_value_audit(common.trips(spark, tables))


STORE_AND_FWD_FLAG_AUDIT_SQL = """
SELECT store_and_fwd_flag AS raw_value,
       CASE WHEN upper(trim(store_and_fwd_flag)) IN ('Y', 'N') THEN upper(trim(store_and_fwd_flag)) END AS normalized_value,
       count(*) AS row_count, store_and_fwd_flag IN ('Y', 'N') AS is_canonical
FROM taxi_trips GROUP BY 1
"""
