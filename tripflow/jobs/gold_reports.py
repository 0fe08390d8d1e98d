"""Gold reports over Silver for the target month.

Each job builds Silver without lineage (month filter, rules, distinct business
rows, both zone joins) and aggregates it. Silver's dedup is the only wide
shuffle; the zone lookup is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.jobs import common
from tripflow.jobs.sql_parts import BUSINESS_LIST, MONTH_2024_01, PAYMENT_LABEL, SILVER_CTES, VALID_RULES, mean, total, units
from tripflow.operators import gold, quality
from tripflow.plans.silver import silver_business


def silver_for_gold(spark: SparkSession, tables: str) -> DataFrame:
    """Silver of the target month without lineage: what the Gold reports aggregate."""
    return silver_business(common.trips(spark, tables), common.zones(spark, tables), common.TARGET_YEAR, common.TARGET_MONTH)


def daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per pickup day of the month: trips, revenue, mean fare and mean distance."""
    return gold.daily_summary(silver_for_gold(spark, tables))


DAILY_SUMMARY_SQL = f"""
WITH {SILVER_CTES}, g AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, count(*) AS trip_count,
         {units('total_amount')} AS t, {units('fare_amount')} AS f, count(fare_amount) AS nf,
         {units('trip_distance')} AS d, count(trip_distance) AS nd
  FROM silver GROUP BY 1
)
SELECT trip_date, trip_count, {total('t')} AS total_revenue, {mean('f', 'nf')} AS avg_fare,
       {mean('d', 'nd')} AS avg_distance
FROM g ORDER BY trip_date
"""


def revenue_by_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Per pickup borough and zone: trips, revenue and mean fare."""
    return gold.revenue_by_zone(silver_for_gold(spark, tables))


REVENUE_BY_ZONE_SQL = f"""
WITH {SILVER_CTES}, g AS (
  SELECT pickup_borough, pickup_zone, count(*) AS trip_count,
         {units('total_amount')} AS t, {units('fare_amount')} AS f, count(fare_amount) AS nf
  FROM silver GROUP BY 1, 2
)
SELECT pickup_borough, pickup_zone, trip_count, {total('t')} AS total_revenue, {mean('f', 'nf')} AS avg_fare
FROM g ORDER BY total_revenue DESC, pickup_borough NULLS LAST, pickup_zone NULLS LAST
"""


def hourly_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Per hour of day: trips and mean fare over all days."""
    return gold.hourly_patterns(silver_for_gold(spark, tables))


HOURLY_PATTERNS_SQL = f"""
WITH {SILVER_CTES}, g AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trip_count,
         {units('fare_amount')} AS f, count(fare_amount) AS nf
  FROM silver GROUP BY 1
)
SELECT pickup_hour, trip_count, {mean('f', 'nf')} AS avg_fare FROM g ORDER BY pickup_hour
"""


def payment_type_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Per payment label: trips, revenue and mean tip."""
    return gold.payment_type_breakdown(silver_for_gold(spark, tables))


PAYMENT_TYPE_BREAKDOWN_SQL = f"""
WITH {SILVER_CTES}, g AS (
  SELECT {PAYMENT_LABEL} AS payment_type_label, count(*) AS trip_count,
         {units('total_amount')} AS t, {units('tip_amount')} AS p, count(tip_amount) AS np
  FROM silver GROUP BY 1
)
SELECT payment_type_label, trip_count, {total('t')} AS total_revenue, {mean('p', 'np')} AS avg_tip
FROM g ORDER BY trip_count DESC, payment_type_label
"""


def top_zones_by_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """The ten pickup zones with the highest revenue, ranked."""
    return gold.top_zones_by_revenue(revenue_by_zone(spark, tables), 10)


TOP_ZONES_BY_REVENUE_SQL = f"""
WITH {SILVER_CTES}, g AS (
  SELECT pickup_borough, pickup_zone, count(*) AS trip_count,
         {units('total_amount')} AS t, {units('fare_amount')} AS f, count(fare_amount) AS nf
  FROM silver GROUP BY 1, 2
), r AS (
  SELECT pickup_borough, pickup_zone, trip_count, {total('t')} AS total_revenue, {mean('f', 'nf')} AS avg_fare
  FROM g
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, pickup_borough NULLS LAST, pickup_zone NULLS LAST) AS INTEGER) AS rank,
       pickup_borough, pickup_zone, trip_count, total_revenue, avg_fare
FROM r ORDER BY rank LIMIT 10
"""


def daily_summary_preview(spark: SparkSession, tables: str) -> DataFrame:
    """The first five days of the daily summary, in date order."""
    return gold.sorted_preview(daily_summary(spark, tables), 5, "trip_date")


DAILY_SUMMARY_PREVIEW_SQL = f"SELECT * FROM ({DAILY_SUMMARY_SQL}) ORDER BY trip_date LIMIT 5"


def revenue_by_dropoff_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Per dropoff borough and zone: trips, revenue and mean fare."""
    return gold.revenue_by_dropoff_zone(silver_for_gold(spark, tables))


REVENUE_BY_DROPOFF_ZONE_SQL = f"""
WITH {SILVER_CTES}, g AS (
  SELECT dropoff_borough, dropoff_zone, count(*) AS trip_count,
         {units('total_amount')} AS t, {units('fare_amount')} AS f, count(fare_amount) AS nf
  FROM silver GROUP BY 1, 2
)
SELECT dropoff_borough, dropoff_zone, trip_count, {total('t')} AS total_revenue, {mean('f', 'nf')} AS avg_fare FROM g
"""


def borough_flow_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Trips, revenue and mean distance per pickup and dropoff borough pair."""
    return gold.borough_flow_matrix(silver_for_gold(spark, tables))


BOROUGH_FLOW_MATRIX_SQL = f"""
WITH {SILVER_CTES}, g AS (
  SELECT pickup_borough, dropoff_borough, count(*) AS trip_count,
         {units('total_amount')} AS t, {units('trip_distance')} AS d, count(trip_distance) AS nd
  FROM silver GROUP BY 1, 2
)
SELECT pickup_borough, dropoff_borough, trip_count, {total('t')} AS total_revenue, {mean('d', 'nd')} AS avg_distance FROM g
"""


def daily_zone_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Trips and revenue per pickup date and pickup zone."""
    return gold.daily_zone_revenue(silver_for_gold(spark, tables))


DAILY_ZONE_REVENUE_SQL = f"""
WITH {SILVER_CTES}, g AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, pickup_borough, pickup_zone,
         count(*) AS trip_count, {units('total_amount')} AS t
  FROM silver GROUP BY 1, 2, 3
)
SELECT trip_date, pickup_borough, pickup_zone, trip_count, {total('t')} AS total_revenue FROM g
"""


def daily_payment_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Trips and revenue per pickup date and payment label."""
    return gold.daily_payment_mix(silver_for_gold(spark, tables))


DAILY_PAYMENT_MIX_SQL = f"""
WITH {SILVER_CTES}, g AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, {PAYMENT_LABEL} AS payment_type_label,
         count(*) AS trip_count, {units('total_amount')} AS t
  FROM silver GROUP BY 1, 2
)
SELECT trip_date, payment_type_label, trip_count, {total('t')} AS total_revenue FROM g
"""


def weekday_hour_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Trips and mean fare per weekday and pickup hour."""
    return gold.weekday_hour_patterns(silver_for_gold(spark, tables))


WEEKDAY_HOUR_PATTERNS_SQL = f"""
WITH {SILVER_CTES}, g AS (
  SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS weekday,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         count(*) AS trip_count, {units('fare_amount')} AS f, count(fare_amount) AS nf
  FROM silver GROUP BY 1, 2
)
SELECT weekday, pickup_hour, trip_count, {mean('f', 'nf')} AS avg_fare FROM g
"""


def trip_duration_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Mean and longest trip duration in minutes per pickup hour."""
    return gold.trip_duration_by_hour(silver_for_gold(spark, tables))


TRIP_DURATION_BY_HOUR_SQL = f"""
WITH {SILVER_CTES}, d AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS HUGEINT) AS us
  FROM silver
), g AS (
  SELECT pickup_hour, count(*) AS trip_count, sum(us) AS s, count(us) * 60000000 AS den, max(us) AS mx
  FROM d GROUP BY 1
)
SELECT pickup_hour, trip_count,
       CAST(sign(s) * ((2 * abs(s) * 100 + den) // (2 * den)) AS DOUBLE) / 100 AS avg_duration_min,
       CAST(sign(mx) * ((2 * abs(mx) * 100 + 60000000) // 120000000) AS DOUBLE) / 100 AS max_duration_min
FROM g
"""


def tip_rate_by_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Card trips and tips as a share of fares per pickup zone."""
    return gold.tip_rate_by_zone(silver_for_gold(spark, tables))


TIP_RATE_BY_ZONE_SQL = f"""
WITH {SILVER_CTES}, g AS (
  SELECT pickup_borough, pickup_zone, count(*) AS card_trips,
         {units('tip_amount')} AS tp, {units('fare_amount')} AS fr
  FROM silver WHERE payment_type = 1 GROUP BY 1, 2
)
SELECT pickup_borough, pickup_zone, card_trips,
       CAST(sign(tp) * sign(fr) * ((2 * abs(tp) * 10000 + abs(fr)) // (2 * NULLIF(abs(fr), 0))) AS DOUBLE) / 10000 AS tip_rate
FROM g
"""


def airport_trip_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Trips, revenue, mean fare and airport fees per airport pickup zone."""
    return gold.airport_trip_summary(silver_for_gold(spark, tables), common.zones(spark, tables))


AIRPORT_TRIP_SUMMARY_SQL = f"""
WITH {SILVER_CTES}, a AS (
  SELECT s.* FROM silver s
  WHERE EXISTS (SELECT 1 FROM taxi_zones z WHERE z.service_zone = 'Airports' AND z.LocationID = s.PULocationID
                AND z.Borough IS NOT DISTINCT FROM s.pickup_borough AND z.Zone IS NOT DISTINCT FROM s.pickup_zone)
), g AS (
  SELECT pickup_zone, count(*) AS trip_count, {units('total_amount')} AS t,
         {units('fare_amount')} AS f, count(fare_amount) AS nf, {units('Airport_fee')} AS af
  FROM a GROUP BY 1
)
SELECT pickup_zone, trip_count, {total('t')} AS total_revenue, {mean('f', 'nf')} AS avg_fare, {total('af')} AS airport_fees FROM g
"""


def zone_pair_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Trips, revenue, mean fare and mean duration per pickup and dropoff zone pair."""
    return gold.zone_pair_demand(silver_for_gold(spark, tables))


ZONE_PAIR_DEMAND_SQL = f"""
WITH {SILVER_CTES}, g AS (
  SELECT pickup_borough, pickup_zone, dropoff_borough, dropoff_zone, count(*) AS trip_count,
         {units('total_amount')} AS t, {units('fare_amount')} AS f, count(fare_amount) AS nf,
         sum(CAST(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS HUGEINT)) AS us,
         count(*) * 60000000 AS den
  FROM silver GROUP BY 1, 2, 3, 4
)
SELECT pickup_borough, pickup_zone, dropoff_borough, dropoff_zone, trip_count, {total('t')} AS total_revenue,
       {mean('f', 'nf')} AS avg_fare,
       CAST(sign(us) * ((2 * abs(us) * 100 + den) // (2 * den)) AS DOUBLE) / 100 AS avg_duration_min
FROM g
"""

# Files landed before this instant had been published when the late files arrived.
LATE_FILES_CUTOFF = "2024-01-21T00:00:00Z"


def gold_late_file_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: trips and revenue published before the late files, after them, and the change."""
    return gold.late_file_corrections(
        common.trips(spark, tables), common.zones(spark, tables), common.TARGET_YEAR, common.TARGET_MONTH,
        F.lit(LATE_FILES_CUTOFF).cast("timestamp"),
    )


GOLD_LATE_FILE_CORRECTIONS_SQL = f"""
WITH rows AS (
  SELECT {BUSINESS_LIST}, min(_landed_at) < TIMESTAMPTZ '2024-01-21 00:00:00+00' AS early
  FROM taxi_trips WHERE {MONTH_2024_01} AND {VALID_RULES} GROUP BY ALL
), silver AS (
  SELECT r.* FROM rows r
  LEFT JOIN taxi_zones pz ON r.PULocationID = pz.LocationID
  LEFT JOIN taxi_zones dz ON r.DOLocationID = dz.LocationID
), g AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date,
         count(*) FILTER (WHERE early) AS trips_before, count(*) AS trips_after,
         sum(CAST(CAST(total_amount AS DECIMAL(18,4)) * 10000 AS BIGINT)) FILTER (WHERE early) AS tb,
         {units('total_amount')} AS ta
  FROM silver GROUP BY 1
)
SELECT trip_date, trips_before, trips_after, trips_after - trips_before AS trip_change,
       {total('tb')} AS revenue_before, {total('ta')} AS revenue_after,
       {total('coalesce(ta, 0) - coalesce(tb, 0)')} AS revenue_change
FROM g
"""


def gold_refund_adjustments(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: Silver revenue, the part later reversed by refund or dispute rows, and the net."""
    trips = common.trips(spark, tables)
    month = quality.filter_target_month(trips, common.TARGET_YEAR, common.TARGET_MONTH)
    return gold.refund_adjustments(silver_for_gold(spark, tables), month)


GOLD_REFUND_ADJUSTMENTS_SQL = f"""
WITH {SILVER_CTES}, rev AS (
  SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
         -total_amount AS total_amount, -fare_amount AS fare_amount
  FROM taxi_trips WHERE {MONTH_2024_01} AND total_amount < 0
), f AS (
  SELECT s.tpep_pickup_datetime, s.total_amount, r.VendorID IS NOT NULL AS reversed
  FROM silver s LEFT JOIN rev r
    ON s.VendorID = r.VendorID AND s.tpep_pickup_datetime = r.tpep_pickup_datetime
   AND s.tpep_dropoff_datetime = r.tpep_dropoff_datetime AND s.PULocationID = r.PULocationID
   AND s.DOLocationID = r.DOLocationID AND s.trip_distance = r.trip_distance
   AND s.total_amount = r.total_amount AND s.fare_amount = r.fare_amount
), g AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, count(*) AS trip_count,
         count(*) FILTER (WHERE reversed) AS reversed_trips,
         {units('total_amount')} AS t,
         sum(CAST(CAST(total_amount AS DECIMAL(18,4)) * 10000 AS BIGINT)) FILTER (WHERE reversed) AS tr
  FROM f GROUP BY 1
)
SELECT trip_date, trip_count, reversed_trips, {total('t')} AS total_revenue,
       coalesce({total('tr')}, 0.0) AS reversed_revenue, {total('coalesce(t, 0) - coalesce(tr, 0)')} AS net_revenue
FROM g
"""


def silver_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Silver of the target month without lineage columns: the distinct clean trips with zone names."""
    return silver_for_gold(spark, tables)


SILVER_TRIPS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver"
