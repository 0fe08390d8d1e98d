"""Statistical reports over Silver: approximate quantiles and distinct counts within
stated bounds, and model-based fare anomaly scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripflow.jobs import common
from tripflow.jobs.gold_reports import silver_for_gold
from tripflow.operators import anomaly, approx, quality
from tripflow.operators.forecast import forecast_demand


def approx_fare_quantiles_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Median and 90th percentile fare per pickup hour, rank error under 1%."""
    return approx.fare_quantiles_by_hour(silver_for_gold(spark, tables))


def approx_distinct_od_pairs_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct pickup-dropoff zone pairs served per day, within a few percent."""
    return approx.distinct_od_pairs_by_day(silver_for_gold(spark, tables))


def approx_median_duration_by_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Median trip duration in minutes per pickup zone, rank error under 1%."""
    return approx.median_duration_by_zone(silver_for_gold(spark, tables))


def fare_anomaly_detection(spark: SparkSession, tables: str) -> DataFrame:
    """Every clean trip of the month scored against a robust fare model, anomalies flagged."""
    clean = quality.clean_business_trips(common.trips(spark, tables), common.TARGET_YEAR, common.TARGET_MONTH)
    return anomaly.score_fares(clean)


#: The week that demand is forecast for, and since when trips are known.
FORECAST_START, KNOWN_SINCE = dt.datetime(2024, 1, 25), dt.datetime(2024, 1, 1)


def zone_demand_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Expected trips of each pickup zone in each hour of the coming week."""
    trips = quality.clean_business_trips(common.trips(spark, tables), common.TARGET_YEAR, common.TARGET_MONTH)
    return forecast_demand(trips, KNOWN_SINCE, FORECAST_START)
