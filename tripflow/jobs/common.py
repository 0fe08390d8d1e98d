"""Inputs and settings shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.sources.tables import read_table

# The month the pipeline publishes.
TARGET_YEAR = 2024
TARGET_MONTH = 1

TRIPS = "taxi_trips"
DRIFT_TRIPS = "taxi_trips_drift"
ZONES = "taxi_zones"
ZONE_CSV_LINES = "zone_csv_lines"
INGEST_COMMITS = "ingest_commits"

BUSINESS_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "Airport_fee",
]


def trips(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, TRIPS)


def drift_trips(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, DRIFT_TRIPS)


def zones(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, ZONES)


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)
