"""Small trip and zone frames built in the tests (all values are made up)."""

import datetime as dt

TRIP_SCHEMA = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, Airport_fee double, "
    "_source_file string, _landed_at timestamp"
)
COLUMNS = [c.strip().split(" ")[0] for c in TRIP_SCHEMA.split(",")]

BASE = {
    "VendorID": 1,
    "tpep_pickup_datetime": dt.datetime(2024, 1, 10, 8, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2024, 1, 10, 8, 20, 0),
    "passenger_count": 1,
    "trip_distance": 2.5,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 1,
    "DOLocationID": 2,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 13.5,
    "congestion_surcharge": 0.0,
    "Airport_fee": 0.0,
    "_source_file": "/landing/feed=000/batch=001/taxi_2024-01-10-p000.parquet",
    "_landed_at": dt.datetime(2024, 1, 11, 6, 0, 0, tzinfo=dt.timezone.utc),
}


def trip(**overrides):
    row = dict(BASE)
    row.update(overrides)
    return tuple(row[c] for c in COLUMNS)


def trips(spark, *rows):
    return spark.createDataFrame(list(rows), TRIP_SCHEMA)


def zones(spark, rows):
    return spark.createDataFrame(rows, "LocationID int, Borough string, Zone string, service_zone string")
