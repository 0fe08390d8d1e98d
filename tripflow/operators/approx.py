"""Approximate per-group statistics with stated error bounds.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``); with
accuracy ``A`` the rank error is at most ``1/A`` of the group size. Distinct
counts use HyperLogLog++ (``approx_count_distinct``) with a chosen relative
standard deviation. Both are partial aggregates: each task sketches its rows and
only the sketches are shuffled, so a hot group costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions import columns as C
from tripflow.functions import time_parts as TP

# Rank error at most 1/QUANTILE_ACCURACY of the group size (well inside 1%).
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (well inside 5%).
DISTINCT_RSD = 0.01


def fare_quantiles_by_hour(silver: DataFrame, quantiles=(0.5, 0.9)) -> DataFrame:
    """Per pickup hour: exact trips and approximate fare quantiles."""
    q = F.percentile_approx(F.col(C.FARE), list(quantiles), QUANTILE_ACCURACY)
    out = silver.groupBy(TP.pickup_hour().alias("pickup_hour")).agg(F.count(F.lit(1)).alias("trip_count"), q.alias("_q"))
    return out.select(
        "pickup_hour", "trip_count", *[F.col("_q")[i].alias(f"fare_p{int(round(p * 100))}") for i, p in enumerate(quantiles)]
    )


def distinct_od_pairs_by_day(silver: DataFrame) -> DataFrame:
    """Per pickup date: exact trips and an estimate of distinct (pickup, dropoff) zone pairs.

    The pair is a struct, so a NULL id is a value of its own.
    """
    pair = F.struct(F.col(C.PU_ID), F.col(C.DO_ID))
    return silver.groupBy(TP.pickup_date().alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.approx_count_distinct(pair, DISTINCT_RSD).cast("double").alias("od_pairs")
    )


def median_duration_by_zone(silver: DataFrame) -> DataFrame:
    """Per pickup borough and zone: exact trips and the approximate median duration in minutes."""
    minutes = TP.duration_micros() / F.lit(60_000_000.0)
    return silver.groupBy("pickup_borough", "pickup_zone").agg(
        F.count(F.lit(1)).alias("trip_count"), F.percentile_approx(minutes, 0.5, QUANTILE_ACCURACY).alias("median_min")
    )
