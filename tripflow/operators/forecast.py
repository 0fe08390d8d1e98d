"""Forecast trips per pickup zone and hour from the weeks before.

Demand repeats by the week, but a single zone has few trips in any one hour. Each
hour of the week therefore starts from what the zone's overall share of all trips
and the city's weekly pattern suggest, and moves towards the zone's own count in that
hour the more weeks there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import columns as C
from tripflow.functions import time_parts as TP

WEEK = 168
#: How many weeks of own counts the city's pattern weighs as much as.
PATTERN_WEEKS = 8.0


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Trips per pickup zone and hour: ``PULocationID``, ``hour_start``, ``trips``."""
    return trips.where(F.col(C.PU_ID).isNotNull()).groupBy(C.PU_ID, TP.hour_start().alias("hour_start")).agg(F.count(F.lit(1)).alias("trips"))


def forecast_demand(trips: DataFrame, first: dt.datetime, start: dt.datetime, pattern_weeks: float = PATTERN_WEEKS) -> DataFrame:
    """Expected trips of each zone in each of the 168 hours from ``start``.

    ``trips`` are learnt from if they were picked up from ``first`` on and before ``start``. There
    is a row for each zone with such a trip and each hour, with fractions in ``forecast_trips``.
    """
    hours = int((start - first).total_seconds()) // 3600
    begin = F.lit(start).cast("timestamp_ntz")
    past = trips.where((F.col(C.PICKUP) >= F.lit(first).cast("timestamp_ntz")) & (F.col(C.PICKUP) < begin))
    # The hours of a week count from the forecast's first.
    hour = F.pmod(F.timestamp_diff("HOUR", begin, F.col("hour_start")), F.lit(WEEK)).cast("int").alias("hour")
    own = hourly_demand(past).groupBy(C.PU_ID, hour).agg(F.sum("trips").alias("own"))
    weeks = lambda hour: F.floor((F.lit(hours) + hour) / WEEK)
    city = own.groupBy("hour").agg(F.sum("own").alias("city"))
    pattern = city.select("hour", (F.col("city") / F.greatest(weeks(F.col("hour")), F.lit(1))).alias("city"))
    # 168 rows at most.
    shares = pattern.select("hour", (F.col("city") / F.sum("city").over(Window.partitionBy())).alias("share"))
    zones = own.groupBy(C.PU_ID).agg((F.sum("own") * WEEK / hours).alias("zone_week"))
    rows = zones.select("*", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))).alias("hour"))
    known = rows.join(F.broadcast(shares), "hour", "left").join(own, [C.PU_ID, "hour"], "left")
    expected = F.col("zone_week") * F.coalesce("share", F.lit(0.0))
    mixed = (F.coalesce("own", F.lit(0)) + pattern_weeks * expected) / (weeks(F.col("hour")) + pattern_weeks)
    hour_start = F.timestamp_add("HOUR", F.col("hour"), begin)
    return known.select(C.PU_ID, hour_start.alias("hour_start"), mixed.cast("double").alias("forecast_trips"))


def squared_errors(forecast: DataFrame, trips: DataFrame) -> DataFrame:
    """The summed squared error of a forecast, and that of taking each zone's trips of the same hour a week before."""
    actual = hourly_demand(trips)
    week_before = actual.select(C.PU_ID, F.timestamp_add("HOUR", F.lit(WEEK), F.col("hour_start")).alias("hour_start"), F.col("trips").alias("naive"))
    both = forecast.join(actual, [C.PU_ID, "hour_start"], "left").join(week_before, [C.PU_ID, "hour_start"], "left")
    trips_, naive = F.coalesce("trips", F.lit(0)), F.coalesce("naive", F.lit(0))
    return both.agg(
        F.sum(F.pow(F.col("forecast_trips") - trips_, 2)).alias("forecast_error"),
        F.sum(F.pow(naive - trips_, 2)).cast("double").alias("naive_error"),
    )
