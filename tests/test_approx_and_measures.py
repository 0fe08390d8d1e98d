"""Approximate reports against exact brute force, and exact rounding against Decimal."""

import collections
import decimal
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import duck
from tripflow.jobs import approx_reports
from tripflow.jobs.sql_parts import SILVER_CTES
from tripflow.operators import gold

FOLDERS = ["sf0.001", "odd"]


def _silver_values(folder, expr):
    con = duck(folder)
    return con.sql(f"WITH {SILVER_CTES} SELECT {expr} FROM silver").fetchall()


def _within_rank(values, v, q, slack=0.01, eps=0.0):
    n = len(values)
    return sum(x <= v + eps for x in values) >= (q - slack) * n and sum(x >= v - eps for x in values) >= (1 - q - slack) * n


@pytest.mark.parametrize("name", FOLDERS)
def test_fare_quantiles_are_within_one_percent_rank(spark, name):
    folder = os.path.join(data_root(), name)
    fares = collections.defaultdict(list)
    for hour, fare in _silver_values(folder, "hour(tpep_pickup_datetime), fare_amount"):
        if fare is not None:
            fares[hour].append(fare)
    for r in approx_reports.approx_fare_quantiles_by_hour(spark, folder).collect():
        assert _within_rank(fares[r.pickup_hour], r.fare_p50, 0.5)
        assert _within_rank(fares[r.pickup_hour], r.fare_p90, 0.9)


@pytest.mark.parametrize("name", FOLDERS)
def test_median_durations_are_within_one_percent_rank(spark, name):
    folder = os.path.join(data_root(), name)
    minutes = collections.defaultdict(list)
    rows = _silver_values(folder, "pickup_borough, pickup_zone, epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)")
    for b, z, us in rows:
        minutes[(b, z)].append(us / 60_000_000)
    out = approx_reports.approx_median_duration_by_zone(spark, folder).collect()
    assert len(out) == len(minutes)
    for r in out:
        xs = minutes[(r.pickup_borough, r.pickup_zone)]
        assert r.trip_count == len(xs)
        assert _within_rank(xs, r.median_min, 0.5, eps=1e-9)


@pytest.mark.parametrize("name", FOLDERS)
def test_distinct_zone_pairs_are_within_five_percent(spark, name):
    folder = os.path.join(data_root(), name)
    pairs = collections.defaultdict(set)
    for day, pu, do in _silver_values(folder, "CAST(tpep_pickup_datetime AS DATE), PULocationID, DOLocationID"):
        pairs[day].add((pu, do))
    for r in approx_reports.approx_distinct_od_pairs_by_day(spark, folder).collect():
        exact = len(pairs[r.trip_date])
        assert abs(r.od_pairs - exact) <= 0.05 * exact


def _half_up(x: decimal.Decimal, places: int) -> float:
    return float(x.quantize(decimal.Decimal(1).scaleb(-places), rounding=decimal.ROUND_HALF_UP))


def test_exact_sums_and_means_match_decimal_arithmetic(spark):
    rng = random.Random(11)
    rows = []
    for g in range(60):
        n = rng.choice([1, 2, 3, 7, 40])
        for _ in range(n):
            cents = rng.randint(-100_000, 100_000)
            value = cents / 100 if rng.random() < 0.7 else round(cents / 100 + rng.choice([0.005, -0.005, 0.0049]), 4)
            rows.append((g, value))
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: (r.s, r.m) for r in gold.summarize(df, [F.col("g")], [("s", "sum", "x"), ("m", "mean", "x")]).collect()}
    by_group = collections.defaultdict(list)
    for g, x in rows:
        by_group[g].append(decimal.Decimal(repr(x)).quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP))
    for g, xs in by_group.items():
        total = sum(xs)
        assert got[g][0] == _half_up(total, 2)
        assert got[g][1] == _half_up(total / len(xs), 2)
