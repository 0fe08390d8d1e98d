"""The physical plans are the ones intended: pushed filters, broadcast joins,
pruned columns and no Python evaluation."""

import contextlib
import io
import os
import random
import re
import datetime as dt

from tests.builders import trip, trips
from tests.conftest import data_root
from tripflow.jobs import common, gold_reports
from tripflow.operators import anomaly, audit, quality
from tripflow.plans.silver import silver_trips


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _tables():
    return os.path.join(data_root(), "sf0.001")


def test_month_bounds_reach_the_parquet_scan(spark):
    df = quality.filter_target_month(common.trips(spark, _tables()), 2024, 1)
    plan = plan_of(df)
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-01-01T00:00)" in plan
    assert "LessThan(tpep_pickup_datetime,2024-02-01T00:00)" in plan


def test_gold_plans_broadcast_both_zone_joins_and_prune_lineage(spark):
    plan = plan_of(gold_reports.daily_summary(spark, _tables()))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.M)) == 2
    assert "SortMergeJoin" not in plan
    scan_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "tpep_pickup_datetime" in line]
    assert scan_schema and all("_source_file" not in s and "_landed_at" not in s for s in scan_schema)


def test_no_python_evaluation_in_the_gold_and_quality_plans(spark):
    for df in (gold_reports.revenue_by_zone(spark, _tables()), gold_reports.trip_duration_by_hour(spark, _tables())):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "EvalPython" not in plan_of(quality.quality_funnel(common.trips(spark, _tables()), 2024, 1))


def test_planted_fare_errors_are_flagged(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        miles = round(rng.uniform(0.5, 12.0), 2)
        minutes = int(miles * 4 + rng.uniform(1, 6))
        start = dt.datetime(2024, 1, 1 + i % 28, 8, 0) + dt.timedelta(minutes=i)
        fare = round(3.0 + 2.5 * miles + 0.5 * minutes + rng.uniform(-1, 1), 2)
        rows.append(trip(VendorID=i, tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=minutes),
                         trip_distance=miles, fare_amount=fare, PULocationID=1 + i % 5, DOLocationID=1 + i % 7))
    # made-up keyed-in errors: fares a hundred times too large or near zero for long trips
    planted = {3: 999.0, 50: 1500.0, 222: 0.01, 400: 850.0}
    for idx, fare in planted.items():
        rows[idx] = trip(**{**dict(zip(["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "PULocationID", "DOLocationID"],
                                       [rows[idx][0], rows[idx][1], rows[idx][2], 11.5, rows[idx][7], rows[idx][8]])), "fare_amount": fare})
    scored = anomaly.score_fares(quality.clean_business_trips(trips(spark, *rows), 2024, 1))
    flagged = {r.VendorID for r in scored.where("is_anomaly").collect()}
    assert set(planted) <= flagged
    assert len(flagged - set(planted)) <= 6


def _tree(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _above_scan(df, exchange: str) -> str:
    """The steps between an exchange and the scan below it."""
    below = _tree(df).split(exchange, 1)[1]
    return below.split("\n", 1)[1].split("FileScan", 1)[0]


def test_no_task_gathers_distinct_trips_before_they_are_dealt_out(spark):
    rows = common.trips(spark, _tables())
    for df in (quality.dedup_business_rows(rows), quality.clean_business_trips(rows, 2024, 1), quality.quality_funnel(rows, 2024, 1)):
        assert "Aggregate" not in _above_scan(df, "hashpartitioning(VendorID")


def test_relanded_days_are_dealt_out_by_all_columns(spark):
    plan = _tree(audit.relanded_day_report(common.trips(spark, _tables())))
    assert re.search(r"hashpartitioning\(_day#\d+, VendorID#.*REPARTITION_BY_COL", plan)


def test_silver_by_day_is_shuffled_once(spark):
    rows, zones = common.trips(spark, _tables()), common.zones(spark, _tables())
    silver = silver_trips(rows, zones, 2024, 1, small_zones=True, day="_pickup_day")
    assert len(re.findall(r"REPARTITION_BY_COL|REBALANCE", _tree(silver))) == 1
    plain = silver_trips(rows, zones, 2024, 1, small_zones=True)
    assert sorted(map(str, silver.drop("_pickup_day").select(*plain.columns).collect())) == sorted(map(str, plain.collect()))
    assert silver.where("_pickup_day <> date(tpep_pickup_datetime)").count() == 0
