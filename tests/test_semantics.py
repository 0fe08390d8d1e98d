"""Hand-made cases for the cleaning rules, dedup, exact measures and labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import trip, trips, zones
from tripflow.operators import enrich, gold, quality
from tripflow.plans.silver import silver_business, silver_trips


def test_null_in_each_rule_input_fails_that_rule(spark):
    df = trips(
        spark,
        trip(tpep_dropoff_datetime=None),
        trip(trip_distance=None),
        trip(fare_amount=None),
        trip(passenger_count=None),
        trip(),
    )
    assert quality.filter_valid_trips(df).count() == 1
    failures = {r.rule: r.failed_rows for r in quality.quality_rule_failures(df, 2024, 1).collect()}
    assert failures == {
        "dropoff_after_pickup": 1,
        "distance_non_negative": 1,
        "fare_non_negative": 1,
        "passengers_at_least_one": 1,
    }


def test_zero_and_nan_values_pass_and_boundaries_fail(spark):
    df = trips(
        spark,
        trip(trip_distance=0.0, VendorID=1),
        trip(fare_amount=0.0, VendorID=2),
        trip(total_amount=-5.0, tip_amount=-1.0, VendorID=3),
        trip(fare_amount=float("nan"), VendorID=4),
        trip(tpep_dropoff_datetime=dt.datetime(2024, 1, 10, 8, 0, 0), VendorID=5),
        trip(passenger_count=0, VendorID=6),
    )
    kept = sorted(r.VendorID for r in quality.filter_valid_trips(df).collect())
    assert kept == [1, 2, 3, 4]


def test_month_range_is_half_open_and_pickup_only(spark):
    df = trips(
        spark,
        trip(tpep_pickup_datetime=dt.datetime(2024, 1, 31, 23, 59, 59, 999999), tpep_dropoff_datetime=dt.datetime(2024, 2, 1, 0, 30), VendorID=1),
        trip(tpep_pickup_datetime=dt.datetime(2024, 2, 1, 0, 0, 0), VendorID=2),
        trip(tpep_pickup_datetime=dt.datetime(2023, 1, 15, 0, 0, 0), VendorID=3),
        trip(tpep_pickup_datetime=None, VendorID=4),
        trip(tpep_pickup_datetime=dt.datetime(2024, 1, 1, 0, 0, 0), VendorID=5),
    )
    kept = sorted(r.VendorID for r in quality.filter_target_month(df, 2024, 1).collect())
    assert kept == [1, 5]


def test_december_range_ends_next_january(spark):
    df = trips(
        spark,
        trip(tpep_pickup_datetime=dt.datetime(2024, 12, 31, 23, 0), VendorID=1),
        trip(tpep_pickup_datetime=dt.datetime(2025, 1, 1, 0, 0), VendorID=2),
    )
    assert [r.VendorID for r in quality.filter_target_month(df, 2024, 12).collect()] == [1]


def test_funnel_counts_a_row_at_its_first_failing_stage(spark):
    df = trips(
        spark,
        trip(tpep_pickup_datetime=dt.datetime(2023, 12, 31, 8), fare_amount=-1.0, VendorID=1),
        trip(passenger_count=0, VendorID=2),
        trip(passenger_count=0, VendorID=2),
        trip(VendorID=3),
        trip(VendorID=3, _source_file="/other/taxi_2024-01-10-p001.parquet"),
        trip(VendorID=4),
    )
    f = quality.quality_funnel(df, 2024, 1).first()
    assert (f.input_rows, f.dropped_month, f.dropped_invalid, f.dropped_duplicate, f.silver_rows) == (6, 1, 2, 1, 2)


def test_empty_input_gives_zero_funnel_and_empty_gold(spark):
    df = trips(spark, trip()).limit(0)
    f = quality.quality_funnel(df, 2024, 1).first()
    assert tuple(f) == (0, 0, 0, 0, 0)
    z = zones(spark, [(1, "A", "a", "x")])
    assert gold.daily_summary(silver_business(df, z, 2024, 1)).count() == 0


def test_dedup_ignores_lineage_and_matches_nulls(spark):
    df = trips(
        spark,
        trip(tip_amount=None, _source_file="/a/taxi_2024-01-10-p000.parquet"),
        trip(tip_amount=None, _source_file="/b/taxi_2024-01-10-p000.parquet"),
        trip(tip_amount=None, extra=0.5),
    )
    out = quality.dedup_business_rows(df)
    assert out.count() == 2
    assert quality.dedup_business_rows(out).count() == 2


def test_extra_unnamed_column_takes_part_in_dedup(spark):
    df = trips(spark, trip(), trip()).withColumn("note", F.monotonically_increasing_id().cast("string"))
    assert quality.dedup_business_rows(df).count() == 2


def test_dedup_rejects_an_empty_key(spark):
    df = spark.createDataFrame([("x",)], "_only string")
    with pytest.raises(ValueError):
        quality.dedup_business_rows(df)


def test_means_round_half_away_from_zero_from_exact_sums(spark):
    df = trips(
        spark,
        trip(fare_amount=1.00, tip_amount=None, total_amount=-0.125, PULocationID=1, VendorID=1),
        trip(fare_amount=1.01, tip_amount=None, total_amount=0.0, PULocationID=1, VendorID=2),
    )
    z = zones(spark, [(1, "A", "a", "x"), (2, "B", "b", "y")])
    s = silver_business(df, z, 2024, 1)
    zone = gold.revenue_by_zone(s).first()
    assert zone.avg_fare == 1.01
    assert zone.total_revenue == -0.13
    pay = gold.payment_type_breakdown(s).first()
    assert pay.avg_tip is None


def test_unknown_zone_ids_get_null_names_and_shared_names_merge(spark):
    df = trips(
        spark,
        trip(PULocationID=1, VendorID=1),
        trip(PULocationID=2, VendorID=2),
        trip(PULocationID=99, VendorID=3),
        trip(PULocationID=None, VendorID=4),
    )
    z = zones(spark, [(1, "Same", "Riverside", "x"), (2, "Same", "Riverside", "x")])
    rows = {(r.pickup_borough, r.pickup_zone): r.trip_count for r in gold.revenue_by_zone(silver_business(df, z, 2024, 1)).collect()}
    assert rows == {("Same", "Riverside"): 2, (None, None): 2}


def test_repeated_lookup_id_yields_a_row_per_match(spark):
    df = trips(spark, trip(PULocationID=7))
    z = zones(spark, [(7, "A", "one", "x"), (7, "A", "two", "x"), (2, "B", "b", "y")])
    assert silver_trips(df, z, 2024, 1).count() == 2
    f = quality.quality_funnel(df, 2024, 1, zone_matches=enrich.zone_match_counts(z)).first()
    assert (f.silver_rows, f.enriched_rows) == (1, 2)


def test_payment_labels(spark):
    from tripflow.functions.labels import payment_label

    df = spark.createDataFrame([(0,), (1,), (5,), (6,), (7,), (None,)], "payment_type bigint")
    got = [r[0] for r in df.select(payment_label()).collect()]
    assert got == ["Other", "Credit card", "Unknown", "Voided trip", "Other", "Other"]


def test_top_zones_break_ties_by_borough_then_zone(spark):
    rows = [("B", "z", 1, 10.0, 1.0), ("A", "y", 1, 10.0, 1.0), ("A", "x", 1, 10.0, 1.0), (None, None, 1, 10.0, 1.0), ("C", "c", 1, 20.0, 1.0)]
    df = spark.createDataFrame(rows, "pickup_borough string, pickup_zone string, trip_count bigint, total_revenue double, avg_fare double")
    top = [(r["rank"], r.pickup_borough, r.pickup_zone) for r in gold.top_zones_by_revenue(df, 4).collect()]
    assert top == [(1, "C", "c"), (2, "A", "x"), (3, "A", "y"), (4, "B", "z")]


def test_days_and_hours_ignore_the_session_time_zone(spark):
    df = trips(spark, trip(tpep_pickup_datetime=dt.datetime(2024, 1, 10, 23, 30), tpep_dropoff_datetime=dt.datetime(2024, 1, 11, 0, 10)))
    z = zones(spark, [(1, "A", "a", "x")])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        s = silver_business(df, z, 2024, 1)
        assert gold.daily_summary(s).first().trip_date == dt.date(2024, 1, 10)
        assert gold.hourly_patterns(s).first().pickup_hour == 23
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_results_do_not_depend_on_partitioning(spark):
    df = trips(spark, *[trip(VendorID=i % 3, fare_amount=0.005 * i, total_amount=1.115 * i, PULocationID=i % 4) for i in range(200)])
    z = zones(spark, [(i, f"B{i % 2}", f"Z{i}", "x") for i in range(4)])
    one = sorted(gold.revenue_by_zone(silver_business(df.coalesce(1), z, 2024, 1)).collect())
    many = sorted(gold.revenue_by_zone(silver_business(df.repartition(7), z, 2024, 1)).collect())
    assert one == many


def test_cleaning_twice_equals_cleaning_once(spark):
    df = trips(spark, trip(), trip(), trip(passenger_count=0), trip(VendorID=2))
    once = quality.clean_trips(df, 2024, 1)
    twice = quality.clean_trips(once, 2024, 1)
    assert sorted(once.drop("_source_file", "_landed_at").collect()) == sorted(twice.drop("_source_file", "_landed_at").collect())


def test_column_profile_counts_nulls_exactly_and_distincts_closely(spark):
    from tripflow.operators.quality import column_profile

    df = spark.createDataFrame([(i % 10, None if i % 3 == 0 else f"v{i}") for i in range(3000)], "a int, b string")
    rows = {r.column_name: r for r in column_profile(df).collect()}
    assert rows["a"].null_rows == 0 and rows["b"].null_rows == 1000
    assert rows["a"].approx_distinct == 10
    assert abs(rows["b"].approx_distinct - 2000) <= 100
    assert [r.position for r in column_profile(df).orderBy("position").collect()] == [1, 2]


def test_dedup_takes_lineage_from_one_copy_without_running_a_job_first(spark):
    df = trips(
        spark,
        trip(VendorID=1, _source_file="/a/taxi_2024-01-10-p000.parquet"),
        trip(VendorID=1, _source_file="/b/taxi_2024-01-10-p000.parquet"),
        trip(VendorID=2, tip_amount=None, _source_file=None),
        trip(VendorID=2, tip_amount=None, _source_file="/c/taxi_2024-01-10-p000.parquet"),
        trip(VendorID=3),
    )
    business = [c for c in df.columns if not c.startswith("_")]
    spark.sparkContext.setJobGroup("dedup-plan", "jobs that building the plan runs")
    out = quality.dedup_business_rows(df)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("dedup-plan")
    assert out.columns == df.columns
    assert sorted(out.select(*business).collect()) == sorted(df.select(*business).distinct().collect())
    lineage_of = {(r.VendorID, r._source_file, r._landed_at) for r in df.collect()}
    assert all((r.VendorID, r._source_file, r._landed_at) in lineage_of for r in out.collect())
    assert sorted(map(str, quality.dedup_business_rows(df.repartition(5)).collect())) == sorted(map(str, out.collect()))


def test_funnel_and_dedup_on_random_odd_rows_match_plain_python(spark):
    import math
    import random as _random

    rng = _random.Random(3)
    rows = []
    for i in range(400):
        start = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rng.randint(-2000, 46000))
        rows.append(
            trip(
                VendorID=rng.choice([1, 2, None]),
                tpep_pickup_datetime=rng.choice([start, start, start, None]),
                tpep_dropoff_datetime=start + dt.timedelta(minutes=rng.choice([-5, 0, 7, 30])),
                passenger_count=rng.choice([0, 1, 2, None]),
                trip_distance=rng.choice([0.0, -0.0, 1.5, -2.0, None]),
                fare_amount=rng.choice([10.0, 0.0, -3.0, float("nan"), None]),
                PULocationID=rng.choice([1, 2, 7, None]),
                _source_file=f"/f/taxi_2024-01-01-p{i % 5:03d}.parquet",
            )
        )
    rows += rows[:60]  # exact copies, some landed in other files below
    rows += [r[:-2] + ("/g/taxi_2024-01-02-p000.parquet", r[-1]) for r in rows[60:90]]
    df = trips(spark, *rows)
    z = zones(spark, [(1, "A", "a", "x"), (2, "B", "b", "y"), (7, "C", "c1", "x"), (7, "C", "c2", "x")])
    matches = enrich.zone_match_counts(z)

    def norm(v):
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        return 0.0 if v == 0.0 and isinstance(v, float) else v

    def ok(r):
        p, d = r[1], r[2]
        in_month = p is not None and dt.datetime(2024, 1, 1) <= p < dt.datetime(2024, 2, 1)
        valid = (
            d is not None and p is not None and d > p
            and r[4] is not None and (math.isnan(r[4]) or r[4] >= 0)
            and r[10] is not None and (math.isnan(r[10]) or r[10] >= 0)
            and r[3] is not None and r[3] >= 1
        )
        return in_month, valid

    flags = [ok(r) for r in rows]
    distinct_valid = {tuple(norm(v) for v in r[:-2]) for r, (m, v) in zip(rows, flags) if m and v}
    f = quality.quality_funnel(df, 2024, 1, zone_matches=matches).first()
    assert f.input_rows == len(rows)
    assert f.dropped_month == sum(1 for m, _ in flags if not m)
    assert f.dropped_invalid == sum(1 for m, v in flags if m and not v)
    assert f.silver_rows == len(distinct_valid)
    assert f.input_rows == f.dropped_month + f.dropped_invalid + f.dropped_duplicate + f.silver_rows
    silver = silver_trips(df, z, 2024, 1)
    again = quality.funnel_from_silver(df, silver, matches, 2024, 1).first()
    assert again.asDict() == f.asDict()
    assert quality.clean_trips(df, 2024, 1).count() == len(distinct_valid)
