"""Jobs whose output has an open part (lineage, approximation) checked by laws and brute force."""

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import rows_of_spark, rows_of_sql
from tripflow.jobs import common, medallion_jobs, trip_checks, zone_jobs
from tripflow.jobs.sql_parts import SILVER_CTES

FOLDERS = ["sf0.001", "odd"]
NAMES = ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]


def _silver_sql():
    return f"WITH {SILVER_CTES} SELECT * FROM silver"


@pytest.mark.parametrize("folder", FOLDERS)
def test_silver_transform_rows_and_lineage(spark, folder):
    tables = os.path.join(data_root(), folder)
    silver = medallion_jobs.silver_transform(spark, tables)
    business = silver.select(*common.BUSINESS_COLUMNS, *NAMES)
    assert rows_of_spark(business) == rows_of_sql(tables, _silver_sql())
    # the surviving lineage is that of one of the row's copies
    trips = common.trips(spark, tables)
    keys = common.BUSINESS_COLUMNS + ["_source_file", "_landed_at"]
    orphans = silver.select(*keys).join(trips.select(*keys), [silver[k].eqNullSafe(trips[k]) for k in keys], "left_anti")
    assert orphans.count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_incremental_merge_equals_a_full_rebuild(spark, folder):
    tables = os.path.join(data_root(), folder)
    merged = medallion_jobs.silver_incremental_merge(spark, tables).select(*common.BUSINESS_COLUMNS, *NAMES)
    assert rows_of_spark(merged) == rows_of_sql(tables, _silver_sql())


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedup_keeps_one_row_per_combination(spark, folder):
    tables = os.path.join(data_root(), folder)
    out = trip_checks.dedup_business_rows(spark, tables)
    distinct = common.trips(spark, tables).select(*common.BUSINESS_COLUMNS).distinct().count()
    assert out.count() == distinct
    assert out.select(*common.BUSINESS_COLUMNS).distinct().count() == distinct


def _published(spark, tables):
    lines = spark.read.parquet(os.path.join(tables, "zone_csv_lines.parquet")).orderBy("line_no").collect()
    text = "\n".join(r.line for r in lines).lstrip("﻿")
    records = [r for r in csv.reader(io.StringIO(text))][1:]
    return {(int(r[0]), *[(c.rstrip("\r") or None) for c in r[1:]]) for r in records if r}


@pytest.mark.parametrize("folder", FOLDERS)
def test_revision_diff_and_refresh_against_plain_python(spark, folder):
    tables = os.path.join(data_root(), folder)
    new = _published(spark, tables)
    old = {tuple(r) for r in common.zones(spark, tables).select("LocationID", "Borough", "Zone", "service_zone").collect()}
    ids = {r[0] for r in old} | {r[0] for r in new}
    want = {}
    for i in ids:
        a = {r[1:] for r in old if r[0] == i}
        b = {r[1:] for r in new if r[0] == i}
        if a != b:
            want[i] = "added" if not a else "removed" if not b else "changed"
    got = {r.LocationID: r.change for r in zone_jobs.zone_lookup_revision_diff(spark, tables).collect()}
    assert got == want
    new_ids = {r[0] for r in new}
    refreshed = [tuple(r) for r in zone_jobs.zone_dimension_refresh(spark, tables).collect()]
    expected = [(*r, "new") for r in new] + [(*r, "stored") for r in old if r[0] not in new_ids]
    assert sorted(refreshed, key=str) == sorted(expected, key=str)


def test_schema_tracking_reports_the_drift(spark):
    tables = os.path.join(data_root(), "sf0.001")
    got = {tuple(r) for r in medallion_jobs.stream_schema_tracking(spark, tables).collect()}
    assert got == {("passenger_count", "bigint", "int", "narrower"), ("cbd_congestion_fee", None, "double", "added")}


def test_zone_lookup_load_rejects_nothing_in_the_published_revision(spark):
    tables = os.path.join(data_root(), "sf0.001")
    loaded = zone_jobs.zone_lookup_load(spark, tables)
    assert loaded.count() == loaded.select("LocationID").distinct().count()
    assert loaded.where(F.col("LocationID").isNull()).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_one_scan_gold_equals_the_four_separate_aggregates(spark, folder):
    from tripflow.jobs.gold_reports import silver_for_gold
    from tripflow.operators import gold

    silver = silver_for_gold(spark, os.path.join(data_root(), folder))
    parts = gold.split_gold_sets(gold.gold_grouping_sets(silver))
    separate = {
        "daily_summary": gold.daily_summary,
        "revenue_by_zone": gold.revenue_by_zone,
        "hourly_patterns": gold.hourly_patterns,
        "payment_type_breakdown": gold.payment_type_breakdown,
    }
    for name, make in separate.items():
        want = make(silver)
        assert parts[name].columns == want.columns
        assert sorted(parts[name].collect(), key=str) == sorted(want.collect(), key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_funnel_from_written_silver_equals_the_one_pass_funnel(spark, folder):
    from tripflow.operators import enrich, quality
    from tripflow.plans.silver import silver_trips

    tables = os.path.join(data_root(), folder)
    trips, zones = common.trips(spark, tables), common.zones(spark, tables)
    matches = enrich.zone_match_counts(zones)
    silver = silver_trips(trips, zones, 2024, 1)
    got = quality.funnel_from_silver(trips, silver, matches, 2024, 1).first()
    want = quality.quality_funnel(trips, 2024, 1, zone_matches=matches).first()
    assert got.asDict() == want.asDict()


def test_a_second_full_run_lands_and_ingests_nothing_and_gives_the_same_gold(spark, tmp_path):
    from tripflow.functions.schema import business_frame
    from tripflow.plans.medallion import run_medallion
    from tripflow.sources.tables import TableStore
    from tripflow.streaming import bronze

    tables = os.path.join(data_root(), "sf0.001")
    source, zones = business_frame(common.trips(spark, tables)), common.zones(spark, tables)
    root = str(tmp_path / "flow")
    store = TableStore(spark, f"{root}/tables", database="flow_rerun_check")
    run_medallion(spark, source, zones, root, 2024, 1, batch_id="0001", store=store)
    first = sorted(spark.table("flow_rerun_check.daily_summary").collect())
    bronze_rows = bronze.read_bronze(spark, f"{root}/bronze").count()
    run_medallion(spark, source, zones, root, 2024, 1, batch_id="0001", store=store)
    assert sorted(spark.table("flow_rerun_check.daily_summary").collect()) == first
    assert bronze.read_bronze(spark, f"{root}/bronze").count() == bronze_rows == source.count()


def test_an_empty_source_runs_the_whole_flow_to_empty_gold(spark, tmp_path):
    from tests.builders import trip, trips
    from tripflow.functions.schema import business_frame
    from tripflow.plans.medallion import run_medallion

    source = business_frame(trips(spark, trip())).limit(0)
    zones = common.zones(spark, os.path.join(data_root(), "sf0.001"))
    store = run_medallion(spark, source, zones, str(tmp_path / "flow"), 2024, 1)
    for name in ["silver", "daily_summary", "revenue_by_zone", "hourly_patterns", "payment_type_breakdown"]:
        assert store.read(name).count() == 0
