"""Retries, late files and new processes must not lose rows (all values are made up)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import trip, trips
from tripflow.functions import measures
from tripflow.operators import anomaly, audit
from tripflow.functions.schema import business_frame
from tripflow.sources import landing
from tripflow.sources.files import Files
from tripflow.sources.tables import TableStore
from tripflow.streaming import bronze


def test_remains_of_a_killed_write_do_not_count_as_landed(spark, tmp_path):
    os.makedirs(tmp_path / "batch=0001" / "_temporary" / "0")
    rows = trips(spark, trip(), trip(fare_amount=11.0))
    landing.land_by_day(rows, str(tmp_path), "0001")
    assert landing.read_landed(spark, str(tmp_path)).count() == 2
    landing.land_by_day(rows.limit(1), str(tmp_path), "0001")
    assert landing.read_landed(spark, str(tmp_path)).count() == 2


def test_very_old_files_are_ingested(spark, tmp_path):
    rows = trips(spark, trip()).drop("_source_file", "_landed_at")
    for name, time in (("new", None), ("old", 0)):
        rows.coalesce(1).write.parquet(str(tmp_path / "in" / name))
        for part in (tmp_path / "in" / name).glob("*.parquet"):
            os.utime(part, None if time is None else (time, time))
    schema = rows.schema
    bronze.ingest_bronze(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint"), schema)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_large_amounts_stay_in_sums(spark):
    rows = spark.createDataFrame([(2e14,), (1.0,), (float("nan"),)], "x double")
    assert rows.agg(measures.dec_sum("x").alias("s")).select(measures.rounded_total("s").alias("s")).first()["s"] == 2e14 + 1


def test_another_store_can_append(spark, tmp_path):
    first = TableStore(spark, str(tmp_path))
    first.write(spark.range(3), "numbers")
    second = TableStore(spark, str(tmp_path), database=first.database)
    assert second.append(spark.range(2), "numbers").agg(F.count("*")).first()[0] == 5


def test_values_that_are_no_numbers_do_not_stop_the_fare_model(spark):
    nan = float("nan")
    rows = [trip(trip_distance=float(i), fare_amount=3.0 + 2 * i + i % 2) for i in range(1, 30)]
    scored = anomaly.score_fares(trips(spark, *rows, trip(trip_distance=nan), trip(fare_amount=nan))).collect()
    assert len(scored) == 31
    assert [(r.anomaly_score, r.is_anomaly) for r in scored if r.fare_amount != r.fare_amount] == [(None, True)]


def test_files_without_a_day_are_not_reported_as_landed_again(spark):
    rows = trips(spark, *[trip(_source_file=f"/landing/feed=000/batch=00{i}/taxi.parquet") for i in (1, 2)])
    assert audit.relanded_day_report(rows).count() == 0


class Killed(Exception):
    pass


def three_days(spark):
    days = [dict(tpep_pickup_datetime=dt.datetime(2024, 1, d, 8), tpep_dropoff_datetime=dt.datetime(2024, 1, d, 9)) for d in (10, 11, 12)]
    return business_frame(trips(spark, *[trip(VendorID=i, **day) for i, day in enumerate(days)]))


def ingested(spark, root, schema):
    bronze.ingest_bronze(spark, f"{root}/landing", f"{root}/bronze", f"{root}/checkpoint", schema, timeout_s=300)
    return sorted(r.VendorID for r in bronze.read_bronze(spark, f"{root}/bronze", schema).collect())


@pytest.mark.parametrize("step", range(5))
def test_bronze_between_a_killed_landing_and_its_retry_takes_each_row_once(spark, tmp_path, monkeypatch, step):
    source, root, steps = three_days(spark), str(tmp_path), []

    def stopped(name):
        original = getattr(Files, name)

        def run(*args):
            steps.append(name)
            if len(steps) == step + 1:
                raise Killed
            return original(*args)

        return run

    os.makedirs(f"{root}/landing")
    with monkeypatch.context() as patch:
        # The manifest is step 0, the three moves are steps 1 to 3, the end is step 4.
        for name in ("write_new", "move"):
            patch.setattr(Files, name, stopped(name))
        with pytest.raises(Killed):
            landing.land_by_day(source, f"{root}/landing", "0001")
    seen = ingested(spark, root, source.schema)
    assert seen == list(range(max(step - 1, 0)))
    landing.land_by_day(source, f"{root}/landing", "0001")
    assert ingested(spark, root, source.schema) == [0, 1, 2]
    assert landing.read_landed(spark, f"{root}/landing").count() == 3


def test_a_named_correction_lands_once(spark, tmp_path):
    source, root = three_days(spark), str(tmp_path / "landing")
    landing.land_by_day(source, root, "0001")
    fix = source.where("VendorID = 1").withColumn("tip_amount", F.lit(9.0))
    for _ in range(2):
        landing.land_by_day(fix, root, "0001", replace=True, delivery="tips")
        assert ingested(spark, str(tmp_path), source.schema) == [0, 1, 2]
    assert sorted((r.VendorID, r.tip_amount) for r in landing.read_landed(spark, root).collect()) == [(0, 2.0), (1, 9.0), (2, 2.0)]


def test_restart_reads_only_pending_files(spark, tmp_path):
    root, source = str(tmp_path), three_days(spark)
    landing.land_by_day(source, f"{root}/landing", "0001")
    args = (spark, f"{root}/landing", f"{root}/bronze", f"{root}/commits", source.schema)
    assert bronze.ingest_pending_files(*args, files_per_batch=2).count() == 3
    assert bronze.read_commit_log(spark, f"{root}/commits").groupBy("batch_id").count().count() == 2
    # A committed file is damaged; nobody needs it any more.
    damaged = next((tmp_path / "landing" / "batch=0001").glob("*/*.parquet"))
    damaged.write_bytes(b"made up")
    assert bronze.ingest_pending_files(*args).count() == 0
    landing.land_by_day(source.limit(1), f"{root}/landing", "odd [1] {2}")
    assert bronze.ingest_pending_files(*args).count() == 1


def test_restart_with_nothing_pending_and_no_bronze_is_empty(spark, tmp_path):
    os.makedirs(tmp_path / "landing")
    schema = three_days(spark).schema
    found = bronze.ingest_pending_files(spark, str(tmp_path / "landing"), str(tmp_path / "bronze"), str(tmp_path / "commits"), schema)
    assert found.count() == 0 and found.columns == [*schema.names, "_source_file", "_ingested_at"]
