"""Table versions, change feeds, replaced deliveries, quarantine, forecasts and per-file counts (all values are made up)."""

import datetime as dt
import os
import subprocess
import sys
from collections import Counter

from pyspark.sql import functions as F

from tests.builders import trip, trips, zones
from tripflow.functions.schema import business_frame
from tripflow.jobs import approx_reports, common, history_jobs, medallion_jobs
from tripflow.operators import forecast, quality
from tripflow.operators import zones as Z
from tripflow.plans import incremental, medallion
from tripflow.sources.tables import UTC, TableStore
from tripflow.streaming import silver_stream


def day(n):
    return dt.datetime(2024, 1, n, tzinfo=UTC)


def test_clean_up_removes_only_versions_replaced_long_ago(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for n in (1, 5, 9):
        store.write(spark.range(n), "numbers", at=day(n))
    assert [v.number for v in store.clean_up("numbers", dt.timedelta(days=2), day(10))] == [1]
    assert store.clean_up("numbers", dt.timedelta(days=2), day(10)) == []
    assert [os.path.exists(v.path) for v in store.versions("numbers")] == [False, True, True]
    assert store.read("numbers").count() == 9
    assert store.clean_up("numbers", dt.timedelta(0), day(30))[0].number == 2
    assert store.read("numbers").count() == 9


def test_a_store_that_knows_only_the_folder_reads_current_tables_and_keeps_their_data(spark, tmp_path):
    TableStore(spark, str(tmp_path)).write(spark.range(3), "numbers", at=day(1))
    other = TableStore(spark, str(tmp_path))
    assert other.exists("numbers") and other.read("numbers").count() == 3
    other.write(spark.range(4), "numbers", at=day(2))
    # The first version is another run's own.
    assert other.clean_up("numbers", dt.timedelta(0), day(9)) == []
    assert other.read_version(other.versions("numbers")[0]).count() == 3


def test_version_before_and_changes_make_version_after(spark):
    schema = "a int, b string"
    before = [(1, "x"), (1, "x"), (1, "x"), (2, None), (3, "Y"), (4, "same")]
    after = [(1, "x"), (2, None), (2, None), (3, "y"), (4, "same")]
    feed = incremental.change_feed(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    changes = {kind: Counter((r.a, r.b) for r in feed if r.change == kind) for kind in ("delete", "insert")}
    assert changes == {"delete": Counter({(1, "x"): 2, (3, "Y"): 1}), "insert": Counter({(2, None): 1, (3, "y"): 1})}


def test_silver_changes_lead_from_the_first_to_the_second_version(spark, odd):
    rows = lambda df: Counter(map(str, df.collect()))
    feed = history_jobs.silver_change_feed(spark, odd)
    delete, insert = (rows(feed.where(F.col("change") == kind).drop("change")) for kind in ("delete", "insert"))
    assert not delete & insert
    from tripflow.jobs.zone_jobs import published_lookup
    from tripflow.plans.silver import silver_business

    taken = common.trips(spark, odd)
    before = rows(silver_business(taken.where("_landed_at < timestamp'2024-01-21T00:00:00Z'"), common.zones(spark, odd), 2024, 1))
    after = rows(silver_business(taken, published_lookup(spark, odd), 2024, 1))
    assert before - delete + insert == after and not delete - before


def test_quarantine_tells_all_reasons_and_keeps_copies(spark):
    rows = trips(
        spark,
        trip(VendorID=1),
        trip(VendorID=2, passenger_count=None, fare_amount=-1.0),
        trip(VendorID=2, passenger_count=None, fare_amount=-1.0),
        trip(VendorID=3, tpep_pickup_datetime=None, trip_distance=float("nan")),
    )
    got = sorted((r.VendorID, r.reasons) for r in rows.withColumn("reasons", quality.rejection_reasons(2024, 1)).collect())
    assert got == [(1, []), (2, ["fare", "passengers"]), (2, ["fare", "passengers"]), (3, ["month", "dropoff"])]


def test_forecast_beats_last_week_and_ignores_later_trips(spark, sf001):
    known = quality.clean_business_trips(common.trips(spark, sf001), 2024, 1)
    found = approx_reports.zone_demand_forecast(spark, sf001)
    errors = forecast.squared_errors(found, known).first()
    assert errors.forecast_error <= 0.75 * errors.naive_error
    start = approx_reports.FORECAST_START
    earlier = known.where(F.col("tpep_pickup_datetime") < F.lit(start).cast("timestamp_ntz"))
    again = forecast.forecast_demand(earlier, approx_reports.KNOWN_SINCE, start)
    assert sorted(map(str, again.collect())) == sorted(map(str, found.collect()))
    zone_count = earlier.where("PULocationID is not null").select("PULocationID").distinct().count()
    assert found.count() == zone_count * 168 and found.where("forecast_trips is null or forecast_trips < 0").count() == 0


def test_counts_by_file_survive_restarts_and_add_up(spark, tmp_path):
    landing, schema = str(tmp_path / "landing"), business_frame(trips(spark, trip())).schema
    deliveries = {
        "a": [trip(VendorID=1), trip(VendorID=1), trip(VendorID=2, passenger_count=0)],
        "b": [trip(VendorID=1), trip(VendorID=3), trip(VendorID=4, tpep_pickup_datetime=None)],
        "c": [trip(VendorID=3), trip(VendorID=5)],
    }
    want = {"a": (3, 0, 1, 1, 1), "b": (3, 1, 0, 1, 1), "c": (2, 0, 0, 1, 1)}
    for n, (name, rows) in enumerate(deliveries.items()):
        business_frame(trips(spark, *rows)).coalesce(1).write.parquet(f"{landing}/{name}")
        for part in (tmp_path / "landing" / name).glob("*.parquet"):
            os.utime(part, (1_700_000_000 + n, 1_700_000_000 + n))
        if name == "a":
            continue  # the first run finds two files, the second one more
        counts = silver_stream.stream_quality_counts_by_file(spark, landing, schema, str(tmp_path / "quality"), 2024, 1, max_files_per_trigger=1, timeout_s=300)
        got = {r._source_file.split("/")[-2]: tuple(r)[1:] for r in counts.collect()}
        assert got == {k: v for k, v in want.items() if k <= name}


def test_windows_do_not_depend_on_files_per_micro_batch(spark, tmp_path):
    landing, schema, hour = str(tmp_path / "landing"), business_frame(trips(spark, trip())).schema, lambda d, h: dt.datetime(2024, 1, d, h, 30)
    for n, pickups in enumerate([[hour(1, 5)], [hour(1, 8), hour(2, 1)], [hour(1, 5), hour(2, 2), None], [hour(1, 23)]]):
        business_frame(trips(spark, *[trip(tpep_pickup_datetime=p) for p in pickups])).coalesce(1).write.parquet(f"{landing}/{n}")
        for part in (tmp_path / "landing" / str(n)).glob("*.parquet"):
            os.utime(part, (1_700_000_000 + n, 1_700_000_000 + n))
    for per_batch in (1, 3, None):
        work = f"{tmp_path}/{per_batch}"
        found = silver_stream.stream_hourly_windows(spark, landing, schema, f"{work}/counts", f"{work}/checkpoint", max_files_per_trigger=per_batch, timeout_s=300)
        got = {(r.window_start.day, r.window_start.hour): (r.trip_count, r.late_rows) for r in found.collect()}
        assert got == {(1, 5): (1, 1), (1, 8): (1, 0), (2, 1): (1, 0), (2, 2): (1, 0), (1, 23): (1, 0)}


STAGE = """
import sys
from pyspark.sql import SparkSession
from tripflow.plans import medallion
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
root, stage = sys.argv[1:]
if stage == "land":
    medallion.land_stage(spark.read.parquet(f"{root}/source"), root)
elif stage == "bronze":
    medallion.bronze_stage(spark, root)
"""


def test_stages_in_processes_of_their_own_share_stored_state(spark, tmp_path):
    root = str(tmp_path)
    business_frame(trips(spark, trip(VendorID=1), trip(VendorID=1), trip(VendorID=2))).write.parquet(f"{root}/source")
    for stage in ("land", "bronze"):
        subprocess.run([sys.executable, "-c", STAGE, root, stage], check=True, timeout=300, env={**os.environ, "PYTHONPATH": os.getcwd()})
    lookup = zones(spark, [(1, "A", "a", "x"), (2, "B", "b", "y")])
    assert medallion.silver_stage(spark, root, lookup, 2024, 1)["silver_rows"] == 2
    medallion.gold_stage(spark, root)
    gold = {(r.table_name, r.group_1): r.trip_count for r in medallion_jobs.gold_rows(TableStore(spark, f"{root}/tables")).collect()}
    assert gold == {("daily_summary", "2024-01-10"): 2, ("revenue_by_zone", "A"): 2, ("hourly_patterns", "8"): 2, ("payment_type_breakdown", "Credit card"): 2}


def test_trips_count_under_the_names_in_force_at_their_pickup(spark):
    lookup = "LocationID int, Borough string, Zone string, service_zone string"
    old = spark.createDataFrame([(1, "East", "Mill", None), (2, "East", "Quay", None), (3, "West", "Gone", None), (2, "East", "Quay", None)], lookup)
    new = spark.createDataFrame([(1, "East", "Mill", None), (2, "East", "Harbour", None), (4, "West", "Park", None)], lookup)
    when = dt.datetime(2024, 1, 16)
    history = Z.lookup_history(old, new, F.lit("2024-01-16").cast("timestamp_ntz"))
    # The last trip of zone 2 under its old name, then the first under its new one.
    times = [(2, when - dt.timedelta(microseconds=1)), (2, when), (2, when), (1, when), (4, when - dt.timedelta(days=1)), (None, when)]
    began = spark.createDataFrame(times, "PULocationID int, tpep_pickup_datetime timestamp_ntz")
    found = {(r.LocationID, r.Zone): (r.valid_from, r.valid_to, r.trip_count) for r in Z.count_trips_in_force(began, history).collect()}
    assert found == {
        (1, "Mill"): (None, None, 1), (2, "Quay"): (None, when, 1), (2, "Harbour"): (when, None, 2),
        (3, "Gone"): (None, None, 0), (4, "Park"): (when, None, 0),
    }
