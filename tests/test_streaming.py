"""Bronze ingestion and streaming Silver scenarios over small landing folders."""

import datetime as dt
import glob
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tests.builders import trip, trips, zones
from tripflow import session
from tripflow.functions.schema import business_frame
from tripflow.operators import gold
from tripflow.plans.silver import silver_business
from tripflow.sources.tables import TableStore
from tripflow.streaming import bronze, silver_stream


def _land(spark, df, landing, name, mtime=None):
    path = os.path.join(landing, name)
    df.coalesce(1).write.parquet(path)
    if mtime is not None:
        for f in glob.glob(os.path.join(path, "*.parquet")):
            os.utime(f, (mtime, mtime))
    return path


def _run(spark, root, landing, schema, **kw):
    return bronze.ingest_bronze(spark, landing, f"{root}/bronze", f"{root}/cp", schema, timeout_s=300, **kw)


def test_reruns_ingest_only_new_files(spark):
    root = tempfile.mkdtemp(prefix="bronze-")
    landing = f"{root}/landing"
    first = business_frame(trips(spark, trip(VendorID=1), trip(VendorID=1)))
    _land(spark, first, landing, "a")
    schema, drift = bronze.track_schema(spark, f"{root}/schema", bronze.batch_schema(spark, landing))
    assert drift == []
    _run(spark, root, landing, schema)
    assert bronze.read_bronze(spark, f"{root}/bronze").count() == 2
    _run(spark, root, landing, schema)
    assert bronze.read_bronze(spark, f"{root}/bronze").count() == 2
    _land(spark, business_frame(trips(spark, trip(VendorID=2))), landing, "b")
    _run(spark, root, landing, schema)
    out = bronze.read_bronze(spark, f"{root}/bronze")
    assert out.count() == 3
    assert out.where(F.col("_ingested_at").isNull() | F.col("_source_file").isNull()).count() == 0
    assert out.select("_source_file").distinct().count() == 2


def test_an_old_file_arriving_late_is_still_ingested(spark):
    root = tempfile.mkdtemp(prefix="bronze-")
    landing = f"{root}/landing"
    now = time.time()
    _land(spark, business_frame(trips(spark, trip(VendorID=1))), landing, "new", mtime=now)
    schema, _ = bronze.track_schema(spark, f"{root}/schema", bronze.batch_schema(spark, landing))
    _run(spark, root, landing, schema)
    _land(spark, business_frame(trips(spark, trip(VendorID=2))), landing, "old", mtime=now - 30 * 86400)
    _run(spark, root, landing, schema)
    assert bronze.read_bronze(spark, f"{root}/bronze").count() == 2


def test_lineage_root_renames_the_recorded_paths(spark):
    root = tempfile.mkdtemp(prefix="bronze-")
    landing = f"{root}/landing"
    _land(spark, business_frame(trips(spark, trip())), landing, "feed=7")
    schema, _ = bronze.track_schema(spark, f"{root}/schema", bronze.batch_schema(spark, landing))
    _run(spark, root, landing, schema, lineage_root="/mnt/landing")
    path = bronze.read_bronze(spark, f"{root}/bronze").first()["_source_file"]
    assert path.startswith("/mnt/landing/feed=7/part-") and path.endswith(".parquet")


def test_schema_drift_widens_and_refuses_other_changes(spark):
    root = tempfile.mkdtemp(prefix="bronze-")
    landing = f"{root}/landing"
    base = business_frame(trips(spark, trip(VendorID=1)))
    _land(spark, base, landing, "a")
    schema, _ = bronze.track_schema(spark, f"{root}/schema", bronze.batch_schema(spark, landing))
    _run(spark, root, landing, schema)
    later = base.withColumn("passenger_count", F.col("passenger_count").cast("int")).withColumn("cbd_fee", F.lit(0.75))
    later = later.withColumnRenamed("Airport_fee", "airport_fee").withColumn("VendorID", F.lit(2))
    staged = _land(spark, later, f"{root}/incoming", "b")
    widened, drift = bronze.track_schema(spark, f"{root}/schema", bronze.batch_schema(spark, staged))
    changes = {(c, ch) for c, _, _, ch in drift}
    assert changes == {("passenger_count", "narrower"), ("cbd_fee", "added")}
    assert widened.fieldNames()[-1] == "cbd_fee"
    assert dict((f.name, f.dataType.simpleString()) for f in widened.fields)["passenger_count"] == "bigint"
    _land(spark, later, landing, "b")
    _run(spark, root, landing, widened)
    out = bronze.read_bronze(spark, f"{root}/bronze")
    got = {(r.VendorID, r.cbd_fee, r.Airport_fee, r.passenger_count) for r in out.collect()}
    assert got == {(1, None, 0.0, 1), (2, 0.75, 0.0, 1)}
    conflict = base.withColumn("passenger_count", F.col("passenger_count").cast("double"))
    bad = _land(spark, conflict, f"{root}/incoming", "c")
    with pytest.raises(ValueError):
        bronze.track_schema(spark, f"{root}/schema", bronze.batch_schema(spark, bad))
    assert bronze.stored_schema(spark, f"{root}/schema") == widened


def test_a_run_killed_mid_batch_lands_every_row_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="bronze-")
    landing = f"{root}/landing"
    for i in range(6):
        _land(spark, business_frame(trips(spark, *[trip(VendorID=i, tip_amount=float(j)) for j in range(5)])), landing, f"f{i}", mtime=1_700_000_000 + i)
    schema, _ = bronze.track_schema(spark, f"{root}/schema", bronze.batch_schema(spark, landing))
    victim = glob.glob(os.path.join(landing, "f3", "*.parquet"))[0]
    original = open(victim, "rb").read()
    # made-up corruption standing in for a failed read halfway through a micro-batch
    with open(victim, "wb") as fh:
        fh.write(b"not parquet")
    os.utime(victim, (1_700_000_003, 1_700_000_003))
    with pytest.raises(Exception):
        _run(spark, root, landing, schema, max_files_per_trigger=2)
    with open(victim, "wb") as fh:
        fh.write(original)
    os.utime(victim, (1_700_000_003, 1_700_000_003))
    _run(spark, root, landing, schema, max_files_per_trigger=2)
    out = bronze.read_bronze(spark, f"{root}/bronze")
    assert out.count() == 30
    assert out.groupBy("VendorID").count().where("count != 5").count() == 0


def test_catch_up_from_a_commit_log_appends_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="bronze-")
    landing = f"{root}/landing"
    for i in range(3):
        _land(spark, business_frame(trips(spark, trip(VendorID=i))), landing, f"f{i}")
    schema = bronze.batch_schema(spark, landing)
    files = sorted(glob.glob(os.path.join(landing, "f0", "*.parquet")))
    earlier = spark.createDataFrame(
        [(f"/x{f[len(landing):]}", 0, dt.datetime(2024, 1, 1)) for f in files] + [("/x/gone.parquet", 0, dt.datetime(2024, 1, 1))],
        bronze.COMMIT_LOG_SCHEMA,
    )
    args = (spark, landing, f"{root}/bronze", f"{root}/commits", schema)
    first = bronze.ingest_pending_files(*args, committed=earlier, lineage_root="/x")
    assert sorted(r.VendorID for r in first.collect()) == [1, 2]
    again = bronze.ingest_pending_files(*args, committed=earlier, lineage_root="/x")
    assert again.count() == 0


def test_streaming_summary_and_dedup_match_the_batch_result(spark):
    root = tempfile.mkdtemp(prefix="silver-")
    landing = f"{root}/landing"
    rows_a = [trip(VendorID=1), trip(VendorID=2, PULocationID=7), trip(VendorID=3, passenger_count=0)]
    rows_b = [trip(VendorID=1), trip(VendorID=4, tpep_pickup_datetime=dt.datetime(2024, 1, 12, 7, 0), tpep_dropoff_datetime=dt.datetime(2024, 1, 12, 7, 30))]
    _land(spark, business_frame(trips(spark, *rows_a)), landing, "a", mtime=1_700_000_000)
    z = zones(spark, [(1, "A", "a", "x"), (2, "B", "b", "y"), (7, "C", "c1", "x"), (7, "C", "c2", "x")])
    schema = bronze.batch_schema(spark, landing)
    store = TableStore(spark, f"{root}/tables")
    args = (spark, landing, schema, z, store, f"{root}/cp_sum", 2024, 1)
    silver_stream.stream_daily_summary(*args, timeout_s=300)
    dedup_args = (spark, landing, schema, z, f"{root}/silver", f"{root}/cp_silver", 2024, 1)
    silver_stream.stream_dedup_to_silver(*dedup_args, timeout_s=300)
    _land(spark, business_frame(trips(spark, *rows_b)), landing, "b", mtime=1_700_000_100)
    streamed = silver_stream.stream_daily_summary(*args, timeout_s=300)
    batch = gold.daily_summary(silver_business(trips(spark, *rows_a, *rows_b), z, 2024, 1))
    assert sorted(streamed.collect()) == sorted(batch.collect())
    silver = silver_stream.stream_dedup_to_silver(*dedup_args, timeout_s=300)
    assert sorted(r.VendorID for r in silver.collect()) == [1, 2, 2, 4]
    assert silver.where(F.col("VendorID") == 1).first()["_source_file"].split("/")[-2] == "a"


def test_relanded_batches_reach_bronze_and_silver_drops_exact_copies(spark):
    from tripflow.operators import quality
    from tripflow.sources import landing

    root = tempfile.mkdtemp(prefix="reland-")
    land = f"{root}/landing"
    source = business_frame(trips(spark, trip(VendorID=1), trip(VendorID=2), trip(VendorID=3, tpep_pickup_datetime=dt.datetime(2024, 1, 12, 9, 0), tpep_dropoff_datetime=dt.datetime(2024, 1, 12, 9, 30))))
    batch = landing.land_by_day(source, land, "0001")
    schema, _ = bronze.track_schema(spark, f"{root}/schema", bronze.batch_schema(spark, batch))
    _run(spark, root, land, schema)
    landing.land_by_day(source, land, "0001")
    _run(spark, root, land, schema)
    assert bronze.read_bronze(spark, f"{root}/bronze", schema).count() == 3
    day = business_frame(trips(spark, trip(VendorID=1), trip(VendorID=2, tip_amount=5.0)))
    landing.land_by_day(day, land, "0001", replace=True)
    _run(spark, root, land, schema)
    rows = bronze.read_bronze(spark, f"{root}/bronze", schema)
    assert rows.count() == 5
    silver = quality.clean_business_trips(rows, 2024, 1)
    assert sorted((r.VendorID, r.tip_amount) for r in silver.collect()) == [(1, 2.0), (2, 2.0), (2, 5.0), (3, 2.0)]


def test_lineage_keeps_blanks_percent_and_plus_in_file_names(spark):
    root = tempfile.mkdtemp(prefix="bronze-")
    landing = f"{root}/landing"
    _land(spark, business_frame(trips(spark, trip())), landing, "day 1+2%x")
    schema = bronze.batch_schema(spark, landing)
    _run(spark, root, landing, schema, lineage_root="/mnt/landing")
    path = bronze.read_bronze(spark, f"{root}/bronze", schema).first()["_source_file"]
    assert path.startswith("/mnt/landing/day 1+2%x/part-")
    assert os.path.exists(os.path.join(landing, path[len("/mnt/landing/"):]))


def test_streams_over_an_empty_landing_folder_publish_empty_results(spark):
    root = tempfile.mkdtemp(prefix="empty-")
    landing = f"{root}/landing"
    os.makedirs(landing)
    schema = business_frame(trips(spark, trip())).schema
    store = TableStore(spark, f"{root}/tables")
    z = zones(spark, [(1, "A", "a", "x")])
    summary = silver_stream.stream_daily_summary(spark, landing, schema, z, store, f"{root}/cp1", 2024, 1, timeout_s=300)
    assert summary.count() == 0 and summary.columns[0] == "trip_date"
    counts = silver_stream.stream_quality_counts(spark, landing, schema, store, f"{root}/cp2", 2024, 1, timeout_s=300)
    assert tuple(counts.first()) == (0, 0, 0, 0, 0)
    assert silver_stream.stream_pickup_day_counts(spark, landing, schema, store, f"{root}/cp3", timeout_s=300).count() == 0


def test_the_named_bronze_table_ignores_files_of_uncommitted_batches(spark):
    import shutil

    root = tempfile.mkdtemp(prefix="bronze-")
    landing = f"{root}/landing"
    _land(spark, business_frame(trips(spark, trip(VendorID=1), trip(VendorID=2))), landing, "a")
    schema = bronze.batch_schema(spark, landing)
    _run(spark, root, landing, schema)
    # a made-up leftover file of a micro-batch that never committed
    written = glob.glob(f"{root}/bronze/*.parquet")[0]
    shutil.copy(written, f"{root}/bronze/part-99999-leftover.snappy.parquet")
    store = TableStore(spark, f"{root}/tables")
    assert store.register("bronze", f"{root}/bronze").count() == 2
    assert bronze.read_bronze(spark, f"{root}/bronze", schema).count() == 2


def test_many_landed_files_are_listed_in_few_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "LISTING_TASKS", 4)
    root = tempfile.mkdtemp(prefix="bronze-")
    landing = f"{root}/landing"
    rows = business_frame(trips(spark, *[trip(VendorID=i) for i in range(40)]))
    rows.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(landing)
    query = _run(spark, root, landing, rows.schema)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(j).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) < 40
    assert bronze.read_bronze(spark, f"{root}/bronze", rows.schema).count() == 40


def test_many_small_files_are_read_in_one_task(spark):
    key = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(key)
    with session.small_files(spark):
        assert int(spark.conf.get(key)) * 400 < 128 * 1024 * 1024
    assert spark.conf.get(key) == before


def test_lineage_paths_begin_below_the_landing_folder(spark):
    paths = {
        "file:///a/b/x%20y+z.parquet": "/src/b/x y+z.parquet",
        "hdfs://a/a/b.parquet": "/src/b.parquet",
        "file:/a/b.parquet": "/src/b.parquet",
        "hdfs://a/other/b.parquet": "/src",
    }
    rows = spark.createDataFrame([(p,) for p in paths], "p string")
    for root in ("/a", "hdfs://host:8020/a/"):
        assert {r[0]: r[1] for r in rows.select("p", bronze.lineage_path(F.col("p"), root, "/src")).collect()} == paths


def test_catching_up_lists_the_landed_files_once(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="bronze-")
    landing = f"{root}/landing"
    rows = business_frame(trips(spark, *[trip(VendorID=i) for i in range(3)]))
    rows.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(landing)
    listed, list_files = spark.sparkContext.accumulator(0), bronze.list_files

    @F.udf
    def counted(path):
        listed.add(1)
        return path

    monkeypatch.setattr(bronze, "list_files", lambda *args: list_files(*args).withColumn("stored_at", counted("stored_at")))
    appended = bronze.ingest_pending_files(spark, landing, f"{root}/bronze", f"{root}/commits", rows.schema, files_per_batch=1)
    assert appended.count() == 3 and listed.value == 3
    assert sorted(r.batch_id for r in bronze.read_commit_log(spark, f"{root}/commits").collect()) == [0, 1, 2]


def test_deduplicating_streams_take_a_backlog_at_once_and_keep_no_state_in_memory(spark, monkeypatch):
    monkeypatch.setattr(bronze, "MAX_FILES_PER_TRIGGER", 1)
    root = tempfile.mkdtemp(prefix="silver-")
    landing = f"{root}/landing"
    for i in range(3):
        _land(spark, business_frame(trips(spark, trip(VendorID=i), trip(VendorID=9))), landing, f"f{i}", mtime=1_700_000_000 + i)
    schema, store = bronze.batch_schema(spark, landing), TableStore(spark, f"{root}/tables")
    z = zones(spark, [(1, "A", "a", "x")])
    counts = silver_stream.stream_quality_counts(spark, landing, schema, store, f"{root}/counts", 2024, 1, timeout_s=300)
    assert tuple(counts.first()) == (6, 0, 0, 2, 4)
    summary = silver_stream.stream_daily_summary(spark, landing, schema, z, store, f"{root}/summary", 2024, 1, timeout_s=300)
    assert [r.trip_count for r in summary.collect()] == [4]
    silver = silver_stream.stream_dedup_to_silver(spark, landing, schema, z, f"{root}/silver", f"{root}/progress", 2024, 1, timeout_s=300)
    assert silver.count() == 4
    assert not glob.glob(f"{root}/**/state", recursive=True)
    assert {os.path.basename(p) for p in glob.glob(f"{root}/**/_batch=*", recursive=True)} == {"_batch=0"}


def test_deduplicating_streams_shuffle_a_batch_once_and_write_it_by_day(spark):
    rows = trips(spark, trip(VendorID=1), trip(VendorID=1), trip(VendorID=2)).withColumn("_file_time", F.current_timestamp())
    first = silver_stream._not_seen(rows, "", 0, business_frame(rows).columns)
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and f"hashpartitioning({silver_stream.DATE_PARTITION}" in plan
    assert first.count() == 2
    written = tempfile.mkdtemp(prefix="silver-")
    silver_stream._store_batch(first, written, 0)
    assert len(glob.glob(f"{written}/*/*/*.parquet")) == 1


def test_pickup_day_counts_go_on_after_a_restart_without_operator_state(spark):
    root = tempfile.mkdtemp(prefix="counts-")
    landing, store = f"{root}/landing", TableStore(spark, f"{root}/tables")
    found = []
    for i in range(2):
        _land(spark, business_frame(trips(spark, trip(VendorID=i), trip(VendorID=9))), landing, f"f{i}")
        schema = bronze.batch_schema(spark, landing)
        found.append(silver_stream.stream_pickup_day_counts(spark, landing, schema, store, f"{root}/cp", timeout_s=300).first().row_count)
    assert found == [2, 4]
    assert not glob.glob(f"{root}/**/state", recursive=True)


def test_lists_of_small_files_leave_out_where_they_lie(spark):
    key = "spark.sql.sources.ignoreDataLocality"
    before = spark.conf.get(key)
    with session.small_files(spark):
        assert spark.conf.get(key) == "true"
    assert spark.conf.get(key) == before
