"""Landing by day, relanding, the table store and the zone CSV parser."""

import csv
import datetime as dt
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.builders import trip, trips
from tests.conftest import data_root
from tripflow.functions.schema import business_frame
from tripflow.jobs import zone_jobs
from tripflow.sources import landing, zone_csv
from tripflow.sources.tables import TableStore


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_land_by_day_round_trip_keeps_every_row(spark):
    src = business_frame(
        trips(
            spark,
            trip(VendorID=1),
            trip(VendorID=1),
            trip(VendorID=2, tpep_pickup_datetime=dt.datetime(2002, 1, 5, 3, 0)),
            trip(VendorID=3, tpep_pickup_datetime=None),
            trip(VendorID=4, tpep_pickup_datetime=dt.datetime(2024, 2, 1, 0, 0)),
        )
    )
    root = tempfile.mkdtemp(prefix="land-")
    path = landing.land_by_day(src, root, "0001")
    back = landing.read_landed(spark, root)
    assert "pickup_date" in back.columns and "batch" in back.columns
    assert _rows(back.drop("pickup_date", "batch")) == _rows(src)
    days = {r.pickup_date: r.row_count for r in landing.landed_day_counts(spark, root).collect()}
    assert days == {dt.date(2024, 1, 10): 2, dt.date(2002, 1, 5): 1, None: 1, dt.date(2024, 2, 1): 1}
    files = landing.landed_files(spark, root).collect()
    assert sum(f.row_count for f in files) == 5
    assert all(os.path.exists(f.file_path.removeprefix("file:")) for f in files)
    # the helper date lives only in the folder names, never inside the files
    one_file = next(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet"))
    assert "pickup_date" not in spark.read.parquet(one_file).columns


def test_landing_the_same_batch_twice_changes_nothing(spark):
    src = business_frame(trips(spark, trip(VendorID=1), trip(VendorID=2)))
    root = tempfile.mkdtemp(prefix="land-")
    landing.land_by_day(src, root, "0001")
    landing.land_by_day(src.union(src), root, "0001")
    assert landing.read_landed(spark, root).count() == 2


def test_two_batches_sharing_a_day_both_survive(spark):
    root = tempfile.mkdtemp(prefix="land-")
    landing.land_by_day(business_frame(trips(spark, trip(VendorID=1))), root, "0001")
    landing.land_by_day(business_frame(trips(spark, trip(VendorID=2))), root, "0002")
    assert landing.read_landed(spark, root).count() == 2


def test_reland_replaces_only_the_days_it_holds(spark):
    other_day = dt.datetime(2024, 1, 11, 9, 0)
    src = business_frame(trips(spark, trip(VendorID=1), trip(VendorID=2), trip(VendorID=3, tpep_pickup_datetime=other_day)))
    root = tempfile.mkdtemp(prefix="land-")
    landing.land_by_day(src, root, "0001")
    fix = business_frame(trips(spark, trip(VendorID=9)))
    landing.land_by_day(fix, root, "0001", replace=True)
    got = {(r.pickup_date, r.VendorID) for r in landing.read_landed(spark, root).collect()}
    assert got == {(dt.date(2024, 1, 10), 9), (dt.date(2024, 1, 11), 3)}


def test_table_store_keeps_old_contents_when_a_replacement_fails(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.write(spark.range(5), "t")
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.write(bad, "t")
    assert store.read("t").count() == 5
    assert store.write(spark.range(2), "t").count() == 2


def test_zone_csv_parses_quotes_blanks_and_missing_fields(spark):
    # made-up lookup lines: a byte-order mark, quoted commas, doubled quotes, a CR and an empty line
    lines = [
        "﻿LocationID,Borough,Zone,service_zone",
        '1,North,"Pier 1, East",Core',
        '2,South,"The ""Old"" Mill",',
        "3,N/A,NA, Yard \r",
        "",
    ]
    df = spark.createDataFrame(list(enumerate(lines, start=1)), "line_no bigint, line string")
    got = sorted(tuple(r) for r in zone_csv.parse_csv_lines(df).collect())
    assert got == [(1, "North", "Pier 1, East", "Core"), (2, "South", 'The "Old" Mill', None), (3, "N/A", "NA", " Yard ")]


def test_zone_csv_matches_a_plain_csv_reader_on_the_published_lines(spark):
    tables = os.path.join(data_root(), "odd")
    lines = spark.read.parquet(os.path.join(tables, "zone_csv_lines.parquet")).orderBy("line_no").collect()
    text = "\n".join(r.line for r in lines).lstrip("﻿")
    records = [r for r in csv.reader(io.StringIO(text))][1:]
    want = sorted((int(r[0]), *[(c.rstrip("\r") or None) for c in r[1:]]) for r in records if r)
    got = sorted(tuple(r) for r in zone_jobs.published_lookup(spark, tables).collect())
    assert got == want


def test_a_repeated_zone_id_is_rejected(spark):
    df = spark.createDataFrame([(1, "a", "x", "s"), (1, "b", "y", "s")], "LocationID int, Borough string, Zone string, service_zone string")
    with pytest.raises(ValueError):
        zone_csv.require_unique_ids(df)


def test_a_table_can_be_replaced_from_its_own_contents(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.write(spark.range(10), "t")
    store.write(store.read("t").where("id % 2 = 0"), "t")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 2, 4, 6, 8]


def test_zone_csv_round_trips_random_fields(spark):
    rng = __import__("random").Random(5)
    pieces = ["Harbor", " ", ",", '"', "N/A", "NA", "é", "Point", "x"]
    rows = []
    for i in range(1, 200):
        fields = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 4))) for _ in range(3)]
        rows.append((i, *fields))
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    writer.writerow(["LocationID", "Borough", "Zone", "service_zone"])
    writer.writerows(rows)
    lines = buf.getvalue().split("\n")
    df = spark.createDataFrame(list(enumerate(lines, start=1)), "line_no bigint, line string")
    got = sorted(tuple(r) for r in zone_csv.parse_csv_lines(df).collect())
    want = sorted((i, *[f if f != "" else None for f in fields]) for i, *fields in rows)
    assert got == want


def test_an_empty_partitioned_table_reads_empty_and_accepts_appends(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    empty = spark.range(0).withColumn("day", F.lit("2024-01-01"))
    assert store.write(empty, "t", partition_by=["day"]).count() == 0
    grown = store.append(spark.range(3).withColumn("day", F.lit("2024-01-02")), "t", partition_by=["day"])
    assert grown.count() == 3
    assert store.append(spark.range(2).withColumn("day", F.lit("2024-01-03")), "t", partition_by=["day"]).count() == 5
