"""Landing audits: per-file facts recovered from row lineage.

All of them aggregate the trip rows by ``_source_file`` (and, where copies
matter, by business columns first), so the work is one or two hash shuffles of
pre-aggregated rows and never gathers a file's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import columns as C
from tripflow.functions import paths as P
from tripflow.functions import time_parts as TP
from tripflow.operators.enrich import fits_broadcast

# Largest per-file table (in files) that is broadcast back onto the trip rows.
MAX_BROADCAST_FILES = 200_000


def _keys(df: DataFrame):
    return [F.col(f"`{c}`") for c in C.business_columns(df.columns)]


def landing_inventory(trips: DataFrame) -> DataFrame:
    """Per landing file: the day in its name, its batch, its rows and when it landed."""
    files = trips.groupBy(C.SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("row_count"), F.max(C.LANDED_AT).alias("landed_at")
    )
    return files.select(
        C.SOURCE_FILE,
        P.file_date(C.SOURCE_FILE).alias("pickup_date"),
        P.batch_of(C.SOURCE_FILE).alias("batch"),
        "row_count",
        "landed_at",
    )


def late_file_report(trips: DataFrame, max_days: int = 2) -> DataFrame:
    """Files that landed more than ``max_days`` after the day they hold (UTC landing date)."""
    inv = landing_inventory(trips)
    lateness = F.datediff(TP.utc_date(F.col("landed_at")), F.col("pickup_date")).cast("int")
    return inv.select(
        C.SOURCE_FILE,
        F.col("pickup_date").alias("file_date"),
        "landed_at",
        lateness.alias("lateness_days"),
        F.col("row_count").alias("rows"),
    ).where(F.col("file_date").isNotNull() & (F.col("lateness_days") > F.lit(max_days)))


def lineage_file_day_check(trips: DataFrame) -> DataFrame:
    """Per file: rows whose pickup date differs from the day in the file's name."""
    fdate = P.file_date(C.SOURCE_FILE)
    return trips.groupBy(C.SOURCE_FILE).agg(
        F.first(fdate).alias("file_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.coalesce(TP.pickup_date() == fdate, F.lit(False))).alias("misfiled_rows"),
    )


def relanded_day_report(trips: DataFrame) -> DataFrame:
    """Days whose files carry two or more batches, with their rows and distinct rows.

    Rows collapse to one per file before batches and files are counted per day. Files
    without a day in their name belong to none and are left out.
    """
    files = trips.groupBy(C.SOURCE_FILE).agg(F.count(F.lit(1)).alias("_rows"))
    name = F.substring_index(C.SOURCE_FILE, "/", -1)  # tells the day, and is quick to take from every row
    # Asking for the count has Spark parse a path once for each file, not for each row.
    day = F.when(F.col("_rows") > 0, P.file_date(C.SOURCE_FILE))
    per_file = files.select(day.alias("_day"), name.alias("_name"), P.batch_of(C.SOURCE_FILE).alias("_batch"), "_rows").where("_day is not null")
    days = (
        per_file.groupBy("_day")
        .agg(
            F.count_distinct("_batch").alias("batch_count"),
            F.count(F.lit(1)).alias("file_count"),
            F.sum("_rows").alias("rows"),
        )
        .where(F.col("batch_count") >= 2)
    )
    # The names of files are sent to the rows, so a day's rows stay on many tasks, which deal
    # them out by all columns before copies are dropped.
    names = per_file.join(F.broadcast(days.select("_day")), "_day").select("_name", "_day").distinct()
    rows = trips.select(name.alias("_name"), *_keys(trips)).join(F.broadcast(names), "_name").select("_day", *_keys(trips))
    distinct = rows.repartition("_day", *_keys(trips)).distinct().groupBy("_day").agg(F.count(F.lit(1)).alias("distinct_rows"))
    out = days.join(distinct, "_day", "left")
    return out.select(
        F.col("_day").alias("pickup_date"),
        "batch_count",
        "file_count",
        "rows",
        F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
    )


def duplicate_copy_audit(trips: DataFrame) -> DataFrame:
    """Per file: copies within the file, and rows also found in another file.

    Rows are first counted per (business columns, file), map-side, so however
    many copies a row has, it leaves at most one row per file. A window over the
    business columns then counts the files sharing each row; its partitions are
    bounded by the number of files, not by the number of copies.
    """
    keys = _keys(trips)
    names = C.business_columns(trips.columns)
    per_file = trips.groupBy(*keys, F.col(C.SOURCE_FILE)).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*[F.col(f"`{c}`") for c in names])
    shared = per_file.withColumn("_files", F.count(F.lit(1)).over(w))
    return shared.groupBy(C.SOURCE_FILE).agg(
        F.sum("_n").alias("rows"),
        F.sum(F.col("_n") - 1).alias("same_file_copies"),
        F.sum(F.when(F.col("_files") > 1, F.col("_n")).otherwise(0)).alias("cross_file_rows"),
    )


TRIP_IDENTITY = [
    "VendorID", C.PICKUP, C.DROPOFF, C.PU_ID, C.DO_ID, C.DISTANCE, C.FARE, C.PAYMENT,
]


def trip_correction_versions(trips: DataFrame, identity: list[str] | None = None) -> DataFrame:
    """Trips delivered in two or more versions, with their version and file counts.

    Rows collapse first to one per (version, file); versions and files per trip are
    then counted by two aggregates over that shared result and joined per trip.
    Every step pre-aggregates map-side, and no row is duplicated the way two
    distinct counts in one aggregate would.
    """
    identity = TRIP_IDENTITY if identity is None else identity
    names = C.business_columns(trips.columns)
    version_cols = [F.col(f"`{c}`") for c in names]
    per_version_file = trips.groupBy(*version_cols, F.col(C.SOURCE_FILE)).agg(F.count(F.lit(1)).alias("_n"))
    versions = (
        per_version_file.groupBy(*version_cols)
        .agg(F.count(F.lit(1)).alias("_files_of_version"))
        .groupBy(*identity)
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )
    files = per_version_file.select(*identity, C.SOURCE_FILE).distinct().groupBy(*identity).agg(
        F.count(F.lit(1)).alias("files")
    )
    cond = [versions[c].eqNullSafe(files[c]) for c in identity]
    return versions.join(files, cond).select(*[versions[c] for c in identity], "versions", "files")


def checkpoint_coverage(trips: DataFrame, commits: DataFrame) -> DataFrame:
    """Landed files against committed ones: committed, pending or removed."""
    landed = trips.groupBy(F.col(C.SOURCE_FILE).alias("file_path")).agg(F.count(F.lit(1)).alias("_rows"))
    done = commits.groupBy("file_path").agg(F.min("batch_id").alias("batch_id"))
    both = landed.join(done, "file_path", "full_outer")
    status = (
        F.when(F.col("_rows").isNotNull() & F.col("batch_id").isNotNull(), F.lit("committed"))
        .when(F.col("_rows").isNotNull(), F.lit("pending"))
        .otherwise(F.lit("removed"))
    )
    return both.select(
        "file_path", status.alias("status"), F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows"), "batch_id"
    )


def high_marks(files: DataFrame, latest: str = "_file_max_pickup") -> DataFrame:
    """For each ``landed_at`` of ``files``, ``_mark``: the latest pickup among files that landed strictly earlier.

    Files landing at the same instant arrive together and do not see each other. The
    running maximum is a two-level prefix scan over one row per landing instant: a small
    window over landing days (UTC) carries the maximum of all earlier days, and windows
    partitioned by day, which run in parallel, add the earlier instants of the same day.
    """
    arrivals = files.groupBy("landed_at").agg(F.max(latest).alias("_max_pickup"))
    arrivals = arrivals.withColumn("_day", TP.utc_date(F.col("landed_at")))
    days = arrivals.groupBy("_day").agg(F.max("_max_pickup").alias("_day_max"))
    before_day = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    day_marks = days.select("_day", F.max("_day_max").over(before_day).alias("_earlier_days"))
    within_day = Window.partitionBy("_day").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = arrivals.select("landed_at", "_day", F.max("_max_pickup").over(within_day).alias("_earlier_today"))
    return marks.join(day_marks, "_day").select(
        "landed_at", F.greatest(F.col("_earlier_days"), F.col("_earlier_today")).alias("_mark")
    )


def late_rows_by_file(trips: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Per file, rows whose pickup is more than ``late_after_hours`` before the high mark:
    the latest pickup among files that landed strictly earlier (:func:`high_marks`).
    """
    files = trips.groupBy(C.SOURCE_FILE).agg(
        F.max(C.LANDED_AT).alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.max(C.PICKUP).alias("_file_max_pickup"),
    )
    marks = high_marks(files)
    file_marks = files.join(marks, "landed_at")
    threshold = F.col("_mark") - F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
    mark_side = file_marks.select(C.SOURCE_FILE, "_mark")
    if fits_broadcast(mark_side, MAX_BROADCAST_FILES):
        mark_side = F.broadcast(mark_side)
    late = (
        trips.select(C.SOURCE_FILE, C.PICKUP)
        .join(mark_side, C.SOURCE_FILE)
        .groupBy(C.SOURCE_FILE)
        .agg(F.count_if(F.col(C.PICKUP) < threshold).alias("late_rows"))
    )
    return file_marks.join(late, C.SOURCE_FILE, "left").select(
        C.SOURCE_FILE, "landed_at", "rows", F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows")
    )
