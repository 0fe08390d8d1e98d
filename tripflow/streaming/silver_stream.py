"""Streaming Silver and Gold over the landing area.

* :func:`stream_daily_summary` keeps the daily Gold summary up to date as files
  arrive: each micro-batch stores its sums, and the summary adds them up.
* :func:`stream_quality_counts_by_file` keeps the Silver funnel counts of each landing
  file, :func:`stream_quality_counts` those of all files together.
* For all of these, the distinct valid rows seen so far are a table by pickup date, so
  they need no memory. A restart continues where the checkpoint stopped.
* :func:`stream_dedup_to_silver` appends each newly landed clean trip unless a
  copy was appended before. Within a micro-batch the copy from the earliest
  landed file wins; across micro-batches the Silver table itself is the
  dedup state (pruned to the pickup dates of the batch). Each micro-batch writes
  its own partition, replaced as a whole if the batch is retried, so rows are
  appended exactly once.
* :func:`stream_hourly_windows` counts trips per pickup hour, closing windows
  after a watermark; rows that land later than that are counted apart.
* :func:`stream_pickup_day_counts` counts the streamed rows per pickup day.

A stream that has not seen any file yet publishes an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tripflow.functions import columns as C
from tripflow.functions import measures as M
from tripflow.functions import rules as R
from tripflow.functions import time_parts as TP
from tripflow.operators import enrich
from tripflow.operators.audit import high_marks
from tripflow.operators.quality import with_day_slices
from tripflow.sources.tables import TableStore
from tripflow.streaming.bronze import MAX_FILES_PER_MERGE, drain, landing_stream

BATCH_PARTITION = "_batch"
DATE_PARTITION = "_pickup_date"


def _published(store: TableStore, table: str, empty_schema: str, empty_rows: list | None = None) -> DataFrame:
    """The table a stream publishes; when no micro-batch has run yet (nothing has
    landed), an empty result (or ``empty_rows``) is published first."""
    if not store.exists(table):
        store.write(store.spark.createDataFrame(empty_rows or [], empty_schema), table)
    return store.read(table)


def stream_daily_summary(
    spark: SparkSession,
    landing_root: str,
    schema: T.StructType,
    zones: DataFrame,
    store: TableStore,
    checkpoint: str,
    year: int,
    month: int,
    table: str = "daily_summary",
    timeout_s: float | None = None,
):
    """Drain the landing folder into the running daily summary and publish it as ``table``.

    A counted row weighs as many lookup rows as match its zone ids, as the two
    left joins of Silver would multiply it.
    """
    matches = enrich.zone_match_counts(zones)
    w = F.col("_weight")
    sums = {
        "trip_count": w,
        "_s_total_revenue": M.as_money(C.TOTAL) * w,
        "_s_avg_fare": M.as_money(C.FARE) * w,
        "_n_avg_fare": F.when(M.as_money(C.FARE).isNotNull(), w),
        "_s_avg_distance": M.as_money(C.DISTANCE) * w,
        "_n_avg_distance": F.when(M.as_money(C.DISTANCE).isNotNull(), w),
    }

    def publish(batch: DataFrame, batch_id: int) -> None:
        entered = _enter_unseen(batch.where(TP.in_month(year, month) & R.all_pass()), f"{checkpoint}/seen", batch_id, schema)
        days = enrich.with_match_weight(entered, matches).groupBy(F.col(DATE_PARTITION).alias("trip_date"))
        days.agg(*[F.sum(x).alias(name) for name, x in sums.items()]).write.mode("overwrite").parquet(f"{checkpoint}/sums/{BATCH_PARTITION}={batch_id}")
        stored = spark.read.parquet(f"{checkpoint}/sums").where(F.col(BATCH_PARTITION) <= batch_id)
        summary = stored.groupBy("trip_date").agg(*[F.sum(name).alias(name) for name in sums]).select(
            "trip_date",
            F.col("trip_count").cast("bigint").alias("trip_count"),
            M.rounded_total("_s_total_revenue").alias("total_revenue"),
            M.rounded_mean("_s_avg_fare", "_n_avg_fare").alias("avg_fare"),
            M.rounded_mean("_s_avg_distance", "_n_avg_distance").alias("avg_distance"),
        )
        store.write(summary, table)

    stream = landing_stream(spark, landing_root, schema, max_files_per_trigger=MAX_FILES_PER_MERGE, with_file_time=True)
    drain(stream.writeStream.foreachBatch(publish), f"{checkpoint}/progress", timeout_s=timeout_s)
    summary_schema = "trip_date date, trip_count bigint, total_revenue double, avg_fare double, avg_distance double"
    return _published(store, table, summary_schema).orderBy("trip_date")


def stream_quality_counts(
    spark: SparkSession,
    landing_root: str,
    schema: T.StructType,
    store: TableStore,
    checkpoint: str,
    year: int,
    month: int,
    table: str = "quality_counts",
    timeout_s: float | None = None,
) -> DataFrame:
    """Drain the landing folder into the running funnel counts and publish them as ``table``."""
    files = stream_quality_counts_by_file(spark, landing_root, schema, checkpoint, year, month, timeout_s=timeout_s)
    return store.write(files.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in FILE_COUNTS]), table)


def _first_copies(clean: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each distinct combination of ``keys``, with its pickup date and the earliest file that holds it.

    Rows are shuffled and sorted once: they are dealt out before they are grouped, and each
    task gets rows of few days, ready to be written by day.
    """
    earliest = F.min(F.struct(F.col("_file_time"), F.col(C.SOURCE_FILE))).alias("_first")
    columns, dealt_by = [F.col(f"`{k}`") for k in keys], [F.col(DATE_PARTITION), F.col("_slice")]
    rows = with_day_slices(clean.select(*columns, "_file_time", C.SOURCE_FILE), columns, DATE_PARTITION).repartition(*dealt_by)
    # The hash comes first, as sorting by one number is faster than by all columns.
    first = rows.groupBy(F.xxhash64(*columns).alias("_hash"), *columns, *dealt_by).agg(earliest)
    return first.select(*columns, F.col(f"_first.{C.SOURCE_FILE}").alias(C.SOURCE_FILE), DATE_PARTITION)


def _not_seen(clean: DataFrame, seen_path: str, batch_id: int, keys: list[str]) -> DataFrame:
    """The first copies of the clean rows that equal no row which an earlier micro-batch has stored, ready to be written by day."""
    rows = _first_copies(clean, keys)
    if batch_id == 0:
        return rows
    try:
        seen = clean.sparkSession.read.parquet(seen_path).where(F.col(BATCH_PARTITION) < batch_id)
    except AnalysisException:
        return rows  # no clean row has landed before
    # As many dates as a calendar has; only theirs are read.
    dates = [r[0] for r in clean.select(TP.pickup_date()).distinct().collect()]
    seen = seen.where(F.col(DATE_PARTITION).isin(dates)).select(*[F.col(f"`{k}`").alias(f"_k_{i}") for i, k in enumerate(keys)])
    same = [rows[f"`{k}`"].eqNullSafe(seen[f"_k_{i}"]) for i, k in enumerate(keys)]
    return rows.join(seen, reduce(lambda a, b: a & b, same), "left_anti").hint("rebalance", DATE_PARTITION)


def _store_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write the micro-batch's partitions, in place of those that a stopped run of it has left."""
    (
        rows.withColumn(BATCH_PARTITION, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DATE_PARTITION, BATCH_PARTITION)
        .parquet(path)
    )


def _enter_unseen(clean: DataFrame, seen_path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """Store the clean rows that no earlier micro-batch has stored, each once, and return them as stored."""
    _store_batch(_not_seen(clean, seen_path, batch_id, schema.fieldNames()), seen_path, batch_id)
    lineage = [(C.SOURCE_FILE, T.StringType()), (DATE_PARTITION, T.DateType()), (BATCH_PARTITION, T.LongType())]
    stored = T.StructType([*schema.fields, *[T.StructField(name, kind) for name, kind in lineage]])
    return clean.sparkSession.read.schema(stored).parquet(seen_path).where(F.col(BATCH_PARTITION) == batch_id)


FILE_COUNTS = ["input_rows", "dropped_month", "dropped_invalid", "dropped_duplicate", "silver_rows"]


def stream_quality_counts_by_file(
    spark: SparkSession,
    landing_root: str,
    schema: T.StructType,
    work_root: str,
    year: int,
    month: int,
    lineage_root: str | None = None,
    max_files_per_trigger: int | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Drain the landing folder into the quality funnel of each landing file, and return it.

    A row counts at the first stage it fails. A copy counts against the later file, or against
    its own file if that holds it twice. Progress, the rows seen and the counts lie under
    ``work_root``; each micro-batch writes partitions of its own, replaced as a whole if it is
    run again, so a restart neither loses nor repeats a file.
    """
    stream = landing_stream(spark, landing_root, schema, lineage_root, max_files_per_trigger or MAX_FILES_PER_MERGE, with_file_time=True)
    in_month, valid = F.coalesce(TP.in_month(year, month), F.lit(False)), R.all_pass()

    def count(batch: DataFrame, batch_id: int) -> None:
        fresh = _enter_unseen(batch.where(in_month & valid), f"{work_root}/seen", batch_id, schema)
        stages = batch.groupBy(C.SOURCE_FILE).agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(~in_month).alias("dropped_month"),
            F.count_if(in_month & ~valid).alias("dropped_invalid"),
            F.count_if(in_month & valid).alias("_valid"),
        )
        entered = fresh.groupBy(F.col(C.SOURCE_FILE).alias("_file")).agg(F.count(F.lit(1)).alias("_entered"))
        silver_rows = F.coalesce("_entered", F.lit(0)).cast("bigint")
        counts = stages.join(entered, F.col(C.SOURCE_FILE) == F.col("_file"), "left").select(
            C.SOURCE_FILE, *FILE_COUNTS[:3], (F.col("_valid") - silver_rows).alias("dropped_duplicate"), silver_rows.alias("silver_rows")
        )
        counts.write.mode("overwrite").parquet(f"{work_root}/counts/{BATCH_PARTITION}={batch_id}")

    drain(stream.writeStream.foreachBatch(count), f"{work_root}/checkpoint", timeout_s=timeout_s)
    fields = ", ".join([f"{C.SOURCE_FILE} string", *[f"{c} bigint" for c in FILE_COUNTS]])
    try:
        return spark.read.schema(fields).parquet(f"{work_root}/counts").select(C.SOURCE_FILE, *FILE_COUNTS)
    except AnalysisException:
        # No file has landed yet.
        return spark.createDataFrame([], fields)


def stream_dedup_to_silver(
    spark: SparkSession,
    landing_root: str,
    schema: T.StructType,
    zones: DataFrame,
    silver_path: str,
    checkpoint: str,
    year: int,
    month: int,
    lineage_root: str | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Append newly landed clean trips to the streaming Silver table, each distinct row once."""
    keys = [f.name for f in schema.fields]
    stream = landing_stream(spark, landing_root, schema, lineage_root, MAX_FILES_PER_MERGE, with_file_time=True)
    small = enrich.fits_broadcast(zones)

    def append(batch: DataFrame, batch_id: int) -> None:
        entering = _not_seen(batch.where(TP.in_month(year, month) & R.all_pass()), silver_path, batch_id, keys)
        named = enrich.enrich_zones(entering, zones, small)
        # Only a lookup too large to send to all tasks deals the rows out anew.
        _store_batch(named if small else named.hint("rebalance", DATE_PARTITION), silver_path, batch_id)

    drain(stream.writeStream.foreachBatch(append), checkpoint, timeout_s=timeout_s)
    return read_stream_silver(spark, silver_path)


def read_stream_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """The streaming Silver table without its partition bookkeeping columns."""
    return spark.read.parquet(silver_path).drop(DATE_PARTITION, BATCH_PARTITION)


WINDOW_COUNTS = f"landed_at timestamp, window_start timestamp_ntz, trips bigint, latest timestamp_ntz, {BATCH_PARTITION} bigint"


def stream_hourly_windows(
    spark: SparkSession,
    landing_root: str,
    schema: T.StructType,
    counts_path: str,
    checkpoint: str,
    watermark_hours: int = 6,
    max_files_per_trigger: int | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Trips per pickup-hour window, and the rows that came after their window had closed.

    A window closes for all files that land once a pickup ``watermark_hours`` past its end has
    been seen in files that landed before. What lands for it later is told as ``late_rows`` and
    not counted. The stream keeps counts per landing time and hour; which of them are late
    follows from the files' landing times alone, not from how they were split into
    micro-batches. With the input drained, the last windows are given too.
    """
    stream = landing_stream(spark, landing_root, schema, max_files_per_trigger=max_files_per_trigger, with_file_time=True)

    def count(batch: DataFrame, batch_id: int) -> None:
        hours = batch.where(F.col(C.PICKUP).isNotNull()).groupBy(F.col("_file_time").alias("landed_at"), TP.hour_start().alias("window_start"))
        counts = hours.agg(F.count(F.lit(1)).alias("trips"), F.max(C.PICKUP).alias("latest"))
        counts.write.mode("overwrite").parquet(f"{counts_path}/{BATCH_PARTITION}={batch_id}")

    drain(stream.writeStream.foreachBatch(count), checkpoint, timeout_s=timeout_s)
    try:
        counts = spark.read.schema(WINDOW_COUNTS).parquet(counts_path)
    except AnalysisException:
        # No file has landed yet.
        counts = spark.createDataFrame([], WINDOW_COUNTS)
    end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    closed = F.coalesce(end + F.expr(f"INTERVAL {int(watermark_hours)} HOURS") <= F.col("_mark"), F.lit(False))
    rows = lambda which: F.sum(F.when(which, F.col("trips")).otherwise(0)).cast("bigint")
    windows = counts.join(high_marks(counts, "latest"), "landed_at").groupBy("window_start").agg(
        rows(~closed).alias("trip_count"), rows(closed).alias("late_rows")
    )
    return windows.select("window_start", end.alias("window_end"), "trip_count", "late_rows")


def stream_pickup_day_counts(
    spark: SparkSession,
    landing_root: str,
    schema: T.StructType,
    store: TableStore,
    checkpoint: str,
    table: str = "pickup_day_counts",
    timeout_s: float | None = None,
) -> DataFrame:
    """Rows streamed from the landing folder per calendar pickup date, published as ``table``.

    Each micro-batch stores its counts, and the table adds them up.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(TP.pickup_date().alias("pickup_date")).agg(F.count(F.lit(1)).alias("row_count"))
        counts.write.mode("overwrite").parquet(f"{checkpoint}/counts/{BATCH_PARTITION}={batch_id}")
        stored = spark.read.parquet(f"{checkpoint}/counts").where(F.col(BATCH_PARTITION) <= batch_id)
        store.write(stored.groupBy("pickup_date").agg(F.sum("row_count").alias("row_count")), table)

    stream = landing_stream(spark, landing_root, schema)
    drain(stream.writeStream.foreachBatch(publish), f"{checkpoint}/progress", timeout_s=timeout_s)
    return _published(store, table, "pickup_date date, row_count bigint")
