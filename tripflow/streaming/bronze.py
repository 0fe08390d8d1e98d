"""Bronze: landing files ingested incrementally into an append-only table.

The landing folder is read as a Structured Streaming file source with a schema
fixed before the stream starts, every file exactly once, and appended unchanged
to a Parquet file sink with two lineage columns: ``_ingested_at`` (the run's
processing time) and ``_source_file`` (the file's path). ``availableNow`` drains
what has landed and stops, so a scheduler can run it like a batch job; the
checkpoint keeps the file progress, so the next run takes only new files.

The sink commits each micro-batch to its ``_spark_metadata`` log only after its
files are written, and readers going through Spark (``read_bronze``) see only
committed files. A run killed halfway leaves orphan files that no reader sees;
the restart redoes that micro-batch from the same offsets. Each row therefore
lands exactly once.

The schema is inferred from the first landing batch and stored beside the
checkpoint; later runs reuse it. ``track_schema`` compares a new batch with the
stored schema and widens it for new columns and narrower integers, refusing any
other change before anything is appended.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.utils import AnalysisException

from tripflow import session
from tripflow.functions import columns as C
from tripflow.functions.paths import decoded_path
from tripflow.functions import schema as S

# Files older than this relative to the newest file seen would be skipped by the
# file source; a thousand years is more than any file's time can differ.
MAX_FILE_AGE = "365000d"
# Files per micro-batch: a large backlog drains in several bounded micro-batches,
# oldest files first, instead of one batch holding everything.
MAX_FILES_PER_TRIGGER = 10_000
# A stream that compares each micro-batch with the rows stored before takes a backlog in few
# large ones, as every further one reads the stored rows again.
MAX_FILES_PER_MERGE = 1_000_000


def _stream_reader(spark: SparkSession, schema: T.StructType, max_files_per_trigger: int | None):
    reader = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    return reader.option("maxFilesPerTrigger", int(max_files_per_trigger or MAX_FILES_PER_TRIGGER))


def lineage_path(file_path, landing_root: str, lineage_root: str | None):
    """The path recorded as ``_source_file``: the file's real name, not its URI escape.

    With ``lineage_root`` the file's location under ``landing_root`` is re-rooted
    there, so lineage names files the way the source system does whatever the
    storage scheme or mount; otherwise the full (decoded) file URI is kept.
    """
    file_path = decoded_path(file_path)
    if lineage_root is None:
        return file_path
    root = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", landing_root.rstrip("/"))
    # Every row has its path, so no pattern is matched: the path begins after the scheme and the host.
    host = F.position(F.lit("://"), file_path)
    path = F.substr(file_path, F.position(F.lit("/"), file_path, F.when(host > 0, host + 3).otherwise(F.lit(1))))
    below = F.when(F.startswith(path, F.lit(f"{root}/")), F.substr(path, F.lit(len(root) + 1))).otherwise(F.lit(""))
    return F.concat(F.lit(lineage_root.rstrip("/")), below)


def landing_stream(
    spark: SparkSession,
    landing_root: str,
    schema: T.StructType,
    lineage_root: str | None = None,
    max_files_per_trigger: int | None = None,
    with_file_time: bool = False,
) -> DataFrame:
    """The landing folder as an unbounded table with lineage columns added.

    With ``with_file_time`` a ``_file_time`` column carries each file's
    modification time (when it landed).
    """
    with session.small_files(spark):
        raw = _stream_reader(spark, schema, max_files_per_trigger).parquet(landing_root)
    extra = [F.col("_metadata.file_modification_time").alias("_file_time")] if with_file_time else []
    return raw.select(
        *[F.col(f"`{f.name}`") for f in schema.fields],
        lineage_path(F.col("_metadata.file_path"), landing_root, lineage_root).alias(C.SOURCE_FILE),
        F.current_timestamp().alias(C.INGESTED_AT),
        *extra,
    )


def drain(writer: DataStreamWriter, checkpoint: str, path: str | None = None, timeout_s: float | None = None) -> StreamingQuery:
    """Run a stream over all that has landed and return the finished query."""
    with session.small_files(SparkSession.active()):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path)
        finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
        if timeout_s and not finished:
            query.stop()
            raise TimeoutError(f"the stream did not drain what has landed within {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
    return query


def ingest_bronze(
    spark: SparkSession,
    landing_root: str,
    bronze_path: str,
    checkpoint: str,
    schema: T.StructType,
    lineage_root: str | None = None,
    max_files_per_trigger: int | None = None,
    timeout_s: float | None = None,
):
    """Append every landing file not yet ingested to Bronze, then stop.

    Returns the finished ``StreamingQuery`` (its ``recentProgress`` tells what
    each micro-batch took).
    """
    stream = landing_stream(spark, landing_root, schema, lineage_root, max_files_per_trigger)
    return drain(stream.writeStream.format("parquet").outputMode("append"), checkpoint, bronze_path, timeout_s)


def bronze_schema(business: T.StructType) -> T.StructType:
    """The Bronze table's schema: the business columns, then the two lineage columns."""
    return T.StructType(
        list(business.fields)
        + [T.StructField(C.SOURCE_FILE, T.StringType(), True), T.StructField(C.INGESTED_AT, T.TimestampType(), True)]
    )


def read_bronze(spark: SparkSession, bronze_path: str, business: T.StructType | None = None) -> DataFrame:
    """Bronze as written by committed micro-batches only.

    With the stored business schema the read needs no footer merge: files written
    before a column was added read it as NULL. Without it, file schemas are merged.
    """
    if business is not None:
        try:
            return spark.read.schema(bronze_schema(business)).parquet(bronze_path)
        except AnalysisException:
            # Nothing has been ingested yet: Bronze is empty.
            return spark.createDataFrame([], bronze_schema(business))
    return spark.read.option("mergeSchema", "true").parquet(bronze_path)


# -- schema store ---------------------------------------------------------------


def stored_schema(spark: SparkSession, schema_dir: str) -> T.StructType | None:
    """The latest stored schema, or None when none has been stored yet."""
    try:
        latest = spark.read.parquet(schema_dir).orderBy(F.desc("version")).select("schema_json").first()
    except AnalysisException:
        return None
    return None if latest is None else S.schema_from_json(latest[0])


def store_schema(spark: SparkSession, schema_dir: str, schema: T.StructType) -> int:
    """Append a new schema version and return its number."""
    current = stored_schema(spark, schema_dir)
    version = 1
    if current is not None:
        version = spark.read.parquet(schema_dir).agg(F.max("version")).first()[0] + 1
    row = [(version, S.schema_to_json(schema), _dt.datetime.now(_dt.timezone.utc))]
    spark.createDataFrame(row, "version int, schema_json string, stored_at timestamp").coalesce(1).write.mode(
        "append"
    ).parquet(schema_dir)
    return version


def batch_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema of the Parquet files under ``path`` (folder names add no columns)."""
    with session.small_files(spark):
        return spark.read.option("recursiveFileLookup", "true").parquet(path).schema


def track_schema(spark: SparkSession, schema_dir: str, batch: T.StructType) -> tuple[T.StructType, list]:
    """Return the schema to ingest ``batch`` with, and how ``batch`` drifts from the stored one.

    The first call stores ``batch`` as is. Later calls widen the stored schema
    (new columns appended, narrower integers accepted), store the widened version
    when it changed, and raise ``ValueError`` on any other type change.
    """
    current = stored_schema(spark, schema_dir)
    if current is None:
        store_schema(spark, schema_dir, batch)
        return batch, []
    drift = S.compare_schemas(current, batch)
    widened = S.widen_schema(current, batch)
    if widened != current:
        store_schema(spark, schema_dir, widened)
    return widened, drift


# -- catching up from a stored commit log ----------------------------------------

INGEST_BATCH = "ingest_batch"
COMMIT_LOG_SCHEMA = "file_path string, batch_id bigint, committed_at timestamp"


def read_commit_log(spark: SparkSession, commit_log: str) -> DataFrame | None:
    try:
        return spark.read.parquet(commit_log)
    except AnalysisException:
        return None


def list_files(spark: SparkSession, landing_root: str, lineage_root: str | None = None) -> DataFrame:
    """Every landed Parquet file without opening it: where it is (``stored_at``), when it landed, and its lineage ``file_path``."""
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(landing_root)
    )
    return listed.select(
        F.col("path").alias("stored_at"),
        F.col("modificationTime").alias("landed_at"),
        lineage_path(F.col("_metadata.file_path"), landing_root, lineage_root).alias("file_path"),
    )


def ingest_pending_files(
    spark: SparkSession,
    landing_root: str,
    bronze_path: str,
    commit_log: str,
    schema: T.StructType,
    committed: DataFrame | None = None,
    lineage_root: str | None = None,
    files_per_batch: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Append the landed files that no commit names yet, then record them; return the appended rows.

    ``committed`` adds the progress of an earlier run (``file_path``,
    ``batch_id``, ``committed_at``) to this job's own commit log. Paths compare
    exactly; committed paths that no longer exist are ignored. Only lists of paths
    are compared, so a committed file is never opened again, whatever has become of it.

    Pending files are taken in batches, oldest first. A batch's rows go to their own
    ``ingest_batch`` partition, replaced as a whole if the job is re-run before the
    batch's commit is recorded, so every file lands exactly once.
    """
    logs = [x for x in (committed, read_commit_log(spark, commit_log)) if x is not None]
    pending, first_batch = list_files(spark, landing_root, lineage_root), 0
    for log in logs:
        last = log.agg(F.max("batch_id")).first()[0]
        first_batch = max(first_batch, 0 if last is None else last + 1)
        pending = pending.join(log.select("file_path"), "file_path", "left_anti")
    # As many paths as Spark lists on the driver for any scan of these files. They are listed once: what
    # is recorded as taken is what was read, even if the folder changes meanwhile.
    waiting = sorted(pending.select("landed_at", "file_path", "stored_at").collect())
    for number, start in enumerate(range(0, len(waiting), files_per_batch), first_batch):
        taken = waiting[start : start + files_per_batch]
        with session.small_files(spark):
            rows = spark.read.schema(schema).parquet(*[re.sub(r"([\\*?\[\]{}])", r"\\\1", r["stored_at"]) for r in taken])
            batch = rows.select(
                *[F.col(f"`{f.name}`") for f in schema.fields],
                lineage_path(F.col("_metadata.file_path"), landing_root, lineage_root).alias(C.SOURCE_FILE),
                F.current_timestamp().alias(C.INGESTED_AT),
            )
            batch.write.mode("overwrite").parquet(f"{bronze_path}/{INGEST_BATCH}={number}")
        done = spark.createDataFrame([(r["file_path"], number) for r in taken], "file_path string, batch_id bigint")
        done.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(commit_log)
    if not waiting:
        return spark.createDataFrame([], bronze_schema(schema))
    appended = spark.read.schema(T.StructType([*bronze_schema(schema).fields, T.StructField(INGEST_BATCH, T.LongType())])).parquet(bronze_path)
    return appended.where(F.col(INGEST_BATCH) >= first_batch).drop(INGEST_BATCH)
