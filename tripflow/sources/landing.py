"""The landing area: source trip files split by pickup day.

Each source batch lands in a folder of its own, ``<root>/batch=<id>/``, with one
sub-folder per pickup date (``pickup_date=YYYY-MM-DD``; rows with no pickup time
go to Spark's default partition, which reads back as NULL). Rows are stored
unchanged; the helper date lives only in the folder name.

A delivery is first written whole to a hidden folder, where no reader looks. Its
manifest, a small file that lists its days, then makes it final, and its days are
moved into place. A run that is killed before the manifest leaves nothing to read;
one that is killed after it is finished by the next run, with the same files, so
whoever has read some of them already never meets their rows again.

The write is one partitioned write behind a ``rebalance`` hint: adaptive
execution splits a hot day over several tasks and merges thin days, so file
sizes stay even however skewed the days are.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import columns as C
from tripflow.functions import time_parts as TP
from tripflow.functions.paths import decoded_path
from tripflow.sources.files import Files

DATE_PARTITION = "pickup_date"
MAX_RECORDS_PER_FILE = 2_000_000
# Hidden from readers: deliveries being written, what corrected days held before, and the manifests.
STAGING, REPLACED, MANIFESTS = "_staging", "_replaced", "_manifests"


def batch_path(root: str, batch_id: str) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def _manifests(root: str, batch_id: str) -> str:
    return f"{root.rstrip('/')}/{MANIFESTS}/batch={batch_id}"


def is_landed(spark: SparkSession, root: str, batch_id: str) -> bool:
    """Whether a delivery of the batch has landed in full."""
    return any(name.endswith(".landed") for name in Files(spark, root).names(_manifests(root, batch_id)))


def finish_landing(spark: SparkSession, root: str, batch_id: str) -> None:
    """Move the days of deliveries into place that have a manifest but were stopped before their end."""
    files, manifests, batch = Files(spark, root), _manifests(root, batch_id), batch_path(root, batch_id)
    names = files.names(manifests)
    for name in names:
        if not name.endswith(".json") or name.replace(".json", ".landed") in names:
            continue
        delivery = json.loads(files.read(f"{manifests}/{name}"))
        staged = f"{root.rstrip('/')}/{STAGING}/{delivery['staged']}"
        for day in delivery["days"]:
            # A day that was moved before is no longer among the staged ones.
            if files.exists(f"{staged}/{day}"):
                if files.exists(f"{batch}/{day}"):
                    files.move(f"{batch}/{day}", f"{root.rstrip('/')}/{REPLACED}/{delivery['staged']}/{day}")
                files.move(f"{staged}/{day}", f"{batch}/{day}")
        files.write_new(f"{manifests}/{name.replace('.json', '.landed')}", "")


def land_by_day(
    trips: DataFrame,
    root: str,
    batch_id: str,
    replace: bool = False,
    ts: str = C.PICKUP,
    max_records_per_file: int = MAX_RECORDS_PER_FILE,
    delivery: str | None = None,
) -> str:
    """Write ``trips`` by pickup date into the batch's folder and return that folder.

    Landing a batch id that has already landed does nothing. With ``replace=True`` the
    days present in ``trips`` replace that batch's days of the same date and every other
    day stays untouched. A correction with a ``delivery`` name lands once, however often
    it is run.
    """
    path, spark, root = batch_path(root, batch_id), trips.sparkSession, root.rstrip("/")
    files = Files(spark, root)
    finish_landing(spark, root, batch_id)
    manifest = f"{_manifests(root, batch_id)}/{delivery or uuid.uuid4().hex}.json"
    if files.exists(manifest) or (not replace and is_landed(spark, root, batch_id)):
        return path
    staged = f"{batch_id}-{uuid.uuid4().hex}"
    dated = trips.withColumn(DATE_PARTITION, TP.pickup_date(ts)).hint("rebalance", DATE_PARTITION)
    writer = dated.write.partitionBy(DATE_PARTITION).option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(f"{root}/{STAGING}/{staged}")
    days = [name for name in files.names(f"{root}/{STAGING}/{staged}") if name.startswith(f"{DATE_PARTITION}=")]
    files.write_new(manifest, json.dumps({"staged": staged, "days": days}))
    finish_landing(spark, root, batch_id)
    return path


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """All landed rows with their ``pickup_date`` (from the folder) and batch, in one scan."""
    return spark.read.option("basePath", root.rstrip("/")).parquet(f"{root.rstrip('/')}/batch=*")


def landed_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """(pickup_date, row_count) over the whole landing area."""
    return read_landed(spark, root).groupBy(DATE_PARTITION).agg(F.count(F.lit(1)).alias("row_count"))


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: path, pickup date, batch, rows and modification time."""
    df = read_landed(spark, root)
    return df.groupBy(
        decoded_path(F.col("_metadata.file_path")).alias("file_path"), F.col(DATE_PARTITION), F.col("batch")
    ).agg(F.count(F.lit(1)).alias("row_count"), F.max("_metadata.file_modification_time").alias("landed_at"))
