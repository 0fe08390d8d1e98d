"""Where jobs keep their files.

Every writing job works in a fresh folder under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), so executors and the driver see the same files
and a lost executor's work can be redone. Only a local session with no such
setting gets a folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Tasks that list the files of one scan, each many files. Spark's own default gives every file
# a task of its own, up to 10,000, which takes longer than reading small files.
LISTING_TASKS = 64
# Bytes that opening a file counts as when files are dealt out to tasks. Spark's own default of
# 4 MB lets a task read 32 small files at most, which makes as many small files of them again.
SMALL_FILE_COST = 256 * 1024


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder, which is
    then set as its checkpoint folder. On a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tripflow-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of one job."""
    safe = re.sub(r"[^A-Za-z0-9_-]", "_", label)
    return f"{shared_root(spark)}/tripflow/{safe}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """List many small files in at most :data:`LISTING_TASKS` tasks, and read many of them in one task, while the block runs.

    A task reads files of many machines, so Spark isn't told where each of them lies.
    """
    most = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": LISTING_TASKS, "spark.sql.files.openCostInBytes": SMALL_FILE_COST}
    places = "spark.sql.sources.ignoreDataLocality"
    before = {key: spark.conf.get(key) for key in [*most, places]}
    spark.conf.set(places, "true")
    for key, value in most.items():
        if not before[key].isdigit() or int(before[key]) > value:
            spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def unique_name(label: str) -> str:
    """A unique catalog identifier for one run."""
    return f"{re.sub(r'[^A-Za-z0-9_]', '_', label)}_{uuid.uuid4().hex[:10]}"


# Session settings for very large inputs (tens of terabytes, hundreds of executors).
# Adaptive execution picks the reduce-side partition count from the data, splits
# skewed join partitions and rebalanced write partitions, and merges small ones;
# the initial shuffle width is set high enough that no reducer starts oversized.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_scale_conf(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Set :data:`SCALE_CONF` (and ``overrides``) on a session before running the jobs."""
    for key, value in {**SCALE_CONF, **(overrides or {})}.items():
        spark.conf.set(key, value)
