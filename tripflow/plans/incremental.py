"""Incremental Silver: merge rows of newly landed files into the stored table.

New rows pass the same month filter and rules, are deduplicated among
themselves and enter only if no stored Silver row has equal business columns
(NULL equal to NULL). The stored table is appended to, not rewritten, and ends
up equal to a full rebuild on business columns and names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import columns as C
from tripflow.functions import time_parts as TP
from tripflow.functions.paths import file_date
from tripflow.operators import enrich, quality
from tripflow.sources.tables import TableStore

# The number of the batch that a file came with, as SQL; empty if there is none.
BATCH = rf"regexp_extract({C.SOURCE_FILE}, 'batch=([0-9]+)/', 1)"


def new_silver_rows(
    existing: DataFrame, increment: DataFrame, zones: DataFrame, year: int, month: int, day_column: str | None = None
) -> DataFrame:
    """Rows of ``increment`` that would enter Silver, enriched, in Silver's column order.

    With ``day_column`` (Silver's pickup-day partition column) only the stored days
    the increment touches are read.
    """
    keys = C.business_columns(increment.columns)
    fresh = quality.clean_trips(increment, year, month)
    if day_column is not None:
        # The days an increment touches are few (bounded by the calendar), so
        # listing them lets the scan of stored Silver skip every other day.
        valid = quality.filter_valid_trips(quality.filter_target_month(increment, year, month))
        days = [r[0] for r in valid.select(TP.pickup_date().alias("d")).distinct().collect()]
        fresh = fresh.withColumn(day_column, TP.pickup_date())
        existing = existing.where(F.col(day_column).isin(days))
    known = existing.select(*[F.col(f"`{k}`").alias(f"_k_{i}") for i, k in enumerate(keys)]).distinct()
    cond = reduce(lambda a, b: a & b, [fresh[f"`{k}`"].eqNullSafe(known[f"_k_{i}"]) for i, k in enumerate(keys)])
    entering = fresh.join(known, cond, "left_anti")
    return enrich.enrich_zones(entering, zones).select(*existing.columns)


def change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns ``before`` into ``after``: rows to ``delete`` and to ``insert``, told by ``change``.

    Equal rows cancel one for one, so of several copies only those too many or too few are
    listed. NULL equals NULL; text compares exactly.
    """
    columns = [F.col(f"`{c}`") for c in after.columns]
    # Both versions are grouped together once; a row's net count tells what has become of it.
    both = before.select(*columns, F.lit(-1).alias("_net")).unionByName(after.select(*columns, F.lit(1).alias("_net")))
    changed = both.groupBy(*columns).agg(F.sum("_net").alias("_net")).where("_net <> 0")
    change = F.when(F.col("_net") > 0, "insert").otherwise("delete").alias("change")
    return changed.select(change, *columns, F.explode(F.sequence(F.lit(1), F.abs("_net"))).alias("_copy")).drop("_copy")


def latest_deliveries(trips: DataFrame) -> DataFrame:
    """``trips`` without files that a later batch of the same feed and day has replaced.

    Feed, batch and day come from the file's path. Files that lack any of them always stay.
    Only the list of files is compared; trips are joined to the replaced ones.
    """
    path = F.col(C.SOURCE_FILE)
    feed = F.when(path.rlike("feed=[^/]*/"), F.regexp_extract(path, "feed=([^/]*)/", 1))
    files = trips.select(path).distinct().select(
        path, feed.alias("feed"), file_date(path).alias("day"), F.expr(f"try_cast({BATCH} AS DECIMAL(38,0))").alias("number")
    )
    known = files.where("feed is not null and day is not null and number is not null")
    latest = F.max("number").over(Window.partitionBy("feed", "day"))
    replaced = known.withColumn("latest", latest).where("number < latest").select(path)
    return trips.join(replaced, C.SOURCE_FILE, "left_anti").select(*[F.col(f"`{c}`") for c in trips.columns])


def merge_into_silver(
    store: TableStore, increment: DataFrame, zones: DataFrame, year: int, month: int, name: str = "silver",
    day_column: str | None = "_pickup_day",
) -> DataFrame:
    """Append the entering rows of ``increment`` to Silver (into their day partitions) and return Silver."""
    existing = store.read(name)
    if day_column not in existing.columns:
        day_column = None
    rows = new_silver_rows(existing, increment, zones, year, month, day_column)
    return store.append(rows, name, partition_by=[day_column] if day_column else None)
