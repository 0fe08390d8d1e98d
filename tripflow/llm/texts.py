"""Column expressions on texts that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of blanks between words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = r"[\x20\x09-\x0D]+"


def text_of(column: str = "text") -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(F.col(f"`{column}`"), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text in order: its runs of characters other than blanks."""
    return F.array_remove(F.split(text, BLANKS), "")


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, so that new columns can't clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column], first: int = 0) -> Column:
    """For each place of an array of integers, all values up to it combined.

    ``combine`` is associative and ``first`` changes nothing in it. Appending to an array copies
    it, so blocks of 256 values are combined on their own, then joined: long arrays take linear time.
    """
    last = lambda array: F.element_at(array, -1)
    start = F.array(F.lit(first))

    def joined(blocks: Column) -> Column:
        before = F.aggregate(blocks, start, lambda done, b: F.concat(done, F.array(combine(last(done), last(b)))))
        shift = lambda pair: F.transform(F.slice(pair["block"], 2, 256), lambda v: combine(pair["before"], v))
        pairs = F.arrays_zip(blocks.alias("block"), F.slice(before, F.lit(1), F.size(blocks)).alias("before"))
        return F.flatten(F.transform(pairs, shift))

    def blocks(held: Column) -> Column:
        part = lambda i: F.slice(held, i * 256 + 1, F.lit(256))
        total = lambda i: F.aggregate(part(i), start, lambda done, v: F.concat(done, F.array(combine(last(done), v))))
        return F.transform(F.sequence(F.lit(0), F.shiftright(F.size(held), 8)), total)

    return bound(bound(values, blocks), joined)


def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, written to a new folder and read back. Shuffle files that only the write needed are removed after it."""
    conf, setting = rows.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting, "false")
    conf.set(setting, "true")
    try:
        rows.write.parquet(path)
    finally:
        conf.set(setting, before)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
