"""Find benchmark questions in documents, also with other numbers, names or units.

Both sides are reduced to templates: numbers, capitalised words and units become typed
placeholders. Windows of six template words are joined by their hash. Where enough of an
item's windows occur in a document, the values behind the placeholders are compared: within
one occurrence, each value of the item must always stand for the same value. Of an item
that consists mostly of values, the whole template must occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.texts import stored, text_of, words_of
from tripflow.session import run_folder
from tripflow.sources.tables import read_table

WINDOW = 6
#: Least plain words of a window; placeholders alone would match anywhere.
PLAIN = 4
#: Least plain words of an item without such windows; with fewer, only verbatim copies count.
PLAIN_ITEM = 3
#: Least words of an item. One or two words are found anywhere.
SHORTEST = 3
#: Share of an item's windows that a document must hold, and of its values that must agree.
COVERED, CONSISTENT = 0.4, 0.8
#: Benchmark windows that are broadcast at most; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000
NUMBER, NAME, UNIT = "#", "@", "~"
UNITS = (
    "mm|cm|m|km|inch|inches|foot|feet|yard|yards|mile|miles|mg|g|kg|ton|tons|ounce|ounces|pound|pounds|ml|l|liter|liters|"
    "litre|litres|gallon|gallons|second|seconds|minute|minutes|hour|hours|day|days|week|weeks|month|months|year|years|"
    "cent|cents|dollar|dollars|euro|euros|percent|degree|degrees"
)


def _clean(text: Column) -> Column:
    return F.regexp_replace(text, r"[^\p{L}\p{N}\x20\x09-\x0D]+", "")


def _template(clean: Column) -> Column:
    """One template word for each word of a cleaned text."""
    numbers = F.regexp_replace(clean, r"\p{L}*+\p{N}[\p{L}\p{N}]*+", NUMBER)
    names = F.regexp_replace(numbers, r"(?<![\p{L}\p{N}])\p{Lu}\p{L}*+", NAME)
    return F.regexp_replace(names, rf"(?<![\p{{L}}\p{{N}}])(?:{UNITS})(?![\p{{L}}\p{{N}}])", UNIT)


def _hashed_windows(words: Column, size: int) -> Column:
    """The hash of each run of ``size`` hashed words."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))


def _windows(rows: DataFrame, key: str, words: Column, size: int = WINDOW) -> DataFrame:
    """``key``, place and hash of each window of ``words``. Texts of fewer words have none."""
    hashed = rows.select(key, F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    # The outer form keeps the optimizer from testing the array's size first, which would build it twice.
    each = hashed.select(key, _hashed_windows(F.col("words"), size).alias("windows")).select(key, F.posexplode_outer("windows").alias("at", "hash"))
    return each.where("hash is not null")


def _plain(words: Column) -> Column:
    return F.size(F.filter(words, lambda w: ~w.isin(NUMBER, NAME, UNIT)))


def _verbatim_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold an item word by word, for items too short or too full of values for templates."""
    words = words_of(_clean(text_of()))
    items = benchmark.select("item_id", words.alias("words"), words_of(_template(_clean(text_of()))).alias("form"))
    length = F.size("words")
    items = items.where((length >= SHORTEST) & ((length < WINDOW) | (_plain(F.col("form")) < PLAIN_ITEM))).select(
        "item_id", F.transform("words", lambda w: F.xxhash64(w)).alias("words"), F.least(length, F.lit(WINDOW)).alias("size")
    )
    found = None
    for row in items.select("size").distinct().collect():  # 3 to 6
        size = row["size"]
        own = items.where(F.col("size") == size).select("item_id", F.posexplode(_hashed_windows(F.col("words"), size)).alias("item_at", "hash"))
        own = own.withColumn("needed", F.max("item_at").over(Window.partitionBy("item_id")) + 1)
        small = own.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS
        matches = _windows(docs, "doc_id", words, size).join(F.broadcast(own) if small else own, "hash")
        # All windows of the item, one behind the other.
        whole = matches.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(F.count_distinct("item_at").alias("n"), F.max("needed").alias("needed"))
        part = whole.where("n = needed").select("doc_id", "item_id").distinct()
        found = part if found is None else found.unionByName(part)
    none = docs.sparkSession.createDataFrame([], f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}")
    return none if found is None else found


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """The benchmark's telling windows, with the number that their item has and its ``length`` in words.

    An item without telling windows has all of its windows, and is ``whole``: it needs each of
    them. Items with too few plain words to be told with other values are left out.
    """
    words = benchmark.select("item_id", words_of(_template(_clean(text_of()))).alias("words"))
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW)).otherwise(F.array().cast("array<int>"))
    telling = F.filter(starts, lambda i: _plain(F.slice("words", i + 1, WINDOW)) >= PLAIN)
    whole = F.size(telling) == 0
    kept = words.where(_plain(F.col("words")) >= PLAIN_ITEM).select("item_id", "words", F.when(whole, starts).otherwise(telling).alias("starts"), whole.alias("whole"))
    each = kept.select("item_id", F.size("starts").alias("windows"), "words", "whole", F.explode_outer("starts").alias("item_at")).where("item_at is not null")
    hashed = F.xxhash64(*[F.xxhash64(F.get("words", F.col("item_at") + k)) for k in range(WINDOW)])
    return each.select("item_id", "windows", F.size("words").alias("length"), "whole", "item_at", hashed.alias("hash"))


def _occurrences(pairs: DataFrame, covered: float) -> DataFrame:
    """For each pair, the ``groups`` of places that cover enough of the item: all together, and those of one occurrence.

    Within an occurrence, places are shifted by about the same number of words. Shifts are
    grouped by ranges as long as the item, a new one every half of that, so an occurrence
    lies whole in one of them, apart from the next.
    """
    half = F.greatest(F.floor(F.col("length") / 2), F.lit(1))
    each = pairs.select("doc_id", "item_id", "windows", "whole", half.alias("half"), F.explode("_places").alias("place"))
    near = F.floor(F.col("place.shift") / F.col("half"))
    ranges = each.select("*", F.explode(F.array(F.lit(None).cast("long"), near, near - 1)).alias("range")).where("range is not null or not whole")
    share = F.count_distinct("place.item_at") / F.max("windows")
    groups = ranges.groupBy("doc_id", "item_id", "range").agg(
        share.alias("covered"), F.collect_set("place").alias("places"), F.max("whole").alias("whole")
    )
    enough = groups.where(F.col("covered") >= F.when(F.col("whole"), 1.0).otherwise(covered))
    return enough.groupBy("doc_id", "item_id").agg(F.collect_set(F.struct("covered", "places")).alias("groups"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, covered: float = COVERED, consistent: float = CONSISTENT) -> DataFrame:
    """Pairs of documents and the benchmark items they hold.

    Returns ``doc_id``, ``item_id``, ``covered`` (share of the item's windows) and
    ``changed`` (values that differ from the item's), both of the occurrence that is most like
    the item. Items of three to five words, and those
    with hardly a plain word, are found verbatim only. Null texts and shorter items match nothing. Rows that share a
    doc_id or item_id count as one text.
    """
    items = _item_windows(benchmark)
    small = items.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS
    matches = _windows(docs, "doc_id", words_of(_template(_clean(text_of())))).join(F.broadcast(items) if small else items, "hash")
    pairs = (
        matches.groupBy("doc_id", "item_id")
        .agg(
            (F.count_distinct("item_at") / F.max("windows")).alias("covered"),
            F.max("windows").alias("windows"),
            *[F.max(c).alias(c) for c in ("length", "whole")],
            F.collect_set(F.struct("item_at", (F.col("at") - F.col("item_at")).alias("shift"))).alias("_places"),
        )
        .where(F.col("covered") >= F.when(F.col("whole"), 1.0).otherwise(covered))
    )
    words = lambda name: F.struct(words_of(_clean(text_of())).alias("raw"), words_of(_template(_clean(text_of()))).alias("form")).alias(name)
    found = stored(_occurrences(pairs, covered), run_folder(docs.sparkSession, "template-matches"))
    # Few documents hold an item, so only their texts are moved.
    ids = found.select("doc_id").distinct()
    few = ids.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS
    holding = docs.select("doc_id", text_of().alias("text")).join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")
    told = found.join(holding.select("doc_id", words("doc")), "doc_id").join(
        benchmark.select("item_id", text_of().alias("text")).select("item_id", words("item")), "item_id"
    )

    def values(place: Column) -> Column:
        at, shift = place["item_at"], place["shift"]
        pair = lambda k: F.struct(F.get("item.raw", at + k).alias("item"), F.get("doc.raw", at + k + shift).alias("doc"), F.get("item.form", at + k).alias("form"))
        return F.array(*[pair(k) for k in range(WINDOW)])

    def slots(group: Column) -> Column:
        found = F.filter(F.flatten(F.transform(group["places"], values)), lambda v: v["form"].isin(NUMBER, NAME, UNIT))
        return F.struct(group["covered"].alias("covered"), F.array_distinct(found).alias("slots"))

    compared = told.select("doc_id", "item_id", F.explode(F.transform("groups", slots)).alias("group")).select("doc_id", "item_id", "group.*")
    known = F.size(F.array_distinct(F.transform("slots", lambda v: v["item"])))
    same = -F.size(F.filter("slots", lambda v: v["item"] != v["doc"])).cast("long")
    best = compared.where(known >= consistent * F.size("slots")).groupBy("doc_id", "item_id").agg(F.max(F.struct("covered", same.alias("same"))).alias("best"))
    verbatim = _verbatim_leaks(docs, benchmark).select("doc_id", "item_id", F.lit(1.0).alias("covered"), F.lit(0).cast("long").alias("changed"))
    return best.select("doc_id", "item_id", "best.covered", (-F.col("best.same")).alias("changed")).unionByName(verbatim)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with that item."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
