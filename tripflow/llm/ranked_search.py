"""Find the documents that match a query text best, by an index of posting lists.

The index is built in blocks of documents: for each term of a block, the places of the
documents that hold it and how often they do. A search reads the lists of its own terms only.
Over each block's lists lies a sparse table of range maxima, so the sum of the maxima of a
query's terms bounds the score of every document within a range of places. The range with the
highest bound is searched first: its document of most impact is scored, and parts it in two.
Ranges that can't reach a query's best results are left out. Every block gives its best
documents, and the best of those are the result.

Scores are whole numbers, so they don't depend on the order of adding up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.texts import stored, text_of
from tripflow.session import run_folder
from tripflow.sources.tables import read_table

#: Terms are runs of digits, letters and everything beyond ASCII; only A-Z are made small.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Bytes of text of a block of the index. A longer document is a block of its own.
BLOCK_BYTES = 20_000_000
#: Bytes of query text that are searched for at a time.
QUERY_BYTES = 4_000_000
#: Ranges that are parted at a time, those with the highest bounds first.
TOGETHER = 8192
#: Percent of a document's length that counts against it.
LENGTH_SHARE = 75
INDEX = "block long, term binary, places array<int>, counts array<int>, ids array<long>"


def terms_of(texts: list[str]) -> tuple[pa.BinaryArray, np.ndarray]:
    """The terms of all texts in order, in UTF-8, and the number of each text's own."""
    plain = [text.encode().translate(TERM_BYTES) for text in texts]
    joined = np.frombuffer(b" ".join([b"", *plain, b""]), np.uint8)
    inside = joined != 32
    starts, ends = np.flatnonzero(inside[1:] > inside[:-1]), np.flatnonzero(inside[1:] < inside[:-1])
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    terms = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(joined[inside])])
    return terms, np.diff(np.searchsorted(starts, np.cumsum([0, *(len(p) + 1 for p in plain)])))


def _block(ids: list[int], texts: list[str], number: int) -> pa.RecordBatch:
    """The lists of one block. The list of the empty term has all documents, by id, with their lengths."""
    order = np.argsort(np.array(ids), kind="stable")
    terms, lengths = terms_of([texts[i] for i in order])
    some = lengths > 0
    all_ids, lengths = np.array(ids)[order][some], lengths[some]
    found, n = terms.dictionary_encode(), len(lengths)
    term = found.indices.to_numpy().astype(np.int64)
    pairs, counts = np.unique(term * n + np.repeat(np.arange(n), lengths), return_counts=True)
    starts = np.searchsorted(pairs, np.arange(len(found.dictionary) + 1) * n)
    offsets = pa.array(np.append(0, starts + n), pa.int32())
    lists = lambda first, rest: pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([first, rest]).astype(np.int32)))
    columns = [
        pa.array(np.full(len(starts), number)),
        pa.concat_arrays([pa.array([b""], pa.binary()), found.dictionary]),
        lists(np.arange(n), pairs % max(n, 1)),
        lists(lengths, counts),
        pa.array([all_ids] + [None] * len(found.dictionary), pa.list_(pa.int64())),
    ]
    return pa.RecordBatch.from_arrays(columns, ["block", "term", "places", "counts", "ids"])


def build_index(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The posting lists of all texts, one row for each term of each block.

    Documents without terms, such as those with a null text, are left out. Rows that share a
    doc_id are documents of their own.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Blocks of different tasks never share a number, and a task that is run again gives the same.
        number = TaskContext.get().partitionId() << 32
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append(doc_id)
                texts.append(text)
                held += len(text)
                if held >= block_bytes:
                    yield from _parts(_block(ids, texts, number))
                    ids, texts, held, number = [], [], 0, number + 1
        if ids:
            yield from _parts(_block(ids, texts, number))

    return docs.select("doc_id", text_of().alias("text")).mapInArrow(index, INDEX)


def _parts(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, block.num_rows, 20_000):
        yield block.slice(start, 20_000)


@dataclass
class Queries:
    """Queries by number. Each distinct term of each query is one entry of ``query``, ``term`` (an entry of ``terms``) and ``repeats``."""

    items: list
    terms: list[bytes]
    query: np.ndarray
    term: np.ndarray
    repeats: np.ndarray


def read_queries(rows: pa.Table) -> Queries:
    """Queries from a table of ``item_id`` and ``text``."""
    terms, lengths = terms_of(rows["text"].to_pylist())
    found = terms.dictionary_encode()
    each = np.stack([np.repeat(np.arange(len(lengths)), lengths), found.indices.to_numpy()])
    (query, term), repeats = np.unique(each, axis=1, return_counts=True)
    return Queries(rows["item_id"].to_pylist(), found.dictionary.to_pylist(), query, term, repeats)


def term_weight(documents: int, holding: int) -> int:
    """What a term counts that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_penalty(length: int, documents: int, words: int) -> int:
    """How much a document's length in words counts against it; 100 is that of a mean document."""
    return 100 - LENGTH_SHARE + LENGTH_SHARE * length * documents // words


class RangeMaxima:
    """Sparse tables over posting lists that lie one after the other in ``places`` and ``impact``.

    An entry holds an impact and its place in one number, so the greatest within a range tells
    the impact and, of equal ones, the first place.
    """

    def __init__(self, places: np.ndarray, impact: np.ndarray, longest: int):
        self.places, self.impact = places, impact
        self.levels = [(impact << 32) | (2**32 - 1 - places)]
        width = 1
        while 2 * width <= longest:
            level = self.levels[-1].copy()
            np.maximum(level[:-width], self.levels[-1][width:], out=level[:-width])
            self.levels.append(level)
            width *= 2

    def best(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The greatest impact within each range of entries, and its place."""
        level = np.frexp((end - start).astype(np.float64))[1] - 1
        found = np.empty(len(start), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[at] = np.maximum(self.levels[k][start[at]], self.levels[k][end[at] - (1 << int(k))])
        return found >> 32, 2**32 - 1 - (found & (2**32 - 1))

    def find(self, start: np.ndarray, end: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The first entry within each range that lies at ``place`` or behind it; the range's end if there is none."""
        found, low, high, row = end.copy(), start, end, np.arange(len(start))
        while len(row):
            middle = (low + high) >> 1
            less = self.places[middle] < place
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
            done = low == high
            found[row[done]] = low[done]
            low, high, place, row = (x[~done] for x in (low, high, place, row))
        return found


@dataclass
class Ranges:
    """Ranges of places that are yet to be searched, each for one query.

    ``bound`` is what no document within can exceed, ``split`` its document of most impact and
    ``first`` its first place. Each range has one entry in ``owner``, ``weight``, ``start`` and
    ``end`` for each of its query's terms that occur in it: the range's number, the term's
    weight and its entries among the posting lists.
    """

    query: np.ndarray
    bound: np.ndarray
    split: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    weight: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, maxima: RangeMaxima, query: np.ndarray, owner: np.ndarray, weight: np.ndarray, start: np.ndarray, end: np.ndarray) -> Ranges:
        """Ranges by their terms' entries, which lie together for each ``owner``; ``query`` is that of each owner."""
        some = start < end
        owner, weight, start, end = owner[some], weight[some], start[some], end[some]
        if not len(owner):
            return cls(*[np.zeros(0, np.int64)] * 8)
        begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        number = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(owner))))
        impact, place = maxima.best(start, end)
        impact = impact * weight
        most = np.maximum.reduceat(impact, begins)
        split = np.minimum.reduceat(np.where(impact == most[number], place, 2**62), begins)
        first = np.minimum.reduceat(maxima.places[start], begins)
        return cls(query[owner[begins]], np.add.reduceat(impact, begins), split, first, number, weight, start, end)

    def take(self, which: np.ndarray) -> Ranges:
        kept, number = which[self.owner], np.cumsum(which) - 1
        ranges = [x[which] for x in (self.query, self.bound, self.split, self.first)]
        return Ranges(*ranges, number[self.owner[kept]], self.weight[kept], self.start[kept], self.end[kept])

    def joined(self, other: Ranges) -> Ranges:
        other = replace(other, owner=other.owner + len(self.query))
        return Ranges(*[np.concatenate([getattr(self, f.name), getattr(other, f.name)]) for f in fields(self)])


@dataclass
class Best:
    """The best documents that a search has found so far, with what a document must exceed to be among a query's best."""

    top: int
    query: np.ndarray
    place: np.ndarray
    score: np.ndarray
    least: np.ndarray
    last: np.ndarray

    @classmethod
    def none(cls, top: int, queries: int) -> Best:
        empty = np.zeros(0, np.int64)
        return cls(top, empty, empty, empty, np.zeros(queries, np.int64), np.full(queries, -1))

    def beaten(self, query: np.ndarray, score: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Whether a score at a place would be among the query's best. Of equal scores, first places are better."""
        return (score > self.least[query]) | ((score == self.least[query]) & (place < self.last[query]))

    def add(self, query: np.ndarray, place: np.ndarray, score: np.ndarray) -> None:
        good = self.beaten(query, score, place)
        if not good.any():
            return
        query, place, score = (np.concatenate([old, new[good]]) for old, new in ((self.query, query), (self.place, place), (self.score, score)))
        order = np.lexsort((place, -score, query))
        query = query[order]
        kept = np.arange(len(order)) - np.searchsorted(query, query) < self.top
        self.query, self.place, self.score = query[kept], place[order][kept], score[order][kept]
        full = np.flatnonzero(np.bincount(self.query, minlength=len(self.least)) == self.top)
        at = np.searchsorted(self.query, full, "right") - 1
        self.least[full], self.last[full] = self.score[at], self.place[at]


def search_ranges(maxima: RangeMaxima, ranges: Ranges, best: Best) -> Best:
    """Search ``ranges`` for the documents with the highest scores, and add them to ``best``."""
    while True:
        good = best.beaten(ranges.query, ranges.bound, ranges.first)
        if not good.any():
            return best
        now = good.copy()
        if good.sum() > TOGETHER:
            ahead = np.where(good, ranges.bound - best.least[ranges.query], -1)
            now[np.argpartition(-ahead, TOGETHER)[TOGETHER:]] = False
        chosen, ranges = ranges.take(now), ranges.take(good & ~now)
        # Each range is parted at its document of most impact, which is scored on the way.
        owner, weight, split = chosen.owner, chosen.weight, chosen.split[chosen.owner]
        middle = maxima.find(chosen.start, chosen.end, split)
        hit = np.flatnonzero(middle < chosen.end)
        hit = hit[maxima.places[middle[hit]] == split[hit]]
        score = np.zeros(len(chosen.query), np.int64)
        np.add.at(score, owner[hit], weight[hit] * maxima.impact[middle[hit]])
        best.add(chosen.query, chosen.split, score)
        after = middle.copy()
        after[hit] += 1
        for start, end in ((chosen.start, middle), (after, chosen.end)):
            part = Ranges.of(maxima, chosen.query, owner, weight, start, end)
            ranges = ranges.joined(part.take(best.beaten(part.query, part.bound, part.first)))


def _search_block(lists: pd.DataFrame, queries: Queries, weights: np.ndarray, documents: int, words: int, top: int) -> pd.DataFrame:
    """The best documents of one block for each query. ``lists`` are the block's rows of the index."""
    whole = lists[lists["term"] == b""].iloc[0]
    lists = lists[lists["term"] != b""]
    sizes = lists["places"].map(len).to_numpy()
    ends = np.cumsum(sizes)
    places, counts = (np.concatenate([*lists[c], np.zeros(0)]).astype(np.int64) for c in ("places", "counts"))
    penalty = np.array([length_penalty(n, documents, words) for n in whole["counts"].tolist()], np.int64)
    maxima = RangeMaxima(places, 1_000_000_000 * counts // (1000 * counts + 8 * penalty[places]), max(sizes, default=1))
    start, end = np.zeros((2, len(queries.terms)), np.int64)
    numbers = {t: i for i, t in enumerate(queries.terms)}
    term = [numbers[t] for t in lists["term"]]
    start[term], end[term] = ends - sizes, ends
    n = len(queries.items)
    ranges = Ranges.of(maxima, np.arange(n), queries.query, queries.repeats * weights[queries.term], start[queries.term], end[queries.term])
    best = search_ranges(maxima, ranges, Best.none(top, n))
    return pd.DataFrame({"query": best.query, "doc_id": whole["ids"][best.place], "score": best.score})


def search(spark: SparkSession, index: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents for each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Equal scores rank by ascending doc_id. Documents that share no term with a query, or only
    terms that weigh nothing, aren't found; a query with a null or empty text finds none. Rows
    of ``queries`` that share an item_id are queries of their own, with ranks of their own.
    """
    whole = index.where(F.length("term") == 0)
    words = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
    total = whole.agg(F.sum(F.size("places").cast("long")).alias("documents"), F.sum(words).alias("words")).first()
    queries = queries.select("item_id", text_of().alias("text"))
    size = queries.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    folder, parts = run_folder(spark, "ranked-search"), math.ceil(size / QUERY_BYTES) if total["words"] else 0
    found = spark.createDataFrame([], f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for part in range(parts):
        # Texts of a bounded size, so every task can hold them.
        rows = read_queries(queries.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow())
        best = _search_part(spark, index, rows, total["documents"], total["words"], top, f"{folder}/{part}")
        names = spark.createDataFrame(list(enumerate(rows.items)), f"query long, {found.schema[0].simpleString().replace(':', ' ')}")
        found = found.unionByName(best.join(F.broadcast(names), "query").drop("query"))
    return found


def _search_part(spark: SparkSession, index: DataFrame, queries: Queries, documents: int, words: int, top: int, folder: str) -> DataFrame:
    """``query``, ``rank``, ``doc_id`` and ``score`` of the best documents for some queries."""
    terms = spark.createDataFrame(pa.table({"term": pa.array([b"", *queries.terms], pa.binary())}))
    lists = stored(index.join(F.broadcast(terms), "term"), folder)
    holding = {r["term"]: r["n"] for r in lists.groupBy("term").agg(F.sum(F.size("places")).alias("n")).collect()}
    weights = np.array([term_weight(documents, holding.get(t, 0)) for t in queries.terms], np.int64)

    def search_lists(lists: pd.DataFrame) -> pd.DataFrame:
        return _search_block(lists, queries, weights, documents, words, top)

    best = lists.groupBy("block").applyInPandas(search_lists, "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return best.select("query", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= top)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = stored(build_index(read_table(spark, folder, "documents")), run_folder(spark, "posting-lists"))
    return search(spark, index, read_table(spark, folder, "benchmark"))
