"""Remove passages of 100 bytes or more that already occur earlier in the corpus.

Every string of 100 bytes holds an anchor: the 32 bytes with the least hash among those in
it. Equal strings have equal anchors, so only the surroundings of anchors that occur twice
matter. Equal surroundings count once, by their hash. Anchors with several surroundings get
these as bytes: strings that reach about as far to the left form a group, which keeps what
all of them share as one sign. A group's texts are put in suffix order, in which equal
strings are neighbours, and all but the earliest are removed. A very large group is split
further by how far its strings reach, down to single strings, which a plain count settles.

The suffix order is built from groups of suffixes that begin with the same Lyndon word.
Pointers to the next smaller suffix give the words; groups follow the order of their words,
and one pass over the finished part of the order puts each group's suffixes in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.texts import stored, text_of
from tripflow.session import run_folder
from tripflow.sources.tables import read_table

LENGTH, ANCHOR = 100, 32
SPREAD = LENGTH - ANCHOR
#: Members of a group that are put in order at once; larger groups are split first.
TOGETHER = 4000
#: Into how many ranges of reach a group is split.
PARTS = 3
#: Neither byte occurs in UTF-8: what a group shares, and a zero byte of a text.
SHARED, ZERO = b"\xff", b"\xfe"


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``size`` neighbours."""
    width = 1
    while width * 2 <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def anchors_of(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the anchors in a text, their hashes and those of up to 68 bytes on either side."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Zeros stand for what is missing at the text's ends, as bytes count from one.
    h = np.zeros(len(data) + 2 * SPREAD, np.uint64)
    h[SPREAD:-SPREAD] = np.frombuffer(data, np.uint8)
    h[SPREAD:-SPREAD] += np.uint64(1)
    width = 1
    while width < ANCHOR:
        h = (h[:-width] * np.uint64(0x9E3779B97F4A7C15)) ^ (h[width:] + (h[width:] >> np.uint64(29)))
        width *= 2
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    inner = h[SPREAD:-SPREAD]
    least = _sliding(inner, SPREAD + 1, np.minimum)
    edge = np.zeros(SPREAD, np.uint64)
    places = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), SPREAD + 1, np.maximum) == inner)
    around = np.zeros(len(places), np.uint64)
    for step in (0, 32, 64, 96, 128, 2 * SPREAD):
        around = (around ^ h[places + step]) * np.uint64(0x94D049BB133111EB)
        around ^= around >> np.uint64(31)
    return places, inner[places].view(np.int64), around.view(np.int64)


def suffix_order(text: bytes) -> list[int]:
    """The starts of all suffixes of ``text`` in their order."""
    size = len(text)
    smaller = [size] * (size + 1)
    groups: dict[bytes, int] = {}
    words: list[bytes] = [b""] * size
    for i in range(size - 1, -1, -1):
        end, word = i + 1, text[i : i + 1]
        # Two neighbouring Lyndon words of which the first is smaller make one.
        while end < size and word < words[end]:
            end = smaller[end]
            word = text[i:end]
        smaller[i], words[i] = end, word
        groups[word] = groups.get(word, 0) + 1
    free, at = {}, 0
    for word in sorted(groups):
        free[word] = at
        at += groups[word]
    waiting: list[list[int]] = [[] for _ in range(size + 1)]
    for i in range(size):
        waiting[smaller[i]].append(i)
    order = [size] * size
    # Suffixes of one group differ only behind their word, and what follows is in place already.
    for i in waiting[size]:
        order[free[words[i]]] = i
        free[words[i]] += 1
    for at in range(size):
        for i in waiting[order[at]]:
            order[free[words[i]]] = i
            free[words[i]] += 1
    return order


def later_copies(members: list[tuple[bytes, bytes, tuple[int, int]]], low: int, high: int) -> list[tuple[int, int]]:
    """Starts (doc_id, place) of strings of one group that start earlier elsewhere.

    ``members``: the bytes to the left and right of what the group shares, and the anchor's
    place. The strings reach ``low`` to ``high`` bytes to the anchor's left.
    """
    # In falling order no Lyndon word reaches beyond its member.
    parts = sorted(((left.replace(b"\0", ZERO) + SHARED + right.replace(b"\0", ZERO), len(left), at) for left, right, at in members), reverse=True)
    text = b"\0".join(p[0] for p in parts)
    owner = [i for i, p in enumerate(parts) for _ in range(len(p[0]) + 1)]
    begins = np.cumsum([0] + [len(p[0]) + 1 for p in parts]).tolist()
    size = high - low + 1
    out: list[tuple[int, int]] = []
    equal: list[tuple[int, int]] = []
    before = None
    for start in suffix_order(text):
        part, left, (doc, place) = parts[owner[start]]
        offset = start - begins[owner[start]]
        if offset > left or offset + size > len(part):
            continue
        string = part[offset : offset + size]
        if string != before:
            out += sorted(equal)[1:]
            equal, before = [], string
        equal.append((doc, place - low - left + offset))
    return out + sorted(equal)[1:]


def _without_firsts(rows: DataFrame, firsts: DataFrame, by: list[str]) -> DataFrame:
    """Rows that have an equal one earlier, with all of their strings as one range of starts."""
    repeated = firsts.where("n > 1").select(*by, "first")
    later = rows.join(repeated, by).where("first.doc_id != doc_id or first.place != place")
    return later.select("doc_id", (F.col("place") - F.col("most")).alias("begin"), (F.col("place") - F.col("least")).alias("last"))


def _split(rows: DataFrame) -> DataFrame:
    """Each row once for each range of reach, with what all strings of that range share moved to the key."""
    low, high, n = F.col("low"), F.col("high"), F.length("left")
    step = F.ceil((high - low + 1) / PARTS).cast("int")
    each = rows.select("*", F.explode(F.sequence(low, high, step)).alias("from")).withColumn("to", F.least(F.col("from") + step - 1, high))
    a, b = F.col("from") - low, high - F.col("to")
    begin = F.greatest(n - (F.col("to") - low), F.lit(0))
    return (
        each.where((n >= a) & (F.length("right") >= b))
        .select(
            F.xxhash64("key", F.substring("left", n - a + 1, a), F.substring("right", F.lit(1), b), "from").alias("key"),
            "doc_id",
            "place",
            F.col("from").alias("low"),
            F.col("to").alias("high"),
            F.substring("left", begin + 1, n - a - begin).alias("left"),
            F.substring("right", b + 1, F.col("to") - F.col("from")).alias("right"),
        )
        .withColumn("most", F.col("low") + F.length("left"))
        .withColumn("least", F.col("high") - F.length("right"))
        .where("least <= most")
    )


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for m in batch.itertuples(index=False):
            members = [(x["left"], x["right"], (x["first"]["doc_id"], x["first"]["place"])) for x in m.members]
            found += later_copies(members, m.low, m.high)
        starts = np.array(sorted(set(found)), np.int64).reshape(-1, 2)
        # Neighbouring starts make one range.
        step = np.diff(starts, axis=0)
        breaks = np.flatnonzero((step[:, 0] != 0) | (step[:, 1] != 1))
        heads, tails = np.concatenate([[0], breaks + 1])[: len(starts)], np.concatenate([breaks, [len(starts) - 1]])[: len(starts)]
        yield pd.DataFrame({"doc_id": starts[heads, 0], "begin": starts[heads, 1], "last": starts[tails, 1]})


def find_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Ranges of starts (``doc_id``, ``begin``, ``last``) of strings that occur earlier."""
    folder, number = run_folder(spark, "repeated-passages"), 0
    texts = docs.where("doc_id is not null").select("doc_id", F.encode(text_of(), "UTF-8").alias("data"))

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchors_of(d) for d in batch["data"]]
            counts = [len(p) for p, _, _ in found]
            place = np.concatenate([p for p, _, _ in found])
            size = np.repeat(batch["data"].map(len).to_numpy(), counts)
            yield pd.DataFrame({
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), counts),
                "place": place,
                "key": np.concatenate([h for _, h, _ in found]),
                "around": np.concatenate([h for _, _, h in found]),
                "most": np.minimum(place, SPREAD),
                "least": np.maximum(place + LENGTH - size, 0),
            })

    marks = stored(texts.mapInPandas(mark, "doc_id long, place int, key long, around long, most int, least int"), f"{folder}/marks")
    # Stored, such counts are small enough to broadcast, or joined with hot keys split.
    twice = stored(marks.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), f"{folder}/twice")
    marks = stored(marks.join(twice, "key"), f"{folder}/repeated")
    first = F.min(F.struct("doc_id", "place")).alias("first")
    firsts = stored(marks.groupBy("key", "around").agg(first, F.count("*").alias("n")), f"{folder}/firsts")
    ranges = [stored(_without_firsts(marks, firsts, ["key", "around"]), f"{folder}/ranges")]

    several = stored(firsts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), f"{folder}/several")
    places = firsts.join(several, "key").groupBy("first.doc_id").agg(F.collect_list(F.struct("key", "first.place")).alias("places"))
    place = F.col("at.place")
    begin = F.greatest(place - SPREAD, F.lit(0))
    rows = texts.join(places, "doc_id").select("doc_id", "data", F.explode("places").alias("at")).select(
        "at.key",
        "doc_id",
        "at.place",
        F.lit(0).alias("low"),
        F.lit(SPREAD).alias("high"),
        F.substring("data", begin + 1, place - begin).alias("left"),
        F.substring("data", place + ANCHOR + 1, F.lit(SPREAD)).alias("right"),
    )
    while True:
        rows = stored(_split(rows), f"{folder}/rows-{number}")
        by = ["key", "low", "high", "left", "right"]
        firsts = stored(rows.groupBy(by).agg(first, F.count("*").alias("n")), f"{folder}/firsts-{number}")
        ranges.append(stored(_without_firsts(rows, firsts, by), f"{folder}/ranges-{number}"))
        sizes = stored(firsts.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), f"{folder}/sizes-{number}")
        groups = firsts.join(sizes, "key")
        small = groups.where(F.col("members") <= TOGETHER).groupBy("key", "low", "high").agg(F.collect_list(F.struct("left", "right", "first")).alias("members"))
        ranges.append(stored(small.select("low", "high", "members").mapInPandas(_compare, "doc_id long, begin int, last int"), f"{folder}/compared-{number}"))
        rows = groups.where(F.col("members") > TOGETHER).select("key", "first.doc_id", "first.place", "low", "high", "left", "right")
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, ranges)
        number += 1


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """What is left of each text: ``doc_id``, ``kept`` bytes, ``n_bytes``, ``n_removed``, ``n_spans``.

    Overlapping strings count, and all are judged on the texts as they came. A null text
    counts as empty. Rows that share a doc_id are taken for the same text. Texts without a
    doc_id stay whole.
    """

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, data, ranges in zip(batch["doc_id"], batch["data"], batch["ranges"], strict=True):
                change = np.zeros(len(data) + 1, np.int64)
                if ranges is not None:
                    # Rows that share a doc_id can differ in length.
                    np.add.at(change, np.minimum([r["begin"] for r in ranges], len(data)), 1)
                    np.add.at(change, np.minimum([r["last"] + LENGTH for r in ranges], len(data)), -1)
                gone = change.cumsum()[:-1] > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((doc_id, np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), int(gone.sum()), spans))
            yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    ranges = find_repeats(spark, docs).groupBy("doc_id").agg(F.collect_set(F.struct("begin", "last")).alias("ranges"))
    texts = docs.select("doc_id", F.encode(text_of(), "UTF-8").alias("data")).join(ranges, "doc_id", "left")
    return texts.mapInPandas(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    left = remove_repeats(spark, read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
