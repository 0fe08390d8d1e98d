"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Texts with the same words are one text from the start. Every text gets 160 MinHash values;
texts that share a band of five are candidates. In a large group the texts are first compared
with one of them, which settles most and parts the rest by distance; what is left is compared
in blocks. A pair is compared a few MinHash values at a time and dropped as soon as it is very
unlikely to reach the threshold; all other pairs are verified on their full shingle sets.
That connects all similar texts. How many others each is similar to is then counted within
the classes found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.texts import stored, text_of, words_of
from tripflow.session import run_folder
from tripflow.sources.tables import read_table

SHINGLE, THRESHOLD = 5, 0.8
#: 32 bands of 5 values: a pair at the threshold shares none of them 3 times in a million.
BANDS, ROWS = 32, 5
#: Values compared at a time, and the probability of a link below which a pair is dropped.
STEP, TOLERANCE = 16, 1e-5
#: Texts of a group that are all compared with one another at once.
SMALL = 8
#: How often a larger group is parted by distance from one text, and the size of the blocks compared after that.
PARTINGS, BLOCK = 2, 500
SKETCH = "doc_id long, text_key string, signature binary, shingles binary, bands array<long>"


def shingles_of(words: np.ndarray) -> np.ndarray:
    """The distinct 32-bit shingle hashes of a text's word hashes; a shorter text is one shingle."""
    words = words.astype(np.uint64)
    size = min(SHINGLE, len(words))
    if not size:
        return np.zeros(0, np.uint32)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : len(words) - size + 1 + k]
    total ^= total >> np.uint64(29)
    return np.unique((total * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32))


def signature_of(shingles: np.ndarray) -> np.ndarray:
    """The least value of the shingles under each of 160 hash functions."""
    random = np.random.Generator(np.random.Philox(key=5))
    factors, shifts = random.integers(0, 2**32, (2, BANDS * ROWS, 1), np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[start : start + 4096] * (factors | np.uint32(1)) + shifts).min(1))
    return least


@cache
def least_matches(threshold: float) -> list[int]:
    """How many of the first 16, 32, ... values must match for a pair to stay.

    With all similarities equally likely beforehand, m matches among n values make the
    similarity Beta(m + 1, n - m + 1) distributed.
    """
    x = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(x) + (n - m) * np.log(1 - x)
            weight = np.exp(log - log.max())
            if weight[x >= threshold].sum() >= TOLERANCE * weight.sum():
                out.append(m)
                break
    return out


def similarity(a: tuple[bytes, bytes], b: tuple[bytes, bytes], threshold: float) -> float:
    """The Jaccard similarity of two texts' (signature, shingles), or 0 once it can't reach the threshold."""
    same = (np.frombuffer(a[0], np.uint32) == np.frombuffer(b[0], np.uint32)).reshape(-1, STEP).sum(1).cumsum()
    if (same < least_matches(threshold)).any():
        return 0.0
    left, right = np.frombuffer(a[1], np.uint32), np.frombuffer(b[1], np.uint32)
    common = len(np.intersect1d(left, right, assume_unique=True))
    return common / max(len(left) + len(right) - common, 1)


def _sketches(docs: DataFrame) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, key, words in zip(batch["doc_id"], batch["text_key"], batch["words"], strict=True):
                shingles = shingles_of(words)
                signature = signature_of(shingles)
                parts = signature.reshape(BANDS, ROWS).astype(np.uint64)
                band = np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    band = (band ^ parts[:, k]) * np.uint64(0x9E3779B97F4A7C15)
                    band ^= band >> np.uint64(31)
                rows.append((doc_id, key, signature.tobytes(), shingles.tobytes(), band.astype(np.int64) if len(shingles) else []))
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "signature", "shingles", "bands"])

    words = docs.select("doc_id", words_of(text_of()).alias("words"))
    hashed = words.select("doc_id", F.md5(F.array_join("words", " ")).alias("text_key"), F.transform("words", lambda w: F.xxhash64(w)).alias("words"))
    return hashed.mapInPandas(sketch, SKETCH)


def _compared(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """``a``, ``b`` and their similarity ``j``."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            each = zip(x["sa"], x["ha"], x["sb"], x["hb"], strict=True)
            yield pd.DataFrame({"a": x["a"], "b": x["b"], "j": [similarity((sa, ha), (sb, hb), threshold) for sa, ha, sb, hb in each]})

    side = lambda name: sketches.select(F.col("doc_id").alias(name), F.col("signature").alias(f"s{name}"), F.col("shingles").alias(f"h{name}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").mapInPandas(compare, "a long, b long, j double")


def linked_texts(signatures: np.ndarray, shingles: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which of some texts are similar to which: a matrix of truth values."""
    n, sizes = len(shingles), np.array([len(x) for x in shingles])
    same, open_pairs = np.zeros((n, n), np.int16), np.ones((n, n), bool)
    for step, least in enumerate(least_matches(threshold)):
        for column in signatures.T[step * STEP : (step + 1) * STEP]:
            same += column[:, None] == column
        open_pairs &= same >= least
    _, place, counts = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(n), sizes), counts > 1
    column = (np.cumsum(shared) - 1)[place]
    order = np.argsort(column, kind="stable")
    order = order[shared[place[order]]]
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(shared.sum()), 2048):
        chosen = slice(*np.searchsorted(column, [start, start + 2048]))
        holds = np.zeros((n, 2048), np.float32)
        holds[owner[chosen], column[chosen] - start] = 1
        common += holds @ holds.T
    return open_pairs & (common >= threshold * (sizes[:, None] + sizes - common).astype(np.float64) - 1e-9)


def block_links(ids: np.ndarray, signatures: np.ndarray, shingles: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links that connect all similar texts of a block, one fewer than texts at most."""
    linked, n = linked_texts(signatures, shingles, threshold), len(ids)
    links, new = [], np.ones(n, bool)
    for root in range(n):
        queue = [root] if new[root] else []
        new[root] = False
        for x in queue:
            found = np.flatnonzero(linked[x] & new)
            new[found] = False
            queue += found.tolist()
            links += [tuple(sorted((int(ids[x]), int(ids[y])))) for y in found]
    return links


def _in_blocks(groups: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Links within groups (``band``, ``n``, ``b``) of any size: each two blocks of a group meet in one task."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for members in batch["members"]:
                ids = np.array([m["b"] for m in members])
                signatures = np.stack([np.frombuffer(m["signature"], np.uint32) for m in members])
                links = block_links(ids, signatures, [np.frombuffer(m["shingles"], np.uint32) for m in members], threshold)
                yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("b"), blocks)
    each = groups.select("band", "b", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"), blocks.alias("blocks"))
    # A block meets itself only where there is no other.
    each = each.where("own != other or blocks = 1").select("band", "b", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    full = each.join(sketches.select(F.col("doc_id").alias("b"), "signature", "shingles"), "b")
    return full.groupBy("band", "x", "y").agg(F.collect_list(F.struct("b", "signature", "shingles")).alias("members")).select("members").mapInPandas(link, "a long, b long")


def find_links(spark: SparkSession, sketches: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """Links that connect all similar texts. ``members``: ``band`` and ``doc_id``.

    Small groups are compared in full, which is at most half of :data:`SMALL` pairs for each
    member. In a larger group only the first text meets all others. By their distance from
    it the others fall into two new groups: those that may be like a settled text, and those
    that are too far for that. Texts within their own distance of both bounds go to either.
    Texts that earlier links have joined under one label need no further comparison. After
    :data:`PARTINGS` rounds the groups that are still large are compared in blocks.
    """
    folder, number, links = run_folder(spark, "similar-documents"), 0, None
    near = 1 - 2 * (1 - threshold)
    members = members.withColumn("label", F.col("doc_id"))
    while True:
        members = stored(members, f"{folder}/members-{number}")
        groups = members.groupBy("band").agg(F.min(F.struct("doc_id", "label")).alias("first"), F.count("*").alias("n"), F.min("label").alias("l"), F.max("label").alias("m"))
        groups = groups.where("l < m").select("band", F.col("first.doc_id").alias("a"), F.col("first.label").alias("la"), "n")
        placed = members.select("band", F.col("doc_id").alias("b"), F.col("label").alias("lb")).join(groups, "band")
        if number == 0:
            # Most texts share no band with another; later steps needn't carry their sketches.
            sketches = stored(sketches.join(placed.select(F.col("b").alias("doc_id")).distinct(), "doc_id", "left_semi").drop("bands"), f"{folder}/sketches")
        left = placed.where(F.col("n") <= SMALL).select("band", F.col("b").alias("a"), F.col("lb").alias("la"))
        small = placed.where(F.col("n") <= SMALL).select("band", "b", "lb").join(left, "band").where("a < b and la != lb")
        large = placed.where((F.col("n") > SMALL) & (F.col("a") < F.col("b")) & F.lit(number < PARTINGS))
        pairs = small.select("a", "b").unionByName(large.where("la != lb").select("a", "b")).distinct()
        judged = stored(_compared(pairs, sketches, near), f"{folder}/pairs-{number}")
        found = judged.where(F.col("j") >= threshold).select("a", "b").distinct()
        links = found if links is None else links.unionByName(found)
        if number == PARTINGS:
            rest = stored(_in_blocks(placed.where(F.col("n") > SMALL), sketches, threshold), f"{folder}/blocks")
            return links.unionByName(rest).distinct()
        if large.isEmpty():
            return links
        j = F.coalesce("j", F.lit(1.0))  # not compared: joined already
        sides = F.when(j >= threshold, F.array(F.lit(0))).when(j >= near, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1)))
        label = F.when(j >= threshold, F.least("la", "lb")).otherwise(F.col("lb")).alias("label")
        parted = large.join(judged, ["a", "b"], "left").select("band", "a", F.col("b").alias("doc_id"), label, F.explode_outer(sides).alias("side"))
        members = parted.select(F.xxhash64("band", "a", "side").alias("band"), "doc_id", "label")
        number += 1


def classes_of(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``doc_id`` and the smallest id that it is connected with, for all texts with links."""
    folder, number = run_folder(spark, "classes"), 0
    both = stored(links.union(links.select("b", "a")).distinct(), f"{folder}/links")
    labels = both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.first("a")).alias("class_id"))
    while True:
        labels = stored(labels, f"{folder}/labels-{number}")
        near = both.join(labels, both.b == labels.doc_id).groupBy("a").agg(F.min("class_id").alias("near"))
        step = labels.join(near, labels.doc_id == near.a).select("doc_id", F.least("class_id", "near").alias("next"), "class_id")
        if step.where("next < class_id").isEmpty():
            return labels
        # Also take over the label of one's label, which halves the way.
        hop = labels.select(F.col("doc_id").alias("next"), F.col("class_id").alias("far"))
        labels = step.drop("class_id").join(hop, "next", "left").select("doc_id", F.least("next", "far").alias("class_id"))
        number += 1


def _partners(texts: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """How many documents have another text that is similar to a document's own: ``first``, ``partners``.

    ``texts`` has each distinct text once (``first``), with its ``class_id`` and its ``copies``.
    Similar texts share a class, so only those are compared. A class is cut into blocks, and
    each two blocks meet in one task, which adds up the partners and gives no pairs.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for x, y, members in zip(batch["x"], batch["y"], batch["members"], strict=True):
                signatures = np.stack([np.frombuffer(m["signature"], np.uint32) for m in members])
                linked = linked_texts(signatures, [np.frombuffer(m["shingles"], np.uint32) for m in members], threshold)
                own = np.array([m["own"] for m in members])
                np.fill_diagonal(linked, False)
                # Within a block, pairs count where it meets itself.
                linked &= (own[:, None] != own) | (x == y)
                partners = linked @ np.array([m["copies"] for m in members])
                yield pd.DataFrame({"first": [m["first"] for m in members], "partners": partners})

    sizes = texts.groupBy("class_id").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    placed = texts.join(sizes, "class_id").select("class_id", "first", "copies", F.pmod(F.xxhash64("first"), blocks).alias("own"), F.sequence(F.lit(0).cast("long"), blocks - 1).alias("others"))
    met = placed.select("*", F.explode("others").alias("other")).drop("others").withColumn("x", F.least("own", "other")).withColumn("y", F.greatest("own", "other"))
    full = met.join(sketches.select(F.col("doc_id").alias("first"), "signature", "shingles"), "first")
    member = F.struct("first", "own", "copies", "signature", "shingles")
    blocks_met = full.groupBy("class_id", "x", "y").agg(F.collect_list(member).alias("members")).select("x", "y", "members")
    return blocks_met.mapInPandas(count, "first long, partners long").groupBy("first").agg(F.sum("partners").alias("partners"))


def _classes(spark: SparkSession, docs: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Each document's ``doc_id``, the ``first`` document with the same words and the ``class_id``; and the sketches of all."""
    sketches = stored(_sketches(docs), run_folder(spark, "sketches"))
    firsts = sketches.groupBy("text_key").agg(F.min("doc_id").alias("first"))
    copies = sketches.select("doc_id", "text_key").join(firsts, "text_key").select("doc_id", "first")
    unique = sketches.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id", F.explode_outer("bands").alias("band"))
    links = find_links(spark, sketches, unique.where("band is not null").distinct(), threshold)
    classes = classes_of(spark, links).withColumnRenamed("doc_id", "first")
    found = copies.join(classes, "first", "left").select("doc_id", "first", F.coalesce("class_id", "first").alias("class_id"))
    return found, sketches


def group_similar(spark: SparkSession, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, its ``class_id`` and its ``links``.

    The class is the smallest doc_id among the documents it is connected with, or its own.
    ``links`` counts all other documents that are similar to it, copies of its words
    included. Null texts and texts without words are copies of each other. Rows that
    share a doc_id give one row each.
    """
    found, sketches = _classes(spark, docs, threshold)
    found = stored(found, run_folder(spark, "similar-classes"))
    texts = found.groupBy("first", "class_id").agg(F.count("*").alias("copies"))
    partners = _partners(texts, sketches, threshold)
    counted = texts.join(partners, "first", "left").select("first", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).cast("long").alias("links"))
    return found.join(counted, "first").select("doc_id", "class_id", "links")


def keep_first(spark: SparkSession, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each class, that with the smallest doc_id."""
    dropped = _classes(spark, docs, threshold)[0].where("doc_id != class_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of similar documents that every document belongs to."""
    return group_similar(spark, read_table(spark, folder, "documents"))
