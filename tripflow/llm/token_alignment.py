"""Align the tokens of two vocabularies on the same texts, and count which tokens go together.

Both vocabularies cut the bytes of a text into tokens. The ends of the vocabulary with fewer
tokens are searched for among the other's, in steps that double and then in halves. Ends that
both have cut the text into groups; the differences between the places found tell which
tokens overlap. How often two tokens do is then counted over all texts, and every text is
told how common its own links are.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripflow.llm.bpe_text import Codec, read_vocabulary
from tripflow.llm.texts import stored, text_of
from tripflow.session import run_folder
from tripflow.sources.tables import read_table

PIECES = "piece_bpe_32k.model"
#: Texts that are aligned at a time.
TOGETHER = 64
#: Most frequent pairs of tokens that are held by every task; all others are joined.
HELD_PAIRS = 4_000_000
ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<int>, times array<int>"


def gallop(values: np.ndarray, wanted: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each of ``wanted``, the place of the first of the rising ``values`` that is not less.

    The search leaves ``start`` in steps that double until it has passed the place, then halves
    what lies between. The last value must be at least as great as any wanted.
    """
    low, high, step = start.copy(), start.copy(), 1
    while True:
        down = np.flatnonzero((low > 0) & (values[low - 1] >= wanted))
        up = np.flatnonzero(values[high] < wanted)
        if not len(down) and not len(up):
            break
        low[down] = np.maximum(low[down] - step, 0)
        high[up] = np.minimum(high[up] + step, len(values) - 1)
        step *= 2
    while (low < high).any():
        middle = (low + high) >> 1
        less = values[middle] < wanted
        low, high = np.where(less & (low < high), middle + 1, low), np.where(less, high, middle)
    return low


@dataclass
class Vocabularies:
    """Two tokenizers: ``vocabulary``, the text of a byte-level vocabulary's JSON file, and ``pieces``, a model of word pieces."""

    vocabulary: str
    pieces: bytes

    @cached_property
    def codec(self) -> Codec:
        codec = Codec(self.vocabulary)
        codec.special = {}  # their strings within texts are text like any other
        return codec

    @cached_property
    def model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.pieces)

    @cached_property
    def piece_bytes(self) -> list[bytes]:
        ids = range(self.model.vocab_size())
        text_of_piece = lambda i: self.model.id_to_piece(i).replace("▁", " ").encode()
        return [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i) else text_of_piece(i) for i in ids]

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of each token of both."""
        own = np.zeros(max(self.codec.bytes) + 1, np.int64)
        for i, raw in self.codec.bytes.items():
            own[i] = len(raw)
        return own, np.array([len(b) for b in self.piece_bytes])

    @cached_property
    def written(self) -> list[str]:
        """Each token as it is written within its group: first those of the vocabulary, then the pieces, each with either separator."""
        a, b = (len(x) for x in self.lengths)
        return [f"{i}{end}" for i in range(a) for end in ",|"] + [f"{i}{end}" for i in range(b) for end in ",;"]

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """The tokens of each text after a space, or none where the pieces don't give that text back."""
        found = []
        for text, pieces in zip(texts, self.model.encode(texts, num_threads=1), strict=True):
            same = text and b"".join(map(self.piece_bytes.__getitem__, pieces)) == b" " + text.encode()
            found.append((self.codec.encode(" " + text), pieces) if same else ([], []))
        return found


def _concatenated(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(x) for x in lists], np.int64)
    return np.concatenate([np.array(x, np.int64) for x in lists]), sizes


def align(tokens: list[tuple[list[int], list[int]]], both: Vocabularies) -> dict[str, list]:
    """The groups and links of some texts by their tokens; the columns of :data:`ALIGNED` without the ids."""
    (a, n_a), (b, n_b) = (_concatenated([t[k] for t in tokens]) for k in (0, 1))
    texts, empty = len(tokens), np.zeros(0, np.int64)
    if not len(a):
        return {c: [0] * texts for c in ("n_a", "n_b", "n_groups", "n_links")} | {"groups": [""] * texts, "pairs": [empty] * texts, "times": [empty] * texts}
    ends = [np.cumsum(lengths[x]) for lengths, x in zip(both.lengths, (a, b), strict=True)]
    # The texts lie one after the other, so one search does for all. The shorter list drives it.
    swapped = len(b) < len(a)
    (short, long), (n_short, n_long) = (ends[::-1], (n_b, n_a)) if swapped else (ends, (n_a, n_b))
    text = np.repeat(np.arange(texts), n_short)
    rank = np.arange(len(short)) - (np.cumsum(n_short) - n_short)[text]
    found = gallop(long, short, (np.cumsum(n_long) - n_long)[text] + rank * n_long[text] // n_short[text])
    common = long[found] == short
    # A token overlaps those from behind the end before it up to the one that reaches its own end.
    first = np.append(0, (found + common)[:-1])
    links = found - first + 1
    link_text, other = np.repeat(text, links), np.arange(links.sum()) - np.repeat(np.cumsum(links) - links - first, links)
    own = np.repeat(np.arange(len(short)), links)
    pair = (a[other] if swapped else a[own]) * len(both.piece_bytes) + (b[own] if swapped else b[other])
    linked, times = np.unique((link_text << 32) | pair, return_counts=True)
    cuts = np.searchsorted(linked >> 32, np.arange(1, texts))

    ends_a, ends_b = (found[common], np.flatnonzero(common)) if swapped else (np.flatnonzero(common), found[common])
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[ends_a] = last_b[ends_b] = 1
    # Each group's tokens of the vocabulary are written before its pieces.
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.append(0, ends_b + 1)[group_a]] = 2 * a + last_a
    order[np.arange(len(b)) + (ends_a + 1)[group_b]] = 2 * (len(both.lengths[0]) + b) + last_b
    stops = np.cumsum(n_a + n_b)
    return {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": np.bincount(text[common], minlength=texts),
        "n_links": np.bincount(text, links, texts).astype(np.int64),
        "groups": ["".join(map(both.written.__getitem__, order[e - n : e].tolist()))[:-1] for e, n in zip(stops, n_a + n_b, strict=True)],
        "pairs": np.split((linked & (2**32 - 1)).astype(np.int32), cuts),
        "times": np.split(times.astype(np.int32), cuts),
    }


def align_documents(docs: DataFrame, vocabulary: str, pieces: bytes) -> DataFrame:
    """The aligned tokens of every text.

    Returns ``row`` (a number of its own for each row), ``doc_id``, the numbers of tokens of both
    (``n_a``, ``n_b``), of groups and of links, the ``groups`` as text (``a1,a2|b1;a3|b2,b3``), and
    the ``pairs`` of tokens that are linked with the ``times`` that they are. A pair is the first
    token's id times the number of pieces, plus the piece's id. A text that is null or empty, or
    that the pieces don't give back byte by byte, has no tokens.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, row = Vocabularies(vocabulary, pieces), TaskContext.get().partitionId() << 36
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(start, TOGETHER)
                found = align(both.encode(part.column(1).to_pylist()), both)
                rows = pa.array(np.arange(row, row + part.num_rows))
                row += part.num_rows
                lists = {c: pa.array(found.pop(c), pa.list_(pa.int32())) for c in ("pairs", "times")}
                others = [pa.array(found[c], pa.string() if c == "groups" else pa.int64()) for c in found]
                yield pa.RecordBatch.from_arrays([rows, part.column(0), *others, *lists.values()], ["row", "doc_id", *found, *lists])

    return docs.select("doc_id", text_of().alias("text")).mapInArrow(aligned, ALIGNED)


def count_links(aligned: DataFrame, pieces: int) -> DataFrame:
    """How often each ``pair`` is linked in all texts (``n``), and whether no other is linked more often with its piece (``best``)."""
    each = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("link.*")
    counts = each.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("n"))
    most = counts.groupBy((F.col("pair") % pieces).alias("piece")).agg(F.max("n").alias("most"))
    # There is one row for each piece of the vocabulary at most.
    return counts.join(F.broadcast(most), F.col("pair") % pieces == F.col("piece")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _held(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent pairs in order, with their counts and whether they are their piece's best: as many as fit ``most``."""
    top = 100_000  # higher counts are told as this one
    of_counts = {r["n"]: r["count"] for r in counts.groupBy(F.least("n", F.lit(top)).alias("n")).count().collect()}
    least, held = 2**62, 0
    for n in sorted(of_counts, reverse=True):
        held += of_counts[n]
        if held > most:
            break
        least = n
    often = counts.where(F.col("n") >= least).toArrow()
    order = np.argsort(often["pair"].to_numpy())
    return tuple(often[c].to_numpy()[order] for c in ("pair", "n", "best"))


def weigh_links(spark: SparkSession, aligned: DataFrame, counts: DataFrame, most: int = HELD_PAIRS) -> DataFrame:
    """``aligned`` with ``n_best``, the links that are their piece's best, and ``count_sum``, the counts of all its links."""
    shared = spark.sparkContext.broadcast(_held(counts, most))
    columns = [c for c in aligned.columns if c not in ("pairs", "times")]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, best = shared.value
        for batch in batches:
            pairs, times = (batch[c].flatten().to_numpy() for c in ("pairs", "times"))
            row = np.repeat(np.arange(batch.num_rows), batch["pairs"].value_lengths().to_numpy())
            place = np.minimum(np.searchsorted(held, pairs), max(len(held) - 1, 0))
            known = held[place] == pairs if len(held) else np.zeros(len(pairs), bool)
            add = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(add[0], row[known], times[known] * best[place[known]])
            np.add.at(add[1], row[known], times[known] * n[place[known]])
            offsets = np.append(0, np.cumsum(np.bincount(row[~known], minlength=batch.num_rows))).astype(np.int32)
            rest = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(x[~known])) for x in (pairs, times)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), *map(pa.array, add), *rest], [*columns, "n_best", "count_sum", "pairs", "times"])

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name in columns]
    found = stored(aligned.mapInArrow(weigh, ", ".join([*fields, "n_best long, count_sum long, pairs array<int>, times array<int>"])), run_folder(spark, "weighed-links"))
    each = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    more = each.join(counts, "pair").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more"))
    total = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).cast("long").alias(a)
    return found.join(more, "row", "left").select(*columns, total("n_best", "more_best"), total("count_sum", "more"))


def read_pieces(path: str | None = None) -> bytes:
    """The model file of word pieces, by default from the folder in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as f:
        return f.read()


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in two vocabularies: how they group, and how common its links are."""
    pieces, root = read_pieces(), run_folder(spark, "token-alignment")
    aligned = align_documents(read_table(spark, folder, "documents"), read_vocabulary(), pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = stored(aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"), f"{root}/aligned")
    counts = stored(count_links(aligned, SentencePieceProcessor(model_proto=pieces).vocab_size()), f"{root}/counts")
    return weigh_links(spark, aligned, counts).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
