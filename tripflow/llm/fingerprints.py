"""Fingerprint texts so that similar ones differ in few bits, and find all within a distance.

Every term of a text, a word or two neighbouring ones, has a hash of 128 bits. Each bit of the
fingerprint is what most of the terms vote for, counted by their weights. Two fingerprints
within a radius differ in as many of their parts at most, and agree in the others: one table
for each choice of those parts, joined by their bits, finds all of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType

from tripflow.llm.texts import text_of, words_of
from tripflow.sources.tables import read_table

#: A fingerprint is kept as so many 64-bit numbers.
NUMBERS = 2
BITS = 64 * NUMBERS
#: Fingerprints with at most so many different bits are near.
RADIUS = 6
#: Parts of a fingerprint, 16 bits each. Near ones agree in all but as many parts as bits may differ.
PARTS = BITS // 16
#: The bits of each byte, the lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
#: Documents of a range of ids on average, and the most ranges that there may be.
RANGE, RANGES = 500, 1_000_000


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def simhash(words: np.ndarray) -> np.ndarray:
    """The fingerprint of a text by its words' hashes. A text without words has no bits set."""
    words = words.astype(np.uint64)
    pairs = _mixed(words[:-1] * np.uint64(3) + words[1:])
    terms, repeats = np.unique(np.concatenate([words, pairs]), return_counts=True)
    weights, places = 1 + np.log(repeats), np.arange(BITS // 8) * 256
    seeds = np.arange(1, NUMBERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    # Terms with equal bytes at a place vote alike there, so each byte is counted once.
    values = np.zeros(BITS // 8 * 256)
    for start in range(0, len(terms), 4096):
        hashes = _mixed(terms[start : start + 4096, None] + seeds).view(np.uint8)
        values += np.bincount((hashes + places).ravel(), np.repeat(weights[start : start + 4096], BITS // 8), len(values))
    votes = values.reshape(-1, 256) @ (BYTE_BITS.astype(float) * 2 - 1)
    return np.packbits(votes > 0, bitorder="little").view(np.int64)


@F.pandas_udf(ArrayType(LongType()))
def _simhash_of(words: pd.Series) -> pd.Series:
    return words.map(simhash)


@F.pandas_udf(BinaryType())
def _packed(text: pd.Series) -> pd.Series:
    packer = zstandard.ZstdCompressor(level=1)
    return text.map(lambda t: packer.compress(t.encode()))


@F.pandas_udf(StringType())
def _edited(packed: pd.Series, following: pd.Series) -> pd.Series:
    """Each text with its last half replaced by the start of the text that follows."""
    packer, edited = zstandard.ZstdDecompressor(), []
    for own, after in zip(packed, following, strict=True):
        text = packer.decompress(own).decode()
        half = len(text) // 2
        edited.append(text[: len(text) - half] + packer.decompress(after).decode()[:half])
    return pd.Series(edited)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, as :data:`NUMBERS` 64-bit numbers."""
    return _simhash_of(F.transform(words_of(text), lambda w: F.xxhash64(w)))


def distance(a: Column, b: Column) -> Column:
    """How many bits differ."""
    return sum(F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(NUMBERS))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits. Texts that have nothing in common agree in about half of them."""
    return 1 - distance(a, b) / BITS


def as_hex(numbers: Column) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(numbers[i]), 16, "0") for i in range(NUMBERS)]))


def _tables(prints: DataFrame, name: str, radius: int) -> DataFrame:
    """Each distinct fingerprint once for each choice of parts that near ones may agree in, with their bits as ``key``."""
    part = lambda i: F.shiftrightunsigned(F.col(name)[i // 4], 16 * (i % 4)).bitwiseAND(0xFFFF)
    keys = [F.struct(F.lit(n).alias("table"), F.xxhash64(*map(part, chosen)).alias("key")) for n, chosen in enumerate(combinations(range(PARTS), PARTS - radius))]
    return prints.distinct().select(name, F.explode(F.array(*keys)).alias("at")).select(name, "at.*")


def find_near(prints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All fingerprints within ``radius`` bits of each queried one.

    Both frames have a column ``fingerprint``. Returns each pair of distinct ``query`` and
    ``fingerprint`` once, with their ``distance``, which is 0 for itself. Equal texts share a
    fingerprint, so copies aren't listed one by one: join the result to the documents for them.
    Null fingerprints match nothing.
    """
    if not 0 <= radius < PARTS:
        raise ValueError(f"the radius must be from 0 to {PARTS - 1}")
    known = prints.select("fingerprint").where("fingerprint is not null")
    asked = queries.select(F.col("fingerprint").alias("query")).where("query is not null")
    pairs = _tables(asked, "query", radius).join(_tables(known, "fingerprint", radius), ["table", "key"])
    near = pairs.select("query", "fingerprint", distance(F.col("query"), F.col("fingerprint")).alias("distance"))
    return near.where(F.col("distance") <= radius).distinct()


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with a struct ``next``: the ``columns`` of the document with the next smaller doc_id.

    After the smallest id follows the greatest. Rows that share a doc_id follow each other by
    the first of ``columns``. Documents are ordered within ranges of ids; each range also gets the first
    documents of the range that follows.
    """
    ids = docs.select("doc_id")
    size = ids.agg(F.count("*").alias("n"), F.max("doc_id").alias("last")).first()
    every = max(RANGE, size["n"] // RANGES)
    # Ids that a hash picks lie about as far apart everywhere, however the ids are spread.
    is_bound = (F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0) | (F.col("doc_id") == F.lit(size["last"]))
    bounds = np.sort(ids.where(is_bound).distinct().toArrow()["doc_id"].to_numpy())

    @F.pandas_udf(LongType())
    def range_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, doc_id))

    own = F.struct(F.col("range"), F.lit(False).alias("ahead"))
    before = F.struct(((F.col("range") + 1) % max(len(bounds), 1)).alias("range"), F.lit(True).alias("ahead"))
    placed = docs.withColumn("range", range_of("doc_id")).withColumn("place", F.explode(F.when(is_bound, F.array(own, before)).otherwise(F.array(own))))
    order = Window.partitionBy("place.range").orderBy("place.ahead", F.desc("doc_id"), columns[0])
    followed = placed.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("not place.ahead")
    return followed.drop("range", "place")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, and of each with its last half replaced by the start of the next document.

    Returns ``doc_id``, ``n_chars``, ``fingerprint``, ``edited`` (the changed text), its
    ``edited_fingerprint``, and the fingerprint of the next document, ``next_fingerprint``. A
    null text counts as empty.
    """
    # Texts are packed while they are sorted, which halves what is moved.
    packed = _packed(text_of()).alias("packed")
    prints = docs.select("doc_id", F.char_length(text_of()).cast("long").alias("n_chars"), packed, fingerprint(text_of()).alias("fingerprint"))
    followed = with_next(prints, ["packed", "fingerprint"]).select(
        "doc_id", "n_chars", "fingerprint", _edited("packed", "next.packed").alias("edited"), F.col("next.fingerprint").alias("next_fingerprint")
    )
    return followed.withColumn("edited_fingerprint", fingerprint(F.col("edited")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how like it those of its edited text and of the next document are."""
    prints = edited_fingerprints(read_table(spark, folder, "documents"))
    return prints.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_hex(F.col("fingerprint")).alias("fingerprint"),
        as_hex(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
