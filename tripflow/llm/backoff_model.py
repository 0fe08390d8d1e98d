"""Score texts by a Katz backoff model that is learnt from the corpus itself.

Counts are discounted after Good and Turing; what that frees for a word's successors is
given to the successors never seen after it, in proportion to their single-word
probability, so the probabilities after each word sum to exactly one. Words and pairs are
counted over all training texts and kept in tables.

A text's score is the sum of what each word gives by itself (its probability and the weight
with which it backs off) and of each seen pair's gain over backing off. Every task holds the
most frequent words and pairs. Other pairs of these words are named by the words' numbers and
travel many to a row, as there are nearly as many as words in all texts. Pairs with a rarer word
are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.language_profiles import held_out
from tripflow.llm.texts import stored
from tripflow.session import run_folder
from tripflow.sources.tables import read_table

#: Most frequent words and pairs that are held by every task.
KNOWN_WORDS, KNOWN_PAIRS = 1_000_000, 500_000
#: Words whose values are broadcast at most; more are joined by a shuffle.
BROADCAST_WORDS = 1_000_000
#: Places for held pairs, a power of two. Of pairs with the same place, the most frequent is held.
PLACES = 2**20
#: Pairs that a task adds up at a time.
TOGETHER = 4_000_000
#: Tokens whose pairs lie in one row, about, and rows that are compared in one task.
PER_PART, PARTS_TOGETHER = 500_000, 4
#: Bytes of texts that are taken apart at a time; a longer text is taken by itself.
TEXT_BYTES = 8_000_000
#: Counts above this are taken as they are.
RELIABLE = 5
END = b"\n"  # not a word, so it can't be one of a text's own

PAIRS = "part int, first array<int>, second array<int>, n array<long>, rare_first array<long>, rare_second array<long>, rare_n array<long>"


@dataclass
class Tokens:
    """The tokens of some texts: ``word`` has a hash for each distinct one, ``at`` each token's place in it, ``sizes`` each text's tokens."""

    word: np.ndarray
    at: np.ndarray
    sizes: np.ndarray

    @property
    def inside(self) -> np.ndarray:
        """Whether each token is followed by another of the same text."""
        inside = np.ones(len(self.at), bool)
        inside[np.cumsum(self.sizes) - 1] = False
        return inside


def tokens_of(texts: pa.Array) -> Tokens:
    """The words of each text, with A-Z made small, and its end."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    found = parts.flatten().dictionary_encode()
    names, at = found.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False), found.indices.to_numpy()
    text = np.repeat(np.arange(len(parts)), pc.list_value_length(parts).to_numpy())
    if (blank := np.flatnonzero(names == b"")).size:  # before the first word or after the last
        text, at = text[at != blank[0]], at[at != blank[0]]
    tokens = np.full(len(at) + len(parts), len(names), np.int64)
    tokens[np.arange(len(at)) + text] = at
    hashes = pd.util.hash_array(np.append(names, np.array([END], object)), categorize=False)
    return Tokens(hashes.view(np.int64), tokens, np.bincount(text, minlength=len(parts)) + 1)


def discounts(of_counts: dict[int, int]) -> np.ndarray:
    """What share of a count of 0 to :data:`RELIABLE` is kept, by the number of types with each count.

    Where the numbers are too few or too uneven for the estimate, nothing is taken off.
    """
    n = [of_counts.get(r, 0) for r in range(RELIABLE + 2)]
    kept = np.ones(RELIABLE + 1)
    if n[1] and all(n[1:]):
        most = (RELIABLE + 1) * n[-1] / n[1]
        for r in range(1, RELIABLE + 1):
            d = ((r + 1) * n[r + 1] / (r * n[r]) - most) / (1 - most) if most < 1 else 1.0
            kept[r] = d if 0 < d < 1 else 1.0
    return kept


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in groups whose texts have about :data:`TEXT_BYTES`."""
    for batch in batches:
        group = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // TEXT_BYTES
        ends = [*(np.flatnonzero(np.diff(group)) + 1), len(batch)]
        for start, end in zip([0, *ends], ends, strict=False):
            if end > start:
                yield batch.slice(start, end - start)


@dataclass
class BackoffModel:
    """``words``: table of all words with their count ``n``, the log10 of their probability
    (``single``) and of their backoff weight (``weight``). ``pairs``: table of the seen pairs of
    frequent words, in ``parts`` parts. ``gains``: each other seen pair's log10 gain over backing
    off. ``unseen``: log10 of the probability that a word is none of the training words.
    ``kept``: what share of a pair's count is kept.

    ``held`` is with every task: the frequent words and pairs.
    """

    words: DataFrame
    pairs: DataFrame
    gains: DataFrame
    tokens: int
    types: int
    unseen: float
    parts: int
    kept: np.ndarray
    held: Broadcast


@dataclass
class Held:
    """``hashes``: the frequent words in order; a word's number is its place. ``known``: their counts.
    ``value``: the sum of their log10 ``single`` and ``weight``. ``pairs`` and ``gain``: the frequent pairs,
    each at the place that :func:`_place` gives."""

    hashes: np.ndarray
    known: np.ndarray
    value: np.ndarray
    single: np.ndarray
    own: np.ndarray
    pairs: np.ndarray
    gain: np.ndarray

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The number of each word, -1 for rarer ones."""
        if not len(self.hashes):
            return np.full(len(words), -1)
        place = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[place] == words, place, -1)


def _sent(words: DataFrame, types: int) -> DataFrame:
    return F.broadcast(words) if types <= BROADCAST_WORDS else words


def _discounted(count: Column, kept: np.ndarray) -> Column:
    return count * F.coalesce(*[F.when(count == r, F.lit(float(kept[r]))) for r in range(1, RELIABLE + 1)], F.lit(1.0))


def _kept_of(n: np.ndarray, kept: np.ndarray) -> np.ndarray:
    return n * np.append(kept, 1.0)[np.minimum(n, RELIABLE + 1)]


def _pair_key(first, second):
    """One number for a pair of word hashes, of columns or of arrays."""
    return F.shiftleft(first, 1).bitwiseXOR(second) if isinstance(first, Column) else (first << 1) ^ second


def _place(pair: np.ndarray) -> np.ndarray:
    return ((pair >> 32) * 40503 + pair) & (PLACES - 1)


def _part(pair: np.ndarray, known: np.ndarray, parts: int) -> np.ndarray:
    """The part in which a pair of numbered words is counted. Successors of very frequent words are spread over all parts."""
    first, second = pair >> 32, pair & 0xFFFFFFFF
    return (first + np.where(known[first] >= PER_PART // 10, second, 0)) % parts


def _tasks(parts: int) -> int:
    return parts // PARTS_TOGETHER + 1


def _summed(key: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where each distinct key occurs first, in the keys' order, and the sums of its values."""
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(key) else np.zeros(0, np.int64)
    return order[starts], *[np.add.reduceat(v[order], starts) if len(key) else v for v in values]


def _lists(part: np.ndarray, parts: int, values: list[np.ndarray]) -> list[pa.Array]:
    """For each array of values, a list for each part."""
    order = np.argsort(part, kind="stable")
    ends = np.append(0, np.cumsum(np.bincount(part, minlength=parts))).astype(np.int32)
    return [pa.ListArray.from_arrays(ends, v[order]) for v in values]


def _rows(lists: dict[str, pa.Array]) -> pa.RecordBatch:
    """A row for each part that has any values."""
    rows = pa.record_batch({"part": pa.array(np.arange(len(next(iter(lists.values()))), dtype=np.int32)), **lists})
    lengths = [pc.fill_null(pc.list_value_length(v), 0).to_numpy(zero_copy_only=False) for v in lists.values()]
    return rows.take(pa.array(np.flatnonzero(np.sum(lengths, axis=0))))


def _flat(batches: Iterator[pa.RecordBatch], types: dict[str, type]) -> list[np.ndarray]:
    """All values of some list columns."""
    found = {name: [np.zeros(0, kind)] for name, kind in types.items()}
    for batch in batches:
        for name in found:
            found[name].append(batch.column(name).flatten().to_numpy(zero_copy_only=False))
    return [np.concatenate(v) for v in found.values()]


PAIR_LISTS = {"first": np.int32, "second": np.int32, "n": np.int64, "rare_first": np.int64, "rare_second": np.int64, "rare_n": np.int64}


def _pair_rows(pair: np.ndarray, n: np.ndarray, first: np.ndarray, second: np.ndarray, rare_n: np.ndarray, known: np.ndarray, parts: int) -> pa.RecordBatch:
    """Pairs of numbered words and pairs of hashes with their counts, each added up, a row for each part."""
    at, n = _summed(pair, n)
    pair = pair[at]
    lists = _lists(_part(pair, known, parts), parts, [(pair >> 32).astype(np.int32), (pair & 0xFFFFFFFF).astype(np.int32), n])
    at, rare_n = _summed(_pair_key(first, second), rare_n)
    lists += _lists(_pair_key(first, second)[at] % parts, parts, [first[at], second[at], rare_n])
    return _rows(dict(zip(PAIR_LISTS, lists, strict=True)))


def _pairs(docs: DataFrame, held: Broadcast, parts: int) -> DataFrame:
    """How often each word is followed by each other; each task adds up its own pairs first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, waiting, size = held.value, [], 0
        rows = lambda: _pair_rows(*[np.concatenate(x) for x in zip(*waiting, strict=True)], words.known, parts)
        for batch in _pieces(batches):
            tokens = tokens_of(batch.column("text"))
            number, follows = words.numbers(tokens.word)[tokens.at], tokens.inside[:-1]
            both = (number[:-1] >= 0) & (number[1:] >= 0)
            pair = ((number[:-1] << 32) | number[1:])[follows & both]
            rare = np.flatnonzero(follows & ~both)
            first, second = tokens.word[tokens.at[rare]], tokens.word[tokens.at[rare + 1]]
            waiting.append((pair, np.ones(len(pair), np.int64), first, second, np.ones(len(rare), np.int64)))
            size += len(tokens.at)
            if size >= TOGETHER:
                yield rows()
                waiting, size = [], 0
        if waiting:
            yield rows()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second, n, *rare = _flat(batches, PAIR_LISTS)
        if len(n) or len(rare[0]):
            yield _pair_rows((first.astype(np.int64) << 32) | second, n, *rare, held.value.known, parts)

    return docs.select("text").mapInArrow(count, PAIRS).repartition(_tasks(parts), "part").mapInArrow(add, PAIRS)


def _word_counts(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                tokens = tokens_of(batch.column("text"))
                n = np.bincount(tokens.at, minlength=len(tokens.word))
                yield pa.record_batch({"word": pa.array(tokens.word[n > 0]), "n": pa.array(n[n > 0])})

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _least(of_counts: dict[int, int], most: int) -> int:
    """The lowest count that no more than ``most`` types reach."""
    least, held = 2**62, 0
    for count in sorted(of_counts, reverse=True):
        held += of_counts[count]
        if held > most:
            break
        least = count
    return least


def _counts_of(counts: DataFrame) -> dict[int, int]:
    """The number of types with each count ``n``; counts above 100,000 are told as this one."""
    return {r["n"]: r["count"] for r in counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).count().collect()}


def learn_model(spark: SparkSession, docs: DataFrame) -> BackoffModel:
    """Count the words and pairs of all texts in ``docs`` and derive the probabilities."""
    folder = run_folder(spark, "backoff-model")
    words = stored(_word_counts(docs), f"{folder}/counts")
    total = words.agg(F.sum("n").alias("tokens"), F.count("*").alias("types")).first()
    n, types = total["tokens"] or 0, total["types"]
    few = _counts_of(words)
    kept = discounts(few)
    # Discounted single-word mass that is left for words never seen.
    free = sum((1 - kept[r]) * r * few.get(r, 0) for r in range(1, RELIABLE + 1)) / max(n, 1)
    unseen = float(np.log10(free if free > 0 else 0.1 / (n + 1)))

    least, parts, none = _least(few, KNOWN_WORDS), n // PER_PART + 1, np.zeros(0)
    frequent = words.where(F.col("n") >= least).toArrow().sort_by("word")
    hashes, known = [frequent[c].to_numpy() for c in ("word", "n")]
    numbered = spark.sparkContext.broadcast(Held(hashes, known, none, none, none, none, none))
    pairs = stored(_pairs(docs, numbered, parts), f"{folder}/pairs")
    of_counts = _counts_of(pairs.select(F.explode(F.concat("n", "rare_n")).alias("n")))
    pair_kept = discounts(of_counts)
    rare = pairs.select(F.explode(F.arrays_zip("rare_first", "rare_second", "rare_n")).alias("r"))
    rare = rare.select(F.col("r.rare_first").alias("first"), F.col("r.rare_second").alias("second"), F.col("r.rare_n").alias("n"))

    words = words.withColumn("p", _discounted(F.col("n"), kept) / max(n, 1))
    others = rare.join(_sent(words.select(F.col("word").alias("second"), "p"), types), "second")
    others = others.select(F.col("first").alias("word"), F.col("n").alias("all"), _discounted(F.col("n"), pair_kept).alias("seen"), "p")
    weights = backoff_weights(_successors(pairs, numbered, kept, pair_kept, n).unionByName(others))
    words = words.join(weights, "word", "left").select(
        "word", "n", F.log10("p").alias("single"), F.coalesce("weight", F.lit(0.0)).alias("weight"), (F.col("share") - F.col("weight")).alias("own")
    )
    words = stored(words, f"{folder}/words")
    joined = rare.join(_sent(words.select(F.col("word").alias("first"), "own"), types), "first").join(
        _sent(words.select(F.col("word").alias("second"), "single"), types), "second"
    )
    gain = F.log10(_discounted(F.col("n"), pair_kept)) + F.col("own") - F.col("single")
    gains = joined.select(_pair_key(F.col("first"), F.col("second")).alias("pair"), gain.cast("float").alias("gain"))

    frequent = words.where(F.col("n") >= least).select("word", "single", "weight", F.coalesce("own", F.lit(0.0)).alias("own")).toArrow().sort_by("word")
    single, weight, own = [frequent[c].to_numpy() for c in ("single", "weight", "own")]
    pair, times = _frequent_pairs(pairs, _least(of_counts, KNOWN_PAIRS))
    numbered.destroy()
    rising = np.argsort(times, kind="stable")
    pair, times = pair[rising], times[rising]
    places, gain = np.full(PLACES, -1), np.zeros(PLACES, np.float32)
    places[_place(pair)] = pair
    gain[_place(pair)] = np.log10(_kept_of(times, pair_kept)) + own[pair >> 32] - single[pair & 0xFFFFFFFF]
    held = spark.sparkContext.broadcast(Held(hashes, known, single + weight, single, own, places, gain))
    return BackoffModel(words, pairs, gains, n, types, unseen, parts, pair_kept, held)


def _successors(pairs: DataFrame, held: Broadcast, kept: np.ndarray, pair_kept: np.ndarray, tokens: int) -> DataFrame:
    """For each frequent word, what its frequent successors of each part add up to."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = held.value
        p = _kept_of(words.known, kept) / max(tokens, 1)
        for batch in batches:
            first, second, n = _flat(iter([batch]), {k: PAIR_LISTS[k] for k in ("first", "second", "n")})
            at, *sums = _summed(first, n, _kept_of(n, pair_kept), p[second])
            yield pa.record_batch([pa.array(x) for x in (words.hashes[first[at]], *sums)], ["word", "all", "seen", "p"])

    return pairs.select("first", "second", "n").mapInArrow(add, "word long, all long, seen double, p double")


def _frequent_pairs(pairs: DataFrame, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of numbered words with a count of ``least`` or more, and their counts."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second, n = _flat(iter([batch]), {k: PAIR_LISTS[k] for k in ("first", "second", "n")})
            pair = (first.astype(np.int64) << 32) | second
            yield pa.record_batch({"pair": pa.array(pair[n >= least]), "n": pa.array(n[n >= least])})

    found = pairs.select("first", "second", "n").mapInArrow(choose, "pair long, n long").toArrow()
    return found["pair"].to_numpy(), found["n"].to_numpy()


def backoff_weights(successors: DataFrame) -> DataFrame:
    """For each ``word`` with successors: log10 of its backoff ``weight``, and of the ``share`` that a discounted pair count is multiplied by.

    ``successors`` has, in any number of rows for a word, the counts of its pairs (``all``), the
    discounted ones (``seen``) and the probabilities ``p`` of the second words.
    """
    sums = successors.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("all", "seen", "p")])
    # A word whose successors are all frequent still leaves something for others.
    seen = F.least(F.col("seen") / F.col("all"), F.lit(0.999))
    return sums.select("word", F.log10((1 - seen) / F.greatest(1 - F.col("p"), F.lit(1e-12))).alias("weight"), F.log10(seen / F.col("seen")).alias("share"))


def _pair_gains(docs: DataFrame, model: BackoffModel) -> DataFrame:
    """For each document, the gains of its pairs of frequent words that not every task holds.

    Pairs are looked up by part, many of them in a row.
    """
    held, parts, tasks, kept = model.held, model.parts, _tasks(model.parts), model.kept
    schema = "part int, first array<int>, second array<int>, n array<long>, doc array<long>"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = held.value
        for batch in _pieces(batches):
            tokens = tokens_of(batch.column("text"))
            number = words.numbers(tokens.word)[tokens.at]
            pair = (number[:-1] << 32) | number[1:]
            asked = np.flatnonzero(tokens.inside[:-1] & (number[:-1] >= 0) & (number[1:] >= 0))
            asked = asked[words.pairs[_place(pair[asked])] != pair[asked]]
            pair, doc = pair[asked], np.repeat(batch.column("doc_id").to_numpy(), tokens.sizes)[asked]
            first, second, doc = _lists(_part(pair, words.known, parts), parts, [(pair >> 32).astype(np.int32), (pair & 0xFFFFFFFF).astype(np.int32), doc])
            yield _rows({"first": first, "second": second, "n": pa.nulls(parts, pa.list_(pa.int64())), "doc": doc})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, asked = held.value, [], []
        for batch in batches:
            known = batch.column("n").is_valid()
            seen.append(batch.filter(known))
            asked.append(batch.filter(pc.invert(known)))
        first, second, n = _flat(iter(seen), {k: PAIR_LISTS[k] for k in ("first", "second", "n")})
        pair = (first.astype(np.int64) << 32) | second
        order = np.argsort(pair)
        pair, n = np.append(pair[order], 2**63 - 1), np.append(n[order], 0)
        first, second, doc = _flat(iter(asked), {"first": np.int32, "second": np.int32, "doc": np.int64})
        wanted = (first.astype(np.int64) << 32) | second
        place = np.searchsorted(pair, wanted)
        found = pair[place] == wanted
        first, second, doc = first[found], second[found], doc[found]
        gain = np.log10(_kept_of(n[place[found]], kept)) + words.own[first] - words.single[second]
        at, gain = _summed(doc, gain.astype(np.float32).astype(float))  # as precise as those that tasks hold
        doc = doc[at]
        doc, gain = _lists(doc % tasks, tasks, [doc, gain])
        yield _rows({"doc": doc, "gain": gain})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc, gain = _flat(batches, {"doc": np.int64, "gain": np.float64})
        at, gain = _summed(doc, gain)
        yield pa.record_batch({"doc_id": pa.array(doc[at]), "score": pa.array(gain)})

    known = model.pairs.select("part", "first", "second", "n", F.lit(None).cast("array<long>").alias("doc"))
    compared = docs.select("doc_id", "text").mapInArrow(ask, schema).unionByName(known).repartition(tasks, "part")
    answers = compared.mapInArrow(answer, "part int, doc array<long>, gain array<double>")
    return answers.repartition(tasks, "part").mapInArrow(add, "doc_id long, score double")


def score_documents(spark: SparkSession, docs: DataFrame, model: BackoffModel) -> DataFrame:
    """Token counts, smoothed single-word score and backoff score of every document.

    A null text counts as empty and has its end as the only token. Rows that share a doc_id
    are added up as one document.
    """
    least, shared = 0.1 * (model.types + 1) + model.tokens, model.held

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        base = np.append(np.log10((held.known + 0.1) / least), 0.0)  # the last is for words that are not held
        value = np.append(held.value, 0.0)
        for batch in _pieces(batches):
            tokens = tokens_of(batch.column("text"))
            number, inside = held.numbers(tokens.word)[tokens.at], tokens.inside
            after, text = np.append(number[1:], -1), np.repeat(np.arange(len(batch)), tokens.sizes)
            both = (number >= 0) & (after >= 0)
            pair = (number << 32) | after
            place = _place(pair)
            gain = np.where(inside & both & (held.pairs[place] == pair), held.gain[place], 0.0)
            add = lambda x: np.bincount(text, x, len(batch))
            rare = np.flatnonzero(inside & ~both)
            lists = [
                _lists(text[number < 0], len(batch), [tokens.word[tokens.at[number < 0]]])[0],
                _lists(text[rare], len(batch), [_pair_key(tokens.word[tokens.at[rare]], tokens.word[tokens.at[rare + 1]])])[0],
            ]
            sums = [tokens.sizes, add(number >= 0).astype(np.int64), add(base[number]), add(value[number] + gain)]
            yield pa.record_batch([batch.column("doc_id"), *[pa.array(x) for x in sums], *lists], ["doc_id", *SCORES, "rare", "pairs"])

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>, pairs array<long>"
    folder = run_folder(spark, "backoff-scores")
    parts = stored(docs.select("doc_id", "text").mapInArrow(score, schema), f"{folder}/words")
    # Words outside the frequent ones are too many to hold, and each of them is rare: they and their pairs are joined.
    rare = parts.select("doc_id", F.explode("rare").alias("word")).groupBy("doc_id", "word").agg(F.count("*").alias("times"))
    none = F.lit(0).cast("long")
    looked_up = rare.join(_sent(model.words.select("word", "n", "single", "weight"), model.types), "word", "left").select(
        "doc_id",
        none.alias("n_tokens"),
        F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("n_known"),
        (F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.1) / least)).alias("base_score"),
        (F.col("times") * F.coalesce(F.col("single") + F.col("weight"), F.lit(model.unseen))).alias("score"),
    )
    others = parts.select("doc_id", F.explode("pairs").alias("pair")).join(model.gains, "pair").groupBy("doc_id").agg(F.sum("gain").alias("score"))
    # Both are stored by themselves, so that what one has shuffled is gone before the other begins.
    found = stored(others, f"{folder}/rare_pairs").unionByName(stored(_pair_gains(docs, model), f"{folder}/pairs"))
    gained = found.select("doc_id", none.alias("n_tokens"), none.alias("n_known"), F.lit(0.0).alias("base_score"), "score")
    whole = parts.drop("rare", "pairs").unionByName(looked_up).unionByName(gained)
    return whole.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in SCORES])


SCORES = ("n_tokens", "n_known", "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The scores of every document under a model learnt from nine tenths of them."""
    docs = read_table(spark, folder, "documents")
    model = learn_model(spark, docs.where(~held_out(10)))
    return score_documents(spark, docs, model).select(
        "doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
