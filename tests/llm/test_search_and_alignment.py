"""Ranked search, fingerprints and token alignment against brute force. All texts are made up."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripflow.llm import fingerprints, ranked_search, token_alignment

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeéß", k=rng.randrange(1, 7))) for _ in range(150)]
    docs = [" ".join(rng.choices(words, k=rng.randrange(1, 80))) for _ in range(60)]
    odd = [None, "", "  \n", "!?", "one", "One ONE", "z" * 5000, "a▁b", "Ünï\x00code ÜNÏ", "<|endoftext|> </s> <0x41>", "日本語" * 30, "👍🏽 ok"]
    return [*docs, *docs[:8], *odd]


def ranked(texts, queries, top=10):
    terms = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    counts = [Counter(t) for t in terms]
    n, total = sum(map(bool, terms)), sum(map(len, terms))
    holding = Counter(t for c in counts for t in c)
    for item, query in queries:
        scores = []
        for doc, count in enumerate(counts):
            length = 25 + 75 * len(terms[doc]) * n // total
            words = re.findall(r"\w+", (query or "").lower())
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * length)) for t in words if count[t])
            scores += [(-score, doc)] if score else []
        yield from ((item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top]))


@pytest.mark.parametrize("block_bytes", [300, ranked_search.BLOCK_BYTES])
def test_search_finds_what_scoring_all_documents_finds(spark, texts, block_bytes, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 2000)  # several parts
    monkeypatch.setattr(ranked_search, "TOGETHER", 8)
    queries = [(i, t) for i, t in enumerate(texts[:20])] + [(50, None), (51, "unheard"), (52, texts[3] * 2), (53, "one")]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    index = ranked_search.build_index(docs.repartition(3), block_bytes).cache()
    found = ranked_search.search(spark, index, spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(ranked(texts, queries))


def test_search_without_documents_or_queries_finds_nothing(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "a word")], SCHEMA)
    items = some.withColumnRenamed("doc_id", "item_id")
    for docs, queries in ((none, items), (some, items.limit(0))):
        assert ranked_search.search(spark, ranked_search.build_index(docs), queries).count() == 0


def test_fingerprints_of_edited_and_next_texts(spark, texts):
    docs = spark.createDataFrame([(i * i, t, "kept out") for i, t in enumerate(texts)], SCHEMA + ", next string")
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    assert len(rows) == len(texts)
    own, by_text = sorted(((i * i, t or "") for i, t in enumerate(texts)), reverse=True), defaultdict(set)
    for (doc_id, text), (_, after) in zip(own, own[1:] + own[:1], strict=True):
        half, row = len(text) // 2, rows[doc_id]
        assert row.edited == text[: len(text) - half] + after[:half]
        assert row.n_chars == len(text)
        by_text[after].add(tuple(row.next_fingerprint))
        by_text[text].add(tuple(row.fingerprint))
        by_text[row.edited].add(tuple(row.edited_fingerprint))
    assert all(len(prints) == 1 for prints in by_text.values())


def test_similar_texts_have_similar_fingerprints():
    rng = np.random.default_rng(3)
    unlike = lambda a, b: np.unpackbits((a ^ b).view(np.uint8)).sum()
    for _ in range(50):
        words, others = rng.integers(-(2**62), 2**62, (2, 300))
        edited = np.append(words[:290], others[:10])
        first = fingerprints.simhash(words)
        assert unlike(first, fingerprints.simhash(edited)) < 30 < unlike(first, fingerprints.simhash(others))


def test_tables_find_all_fingerprints_within_the_radius(spark):
    rng = random.Random(6)
    base = [[rng.getrandbits(63) for _ in range(2)] for _ in range(6)]
    prints = [list(b) for b in base]
    for b in base:
        for flips in range(12):
            changed = list(b)
            for bit in rng.sample(range(126), flips):
                changed[bit // 63] ^= 1 << (bit % 63)
            prints.append(changed)
    unlike = lambda a, b: sum(bin(x ^ y).count("1") for x, y in zip(a, b, strict=True))
    frame = lambda rows: spark.createDataFrame([(r,) for r in [*rows, None]], "fingerprint array<long>")
    for radius in (0, 3, 6):
        found = fingerprints.find_near(frame(prints), frame(base), radius).collect()
        want = {(tuple(q), tuple(p), unlike(q, p)) for q in base for p in prints if unlike(q, p) <= radius}
        assert sorted((tuple(r.query), tuple(r.fingerprint), r.distance) for r in found) == sorted(want)


def test_gallop_finds_first_values_from_any_start():
    rng = np.random.default_rng(1)
    for size in (1, 2, 7, 100):
        values = np.unique(rng.integers(0, 300, size))
        wanted = np.sort(rng.integers(0, values[-1] + 1, 50))
        got = token_alignment.gallop(values, wanted, rng.integers(0, len(values), 50))
        assert got.tolist() == np.searchsorted(values, wanted).tolist()


def aligned_by_hand(texts):
    """Each text's tokens, groups and links, by comparing all tokens' byte ranges."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=f"{folder}/{token_alignment.PIECES}")
    written = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    signs = {b: chr(b) for b in (*range(33, 127), *range(161, 173), *range(174, 256))}
    byte_of = {c: b for b, c in signs.items()} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in signs)}
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        own = [[bytes(byte_of[c] for c in first.id_to_token(i)) for i in a], [written(i) for i in b]]
        if not text or any(b"".join(x) != (" " + text).encode() for x in own):
            yield 0, 0, "", []
            continue
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in own]
        groups, last = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, side, strict=True) if last < e <= end) for ids, side in zip((a, b), ends, strict=True)))
            last = end
        starts = [[0, *side[:-1]] for side in ends]
        links = [(i, j) for i, s, e in zip(a, starts[0], ends[0], strict=True) for j, t, f in zip(b, starts[1], ends[1], strict=True) if s < f and t < e]
        yield len(a), len(b), ";".join(groups), links


@pytest.mark.parametrize("held", [3, token_alignment.HELD_PAIRS])  # 3: most pairs are joined
def test_aligned_tokens_match_comparing_all_ranges(spark, texts, tmp_path, held):
    texts = [t[:200] if t else t for t in texts]
    rows = list(aligned_by_hand(texts))
    counts = Counter(link for *_, links in rows for link in links)
    most = defaultdict(int)
    for (_, piece), n in counts.items():
        most[piece] = max(most[piece], n)
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(3)
    aligned = token_alignment.align_documents(docs, token_alignment.read_vocabulary(), token_alignment.read_pieces())
    aligned.write.parquet(str(tmp_path / "aligned"))
    aligned = spark.read.schema(aligned.schema).parquet(str(tmp_path / "aligned"))
    weighed = token_alignment.weigh_links(spark, aligned, token_alignment.count_links(aligned, 32_000), held)
    got = {r.doc_id: r for r in weighed.collect()}
    for i, (n_a, n_b, groups, links) in enumerate(rows):
        r = got[i]
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (n_a, n_b, groups, len(links)), texts[i]
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert r.n_best == sum(counts[x] == most[x[1]] for x in links)
        assert r.count_sum == sum(counts[x] for x in links)


def test_registered_functions_name_their_columns(spark, sf001):
    columns = {
        ranked_search.benchmark_matches: "item_id rank doc_id score",
        fingerprints.document_fingerprints: "doc_id n_chars edited_sha256 fingerprint edited_fingerprint near_edited near_next",
        token_alignment.document_alignments: "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256",
    }
    docs = spark.read.parquet(f"{sf001}/documents.parquet").count()
    for query, names in columns.items():
        found = query(spark, sf001)
        assert " ".join(found.columns) == names
        assert query is ranked_search.benchmark_matches or found.count() == docs
    row = token_alignment.document_alignments(spark, sf001).where("n_a > 0").orderBy("doc_id").first()
    text = spark.read.parquet(f"{sf001}/documents.parquet").where(f"doc_id = {row.doc_id}").first().text
    assert row.groups_sha256 == hashlib.sha256(next(aligned_by_hand([text]))[2].encode()).hexdigest()
