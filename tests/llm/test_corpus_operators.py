"""Operators that compare documents or learn from them, against brute force. All texts are made up."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripflow.llm import backoff_model, bpe_text, language_profiles, repeated_passages, similar_documents, template_leaks

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 7))) for _ in range(300)]
    docs = [" ".join(rng.choices(words, k=rng.randrange(20, 90))) for _ in range(40)]
    for text in docs[:12]:
        edited = text.split()
        edited[rng.randrange(len(edited))] = "changed"
        docs += [text, " ".join(edited), docs[-1][:50] + " " + text[: len(text) // 2]]
    return [*docs, None, "", "  ", "one", "one", "z" * 5000]


@pytest.mark.parametrize("partings", [0, 1])
def test_similar_documents_match_all_pairs(spark, texts, monkeypatch, partings):
    shingles = []
    for text in texts:
        words = (text or "").split()
        shingles.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))})
    parent = list(range(len(texts)))

    def top(i):
        return i if parent[i] == i else top(parent[i])

    links = Counter()
    for a in range(len(texts)):
        for b in range(a):
            if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                links.update((a, b))
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    monkeypatch.setattr(similar_documents, "SMALL", 2)  # most groups take the way of large ones
    monkeypatch.setattr(similar_documents, "PARTINGS", partings)
    monkeypatch.setattr(similar_documents, "BLOCK", 2)
    got = {r.doc_id: r for r in similar_documents.group_similar(spark, docs).collect()}
    assert {i: r.class_id for i, r in got.items()} == {i: top(i) for i in range(len(texts))}
    assert {i: r.links for i, r in got.items()} == {i: links[i] for i in range(len(texts))}


def test_texts_of_a_large_group_know_all_their_partners(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(300)]
    found = similar_documents.group_similar(spark, spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert {(r.class_id, r.links) for r in found} == {(0, 299)}


def test_suffix_order_is_right():
    rng = random.Random(2)
    for _ in range(300):
        text = bytes(rng.choices(b"ab\x00c"[: rng.randrange(1, 5)], k=rng.randrange(60)))
        assert repeated_passages.suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("together", [2, repeated_passages.TOGETHER])  # 2: most groups are split
def test_repeated_passages_match_all_strings(spark, texts, monkeypatch, together):
    monkeypatch.setattr(repeated_passages, "TOGETHER", together)
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\x01" * 100
            seen.add(data[i : i + 100])
        expected[doc_id] = bytes(c for c, g in zip(data, gone) if not g)
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    assert {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeats(spark, docs).collect()} == expected


def test_leaks_are_found_with_other_values(spark):
    item = "this morning Anna walks to the old market and buys 12 apples which she sells again to her neighbour Anna"
    other = item.replace("Anna", "Berta").replace("12", "17")
    mixed = "Berta one two three four. " + item.replace("Anna", "Carla", 1).replace("12 apples which she", "some pears that he")
    docs = spark.createDataFrame([(1, "Some words first. " + item), (2, other + ". The end."), (3, mixed), (4, None), (5, "apples")], SCHEMA)
    found = template_leaks.find_leaks(docs, spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.changed) for r in found.collect()} == {(1, 7, 0), (2, 7, 2)}


def test_leaks_are_found_beside_their_variants(spark):
    item = "this morning Anna walks to the old market and buys 12 apples which she sells again to her neighbour"
    variants = [item.replace("Anna", a).replace("12", n) for a, n in (("Berta", "17"), ("Carla", "19"), ("Dora", "23"))]
    docs = spark.createDataFrame([(1, " ".join([variants[0], item, variants[1]])), (2, ". Then ".join(variants))], SCHEMA)
    found = template_leaks.find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.covered, r.changed) for r in found.collect()} == {(1, 7, 1.0, 0), (2, 7, 1.0, 2)}


def test_items_made_of_values_are_found(spark):
    items = [(7, "What is 15 times 24 minus 7?"), (8, "12 15 18 21 24 27")]
    texts = ["So: What is 15 times 24 minus 7? Well.", "What is 3 times 4 minus 2?", "What is 15 times 24 plus 7?", "row 12 15 18 21 24 27 end", "1 2 3 4 5 6 7 8"]
    found = template_leaks.find_leaks(spark.createDataFrame(list(enumerate(texts)), SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.changed) for r in found.collect()} == {(0, 7, 0), (1, 7, 3), (3, 8, 0)}


def test_short_items_and_plain_numbers_are_found_word_by_word(spark):
    items = [(1, "What is 2 plus 2?"), (1, "What is 2 plus 2?"), (2, "Name three rivers"), (3, "two words"), (4, "1 2 3 4 5 6 7 8"), (5, "")]
    texts = ["Quiz. What is 2 plus 2? Four.", "What is 3 plus 2?", "Name three large rivers", "name. Name three rivers!", "two words", " ".join(map(str, range(3000))), "1 2 3 4 5 6 7 9 2 3 4 5 6 7 8"]
    found = template_leaks.find_leaks(spark.createDataFrame(list(enumerate(texts)), SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.covered, r.changed) for r in found.collect()) == [(0, 1, 1.0, 0), (3, 2, 1.0, 0), (5, 4, 1.0, 0)]


def test_halves_encode_like_the_whole():
    vocabulary = bpe_text.read_vocabulary()
    codec, reference = bpe_text.Codec(vocabulary), Tokenizer.from_str(vocabulary)
    rng = random.Random(1)
    for _ in range(400):
        signs = rng.choice(["abcdefgh", "'sllretm", "é漢字😀ab", "0123 ", "!?'-_ a", "aaaaaaab", "  \n a"])
        text = "".join(rng.choices(signs, k=rng.randrange(300))) + rng.choice(["", "<|endoftext|>x"])
        ids = codec.encode(text, piece=rng.choice((7, 40, 90)), leaf=rng.choice((5, 20, 33)))
        assert ids == reference.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


@pytest.mark.parametrize("known", [3, backoff_model.KNOWN_WORDS])  # 3: most words and pairs are joined
def test_backoff_scores_use_all_pairs_and_sum_to_one(spark, monkeypatch, known):
    monkeypatch.setattr(backoff_model, "KNOWN_WORDS", known)
    monkeypatch.setattr(backoff_model, "KNOWN_PAIRS", known)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(2500)]
    texts = [" ".join(words[min(int(rng.paretovariate(0.6)) - 1, 2499)] for _ in range(60)) for _ in range(150)]
    split = [[*t.split(), "\n"] for t in texts]
    single, pairs = Counter(w for t in split for w in t), Counter(p for t in split for p in zip(t, t[1:]))
    kept, pair_kept = (backoff_model.discounts(Counter(c.values())) for c in (single, pairs))
    share = lambda n, d: n * (d[n] if n <= backoff_model.RELIABLE else 1.0)
    p = {w: share(n, kept) / single.total() for w, n in single.items()}
    after = {}
    for (a, b), n in pairs.items():
        after.setdefault(a, {})[b] = share(n, pair_kept) / single[a]
    weight = {}
    for a, seen in after.items():
        whole = sum(seen.values())
        after[a] = seen = {b: x * min(1, 0.999 / whole) for b, x in seen.items()}
        weight[a] = (1 - sum(seen.values())) / (1 - sum(p[b] for b in seen))
        assert abs(sum(seen.values()) + weight[a] * (1 - sum(p[b] for b in seen)) - 1) < 1e-9
    tests = [*texts[:50], "w0 w2499 w1 w0", "w3 w2 w1 w0 w0 w5 w9"]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    model = backoff_model.learn_model(spark, docs)
    got = {r.doc_id: r.score for r in backoff_model.score_documents(spark, spark.createDataFrame(list(enumerate(tests)), SCHEMA), model).collect()}
    for i, text in enumerate(tests):
        own = [*text.split(), "\n"]
        score = np.log10(p[own[0]]) + sum(np.log10(after[a].get(b) or weight[a] * p[b]) for a, b in zip(own, own[1:]))
        assert abs(got[i] - score) < 1e-4


def test_backoff_scores_handle_odd_rows(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    model = backoff_model.learn_model(spark, docs)
    rows = {r.doc_id: r for r in backoff_model.score_documents(spark, docs, model).collect()}
    assert len(rows) == len(texts)
    assert all(r.n_tokens == r.n_known == len((texts[i] or "").split()) + 1 for i, r in rows.items())
    assert all(r.score <= 0 and r.base_score < 0 for r in rows.values())


def test_backoff_pairs_are_kept_many_to_a_row(spark, texts, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    scores = lambda model: {r.doc_id: r.score for r in backoff_model.score_documents(spark, docs, model).collect()}
    expected = scores(backoff_model.learn_model(spark, docs))
    monkeypatch.setattr(backoff_model, "KNOWN_PAIRS", 3)  # so that most pairs are looked up by part
    monkeypatch.setattr(backoff_model, "PER_PART", 300)
    model = backoff_model.learn_model(spark, docs)
    seen = {pair for t in texts for words in [[*(t or "").split(), "\n"]] for pair in zip(words, words[1:])}
    assert 1 < model.pairs.count() <= model.parts < len(seen) / 50
    assert scores(model) == pytest.approx(expected, abs=1e-3)


def test_languages_are_told_apart_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = language_profiles.document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    right = found.join(docs, "doc_id").where("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.95
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "a")], SCHEMA)
    assert {r.lang_pred for r in language_profiles.predict_languages(odd, {}).collect()} == {"und"}
