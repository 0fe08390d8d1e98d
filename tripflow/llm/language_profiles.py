"""Tell languages apart by hyperdimensional profiles.

Every letter has a fixed random vector of plus and minus ones. A group of three letters is
bound into one vector: its letters' vectors, rotated by their place, are multiplied. The sum
over all groups of a text is its profile, the sum over labelled texts that of a language,
and a text gets the language whose profile has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.texts import text_of
from tripflow.sources.tables import read_table

DIMENSIONS = 1024
#: Labelled documents of one language that its profile is learnt from, about; the hash of doc_id picks them.
SAMPLE_PER_LANGUAGE = 4000
UNKNOWN = "und"
#: Characters that are taken together; a longer text makes a group of its own.
GROUP_CHARS = 400_000


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@cache
def _letter_vector(code: int) -> np.ndarray:
    return np.random.Generator(np.random.Philox(key=code)).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def _codes(text: str) -> np.ndarray:
    """Small letters of a text with one blank (0) for whatever lies between and around them."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).copy()
    codes[~_letters()[codes]] = 0
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0
    keep[0] = True
    return codes[keep]


def text_vectors(texts: list[str]) -> np.ndarray:
    """The profile of each text, one row each; all zero without letters."""
    out, start = np.zeros((len(texts), DIMENSIONS), np.float32), 0
    while start < len(texts):
        end, chars = start + 1, len(texts[start])
        while end < len(texts) and chars + len(texts[end]) <= GROUP_CHARS:
            chars += len(texts[end])
            end += 1
        out[start:end] = _group_vectors([_codes(t) for t in texts[start:end]])
        start = end
    return out


def _group_vectors(codes: list[np.ndarray]) -> np.ndarray:
    alphabet, letters = np.unique(np.concatenate(codes), return_inverse=True)
    size = len(alphabet)
    cuts = np.cumsum([len(c) for c in codes])[:-1]
    groups = [(p[:-2] * size + p[1:-1]) * size + p[2:] for p in np.split(letters.astype(np.int64), cuts)]
    found, places = np.unique(np.concatenate(groups), return_inverse=True)
    vectors = np.stack([_letter_vector(int(c)) for c in alphabet])
    out = np.zeros((len(codes), DIMENSIONS), np.float32)
    counts = np.stack([np.bincount(p, minlength=len(found)).astype(np.float32) for p in np.split(places, np.cumsum([len(g) for g in groups])[:-1])])
    for at in range(0, len(found), 8192):
        f = found[at : at + 8192]
        bound = np.roll(vectors, 2, 1)[f // size**2] * np.roll(vectors, 1, 1)[f // size % size] * vectors[f % size]
        out += counts[:, at : at + 8192] @ bound.astype(np.float32)
    return out


def learn_profiles(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """The unit profile of every language in ``lang``; rows without text or language don't count."""
    known = docs.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000)

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            vectors = text_vectors(batch["text"].tolist())
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            for lang, rows in batch.reset_index(drop=True).groupby("lang").groups.items():
                sums[lang] = sums.get(lang, 0) + vectors[rows].sum(0, dtype=np.float64)
        yield pd.DataFrame({"lang": list(sums), "profile": [v.tolist() for v in sums.values()]})

    parts = sample.select("lang", "text").mapInPandas(bundle, "lang string, profile array<double>")
    sums = parts.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    profiles = {lang: np.zeros(DIMENSIONS) for lang in counts}
    for r in sums.collect():
        profiles[r["lang"]][r["pos"]] = r["value"]
    return {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in sorted(profiles.items())}


def predict_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, the predicted language and its cosine, 0 at least, for every row.

    Texts that are null or have no letter get :data:`UNKNOWN` and 0; of equally near
    languages the first by name is taken.
    """
    names, table = list(profiles), np.array(list(profiles.values()), np.float32).reshape(-1, DIMENSIONS).T

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = text_vectors(batch["text"].tolist())
            norms = np.linalg.norm(vectors, axis=1)
            if names:
                cosines = vectors @ table / np.maximum(norms, 1e-9)[:, None]
                best = cosines.argmax(1)
                scores = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(float)
            else:
                best, scores = np.zeros(len(batch), int), np.zeros(len(batch))
            seen = (norms > 0) & bool(names)
            chosen = [names[b] if s else UNKNOWN for b, s in zip(best, seen, strict=True)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": chosen, "score": np.where(seen, scores, 0.0)})

    return docs.select("doc_id", text_of().alias("text")).mapInPandas(predict, "doc_id long, lang_pred string, score double")


def held_out(folds: int) -> Column:
    """Whether a document is kept from learning: its share is one in ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is never learnt from."""
    docs = read_table(spark, folder, "documents")
    profiles = learn_profiles(docs.where(~held_out(5)))
    return predict_languages(docs, profiles).select("doc_id", held_out(5).alias("held_out"), "lang_pred", "score")
