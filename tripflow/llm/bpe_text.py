"""Encode texts with a public byte-pair vocabulary, and decode them again.

Long texts are cut where a word ends, which never changes the result. What has no such
place for thousands of characters is encoded in halves, halves of halves and so on. Two
neighbours are then joined: a window around the join is
encoded again and grows until its first and last tokens are those that both sides had, so
the outcome equals that of encoding the whole at once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.texts import text_of
from tripflow.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
#: Characters of a piece, and of a leaf of a piece without word ends.
PIECE, LEAF = 20_000, 2_000
#: Tokens on either side of a join that are encoded again at first.
WINDOW = 16
WORD_END = re.compile(r"(?<=\w)(?=[ \n])")


#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _token_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The bytes of each token; byte-level vocabularies write every byte as a printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}


class Codec:
    """A tokenizer for texts of any length.

    ``vocabulary`` is the text of the JSON file of a byte-level vocabulary whose tokens are
    numbered in the order of their merges. Its special tokens are recognised in texts.
    """

    def __init__(self, vocabulary: str):
        content = json.loads(vocabulary)
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = _token_bytes({t: i for t, i in content["model"]["vocab"].items() if t not in self.special})
        merged = [content["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's tokens are not numbered in the order of their merges")
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.bytes = {i: b for b, i in ranks.items()} | {i: t.encode() for t, i in self.special.items()}

    def encode(self, text: str, piece: int = PIECE, leaf: int = LEAF) -> list[int]:
        ids: list[int] = []
        for part in self._pieces(text, piece):
            ids += self._whole(part) if len(part) <= 2 * piece else self._halves(part, leaf)
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")

    def _whole(self, text: str) -> list[int]:
        if any(t in text for t in self.special):
            return self.encoding.encode(text, allowed_special="all")
        return self.encoding.encode_ordinary(text)

    def _halves(self, text: str, leaf: int) -> list[int]:
        if len(text) <= leaf:
            return self._whole(text)
        middle = len(text) // 2
        return self._joined(self._halves(text[:middle], leaf), self._halves(text[middle:], leaf))

    @staticmethod
    def _pieces(text: str, size: int) -> Iterator[str]:
        start = 0
        while len(text) - start > size:
            cut = WORD_END.search(text, start + size)
            if not cut:
                break
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def _joined(self, left: list[int], right: list[int]) -> list[int]:
        size = WINDOW
        while True:
            a, b = max(0, len(left) - size), min(len(right), size)
            # A window must not begin or end inside a character.
            while a > 0 and self.bytes[left[a]][0] & 0xC0 == 0x80:
                a -= 1
            while b < len(right) and self.bytes[right[b]][0] & 0xC0 == 0x80:
                b += 1
            raw = b"".join(self.bytes[i] for i in (*left[a:], *right[:b])).decode("utf-8")
            again = self._whole(raw)
            if (a == 0 or again[0] == left[a]) and (b == len(right) or again[-1] == right[b - 1]):
                return left[:a] + again + right[b:]
            size *= 2


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text, by default from the folder in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, the ``ids`` of each text's tokens, and the text ``decoded`` from them.

    A null text counts as empty and has no tokens. Equal rows give equal rows.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(vocabulary)
        for batch in batches:
            # A few texts at a time, as each may be long.
            for start in range(0, len(batch), 64):
                part = batch.iloc[start : start + 64]
                ids = [codec.encode(text) for text in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": ids, "decoded": [codec.decode(i) for i in ids]})

    return docs.select("doc_id", text_of().alias("text")).mapInPandas(encode, "doc_id long, ids array<int>, decoded string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return token_digests(encode_documents(read_table(spark, folder, "documents"), read_vocabulary()))


def token_digests(encoded: DataFrame) -> DataFrame:
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
