"""Prepare a corpus for training: clean it, deduplicate it, protect benchmarks and people, encode it.

Each stage takes the documents that the one before has kept. :func:`run` writes every
stage's result to the cluster's shared folder and reads it again, so a lost executor costs
the work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import bpe_text, private_data, quality_lines, similar_documents, template_leaks
from tripflow.llm.texts import stored
from tripflow.session import run_folder
from tripflow.sources.tables import read_table


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their failed lines."""
    return quality_lines.keep_clean(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones."""
    return similar_documents.keep_first(spark, docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return template_leaks.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def redact_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data and secrets replaced by their kind."""
    return private_data.redact(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of each document, ready for training."""
    encoded = bpe_text.encode_documents(docs, bpe_text.read_vocabulary())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("clean lines", clean_lines),
    ("drop similar documents", drop_similar),
    ("drop benchmark leaks", drop_leaks),
    ("redact private data", redact_private_data),
    ("encode tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs, root = read_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), f"{root}/{number}")
    return docs
