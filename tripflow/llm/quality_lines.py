"""Quality rules: clean documents line by line, then reject those that lost too much.

Each line is judged by itself: navigation bars, strings of symbols, shouting, known
boilerplate and long runs of words without any punctuation are removed. A document is
rejected if the removed lines held more than ``max_loss`` of its characters, if it has
fewer than ten words, or if over a fifth of its words repeat. All of it is built-in
column expressions on one row at a time, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.texts import text_of, whole_row, words_of
from tripflow.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
#: Phrases of page furniture; a short line with one of them is boilerplate.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|cookie policy|privacy policy|terms of (use|service)|accept cookies|"
    r"enable javascript|subscribe to our newsletter|sign up for our newsletter|click here to|lorem ipsum)\b"
)
BOILERPLATE_CHARS = 200
#: Marks that end or part sentences, in any script.
MARKS = r"""[\p{Po}&&[^#*%&@/\\'"]]"""
#: Words that a line may have without any punctuation.
UNPUNCTUATED_WORDS = 30
#: Words in the windows that are searched for repeats.
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Share of the characters that a document may lose with its failed lines.
MAX_LOSS = 0.3


def _line_fails(line: Column) -> Column:
    words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    count = lambda pattern: F.regexp_count(line, F.lit(pattern))
    bars, symbols, shouts = count(r"(?<!\S)[|»›•·](?!\S)"), count(SYMBOLS), count("!!")
    return (
        ((bars >= 3) & (bars * 4 >= words))
        | ((symbols >= 3) & (symbols * 2 >= words))
        | ((shouts >= 3) & (shouts * 2 >= words))
        | ((words >= UNPUNCTUATED_WORDS) & ~line.rlike(MARKS))
        | ((F.length(line) <= BOILERPLATE_CHARS) & line.rlike(BOILERPLATE))
    )


def _repeated_words(ordered: Column) -> Column:
    """How many words lie in windows that occur twice or more.

    ``ordered`` has the windows' (hash, place) in order of hash, so equal ones are
    neighbours; it is null if all windows differ.
    """
    same = lambda x, i: (F.get(ordered, i - 1)["hash"] == x["hash"]) | (F.get(ordered, i + 1)["hash"] == x["hash"])
    places = F.sort_array(F.transform(F.filter(ordered, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["place"]))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words"))
    add = lambda a, place: F.struct(place.alias("last"), (a["words"] + F.least(F.lit(WINDOW), place - a["last"])).alias("words"))
    return F.when(ordered.isNull(), 0).otherwise(F.aggregate(places, start, add)["words"])


def judge_documents(docs: DataFrame, max_loss: float = MAX_LOSS) -> DataFrame:
    """Measures, cleaned text and verdict of every row of ``docs``.

    Returns ``row`` (all columns as they came), ``clean_text``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_words``, ``n_repeat_words``, ``base_failed`` and
    ``kept``. A null text counts as empty and is rejected for its lack of words; equal
    rows get equal verdicts.
    """
    split = docs.select(whole_row(docs).alias("row"), text_of().alias("body")).select(
        "row", "body", words_of(F.col("body")).alias("words"), F.split("body", "\n").alias("lines")
    )
    hashed = split.select(
        "*",
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.filter("lines", lambda x: ~_line_fails(x)).alias("good"),
        F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("worded"),
    )
    window = lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)])
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW)).otherwise(F.array().cast("array<int>"))
    windowed = hashed.select("*", F.transform(starts, window).alias("windows"))
    # Only texts with a repeated window need them in order.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windowed.select(
        "*",
        F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))).alias("ordered"),
    )
    measured = ordered.select(
        "row",
        F.array_join("good", "\n").alias("clean_text"),
        F.length("body").alias("chars"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        F.size("words").cast("long").alias("n_words"),
        _repeated_words(F.col("ordered")).cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lost = F.col("chars") - F.length("clean_text")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (lost <= max_loss * F.col("chars"))).drop("chars")


def keep_clean(docs: DataFrame, max_loss: float = MAX_LOSS) -> DataFrame:
    """The documents that pass, without their failed lines, in the columns of ``docs``.

    ``n_chars``, if there is such a column, becomes the length of what is left.
    """
    fresh = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    same = F.col("clean_text") == F.col("row.text")
    # A filter on the verdict itself would be moved below the steps that lead to it and repeat them for every word.
    passed = F.explode_outer(F.when(F.col("kept"), F.array(F.lit(True)))).alias("passed")
    return judge_documents(docs, max_loss).select("row", "clean_text", passed).where("passed").select(
        *[F.when(same, F.col(f"row.`{c}`")).otherwise(fresh[c]).alias(c) if c in fresh else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures and the verdict of every document."""
    judged = judge_documents(read_table(spark, folder, "documents"))
    return judged.select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
