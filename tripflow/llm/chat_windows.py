r"""Format conversations as training windows of a limited number of tokens.

A turn is written as ``### role: text </turn>`` and a line feed. Control strings inside
roles and texts are broken up by backslashes, which reading removes again. Prefix sums of
the turns' tokens choose windows that start and end at turns. Every window after the first
repeats the system turn and a little history before its new turns; only new assistant
texts lie under the loss mask, so each is learnt once.

A conversation is one row here and must fit in a task; conversations don't meet otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens of a window, and how many of them may repeat earlier turns.
BUDGET, HISTORY = 1024, 256
HISTORY_TURNS = 4
#: What counts as one token: a run of letters, of digits or of other signs.
TOKEN = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"
OPEN, MIDDLE, CLOSE = "### ", ": ", " </turn>\n"
#: Breaks up each part of a marker; the backslash itself comes first.
ESCAPES = (("\\", "\\\\"), ("##", "#\\#"), ("</", "<\\/"), (": ", ":\\ "))


def escape(text: Column) -> Column:
    for plain, broken in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(broken))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _windows(turns: str, sums: str, starts: str, has_system: str, budget_history: int) -> Column:
    """The windows that begin with the turns at ``starts``."""
    shown, total = F.col(turns), F.col(sums)
    first = F.col(has_system).cast("int")

    def window(start: Column, number: Column) -> Column:
        end = F.coalesce(F.get(starts, number + 1), F.size(shown))
        earliest = F.greatest(first, start - HISTORY_TURNS)
        fits = lambda i: F.get(total, start) - F.get(total, i) <= budget_history
        # The last of these is the start itself, which repeats nothing.
        history = F.get(F.filter(F.sequence(F.least(earliest, start), start), fits), F.lit(0))
        system = F.when(start > 0, first).otherwise(0)
        parts = F.concat(
            F.transform(F.concat(F.slice(shown, 1, system), F.slice(shown, history + 1, start - history)), lambda t: t.withField("loss", F.lit(False))),
            F.slice(shown, start + 1, end - start),
        )

        def place(state: Column, t: Column) -> Column:
            begin = state["at"] + F.length(t["head"])
            span = F.struct(begin.alias("start"), (begin + F.length(t["body"])).alias("end"))
            return F.struct(
                (begin + F.length(t["body"]) + len(CLOSE)).alias("at"),
                F.when(t["loss"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
            )

        empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
        return F.struct(
            F.array_join(F.transform(parts, lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "").alias("text"),
            F.aggregate(parts, empty, place, lambda s: s["spans"]).alias("loss"),
            (system + start - history).alias("repeated"),
        )

    return F.transform(starts, window)


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``windows``.

    A window has its ``text``, the ``loss`` spans in it (code points, end exclusive) and how
    many of its first turns are ``repeated``. A turn longer than the budget gets a window of
    its own and stays whole. Null roles and texts count as empty, null turn numbers come
    first, equal numbers are ordered by role and text, and repeated rows stay repeated.
    """
    each = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(each)).alias("turns"))
    written = lambda t: F.struct(
        F.concat(F.lit(OPEN), escape(t["role"]), F.lit(MIDDLE)).alias("head"),
        escape(t["text"]).alias("body"),
        (t["role"] == "assistant").alias("loss"),
    )
    shown = grouped.select(
        "conv_id",
        F.transform("turns", written).alias("shown"),
        F.transform("turns", lambda t: F.regexp_count(t["text"], F.lit(TOKEN)) + 4).alias("tokens"),
        (F.get("turns", F.lit(0))["role"] == "system").alias("has_system"),
    )
    add = lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n))
    summed = shown.select("*", F.aggregate("tokens", F.array(F.lit(0)), add).alias("sums"))
    # The system turn is part of every window, the history of all but the first.
    room = budget - history - F.when(F.col("has_system"), F.get("tokens", F.lit(0))).otherwise(0)
    over = lambda starts, i: F.get("sums", i + 1) - F.get("sums", F.element_at(starts, -1)) > room
    begin = lambda starts, i: F.when((i > 0) & over(starts, i), F.concat(starts, F.array(i))).otherwise(starts)
    placed = summed.select("*", F.aggregate(F.sequence(F.lit(0), F.size("shown") - 1), F.array(F.lit(0)), begin).alias("starts"))
    return placed.select("conv_id", _windows("shown", "sums", "starts", "has_system", history).alias("windows"))


def read_back(formatted: DataFrame) -> DataFrame:
    """The ``turns`` (role, text) and the ``targets`` (texts under the mask) of formatted conversations."""

    def turn(written: Column) -> Column:
        parts = F.split(F.substring(written, len(OPEN) + 1, 2**31 - 1), MIDDLE, 2)
        return F.struct(unescape(F.get(parts, F.lit(0))).alias("role"), unescape(F.get(parts, F.lit(1))).alias("text"))

    def new_turns(w: Column) -> Column:
        pieces = F.split(w["text"], CLOSE)
        return F.transform(F.slice(pieces, w["repeated"] + 1, F.size(pieces) - 1 - w["repeated"]), turn)

    masked = lambda w: F.transform(w["loss"], lambda s: unescape(F.substring(w["text"], s["start"] + 1, s["end"] - s["start"])))
    return formatted.select(
        "*", F.flatten(F.transform("windows", new_turns)).alias("turns"), F.flatten(F.transform("windows", masked)).alias("targets")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of what formatted conversations give when they are read back."""
    back = read_back(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("targets", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.aggregate("windows", F.lit(0).cast("long"), lambda n, w: n + F.length(w["text"])).alias("formatted_chars"),
        F.size("windows").cast("long").alias("n_windows"),
    )
