"""Chat turns as training text, with the parts that count for the loss.

A conversation's turns are sorted, neighbours of one role are merged, and each merged turn
becomes ``<|im_start|>role<|im_sep|>text<|im_end|>``; texts that were merged stay apart by a
further ``<|im_sep|>``. Control strings inside roles and texts get a backslash after their
first character, so no text can open or close a turn, and parsing takes it out again.
Everything is built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
# Control strings of common chat templates, each without its first character.
CONTROLS = r"(\|(?:im_start|im_sep|im_end|endoftext|startoftext)\|>|/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROLS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROLS, "$1$2$3")


def merged_turns(turns: Column) -> Column:
    """Runs of one role in sorted turns: array of (role, texts)."""
    n = F.size(turns)
    starts = F.filter(F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | (
        F.get(turns, i - 1)["role"] != F.get(turns, i)["role"]))
    ends = F.concat(F.slice(starts, 2, n), F.array(n))
    return F.zip_with(starts, ends, lambda a, b: F.struct(
        F.get(turns, a)["role"].alias("role"),
        F.transform(F.slice(turns, a + 1, b - a), lambda t: t["text"]).alias("texts")))


def segments(merged: Column) -> Column:
    """The output in pieces: array of (text, learned)."""
    piece = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    no = F.lit(False)
    return F.flatten(F.transform(merged, lambda m: F.concat(
        F.array(piece(F.concat(F.lit(START), escape(m["role"])), no)),
        F.flatten(F.transform(m["texts"], lambda t: F.array(
            piece(F.lit(SEP), no), piece(escape(t), m["role"] == LEARNED_ROLE)))),
        F.array(piece(F.lit(END), no)))))


def format_chats(rows: DataFrame) -> DataFrame:
    """One row per conv_id of ``rows`` (conv_id, turn, role, text).

    ``formatted`` is the training text. ``segments`` holds the same text in pieces, each
    with ``learned``: whether the loss covers it, as it does for the assistant's words.

    A null role or text counts as empty; rows without a conv_id form one conversation;
    turns with equal numbers are ordered by role and text, those without a number come
    first; repeated rows are turns of their own; other columns are not read. An empty table
    gives an empty result. A conversation becomes one row, so it has to fit into one.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    merged = sorted_turns.select("conv_id", merged_turns(F.col("turns")).alias("merged"))
    return merged.select("conv_id", segments(F.col("merged")).alias("segments")).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted text: array of (role, text), as they were before merging."""
    pattern = lambda control: control.replace("|", r"\|")
    blocks = F.split(formatted, pattern(END))
    parts = F.transform(F.slice(blocks, 1, F.size(blocks) - 1), lambda b: F.split(
        F.substr(b, F.lit(len(START) + 1)), pattern(SEP)))
    return F.flatten(F.transform(parts, lambda p: F.transform(
        F.slice(p, 2, F.size(p)), lambda t: F.struct(unescape(F.get(p, F.lit(0))).alias("role"),
                                                     unescape(t).alias("text")))))


def learned_text(pieces: Column) -> Column:
    """All text that the loss covers, without escapes."""
    return F.array_join(F.transform(F.filter(pieces, lambda s: s["learned"]),
                                    lambda s: unescape(s["text"])), "")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Turns and learned text of each conversation, read back from :func:`format_chats`."""
    back = formatted.select("conv_id", parsed_turns(F.col("formatted")).alias("turns"),
                            learned_text(F.col("segments")).alias("learned"), "formatted")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"))
