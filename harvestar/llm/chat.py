"""Chat transcripts as training text, with Spark expressions only.

Turns are collected per conversation and sorted; neighbouring turns of one role are merged
into one block. A block looks like

    <|role|>text<|next|>text of a merged turn<|end|>

Every ``<``, ``>`` and ``&`` inside a role or text is written as ``&lt;``, ``&gt;`` and ``&amp;``, so
none can hold a mark or its end, and reading back restores each turn exactly. The loss mask lists the assistant's
texts, as positions in the formatted string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEXT, END = "<|next|>", "<|end|>"


_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def escaped(text: Column) -> Column:
    for plain, safe in _ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescaped(text: Column) -> Column:
    for plain, safe in reversed(_ESCAPES.items()):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id, ``formatted``
    and ``loss``, an array of (start, length) spans in characters, from 0, that hold the
    assistant's texts.

    Turns are ordered by number (null first), then role and text, so ties and repeated rows give
    the same result in any order; repeated rows stay. A null role or text counts as empty. Rows
    without a conv_id form one conversation. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    # Each turn's text with the marks before it. A turn of the same role as the one before
    # continues its block.
    before = F.concat(F.array(F.lit(None).cast("string")), F.slice("turns.role", 1, F.size("turns") - 1))
    parts = F.zip_with("turns", before, lambda t, role: F.struct(
        F.when(t["role"] == role, F.lit(NEXT)).otherwise(
            F.concat(F.when(role.isNull(), "").otherwise(END), F.lit("<|"), escaped(t["role"]), F.lit("|>"))).alias("mark"),
        escaped(t["text"]).alias("text"), (t["role"] == "assistant").alias("learned")))
    # Lengths add up to the places of the texts.
    ends = F.aggregate("parts", F.array(F.lit(0)), lambda ends, p: F.concat(
        ends, F.array(F.element_at(ends, -1) + F.length(p["mark"]) + F.length(p["text"]))))
    spans = F.filter(F.zip_with("parts", F.slice("ends", 2, F.size("parts")), lambda p, end: F.when(
        p["learned"], F.struct((end - F.length(p["text"])).alias("start"), F.length(p["text"]).alias("length")))), lambda s: s.isNotNull())
    return (chats.withColumn("parts", parts).withColumn("ends", ends).select(
        "conv_id", F.concat(F.array_join(F.transform("parts", lambda p: F.concat(p["mark"], p["text"])), ""), F.lit(END)).alias("formatted"),
        spans.alias("loss")))


def read_chats(formatted: DataFrame) -> DataFrame:
    """Reads conversations back: adds ``turns``, an array of (role, text), and ``learned``, the
    unescaped text under the loss mask."""
    blocks = F.slice(F.split("formatted", r"<\|end\|>"), 1, F.size(F.split("formatted", r"<\|end\|>")) - 1)

    def read(block: Column) -> Column:
        role = F.substring_index(F.substring(block, 3, 1 << 30), "|>", 1)
        texts = F.split(F.substr(block, F.length(role) + 5), r"<\|next\|>")
        return F.transform(texts, lambda text: F.struct(unescaped(role).alias("role"), unescaped(text).alias("text")))

    learned = F.transform("loss", lambda s: unescaped(F.substr("formatted", s["start"] + 1, s["length"])))
    return (formatted.withColumn("turns", F.flatten(F.transform(blocks, read)))
            .withColumn("learned", F.array_join(learned, "")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads them back, and returns lengths and SHA-256 digests of what was
    read: turns as role, line break, text, line break; and the text under the loss mask."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(format_chats(turns)).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
