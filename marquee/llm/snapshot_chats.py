"""Chats from logs that save a growing conversation again and again.

A log of cumulative snapshots holds the first two turns, then the first four, and so on,
each under its own conversation id. Every turn gets a rolling hash of the conversation up
to it. A conversation whose last hash also occurs inside a longer one is a snapshot of it
and goes; of equal conversations the lowest id stays. The rest is rendered as chat text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import stored
from marquee.operators.common import broadcast_if_small

TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Per turn: conv_id, position (from 1) and ``prefix``, a 128-bit hash of all turns up to it.

    Turns are hashed before they move, so no text does. The hash combines hashes of (position,
    role, text) by exclusive or, so it grows turn by turn without gathering the conversation.
    """
    parts = ("a", "b")
    said = [F.xxhash64(F.lit(p), F.col("role").isNull(), "role", F.col("text").isNull(), "text").alias(p) for p in parts]
    in_order = Window.partitionBy("conv_id").orderBy("turn", *parts)
    placed = turns.select("conv_id", "turn", *said).distinct().withColumn("position", F.row_number().over(in_order))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turn = [F.xxhash64(F.lit(p), "position", *parts) for p in parts]
    return placed.select("conv_id", "position", F.struct(*(F.bit_xor(h).over(so_far) for h in turn)).alias("prefix"))


def collapse_snapshots(turns: DataFrame) -> DataFrame:
    """Ids of the maximal conversations: conv_id, n_turns and ``copies``, the number of
    conversations with just these turns."""
    rows = prefix_hashes(turns).select(
        "conv_id",
        "position",
        "prefix",
        F.lead("position").over(Window.partitionBy("conv_id").orderBy("position")).isNull().alias("last"),
    )
    whole = (
        rows.where("last")
        .groupBy("prefix", F.col("position").alias("n_turns"))
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    )
    inner = rows.where(~F.col("last")).select("prefix", F.col("position").alias("n_turns")).distinct()
    return whole.join(inner, ["prefix", "n_turns"], "left_anti").select("conv_id", "n_turns", "copies")


def render_chats(turns: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns, copies and the chat ``text``.

    Turns (conv_id, turn, role, text) are put in order of turn, then role and text where
    turn numbers tie or are NULL (first). Repeated rows count once. A NULL role or text is
    rendered as empty, but is not equal to an empty one. Rows without an id form one
    conversation. Other columns are ignored; an empty table gives no rows. A conversation
    becomes one text, so it must fit into one task.
    """
    kept = stored(collapse_snapshots(turns).withColumnRenamed("conv_id", "kept_id"), "kept_conversations")
    said = F.struct("turn", "role", "text")
    # Only now, and only of the conversations that stay, are texts moved.
    chats = (
        turns.select("conv_id", said.alias("said"))
        .join(broadcast_if_small(kept), F.col("conv_id").eqNullSafe(F.col("kept_id")))
        .groupBy("conv_id", "n_turns", "copies")
        .agg(F.sort_array(F.collect_set("said")).alias("said"))
    )

    def line(turn: Column) -> Column:
        return F.format_string(template, F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit("")))

    return chats.select("conv_id", "n_turns", "copies", F.array_join(F.transform("said", line), "").alias("text"))
