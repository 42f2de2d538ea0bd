"""Collapse logged conversation snapshots and render what is left as chat text.

A chat log often stores a conversation again after every turn. Only the longest snapshot is
worth training on. Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitwall.session import materialize_table
from pitwall.sources.tables import read_table

# Marks around each turn of the rendered text.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _turn_digest(turn: Column, position: Column) -> Column:
    """128-bit digest of a turn at its position; null differs from empty."""
    role, text = turn["role"], turn["text"]
    return F.md5(F.concat_ws(
        "|", position.cast("string"), F.coalesce(F.length(role), F.lit(-1)).cast("string"),
        F.coalesce(F.length(text), F.lit(-1)).cast("string"), F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))))


def _part(digest: Column, start: int) -> Column:
    """Ten hexadecimal digits as a number: sums over millions of turns stay in range."""
    return F.conv(F.substring(digest, start, 10), 16, 10).cast("long")


def ordered_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns in order; exact copies of a row count once."""
    return turns.where("conv_id is not null").groupBy("conv_id").agg(
        F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_copies): the conversations that are no prefix of a longer one.

    The digest of a prefix is the running sum of the digests of its turns, each taken
    together with its position, so all prefixes cost one pass. Equal conversations leave the
    one with the smallest conv_id; ``n_copies`` counts them.
    """
    digests = conversations.select("conv_id", F.posexplode(
        F.transform("turns", lambda turn, position: _turn_digest(turn, position))).alias("position", "digest"))
    in_order = Window.partitionBy("conv_id").orderBy("position")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = materialize_table(digests.select(
        "conv_id", "position", *[F.sum(_part(F.col("digest"), 1 + 10 * k)).over(so_far).alias(f"sum{k}") for k in range(3)],
        F.lead("position").over(in_order).isNull().alias("whole")), "conversation-prefixes")
    key = ["position", "sum0", "sum1", "sum2"]
    longer = prefixes.where("not whole").select(key).distinct()
    wholes = prefixes.where("whole").groupBy(key).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    return wholes.join(longer, key, "left_anti").select("conv_id", "n_copies")


def render(turns: Column) -> Column:
    """Chat text of an array of turns. A missing role is ``user``, a missing text is empty,
    and marks spelled out in a turn are broken up, so that no turn can end early."""

    def one(turn: Column) -> Column:
        text = F.regexp_replace(F.coalesce(turn["text"], F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")
        return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"), text, F.lit(f"{TURN_END}\n"))

    return F.array_join(F.transform(turns, one), "")


def chat_texts(turns: DataFrame) -> DataFrame:
    """Render the maximal conversations of a turn table (conv_id, turn, role, text).

    Returns conv_id, n_turns, n_copies (equal conversations, this one included) and text.
    Turns are ordered by number, then role and text; rows without conv_id are left out; an
    empty table gives an empty result; other columns are ignored.
    """
    conversations = materialize_table(ordered_conversations(turns), "conversations")
    return conversations.join(maximal_conversations(conversations), "conv_id").select(
        "conv_id", F.size("turns").alias("n_turns"), "n_copies", render(F.col("turns")).alias("text"))


def training_chats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chat texts of all landed conversations."""
    return chat_texts(read_table(spark, base_dir, "conversations"))
