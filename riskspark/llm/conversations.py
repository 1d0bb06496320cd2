"""Collapse of logged conversation snapshots, and rendering of what remains.

Chat logs often hold a conversation once per turn: each snapshot repeats the earlier one and adds a
turn. A rolling hash over the turns tells which logged conversations are a prefix of a longer one;
only the longest are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskspark.llm import work


def numbered(turns: DataFrame, block: int = 1024) -> DataFrame:
    """Turns in order with their place and the hashes of all turns up to theirs.

    Adds place (from 1), low and high: two 64-bit rolling hashes. The hash of a prefix combines one
    hash per turn, over its place, role and text, so it can be summed per block of turn numbers and
    carried on from block to block; a very long conversation is spread over many tasks.
    Order is by turn, then role and text; turns without a number come first.
    """
    turns = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / block), F.lit(-(2**53))))
    inside, blocks = Window.partitionBy("conv_id", "block"), Window.partitionBy("conv_id").orderBy("block")
    earlier = blocks.rowsBetween(Window.unboundedPreceding, -1)
    order = inside.orderBy("turn", "role", "text")
    counts = turns.groupBy("conv_id", "block").count().select("conv_id", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("skip"))
    same = lambda a, b: a["conv_id"].eqNullSafe(b["conv_id"]) & (a["block"] == b["block"])
    turns = turns.withColumn("place", F.row_number().over(order))
    turns = turns.join(counts, same(turns, counts)).drop(counts["conv_id"], counts["block"]).withColumn("place", (F.col("place") + F.col("skip")).cast("long")).drop("skip")
    said = F.struct("place", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    turns = turns.withColumn("low", F.xxhash64(F.lit("low"), said)).withColumn("high", F.xxhash64(F.lit("high"), said, F.length("text")))
    carried = turns.groupBy("conv_id", "block").agg(F.bit_xor("low").alias("low"), F.bit_xor("high").alias("high")).select(
        "conv_id", "block", *(F.coalesce(F.expr(f"bit_xor({c})").over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("low", "high")))
    running = inside.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    for c in ("low", "high"):
        turns = turns.withColumn(c, F.expr(f"bit_xor({c})").over(running))
    turns = turns.join(carried, same(turns, carried)).drop(carried["conv_id"], carried["block"])
    return turns.select("conv_id", "turn", "role", "text", "place", *(F.col(c).bitwiseXOR(F.col(f"{c}_before")).alias(c) for c in ("low", "high")))


def maximal(turns: DataFrame) -> DataFrame:
    """The turns, numbered, of conversations that are no prefix of another one.

    Of equal conversations the one with the smallest id stays.
    """
    turns = work.saved(numbered(turns.select("conv_id", "turn", "role", "text")), "turns")
    ends = turns.groupBy("conv_id").agg(F.max(F.struct("place", "low", "high")).alias("end")).select("conv_id", "end.*")
    whole = ends.groupBy("place", "low", "high").agg(F.min("conv_id").alias("conv_id"))
    last = ends.select("conv_id", F.col("place").alias("n_turns"))
    opened = turns.join(last, turns["conv_id"].eqNullSafe(last["conv_id"])).where("place < n_turns").select("place", "low", "high").distinct()
    kept = whole.join(opened, ["place", "low", "high"], "left_anti").select("conv_id", F.col("place").alias("n_turns"))
    return turns.join(kept, turns["conv_id"].eqNullSafe(kept["conv_id"])).drop(kept["conv_id"])


def chat_markup(role: Column, text: Column) -> Column:
    """One turn between the start and end marks of the ChatML format; a null role speaks as user."""
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("user")), F.lit("\n"), F.coalesce(text, F.lit("")), F.lit("<|im_end|>\n"))


def render(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Rendered conversations: (conv_id, part, n_turns, text).

    A conversation is one row; one of more than ``turns_per_part`` turns continues in further parts,
    to be joined in order, so no row grows without bound. Marks inside a text are left as they are.
    Extra columns of ``turns`` are not used. Rows without conv_id make up one conversation.
    """
    turns = maximal(turns).withColumn("part", F.floor((F.col("place") - 1) / turns_per_part))
    said = F.sort_array(F.collect_list(F.struct("place", chat_markup(F.col("role"), F.col("text")).alias("line"))))
    return turns.groupBy("conv_id", "part", "n_turns").agg(said.alias("said")).select(
        "conv_id", "part", "n_turns", F.array_join(F.col("said.line"), "").alias("text"))


def render_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """All maximal ``conversations`` as chat training text."""
    return render(work.read(spark, base_dir, "conversations"))
