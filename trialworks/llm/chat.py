"""Logged conversations without their snapshots, rendered in a chat template.

Chat services often log a conversation again after every turn, so a log holds each prefix of a long
conversation as a conversation of its own. A rolling hash of the turns names every prefix; conversations whose
whole content is a prefix of a longer one are removed by anti-joins, and the rest is rendered. Everything runs
as DataFrame operations, and no step gathers a whole conversation: long ones are summed and rendered in parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialworks.llm.storage import staged

#: Turns of a conversation that one part holds.
PART_TURNS = 256
_MODULUS = (1 << 61) - 1


def _turn_hash(seed: int) -> Column:
    """A hash of a turn and its place, small enough that the sum over any conversation fits a decimal."""
    return F.pmod(F.xxhash64(F.lit(seed), "position", "role", "text"), F.lit(_MODULUS)).cast("decimal(38,0)")


def _with_positions(turns: DataFrame) -> DataFrame:
    """Number the turns of a conversation from 1 on, in the order of ``turn``, then role and text."""
    part = F.floor(F.coalesce("turn", F.lit(-1)) / PART_TURNS)
    turns = turns.withColumn("part", part)
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = turns.groupBy("conv_id", "part").count() \
        .select("conv_id", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    return turns.withColumn("inside", F.row_number().over(inside)) \
        .join(offsets, ["conv_id", "part"]).withColumn("position", F.col("inside") + F.col("offset"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """The rolling hash after every turn: two running sums of the turns' hashes."""
    hashed = turns.select("conv_id", "part", "position", _turn_hash(1).alias("h1"), _turn_hash(2).alias("h2"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = hashed.groupBy("conv_id", "part").agg(F.sum("h1").alias("s1"), F.sum("h2").alias("s2")) \
        .select("conv_id", "part", *[F.coalesce(F.sum(f"s{i}").over(before), F.lit(0)).alias(f"o{i}") for i in (1, 2)])
    inside = Window.partitionBy("conv_id", "part").orderBy("position")
    return hashed.select("conv_id", "part", "position", *[F.sum(f"h{i}").over(inside).alias(f"r{i}") for i in (1, 2)]) \
        .join(sums, ["conv_id", "part"]) \
        .select("conv_id", "position", *[(F.col(f"r{i}") + F.col(f"o{i}")).cast("decimal(38,0)").alias(f"p{i}") for i in (1, 2)])


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies) of the conversations that no longer one starts with.

    Of conversations with the same turns the one with the least id stays; ``n_copies`` counts them."""
    prefixes = staged(_prefixes(turns), "prefixes")
    lengths = prefixes.groupBy("conv_id").agg(F.max("position").alias("position"))
    ends = prefixes.join(lengths, ["conv_id", "position"])
    whole = ends.groupBy("position", "p1", "p2").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    inner = prefixes.join(lengths.withColumnRenamed("position", "n"), "conv_id").where("position < n") \
        .select("position", "p1", "p2").distinct()
    return whole.join(inner, ["position", "p1", "p2"], "left_anti") \
        .select("conv_id", F.col("position").cast("long").alias("n_turns"), "n_copies")


def render_conversations(turns: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """Maximal conversations as text: conv_id, part, n_turns, n_copies, text.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn`` (null first), ties by role and text;
    repeated turns are all kept; a turn is written as ``start role newline text end newline``, with a null role as
    ``user`` and a null text as empty. Rows without a conv_id belong to no conversation and are left out. A
    conversation is one row, or for a long one a row for every 256 turns, numbered by ``part`` from 0."""
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = staged(_with_positions(known), "turns")
    kept = placed.join(maximal_conversations(placed), "conv_id")
    line = F.concat(F.lit(start), "role", F.lit("\n"), "text", F.lit(end), F.lit("\n"))
    part = F.floor((F.col("position") - 1) / PART_TURNS).cast("int")
    return kept.groupBy("conv_id", part.alias("part"), "n_turns", "n_copies") \
        .agg(F.sort_array(F.collect_list(F.struct("position", line.alias("line")))).alias("lines")) \
        .select("conv_id", "part", "n_turns", "n_copies", F.array_join("lines.line", "").alias("text"))
