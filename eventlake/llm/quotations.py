"""Conversations from messages that quote each other, without the quotes.

A line that begins with ``>`` is quoted, once for each such sign. Every quoted line is hashed and
looked up among the lines that earlier messages of the same exchange have written themselves. A message
replies to the one whose lines it quotes at the first level, or at the next one where that message is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.shared import settle, text_of

QUOTE_SIGNS = r"^(\s*>)+\s?"


def quote_level(line: Column) -> Column:
    """How many quote signs a line begins with."""
    signs = F.regexp_extract(line, QUOTE_SIGNS, 0)
    return F.length(signs) - F.length(F.replace(signs, F.lit(">"), F.lit("")))


def line_hash(line: Column) -> Column:
    """The hash of a line without quote signs, case and differences in white space."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, QUOTE_SIGNS, ""), r"\s+", " "))))


def own_text(text: Column) -> Column:
    """A text without its quoted lines, and without blank ones at both ends."""
    own = F.filter(F.split(text, "\n"), lambda line: ~line.rlike(r"^\s*>"))
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s*\n|\s+$", "")


def latest_originals(lines: DataFrame, block_turns: int) -> DataFrame:
    """For each quoted line, the latest earlier message of its conversation that has it as its own.

    ``lines`` has a row for each conv_id, turn, level and hash. Turns are cut into blocks, and
    what came before a block is looked up among the blocks' last turns. So a line that is repeated all through
    a very long conversation is spread over many tasks.
    """
    line, own = ["conv_id", "hash"], F.when(F.col("level") == 0, F.col("turn"))
    rows = lines.where("turn is not null").withColumn("block", F.floor(F.col("turn") / block_turns))
    blocks = rows.groupBy(*line, "block").agg(F.max(own).alias("last_turn"))
    earlier_blocks = Window.partitionBy(*line).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*line, "block", F.max("last_turn").over(earlier_blocks).alias("before"))
    earlier_turns = Window.partitionBy(*line, "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("within", F.max(own).over(earlier_turns)).where("level > 0").join(blocks, [*line, "block"])
    return found.withColumn("original", F.coalesce("within", "before")).where("original is not null")


def replies(messages: DataFrame, block_turns: int = 10_000) -> DataFrame:
    """Which message each message of ``messages`` (conv_id, turn, text) replies to: conv_id, turn, reply_to.

    A line's original is the latest earlier message of the same conversation that has it as its own. Of
    the messages quoted at the first level, the one with the most lines counts, then the latest. If none of
    them is known, those of the next level count, and so on. Messages that quote nothing known give no row.
    """
    lines = messages.select("conv_id", "turn", F.explode(F.split(text_of(messages), "\n")).alias("line"))
    lines = lines.where(F.regexp_replace("line", QUOTE_SIGNS, "").rlike(r"\S"))
    lines = lines.groupBy("conv_id", "turn", quote_level(F.col("line")).alias("level"), line_hash(F.col("line")).alias("hash")).agg(
        F.count("*").alias("times"))
    quoted = latest_originals(settle(lines, "message-lines"), block_turns)
    counted = quoted.groupBy("conv_id", "turn", "level", "original").agg(F.sum("times").alias("lines"))
    nearest = F.max_by("original", F.struct(-F.col("level"), "lines", "original"))
    return counted.groupBy("conv_id", "turn").agg(nearest.alias("reply_to"))


def reply_threads(messages: DataFrame) -> DataFrame:
    """For each message that replies to another, the first message of its thread and its depth below that.

    Each round joins the highest known ancestor of a message with that one's own, which doubles the
    distance, so that long threads take few rounds. A message leaves the rounds once its ancestor
    has none above it, so that later rounds hold only what is deep in long threads.
    """
    first = replies(messages).select("conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(1).cast("long").alias("depth"), "reply_to")
    rising = settle(first.withColumn("at_top", F.lit(False)), "replies")
    finished = rising.where("at_top")
    while not rising.isEmpty():
        higher = finished.union(rising).select(
            "conv_id", F.col("turn").alias("thread"), F.col("thread").alias("higher"), F.col("depth").alias("more"), F.col("at_top").alias("then_at_top")
        )
        raised = settle(
            rising.join(higher, ["conv_id", "thread"], "left").select(
                "conv_id",
                "turn",
                F.coalesce("higher", "thread").alias("thread"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                "reply_to",
                F.coalesce("then_at_top", F.lit(True)).alias("at_top"),
            ),
            "replies",
        )
        finished = finished.union(raised.where("at_top"))
        rising = raised.where("not at_top")
    return finished.drop("at_top")


def reply_ordered(messages: DataFrame) -> DataFrame:
    """``messages`` (conv_id, turn, role, text) as chat messages of reply-ordered conversations.

    Returns a row for each message: conv_id, thread (turn of the message that began it), depth (0 for
    that one), turn, reply_to, role, content (the text without quotes) and chat (role and
    content in chat markup). A thread read by turn has every reply behind what it answers. A
    message that quotes nothing known begins a thread. A null text counts as empty, a null role as
    user. Repeated rows and rows that share a conversation and a turn are each returned. A
    message without a turn begins a thread of its own. Other columns are ignored.
    """
    threads = reply_threads(messages)
    rows = messages.select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), own_text(text_of(messages)).alias("content"))
    return rows.join(threads, ["conv_id", "turn"], "left").select(
        "conv_id",
        F.coalesce("thread", "turn").alias("thread"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "turn",
        "reply_to",
        "role",
        "content",
        F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), "content", F.lit("<|im_end|>\n")).alias("chat"),
    )
