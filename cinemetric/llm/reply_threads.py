"""Conversations from messages that quote what they answer.

A reply repeats the message it answers behind ``>`` marks, one mark for each
level.  Each quoted passage is normalised, hashed and looked up among the
passages that messages wrote themselves.  This gives every reply its parent,
and following the parents gives the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.session import checkpoint_root

# A single quoted line shorter than this doesn't link messages: too many
# messages say the same.
MIN_LINE_CHARS = 20


# Quote marks at the start of a line; the space after a mark belongs to it.
_MARKS = "^(?:> ?+)*+"


def quote_levels(text: str) -> Column:
    """``level, text`` for each quote level of a text, without the marks."""
    def line(x: Column) -> Column:
        marks = F.regexp_extract(x, _MARKS, 0)
        return F.struct(F.char_length(F.replace(marks, F.lit(" "))).alias("level"),
                        F.substring(x, F.char_length(marks) + 1, F.char_length(x)).alias("text"))

    def levels(lines: Column) -> Column:
        return F.transform(F.array_distinct(lines["level"]), lambda level: F.struct(
            level.alias("level"),
            F.array_join(F.filter(lines, lambda x: x["level"] == level)["text"], "\n").alias("text")))

    # a variable of a function is computed once, an expression wherever it stands
    lines = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), line)
    return F.transform(F.array(lines), levels)[0]


def own_text(text: str) -> Column:
    """The lines of a text that aren't quoted."""
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    return F.array_join(F.filter(lines, lambda line: ~line.startswith(">")), "\n")


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _passages(whole: Column, below: Column) -> Column:
    """What can be looked up of a text: the whole of it with the text that it
    quotes, the whole of it, and each line; ``weight`` says how sure a match is."""
    lines = F.filter(F.transform(F.split(whole, "\n"), _normal), lambda line: F.char_length(line) >= MIN_LINE_CHARS)
    text = _normal(whole)

    def passage(hash_: Column, weight: Column) -> Column:
        return F.struct(hash_.alias("hash"), weight.cast("long").alias("weight"))

    return F.when(text != "", F.concat(
        F.array(passage(F.xxhash64(text, _normal(below)), F.lit(1 << 40)),
                passage(F.xxhash64(text), F.lit(1 << 30))),
        F.transform(lines, lambda line: passage(F.xxhash64(line, F.lit("line")), F.char_length(line)))))


def latest_writers(passages: DataFrame) -> DataFrame:
    """``message_id, level, weight, parent_id``: for each quoted passage the
    latest earlier message that wrote it, if there is one.

    ``passages``: ``message_id, level, hash, weight``, with level 0 for what a
    message wrote itself.  Ids are dealt to ranges, and each range of a passage
    starts with its latest writer in the ranges before, so a passage that very
    many messages have is never gathered in one place.
    """
    n = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(passages.approxQuantile("message_id", [i / n for i in range(1, n)], 0.1 / n)))
    range_ = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda c: c < F.col("message_id")))
    rows = passages.withColumn("range", range_).withColumn("writer", F.expr("if(level = 0, message_id, null)"))
    before = Window.partitionBy("hash").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("hash", "range").agg(F.max("writer").alias("last"))
               .select("hash", "range", F.max("last").over(before).alias("writer")).where("writer is not null")
               .select(F.col("writer").alias("message_id"), F.lit(0).alias("level"), "hash",
                       F.lit(0).cast("long").alias("weight"), "range", "writer"))
    # a message doesn't answer itself: of one id, quotes come before what it wrote
    order = Window.partitionBy("hash", "range").orderBy("message_id", F.desc("level"))
    return (rows.unionByName(carried)
            .withColumn("parent_id", F.max("writer").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .where("level > 0 and parent_id is not null").select("message_id", "level", "weight", "parent_id"))


def link_replies(messages: DataFrame) -> DataFrame:
    """``message_id, parent_id``: the message that each message answers.

    ``messages`` has ``message_id`` (a number that grows with time) and
    ``text``.  A quoted passage stands for the latest earlier message that
    wrote it.  The shallowest quote level with such a message decides; there
    the surest match wins, then the latest message.  The parent is null for
    messages that quote no earlier message.
    """
    checkpoint_root(messages.sparkSession)
    messages = messages.where("message_id is not null")

    def of_level(levels: Column) -> Column:
        def below(level: Column) -> Column:
            return F.coalesce(F.get(F.filter(levels, lambda x: x["level"] == level["level"] + 1), F.lit(0))["text"], F.lit(""))

        return F.transform(levels, lambda x: F.struct(x["level"].alias("level"), _passages(x["text"], below(x)).alias("found")))

    passages = (messages.select("message_id", F.explode(F.transform(F.array(quote_levels("text")), of_level)[0]).alias("l"))
                .select("message_id", "l.level", F.explode("l.found").alias("p"))
                .select("message_id", "level", "p.hash", "p.weight").checkpoint())
    best = (latest_writers(passages).groupBy("message_id")
            .agg(F.max(F.struct(-F.col("level"), "weight", "parent_id")).alias("best")))
    return (messages.select("message_id").distinct().join(best, "message_id", "left")
            .select("message_id", F.col("best.parent_id").alias("parent_id")))


def build_conversations(messages: DataFrame) -> DataFrame:
    """``conversation_id, depth, message_id, parent_id, role, text, formatted``.

    A conversation is named after its first message; ``depth`` counts the
    replies from there, so ordering by ``depth, message_id`` gives the order of
    replies.  ``text`` is what the message says itself, without quotes, and
    ``formatted`` the same as a chat turn under its role (``user`` if null).
    Marks of turns inside a text get a backslash, so nobody can write a turn of
    another role; in a role, only letters, digits, ``_`` and ``-`` stay.
    Repeated rows of a message stay repeated; rows without an id are each a
    conversation of their own with a null id.  Every message is a row of its
    own, so a long conversation is never gathered in one place.
    """
    checkpoint_root(messages.sparkSession)
    # up: an ancestor, and the number of replies up to it; doubled each round
    steps = link_replies(messages).select("message_id", "parent_id", F.col("parent_id").alias("up"),
                                          F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("depth"),
                                          F.coalesce("parent_id", "message_id").alias("top")).checkpoint()
    while not steps.where("up is not null").isEmpty():
        above = steps.select(F.col("message_id").alias("up"), F.col("up").alias("next_up"),
                             F.col("depth").alias("more"), F.col("top").alias("next_top"))
        steps = (steps.join(above, "up", "left")
                 .select("message_id", "parent_id", F.col("next_up").alias("up"),
                         (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                         F.coalesce("next_top", "top").alias("top")).checkpoint())
    own = messages.select("message_id", "role", F.btrim(own_text("text"), F.lit(" \t\r\n")).alias("text"))
    role = F.regexp_replace(F.coalesce("role", F.lit("user")), r"[^\w-]", "_")
    # One backslash more than there was, so the text can be restored.
    said = F.regexp_replace("text", r"<(\\*)\|", r"<$1\\|")
    turn = F.concat(F.lit("<|"), role, F.lit("|>\n"), said, F.lit("\n"))
    return (own.join(steps, "message_id", "left")
            .select(F.col("top").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    "message_id", "parent_id", "role", "text", turn.alias("formatted")))
