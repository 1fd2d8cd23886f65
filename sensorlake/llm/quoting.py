"""Conversations from messages that quote each other: who replies to whom, in reply order, without the quotes.

Quoted lines are told by their markers, and how many markers says how deep the
quote is.  Each quoted line is hashed without markers, case and extra white
space and looked up among the lines that earlier messages of the same
conversation wrote themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUOTED = r"^[ \t]*>"
MARKERS = r"^[ \t]*(?:>[ \t]*)+"
# A line that announces a quote, such as "On Monday, Ada wrote:", directly above it.
ANNOUNCEMENT = r"(?m)^[^\n>]*:[ \t]*\n(?=[ \t]*>)"
KEY = ["conversation", "message"]


def own_text(text: str = "text") -> Column:
    """A message without quoted lines and the lines that announce them, trimmed."""
    lines = F.split(F.regexp_replace(text, ANNOUNCEMENT, ""), "\n")
    return F.btrim(F.array_join(F.filter(lines, lambda x: ~x.rlike(QUOTED)), "\n"), F.lit(" \t\r\n"))


def normalised(line: Column) -> Column:
    return F.lower(F.btrim(F.regexp_replace(line, r"\s+", " ")))


def quoted_lines(text: str = "text") -> Column:
    """``(depth, chars, hash)`` of each quoted line that has text."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(QUOTED))

    def parsed(line: Column) -> Column:
        body = normalised(F.regexp_replace(line, MARKERS, ""))
        depth = F.length(F.regexp_replace(F.regexp_substr(line, F.lit(MARKERS)), "[^>]", ""))
        return F.struct(depth.alias("depth"), F.length(body).alias("chars"), F.xxhash64(body).alias("hash"))

    return F.filter(F.transform(lines, parsed), lambda q: q["chars"] > 0)


def replies(messages: DataFrame) -> DataFrame:
    """``(conversation, message, parent)`` for every message that quotes an earlier one.

    A passage belongs to the first message that wrote it.  The parent is the
    message behind the shallowest quote that is found, and of several the one
    with most quoted characters.
    """
    written = F.explode(F.array_distinct(F.transform(F.split("own", "\n"), lambda x: F.xxhash64(normalised(x)))))
    origins = messages.select(*KEY, written.alias("hash")).groupBy("conversation", "hash").agg(F.min("message").alias("origin"))
    quotes = messages.filter(F.size("quotes") > 0).select(*KEY, F.explode("quotes").alias("q")).select(*KEY, "q.*")
    found = quotes.join(origins, ["conversation", "hash"]).filter("origin < message")
    votes = found.groupBy(*KEY, "depth", "origin").agg(F.sum("chars").alias("chars"))
    return votes.groupBy(*KEY).agg(F.max_by("origin", F.struct(-F.col("depth"), "chars", -F.col("origin"))).alias("parent"))


def threads(parents: DataFrame) -> DataFrame:
    """``(conversation, message, thread, depth)`` for every message with a parent: the first message of its thread.

    Each round doubles how far up every message sees, so their number grows with
    the logarithm of the longest chain of replies.  Only messages that do not
    see the first one of their thread yet take part in the next round.
    """
    up = parents.select(*KEY, F.col("parent").alias("thread"), F.lit(1).alias("depth"), F.lit(False).alias("done")).checkpoint()
    while not up.filter("not done").isEmpty():
        above = up.select("conversation", F.col("message").alias("thread"), F.col("thread").alias("higher"),
                          F.col("depth").alias("more"), F.col("done").alias("above_done"))
        seen = up.filter("not done").join(above, ["conversation", "thread"], "left").select(
            *KEY, F.coalesce("higher", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("above_done", F.lit(True)).alias("done"))
        up = up.filter("done").unionByName(seen).checkpoint()
    return up.drop("done")


def link(messages: DataFrame) -> DataFrame:
    """Every message with its ``parent``, ``thread`` and ``depth`` and its own text without quotes.

    ``messages`` has ``conversation``, ``message`` (a number that rises with
    time), ``text`` and any other columns.  Sorting a thread by ``depth`` and
    ``message`` puts every message after the one it replies to.  Messages
    without a known parent start a thread, at depth 0.  Null text counts as
    empty; rows that repeat a conversation and message share one parent.
    """
    parsed = messages.withColumn("text", F.coalesce("text", F.lit(""))).withColumns(
        {"own": own_text(), "quotes": quoted_lines()})
    parents = replies(parsed).checkpoint()
    placed = parents.join(threads(parents), KEY)
    return messages.withColumn("text", own_text()).join(placed, KEY, "left").withColumns({
        "text": F.coalesce("text", F.lit("")), "thread": F.coalesce("thread", "message"),
        "depth": F.coalesce("depth", F.lit(0))})
