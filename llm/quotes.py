"""Rebuild conversations from messages that quote each other.

A reply carries what it answers behind `>` marks, and behind `>>` what that had answered.
The quoted passages are normalised and hashed, the hashes joined to those of the messages'
own words, and the messages put in order of reply without the quotations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pemonth.session import materialize

_MARKS = r"^((?:\s?>)+)\s?"
#: Ranges of ids that messages with the same words are looked up in.
RANGES = 256


def quote_levels(text: Column | str) -> Column:
    """Each line of a text as (level, line): how many `>` marks lead it, and what follows."""
    lines = F.split(F.coalesce(text, F.lit("")), "\r?\n", -1)
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"\s", ""))
    return F.transform(lines, lambda line: F.struct(level(line).alias("level"), F.regexp_replace(line, _MARKS, "").alias("line")))


def normalised(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _at(levels: Column, level: Column) -> Column:
    return F.array_join(F.transform(F.filter(levels, lambda x: x["level"] == level), lambda x: x["line"]), "\n")


def _keys(passage: Column, context: Column, lines: Column) -> Column:
    """What a passage is found by, best first: with the quotation above it, alone, by line.
    One without words is found by the quotation above it."""
    key = lambda kind, *parts: F.struct(F.lit(kind).alias("kind"), F.xxhash64(F.lit(kind), *parts).alias("hash"))
    both = F.array(key(0, normalised(passage), normalised(context)))
    lines = F.filter(F.transform(lines, lambda x: normalised(x)), lambda x: x != "")
    none = F.array().cast("array<struct<kind:int,hash:bigint>>")
    empty = F.when(normalised(context) == "", none).otherwise(both)
    return F.when(normalised(passage) == "", empty).otherwise(F.concat(both, F.array(key(1, normalised(passage))), F.transform(lines, lambda x: key(2, x))))


def id_range(messages: DataFrame) -> Column:
    """The number of a message's range of ids; all ranges have about as many messages."""
    bounds = messages.agg(F.percentile_approx("message_id", [k / RANGES for k in range(1, RANGES)], 10_000)).first()[0]
    bounds = F.array(*map(F.lit, sorted(set(bounds or [])))).cast("array<bigint>")
    return F.size(F.filter(bounds, lambda b: b <= F.col("message_id")))


def nearest_earlier(passages: DataFrame) -> DataFrame:
    """Add `parent_id` to rows (message_id, range, key, level): the largest smaller id of a row
    with the same key and level 0, or null. Each range of ids is searched by itself, and begins
    with the last such row of the ranges before, so a key with many rows is many tasks' work."""
    own = F.when(F.col("level") == 0, F.col("message_id"))
    ranges = passages.groupBy("key", "range").agg(F.max(own).alias("last"))
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select(F.max("last").over(before).alias("message_id"), "range", "key", F.lit(0).alias("level")).where("message_id is not null")
    # Of equal ids, those that look for a parent come first.
    earlier = Window.partitionBy("key", "range").orderBy("message_id", F.col("level") == 0).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return passages.unionByName(carried).withColumn("parent_id", F.max(own).over(earlier))


def link_replies(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id, text) of every message: which earlier one it quotes, or null,
    and its own words.

    A quotation belongs to the message that has its words and quotes the same before them;
    else to one with the same words; else to one that has its longest line. Of several the
    nearest earlier one counts. Where the answered message is
    not found, that of the next deeper quotation is the parent. A message quotes only
    messages with smaller ids. Null texts are empty; rows that repeat an id are one message;
    rows without an id are left as they are, without a parent."""
    levels = messages.select(F.col("message_id").cast("long").alias("message_id"), quote_levels("text").alias("levels"))
    passage = lambda k: F.struct(k.alias("level"), _at(F.col("levels"), k).alias("words"))
    present = F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0)), F.col("levels.level"))))
    parts = levels.select("message_id", F.transform(present, passage).alias("passages"))
    parts = materialize(parts, "messages")
    following = F.get("passages", F.col("at") + 1)
    context = F.coalesce(F.when(following["level"] == F.col("level") + 1, following["words"]), F.lit(""))
    each = parts.where("message_id is not null").withColumn("range", id_range(parts))
    each = each.select("*", F.posexplode("passages").alias("at", "passage")).select("*", "passage.*").withColumn("context", context)
    lines = F.split("words", "\n")
    longest = F.array_max(F.transform(lines, lambda x: F.struct(F.length(x), x.alias("line"))))["line"]
    lines = F.when(F.col("level") == 0, lines).otherwise(F.array(longest))
    keys = each.select("message_id", "range", F.explode(_keys(F.col("words"), F.col("context"), lines)).alias("key"), "level")
    found = nearest_earlier(keys).where("level > 0 and parent_id is not null")
    best = F.max(F.struct(-F.col("level"), -F.col("key.kind"), "parent_id"))["parent_id"]
    links = found.groupBy("message_id").agg(best.alias("parent_id"))
    return parts.join(links, "message_id", "left").select("message_id", "parent_id", F.trim(F.col("passages")[0]["words"]).alias("text"))


def conversations(messages: DataFrame) -> DataFrame:
    """(conversation_id, depth, message_id, parent_id, text): the linked messages in order of
    reply. A conversation has the id of its first message, which has depth 0. Each round
    doubles the distance that a message looks back, so rounds grow with the logarithm of the
    longest chain of replies."""
    linked = materialize(link_replies(messages), "replies")
    parent = F.coalesce("parent_id", "message_id")
    seen = linked.where("message_id is not null").select("message_id", parent.alias("top"), F.col("parent_id").isNotNull().cast("int").alias("depth")).distinct()
    while True:
        above = seen.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        seen = materialize(seen.join(above, "top").select("message_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), "more"), "replies")
        if seen.where("more > 0").isEmpty():
            break
        seen = seen.drop("more")
    found = linked.join(seen, "message_id", "left")
    return found.select(F.col("top").alias("conversation_id"), "depth", "message_id", "parent_id", "text").orderBy("conversation_id", "depth", "message_id")
