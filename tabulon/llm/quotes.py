"""Rebuild conversations from messages that quote each other, in DataFrame functions only.

A quoted line starts with one or more ``>``, perhaps with spaces between them; their number
is its level.  A passage is a run of lines of one level.  Each line that a message quotes at the
first level, and each it wrote itself, is normalised (lower case, single spaces) and hashed.  A
message replies to the latest earlier message that it quotes whole: with what that one quoted in
turn, or else its own lines.  If there is none, each quoted line is told by its latest earlier
writer, and the one with most of the quoted text is answered; ties go to the latest.  Deeper levels quote what that message quoted in turn; they link a message only if its first level matches nothing.

Messages (id, text) are ordered by id.  Rows without an id are left out, as nothing can refer to
them; rows that share an id count as one message, the first text in order.  Null texts are empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.session import ensure_checkpoint_dir

#: Ranges of ids that the writers of one passage are dealt over.
RANGES = 256
MARKS = r"^\s*((?:>\s?)+)"


def _lines(messages: DataFrame) -> DataFrame:
    """(id, place, level, line) of every line; the line is without its marks."""
    lines = messages.select("id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    marks = F.regexp_extract("line", MARKS, 1)
    level = F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))
    return lines.select("id", "place", level.alias("level"), F.regexp_replace("line", MARKS, "").alias("line"))


def _normalised(line: str) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), r"\s+", " "))


def _latest_writers(events: DataFrame) -> DataFrame:
    """The quoting ``events`` (id, level, passage, ...) with ``parent``, the latest earlier message with the passage at level 0.

    Each passage is read once in order of ids, range by range, so no pairs of its writers and quoters arise.
    """
    shares = F.array(*[F.lit(k / RANGES) for k in range(1, RANGES)])
    bounds = events.agg(F.percentile_approx("id", shares, F.lit(10 * RANGES)).alias("bounds"))
    dealt = events.crossJoin(F.broadcast(bounds)).withColumn("range", F.size(F.filter("bounds", lambda bound: bound <= F.col("id")))).drop("bounds")
    writer = F.when(F.col("level") == 0, F.col("id"))
    last = dealt.groupBy("passage", "range").agg(F.max(writer).alias("last"), F.max("level").alias("level"))
    before = Window.partitionBy("passage").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = last.withColumn("before", F.max("last").over(before)).where("level > 0").select("passage", "range", "before")
    inside = Window.partitionBy("passage", "range").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    found = dealt.withColumn("inside", F.max(writer).over(inside)).where("level > 0").join(last, ["passage", "range"])
    return found.withColumn("parent", F.coalesce("inside", "before")).where("parent is not null")


def link_replies(messages: DataFrame) -> DataFrame:
    """(id, parent) of every message that quotes an earlier one."""
    lines = _lines(messages).withColumn("plain", _normalised("line")).where("plain != ''")
    lines = lines.select("id", "place", "level", F.xxhash64("plain").alias("passage"), F.length("plain").alias("size"))
    events = lines.groupBy("id", "level", "passage").agg(F.sum("size").alias("size")).withColumn("whole", F.lit(0))

    texts = lines.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "level", "passage"))).alias("lines"))

    def of_level(level: int) -> Column:
        return F.transform(F.filter("lines", lambda x: x["level"] == level), lambda x: x["passage"])

    own, quoted, deeper = map(of_level, range(3))

    def whole(level: int, upper: Column, lower: Column) -> Column:
        keys = [F.struct(F.lit(level).alias("level"), F.xxhash64(F.lit(2), upper, F.lit(0), lower).alias("passage"), F.lit(2).alias("whole"))]
        keys += [F.struct(F.lit(level).alias("level"), F.xxhash64(F.lit(1), upper).alias("passage"), F.lit(1).alias("whole"))]
        return F.when(F.size(upper) > 0, F.array(*keys))

    both = F.concat(*[F.coalesce(x, F.array()) for x in (whole(0, own, quoted), whole(1, quoted, deeper))])
    wholes = texts.select("id", F.inline(both)).withColumn("size", F.lit(0).cast("long"))
    best = _latest_writers(events.unionByName(wholes)).groupBy("id", "level", "whole", "parent").agg(F.sum("size").alias("score"))
    order = F.struct(-F.col("level"), "whole", "score", "parent")
    return best.groupBy("id").agg(F.max_by("parent", order).alias("parent"))


def conversations(messages: DataFrame) -> DataFrame:
    """(conversation_id, depth, id, parent, text) of every message, quotes removed.

    A conversation has the id of its first message.  Sorted by id, its messages stand in reply
    order: every reply comes after what it answers.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    messages = messages.where("id is not null").groupBy("id").agg(F.coalesce(F.min("text"), F.lit("")).alias("text"))
    # Each round doubles the distance that a message looks back.
    paths = messages.select("id").join(link_replies(messages), "id", "left")
    paths = paths.select("id", "parent", F.coalesce("parent", "id").alias("top"), F.col("parent").isNotNull().cast("long").alias("depth")).checkpoint()
    moved = True
    while moved:
        above = paths.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        paths = paths.join(above, "top").select("id", "parent", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("more") > 0).alias("moved"))
        paths = paths.checkpoint()
        moved = paths.where("moved").limit(1).count() > 0
    own = _lines(messages).where("level = 0").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "line"))).alias("lines"))
    text = F.trim(F.coalesce(F.array_join("lines.line", "\n"), F.lit("")))
    return paths.join(own, "id", "left").select(F.col("top").alias("conversation_id"), "depth", "id", "parent", text.alias("text"))
