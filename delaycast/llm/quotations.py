"""Conversations rebuilt from messages that quote each other.

A reply repeats what it answers in lines that begin with ``>``, one sign per
level.  The lines of every message are parted by level, and each level's text is
normalised and hashed.  The parent of a message is the latest earlier one that
has its first and second level as own text and first level.  Where none has
both, the own text alone decides.

A reply may also quote a part.  What whole levels leave unexplained is looked up line
by line: the parent is then the earlier message that has most of the quoted lines.
Following parents up to a message that quotes nothing known gives the conversation
and the message's place in it.

A message keeps its own text, and quoted lines that no earlier message has, since they
would be lost.  A line that names the writer of a quotation goes with the quotation.

Many conversations may open with the same words.  Messages are therefore dealt
into ranges of ids, the latest match is sought within a range, and only the last
match of each range is carried on to the next ones.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.storage import materialize

_WRITER = r"\b(?:wrote|schrieb|escribió|a écrit)\s*:\s*\z"
_LONGEST_WRITER_LINE = 250


def _lines(text: str) -> Column:
    """The lines of a message: ``line``, its ``depth`` in signs and ``bare``, the line without them."""
    signs = F.transform(
        F.split(F.col(text), "\r?\n"), lambda line: F.struct(line.alias("line"), F.regexp_extract(line, r"^(?:\s*>)+", 0).alias("signs"))
    )
    return F.transform(
        signs,
        lambda x: F.struct(
            x["line"].alias("line"), F.length(F.regexp_replace(x["signs"], "[^>]", "")).alias("depth"),
            F.substring(x["line"], F.length(x["signs"]) + 1, F.length(x["line"])).alias("bare"),
        ),
    )


def _names_writer(lines: str, line: Column, i: Column) -> Column:
    """Whether the ``i``-th of the ``lines`` names who wrote the quotation behind it."""

    def depth(back: int) -> Column:
        return F.get(F.col(lines), i + back)["depth"]

    next_one = F.get(F.col(lines), i + 1)
    quoted_next = (depth(1) > line["depth"]) | ((F.trim(next_one["bare"]) == "") & (depth(2) > line["depth"]))
    return F.coalesce(quoted_next & (F.length(line["bare"]) <= _LONGEST_WRITER_LINE) & line["bare"].rlike(_WRITER), F.lit(False))


def _level(depth: int) -> Column:
    """The lines of one quote level without their signs, and without those that name a writer."""
    here = F.filter("lines", lambda line, i: (line["depth"] == depth) & ~_names_writer("lines", line, i))
    return F.btrim(F.array_join(F.transform(here, lambda line: line["bare"]), "\n"), F.lit(" \t\r\n"))


def _plain(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _hashed(*texts: Column) -> Column:
    """Digest of texts without regard to case and white space; null where the first has no words."""
    plain = [_plain(text) for text in texts]
    return F.when(F.length(plain[0]) > 0, F.sha2(F.concat_ws("\n", *plain), 256))


def _latest_earlier(contents: DataFrame, *kept: str) -> DataFrame:
    """For every quotation the latest earlier message that has its ``content`` as ``own``.

    ``contents`` has ``message_id``, ``id_range``, ``content``, ``own`` and the ``kept``
    columns, which come back with ``message_id`` and ``parent_id``.
    """
    original = F.when(F.col("own"), F.col("message_id"))
    # A message's quotation sorts before its own text, so it never finds itself.
    upto = Window.partitionBy("content", "id_range").orderBy("message_id", "own").rowsBetween(Window.unboundedPreceding, 0)
    ranges_before = Window.partitionBy("content").orderBy("id_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = contents.groupBy("content", "id_range").agg(F.max(original).alias("last")).select(
        "content", "id_range", F.max("last").over(ranges_before).alias("carried")
    )
    quoting = contents.withColumn("near", F.max(original).over(upto)).where(~F.col("own"))
    found = quoting.join(carried.where("carried IS NOT NULL"), ["content", "id_range"], "left")
    return found.select("message_id", *kept, F.coalesce("near", "carried").alias("parent_id")).where("parent_id IS NOT NULL")


def _parents_by_level(parts: DataFrame) -> DataFrame:
    """``message_id``, ``parent_id`` and whether both levels agree (``exact``), where an earlier message has the quoted text."""
    entries = [(key, own) for key in ("both", "alone") for own in (True, False)]
    contents = parts.select(
        "message_id", "id_range",
        F.inline(F.array(*(
            F.struct(F.col(key if own else f"answers_{key}").alias("content"), F.lit(own).alias("own"), F.lit(key == "both").alias("exact"))
            for key, own in entries
        ))),
    ).where("content IS NOT NULL")
    found = _latest_earlier(contents, "exact")
    return found.groupBy("message_id").agg(F.max_by("parent_id", "exact").alias("parent_id"), F.max("exact").alias("exact"))


def _each_line(messages: DataFrame, *kept: str) -> DataFrame:
    """The lines with words of ``messages``, their number in the message, depth and digest."""
    lines = messages.withColumn("lines", _lines("whole")).select("message_id", "id_range", *kept, F.posexplode("lines").alias("nth", "x"))
    lines = lines.select("message_id", "id_range", *kept, "nth", "x.depth", _hashed(F.col("x.bare")).alias("content"))
    return lines.where("content IS NOT NULL")


def _by_line(parts: DataFrame, unexplained: DataFrame) -> DataFrame:
    """For messages with quotations that whole levels do not explain: ``parent_id`` and the lines ``known`` from earlier messages."""
    quoted = materialize(_each_line(unexplained, "parent_id").where("depth > 0"), "quoted-lines")
    sought = quoted.select("content").distinct()
    same = materialize(_each_line(parts).join(sought, "content", "left_semi"), "same-lines")
    firsts = same.groupBy("content").agg(F.min("message_id").alias("first"))
    known = quoted.join(firsts, "content").where(F.col("first") < F.col("message_id"))
    known = known.groupBy("message_id").agg(F.collect_set("nth").alias("known"))
    answers = quoted.where("depth = 1 AND parent_id IS NULL").select("message_id", "id_range", "content", F.lit(False).alias("own"))
    own = same.where("depth = 0").select("message_id", "id_range", "content", F.lit(True).alias("own")).distinct()
    votes = _latest_earlier(own.unionByName(answers)).groupBy("message_id", "parent_id").count()
    best = votes.groupBy("message_id").agg(F.max(F.struct("count", "parent_id")).alias("best"))
    found = unexplained.select("message_id", "parent_id").join(best, "message_id", "left").join(known, "message_id", "left")
    return found.select(
        "message_id", F.coalesce("parent_id", "best.parent_id").alias("parent_id"), F.coalesce("known", F.array().cast("array<int>")).alias("known")
    )


def _own_texts(parts: DataFrame, found: DataFrame) -> DataFrame:
    """The text of every message without the quotations that earlier messages have."""
    joined = parts.join(found.where("known IS NOT NULL").select("message_id", "known"), "message_id", "left")
    lines = F.when(F.col("known").isNotNull(), _lines("whole"))

    def stays(line: Column, i: Column) -> Column:
        def gone(at: Column) -> Column:
            return F.array_contains("known", at)

        return ~(gone(i) | (_names_writer("lines", line, i) & (gone(i + 1) | gone(i + 2))))

    left = F.array_join(F.transform(F.filter("lines", stays), lambda line: line["line"]), "\n")
    left = F.btrim(left, F.lit(" \t\r\n"))
    return joined.withColumn("lines", lines).select("message_id", F.coalesce(F.when(F.col("known").isNotNull(), left), "text").alias("text"))


def link_quotations(messages: DataFrame, message_id: str = "message_id", text: str = "text") -> DataFrame:
    """One row per message in its conversation, without quotations.

    Columns: ``conversation_id`` (id of the first message), ``position`` (0 for
    the first message, then one more than the message answered), ``message_id``,
    ``parent_id`` and ``text``.  Ids are of any type that sorts, and grow with
    time: where several messages have the quoted content, the latest one before
    the reply counts, and a message whose quotation is found in no earlier
    message begins a conversation and keeps the quotation.  Repeated messages give
    one row; messages without id are left out, and null texts are empty.
    """
    dealt = messages.where(F.col(message_id).isNotNull()).repartitionByRange(message_id)
    whole = dealt.select(
        F.col(message_id).alias("message_id"), F.spark_partition_id().alias("id_range"), F.coalesce(F.col(text), F.lit("")).alias("whole")
    )
    quotes = F.col("whole").rlike(r"(?m)^\s*>")
    levels = whole.dropDuplicates(["message_id"]).withColumn("lines", F.when(quotes, _lines("whole"))).select(
        "message_id", "id_range", "whole", F.coalesce(F.array_max(F.transform("lines", lambda line: line["depth"])), F.lit(0)).alias("depth"),
        F.when(quotes, _level(0)).otherwise(F.btrim("whole", F.lit(" \t\r\n"))).alias("text"),
        F.coalesce(F.when(quotes, _level(1)), F.lit("")).alias("first"), F.coalesce(F.when(quotes, _level(2)), F.lit("")).alias("second"),
    )
    own, first, second = F.col("text"), F.col("first"), F.col("second")
    parts = levels.select(
        "message_id", "id_range", "whole", "depth", "text", _hashed(own, first).alias("both"), _hashed(own).alias("alone"),
        _hashed(first, second).alias("answers_both"), _hashed(first).alias("answers_alone"),
    )
    parts = materialize(parts, "messages")
    found = materialize(
        parts.select("message_id", "id_range", "depth").join(_parents_by_level(parts), "message_id", "left"), "parents"
    )
    # Two levels that both agree with an earlier message hold nothing new.
    explained = F.coalesce("exact", F.lit(False)) & (F.col("depth") <= 2) | (F.col("depth") == 0)
    open_ones = parts.join(found.where(~explained).select("message_id", "parent_id"), "message_id")
    by_line = materialize(_by_line(parts, open_ones), "parents-by-line")
    found = found.where(explained).select("message_id", "parent_id", F.lit(None).cast("array<int>").alias("known")).unionByName(by_line)
    found = materialize(found, "parents")
    links = materialize(
        found.select(
            "message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("above"),
            F.col("parent_id").isNotNull().cast("int").alias("steps"), F.col("parent_id").isNull().alias("arrived"),
        ),
        "links",
    )
    # Each round doubles the way that a message has looked up.  Messages that have
    # reached the first of their conversation are settled and only looked up by others.
    settled, climbing = links.where("arrived"), links.where("NOT arrived")
    while climbing.limit(1).count():
        higher = settled.unionByName(climbing).select(
            F.col("message_id").alias("above"), F.col("above").alias("next"), F.col("steps").alias("more"), "arrived"
        )
        climbed = materialize(
            climbing.drop("arrived").join(higher, "above").select(
                "message_id", "parent_id", F.col("next").alias("above"), (F.col("steps") + F.col("more")).alias("steps"), "arrived"
            ),
            "links",
        )
        settled = settled.unionByName(climbed.where("arrived"))
        climbing = climbed.where("NOT arrived")
    return settled.join(_own_texts(parts, found), "message_id").select(
        F.col("above").alias("conversation_id"), F.col("steps").alias("position"), "message_id", "parent_id", "text"
    )
