"""Web archives: write pages as WARC records and read archives back in parallel.

Writing: pages with equal payloads are stored once.  The one with the largest
id becomes a ``response`` record, the others ``revisit`` records that refer to
it and carry its digest and HTTP headers but no payload.

Reading: an archive is cut at every line that could begin a record, wherever
the file system's blocks lie.  Such a line can also stand inside a payload, so
each task only emits candidates: where a record would begin and, by its
declared length, where its successor would.  Candidates that follow each other
directly are joined to runs inside the task's block.  Pointer jumping over the
runs, from the start of each file, then finds those that are reachable.
Everything else is text inside a payload and is put back there.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaycast.storage import materialize, small_side

_FIRST_LINE = "WARC/1.1\r\n"
_END = "\r\n\r\n"
_HEX_DIGITS_AT_ONCE = 5
_BUCKET_BYTES = 1 << 20


def base32_sha1(content: Column) -> Column:
    """SHA-1 digest in upper-case base 32 without prefix, as WARC headers carry it."""
    digest = F.sha1(content.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, i, _HEX_DIGITS_AT_ONCE), 16, 32), 4, "0") for i in range(1, 41, _HEX_DIGITS_AT_ONCE)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write one record per row of ``pages`` to archives in the new folder ``path``.

    A null payload counts as empty.  Rows that share the largest id of a payload
    are all responses.  A row without id refers to the response of its payload,
    or is a response itself where no such row has an id.
    """
    rows = pages.select(
        F.col(page_id).cast("string").alias("id"), F.col(page_id).alias("order"), F.col(url).alias("url"),
        F.coalesce(F.col(payload), F.lit("")).alias("payload"),
    ).withColumn("digest", base32_sha1(F.col("payload")))
    shared = rows.groupBy("digest").agg(F.max("order").alias("last"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(small_side(materialize(shared, "shared-payloads")), "digest", "left")
    revisit = F.coalesce(F.col("last") != F.coalesce("order", F.col("last") - 1), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(_END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(_FIRST_LINE),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("id"), F.lit(">"))),
        header("WARC-Target-URI", address),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("last").cast("string"), F.lit(">")))),
        header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    rows.select(record.alias("value")).write.option("lineSep", _END).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What lies between possible first lines: file, block, offset after the block's first piece, and text."""
    read = spark.read.format("text").option("lineSep", _FIRST_LINE).load(path)
    read = read.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, offset = None, 0
        for batch in batches:
            offsets = []
            sizes = pc.binary_length(batch["value"]).to_pylist()
            for file, block, size in zip(batch["file"].to_pylist(), batch["block"].to_pylist(), sizes):
                if place != (file, block):
                    place, offset = (file, block), 0
                offsets.append(offset)
                offset += size + len(_FIRST_LINE)
            yield batch.append_column("offset", pa.array(offsets, pa.int64()))

    return read.mapInArrow(placed, "file string, block long, value string, offset long")


def _head(piece: Column) -> Column:
    return F.substring_index(piece, _END, 1)


def _field(head: Column, name: str) -> Column:
    # Only a line feed ends a header line; the flag d keeps Java from ending it at other characters.
    found = F.regexp_extract(head, rf"(?imd)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.when(found != "", found)


def _candidates(pieces: DataFrame) -> DataFrame:
    """Possible records with their place in the file and that of their successor."""
    head = _head(F.col("value"))
    declared = F.octet_length(head) + _field(head, "Content-Length").try_cast("long") + 2 * len(_END)
    found = materialize(
        pieces.select("file", "block", "offset", F.octet_length("value").alias("size"), (F.col("offset") + declared).alias("next")),
        "warc-candidates",
    )
    blocks = found.groupBy("file", "block").agg(F.max(F.col("offset") + F.col("size") + len(_FIRST_LINE)).alias("bytes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select("file", "block", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("base"))
    # The piece at offset x begins after its first line, which begins len(_FIRST_LINE) earlier.
    start = F.col("base") + F.col("offset") - len(_FIRST_LINE)
    return found.join(small_side(bases), ["file", "block"]).select(
        "file", "block", "offset", start.alias("start"), (start + F.col("size") + len(_FIRST_LINE)).alias("end"),
        (F.col("base") + F.col("next")).alias("next"),
    )


def _reachable_from(candidates: DataFrame) -> DataFrame:
    """Runs of records with the place from which on they are reachable: ``file``, ``block``, ``run``, ``since``."""
    exits = candidates.groupBy("file", "block", "run").agg(F.max_by("next", "start").alias("exit"))
    entries = (
        exits.select("file", F.col("exit").alias("start"))
        .unionByName(candidates.select("file", F.lit(0).cast("long").alias("start")))
        .distinct()
        .join(candidates.select("file", "start", "block", "run"), ["file", "start"])
        .join(exits, ["file", "block", "run"])
    )
    entries = materialize(entries, "warc-runs")
    jumps = entries.select("file", "start", "exit")
    reached = entries.where("start = 0").select("file", "start")
    count = reached.count()
    while True:
        further = reached.join(jumps, ["file", "start"]).select("file", F.col("exit").alias("start"))
        reached = materialize(reached.unionByName(further.join(entries.select("file", "start"), ["file", "start"])).distinct(), "warc-reached")
        before, count = count, reached.count()
        if count == before:
            break
        following = jumps.select("file", F.col("start").alias("exit"), F.col("exit").alias("then"))
        jumps = materialize(jumps.join(following, ["file", "exit"]).select("file", "start", F.col("then").alias("exit")), "warc-jumps")
    return entries.join(reached, ["file", "start"]).groupBy("file", "block", "run").agg(F.min("start").alias("since"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the uncompressed archives in ``path``.

    Columns: ``record_type``, ``record_id``, ``target_uri``, ``payload_digest``,
    ``refers_to``, ``http_length`` (payload length by the HTTP headers) and
    ``payload`` (empty for revisits).
    """
    pieces = _pieces(spark, path)
    in_block = Window.partitionBy("file", "block").orderBy("start")
    direct = F.coalesce(F.lag("next").over(in_block) == F.col("start"), F.lit(False))
    candidates = _candidates(pieces).where("start >= 0").withColumn("begins", F.when(direct, 0).otherwise(1))
    candidates = materialize(candidates.withColumn("run", F.sum("begins").over(in_block)).drop("begins"), "warc-links")
    since = _reachable_from(candidates)
    known = candidates.join(small_side(materialize(since, "warc-since")), ["file", "block", "run"], "left")
    is_record = F.coalesce(F.col("start") >= F.col("since"), F.lit(False))
    odd = materialize(
        known.withColumn("is_record", is_record).where(~F.col("is_record") | (F.coalesce("next", F.col("end")) > F.col("end"))), "warc-odd"
    )
    buckets = F.sequence(F.floor(F.col("start") / _BUCKET_BYTES), F.floor(F.col("next") / _BUCKET_BYTES))
    owners = odd.where("is_record").select("file", F.col("start").alias("owner"), F.col("next").alias("until"), F.explode(buckets).alias("bucket"))
    parts = odd.where("NOT is_record").withColumn("bucket", F.floor(F.col("start") / _BUCKET_BYTES))
    inside = parts.join(owners, ["file", "bucket"]).where("start > owner AND start < until")
    members = inside.select("file", "block", "offset", "start", "owner").unionByName(
        odd.where("is_record").select("file", "block", "offset", "start", F.col("start").alias("owner"))
    )
    marked = small_side(materialize(members.withColumn("odd", F.lit(True)), "warc-members"))
    unreached = small_side(odd.where("NOT is_record").select("file", "block", "offset", F.lit(True).alias("part")))
    placed = pieces.join(marked, ["file", "block", "offset"], "left").join(unreached, ["file", "block", "offset"], "left")
    before_first = (F.col("block") == 0) & (F.col("offset") == 0)
    whole = placed.where(F.col("odd").isNull() & F.col("part").isNull() & ~before_first).select("value")
    joined = (
        placed.where("odd")
        .groupBy("file", "owner")
        .agg(F.array_sort(F.collect_list(F.struct("start", "value"))).alias("parts"))
        .select(F.array_join("parts.value", _FIRST_LINE).alias("value"))
    )
    records = whole.unionByName(joined).withColumn("head", _head(F.col("value")))
    content = F.substring(F.col("value"), F.length("head") + len(_END) + 1, F.length("value"))
    records = records.withColumn("content", F.regexp_replace(content, r"\r\n\r\n\z", ""))
    http = _head(F.col("content"))
    return records.select(
        _field(F.col("head"), "WARC-Type").alias("record_type"),
        _field(F.col("head"), "WARC-Record-ID").alias("record_id"),
        _field(F.col("head"), "WARC-Target-URI").alias("target_uri"),
        F.regexp_replace(_field(F.col("head"), "WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        _field(F.col("head"), "WARC-Refers-To").alias("refers_to"),
        _field(http, "Content-Length").cast("long").alias("http_length"),
        F.substring(F.col("content"), F.length(http) + len(_END) + 1, F.length("content")).alias("payload"),
    )
