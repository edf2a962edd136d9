"""Exact removal of long repeated strings across a corpus, by suffix order.

Every byte that lies in a string of ``length`` bytes which also starts earlier
in the corpus is removed.  Texts are ordered by id, and strings never cross
texts.

1. *Stretches.*  Each string of ``length`` bytes is assigned to one short
   anchor inside it, the gram with the smallest hash, so equal strings have
   equal anchors wherever they stand.  Neighbouring strings with the same anchor
   form a stretch.
2. *Equal stretches* are reduced to their first occurrence, first within a task
   and then across tasks; all later ones are repeats as a whole.
3. *Different stretches with one anchor* can still share strings.  They are
   brought together by anchor and sorted into a suffix order with its
   Burrows-Wheeler transform.  Breadth-first backward extension derives the
   common prefixes of neighbours by increasing length and stops at ``length``:
   what is not yet parted then shares a string, and all but its earliest start
   are repeats.

An anchor with very many different stretches would be too much for one task.
Its strings go through step 2 one by one, which gives the same result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.llm.rolling import POWERS, mixed, prefix_sums
from delaycast.llm.text_arrays import text_slices
from delaycast.storage import materialize

LENGTH = 100
# Different stretches of one anchor that are sorted in one task.
MOST_STRETCHES = 20_000
_GRAM = 16
_POSITION_BITS = 28
_NO_ID = -(1 << 63)
# Lists of stretches up to this size are sent to all tasks; beyond it the texts are moved instead.
_SENT_BYTES = 256 << 20
# What a text and each of its stretches take in such a list.
_TEXT_BYTES, _STRETCH_BYTES = 48, 32
# Stretch text sorted at once.
_BLOCK_BYTES = 1 << 18

# ``doc`` is the text's id; ``place`` packs start, text key and number of strings.
_STRETCH = "anchor long, content long, doc long, place long, settled boolean"
_KEY_BITS, _COUNT_BITS = 24, 8


def text_key(text: Column) -> Column:
    """Short checksum that tells texts with the same id apart."""
    return F.crc32(text.cast("binary")).bitwiseAND((1 << _KEY_BITS) - 1)


def _packed(start: np.ndarray, key: np.ndarray, count: np.ndarray) -> np.ndarray:
    return (start.astype(np.int64) << (_KEY_BITS + _COUNT_BITS)) | (key.astype(np.int64) << _COUNT_BITS) | count


def _start(place):
    return place >> (_KEY_BITS + _COUNT_BITS)


def _key(place):
    return (place >> _COUNT_BITS) & ((1 << _KEY_BITS) - 1)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _stretches(data: memoryview, offsets: np.ndarray, length: int, single: bool) -> tuple[np.ndarray, ...]:
    """Row, start in the slice, number of strings, anchor and content hash of every stretch.

    With ``single`` every string is a stretch of its own.
    """
    letters = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    strings = len(letters) - length + 1
    if strings <= 0:
        return (np.empty(0, np.int64),) * 5
    sums = prefix_sums(letters)
    down = POWERS.upto(len(letters) + 1)[1]
    sizes = np.diff(offsets)
    inside = np.repeat(np.arange(len(sizes)), np.maximum(sizes - length + 1, 0))
    first_of_row = np.cumsum(np.maximum(sizes - length + 1, 0)) - np.maximum(sizes - length + 1, 0)
    starts = np.arange(len(inside)) - first_of_row[inside] + offsets[inside]
    if single:
        begins, counts = np.arange(len(starts)), np.ones(len(starts), np.int64)
        anchors = mixed((sums[length:] - sums[:strings]) * down[:strings], 1)[starts]
    else:
        grams = mixed((sums[_GRAM:] - sums[:-_GRAM]) * down[: len(letters) - _GRAM + 1], 1)
        low = np.uint64((1 << _POSITION_BITS) - 1)
        nearest = _smallest((grams & ~low) | np.arange(len(grams), dtype=np.uint64), length - _GRAM + 1)
        position = (nearest & low)[starts]
        begins = np.flatnonzero(np.diff(position, prepend=np.uint64(1 << 63)) | np.diff(inside, prepend=-1).astype(np.uint64))
        counts = np.diff(begins, append=len(starts))
        anchors = grams[position[begins].astype(np.int64)]
    start = starts[begins]
    contents = mixed((sums[start + counts + length - 1] - sums[start]) * down[start] + counts.astype(np.uint64), 2)
    return inside[begins], start, counts, anchors.view(np.int64), contents.view(np.int64)


def _later_copies(anchor: np.ndarray, content: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorts stretches; returns the order, which are later copies, and which begin a new content."""
    order = np.lexsort((place, doc, content, anchor))
    anchor, content, doc, start = anchor[order], content[order], doc[order], _start(place[order])
    new = np.ones(len(order), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return order, (doc != doc[first]) | (start != start[first]), new


def _cut(length: int, single: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stretches of whole texts, or with ``single`` the strings of stretches that were cut before."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc"].fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            places = batch["place"].to_numpy() if single else None
            found = []
            for first, offsets, data in text_slices(batch["content" if single else "text"]):
                row, start, counts, anchors, contents = _stretches(data, offsets, length, single)
                start = start - offsets[row]
                if single:
                    start, keys = start + _start(places[first + row]), _key(places[first + row])
                else:
                    checksums = [zlib.crc32(data[a:b]) for a, b in zip(offsets, offsets[1:])]
                    keys = (np.array(checksums) & ((1 << _KEY_BITS) - 1))[row]
                found.append((anchors, contents, ids[first + row], _packed(start, keys, counts)))
            if not found:
                continue
            anchor, content, doc, place = map(np.concatenate, zip(*found))
            order, settled, _ = _later_copies(anchor, content, doc, place)
            anchor, content, doc, place = anchor[order], content[order], doc[order], place[order]
            # A settled row needs no comparison: it travels with its text instead of its anchor.
            anchor = np.where(settled, mixed(place.view(np.uint64) ^ doc.view(np.uint64), 1).view(np.int64), anchor)
            columns = [pa.array(c) for c in (anchor, content, doc, place, settled)]
            yield pa.RecordBatch.from_arrays(columns, names=["anchor", "content", "doc", "place", "settled"])

    return cut


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Later copies (``variants`` 0), and stretches whose anchor has others (their number)."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None:
        return
    settled = table["settled"].to_numpy()
    columns = [table[c].to_numpy() for c in ("anchor", "content", "doc", "place")]
    anchor, content, doc, place = (c[~settled] for c in columns)
    order, copy, new = _later_copies(anchor, content, doc, place)
    anchor, doc, place = anchor[order], doc[order], place[order]
    if len(anchor):
        groups = np.cumsum(np.append(True, anchor[1:] != anchor[:-1])) - 1
        variants = np.bincount(groups, weights=new)[groups].astype(np.int64)
    else:
        variants = np.empty(0, np.int64)
    variants[copy] = 0
    kept = copy | (variants > 1)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([a, b]))
            for a, b in (
                (anchor[kept], columns[0][settled]),
                (doc[kept], columns[2][settled]),
                (place[kept], columns[3][settled]),
                (variants[kept], np.zeros(settled.sum(), np.int64)),
            )
        ],
        names=["anchor", "doc", "place", "variants"],
    )


def _settled(texts: DataFrame, length: int, single: bool = False) -> DataFrame:
    columns = ("doc", "place", "content") if single else ("doc", "text")
    stretches = texts.select(*columns).mapInArrow(_cut(length, single), _STRETCH)
    compared = stretches.repartition("anchor").mapInArrow(_compare, "anchor long, doc long, place long, variants long")
    return materialize(compared, "stretches")


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, for symbols below 512.

    The last symbol must be unique and the smallest.  Suffixes are sorted by their
    first seven symbols; those still equal by what is known of the rest, which
    doubles each time.
    """
    n, known = len(symbols), 7
    padded = np.append(symbols, np.zeros(known, symbols.dtype)).astype(np.int64)
    key = padded[:n]
    for i in range(1, known):
        key = key << 9 | padded[i : n + i]
    order = np.argsort(key)
    key = key[order]
    rank, places = np.empty(n, np.int64), np.arange(n)
    while True:
        new = np.append(True, key[1:] != key[:-1])
        rank[order[places]] = places[np.flatnonzero(new)[np.cumsum(new) - 1]]
        equal = ~(new & np.append(new[1:], True))
        places = places[equal]
        if not len(places):
            return order
        suffixes = order[places]
        key = rank[suffixes] << 32 | rank[suffixes + known]
        sort = np.argsort(key)
        order[places], key = suffixes[sort], key[sort]
        known *= 2


def parted_below(symbols: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Where neighbours in suffix order share fewer than ``length`` symbols.

    Two suffixes that begin with the same symbol are neighbours when nothing with
    that symbol in the transform lies between their remainders.  They share one
    symbol more than the least that is shared between those.  So the borders
    found at one length give, by one backward step, those of the next.
    """
    n = len(symbols)
    transform = symbols[order - 1]
    by_symbol = np.argsort(transform, kind="stable")
    # The suffix at place i has its remainder at place by_symbol[i], its neighbour's is at by_symbol[i - 1].
    first = transform[by_symbol]
    parted = np.append(True, first[1:] != first[:-1])
    fresh, closed = np.flatnonzero(parted), 0
    # Places that are not parted yet, each after the one before it.
    places = np.flatnonzero(~parted | np.append(~parted[1:], False))
    ends = by_symbol[places] + 1
    for _ in range(1, length):
        if not len(fresh) or not len(places):
            break
        # For each place, how many fresh borders stand up to its remainder.
        begun = np.repeat(np.arange(len(fresh) + 1, dtype=np.int32), np.diff(fresh + 1, prepend=0, append=n + 1))[ends]
        fresh = places[np.flatnonzero(begun[1:] != begun[:-1]) + 1]
        fresh = fresh[~parted[fresh]]
        parted[fresh] = True
        closed += len(fresh)
        # Parted places stay listed until they are worth a copy of the lists.
        if 8 * closed > len(places):
            still = ~parted[places]
            still = np.flatnonzero(still | np.append(still[1:], False))
            places, ends, closed = places[still], ends[still], 0
    return parted


def repeated_starts(texts: list[bytes], docs: np.ndarray, starts: np.ndarray, length: int) -> list[np.ndarray]:
    """For each stretch, where in it strings begin that start earlier in another one.

    ``docs`` and ``starts`` say where the stretches stand in the corpus.
    """
    joined = b"".join(texts)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1)
    symbols = np.zeros(ends[-1] + 1, np.uint16)
    row = np.repeat(np.arange(len(texts)), sizes)
    within = np.arange(len(joined)) - (np.cumsum(sizes) - sizes)[row]
    place = within + (ends - sizes - 1)[row]
    symbols[place] = np.frombuffer(joined, np.uint8) + np.uint16(2)
    symbols[ends - 1] = 1
    order = suffix_order(symbols)
    group = np.empty(len(symbols), np.int64)
    group[order] = np.cumsum(parted_below(symbols, order, length))
    whole = within + length <= sizes[row]
    row, within, group = row[whole], within[whole], group[place[whole]]
    position = starts[row] + within
    sort = np.lexsort((position, docs[row], group))
    new = np.append(True, np.diff(group[sort]) != 0)
    first = sort[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = (docs[row[sort]] != docs[row[first]]) | (position[sort] != position[first])
    hits = np.sort(sort[later])
    return np.split(within[hits], np.searchsorted(row[hits], np.arange(1, len(texts))))


def _expand(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Later strings among the different stretches of each anchor, as places of one string or more."""

    def found(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        docs, places = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
        starts = repeated_starts([r[3] for r in rows], docs, _start(places), length)
        out_doc, out_place = [], []
        for doc, place, hits in zip(docs, places, starts):
            if len(hits):
                begins = np.flatnonzero(np.append(True, np.diff(hits) > 1))
                counts = np.diff(begins, append=len(hits))
                out_place.append(_packed(_start(place) + hits[begins], np.full(len(begins), _key(place)), counts))
                out_doc.append(np.full(len(begins), doc))
        empty = [np.empty(0, np.int64)]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(out_doc or empty)), pa.array(np.concatenate(out_place or empty))], names=["doc", "place"]
        )

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, int, bytes]] = []
        held = 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "doc", "place", "content"))):
                if held >= _BLOCK_BYTES and row[0] != rows[-1][0]:
                    yield found(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[3])
        if rows:
            yield found(rows)

    return expand


def _sent_if_small(wanted: DataFrame, most_bytes: int) -> DataFrame:
    """``wanted``, marked for broadcast if all its lists of ``stretches`` take at most ``most_bytes``."""
    size = wanted.agg(F.sum(F.size("stretches") * F.lit(_STRETCH_BYTES).cast("long") + _TEXT_BYTES)).first()[0] or 0
    return F.broadcast(wanted) if size <= most_bytes else wanted


def _contents(texts: DataFrame, stretches: DataFrame, length: int) -> DataFrame:
    """The bytes of stretches, cut from their texts: ``anchor``, ``doc``, ``place``, ``content``."""
    key = F.shiftright("place", _COUNT_BITS).bitwiseAND((1 << _KEY_BITS) - 1)
    wanted = stretches.select("doc", key.alias("key"), F.struct("anchor", "place").alias("stretch"))
    wanted = wanted.groupBy("doc", "key").agg(F.collect_set("stretch").alias("stretches"))
    joined = texts.dropDuplicates(["doc", "key"]) if texts.groupBy("doc", "key").count().where("count > 1").limit(1).count() else texts
    joined = joined.join(_sent_if_small(materialize(wanted, "wanted"), _SENT_BYTES), ["doc", "key"]).select("doc", F.col("text").cast("binary").alias("text"), F.explode("stretches").alias("s"))
    start = F.shiftright("s.place", _KEY_BITS + _COUNT_BITS)
    size = F.col("s.place").bitwiseAND((1 << _COUNT_BITS) - 1) + (length - 1)
    return joined.select("s.anchor", "doc", "s.place", F.substring(F.col("text"), (start + 1).cast("int"), size.cast("int")).alias("content"))


def _without(length: int):
    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    def without(texts: pa.Array, removed: pa.Array) -> pa.Array:
        rows = []
        for text, places in zip(texts, removed):
            content = (text.as_py() or "").encode()
            if not places.is_valid:
                rows.append((len(content), 0, 0, content))
                continue
            place = places.values.to_numpy()
            start = _start(place)
            edges = np.zeros(len(content) + 1, np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + (place & ((1 << _COUNT_BITS) - 1)) + length - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            spans = int((gone & ~np.append(False, gone[:-1])).sum())
            rows.append((len(content), int(gone.sum()), spans, np.frombuffer(content, np.uint8)[~gone].tobytes()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
        return pa.StructArray.from_arrays(columns, names=["n_bytes", "n_removed", "n_spans", "kept"])

    return without.asNondeterministic()


def without_repeats(
    texts: DataFrame, row_id: str = "doc_id", text: str = "text", length: int = LENGTH, most_stretches: int = MOST_STRETCHES
) -> DataFrame:
    """One row per text: ``row_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    A string counts as repeated when it starts in a text with a smaller id, or
    earlier in the same text.  Rows that share an id are the same text in that
    order, so equal starts in them repeat nothing.  Rows without id come before all
    others.  Null counts as empty, and texts shorter than ``length`` stay whole.
    """
    if not _GRAM < length < (1 << _COUNT_BITS):
        raise ValueError("length must be from 17 to 255 bytes")
    ordered = texts.select(
        F.col(row_id), F.coalesce(F.col(row_id).cast("long"), F.lit(_NO_ID)).alias("doc"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).withColumn("key", text_key(F.col("text")))
    compared = _settled(ordered, length)
    repeats = compared.where("variants = 0").select("doc", "place")
    contents = _contents(ordered, compared.where(F.col("variants").between(2, most_stretches)), length)
    expanded = contents.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_expand(length), "doc long, place long")
    repeats = repeats.unionByName(expanded)
    common = compared.where(F.col("variants") > most_stretches)
    if common.limit(1).count():
        strings = _settled(_contents(ordered, common, length), length, single=True)
        repeats = repeats.unionByName(strings.where("variants = 0").select("doc", "place"))
    key = F.shiftright("place", _COUNT_BITS).bitwiseAND((1 << _KEY_BITS) - 1)
    removed = repeats.groupBy("doc", key.alias("key")).agg(F.collect_list("place").alias("removed"))
    found = ordered.join(removed, ["doc", "key"], "left").select(row_id, _without(length)(F.col("text"), F.col("removed")).alias("r"))
    return found.select(row_id, "r.*")
