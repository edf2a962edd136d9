"""Benchmark decontamination: find test passages inside training texts.

Both sides are lower-cased (A-Z) and cut into words of ASCII letters, digits
and non-ASCII characters.  Every run of thirteen words of a test item is a
window (a shorter item is one window).  The hashes of all windows are sent to
every task, which slides over the words of each text, looks its own windows
up, compares the words behind each hit, and reports the covered words.

The test items are sent in blocks of bounded size.  A benchmark within
``BLOCK_BYTES`` takes one pass over the texts; a larger one takes a pass per
block, so memory stays bounded and no item is left out.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.rolling import POWERS, mixed, prefix_sums
from delaycast.llm.text_arrays import text_slices
from delaycast.storage import materialize

WINDOW_WORDS = 13
# A document is contaminated when at least one word in this many is hit.
WORDS_PER_HIT = 20
# Test-item text sent to the tasks at once; the lookup arrays take about four times that.
BLOCK_BYTES = 32 << 20

_SPACE = 32
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else _SPACE for b in range(256)
)
_SIEVE_BITS = 18


class Words:
    """The words of several texts: folded bytes, word bounds, text of each word, hash sums."""

    def __init__(self, data: bytes, offsets: np.ndarray) -> None:
        self.folded = bytes(data).translate(_FOLD)
        letters = np.frombuffer(self.folded, np.uint8)
        inside = np.zeros(len(letters) + 2, bool)
        inside[1:-1] = letters != _SPACE
        border = np.zeros(len(letters) + 1, bool)
        border[offsets] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
        self.text = np.searchsorted(offsets, self.starts, "right") - 1
        sums = prefix_sums(letters.astype(np.uint64) + np.uint64(1))
        hashes = (sums[self.ends] - sums[self.starts]) * POWERS.upto(len(letters) + 1)[1][self.starts]
        self.sums = prefix_sums(mixed(hashes, 1))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all windows of ``length`` words within one text."""
        count = len(self.starts) - length + 1
        if count <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        hashes = (self.sums[length:] - self.sums[:count]) * POWERS.upto(count)[1]
        first = np.flatnonzero(self.text[length - 1 :] == self.text[:count])
        return first, hashes[first]

    def window(self, first: int, length: int) -> bytes:
        """The words of one window, joined by single spaces."""
        span = slice(first, first + length)
        return b" ".join(self.folded[s:e] for s, e in zip(self.starts[span], self.ends[span]))


class WindowSet:
    """All windows of some test items, looked up by hash and then by their words."""

    def __init__(self, items: list[tuple[str, str]], window_words: int) -> None:
        self.items = [item for item, _ in items]
        texts = [text.encode() for _, text in items]
        words = Words(b"".join(texts), np.cumsum([0, *map(len, texts)]))
        sizes = np.bincount(words.text, minlength=len(items))
        self.words = words
        self.tables = []
        for length in sorted({min(int(n), window_words) for n in sizes if n}):
            first, hashes = words.windows(length)
            whole = np.minimum(sizes, window_words)[words.text[first]] == length
            first, hashes = first[whole], hashes[whole]
            order = np.argsort(hashes, kind="stable")
            sieve = np.zeros(1 << _SIEVE_BITS, bool)
            sieve[hashes >> np.uint64(64 - _SIEVE_BITS)] = True
            self.tables.append((length, sieve, hashes[order], first[order]))

    def hits(self, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words of the texts lie in a test window, and the items found in each text."""
        edges = np.zeros(len(words.starts) + 1, np.int64)
        found: dict[int, set[str]] = {}
        for length, sieve, known, positions in self.tables:
            first, hashes = words.windows(length)
            likely = sieve[hashes >> np.uint64(64 - _SIEVE_BITS)]
            first, hashes = first[likely], hashes[likely]
            low, high = np.searchsorted(known, hashes, "left"), np.searchsorted(known, hashes, "right")
            for i in np.flatnonzero(high > low):
                text = words.window(first[i], length)
                same = {
                    self.items[self.words.text[p]]
                    for p in positions[low[i] : high[i]]
                    if self.words.window(p, length) == text
                }
                if same:
                    found.setdefault(int(words.text[first[i]]), set()).update(same)
                    edges[first[i]] += 1
                    edges[first[i] + length] -= 1
        return np.cumsum(edges[:-1]) > 0, found


def _scan(window_set):
    """A column function from texts to their word count, hit word positions and items."""

    @F.arrow_udf("struct<n_words:bigint,hit_words:array<int>,items:array<string>>")
    def scan(texts: pa.Array) -> pa.Array:
        counts, hits, items = [], [], []
        for _, offsets, data in text_slices(texts):
            words = Words(data, offsets)
            covered, found = window_set.value.hits(words)
            sizes = np.bincount(words.text, minlength=len(offsets) - 1)
            begins = np.cumsum(sizes) - sizes
            counts.extend(sizes.tolist())
            for row in range(len(sizes)):
                hit = row in found
                hits.append(np.flatnonzero(covered[begins[row] : begins[row] + sizes[row]]).tolist() if hit else [])
                items.append(sorted(found[row]) if hit else [])
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
            names=["n_words", "hit_words", "items"],
        )

    return scan.asNondeterministic()


def with_contamination(
    texts: DataFrame,
    items: DataFrame,
    column: str,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add to every row what its text shares with the test items.

    ``column`` becomes a struct: ``n_words``, ``n_hit`` (words inside any test
    window), ``items`` (ids of the items found, sorted as strings) and
    ``contaminated`` (at least one word hit, and one word in twenty or more).
    A null or empty text has no words and is clean.  Items without id or
    words are never found; repeated items count once.  All other columns and
    repeated rows stay as they are.
    """
    spark = texts.sparkSession
    known = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).dropna()
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    scanned = f"scan_{uuid.uuid4().hex}"
    before = None
    for block in range(blocks):
        part = known.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block) if blocks > 1 else known
        rows = [(r.id, r.text) for r in part.toLocalIterator()]
        scan = _scan(spark.sparkContext.broadcast(WindowSet(rows, window_words)))
        found = scan(F.col(text))
        if before is not None:
            texts = texts.withColumn(f"{scanned}_{block}", found)
            new, old = F.col(f"{scanned}_{block}"), F.col(before)
            found = F.struct(
                new.n_words.alias("n_words"),
                F.array_union(old.hit_words, new.hit_words).alias("hit_words"),
                F.array_union(old["items"], new["items"]).alias("items"),
            )
            texts = texts.withColumn(scanned, found).drop(f"{scanned}_{block}")
        else:
            texts = texts.withColumn(scanned, found)
        before = scanned
        if block < blocks - 1:
            texts = materialize(texts, "decontamination")
    result = F.col(scanned)
    n_hit = F.size(result.hit_words).cast("long")
    return texts.withColumn(
        column,
        F.struct(
            result.n_words.alias("n_words"),
            n_hit.alias("n_hit"),
            F.array_sort(result["items"]).alias("items"),
            ((n_hit > 0) & (WORDS_PER_HIT * n_hit >= result.n_words)).alias("contaminated"),
        ),
    ).drop(scanned)
