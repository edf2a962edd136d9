"""SimHash near-duplicates: fingerprints, pigeonring candidates, groups.

A text's fingerprint has a bit set when over half of its word shingles' hashes
have it.  Texts whose fingerprints differ in few bits are linked, and linked
texts form groups.

Candidate pairs come from the pigeonring principle.  The 64 bits are cut into
one segment more than the bits that may differ and read as a ring.  If two
fingerprints are close enough, there is a segment from which every chain of k
consecutive segments differs in at most k - 1 bits.  So the first segment is
equal and the second is at most one bit off: these two are the join key.  The
longer chains and at last the whole fingerprint are checked on what joins.

Equal fingerprints are one row from the start, however many texts share them,
and a fingerprint has no more partners than there are bit patterns within the
distance, so a large group of copies never turns into all its pairs.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.llm.components import component_labels
from delaycast.storage import materialize, small_side

SHINGLE_WORDS = 3
MAX_BITS = 3
_HASH_SEED = 42
_BITS = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 without words.

    A-Z is lower-cased and words end at ASCII white space.  Fewer words than a
    shingle make one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    count = len(shifted[-1])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64, count)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int32) > count).view(np.int64)[0])


def fingerprint_column(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())

    return fingerprints.asNondeterministic()(F.col(text))


def close_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``fingerprints`` has one column ``fingerprint`` without repeats.  A pair can
    occur more than once.
    """
    if not 1 <= max_bits < _BITS // 2:
        raise ValueError("max_bits must be from 1 to 31")
    bounds = [_BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    value = F.col("fingerprint")
    rings = []
    for i in range(max_bits + 1):
        first = bounds[i]
        ring = value if not first else F.shiftleft(value, first).bitwiseOR(F.shiftrightunsigned(value, _BITS - first))
        widths = [(bounds[j + 1] - bounds[j]) for k in range(max_bits + 1) for j in [(i + k) % (max_bits + 1)]]
        rings.append((ring, widths))

    def keyed(i: int, ring: Column, widths: list[int]) -> Column:
        """The first two segments of the ring, and the variants with one more bit set in the second."""
        kept = F.shiftleft(F.shiftrightunsigned(ring, _BITS - widths[0] - widths[1]), 3 + max_bits.bit_length())
        start = F.lit(i)
        key = kept.bitwiseOR(start)
        shift = 3 + max_bits.bit_length()
        flips = F.array(*[F.lit(1 << (b + shift)).cast("long") for b in range(widths[1])])
        raised = F.transform(F.filter(flips, lambda f: kept.bitwiseAND(f) == 0), lambda f: key.bitwiseOR(f))
        return F.struct(start.alias("start"), ring.alias("ring"), key.alias("key"), raised.alias("raised"))

    chains = fingerprints.select(F.explode(F.array(*[keyed(i, *r) for i, r in enumerate(rings)])).alias("c"))
    known = chains.select("c.key", F.col("c.ring").alias("other"))
    probes = chains.select(
        F.explode(F.concat(F.array("c.key"), F.col("c.raised"))).alias("key"), "c.start", "c.ring", F.col("c.key").alias("own")
    )
    differ = F.col("ring").bitwiseXOR(F.col("other"))
    close = F.lit(True)
    for i, (_, widths) in enumerate(rings):
        budgets = [
            F.bit_count(F.shiftrightunsigned(differ, _BITS - sum(widths[:k]))) <= k - 1 for k in range(3, max_bits + 1)
        ]
        for budget in budgets:
            close = close & ((F.col("start") != i) | budget)
    once = (F.col("key") != F.col("own")) | (F.col("ring") < F.col("other"))
    found = probes.join(known, "key").where(once & close & (F.bit_count(differ) <= max_bits))

    def turned_back(ring: Column) -> Column:
        back = F.when(F.col("start") == 0, ring)
        for i in range(1, max_bits + 1):
            value = F.shiftrightunsigned(ring, bounds[i]).bitwiseOR(F.shiftleft(ring, _BITS - bounds[i]))
            back = back.when(F.col("start") == i, value)
        return back

    return found.select(turned_back(F.col("ring")).alias("a"), turned_back(F.col("other")).alias("b"))


def near_duplicate_groups(
    texts: DataFrame, row_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per text: ``row_id``, its ``fingerprint`` and the ``component_id`` of its group.

    The group is named by the smallest id that is reachable over links of at
    most ``max_bits`` bits, the text's own included.  Null and empty texts have
    fingerprint 0 and are linked like any other.  Repeated ids keep a row each;
    rows without id get the name of their group, null if no member has an id.
    """
    prints = materialize(texts.select(F.col(row_id), fingerprint_column(text, shingle_words).alias("fingerprint")), "simhash")
    firsts = prints.groupBy("fingerprint").agg(F.min(row_id).alias("first_id"))
    pairs = materialize(close_pairs(firsts.select("fingerprint"), max_bits), "simhash-pairs")
    labels = component_labels(pairs).withColumnRenamed("node", "fingerprint")
    linked = firsts.join(labels, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(row_id, "fingerprint", "component_id")


def keep_first_of_groups(
    texts: DataFrame, row_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The rows of ``texts`` with one text, that of the smallest id, left of each near-duplicate group.

    Of rows that repeat an id that stays, one is kept.  Rows without id cannot
    be told apart and stay.
    """
    groups = near_duplicate_groups(texts, row_id, text, shingle_words, max_bits)
    ids = groups.where(F.col(row_id).isNotNull()).groupBy(row_id)
    ids = materialize(
        ids.agg(F.max(F.col(row_id) == F.col("component_id")).alias("first"), F.count("*").alias("rows")), "simhash-ids"
    )
    kept = texts.join(small_side(ids.where("NOT first").select(row_id)), row_id, "left_anti")
    repeated = small_side(ids.where("first AND rows > 1").select(row_id))
    if repeated.limit(1).count():
        once = kept.join(repeated, row_id, "left_semi").dropDuplicates([row_id])
        kept = kept.join(repeated, row_id, "left_anti").unionByName(once)
    return kept.select(*texts.columns)
