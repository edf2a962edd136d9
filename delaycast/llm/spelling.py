"""Spelling variants: rare words grouped under the frequent word one edit away.

Near words are found through an index of variable-length grams.  A word has
three anchors, a third of its length apart, and one gram begins at each.  A gram
grows letter by letter for as long as it is frequent: a gram that many words
have at an anchor is in the dictionary and is extended, a rare one is left short,
since its list of words is short as well.  Grams never reach the next anchor, so
one edit affects at most one of a word's three grams.  By this bound a near word
stands in the lists of at least two of them, and the lists are merged two at a
time by joining on both grams.  The edit distance is checked on what joins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.storage import materialize

LEAST_LETTERS = 6
LEAST_COUNT = 5
# How many times more often the usual form of a word occurs than its variant.
LEAST_RATIO = 5
_ANCHORS = 3
_SHORTEST_GRAM, _LONGEST_GRAM = 2, 8
# A gram is frequent from this share of all words on, which bounds the dictionary.
_FREQUENT_SHARE = 1 / 10_000
# Marks around a word, so that its ends count as letters that no edit changes.
_START, _END = "<", ">"
# Words that a task counts before it passes its counts on.
_COUNTED_WORDS = 200_000

# In Latin-1 every letter of words is one byte; all other characters part words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """The runs of A-Z, a-z and U+00C0 to U+00FF in a text as Latin-1, with A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(_WORD_BYTES).split()


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """Every distinct ``word`` of the whole texts and how often it occurs, ``n``.

    Null and empty texts have no words.  Tasks pass on partial counts, so a very
    frequent word is a few rows when the counts are added up.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def batch() -> pa.RecordBatch:
            words = pa.array([word.decode("latin-1") for word in counts], pa.string())
            return pa.record_batch([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for texts_batch in batches:
            for value in texts_batch.column(0):
                counts.update(words_of(value.as_py()))
                if len(counts) >= _COUNTED_WORDS:
                    yield batch()
                    counts.clear()
        yield batch()

    return texts.select(text).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _anchors(letters: int) -> list[int]:
    """Where the grams of a marked word of so many letters begin, and its end."""
    return [(letters + 2) * i // _ANCHORS for i in range(_ANCHORS + 1)]


def _places(word: str) -> Iterator[tuple[int, int]]:
    """Where grams of a marked word may begin, and how long they may get.

    Seen from a shorter neighbour, the anchors are those of a word with one letter
    less, and the grams behind the missing letter begin one later.
    """
    for letters, shifts in ((len(word), (0,)), (len(word) - 1, (0, 1))):
        bounds = _anchors(letters)
        for begin, end in zip(bounds, bounds[1:]):
            for shift in shifts:
                yield begin + shift, min(end - begin, _LONGEST_GRAM)


def _frequent_grams(words: DataFrame) -> frozenset[str]:
    """The dictionary: grams that so many words have at an anchor that they are extended."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for value in batch.column(0):
                word = value.as_py()
                marked = _START + word + _END
                counts.update({marked[i : i + length] for i, longest in _places(word) for length in range(_SHORTEST_GRAM, longest)})
            yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["gram", "n"])

    least = words.count() * _FREQUENT_SHARE
    grams = words.select("word").mapInArrow(counted, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return frozenset(row.gram for row in grams.where(F.col("n") > least).select("gram").collect())


def merged_lists(word: str, frequent: frozenset[str]) -> Iterator[tuple[str, bool]]:
    """The pairs of gram lists a word stands in, each as one text, and whether it is the longer neighbour there."""
    marked = _START + word + _END

    def gram(start: int, longest: int) -> str:
        length = min(_SHORTEST_GRAM, longest)
        while length < longest and marked[start : start + length] in frequent:
            length += 1
        return marked[start : start + length]

    for letters, longer in ((len(word), False), (len(word) - 1, True)):
        bounds = _anchors(letters)
        sizes = [min(end - begin, _LONGEST_GRAM) for begin, end in zip(bounds, bounds[1:])]
        for edited in range(_ANCHORS):
            kept = [
                gram(bounds[i] + (longer and i > edited), sizes[i]) for i in range(_ANCHORS) if i != edited
            ]
            yield f"{letters} {edited} " + " ".join(kept), longer


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced character.

    ``words`` has ``word`` without repeats, of at least four letters, and ``n``.
    Each pair comes in both directions, once: ``word``, ``near`` and ``near_n``.
    """
    frequent = words.sparkSession.sparkContext.broadcast(_frequent_grams(words))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (word, n, grams, longer)
                for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for grams, longer in merged_lists(word, frequent.value)
            ]
            columns = list(zip(*found)) or [(), (), (), ()]
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.bool_()))],
                ["word", "n", "grams", "longer"],
            )

    lists = materialize(
        words.select("word", "n").mapInArrow(listed, "word string, n long, grams string, longer boolean"), "gram-lists"
    )
    first = lists.where("NOT longer").select("grams", "word", "n")
    second = lists.select("grams", F.col("word").alias("near"), F.col("n").alias("near_n"), "longer")
    pairs = first.join(second, "grams").where(
        (F.col("longer") | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1)
    )
    pairs = pairs.groupBy("word", "near").agg(F.first("n").alias("n"), F.first("near_n").alias("near_n"))
    pairs = materialize(pairs, "near-words")
    turned = pairs.select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select("word", "near", "near_n").unionByName(turned)


def _roots(forms: DataFrame) -> DataFrame:
    """The last form reached from every word that has one; each round doubles the steps looked ahead."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        stepped = materialize(stepped, "roots")
        if not stepped.where("moved").limit(1).count():
            return stepped.select("word", "root")
        roots = stepped.select("word", "root")


def spelling_variants(
    words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, least_ratio: int = LEAST_RATIO
) -> DataFrame:
    """One row per word that is long and frequent enough, with the word it is a variant of.

    ``words`` has ``word`` without repeats and its count ``n``, as
    :func:`word_counts` gives them.  ``form`` is the near word of largest count,
    of several the smallest, if it occurs ``least_ratio`` times as often; else
    null.  ``root`` is the last form on the way from form to form, the word itself
    where it has none.  ``n_near`` counts the near words, ``form_n`` is the form's
    count.  No words give no rows.
    """
    if least_letters < 4:
        raise ValueError("words need at least four letters for three grams")
    words = words.where((F.length("word") >= least_letters) & (F.col("n") >= least_count))
    words = materialize(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = F.coalesce(-F.col("best.less") >= least_ratio * F.col("n"), F.lit(False))
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    judged = materialize(judged, "variants")
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n"
    )
