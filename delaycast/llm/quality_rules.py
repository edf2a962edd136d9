"""Quality rules whose thresholds follow each language and source.

Each text gets four shares: characters per word, symbols per word, repeated
lines per line and words in repeated three-word runs per word.  Quantile
sketches of these shares are built per language and source, and merged into
one per language.  The fewer texts a source has, the more its language counts in its
quartiles.  A text fails where a share lies far outside its group: beyond the outer
quartile by several quartile distances.  In most texts symbols and repetitions are rare,
so that the quartiles of their shares are both zero.  For these shares there is a
tolerance, without which a single symbol would reject a text.  Two fixed rules remain: a
text needs fifty words, and at most half of them in repeated runs.

Only DataFrame functions are used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.storage import materialize, small_side

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
RUN_WORDS = 3
# Texts of a source that count as much as those of its whole language.
LANGUAGE_WEIGHT = 20
SKETCH_SIZE = 400
# How far a share may lie beyond its group's outer quartile: in quartile distances, and at least.
SHARES = {"word_length": (5.0, 0.0), "symbol_share": (3.0, 0.25), "repeated_line_share": (3.0, 0.35), "repeated_word_share": (3.0, 0.35)}

_SPACES = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"


def _bound(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word runs that occur at least twice in the text."""

    def runs(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - RUN_WORDS), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(RUN_WORDS)]))

    def repeated_starts(r: Column) -> Column:
        marked = F.array_sort(F.transform(r, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return _bound(
            marked,
            lambda m: F.array_sort(
                F.transform(
                    F.filter(
                        F.transform(
                            m,
                            lambda one, k: F.struct(
                                one["at"].alias("at"),
                                (
                                    F.coalesce(F.get(m, k - 1)["run"] == one["run"], F.lit(False))
                                    | F.coalesce(F.get(m, k + 1)["run"] == one["run"], F.lit(False))
                                ).alias("again"),
                            ),
                        ),
                        lambda one: one["again"],
                    ),
                    lambda one: one["at"],
                )
            ),
        )

    def covered(starts: Column) -> Column:
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(
            starts,
            start,
            lambda done, at: F.struct(
                (done["words"] + at + RUN_WORDS - F.greatest(done["end"], at)).alias("words"), (at + RUN_WORDS).alias("end")
            ),
            lambda done: done["words"],
        )

    def counted(r: Column) -> Column:
        return F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(repeated_starts(r)))

    return F.when(F.size(words) < RUN_WORDS + 1, 0).otherwise(_bound(runs(words), counted))


def text_counts(text: Column) -> Column:
    """Counts of one text: words, their characters, symbols, repeated lines, words in repeated runs.

    A null text has none of them.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, _SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        _bound(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                _repeated_words(w).cast("long").alias("n_repeat_words"),
            ),
        ).alias("words"),
        F.regexp_count(text, F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
        _bound(lines, lambda n: F.struct(F.size(n).alias("n_lines"), (F.size(n) - F.size(F.array_distinct(n))).cast("long").alias("n_dup_lines"))).alias("lines"),
    )


def _thresholds(texts: DataFrame, shares: Column, group: list[str]) -> DataFrame:
    """Largest share that a text of each group may have, from merged quantile sketches."""
    sketches = texts.groupBy(*group).agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(shares[s], F.lit(SKETCH_SIZE)).alias(s) for s in SHARES]
    )
    wider = sketches.groupBy(group[0]).agg(*[F.kll_merge_agg_double(s, F.lit(SKETCH_SIZE)).alias(f"all_{s}") for s in SHARES])
    weight = F.col("n") / (F.col("n") + LANGUAGE_WEIGHT)

    def limit(share: str, distances: float, tolerance: float) -> Column:
        def quantile(rank: float) -> Column:
            own, all_sources = (F.kll_sketch_get_quantile_double(F.col(c), F.lit(rank)) for c in (share, f"all_{share}"))
            return weight * own + (1 - weight) * all_sources

        low, high = quantile(0.25), quantile(0.75)
        return high + F.greatest(distances * (high - low), F.lit(tolerance))

    joined = sketches.join(wider, sketches[group[0]].eqNullSafe(wider[group[0]])).drop(wider[group[0]])
    return joined.select(*group, F.struct(*[limit(s, *margin).alias(s) for s, margin in SHARES.items()]).alias("limits"))


def with_quality(texts: DataFrame, column: str, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """Add to every row a struct of its text's counts and the verdict.

    The struct holds ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (a fixed rule fails)
    and ``kept`` (no rule fails).  Null languages and sources are groups of
    their own; null and empty texts have no words and fail.  All other
    columns and repeated rows stay as they are.
    """
    counted = f"counts_{uuid.uuid4().hex}"
    texts = materialize(texts.withColumn(counted, text_counts(F.col(text))), "quality")
    counts = F.col(counted)
    words, lines = counts["words"], counts["lines"]
    some = F.greatest(words.n_words, F.lit(1))
    shares = F.struct(
        (words.word_chars / some).alias("word_length"),
        (counts.n_symbols / some).alias("symbol_share"),
        (lines.n_dup_lines / F.greatest(lines.n_lines, F.lit(1))).alias("repeated_line_share"),
        (words.n_repeat_words / some).alias("repeated_word_share"),
    )
    groups = texts.select(F.col(language).alias("group_language"), F.col(source).alias("group_source"), shares.alias("shares"), words.n_words.alias("size"))
    limits = _thresholds(groups.where(F.col("size") >= LEAST_WORDS), F.col("shares"), ["group_language", "group_source"])
    names = {c: f"{c}_{counted}" for c in ("group_language", "group_source", "limits")}
    limits = small_side(materialize(limits.withColumnsRenamed(names), "quality-limits"))
    judged = texts.join(
        limits,
        F.col(language).eqNullSafe(F.col(names["group_language"])) & F.col(source).eqNullSafe(F.col(names["group_source"])),
        "left",
    )
    failed = (words.n_words < LEAST_WORDS) | (100 * words.n_repeat_words > MOST_REPEATED_PERCENT * words.n_words)
    inside = F.lit(True)
    for share in SHARES:
        inside = inside & F.coalesce(shares[share] <= F.col(names["limits"])[share], F.lit(True))
    return judged.withColumn(
        column,
        F.struct(
            words.n_words.alias("n_words"),
            words.word_chars.alias("word_chars"),
            counts.n_symbols.alias("n_symbols"),
            lines.n_dup_lines.alias("n_dup_lines"),
            words.n_repeat_words.alias("n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & inside).alias("kept"),
        ),
    ).drop(counted, *names.values())
