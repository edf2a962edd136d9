"""Spelling variants against comparisons of all words; the words are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from delaycast.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + (len(a) == len(b)) :] == b[start + 1 :]


def plain_variants(words: dict[str, int]) -> set[tuple]:
    near = {a: [b for b in words if one_edit_apart(a, b)] for a in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda b: (-words[b], b), default=None)
        if best and words[best] >= 5 * words[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, n, form.get(w), root(w), len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def found(words) -> list[tuple]:
    rows = spelling.spelling_variants(words).select("word", "n", "form", "root", "n_near", "form_n").collect()
    return list(map(tuple, rows))


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    # Few letters and short words, so that many are near each other, and chains of ever more frequent ones.
    words = {"".join(rng.choices("abé", k=rng.randint(6, 9))): int(5 ** rng.uniform(1, 7)) for _ in range(1200)}
    words |= {"x" * 5000: 7, "x" * 5001: 50}
    rows = spark.createDataFrame(list(words.items()), "word string, n long")
    got = found(rows)
    assert len(got) == len(words) and set(got) == plain_variants(words)


def test_near_words_do_not_depend_on_the_dictionary(monkeypatch, spark):
    rng = random.Random(6)
    words = sorted({"".join(rng.choices("abc", k=rng.randint(6, 8))) for _ in range(300)})
    want = {(a, b) for a in words for b in words if one_edit_apart(a, b)}
    rows = spark.createDataFrame([(w, 9) for w in words], "word string, n long")
    for share in (0.0, 0.05, 1.0):
        monkeypatch.setattr(spelling, "_FREQUENT_SHARE", share)
        assert {(r.word, r.near) for r in spelling.near_words(rows).collect()} == want


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Ærøskøbing ærøskøbing, ÆRØSKØBING", None, "", "don't x×y 日本don", "a-b " * 50_000 + "end"]
    rows = spark.createDataFrame([(t, 1, "x") for t in texts * 2], "text string, n int, word string")
    got = {r.word: r.n for r in spelling.word_counts(rows).collect()}
    assert got == {"Ærøskøbing": 2, "ærøskøbing": 2, "ÆrØskØbing": 2, "don": 4, "t": 2, "x×y": 2, "a": 100_000, "b": 100_000, "end": 2}


def test_no_words(spark):
    empty = spelling.word_counts(spark.createDataFrame([], "text string"))
    assert found(empty) == []
    assert found(spark.createDataFrame([("lonely", 5), ("rarely", 4), ("short", 9)], "word string, n long")) == [("lonely", 5, None, "lonely", 0, None)]


def test_repeated_pairs_count_once(spark):
    # Made-up words whose edits fall between two grams, where more than one pair of lists matches.
    words = spark.createDataFrame([("abcdef", 5), ("abxcdef", 30), ("abcdxef", 200)], "word string, n long")
    near = spelling.near_words(words).groupBy("word", "near").agg(F.count("*").alias("n")).collect()
    assert {(r.word, r.near, r.n) for r in near} == {("abcdef", "abxcdef", 1), ("abxcdef", "abcdef", 1), ("abcdef", "abcdxef", 1), ("abcdxef", "abcdef", 1)}
