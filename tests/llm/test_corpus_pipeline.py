"""Every stage over odd documents: nulls, repeated rows, other columns and empty tables; all made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept_by_rules string, benchmark_overlap int, private_spans string"


def words(seed: int, count: int = 90) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(count)) + "."


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([(1, words(7, 30)), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


@pytest.fixture()
def documents(spark):
    texts = [words(i) for i in range(40)]
    rows = [(i, text, "en", "web", len(text), "a", 1, "b") for i, text in enumerate(texts)]
    rows += [
        (50, texts[3], None, None, None, None, None, None), rows[5], (51, None, "en", "web", 0, "a", 1, "b"), (52, "", "en", "web", 0, "a", 1, "b"),
        (53, words(7, 30) + " " + words(99), "en", "web", 9, "a", 1, "b"), (54, f"{words(54)} Write to ann@example.org or +1 (499) 555-6503.", "en", "web", 9, "a", 1, "b"),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def test_stages_keep_columns_and_clean_documents(spark, folder, documents):
    kept = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, folder)
        assert kept.dtypes == before.dtypes
    rows = {r.doc_id: r for r in kept.collect()}
    assert kept.count() == len(rows) and set(rows) == set(range(40)) - {7} | {54}
    assert rows[54].text.endswith("Write to [EMAIL] or [PHONE].") and rows[54].n_chars == len(rows[54].text)
    assert all(rows[i].text == words(i) and tuple(rows[i])[5:] == ("a", 1, "b") for i in range(40) if i != 7)
    tokens = corpus_pipeline.STAGES[-1][1](spark, kept, folder).collect()
    assert len(tokens) == len(rows) and all(r.lossless and r.n_tokens > 0 for r in tokens)


def test_stages_take_an_empty_table(spark, folder, documents):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), folder).collect() == []
