"""The token automaton against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaycast.llm.bpe import TokenAutomaton, Tokenizer
from delaycast.llm.jobs import VOCABULARY_FILE


def test_tokens_and_round_trip():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    automaton, library = TokenAutomaton.from_json(path), tokenizers.Tokenizer.from_file(path)
    rng = random.Random(1)
    odd = ["", "  a", "a  b   c ", "\n\n b", "it's<|endoftext|> x", "a" * 500, "²½ 漢字🙂 é\x00", "!!!??.. --"]
    for text in odd + ["".join(rng.choice("ab \n'se.12é漢🙂\t-Tth") for _ in range(50)) for _ in range(3000)]:
        ids = library.encode(text, add_special_tokens=False).ids
        packed = automaton.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert automaton.decode(packed) == text


def test_mixed_white_space_is_read_as_one_run():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    automaton, library = TokenAutomaton.from_json(path), tokenizers.Tokenizer.from_file(path)
    rng = random.Random(3)
    runs = ["a \u00a0 \u00a0 b", "a\n \n b", " \u00a0 a \t ", "a\n \nb", "it 's \u00a0's"]
    for text in runs + ["".join(rng.choice("a.  \u00a0\u2003\n\t") for _ in range(20)) for _ in range(3000)]:
        assert np.frombuffer(automaton.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_thousands_of_special_tokens_in_one_text():
    automaton = TokenAutomaton.from_json(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    (name, token), = automaton.special.items()
    word = np.frombuffer(automaton.encode("word"), "<u4").tolist()
    text = f"word{name}" * 5000 + name
    assert np.frombuffer(automaton.encode(text), "<u4").tolist() == [*word, token] * 5000 + [token]
    assert automaton.decode(automaton.encode(text)) == text


def test_round_trip_column_equals_encoding_then_decoding(spark):
    tokenizer = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    texts = spark.createDataFrame([(None,), ("",), ("two  words\n",), ("two  words\n",), ("漢字🙂 " * 2000,)], "text string")
    coded = texts.select("text", tokenizer.round_trip(F.col("text")).alias("coded"), tokenizer.encode(F.col("text")).alias("ids"))
    rows = coded.select("text", "coded.*", "ids", tokenizer.decode(F.col("ids")).alias("decoded")).toDF("given", "packed", "text", "ids", "decoded").collect()
    assert len(rows) == 5
    for row in rows:
        assert row.packed == row.ids
        assert row.text == row.decoded == (row.given or "")
