"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own features and those of the lines
before and after it, and neighbouring lines prefer the same label.  The
forward-backward recursion gives each line's probability to be good; the mean
of these, weighted by line length, is the document's score.

Training reads a bounded number of labelled documents and takes a document's
label for each of its lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Labelled documents used for training, chosen by a hash of their id.
TRAINING_DOCUMENTS = 4_000
# Penalty on squared weights, of the mean log-likelihood.
_PENALTY = 1e-3
_STEPS = 150
_STEP_SIZE = 0.1
_TEXTS_AT_ONCE = 256

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_STOPS = b".,;:?'\"()-"
_SIGNS = b"#*$%&|<>!=_~^{}[]@\\/+`"
_WIDE = bytes(range(128, 256))
_FEATURES = 12


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths of the lines with words of one text; an empty text is one empty line."""
    lines = [words for words in map(bytes.split, text.encode().split(b"\n")) if words] or [[]]
    seen: set[bytes] = set()
    rows, sizes = [], []
    for words in lines:
        line = b"".join(words)
        size = len(line)
        unit = 1 / max(size, 1)
        count = len(words)
        shares = [(size - len(line.translate(None, kind))) * unit for kind in (_UPPER, _LOWER, _DIGITS, _STOPS, _SIGNS, _WIDE)]
        rows.append(
            [
                *shares,
                min(size / max(count, 1), 40) / 10,
                1 - len(set(words)) / max(count, 1),
                min(count, 50) / 50,
                float(count < 4),
                float(line in seen),
                1.0,
            ]
        )
        sizes.append(size)
        seen.add(line)
    return np.array(rows), np.array(sizes, float)


def _with_neighbours(features: np.ndarray) -> np.ndarray:
    """Each line's features followed by those of the line before and the line after it."""
    none = np.zeros((1, features.shape[1]))
    return np.hstack([features, np.vstack([none, features[:-1]]), np.vstack([features[1:], none])])


class _Chains:
    """Several texts' lines in one array, visited position by position in all texts at once."""

    def __init__(self, lengths: np.ndarray) -> None:
        begins = np.cumsum(lengths) - lengths
        longest_first = np.argsort(-lengths, kind="stable")
        still_open = np.searchsorted(np.sort(-lengths), -np.arange(lengths.max(initial=0)), "left")
        self.steps = [begins[longest_first[:n]] + t for t, n in enumerate(still_open)]

    def messages(self, odds: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of good against bad for each line: from the lines up to it, and from those after it."""
        upto, after = odds.copy(), np.zeros_like(odds)
        for before, here in zip(self.steps, self.steps[1:]):
            upto[here] += _passed_on(upto[before[: len(here)]], stay)
        for here, later in zip(self.steps[-2::-1], self.steps[:0:-1]):
            after[here[: len(later)]] = _passed_on(after[later] + odds[later], stay)
        return upto, after


def _passed_on(odds: np.ndarray, stay: float) -> np.ndarray:
    """What the log odds of one line say about its neighbour."""
    return np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


@dataclass
class LineModel:
    """Weights of a line's features for the good label, and of two neighbours sharing a label."""

    weights: np.ndarray
    stay: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Quality of each text, from 0 to 1."""
        parts = [line_features(text) for text in texts]
        lengths = np.array([len(sizes) for _, sizes in parts])
        odds = np.concatenate([_with_neighbours(features) @ self.weights for features, _ in parts])
        upto, after = _Chains(lengths).messages(odds, self.stay)
        sizes = np.concatenate([sizes for _, sizes in parts]) + 1
        begins = np.cumsum(lengths) - lengths
        return np.add.reduceat(_probability(upto + after) * sizes, begins) / np.add.reduceat(sizes, begins)


def train(documents: list[np.ndarray], labels: np.ndarray) -> LineModel:
    """Fit the field to documents given as line features, by gradient ascent on its likelihood.

    Without documents every text scores one half.
    """
    model = LineModel(np.zeros(3 * _FEATURES), 0.0)
    if not documents:
        return model
    lengths = np.array([len(d) for d in documents])
    rows = np.concatenate([_with_neighbours(d) for d in documents])
    good = np.repeat(labels.astype(float), lengths)
    share = np.repeat(1 / lengths, lengths) / len(documents)
    chains = _Chains(lengths)
    followed = np.ones(len(rows), bool)
    followed[np.cumsum(lengths) - 1] = False
    first = np.flatnonzero(followed)
    values = np.zeros(rows.shape[1] + 1)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, _STEPS + 1):
        weights, stay = values[:-1], values[-1]
        odds = rows @ weights
        upto, after = chains.messages(odds, stay)
        left, right = upto[first], after[first + 1] + odds[first + 1]
        same = _probability(stay + np.logaddexp(left + right, 0) - np.logaddexp(left, right))
        gradient = np.append(rows.T @ ((good - _probability(upto + after)) * share), ((1 - same) * share[first]).sum())
        gradient -= _PENALTY * values
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        values = values + _STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(values[:-1], float(values[-1]))


def fit_line_model(
    texts: DataFrame,
    labels: DataFrame,
    row_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    training_documents: int = TRAINING_DOCUMENTS,
) -> LineModel:
    """Train on at most ``training_documents`` of the labelled texts.

    Rows without id or label are not used, and an id that has several labels
    counts with the smallest.  Only line features reach the driver.
    """

    @F.arrow_udf("binary")
    def packed(values: pa.Array) -> pa.Array:
        return pa.array((line_features(v.as_py() or "")[0].astype("<f4").tobytes() for v in values), pa.binary())

    chosen = (
        labels.select(F.col(row_id).alias("id"), F.col(label).alias("label"))
        .dropna()
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(training_documents)
    )
    found = texts.select(F.col(row_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    rows = found.select("id", "label", packed.asNondeterministic()(F.col("text")).alias("lines")).collect()
    rows.sort(key=lambda r: (r.id, r.lines))
    features = [np.frombuffer(r.lines, "<f4").reshape(-1, _FEATURES).astype(float) for r in rows]
    return train(features, np.array([r.label for r in rows]))


def quality_column(spark: SparkSession, text: Column, model: LineModel) -> Column:
    """Quality of a text column from 0 to 1; null counts as empty, which is one empty line."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        scores = []
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            part = texts.slice(start, _TEXTS_AT_ONCE).to_pylist()
            scores.extend(shared.value.scores([t or "" for t in part]).tolist())
        return pa.array(scores, pa.float64())

    return scored.asNondeterministic()(text)
