"""Text quality by naive Bayes support vectors.

Each text is the set of its character n-grams.  Their indicators are scaled by
the log ratio of how often good and bad texts hold them, as naive Bayes would
weigh them, and a linear hinge-loss model is fitted on the scaled indicators by
dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rillflow.llm.labelled_samples import id_fold, labelled_texts
from rillflow.llm.shared_model import SharedModel
from rillflow.llm.text_arrays import map_batches, mix, split_words, text_bytes, text_slices
from rillflow.sources.tables import read_table
from rillflow.workers import ship_by_value

ship_by_value(__name__)

GRAM_BYTES = 4
REPEAT_WORDS = 4
FEATURES = 1 << 18
SMOOTHING = 1.0
PENALTY = 1.0
EPOCHS = 30
CALIBRATION_SHARE = 5
THRESHOLD = 0.3
TRAINING_ROWS = 4_000


def text_features(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct n-gram features; all digits count as one.

    Texts start with a blank, so that short ones have features too.  The last
    ``2 ** REPEAT_WORDS`` features are n-grams over words, which tell of that
    many consecutive words whether each repeats the one before.
    """
    words = split_words(data, offsets)
    repeats = np.zeros(len(words.hash), np.int64)
    repeats[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    patterns = repeats.copy()
    for k in range(1, REPEAT_WORDS):
        patterns[k:] |= repeats[:-k] << k
    bounds = np.searchsorted(words.text, np.arange(len(offsets)))
    table = np.arange(256, dtype=np.uint8)
    table[ord("0"):ord("9") + 1] = ord("0")
    present = np.zeros(FEATURES, bool)
    padding = np.full(GRAM_BYTES - 1, ord(" "), np.uint8)
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        own = np.concatenate([padding, table[data[start:end]]]).astype(np.uint64)
        grams = np.zeros(end - start, np.uint64)
        for k in range(GRAM_BYTES):
            grams |= own[k:k + len(grams)] << np.uint64(8 * k)
        present[mix(grams) & np.uint64(FEATURES - 1)] = True
        present[FEATURES - 1 - patterns[bounds[i]:bounds[i + 1]]] = True
        found = np.flatnonzero(present)
        present[found] = False
        yield found


class NaiveBayesSupportVectors:
    """Weights of the n-gram indicators, and the logistic curve from margin to score."""

    def __init__(self, ratios: np.ndarray, weights: np.ndarray, bias: float):
        self.ratios, self.weights, self.bias = ratios, weights, bias
        self.slope, self.offset = 1.0, 0.0

    def scaled(self, features: np.ndarray) -> np.ndarray:
        values = self.ratios[features]
        return values / max(1e-9, np.sqrt(values @ values))

    def margin(self, features: np.ndarray) -> float:
        return float(self.scaled(features) @ self.weights[features]) + self.bias

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.offset, -30, 30))))


def fit_logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that best explains the labels, by Newton steps."""
    inputs, weights = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        gradient = inputs.T @ (chance - labels) + 1e-3 * weights
        curvature = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        weights -= np.clip(np.linalg.solve(curvature, gradient), -5, 5)
    return float(weights[0]), float(weights[1])


def descend(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray) -> tuple[np.ndarray, float]:
    """Hinge-loss weights and bias by dual coordinate descent, one dual variable at a time.

    The classes weigh the same in total, however rare one is.
    """
    weights, bias, duals = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    positive = (signs > 0).mean()
    caps = PENALTY * np.where(signs > 0, 0.5 / max(positive, 1e-9), 0.5 / max(1 - positive, 1e-9))
    random = np.random.default_rng(0)
    for _ in range(EPOCHS):
        largest = 0.0
        for i in random.permutation(len(rows)):
            gradient = signs[i] * (values[i] @ weights[rows[i]] + bias) - 1
            # Scaled rows have length 1, and the bias adds another 1.
            dual = min(max(duals[i] - gradient / 2, 0.0), caps[i])
            change = dual - duals[i]
            if change:
                duals[i] = dual
                weights[rows[i]] += change * signs[i] * values[i]
                bias += change * signs[i]
                largest = max(largest, abs(change))
        if largest < 1e-3:
            break
    return weights, bias


def fit_quality(texts: list[str], labels: list[int]) -> NaiveBayesSupportVectors:
    """Fit the model; one text in ``CALIBRATION_SHARE`` only serves the logistic curve."""
    labels = np.array(labels, np.int64)
    rows = list(text_features(*text_bytes(pa.array(texts, pa.string()))))
    held = np.arange(len(rows)) % CALIBRATION_SHARE == 0
    counts = np.full((2, FEATURES), SMOOTHING)
    for i in np.flatnonzero(~held):
        counts[labels[i], rows[i]] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    model = NaiveBayesSupportVectors(ratios, np.zeros(FEATURES), 0.0)
    fitted = np.flatnonzero(~held)
    signs = 2.0 * labels[fitted] - 1
    model.weights, model.bias = descend([rows[i] for i in fitted],
                                        [model.scaled(rows[i]) for i in fitted], signs)
    if held.any():
        margins = np.array([model.margin(rows[i]) for i in np.flatnonzero(held)])
        model.slope, model.offset = fit_logistic(margins, labels[held])
    return model


def score_quality(docs: DataFrame, model: NaiveBayesSupportVectors) -> DataFrame:
    """(doc_id, score) of (doc_id, text): how likely each text is a good one, 0 to 1.

    Every row gives a row.  Null and empty texts get the score of a text
    without n-grams.
    """
    shared = SharedModel(docs.sparkSession.sparkContext, model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            scores = [shared.value.score(f) for f in text_features(*text_bytes(part.column("text")))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    return map_batches(docs.select("doc_id", "text"), score, "doc_id long, score double")


def score_quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    fold = id_fold("doc_id", 5)
    sample = labelled_texts(docs, labels.where(fold != 0), "quality", TRAINING_ROWS)
    scored = score_quality(docs, fit_quality(sample["text"].tolist(), sample["label"].tolist()))
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score",
                         (scored["score"] >= THRESHOLD).cast("int").alias("predicted"))
