"""Score texts for toxicity with a small recurrent network that runs in numpy.

Every text is read in overlapping windows, all of them, by a bidirectional gated
recurrent network with attention pooling.  Each word enters as a learned vector,
if training texts used it often, and as a vector made from its characters.
Long words enter in pieces, and scripts without spaces character by character.
A text is as toxic as its worst window.  The vectors of a slice's distinct words
are computed once, and windows are read many at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rillflow.llm.labelled_samples import id_fold, labelled_texts
from rillflow.llm.quality import fit_logistic
from rillflow.llm.shared_model import SharedModel
from rillflow.llm.text_arrays import Words, distinct, map_batches, split_words, text_bytes, text_slices
from rillflow.sources.tables import read_table
from rillflow.workers import ship_by_value

ship_by_value(__name__)

WINDOW_WORDS, STRIDE_WORDS = 32, 24
WORD_SIZE, CHARACTER_SIZE, HIDDEN = 8, 8, 8
WORD_BYTES = 12
MIN_TEXTS = 5
VOCABULARY = 20_000
EPOCHS = 12
CALIBRATION_SHARE = 5
THRESHOLD = 0.5
TRAINING_ROWS = 3_000
SEPARATORS = [b for b in range(128) if not chr(b).isalnum()]


def network_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words as the network reads them, of ``WORD_BYTES`` bytes at most."""
    return split_words(data, offsets, SEPARATORS, unspaced=True, longest=WORD_BYTES)


class Windows:
    """Texts as windows over a table of their distinct words; word 0 fills up short windows."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        words, texts = network_words(data, offsets), len(offsets) - 1
        self.hashes, sample, codes = np.unique(words.hash, return_index=True, return_inverse=True)
        first, last = words.first[sample], words.last[sample]
        self.letters = np.zeros((len(sample) + 1, WORD_BYTES), np.int16)
        for k in range(WORD_BYTES):
            inside = first + k <= last
            self.letters[1:][inside, k] = np.where(
                (data[first[inside] + k] >= 65) & (data[first[inside] + k] <= 90), 32, 0) + data[first[inside] + k]
        self.letters += 256 * np.arange(WORD_BYTES, dtype=np.int16)
        counts = np.bincount(words.text, minlength=texts)
        starts = np.cumsum(counts) - counts
        windows = np.maximum(1, -(-(counts - WINDOW_WORDS + STRIDE_WORDS) // STRIDE_WORDS))
        self.text = np.repeat(np.arange(texts), windows)
        number = np.arange(len(self.text)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = (starts[self.text] + number * STRIDE_WORDS)[:, None] + np.arange(WINDOW_WORDS)
        inside = at < (starts + counts)[self.text][:, None]
        padded = np.append(codes + 1, 0)
        self.words = padded[np.where(inside, at, len(codes))]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


class ToxicityNetwork:
    """Parameters, forward pass and gradients; both directions lie on the first axis."""

    def __init__(self, vocabulary: np.ndarray, seed: int = 0):
        random = np.random.default_rng(seed)
        size = WORD_SIZE + CHARACTER_SIZE
        shapes = {"word": (0.1, (len(vocabulary) + 1, WORD_SIZE)),
                  "letter": (0.1, (256 * WORD_BYTES, CHARACTER_SIZE)),
                  "input": (0.3, (2, size, 3 * HIDDEN)), "state": (0.3, (2, HIDDEN, 3 * HIDDEN)),
                  "shift": (0.0, (2, 3 * HIDDEN)), "attention": (0.3, (2 * HIDDEN,)),
                  "output": (0.3, (2 * HIDDEN,)), "bias": (0.0, (1,))}
        self.vocabulary = vocabulary
        self.parameters = {k: random.normal(0, s, shape).astype(np.float32) for k, (s, shape) in shapes.items()}
        self.slope, self.offset = 1.0, 0.0

    def known_words(self, windows: Windows) -> np.ndarray:
        """Row of each distinct word in the table of learned vectors; 0 for all others."""
        found = np.zeros(len(windows.hashes) + 1, np.int64)
        if len(self.vocabulary):
            at = np.minimum(np.searchsorted(self.vocabulary, windows.hashes), len(self.vocabulary) - 1)
            found[1:] = np.where(self.vocabulary[at] == windows.hashes, at + 1, 0)
        return found

    def vectors(self, known: np.ndarray, letters: np.ndarray) -> np.ndarray:
        summed = np.zeros((len(letters), CHARACTER_SIZE), np.float32)
        for k in range(WORD_BYTES):
            summed += self.parameters["letter"][letters[:, k]]
        return np.concatenate([self.parameters["word"][known], np.tanh(summed)], axis=1)

    def read(self, projected: np.ndarray, words: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states [window, word, both directions] from each word's projected vector."""
        p, (count, length) = self.parameters, words.shape
        states = np.empty((count, length, 2 * HIDDEN), np.float32)
        for way in (0, 1):
            h = np.zeros((count, HIDDEN), np.float32)
            for t in range(length) if way == 0 else range(length - 1, -1, -1):
                x, u = projected[way][words[:, t]], h @ p["state"][way]
                gates = sigmoid(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
                z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
                n = np.tanh(x[:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
                if keep is not None:
                    keep.append((way, t, h, z, r, n, u[:, 2 * HIDDEN:]))
                h = n + z * (h - n)
                states[:, t, way * HIDDEN:(way + 1) * HIDDEN] = h
        return states

    def pool(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention of each word, pooled states and the windows' log odds."""
        scores = np.where(words > 0, states @ self.parameters["attention"], -1e4)
        weights = np.exp(scores - scores.max(1, keepdims=True))
        weights /= weights.sum(1, keepdims=True)
        pooled = np.einsum("nt,nth->nh", weights, states)
        return weights, pooled, pooled @ self.parameters["output"] + self.parameters["bias"][0]

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.parameters["input"] + self.parameters["shift"][:, None]

    def log_odds(self, windows: Windows, at_once: int = 4096) -> np.ndarray:
        """Log odds that each window is toxic."""
        projected = self.project(self.vectors(self.known_words(windows), windows.letters))
        out = [self.pool(self.read(projected, part), part)[2]
               for part in np.split(windows.words, range(at_once, len(windows.words), at_once))]
        return np.concatenate(out)

    def gradients(self, known: np.ndarray, letters: np.ndarray, words: np.ndarray,
                  labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the weighted log loss, by back-propagation through time."""
        p = self.parameters
        used, words_here = np.unique(words, return_inverse=True)
        words_here, known, letters = words_here.reshape(words.shape), known[used], letters[used]
        vectors, kept = self.vectors(known, letters), []
        states = self.read(self.project(vectors), words_here, kept)
        weights, pooled, logits = self.pool(states, words)
        error = ((sigmoid(logits) - labels) * importance / len(words)).astype(np.float32)
        out = {"output": error @ pooled, "bias": error.sum(keepdims=True),
               "state": np.zeros_like(p["state"]), "word": np.zeros_like(p["word"]),
               "letter": np.zeros_like(p["letter"])}
        to_pooled = error[:, None] * p["output"]
        to_scores = weights * (np.einsum("nth,nh->nt", states, to_pooled) - (pooled * to_pooled).sum(1, keepdims=True))
        out["attention"] = np.einsum("nt,nth->h", to_scores, states)
        to_states = weights[:, :, None] * to_pooled[:, None] + to_scores[:, :, None] * p["attention"]
        to_projected = np.zeros((2, len(used), 3 * HIDDEN), np.float32)
        back = np.zeros((2, len(words), HIDDEN), np.float32)
        for way, t, h, z, r, n, u in reversed(kept):
            g = back[way] + to_states[:, t, way * HIDDEN:(way + 1) * HIDDEN]
            to_n = g * (1 - z) * (1 - n * n)
            to_z = g * (h - n) * z * (1 - z)
            to_r = to_n * u * r * (1 - r)
            np.add.at(to_projected[way], words_here[:, t], np.concatenate([to_z, to_r, to_n], axis=1))
            to_u = np.concatenate([to_z, to_r, to_n * r], axis=1)
            out["state"][way] += h.T @ to_u
            back[way] = g * z + to_u @ p["state"][way].T
        out["shift"] = to_projected.sum(1)
        out["input"] = vectors.T @ to_projected
        to_vectors = np.einsum("wdg,wig->di", to_projected, p["input"])
        np.add.at(out["word"], known, to_vectors[:, :WORD_SIZE])
        to_letters = to_vectors[:, WORD_SIZE:] * (1 - vectors[:, WORD_SIZE:] ** 2)
        for k in range(WORD_BYTES):
            np.add.at(out["letter"], letters[:, k], to_letters)
        return out

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Chance that each text is toxic, from its worst window."""
        windows = Windows(data, offsets)
        worst = np.full(len(offsets) - 1, -np.inf)
        np.maximum.at(worst, windows.text, self.log_odds(windows))
        return sigmoid(self.slope * worst + self.offset)


def frequent_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sorted hashes of the words that occur in the most texts, in ``MIN_TEXTS`` at least."""
    words = network_words(data, offsets)
    bounds = np.searchsorted(words.text, np.arange(len(offsets)))
    each = [distinct(words.hash[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    found, counts = np.unique(np.concatenate(each), return_counts=True)
    order = np.argsort(-counts, kind="stable")[:VOCABULARY]
    return np.sort(found[order][counts[order] >= MIN_TEXTS])


def fit_toxicity(texts: list[str], labels: list[int], rate: float = 0.01) -> ToxicityNetwork:
    """Fit the network on labelled texts; one in ``CALIBRATION_SHARE`` only serves the final scale.

    Labels belong to texts, not windows.  Each epoch therefore learns from the
    window that the network finds worst in each text, and from one more of each
    harmless text.  The first epoch takes any window.
    """
    if not texts:
        return ToxicityNetwork(np.zeros(0, np.uint64))
    labels, (data, offsets) = np.array(labels, np.float32), text_bytes(pa.array(texts, pa.string()))
    network, windows = ToxicityNetwork(frequent_words(data, offsets)), Windows(data, offsets)
    known, random = network.known_words(windows), np.random.default_rng(0)
    held = np.arange(len(texts)) % CALIBRATION_SHARE == 0
    importance = np.where(labels > 0, 0.5 / max(labels.mean(), 1e-3), 0.5 / max(1 - labels.mean(), 1e-3))
    moments = {k: (np.zeros_like(p), np.zeros_like(p)) for k, p in network.parameters.items()}
    step = 0

    def picked(scores: np.ndarray) -> np.ndarray:
        order = np.lexsort((-scores, windows.text))
        return order[np.searchsorted(windows.text[order], np.arange(len(texts)))]

    for epoch in range(EPOCHS):
        any_window = picked(random.random(len(windows.text)))
        worst = picked(network.log_odds(windows)) if epoch else any_window
        rows = np.concatenate([worst[~held], any_window[~held & (labels == 0)]])
        for batch in np.array_split(random.permutation(rows), max(1, len(rows) // 128)):
            owner, step = windows.text[batch], step + 1
            found = network.gradients(known, windows.letters, windows.words[batch], labels[owner], importance[owner])
            for k, g in found.items():
                mean, square = moments[k]
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                network.parameters[k] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    odds = network.log_odds(windows)
    worst = odds[picked(odds)]
    network.slope, network.offset = fit_logistic(worst[held], labels[held])
    return network


def score_toxicity(docs: DataFrame, network: ToxicityNetwork) -> DataFrame:
    """(doc_id, score) of (doc_id, text): the chance that each text is toxic, 0 to 1.

    Every row gives a row.  Null texts and texts without words are read as one
    window without words.
    """
    shared = SharedModel(docs.sparkSession.sparkContext, network)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            scores = shared.value.scores(*text_bytes(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    return map_batches(docs.select("doc_id", "text"), score, "doc_id long, score double")


def score_toxicity_job(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    fold = id_fold("doc_id", 5)
    sample = labelled_texts(docs, labels.where(fold != 0), "toxic", TRAINING_ROWS)
    scored = score_toxicity(docs, fit_toxicity(sample["text"].tolist(), sample["label"].tolist()))
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score",
                         (scored["score"] >= THRESHOLD).cast("int").alias("predicted"))
