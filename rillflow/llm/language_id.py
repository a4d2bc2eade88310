"""Language identification with bit-sliced Bloom filters of character n-grams.

An array of bit masks holds Bloom filters of 64 languages: bit ``l`` of a cell
belongs to the filter of its language ``l``.  Looking an n-gram up reads the
same few cells for all languages at once, and the AND of the masks tells which
languages know it.  A text's language is the one that knows most of its
n-grams, after the share that each filter reports by mistake is taken off.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.labelled_samples import id_fold, thin_groups
from rillflow.llm.shared_model import SharedModel
from rillflow.llm.text_arrays import map_batches, mix, text_bytes, text_slices, with_fields
from rillflow.sources.tables import read_table
from rillflow.workers import ship_by_value

ship_by_value(__name__)

UNKNOWN = "und"
GRAM_BYTES = 5
FILTER_BITS = 20
PROBES = 2
MIN_COUNT = 2
MIN_SHARE = 0.3
#: For each language.
TRAINING_ROWS = 500


def letter_bytes() -> np.ndarray:
    """Maps A-Z to a-z, keeps a-z and all bytes of other scripts; the rest become blanks."""
    table = np.full(256, ord(" "), np.uint8)
    table[128:] = np.arange(128, 256)
    for start in (ord("a"), ord("A")):
        table[start:start + 26] = np.arange(ord("a"), ord("a") + 26)
    return table


def text_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams within each text, and the text of each.

    Texts are padded with a blank on both sides, so that even one letter has an
    n-gram; n-grams without a letter are left out.
    """
    texts = len(offsets) - 1
    padded = np.full(len(data) + GRAM_BYTES * texts, ord(" "), np.uint8)
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    padded[np.arange(len(data)) + GRAM_BYTES * owner + 1] = letter_bytes()[data]
    count = max(0, len(padded) - GRAM_BYTES + 1)
    grams = np.zeros(count, np.uint64)
    for k in range(GRAM_BYTES):
        grams |= padded[k:k + count].astype(np.uint64) << np.uint64(8 * k)
    ends = offsets[1:] + GRAM_BYTES * np.arange(1, texts + 1)
    owner = np.repeat(np.arange(texts), np.diff(ends, prepend=0))[:count]
    blank = np.uint64(int.from_bytes(b" " * GRAM_BYTES, "little"))
    keep = grams != blank
    return mix(grams[keep]), owner[keep]


class LanguageFilters:
    """Bloom filters of any number of languages, 64 in each array of 64-bit masks."""

    def __init__(self, languages: list[str], bits: int = FILTER_BITS):
        self.languages = languages
        self.cells = np.zeros((-(-len(languages) // 64), 1 << bits), np.uint64)
        self.false_rates = np.zeros(len(languages))

    def _slots(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        for k in range(PROBES):
            yield (grams >> np.uint64(32 * k)) & np.uint64(self.cells.shape[1] - 1)

    def add(self, language: int, grams: np.ndarray) -> None:
        cells, bit = self.cells[language // 64], np.uint64(language % 64)
        for slots in self._slots(grams):
            cells[slots] |= np.uint64(1) << bit
        self.false_rates[language] = np.mean((cells >> bit) & np.uint64(1)) ** PROBES

    def known(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        """For each array, the mask of its languages whose filters hold each n-gram."""
        for cells in self.cells:
            masks = np.full(len(grams), np.iinfo(np.uint64).max, np.uint64)
            for slots in self._slots(grams):
                masks &= cells[slots]
            yield masks

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Share of each text's n-grams that each language knows, false positives taken off."""
        grams, owner = text_grams(data, offsets)
        texts = len(offsets) - 1
        total = np.maximum(1, np.bincount(owner, minlength=texts))
        out = np.zeros((texts, len(self.languages)))
        for number, masks in enumerate(self.known(grams)):
            for i, false in enumerate(self.false_rates[64 * number:64 * (number + 1)]):
                hits = np.bincount(owner, (masks >> np.uint64(i)) & np.uint64(1), texts)
                out[:, 64 * number + i] = np.maximum(0, hits / total - false) / (1 - false)
        return out


def fit_filters(texts: list[str], languages: list[str]) -> LanguageFilters:
    """Filters of the n-grams typical of each language's texts.

    An n-gram belongs to a language if it occurs there at least ``MIN_COUNT``
    times, and at a rate of at least ``MIN_SHARE`` of its highest rate in any
    language, which keeps quotations out.  Rates in other languages are taken at
    the low end of their error, so that a few texts can't claim the n-grams of a
    well-known language.  Languages are numbered from the most
    frequent one on, so that ties go to it.
    """
    names, numbers, sizes = np.unique(np.array(languages, object), return_inverse=True, return_counts=True)
    order = np.argsort(-sizes, kind="stable")
    numbers = np.argsort(order)[numbers]
    filters = LanguageFilters([str(names[i]) for i in order])
    seen = []
    for i in range(len(names)):
        own = [text for text, number in zip(texts, numbers) if number == i]
        parts = [np.unique(text_grams(*text_bytes(pa.array(own[at:at + 200], pa.string())))[0], return_counts=True)
                 for at in range(0, len(own), 200)]
        grams, codes = np.unique(np.concatenate([grams for grams, _ in parts]), return_inverse=True)
        seen.append((grams, np.bincount(codes, np.concatenate([counts for _, counts in parts])).astype(np.int64)))
    distinct = np.unique(np.concatenate([grams for grams, _ in seen])) if seen else np.zeros(0, np.uint64)
    highest = np.zeros(len(distinct))
    for grams, counts in seen:
        at = np.searchsorted(distinct, grams)
        highest[at] = np.maximum(highest[at], (counts - np.sqrt(2 * counts)) / max(1, counts.sum()))
    for i, (grams, counts) in enumerate(seen):
        rates = counts / max(1, counts.sum())
        filters.add(i, grams[(counts >= MIN_COUNT) & (rates >= MIN_SHARE * highest[np.searchsorted(distinct, grams)])])
    return filters


def learn_languages(labelled: DataFrame, limit: int = TRAINING_ROWS) -> LanguageFilters:
    """Fit filters on about ``limit`` rows of (doc_id, text, lang) at most for each language.

    Languages with fewer rows are learned from all of them.  Rows with null in
    ``lang`` or ``text`` are ignored.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    rows = thin_groups(known, "lang", "doc_id", limit).toPandas()
    return fit_filters(rows["text"].tolist(), rows["lang"].tolist())


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to the rows of ``docs``, keeping all its columns.

    The score is the best language's part of the shares of the best two, 0.5
    standing for a tie.  Texts without a letter, and null texts, are ``und``
    with score 0, as is every text if no language was learned.  Earlier columns
    of these names are replaced.
    """
    shared = SharedModel(docs.sparkSession.sparkContext, filters)
    docs = docs.drop("lang_pred", "score")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for part in text_slices(batches, "text"):
            shares = shared.value.shares(*text_bytes(part.column("text")))
            shares = np.hstack([shares, np.zeros((len(part), 1))])
            best = shares.argmax(1)
            top = np.sort(np.hstack([shares, np.zeros((len(part), 1))]), axis=1)[:, -2:]
            total = top.sum(1)
            score = np.where(total > 0, top[:, 1] / np.where(total > 0, total, 1), 0.5)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(names[best], pa.string()), pa.array(score)],
                [*part.schema.names, "lang_pred", "score"])

    found = map_batches(docs, predict, with_fields(docs, "lang_pred string, score double"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & (F.col("lang_pred") != UNKNOWN)
    return found.withColumn("score", F.when(lettered, F.col("score")).otherwise(0.0)).withColumn(
        "lang_pred", F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN))


def identify_languages_job(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, base, "documents")
    fold = id_fold("doc_id", 3)
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs.where(fold != 1)))
    return found.select("doc_id", (fold == 1).alias("held_out"), "lang_pred", "score")
