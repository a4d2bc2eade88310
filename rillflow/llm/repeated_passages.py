"""Remove passages that an earlier document already has.

Texts are matched on seeds: of all short word sequences in a passage of the
least length, the one with the lowest hash is its seed, so two texts that share
a passage share its seed too.  Only seeds that several documents have are
extended to both sides, as far as they stay the lowest.  If such a stretch reads
the same wherever the seed occurs, it is compared as a whole, otherwise by each
passage in it.  Neighbouring and overlapping matches add up to maximal repeats.

Between these steps only bit maps of fixed size are broadcast.  They leave out
text that can't be repeated; what they let through is then compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.hash_filter import HashFilter, hash_filter
from rillflow.llm.shared_model import SharedModel
from rillflow.llm.text_arrays import (Words, distinct, gather_ranges, map_batches, mix, position_powers, split_words, text_bytes,
                                      text_slices)
from rillflow.session import cut_lineage
from rillflow.sources.tables import read_table
from rillflow.workers import ship_by_value

ship_by_value(__name__)

PASSAGE_WORDS = 13
SEED_WORDS = 5


class Stretches(NamedTuple):
    """Passages that follow each other and have the same seed: the seed's hash, first and last start of a passage."""

    seed: np.ndarray
    first: np.ndarray
    last: np.ndarray


class Sequences:
    """Hashes of any run of words in one slice of texts."""

    def __init__(self, words: Words):
        self.words = words
        self.up, self.down = position_powers(len(words.hash))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(words.hash * self.up, dtype=np.uint64)])

    def hashes(self, first: np.ndarray, count: np.ndarray | int) -> np.ndarray:
        """Hash of ``count`` words from word ``first`` on."""
        return mix((self.sums[first + count] - self.sums[first]) * self.down[first] + np.asarray(count).astype(np.uint64))

    def stretches(self) -> Stretches:
        text, starts = self.words.text, len(self.words.text) - PASSAGE_WORDS + 1
        if starts <= 0:
            return Stretches(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)
        seeds = self.hashes(np.arange(len(text) - SEED_WORDS + 1), SEED_WORDS)
        lowest = np.lib.stride_tricks.sliding_window_view(seeds, PASSAGE_WORDS - SEED_WORDS + 1).argmin(axis=1)
        place = lowest + np.arange(starts)
        whole = np.flatnonzero(text[:starts] == text[PASSAGE_WORDS - 1:])
        new = np.ones(len(whole), bool)
        new[1:] = place[whole[1:]] != place[whole[:-1]]
        at = np.flatnonzero(new)
        return Stretches(seeds[place[whole[at]]], whole[at], whole[np.append(at[1:], len(whole)) - 1] if len(at) else whole)


def slice_sequences(texts: pa.RecordBatch) -> tuple[np.ndarray, Sequences]:
    data, offsets = text_bytes(texts.column("text"))
    return data, Sequences(split_words(data, offsets, fold_case=False))


def each_slice(docs: DataFrame, find: Callable, schema: str) -> DataFrame:
    """Apply ``find`` to the word sequences and document ids of every slice of texts."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, "text"):
            yield pa.RecordBatch.from_pydict(find(slice_sequences(texts)[1], texts.column("doc_id")))

    return map_batches(docs.select("doc_id", "text"), run, schema)


def shared_seeds(docs: DataFrame) -> DataFrame:
    """(seed) of every seed that at least two documents have."""
    def find(sequences: Sequences, ids: pa.Array) -> dict:
        found = sequences.stretches()
        owner = sequences.words.text[found.first].astype(np.uint64)
        once = np.unique(mix(found.seed + owner * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
        seeds, documents = np.unique(found.seed[once], return_counts=True)
        return {"seed": seeds.view(np.int64), "documents": documents}

    return each_slice(docs, find, "seed long, documents long").groupBy("seed").agg(
        F.sum("documents").alias("documents")).where("documents > 1").select("seed")


def uneven_seeds(docs: DataFrame, shared: SharedModel) -> DataFrame:
    """(seed) of every shared seed whose stretches differ."""
    def find(sequences: Sequences, ids: pa.Array) -> dict:
        found = sequences.stretches()
        found = Stretches(*(column[shared.value.may_hold(found.seed)] for column in found))
        whole = sequences.hashes(found.first, found.last - found.first + PASSAGE_WORDS)
        _, once = np.unique(mix(found.seed) ^ whole, return_index=True)
        return {"seed": found.seed[once].view(np.int64), "whole": whole[once].view(np.int64)}

    return each_slice(docs, find, "seed long, whole long").groupBy("seed").agg(
        F.min("whole").alias("low"), F.max("whole").alias("high")).where("low <> high").select("seed")


def matchable(docs: DataFrame, shared: SharedModel, uneven: SharedModel, repeated: SharedModel | None = None) -> DataFrame:
    """(key, doc_id) of the word sequences to compare: whole stretches, or their passages where stretches differ."""
    def find(sequences: Sequences, ids: pa.Array) -> dict:
        found = sequences.stretches()
        found = Stretches(*(column[shared.value.may_hold(found.seed)] for column in found))
        apart = uneven.value.may_hold(found.seed)
        first, last = found.first[~apart], found.last[~apart]
        starts = gather_ranges(found.first[apart], (found.last - found.first + 1)[apart])
        keys = np.concatenate([sequences.hashes(first, last - first + PASSAGE_WORDS), sequences.hashes(starts, PASSAGE_WORDS)])
        owner = sequences.words.text[np.concatenate([first, starts])]
        if repeated is not None:
            left = repeated.value.may_hold(keys)
            keys, owner = keys[left], owner[left]
        once = np.unique(mix(keys + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
        return {"key": keys[once].view(np.int64), "doc_id": ids.take(pa.array(owner[once]))}

    return each_slice(docs, find, "key long, doc_id long")


def earlier_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, keys): hashes of each document's word sequences that a document with a smaller id has too."""
    context = docs.sparkSession.sparkContext

    def share(rows: DataFrame, column: str) -> SharedModel:
        return SharedModel(context, hash_filter(rows, column))

    shared = share(shared_seeds(docs), "seed")
    uneven = share(uneven_seeds(docs, shared), "seed")
    first = cut_lineage(matchable(docs, shared, uneven).groupBy("key").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("key", "first"))
    found = matchable(docs, shared, uneven, share(first, "key")).join(first, "key").where("first < doc_id")
    return found.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def covered_words(sequences: Sequences, keys: pa.ListArray) -> np.ndarray:
    """Whether each word lies in a passage among the keys of its text."""
    text, found = sequences.words.text, sequences.stretches()
    counts = pc.fill_null(pc.list_value_length(keys), 0).to_numpy(zero_copy_only=False)
    mark = np.uint64(0x9E3779B97F4A7C15)
    known = distinct(mix(pc.list_flatten(keys).to_numpy(zero_copy_only=False).view(np.uint64)
                         + np.repeat(np.arange(len(counts)), counts).astype(np.uint64) * mark))

    def hit(first: np.ndarray, count: np.ndarray | int) -> np.ndarray:
        return np.isin(mix(sequences.hashes(first, count) + text[first].astype(np.uint64) * mark), known)

    starts = gather_ranges(found.first, found.last - found.first + 1)
    size = found.last - found.first + PASSAGE_WORDS
    whole, single = hit(found.first, size), hit(starts, PASSAGE_WORDS)
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, np.concatenate([found.first[whole], starts[single]]), 1)
    np.add.at(edges, np.concatenate([(found.first + size)[whole], starts[single] + PASSAGE_WORDS]), -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of each row of (doc_id, text).

    Words are runs of anything but ASCII white space.  Every word goes that lies
    in ``PASSAGE_WORDS`` consecutive words which a document with a smaller id
    has too; the rest is joined by single spaces.  Texts are compared as they
    came, whatever is removed from others.  Repeats within one document stay, as
    do rows that repeat a doc_id.  Null and shorter texts lose nothing.
    """
    docs = docs.select("doc_id", "text")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, "text"):
            data, sequences = slice_sequences(texts)
            words, gone = sequences.words, covered_words(sequences, texts.column("keys"))
            sizes = (words.last - words.first + 2)[~gone]
            ends = np.cumsum(sizes)
            letters = np.append(data, np.uint8(0x20))[gather_ranges(words.first[~gone], sizes)]
            letters[ends - 1] = 0x20
            total, removed = (np.bincount(text, minlength=len(texts)) for text in (words.text, words.text[gone]))
            stops = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(total - removed)])]
            kept = [letters[start:stop].tobytes()[:-1].decode() for start, stop in zip(stops[:-1], stops[1:])]
            yield pa.RecordBatch.from_pydict({"doc_id": texts.column("doc_id"), "n_words": total, "n_removed": removed,
                                              "kept_text": pa.array(kept, pa.string())})

    return map_batches(docs.join(earlier_passages(docs), "doc_id", "left"), cut,
                       "doc_id long, n_words long, n_removed long, kept_text string")


def remove_repeats_job(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones, as a digest."""
    left = remove_repeats(read_table(spark, base, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
