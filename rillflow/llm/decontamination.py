"""Find benchmark passages in training texts, even with some words replaced.

A spaced seed is a fixed mask over consecutive words that skips some of them, so
a replaced word at a skipped place does not change the seed's hash.  Hashes of
the benchmark under several masks are looked up for every word position of every
text.  Around each hit, text and passage are then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rillflow.llm.shared_model import SharedModel
from rillflow.llm.text_arrays import (Words, gather_ranges, map_batches, mix, split_words, text_bytes, text_slices,
                                      with_fields)
from rillflow.sources.tables import read_table
from rillflow.workers import ship_by_value

ship_by_value(__name__)

OVERLAP_WORDS = 13
MIN_SAME = 0.8
#: Words that count under each mask, for passages of each length; the last entry also serves longer ones.
#: Whichever words ``MIN_SAME`` allows to be replaced, one of the masks fits between them.
MASKS = {1: ["1"], 2: ["11"], 3: ["111"], 4: ["1111"],
         5: ["111", "11011"], 6: ["1111", "110011"], 7: ["1111", "1110111"], 8: ["11111", "11100111"],
         9: ["111111", "111000111"], 10: ["11111", "111011", "11010011"], 11: ["1101011", "1110011"],
         12: ["111111", "11101011", "101100111"], OVERLAP_WORDS: ["11101011", "11001111"]}
BLOCK_WORDS = 2_000_000
SEPARATORS = [b for b in range(128) if not chr(b).isalnum()]

LEAKS = "array<struct<item_id:long,start_word:int,words:int,same_words:int>>"


def passage_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of letters and digits; in scripts without spaces, each character."""
    return split_words(data, offsets, SEPARATORS, unspaced=True)


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words that the mask keeps, for every position where it fits."""
    count = max(0, len(hashes) - len(mask) + 1)
    out = np.full(count, int(mask, 2), np.uint64)
    for k, kept in enumerate(mask):
        if kept == "1":
            out = (out ^ hashes[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
    return mix(out)


class Passages:
    """A block of benchmark passages: their words, and the positions of their seeds."""

    def __init__(self, item_ids: list[int], texts: list[str]):
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        words = passage_words(data, offsets)
        self.item_ids = np.array(item_ids, np.int64)
        self.hashes, self.item = words.hash, words.text
        sizes = np.bincount(words.text, minlength=len(texts))
        self.stops = np.cumsum(sizes)
        self.starts = self.stops - sizes
        spans = np.minimum(sizes, OVERLAP_WORDS)
        self.seeds = []
        for mask in sorted({mask for size in set(spans.tolist()) - {0} for mask in MASKS[size]}):
            found = seeds(self.hashes, mask)
            inside = self.item[:len(found)] == self.item[len(mask) - 1:]
            served = np.isin(spans, [size for size in MASKS if mask in MASKS[size]])
            places = np.flatnonzero(inside & served[self.item[:len(found)]])
            order = np.argsort(found[places], kind="stable")
            found, places = found[places][order], places[order]
            maybe = np.zeros(1 << min(max(16, (64 * len(found)).bit_length()), 27), bool)
            maybe[found & np.uint64(len(maybe) - 1)] = True
            self.seeds.append((mask, found, places, maybe))

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of word positions, in the texts and in the passages, that share a seed."""
        here, there = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for mask, found, places, maybe in self.seeds:
            own = seeds(hashes, mask)
            at = np.flatnonzero(maybe[own & np.uint64(len(maybe) - 1)])
            left, right = np.searchsorted(found, own[at]), np.searchsorted(found, own[at], "right")
            here.append(np.repeat(at, right - left))
            there.append(places[gather_ranges(left, right - left)])
        return np.concatenate(here), np.concatenate(there)

    def leaks(self, hashes: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, first word in the text, words, equal words) of each passage found.

        Around a hit, the passage is laid over the text and the best stretch of
        ``OVERLAP_WORDS`` words, or of the whole passage if it is shorter, must
        agree in ``MIN_SAME`` of them.
        """
        here, there = self.hits(hashes)
        item = self.item[there]
        lines = np.unique(np.stack([here - there, item, text[here]]), axis=1).T if len(here) else []
        bounds = np.searchsorted(text, np.arange(text[-1] + 2)) if len(text) else None
        for shift, item, owner in lines:
            first = max(self.starts[item], bounds[owner] - shift)
            last = min(self.stops[item], bounds[owner + 1] - shift)
            span = min(OVERLAP_WORDS, self.stops[item] - self.starts[item])
            if last - first < span:
                continue
            same = np.concatenate([[0], np.cumsum(self.hashes[first:last] == hashes[first + shift:last + shift])])
            good = np.flatnonzero(same[span:] - same[:-span] >= MIN_SAME * span)
            if len(good):
                start, stop = good[0], good[-1] + span
                yield (owner, self.item_ids[item], first + shift + start - bounds[owner], stop - start,
                       same[stop] - same[start])


def passage_blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The benchmark in blocks of bounded size; rows with null texts are left out."""
    ids, texts, words = [], [], 0
    for row in benchmark.select("item_id", "text").where("item_id is not null and text is not null").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        words += len(row["text"]) // 2 + 1
        if words >= BLOCK_WORDS:
            yield Passages(ids, texts)
            ids, texts, words = [], [], 0
    if ids:
        yield Passages(ids, texts)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Adds ``leaks``, the benchmark passages in each text, to the rows of ``docs``.

    Each has its item id, its first word in the text, the number of words from
    the first to the last matching stretch, and how many of them are equal.
    Words are runs of letters and digits without regard to A-Z case, and single
    characters in scripts without spaces.  Short passages are found too, so one
    of a common word is found wherever that word stands.  Null and empty texts
    have no leaks, and an empty benchmark none at all; an earlier column
    ``leaks`` is replaced.  A benchmark beyond ``BLOCK_WORDS`` words is compared
    block by block.
    """
    context = docs.sparkSession.sparkContext
    blocks = [SharedModel(context, block) for block in passage_blocks(benchmark)]
    docs = docs.drop("leaks")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start_word", pa.int32()), ("words", pa.int32()),
                                   ("same_words", pa.int32())]))
        for part in text_slices(batches, "text"):
            words = passage_words(*text_bytes(part.column("text")))
            rows = [[] for _ in range(len(part))]
            for block in blocks:
                for owner, item, start, count, same in block.value.leaks(words.hash, words.text):
                    rows[owner].append({"item_id": int(item), "start_word": int(start), "words": int(count),
                                        "same_words": int(same)})
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, kind)], [*part.schema.names, "leaks"])

    return map_batches(docs, compare, with_fields(docs, f"leaks {LEAKS}"))


def find_leaks_job(spark: SparkSession, base: str) -> DataFrame:
    """One row for each benchmark passage found in each document."""
    docs, benchmark = read_table(spark, base, "documents"), read_table(spark, base, "benchmark")
    return find_leaks(docs.select("doc_id", "text"), benchmark).selectExpr("doc_id", "inline(leaks)")
