"""Texts of Arrow batches as flat numpy arrays: slicing, word splitting, hashing.

Operators that read every character of a corpus work on the UTF-8 bytes of
many texts at once.  A slice holds a few megabytes, so the memory of a task
does not depend on how many rows a batch has; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rillflow.workers import ship_by_value

ship_by_value(__name__)

SLICE_BYTES = 1_000_000
BATCH_ROWS = 1_000
SPACES = [0x20, *range(0x09, 0x0E)]
#: First code point of each block of scripts without spaces between words, and the one after its last:
#: Thai to Myanmar, Khmer, Tai scripts, ideographs and kana, and their further blocks.
UNSPACED = np.array([0x0E00, 0x10A0, 0x1780, 0x1800, 0x1950, 0x1A00, 0x1A20, 0x1AB0, 0x2E80, 0xA000,
                     0xA9E0, 0xAA00, 0xAA60, 0xAAE0, 0xF900, 0xFB00, 0xFF00, 0xFFA0, 0x1B000, 0x1B170, 0x20000, 0x40000])
_POWER_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


def text_slices(batches: Iterable[pa.RecordBatch], column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Zero-copy slices of the batches with about ``max_bytes`` of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_batches(rows: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """``mapInArrow`` in small batches, so that long texts don't add up in a task's memory."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 * SLICE_BYTES))
    return rows.mapInArrow(function, schema)


def with_fields(rows: DataFrame, ddl: str) -> StructType:
    """Schema of ``rows`` with more columns."""
    return StructType([*rows.schema.fields, *StructType.fromDDL(ddl).fields])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and the offset at which each text starts.

    Null texts count as empty.  The offsets have one more entry than the column.
    """
    column = pc.fill_null(column.cast(pa.string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    if count:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_CACHE: dict[str, np.ndarray] = {}


def position_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, kept between slices."""
    if len(_CACHE.get("up", ())) < count:
        inverse = np.uint64(pow(int(_POWER_BASE), -1, 1 << 64))
        size = max(count, SLICE_BYTES)
        _CACHE["up"], _CACHE["down"] = _powers(_POWER_BASE, size), _powers(inverse, size)
    return _CACHE["up"][:count], _CACHE["down"][:count]


def byte_codes(fold_case: bool = False) -> np.ndarray:
    """A fixed 64-bit code for each byte value; with ``fold_case`` A-Z share those of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _SHINGLE_BASE)
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


class ByteHashes:
    """64-bit hashes of any byte ranges of the same data."""

    def __init__(self, data: np.ndarray, codes: np.ndarray | None = None):
        up, self._down = position_powers(len(data))
        self._sums = np.cumsum((byte_codes() if codes is None else codes)[data] * up, dtype=np.uint64)

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the ranges ``first .. last``, both ends included."""
        before = np.where(first > 0, self._sums[first - 1], np.uint64(0))
        return mix((self._sums[last] - before) * self._down[first])


def range_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray,
                 codes: np.ndarray | None = None) -> np.ndarray:
    """64-bit hashes of the byte ranges ``first .. last``, both ends included."""
    return ByteHashes(data, codes).of(first, last)


class Words(NamedTuple):
    """Words of many texts, in order: text number, first and last byte, hash."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    hash: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, separators: Iterable[int] = SPACES,
                unspaced: bool = False, longest: int | None = None, fold_case: bool = True) -> Words:
    """Maximal runs of bytes that are not separators, hashed without regard to A-Z case if ``fold_case``.

    With ``unspaced``, each character of scripts without spaces is a word.  Words
    over ``longest`` bytes are cut between characters into words of that size at most.
    Works on a few megabytes at a time, as it needs many bytes of memory for each byte of text.
    """
    found, start = [Words(*[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64))], 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
        begin, end = offsets[start], offsets[stop]
        if end > begin:
            part = _slice_words(data[begin:end], offsets[start:stop + 1] - begin, separators, unspaced, longest,
                                byte_codes(fold_case))
            found.append(Words(part.text + start, part.first + begin, part.last + begin, part.hash))
        start = stop
    return Words(*map(np.concatenate, zip(*found)))


def unspaced_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each character of scripts without spaces in UTF-8 text, and the byte after it."""
    at = np.flatnonzero(data >= 0xE0)
    four = data[at] >= 0xF0
    codes = data[at].astype(np.int64) & np.where(four, 0x07, 0x0F)
    for k in (1, 2):
        codes = codes << 6 | data[at + k] & 0x3F
    codes[four] = codes[four] << 6 | data[at[four] + 3] & 0x3F
    own = np.searchsorted(UNSPACED, codes, "right") % 2 == 1
    return at[own], (at + 3 + four)[own]


def _cuts(data: np.ndarray, first: np.ndarray, last: np.ndarray, longest: int) -> np.ndarray:
    """Where to cut words over ``longest`` bytes; a cut moves back by up to 3 bytes to the start of a character."""
    long, step = last - first >= longest, longest - 3
    counts = (last - first)[long] // step
    cuts = np.repeat(first[long], counts) + step * gather_ranges(np.ones_like(counts), counts)
    for _ in range(3):
        cuts = cuts - (data[cuts] & 0xC0 == 0x80)
    return cuts


def _slice_words(data: np.ndarray, offsets: np.ndarray, separators: Iterable[int], unspaced: bool,
                 longest: int | None, codes: np.ndarray) -> Words:
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    if unspaced:
        for ends in unspaced_characters(data):
            border[ends] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | border[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | border[1:-1]
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    if longest:
        cuts = _cuts(data, first, last, longest)
        first, last = np.sort(np.append(first, cuts)), np.sort(np.append(last, cuts - 1))
    text = np.searchsorted(offsets, first, "right") - 1
    return Words(text, first, last, range_hashes(data, first, last, codes))


def word_shingles(words: Words, texts: int, size: int) -> list[np.ndarray]:
    """Each text's distinct hashes of ``size`` consecutive words, sorted.

    A text with fewer words gives one hash of its whole word sequence, a text
    without words none.
    """
    counts = np.bincount(words.text, minlength=texts)
    starts = np.concatenate([[0], np.cumsum(counts)])
    rolled = np.zeros(max(0, len(words.hash) - size + 1), np.uint64)
    factors = _powers(_SHINGLE_BASE, size + 1)[1:]
    for k in range(size):
        rolled += words.hash[k:k + len(rolled)] * factors[k]
    rolled = mix(rolled)
    out = []
    for i in range(texts):
        start, count = starts[i], counts[i]
        if count >= size:
            out.append(distinct(rolled[start:start + count - size + 1]))
        elif count:
            own = words.hash[start:start + count]
            out.append(mix((own * factors[:count]).sum(dtype=np.uint64, keepdims=True)
                           + np.uint64(count)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    return values[keep]


def gather_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of all ranges ``start .. start + length`` end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
