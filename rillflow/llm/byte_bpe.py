"""Byte-level BPE encoding and decoding with a given vocabulary, in padded matrices.

A text is cut by the tokenizer's split pattern.  The distinct pieces of a few
megabytes of text are sorted into length buckets and merged together: in each
round every piece merges its leftmost pair of least rank, pieces that are done
leave the matrix, and the others close up.  Further occurrences of the same
pair in the same piece merge in the same round, as no later merge can have a
lower rank than the pair it grew from; a piece of any length therefore needs
only as many rounds as it uses different merges.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from rillflow.llm.shared_model import SharedModel
from rillflow.llm.text_arrays import gather_ranges, map_batches, mix, range_hashes, text_bytes, text_slices
from rillflow.sources.tables import read_table
from rillflow.workers import ship_by_value

ship_by_value(__name__)

#: The split pattern that belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE, LETTER, NUMBER, OTHER = range(4)
NO_MERGE = np.int32(2**31 - 1)
BATCH_BYTES = 1_500_000
MATRIX_CELLS = 500_000
DECODED_ROWS = 500


def character_classes() -> np.ndarray:
    """Class of each code point, as the split pattern tells them apart."""
    classes = np.full(0x110000, OTHER, np.uint8)
    # The code points between these blocks are no characters.
    for first, after in ((0, 0xD800), (0xE000, 0x110000)):
        text = np.arange(first, after, dtype="<u4").tobytes().decode("utf-32-le")
        for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
            for match in regex.finditer(pattern, text):
                classes[first + match.start():first + match.end()] = kind
    return classes


class Vocabulary:
    """Token bytes by id, and an open-addressing table from pairs of ids to merged ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.classes = character_classes()
        self.size = max(ranks.values()) + 1
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = (number for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks
                 for number in (ranks[t[:k]], ranks[t[k:]], r))
        left, right, merged = np.fromiter(pairs, np.uint64).reshape(-1, 3).T
        self._store(left * np.uint64(self.size) + right, merged.astype(np.int32))

    def _store(self, keys: np.ndarray, values: np.ndarray) -> None:
        bits = max(4, int(len(keys) * 4).bit_length())
        self.mask = np.uint64((1 << bits) - 1)
        self.keys = np.full(1 << bits, np.iinfo(np.uint64).max, np.uint64)
        self.values = np.full(1 << bits, NO_MERGE, np.int32)
        slots, self.probes = mix(keys) & self.mask, 0
        while len(keys):
            self.probes += 1
            free = self.keys[slots] == np.iinfo(np.uint64).max
            _, chosen = np.unique(np.where(free, slots, np.uint64(2**63)), return_index=True)
            chosen = chosen[free[chosen]]
            self.keys[slots[chosen]], self.values[slots[chosen]] = keys[chosen], values[chosen]
            rest = np.ones(len(keys), bool)
            rest[chosen] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + np.uint64(1)) & self.mask

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id that each pair merges into, which is also its rank, or ``NO_MERGE``."""
        keys = left.astype(np.uint64) * np.uint64(self.size) + right.astype(np.uint64)
        slots = mix(keys) & self.mask
        stored = self.keys[slots]
        out = np.where(stored == keys, self.values[slots], NO_MERGE)
        open_ = np.flatnonzero((stored != keys) & (stored != np.iinfo(np.uint64).max))
        for _ in range(1, self.probes):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + np.uint64(1)) & self.mask
            stored = self.keys[slots[open_]]
            hit = stored == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (stored != np.iinfo(np.uint64).max)]
        return out


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)})


def merge_bucket(tokens: np.ndarray, lengths: np.ndarray,
                 vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merge all rows of a padded matrix of ids to the end; returns ids and lengths."""
    tokens, lengths = tokens.copy(), lengths.copy()
    active, work, left = np.arange(len(tokens)), tokens, lengths
    while len(active) and work.shape[1] > 1:
        columns = np.arange(work.shape[1] - 1)
        valid = columns < left[:, None] - 1
        ranks = np.full(valid.shape, NO_MERGE, np.int32)
        ranks[valid] = vocabulary.merged(work[:, :-1][valid], work[:, 1:][valid])
        least = ranks.min(1)
        going = least < NO_MERGE
        if not going.all():
            done = active[~going]
            tokens[done, :work.shape[1]], lengths[done] = work[~going], left[~going]
            active, work, left = active[going], work[going], left[going]
            ranks, least = ranks[going], least[going]
            if not len(active):
                break
        merge = ranks == least[:, None]
        # Of overlapping occurrences, as in "aaa", the leftmost of each two merges.
        if (merge[:, 1:] & merge[:, :-1]).any():
            run = np.maximum.accumulate(np.where(merge, -1, columns), 1)
            merge &= (columns - run) % 2 == 1
        rows, at = np.nonzero(merge)
        work[rows, at] = least[rows]
        keep = np.arange(work.shape[1]) < left[:, None]
        keep[rows, at + 1] = False
        left = keep.sum(1)
        closed = np.zeros((len(work), left.max()), np.int32)
        closed[np.arange(closed.shape[1]) < left[:, None]] = work[keep]
        work = closed
    if len(active):
        tokens[active, :work.shape[1]], lengths[active] = work, left
    return tokens, lengths


def split_pieces(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """First bytes of all matches of ``SPLIT_PATTERN`` in texts that lie end to end.

    Matches cover a text without gaps.  They are runs of one character class,
    except that a run of white space before other characters gives up its last
    character, which joins what follows if it is a blank, and that an
    apostrophe takes the letters of an English contraction with it.
    """
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    n = len(chars)
    at = np.ones(n + 1, np.int64)
    at[1:] += (chars > 0x7F).astype(np.int64) + (chars > 0x7FF) + (chars > 0xFFFF)
    at[0] = 0
    at = np.cumsum(at)
    border = np.zeros(n + 2, bool)
    border[np.searchsorted(at, offsets)] = True
    border[n:] = True
    kind = classes[chars]
    begins = np.ones(n + 3, bool)
    begins[1:n] = (kind[1:] != kind[:-1]) | border[1:n]
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~border[1:n])
    begins[last] = True
    begins[last + 1] = chars[last] != ord(" ")
    quote = np.flatnonzero((chars[:-1] == ord("'")) & (kind[1:] == LETTER) & ~border[1:n] & begins[:n - 1])
    one = chars[quote + 1]
    two = np.where(border[quote + 2], 0, chars[np.minimum(quote + 2, n - 1)])
    taken = np.isin(one, [ord(c) for c in "stmd"]).astype(np.int64)
    for first, second in ("re", "ve", "ll"):
        taken[(one == ord(first)) & (two == ord(second))] = 2
    quote, taken = quote[taken > 0], taken[taken > 0]
    begins[quote + 1] = False
    begins[quote + 1 + taken] = True
    return at[:n][begins[:n]]


def merge_pieces(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                 vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all pieces in one array, with each piece's start and count."""
    order = np.argsort(sizes, kind="stable")
    sizes, starts = sizes[order], starts[order]
    counts, first, found = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64), []
    at = filled = 0
    while at < len(order):
        width = int(sizes[at]) + int(sizes[at]) // 4
        stop = min(int(np.searchsorted(sizes, width, "right")), at + max(1, MATRIX_CELLS // width))
        matrix = np.zeros((stop - at, int(sizes[stop - 1])), np.int32)
        inside = np.arange(matrix.shape[1]) < sizes[at:stop, None]
        matrix[inside] = vocabulary.of_byte[data[gather_ranges(starts[at:stop], sizes[at:stop])]]
        matrix, lengths = merge_bucket(matrix, sizes[at:stop], vocabulary)
        found.append(matrix[np.arange(matrix.shape[1]) < lengths[:, None]])
        counts[order[at:stop]] = lengths
        first[order[at:stop]] = filled + np.cumsum(lengths) - lengths
        filled += int(lengths.sum())
        at = stop
    return np.concatenate(found), first, counts


def encode_texts(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of texts that lie end to end, and the offset at which each text's ids start.

    Equal pieces, told by length and a 64-bit hash, are merged once.
    """
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    starts = split_pieces(data, offsets, vocabulary.classes)
    ends = np.append(starts[1:], len(data))
    hashes = range_hashes(data, starts, ends - 1) + (ends - starts).astype(np.uint64)
    codes, known = pd.factorize(hashes)
    sample = np.zeros(len(known), np.int64)
    sample[codes] = np.arange(len(codes))
    ids, first, counts = merge_pieces(data, starts[sample], (ends - starts)[sample], vocabulary)
    total = np.concatenate([[0], np.cumsum(counts[codes])])
    return ids[gather_ranges(first[codes], counts[codes])], total[np.searchsorted(starts, offsets)]


def decode_ids(ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all id sequences in one array, and the offset at which each one's start."""
    lengths = vocabulary.lengths[ids]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return vocabulary.bytes[gather_ranges(vocabulary.starts[ids], lengths)], ends[offsets]


def encode_batches(batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """(doc_id, token_ids) of each row of (doc_id, text)."""
    for part in text_slices(batches, "text", BATCH_BYTES):
        ids, offsets = encode_texts(*text_bytes(part.column("text")), vocabulary)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.ListArray.from_arrays(offsets.astype(np.int32), ids)], ["doc_id", "token_ids"])


def decode_batches(batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Adds ``decoded`` to each row of (doc_id, token_ids)."""
    for batch in batches:
        for start in range(0, len(batch), DECODED_ROWS):
            part = batch.slice(start, DECODED_ROWS)
            lists = part.column("token_ids")
            counts = pc.fill_null(lists.value_lengths(), 0).to_numpy(zero_copy_only=False)
            data, ends = decode_ids(lists.flatten().to_numpy(zero_copy_only=False),
                                    np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]), vocabulary)
            decoded = [data[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(decoded, pa.binary())],
                                             ["doc_id", "token_ids", "decoded"])


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, token_ids) of (doc_id, text): one row per row, repeated rows included.

    Null and empty texts give an empty list; an empty table gives no rows.
    The vocabulary is a fixed file of a few megabytes, read here and broadcast.
    """
    shared = SharedModel(docs.sparkSession.sparkContext, read_vocabulary(vocabulary_path))
    return map_batches(docs.select("doc_id", "text"), lambda batches: encode_batches(batches, shared.value), "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``token_ids`` stand for; null lists decode to nothing."""
    shared = SharedModel(encoded.sparkSession.sparkContext, read_vocabulary(vocabulary_path))
    return map_batches(encoded.select("doc_id", "token_ids"), lambda batches: decode_batches(batches, shared.value), "doc_id long, token_ids array<int>, decoded binary")


def tokenize_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, token_ids, n_tokens, ids_sha256, decoded_sha256) of each text, encoded and decoded again.

    The digests cover the ids as little-endian unsigned 32-bit integers and the
    decoded bytes.  Both directions run in one pass over the texts.
    """
    shared = SharedModel(docs.sparkSession.sparkContext, read_vocabulary(vocabulary_path))

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in decode_batches(encode_batches(batches, shared.value), shared.value):
            lists = part.column("token_ids")
            ids = [hashlib.sha256(row.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes()).hexdigest()
                   for row in lists]
            texts = [hashlib.sha256(row.as_buffer()).hexdigest() for row in part.column("decoded")]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), lists, lists.value_lengths().cast(pa.int64()), pa.array(ids, pa.string()),
                 pa.array(texts, pa.string())], ["doc_id", "token_ids", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_batches(docs.select("doc_id", "text"), tokenize, "doc_id long, token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string")


def tokenize_job(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, with digests of its ids and of the bytes they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return tokenize_documents(read_table(spark, base, "documents"), path).drop("token_ids")
