"""Compare how often the sources of each language use its terms.

Only terms that enough documents of a language hold are compared.  They are
found by refining prefixes: documents are first counted for the first bytes of
their terms, and a term goes on to the next, longer prefix only if enough
documents share the one before.  Most misspellings, names and ids drop out at a
short prefix that stands for all of them, so they are never shuffled as terms.

Shares are whole numbers of billionths and every step is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.hash_filter import HashFilter, hash_filter
from rillflow.llm.shared_model import SharedModel
from rillflow.llm.text_arrays import (ByteHashes, Words, byte_codes, gather_ranges, map_batches, mix, split_words, text_bytes,
                                      text_slices)
from rillflow.session import cut_lineage
from rillflow.sources.tables import read_table
from rillflow.workers import ship_by_value

ship_by_value(__name__)

MIN_DOCUMENTS = 10
TOP_TERMS = 10
FIRST_PREFIX = 6
SCALE = 1_000_000_000
#: Terms are runs of ASCII letters and of characters beyond ASCII.
SEPARATORS = [*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
TERM_SLICE_BYTES = 4_000_000
#: Bits of a packed number that hold the text's place in its slice.
_TEXT_BITS = np.uint64(20)


def as_hashes(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def slice_terms(texts: pa.RecordBatch) -> tuple[np.ndarray, Words]:
    """UTF-8 bytes of the texts and their terms, hashed together with the language."""
    data, offsets = text_bytes(texts.column("text"))
    terms = split_words(data, offsets, SEPARATORS)
    return data, terms._replace(hash=mix(terms.hash ^ as_hashes(texts.column("language"))[terms.text]))


def prefix_keys(hashes: ByteHashes, terms: Words, texts: pa.RecordBatch, length: int) -> np.ndarray:
    """Hash of each term's first ``length`` bytes and its language, without the bits that a packed number needs."""
    last = np.minimum(terms.last, terms.first + (length - 1))
    return mix(hashes.of(terms.first, last) ^ as_hashes(texts.column("language"))[terms.text]) >> (_TEXT_BITS + np.uint64(1))


def runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])


def frequent_prefixes(docs: DataFrame, length: int, shorter: HashFilter | None) -> DataFrame:
    """(key, longer): prefixes in enough documents, and whether a term goes on after them.

    Terms whose prefix of half the length is not in ``shorter`` are left out.
    """
    known = SharedModel(docs.sparkSession.sparkContext, shorter)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = np.uint64(1)
        for texts in text_slices(batches, "text"):
            data, terms = slice_terms(texts)
            hashes = ByteHashes(data, byte_codes(fold_case=True))
            if known.value is not None:
                kept = known.value.may_hold(prefix_keys(hashes, terms, texts, length // 2))
                terms = Words(*(column[kept] for column in terms))
            # Sorted by prefix, then text, then whether the term goes on.
            packed = np.sort(prefix_keys(hashes, terms, texts, length) << (_TEXT_BITS + one)
                             | terms.text.astype(np.uint64) << one | (terms.last - terms.first >= length))
            keys = packed >> (_TEXT_BITS + one)
            starts = runs(keys)
            new = np.zeros(len(packed), np.int64)
            new[runs(packed >> one)] = 1
            yield pa.RecordBatch.from_pydict({
                "key": keys[starts].view(np.int64), "documents": np.add.reduceat(new, starts) if len(starts) else starts,
                "longer": (np.maximum.reduceat(packed & one, starts) if len(starts) else starts) == 1})

    counted = map_batches(docs.select("language", "text"), count, "key long, documents long, longer boolean")
    return counted.groupBy("key").agg(F.sum("documents").alias("documents"), F.max("longer").alias("longer")).where(
        F.col("documents") >= MIN_DOCUMENTS).select("key", "longer")


def refine_prefixes(docs: DataFrame) -> tuple[int, HashFilter]:
    """The prefix length at which no frequent prefix goes on, and the filter of the prefixes left there."""
    length, found = FIRST_PREFIX, None
    while True:
        level = cut_lineage(frequent_prefixes(docs, length, found))
        found = hash_filter(level, "key")
        if level.where("longer").isEmpty():
            return length, found
        length *= 2


def term_counts(docs: DataFrame) -> DataFrame:
    """(term, part, uses, usual_uses) of the terms that enough documents of their language hold.

    ``docs`` has text, language and part, the last two being hashes.  ``term`` is
    a hash of the language and of the term without regard to A-Z case, ``uses``
    counts it in one part and ``usual_uses`` in the whole language.
    """
    length, kept = refine_prefixes(docs)
    kept = SharedModel(docs.sparkSession.sparkContext, kept)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, "text", TERM_SLICE_BYTES):
            data, terms = slice_terms(texts)
            left = kept.value.may_hold(prefix_keys(ByteHashes(data, byte_codes(fold_case=True)), terms, texts, length))
            term, text, parts = terms.hash[left], terms.text[left], as_hashes(texts.column("part"))
            in_part = mix(term ^ parts[text])
            order = np.argsort(in_part)
            starts = runs(in_part[order])
            uses = np.diff(np.append(starts, len(order)))
            pairs = np.sort(np.repeat(np.arange(len(starts)), uses) << int(_TEXT_BITS) | text[order])
            documents = np.bincount(pairs[runs(pairs)] >> int(_TEXT_BITS), minlength=len(starts))
            first = order[starts]
            yield pa.RecordBatch.from_pydict({"term": term[first].view(np.int64), "part": parts[text[first]].view(np.int64),
                                              "uses": uses, "documents": documents})

    found = map_batches(docs, count, "term long, part long, uses long, documents long")
    counts = cut_lineage(found.groupBy("term", "part").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents")))
    frequent = counts.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("uses").alias("usual_uses")).where(
        F.col("documents") >= MIN_DOCUMENTS)
    return counts.drop("documents").join(frequent.drop("documents"), "term")


def spell_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, item): the letters of the given term hashes, looked up in the texts."""
    wanted = SharedModel(docs.sparkSession.sparkContext, hash_filter(terms, "term"))

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lower = np.arange(256, dtype=np.uint8)
        lower[ord("A"):ord("Z") + 1] += 32
        for texts in text_slices(batches, "text"):
            data, found = slice_terms(texts)
            places = np.flatnonzero(wanted.value.may_hold(found.hash))
            hashes, once = np.unique(found.hash[places], return_index=True)
            first, last = found.first[places[once]], found.last[places[once]]
            ends = np.append(0, np.cumsum(last - first + 1)).astype(np.int32)
            letters = lower[data[gather_ranges(first, last - first + 1)]]
            yield pa.RecordBatch.from_pydict({"term": hashes.view(np.int64), "item": pa.StringArray.from_buffers(
                len(hashes), pa.py_buffer(ends), pa.py_buffer(letters))})

    return map_batches(docs, spell, "term long, item string").join(terms.distinct(), "term", "left_semi").distinct()


def whole_part(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def share(count: Column, total: Column) -> Column:
    """Smoothed share of a term in billionths, at least 1; ``total`` is the smoothed total of its group."""
    return 1 + whole_part((count + 2).cast("decimal(18,0)") * F.lit(SCALE).cast("decimal(10,0)"), total.cast("decimal(19,0)"))


def difference(p: Column, q: Column) -> Column:
    """Squared difference of two shares over their sum, rounded down."""
    return whole_part((p - q) * (p - q), p + q)


def part_sizes(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """One row for each source of each language that occurs, with or without terms.

    Columns: part, lang, source, ``vocabulary``, the number of terms compared in
    the language, ``held``, how many of them the source has, ``total`` and
    ``usual_total``, the smoothed number of uses of all terms in the source and
    in the language, and ``zero``, the share of a term that the source lacks.
    Totals are null where the language has no terms.
    """
    parts = docs.groupBy("part", "lang", "source").agg(F.lit(1).alias("one")).drop("one")
    terms = counts.groupBy("term").agg(F.min("part").alias("part"), F.sum("uses").alias("usual_uses")).groupBy("part").agg(
        F.count("*").alias("vocabulary"), F.sum("usual_uses").alias("usual_uses"))
    languages = terms.join(parts, "part").groupBy("lang").agg(
        F.sum("vocabulary").alias("vocabulary"), F.sum("usual_uses").alias("usual_uses"))
    own = counts.groupBy("part").agg(F.sum("uses").alias("uses"), F.count("*").alias("held"))
    sizes = parts.join(languages, "lang", "left").join(own, "part", "left").na.fill(0, ["vocabulary", "uses", "held"])
    total, usual = (F.when(F.col("vocabulary") > 0, F.col(uses) + 2 * F.col("vocabulary")) for uses in ("uses", "usual_uses"))
    return sizes.select("part", "lang", "source", "vocabulary", "held", total.alias("total"), usual.alias("usual_total"),
                        share(F.lit(0).cast("long"), total).alias("zero"))


def source_distances(shares: DataFrame, sizes: DataFrame) -> DataFrame:
    """(part, other, value): the summed difference of each two sources of a language.

    The sum runs over all terms of the language, but only terms that a source
    has are touched: those it lacks all have the same share, so they are
    counted, and terms it uses equally often are taken together.
    """
    other = sizes.select("lang", F.col("part").alias("other"), F.col("zero").alias("other_zero"), F.col("held").alias("other_held"))
    pairs = sizes.select("lang", "part", "zero", "held", "vocabulary").join(other, "lang").where("part <> other")
    alike = shares.groupBy("part", "share").agg(F.count("*").alias("terms"))
    alone = alike.join(pairs.select("part", "other", "other_zero"), "part").groupBy("part", "other").agg(
        F.sum(F.col("terms") * difference(F.col("share"), F.col("other_zero"))).alias("alone"))
    mirrored = alone.select(F.col("other").alias("part"), F.col("part").alias("other"), F.col("alone").alias("other_alone"))
    mine = shares.select("term", "part", "zero", "share")
    theirs = shares.select("term", F.col("part").alias("other"), F.col("zero").alias("other_zero"), F.col("share").alias("other_share"))
    shared = mine.join(theirs, "term").where("part < other").groupBy("part", "other").agg(
        F.count("*").alias("both"), F.sum(
            difference(F.col("share"), F.col("other_share")) - difference(F.col("share"), F.col("other_zero"))
            - difference(F.col("zero"), F.col("other_share"))).alias("together"))
    pairs = pairs.where("part < other")
    for known in (alone, mirrored, shared):
        pairs = pairs.join(known, ["part", "other"], "left")
    pairs = pairs.na.fill(0, ["alone", "other_alone", "together", "both"])
    neither = F.col("vocabulary") - F.col("held") - F.col("other_held") + F.col("both")
    value = F.col("alone") + F.col("other_alone") + F.col("together") + neither * F.coalesce(
        difference(F.col("zero"), F.col("other_zero")), F.lit(0))
    pairs = cut_lineage(pairs.select("part", "other", value.alias("value")))
    return pairs.union(pairs.select("other", "part", "value"))


def telling_terms(shares: DataFrame) -> DataFrame:
    """(part, term, value) of the ``TOP_TERMS`` terms, and all that tie with the last, that a source uses more than its language."""
    ranked = Window.partitionBy("part").orderBy(F.desc("value"))
    return shares.where("share > usual").select("part", "term", difference(F.col("share"), F.col("usual")).alias("value")).withColumn(
        "rank", F.rank().over(ranked)).where(F.col("rank") <= TOP_TERMS).drop("rank")


def compare_sources(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank) from the lang, source and text of ``docs``.

    Part ``pair`` ranks the other sources of the same language by how much
    their terms differ, part ``term`` the ``TOP_TERMS`` terms that set a source
    apart from its language.  Null columns count as empty; a source without
    terms is compared as one that uses none, an empty table gives no rows, and
    repeated rows count each time.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    parts = docs.select("lang", "source", F.xxhash64("lang", "source").alias("part"))
    texts = docs.select("text", F.xxhash64("lang").alias("language"), F.xxhash64("lang", "source").alias("part"))
    counts = cut_lineage(term_counts(texts))
    sizes = cut_lineage(part_sizes(parts, counts))
    shares = cut_lineage(counts.join(sizes, "part").select(
        "term", "part", "zero", share(F.col("uses"), F.col("total")).alias("share"),
        share(F.col("usual_uses"), F.col("usual_total")).alias("usual")))
    names = sizes.select("part", "lang", "source")
    pairs = source_distances(shares, sizes).join(names.select(F.col("part").alias("other"), F.col("source").alias("item")), "other")
    terms = cut_lineage(telling_terms(shares))
    terms = terms.join(spell_terms(texts, terms.select("term")), "term")
    ranked = Window.partitionBy("part").orderBy(F.desc("value"), "item")
    found = [rows.withColumn("rank", F.row_number().over(ranked)).where(limit).join(names, "part").select(
        "lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
        for name, rows, limit in (("pair", pairs, F.lit(True)), ("term", terms, F.col("rank") <= TOP_TERMS))]
    return found[0].union(found[1])


def compare_sources_job(spark: SparkSession, base: str) -> DataFrame:
    """How the sources of each language differ, over the whole document table."""
    return compare_sources(read_table(spark, base, "documents"))
