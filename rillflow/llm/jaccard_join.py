"""Exact similarity join of texts by the Jaccard similarity of their word n-grams.

Two sets as similar as asked must share an element among the first few of each,
whatever order all elements are put in.  Candidates come from the order in which
rare n-grams go first, so that phrases many texts repeat hardly ever count;
they must also agree under further orders before the sets themselves are
compared.

Texts with equal sets are one class.  Groups of near copies never turn into all
of their pairs: each class is first compared with the most central one of those that share
an n-gram with it, and only what these links leave apart is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.components import connected_components
from rillflow.llm.text_arrays import map_batches, mix, split_words, text_bytes, text_slices, word_shingles
from rillflow.session import cut_lineage
from rillflow.sources.tables import read_table
from rillflow.workers import ship_by_value

ship_by_value(__name__)

NGRAM_WORDS = 5
MIN_PERCENT = 75
FURTHER_ORDERS = 2
PROBED_PART = 0.4
BROADCAST_IDS = 1_000_000


def set_key(shingles: np.ndarray) -> int:
    """One 64-bit key for equal sets."""
    return int(mix(mix(shingles * np.uint64(0xD6E8FEB86659FD93)).sum(dtype=np.uint64, keepdims=True)
                   + np.uint64(len(shingles))).view(np.int64)[0])


def shingle_sets(docs: DataFrame, part: float = 0.0) -> DataFrame:
    """(doc_id, set_key, n, shingles) of each text: its set's key, its size and some of its n-grams.

    ``part`` of all possible n-grams are listed, chosen by hash and so the same for every text.
    """
    limit = np.uint64(min(int(part * 2.0 ** 64), 2 ** 64 - 1))

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, "text"):
            data, offsets = text_bytes(texts.column("text"))
            sets = word_shingles(split_words(data, offsets), len(texts), NGRAM_WORDS)
            # Sets are sorted, so the chosen n-grams come first.
            chosen = [s[:np.searchsorted(s, limit, "right")] if part else s[:0] for s in sets]
            ends = np.concatenate([[0], np.cumsum([len(s) for s in chosen])]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": texts.column("doc_id"), "set_key": pa.array([set_key(s) for s in sets], pa.int64()),
                "n": pa.array([len(s) for s in sets], pa.int64()),
                "shingles": pa.ListArray.from_arrays(ends, np.concatenate(chosen).view(np.int64))})

    return map_batches(docs.select("doc_id", "text"), build, "doc_id long, set_key long, n long, shingles array<long>")


def broadcast_ids(ids: DataFrame) -> DataFrame:
    """Spare the texts a shuffle if the ids to join them with are few; more are joined by shuffle."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def least_overlap(size: Column) -> Column:
    """Elements that a set of this size shares with any set similar enough."""
    return F.ceil(size * MIN_PERCENT / 100)


def worth_comparing(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """One doc_id for each set that may have a partner, told by a part of all n-grams.

    A set has no partner if more of its n-grams are found nowhere else than it
    could do without.  Most texts show that many in ``PROBED_PART`` of all
    n-grams already, and drop out before anything else is moved.
    """
    probed = shingle_sets(docs, PROBED_PART).select("set_key", F.explode("shingles").alias("shingle"))
    alone = probed.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("set_key").alias("set_key")).where("texts = 1")
    alone = alone.groupBy("set_key").agg(F.count("*").alias("alone"))
    sets = classes.where("n > 0").groupBy("set_key").agg(F.min("n").alias("n"), F.min("doc_id").alias("doc_id"))
    spare = F.col("n") - least_overlap(F.col("n"))
    return sets.join(alone, "set_key", "left").where(F.coalesce("alone", F.lit(0)) <= spare).select("doc_id")


def linkable_sets(docs: DataFrame) -> DataFrame:
    """Sets that may have a partner: (set_key, n, shared, prefix, further).

    ``shared`` holds the n-grams that other sets have too; the rest can't be
    part of an overlap, and stand first in every order.  ``prefix`` is what
    remains of the set's first n-grams, rare ones first, and ``further`` the
    same under other orders.
    """
    every = shingle_sets(docs, 1.0).select("set_key", "n", F.explode("shingles").alias("shingle"))
    of_shingle = Window.partitionBy("shingle")
    previous = F.lag("set_key").over(of_shingle.orderBy("set_key"))
    shared = (every.withColumn("previous", previous).where("previous is null or previous <> set_key")
              .withColumn("frequency", F.count("*").over(of_shingle)).where("frequency > 1"))
    sets = shared.groupBy("set_key").agg(
        F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("frequency", "shingle"))).alias("ordered"))
    spare = F.size("ordered") - least_overlap(F.col("n")) + 1

    def first_by(order: int) -> Column:
        placed = F.transform("ordered", lambda s: F.struct(
            F.xxhash64(s["shingle"], F.lit(order)).alias("place"), s["shingle"].alias("shingle")))
        return F.transform(F.slice(F.array_sort(placed), 1, spare.cast("int")), lambda s: s["shingle"])

    shingles = F.transform("ordered", lambda s: s["shingle"])
    return sets.where(spare > 0).select("set_key", "n", shingles.alias("shared"),
                                        F.slice(shingles, 1, spare.cast("int")).alias("prefix"), F.array(*map(first_by, range(FURTHER_ORDERS))).alias("further"))


def may_overlap(rest_a: Column, rest_b: Column, n_a: Column, n_b: Column) -> Column:
    """Whether two sets can be similar enough if nothing before this n-gram is common to both.

    ``rest`` counts a set's shared n-grams from this one on.  Similar sets pass
    at the first n-gram they have in common.
    """
    return F.least(rest_a, rest_b) * (100 + MIN_PERCENT) >= (n_a + n_b) * MIN_PERCENT


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the candidate pairs (a, b) that also agree under all further orders and are similar."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_key").alias(name), F.col("n").alias(f"n_{name}"),
                           F.col("shared").alias(f"shared_{name}"), F.col("further").alias(f"further_{name}"))

    both = pairs.join(side("a"), "a").join(side("b"), "b")
    for k in range(FURTHER_ORDERS):
        both = both.where(F.arrays_overlap(F.col("further_a")[k], F.col("further_b")[k]))
    common = F.size(F.array_intersect("shared_a", "shared_b"))
    return both.where(common * 100 >= (F.col("n_a") + F.col("n_b") - common) * MIN_PERCENT).select("a", "b")


def set_components(sets: DataFrame) -> DataFrame:
    """(node, component) of all sets that have a link."""
    postings = sets.select("set_key", "n", F.size("shared").alias("size"), F.posexplode("prefix").alias("at", "shingle"))
    postings = postings.select("set_key", "n", "shingle", (F.col("size") - F.col("at")).alias("rest"),
                               (1 - F.col("size") / F.col("n")).alias("own"))
    central = Window.partitionBy("shingle").orderBy("own", "n", "set_key")
    near = postings.withColumn("centre", F.first(F.struct("set_key", "n", "rest")).over(central)).where(
        (F.col("centre.set_key") != F.col("set_key"))
        & may_overlap(F.col("rest"), F.col("centre.rest"), F.col("n"), F.col("centre.n")))
    links = cut_lineage(verified(near.select(F.col("set_key").alias("a"), F.col("centre.set_key").alias("b")).distinct(), sets))
    joined = connected_components(links)

    placed = postings.join(joined.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    of_shingle = Window.partitionBy("shingle")
    apart = placed.withColumns({"low": F.min("component").over(of_shingle), "high": F.max("component").over(of_shingle)}
                               ).where("low <> high").select("set_key", "n", "shingle", "rest", "component")
    x, y = apart.alias("x"), apart.alias("y")
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") < F.col("y.component"))
                   & may_overlap(F.col("x.rest"), F.col("y.rest"), F.col("x.n"), F.col("y.n"))).select(
        F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b")).distinct()
    return connected_components(joined.toDF("a", "b").union(verified(pairs, sets)))


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row of (doc_id, text).

    Words are runs of anything but ASCII white space, without regard to A-Z
    case.  A text's set holds its distinct runs of ``NGRAM_WORDS`` words, or its
    whole word sequence if it has fewer.  Texts whose sets overlap in
    ``MIN_PERCENT`` of their union are linked, and ``component_id`` is the least
    doc_id that links lead to.  Null texts and texts without words have no
    n-grams and no links.
    """
    docs = docs.select("doc_id", "text")
    classes = cut_lineage(shingle_sets(docs).select("doc_id", "set_key", "n"))
    chosen = cut_lineage(worth_comparing(docs, classes))
    roots = set_components(cut_lineage(linkable_sets(docs.join(broadcast_ids(chosen), "doc_id", "left_semi"))))
    placed = classes.where("n > 0").join(roots.select(F.col("node").alias("set_key"), "component"), "set_key", "left").select(
        "doc_id", "n", F.coalesce("component", "set_key").alias("component"))
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "component").select("doc_id", F.col("n").alias("n_shingles"), "component_id").union(
        classes.where("n = 0").select("doc_id", "n", "doc_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the least doc_id of each group of near copies, all columns included.

    Documents without words stay.  Rows that share a doc_id stay or go together.
    """
    groups = similar_documents(docs)
    dropped = cut_lineage(groups.where("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(broadcast_ids(dropped), "doc_id", "left_anti").select(*docs.columns)


def similar_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Every document's n-gram count and its group of near copies."""
    return similar_documents(read_table(spark, base, "documents"))
