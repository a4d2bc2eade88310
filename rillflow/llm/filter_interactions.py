"""Show what each quality filter removes, in every order in which the filters can run.

Which filters a document fails doesn't depend on their order, so documents are
first counted by the set of filters they fail: 32 cells at most for each part of
the corpus.  A recursive query then extends sequences of filters by those not
yet used, and every level of it gives the figures of that step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.llm.text_arrays import map_batches, split_words, text_bytes, text_slices
from rillflow.session import cut_lineage
from rillflow.sources.tables import read_table
from rillflow.workers import ship_by_value

ship_by_value(__name__)

#: Bit of each filter: too short, repetitive, too many capitals, odd symbols, copy of an earlier text.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = b"#$%&*|"

#: Every sequence of different filters, for each set of failed filters that occurs.
SEQUENCES_SQL = """
WITH RECURSIVE filters AS (SELECT letter, bit FROM {filters}),
steps(filters_run, applied, bit, failed) AS (
    SELECT '', 0, 0, failed FROM {failures}
    UNION ALL
    SELECT filters_run || letter, applied | filters.bit, filters.bit, failed
    FROM steps JOIN filters ON applied & filters.bit = 0
)
SELECT filters_run, failed,
       failed & applied = 0 AS kept,
       failed & applied = bit AS removed,
       failed & bit <> 0 AND failed & applied <> bit AS redundant,
       failed = bit AS alone
FROM steps WHERE filters_run <> ''
"""


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, text_key, failed): the filters that each text fails by itself, as bits."""
    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, "text"):
            data, offsets = text_bytes(texts.column("text"))
            words = split_words(data, offsets, fold_case=False)

            def count(places: np.ndarray) -> np.ndarray:
                return np.diff(np.searchsorted(places, offsets))

            sizes = np.bincount(words.text, minlength=len(texts))
            order = np.lexsort((words.hash, words.text))
            text, word = words.text[order], words.hash[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (word[1:] != word[:-1])
            distinct = np.bincount(text[new], minlength=len(texts))
            capitals = count(np.flatnonzero((data >= ord("A")) & (data <= ord("Z"))))
            points = np.diff(offsets) - count(np.flatnonzero(data & 0xC0 == 0x80))
            symbols = count(np.flatnonzero(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))))
            failed = (FILTERS["A"] * (sizes < MIN_WORDS) + FILTERS["B"] * (100 * distinct < MIN_DISTINCT_PERCENT * sizes)
                      + FILTERS["C"] * (100 * capitals > MAX_CAPITAL_PERCENT * points) + FILTERS["D"] * (symbols > 0))
            yield pa.RecordBatch.from_arrays(
                [*(texts.column(c) for c in ("doc_id", "lang", "text_key")), pa.array(failed.astype(np.int32))],
                ["doc_id", "lang", "text_key", "failed"])

    lang, text = F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit(""))
    return map_batches(docs.select("doc_id", lang, F.md5(text).alias("text_key"), text.alias("text")), judge,
                       "doc_id long, lang string, text_key string, failed int")


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(lang, failed, documents, good, toxic): documents counted by the set of filters they fail."""
    judged = cut_lineage(failed_filters(docs))
    # Joined on the document as well, so that a text with many copies is spread over all tasks.
    first = judged.where("doc_id is not null").groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy("doc_id").agg((F.max("quality") == 1).cast("long").alias("good"), (F.max("toxic") == 1).cast("long").alias("toxic"))
    copied = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(first, ["doc_id", "text_key"], "left").join(known, "doc_id", "left").groupBy(
        "lang", (F.col("failed") + F.when(copied, FILTERS["E"]).otherwise(0)).alias("failed")).agg(
        F.count("*").alias("documents"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Figures of every step of every order of the filters, for each language.

    Columns: part, filter_order, step, kept, removed, redundant (failing this
    filter but removed earlier), unique_fails (failing no other filter),
    good_lost, toxic_lost and shapley, what the filter removes summed over all
    orders.  Null texts and languages count as empty.  If an id has several
    labels, the largest counts; rows that repeat a document's id and text are no
    copies of each other.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    cells = cut_lineage(failure_cells(docs.select("doc_id", "text", "lang"), labels))
    sequences = spark.sql(SEQUENCES_SQL, failures=cells.select("failed").distinct(),
                          filters=spark.createDataFrame(list(FILTERS.items()), "letter string, bit int"))

    def total(condition: str, column: str = "documents"):
        return F.sum(F.when(F.col(condition), F.col(column)).otherwise(0))

    steps = cut_lineage(sequences.join(cells, "failed").groupBy(F.col("lang").alias("part"), "filters_run").agg(
        total("kept").alias("kept"), total("removed").alias("removed"), total("redundant").alias("redundant"),
        total("alone").alias("unique_fails"), total("removed", "good").alias("good_lost"), total("removed", "toxic").alias("toxic_lost")))
    orders = steps.where(F.length("filters_run") == len(FILTERS)).select("part", F.col("filters_run").alias("filter_order"))
    orders = orders.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))).withColumn(
        "filters_run", F.substring("filter_order", F.lit(1), F.col("step")))
    of_filter = Window.partitionBy("part", F.substring("filters_run", -1, 1))
    return orders.join(steps, ["part", "filters_run"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(of_filter).alias("shapley"))


def audit_filters_job(spark: SparkSession, base: str) -> DataFrame:
    """What the quality filters do to the document table, in every order."""
    return audit_filters(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
