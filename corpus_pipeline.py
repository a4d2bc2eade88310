"""Prepare a document collection for training: identify, de-duplicate, clean, tokenize.

Each stage takes (spark, docs, folder of tables) and returns the documents it
keeps, with the columns they came with; the last one returns their tokens.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.byte_bpe import tokenize_documents
from rillflow.llm.decontamination import find_leaks
from rillflow.llm.jaccard_join import keep_one_of_each_group
from rillflow.llm.language_id import UNKNOWN, identify_languages, learn_languages
from rillflow.llm.secret_scan import learn_secrets, mask_secrets
from rillflow.session import job_folder
from rillflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents whose language can't be told: null texts and those without a letter."""
    found = identify_languages(docs, learn_languages(docs))
    return found.where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return find_leaks(docs, read_table(spark, base, "benchmark")).where(F.size("leaks") == 0).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace credentials in the texts, keeping every document."""
    return mask_secrets(docs, learn_secrets(docs)).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document, with a digest of the text they decode to."""
    return tokenize_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_distinct_texts),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", hide_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written to shared storage and read again."""
    docs, folder = read_table(spark, base, "documents"), job_folder(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
