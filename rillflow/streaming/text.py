"""Streaming text jobs: running word counts over a folder of text files.

New files dropped into the folder are read as they appear (one record per
line); counts are kept in state across micro-batches and emitted in update
mode.  Lines carry no time, so jobs that need one stamp each line with its
ingest time when it is read and persist it with the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.text import tokenize
from rillflow.plans.text_feeds import words_of
from rillflow.session import ensure_utc


def text_folder_stream(spark: SparkSession, folder: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    ensure_utc(spark)
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).withColumnRenamed("value", "line")


def stamp_with_ingest_time(lines: DataFrame) -> DataFrame:
    """Attach the read time once; written out with the line it is replayable."""
    return lines.withColumn("ingest_time", F.current_timestamp())


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences per word token so far (update or complete mode)."""
    words = lines.where(F.col("line").isNotNull()).select(
        F.explode(tokenize(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def word_count_query(spark: SparkSession, folder: str, checkpoint: str, table_name: str,
                     trigger: dict | None = None):
    """Start the running count into an in-memory table (for inspection) or
    any update-mode sink; restart resumes from the checkpoint."""
    counts = running_word_counts(text_folder_stream(spark, folder))
    return (counts.writeStream.outputMode("complete").format("memory").queryName(table_name)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def session_counts(lines: DataFrame, gap_s: int = 10, watermark: str = "0 seconds") -> DataFrame:
    """Words per arrival-time session, each emitted once the watermark has passed its end (append mode).

    The state holds one merged row per open session, not its words.
    """
    words = words_of(lines).withWatermark("arrived_at", watermark)
    return (words.groupBy("word", F.session_window("arrived_at", f"{gap_s} seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("total"))
            .select("word", F.col("w.start").alias("session_start"), F.col("w.end").alias("session_end"), "total"))
