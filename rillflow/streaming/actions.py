"""Streaming forms of the user-action jobs.

``hot_items_query`` counts per sliding window and item under a watermark
and ranks each window once the watermark closes it.  The purchase filter
is applied after the aggregation (as a conditional count): a filter placed
before it would be pushed below the watermark, and rows of other
behaviors would then stop advancing event time.  Ranking happens in
``foreachBatch`` on the closed windows of the micro-batch, where the batch
top-N plan (``WindowGroupLimit``) applies.

``ingest_query`` lands the topic as a clean table partitioned by event
date, quarantines undecodable records with a reason and drops re-delivered
copies across micro-batches.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.functions.records import decode_actions, is_purchase
from rillflow.operators.windows import top_n, window_of
from rillflow.plans.actions import HOT_N, HOT_SLIDE, HOT_WINDOW, topn_sink_rows
from rillflow.sinks.writers import jdbc_merge, write_batch


def windowed_purchase_counts(stream: DataFrame, size: str = HOT_WINDOW,
                             slide: str = HOT_SLIDE, delay: str = "10 seconds") -> DataFrame:
    """Per closed (window, item): purchases counted; append mode."""
    dec = decode_actions(stream).where("ok").withWatermark("event_time", delay)
    counts = (dec.groupBy(window_of("event_time", size, slide).alias("w"), "item_id")
              .agg(F.count_if(is_purchase(F.col("behavior"))).alias("buy_count")))
    return (counts.where(F.col("buy_count") > 0)
            .select(F.col("w.end").alias("window_end"), "item_id", "buy_count"))


def rank_closed_windows(counts: DataFrame, n: int = HOT_N) -> DataFrame:
    ranked = top_n(counts, ["window_end"], [F.desc("buy_count"), F.asc("item_id")], n)
    return ranked.select("window_end", "item_id", "buy_count", "rank")


def hot_items_query(stream: DataFrame, checkpoint: str,
                    sink: Callable[[DataFrame, int], None], n: int = HOT_N,
                    trigger: dict | None = None, **window_args):
    """Start the streaming top-N job; ``sink(ranked_rows, batch_id)`` gets each
    micro-batch's newly closed windows.  Restarting with the same checkpoint
    resumes from the committed offsets and window state."""
    counts = windowed_purchase_counts(stream, **window_args)

    def emit(batch: DataFrame, batch_id: int) -> None:
        sink(rank_closed_windows(batch, n), batch_id)

    writer = (counts.writeStream.outputMode("append").foreachBatch(emit)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def topn_table_sink(write_rows: Callable[[DataFrame, int], None]):
    """Adapter: hand ranked rows to the SQL-table writer as (item, count, date)."""
    def sink(ranked: DataFrame, batch_id: int) -> None:
        write_rows(topn_sink_rows(ranked), batch_id)
    return sink


def correct_topn_table(corrections: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Apply the corrections for late purchases to the top-N SQL table; a second run changes nothing."""
    rows = corrections.select("item_id", F.col("new_count").alias("buy_count"), "create_date",
                              (F.col("action") == "delete").alias("deleted"))
    jdbc_merge(rows, url, table, ["create_date", "item_id"], properties)


def ingest_query(stream: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                 trigger: dict | None = None):
    """Land decoded actions partitioned by event date; quarantine the rest.

    Copies are recognised by byte-identical value text and dropped however late
    they arrive: the state store keeps a digest of every distinct value on disk.
    The topic is read and decoded once for both outputs.  A micro-batch replayed
    after a restart replaces its own rows.
    """
    decoded = decode_actions(stream)
    digest = F.when(F.col("ok"), F.sha2("value", 256)).otherwise(F.col("msg_id").cast("string"))
    fresh = decoded.withColumn("digest", digest.cast("binary")).dropDuplicates(["digest"])

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = batch.where("ok").select("msg_id", "user_id", "item_id", "category_id", "behavior", "event_time",
                                            F.to_date("event_time").alias("event_date"))
            bad = batch.where("not ok").select("msg_id", "topic_partition", "topic_offset", "arrived_at", "value",
                                               "reject_reason")
            write_batch(good, table_path, batch_id, by=["event_date"])
            write_batch(bad, quarantine_path, batch_id)
        finally:
            batch.unpersist()

    return (fresh.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def input_metrics_observed(stream: DataFrame, name="input_metrics") -> DataFrame:
    """Pass rows through unchanged while publishing record, byte, parsed and
    dirty counts as observable metrics (per micro-batch on a stream; pass a
    ``pyspark.sql.Observation`` as ``name`` to read them after a batch job)."""
    dec = decode_actions(stream)
    observed = dec.observe(name, F.count(F.lit(1)).alias("records"),
                           F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("bytes"),
                           F.count_if(F.col("ok")).alias("parsed"),
                           F.count_if(~F.col("ok")).alias("dirty"))
    return observed.select(*stream.columns)
