"""The hot-items job as a stream in hourly micro-batches emits it, replayed on a table.

A micro-batch stream moves its watermark once per batch, not once per record:
rows are late only for windows that an earlier batch has closed, and a window is
reported by the batch that closes it.  The replay states this per batch instead
of running the batches one after the other, so years of a topic take one job.
``rillflow.streaming.actions.hot_items_query`` is the stream itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.functions.records import decode_actions, is_purchase
from rillflow.operators.sequence import running_aggregate
from rillflow.operators.windows import epoch_ms, not_late, top_n, window_of
from rillflow.plans.actions import HOT_DELAY_MS, HOT_N, HOT_SLIDE, HOT_WINDOW, actions
from rillflow.plans.sql_fragments import DECODED_ACTIONS
from rillflow.session import cut_lineage


def batch_watermarks(rows: DataFrame, delay_ms: int) -> DataFrame:
    """(hour, batch_no, watermark_ms, closed_ms) of every hour in which rows arrived.

    ``watermark_ms`` is where the batch leaves the watermark; windows up to
    ``closed_ms`` were closed before the batch began.  There is one row an hour,
    however many records arrive, so a single ordered pass over them is enough.
    """
    in_order = Window.orderBy("hour")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = rows.groupBy("hour").agg(F.max("ts_ms").alias("latest"))
    return hours.select("hour", (F.row_number().over(in_order) - 1).cast("bigint").alias("batch_no"),
                        (F.max("latest").over(so_far) - delay_ms).alias("watermark_ms")).withColumn(
                            "closed_ms", F.lag("watermark_ms", 2).over(in_order))


def closing_batches(window_ends: DataFrame, batches: DataFrame) -> DataFrame:
    """(end_ms, batch_no) of the windows that close: the first batch that begins with the watermark at their end or later.

    Both tables are laid on one time line and read backwards, so each window
    meets the batches that close it before it.
    """
    marks = batches.where("watermark_ms is not null").select(
        (-F.col("watermark_ms")).alias("back"), (F.col("batch_no") + 1).alias("closes"), F.lit(0).alias("is_window"))
    windows = window_ends.select((-F.col("end_ms")).alias("back"), F.lit(None).cast("bigint").alias("closes"), F.lit(1).alias("is_window"))
    found = running_aggregate(marks.union(windows), [], ["back", "is_window", "closes"], {"batch_no": ("min", F.col("closes"))})
    return found.where("is_window = 1 and batch_no is not null").select((-F.col("back")).alias("end_ms"), "batch_no")


def hot_items_by_batch(raw: DataFrame, size: str = HOT_WINDOW, slide: str = HOT_SLIDE, n: int = HOT_N,
                       delay_ms: int = HOT_DELAY_MS) -> DataFrame:
    """Top ``n`` purchased items of each closed window, with the hourly batch that closed it.

    After the last hour, one more batch without rows closes what it can.
    Windows that stay open are left out.
    """
    decoded = decode_actions(raw)
    rows = cut_lineage(decoded.select(
        F.date_trunc("hour", "arrived_at").alias("hour"), F.when(F.col("ok"), epoch_ms(F.col("event_time"))).alias("ts_ms"),
        F.when(F.col("ok") & is_purchase(F.col("behavior")), F.col("event_time")).alias("bought_at"), "item_id"))
    batches = cut_lineage(batch_watermarks(rows, delay_ms))
    bought = rows.where("bought_at is not null").join(batches.select("hour", "closed_ms"), "hour")
    counts = (bought.select("item_id", "closed_ms", window_of("bought_at", size, slide).alias("w"))
              .where(not_late(F.col("w.end"), "closed_ms"))
              .groupBy(F.col("w.end").alias("window_end"), "item_id").agg(F.count(F.lit(1)).alias("buy_count")))
    ranked = cut_lineage(top_n(counts, ["window_end"], [F.desc("buy_count"), F.asc("item_id")], n)
                         .withColumn("end_ms", epoch_ms(F.col("window_end"))))
    closed = closing_batches(ranked.select("end_ms").distinct(), batches)
    return ranked.join(closed, "end_ms").select("batch_no", "window_end", "rank", "item_id", "buy_count")


def hot_items_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Three most-bought items per window as an hourly micro-batch stream emits them."""
    return hot_items_by_batch(actions(spark, tables))


HOT_ITEMS_STREAM_SQL = f"""
WITH {DECODED_ACTIONS},
hours AS (SELECT date_trunc('hour', arrived_at) AS hour, max(ts_ms) FILTER (WHERE ok) AS latest FROM actions GROUP BY 1),
batches AS (SELECT hour, row_number() OVER (ORDER BY hour) - 1 AS b, max(latest) OVER (ORDER BY hour) - 10000 AS wm FROM hours),
late AS (SELECT *, lag(wm, 2) OVER (ORDER BY hour) AS closed FROM batches),
win AS (
    SELECT item_id, (CAST(floor(ts_ms / 120000.0) AS BIGINT) + i) * 120000 AS wend, closed
    FROM decoded JOIN late ON date_trunc('hour', arrived_at) = hour, range(1, 6) AS t(i)
    WHERE strpos(behavior, 'buy') > 0
),
counts AS (SELECT wend, item_id, count(*) AS buy_count FROM win WHERE closed IS NULL OR wend > closed GROUP BY wend, item_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY wend ORDER BY buy_count DESC, item_id) AS rk FROM counts),
closing AS (SELECT wend, min(b) + 1 AS batch_no FROM (SELECT DISTINCT wend FROM ranked) JOIN batches ON wend <= wm GROUP BY wend)
SELECT batch_no, epoch_ms(wend) AS window_end, CAST(rk AS INTEGER) AS rank, item_id, buy_count
FROM ranked JOIN closing USING (wend) WHERE rk <= 3
"""
