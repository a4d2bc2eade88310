"""Jobs over vehicle telemetry: latest reading per window and TTL de-duplication.

Readings arrive in no particular order and about 1% twice; ``rec_offset``
identifies a reading, so a repeated row is an identical copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators.sequence import DEFAULT_ROWS_PER_BUCKET, previous_row
from rillflow.operators.windows import window_of
from rillflow.sources.tables import read_table


FRAME_DEVICES = 10_000


def readings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "device_readings")


def latest_frames(df: DataFrame, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Per sliding window and device, the reading with the largest (event_time, rec_offset)."""
    latest = F.max_by(F.struct("rec_offset", "event_time", "speed", "status"),
                      F.struct("event_time", "rec_offset"))
    framed = (df.withColumn("_ts", F.timestamp_millis("event_time"))
              .groupBy(window_of("_ts", size, slide).alias("w"), "device_no")
              .agg(latest.alias("r")))
    return framed.select(
        F.col("w.end").alias("window_end"), "device_no", "r.rec_offset", "r.event_time",
        "r.speed", "r.status",
        F.date_format(F.col("w.end"), "yyyyMMddHHmmssSSS").alias("stat_time"))


def frames_per_window(frames: DataFrame, parts: int = 1) -> DataFrame:
    """Gather each window's latest readings into lists, one for each of ``parts`` groups of devices."""
    return (frames.groupBy("window_end", "stat_time", F.pmod(F.xxhash64("device_no"), F.lit(parts)).alias("part"))
            .agg(F.sort_array(F.collect_list(F.struct("device_no", "rec_offset", "event_time",
                                                      "speed", "status"))).alias("frame")))


def device_latest_frames_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each device's latest reading per 10-second window sliding by 5 seconds."""
    return latest_frames(readings(spark, tables))


def device_frames_job(spark: SparkSession, tables: str) -> DataFrame:
    """The latest reading of every device per window, in lists of about ``FRAME_DEVICES`` devices."""
    rows = readings(spark, tables)
    devices = rows.agg(F.approx_count_distinct("device_no")).first()[0]
    return frames_per_window(latest_frames(rows), parts=1 + devices // FRAME_DEVICES)


DEVICE_LATEST_FRAMES_SQL = """
WITH win AS (
    SELECT (CAST(floor(event_time / 5000.0) AS BIGINT) + i) * 5000 AS wend, *
    FROM device_readings, range(1, 3) AS t(i)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY wend, device_no
                                 ORDER BY event_time DESC, rec_offset DESC) AS rk
    FROM win
)
SELECT epoch_ms(wend) AS window_end, device_no, rec_offset, event_time, speed, status,
       strftime(epoch_ms(wend), '%Y%m%d%H%M%S') || lpad(CAST(wend % 1000 AS VARCHAR), 3, '0') AS stat_time
FROM ranked WHERE rk = 1
"""


def ttl_dedup(df: DataFrame, ttl_ms: int = 3000,
              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Emit a reading unless the device's previous reading is under ``ttl_ms`` earlier.

    Every reading renews the memory, emitted or not, so the rule only needs
    the previous reading of the same device in (event_time, rec_offset) order.
    """
    base = df.select("device_no", "event_time", "rec_offset")
    prev = previous_row(base, ["device_no"], ["event_time", "rec_offset"], ["event_time"],
                        rows_per_bucket=rows_per_bucket)
    keep = (F.col("prev_event_time").isNull()
            | (F.col("event_time") - F.col("prev_event_time") >= F.lit(ttl_ms)))
    return prev.where(keep).select("device_no", "event_time", "rec_offset")


def device_ttl_dedup_job(spark: SparkSession, tables: str) -> DataFrame:
    """Device readings not within 3 seconds of the device's previous reading."""
    return ttl_dedup(readings(spark, tables))


DEVICE_TTL_DEDUP_SQL = """
WITH p AS (
    SELECT device_no, event_time, rec_offset,
           lag(event_time) OVER (PARTITION BY device_no ORDER BY event_time, rec_offset) AS prev
    FROM device_readings
)
SELECT device_no, event_time, rec_offset FROM p WHERE prev IS NULL OR event_time - prev >= 3000
"""
