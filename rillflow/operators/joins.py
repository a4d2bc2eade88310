"""Two-input operators: windowed equi-joins and session co-grouping, on tables and streams.

``window_join`` joins on the key plus the window, so state (on a stream)
and partition size (in batch) are bounded by one window of one key.
``session_cogroup`` tags both sides, unions them and sessionizes the union
per key, so a session's two lists are built from one grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.operators.sessions import sessionize
from rillflow.operators.windows import window_of


def window_join(left: DataFrame, right: DataFrame, keys: list[str], time_col: str,
                size: str, watermark: str | None = None) -> DataFrame:
    """Inner join of rows with equal keys in the same tumbling window.

    On streams pass ``watermark`` so both sides' join state is dropped once
    their windows close.
    """
    if watermark and left.isStreaming:
        left = left.withWatermark(time_col, watermark)
        right = right.withWatermark(time_col, watermark)
    # Joined on the whole window: its start alone would not carry the watermark.
    lw = left.withColumn("_window", window_of(time_col, size)).drop(time_col)
    rw = right.withColumn("_window", window_of(time_col, size)).drop(time_col)
    joined = lw.join(rw, keys + ["_window"], "inner")
    return joined.withColumn("window_start", F.col("_window.start")).drop("_window")


def session_cogroup(left: DataFrame, right: DataFrame, key: str, time_col: str,
                    order_col: str, value_col: str, gap_s: int,
                    left_name: str = "left", right_name: str = "right",
                    inputs_materialized: bool = False, watermark: str = "0 seconds") -> DataFrame:
    """Group both sides into shared gap sessions per key; one row per session
    with each side's values in (time, order) order, either list possibly empty.

    On streams a session is emitted once the watermark, ``watermark`` behind the
    latest row, has passed its end; its rows are then dropped from the state.
    """
    streaming = left.isStreaming

    def tag(df: DataFrame, side: int) -> DataFrame:
        kept = [F.col(time_col).alias("_at")] if streaming else []
        return df.select(key, *kept, F.unix_micros(time_col).alias("_t"),
                         F.col(order_col).alias("_o"), F.col(value_col).alias("_v"),
                         F.lit(side).alias("_side"))

    both = tag(left, 0).unionByName(tag(right, 1))
    gap = gap_s * 1_000_000
    if streaming:
        sessions = both.withWatermark("_at", watermark)
        session = F.session_window("_at", f"{gap_s} seconds")
    else:
        sessions = sessionize(both, [key], "_t", gap, ["_o"], name="_start", materialize=not inputs_materialized)
        session = F.col("_start")

    def side_list(side: int):
        items = F.collect_list(F.when(F.col("_side") == side,
                                      F.struct("_t", "_o", "_v")))
        return F.transform(F.array_sort(items), lambda s: s["_v"])

    return (sessions.groupBy(key, session.alias("_session"))
            .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"), side_list(0).alias(left_name),
                 side_list(1).alias(right_name))
            .select(key, F.timestamp_micros("_first").alias("session_start"),
                    F.timestamp_micros(F.col("_last") + gap).alias("session_end"),
                    left_name, right_name))
