"""Event-time windows, lateness and per-window rankings.

Time windows are epoch-aligned and half-open, as Spark's ``window``
function builds them.  Sliding windows are expanded by Catalyst
(``Expand``), so each row appears in ``size / slide`` windows before a
partial (map-side) aggregation shrinks them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.operators.sequence import DEFAULT_ROWS_PER_BUCKET, running_aggregate


def window_of(time_col: str, size: str, slide: str | None = None,
              offset: str | None = None) -> Column:
    """``struct<start, end>`` window column (tumbling when ``slide`` is None)."""
    if offset is not None:
        return F.window(time_col, size, slide or size, offset)
    if slide is not None and slide != size:
        return F.window(time_col, size, slide)
    return F.window(time_col, size)


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def watermark_before(df: DataFrame, order_col: str, time_ms_col: str,
                     delay_ms: int, name: str = "watermark_ms",
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Replay a stream's watermark on a table, in arrival order.

    For every row, ``name`` is the largest event time (ms) among rows that
    arrived earlier (smaller ``order_col``) minus ``delay_ms``; null when no
    row arrived earlier.  This is the watermark the row meets when a stream
    processes records one at a time in arrival order.  The prefix maximum
    is computed per arrival-order bucket so no single task scans the table.
    """
    out = running_aggregate(df, [], [order_col], {name: ("max", F.col(time_ms_col))},
                            inclusive=False, rows_per_bucket=rows_per_bucket)
    return out.withColumn(name, F.col(name) - F.lit(delay_ms))


def not_late(window_end: Column, watermark_ms: str) -> Column:
    """A row counts in a window while the window's end is after the watermark."""
    return F.col(watermark_ms).isNull() | (epoch_ms(window_end) > F.col(watermark_ms))


def top_n(df: DataFrame, group_cols: list[str], order: list[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group, numbered from 1.

    ``row_number() <= n`` is planned as a ``WindowGroupLimit`` that trims
    each group to ``n`` rows before the shuffle.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= n))
