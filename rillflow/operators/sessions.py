"""Gap-based sessions per key, computed without sending a hot key to one task.

A row opens a new session when the gap to the key's previous row is larger
than ``gap``; a gap of exactly ``gap`` stays in the session (as Spark's
``session_window`` merges sessions that touch).

The key's time range is cut into buckets (see ``operators.sequence``).
Inside a ``(key, bucket)`` partition one sorted pass finds each row's
previous time and the latest session opened so far in the bucket.  A small
per-bucket summary (first time, last time, latest inner opening) is then
scanned per key to decide whether each bucket's first row opens a session
and which session is in effect when the bucket starts.  One shuffle of the
rows and one of the summary, whatever the key skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.operators.sequence import (BUCKET_COL, DEFAULT_ROWS_PER_BUCKET, bucket_key_match,
                                         with_bucket)


def sessionize(df: DataFrame, keys: list[str], time_col: str, gap: int,
               tiebreak: list[str] | None = None, name: str = "session_start",
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
               materialize: bool = True) -> DataFrame:
    """Add ``name``: the time of the first row of each row's session.

    ``time_col`` is a numeric time (for example epoch microseconds) and
    ``gap`` is in the same unit.  ``materialize=False`` skips the checkpoint
    of an input that is already cheap to read several times.
    """
    order = [time_col] + list(tiebreak or [])
    staged = with_bucket(df, keys, order, rows_per_bucket, materialize)
    t = F.col(time_col)
    w = Window.partitionBy(*keys, BUCKET_COL).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = staged.withColumn("_prev_t", F.lag(time_col).over(w))
    inner_open = F.when(F.col("_prev_t").isNotNull() & (t - F.col("_prev_t") > F.lit(gap)), t)
    staged = staged.withColumn("_inner_open", inner_open)
    staged = staged.withColumn("_local_start", F.max("_inner_open").over(running))
    summary = staged.groupBy(*keys, BUCKET_COL).agg(
        F.min(time_col).alias("_first_t"), F.max(time_col).alias("_last_t"),
        F.max("_inner_open").alias("_max_inner"))
    by_bucket = Window.partitionBy(*keys).orderBy(BUCKET_COL)
    prev_last = F.lag("_last_t").over(by_bucket)
    summary = summary.withColumn(
        "_first_opens", prev_last.isNull() | (F.col("_first_t") - prev_last > F.lit(gap)))
    summary = summary.withColumn(
        "_bucket_open", F.greatest(F.when(F.col("_first_opens"), F.col("_first_t")),
                                   F.col("_max_inner")))
    summary = summary.withColumn(
        "_before", F.max("_bucket_open").over(
            by_bucket.rowsBetween(Window.unboundedPreceding, -1)))
    summary = summary.select(
        *[F.col(k).alias("_r_" + k) for k in keys], F.col(BUCKET_COL).alias("_r_" + BUCKET_COL),
        F.when(F.col("_first_opens"), F.col("_first_t")).otherwise(F.col("_before"))
        .alias("_bucket_start"))
    joined = staged.join(summary, bucket_key_match(staged, summary, keys), "left")
    out = joined.withColumn(name, F.coalesce(F.col("_local_start"), F.col("_bucket_start")))
    return out.drop(*summary.columns, "_prev_t", "_inner_open", "_local_start", BUCKET_COL)
