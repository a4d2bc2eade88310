"""Desk dimensions from profit-and-loss history and the joins that use them.

The source job looked history up with two SQL queries per change record.
Here the history is aggregated once per run into one row per desk and
joined to the change rows.  Both date ranges come from ``as_of``:

* last week: [Monday of as_of's week - 7 days, that Monday)
* period:    [first day of the previous month, that Monday)

The period always contains last week, so a single scan with conditional
aggregates yields both dimensions.  The time filter is also applied to the
raw ``datatime`` text (valid values sort like the times they spell), which
Catalyst pushes into the Parquet scan as a row-group filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.functions.calendar import last_week_range, period_range, ts_literal
from rillflow.functions.records import parse_history

TEXT_FORMAT = "%Y-%m-%d %H:%M:%S"


def history_between(history: DataFrame, start, end, end_inclusive: bool = False) -> DataFrame:
    """Parsed history rows whose valid time lies in [start, end) or [start, end]."""
    lo, hi = start.strftime(TEXT_FORMAT), end.strftime(TEXT_FORMAT)
    text = F.col("datatime")
    pre = (text >= F.lit(lo)) & ((text <= F.lit(hi)) if end_inclusive else (text < F.lit(hi)))
    parsed = parse_history(history.where(pre))
    ts = F.col("ts")
    upper = (ts <= ts_literal(end)) if end_inclusive else (ts < ts_literal(end))
    return parsed.where((ts >= ts_literal(start)) & upper)


def _in(ts: Column, bounds) -> Column:
    return (ts >= ts_literal(bounds[0])) & (ts < ts_literal(bounds[1]))


def desk_dimension(history: DataFrame, as_of) -> DataFrame:
    """One row per desk with last week's maxima and the period's peak.

    Columns: dp_id, lastweek_rows, lastweek_fpl_amount, lastweek_yw,
    lastmonth_fpl_amount, lastmonth_yw.  The peak's week comes from the row
    holding the largest amount; ties go to the earliest time, then lowest id.
    """
    week = last_week_range(as_of)
    period = period_range(as_of)
    rows = history_between(history, period[0], period[1])
    in_week = _in(F.col("ts"), week)
    peak_order = F.when(F.col("amount").isNotNull(),
                        F.struct((-F.col("amount")).alias("neg_amount"), "ts", "id"))
    return rows.groupBy("dp_id").agg(
        F.count_if(in_week).alias("lastweek_rows"),
        F.max(F.when(in_week, F.col("amount"))).alias("lastweek_fpl_amount"),
        F.max(F.when(in_week, F.col("yw"))).alias("lastweek_yw"),
        F.max("amount").alias("lastmonth_fpl_amount"),
        F.min_by("yw", peak_order).alias("lastmonth_yw"),
    )


def last_week_max(history: DataFrame, as_of) -> DataFrame:
    """Per desk with a counted row last week: max amount and, independently, max week."""
    week = last_week_range(as_of)
    rows = history_between(history, week[0], week[1])
    return rows.groupBy("dp_id").agg(F.max("amount").alias("fpl_amount"),
                                     F.max("yw").alias("yw"))


def peak_rows(history: DataFrame, as_of) -> DataFrame:
    """The history row with each desk's largest amount in the period."""
    period = period_range(as_of)
    rows = history_between(history, period[0], period[1]).where(F.col("amount").isNotNull())
    best = F.min_by(F.struct("id", "ts", "amount", "yw"),
                    F.struct((-F.col("amount")).alias("neg_amount"), "ts", "id"))
    return (rows.groupBy("dp_id").agg(best.alias("peak"))
            .select("dp_id", F.col("peak.id").alias("id"), F.col("peak.ts").alias("datatime"),
                    F.col("peak.amount").alias("fpl_amount"), F.col("peak.yw").alias("yw")))


def enrich(stream: DataFrame, dim: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join stream rows to a dimension on an exact key (null keys never match)."""
    return stream.join(dim, key, how)
