"""Order-dependent scans (running aggregates, previous row) that survive hot keys.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key
to one task, so a key holding a third of the data would serialise the job.
These helpers cut each key's order range into buckets of bounded size:

1. rows are scanned inside ``(key, bucket)`` partitions, so a hot key is
   spread over many tasks;
2. a small per-``(key, bucket)`` summary (one row per bucket) is scanned
   per key to give each bucket the aggregate of all earlier buckets; only the
   keys that a bucket starts with are in it, as others can't span buckets;
3. the summary is joined back on ``(key, bucket)`` and combined with the
   in-bucket result.

Buckets are ranges of (key, order) with about equal row counts, whatever the
values: neither a hot key nor one far outlier can fill a bucket.  Inputs of all
sizes take this path.  Only batch DataFrames are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.session import cut_lineage

DEFAULT_ROWS_PER_BUCKET = 2_000_000

BUCKET_COL = "_seq_bucket"


def with_bucket(df: DataFrame, keys: list[str], order: list[str],
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                materialize: bool = True) -> DataFrame:
    """Add the bucket column: the number of the row's range of (keys, order).

    There are at least twice as many buckets as task slots, and enough to hold
    about ``rows_per_bucket`` rows each.  The input is written to the shared
    checkpoint folder first, as counting, sampling and dealing out its rows
    would each compute it anew; callers whose input is already cheap to read
    pass ``materialize=False``.  The numbered rows are written too, so that all
    later steps see the same ranges.  Rows that are already in buckets stay as
    they are, so several scans in the same order can share them.
    """
    if BUCKET_COL in df.columns:
        return df
    rows = cut_lineage(df) if materialize else df
    slots = df.sparkSession.sparkContext.defaultParallelism * 2
    buckets = max(-(-rows.count() // rows_per_bucket), slots)
    ranged = rows.repartitionByRange(buckets, *keys, *order)
    return cut_lineage(ranged.withColumn(BUCKET_COL, F.spark_partition_id().cast("bigint")))


def rows_of_first_keys(staged: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the keys that some bucket starts with.

    Buckets are ranges of (keys, order), so a key with rows in several buckets
    is the first one of all but one of them.  There are no more such keys than
    buckets, few enough to broadcast however large the input is.
    """
    if not keys:
        return staged
    first = staged.groupBy(BUCKET_COL).agg(F.min(F.struct(*keys)).alias("_first"))
    first = first.select(*[F.col("_first")[k].alias("_f_" + k) for k in keys]).distinct()
    return staged.join(F.broadcast(first), [staged[k].eqNullSafe(first["_f_" + k]) for k in keys], "left_semi")


def bucket_key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> list[Column]:
    conds = [left[k].eqNullSafe(right["_r_" + k]) for k in keys]
    conds.append(left[BUCKET_COL] == right["_r_" + BUCKET_COL])
    return conds


_COMBINE = {
    "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
    "count": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
    "min": lambda a, b: F.least(a, b),
    "max": lambda a, b: F.greatest(a, b),
}
_AGG = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
_ROLLUP = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def _without_added(out: DataFrame, df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop a scan's own columns; the bucket stays if the caller's rows ``df`` came with it."""
    return out.drop(*columns) if BUCKET_COL in df.columns else out.drop(*columns, BUCKET_COL)


def running_aggregate(df: DataFrame, keys: list[str], order: list[str],
                      aggs: dict[str, tuple[str, Column]], inclusive: bool = True,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add running aggregates per key in ``order``.

    ``aggs`` maps an output name to ``(kind, column)`` with kind one of sum,
    count, min or max (max/min of a struct gives arg-max style results).
    ``inclusive`` includes the current row; otherwise only earlier rows
    count, and a row with no earlier row gets null (0 for sum/count).
    ``order`` must be a strict order within a key (add a unique tiebreak).
    """
    staged = with_bucket(df, keys, order, rows_per_bucket)
    totals = rows_of_first_keys(staged, keys).groupBy(*keys, BUCKET_COL).agg(
        *[_AGG[kind](expr).alias(f"_tot_{name}") for name, (kind, expr) in aggs.items()])
    end = Window.currentRow if inclusive else -1
    local_w = (Window.partitionBy(*keys, BUCKET_COL).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, end))
    local_cols = {f"_loc_{name}": _AGG[kind](expr).over(local_w)
                  for name, (kind, expr) in aggs.items()}
    staged = staged.withColumns(local_cols)
    prev_w = (Window.partitionBy(*keys).orderBy(BUCKET_COL)
              .rowsBetween(Window.unboundedPreceding, -1))
    summary = totals.select(
        *[F.col(k).alias("_r_" + k) for k in keys],
        F.col(BUCKET_COL).alias("_r_" + BUCKET_COL),
        *[_ROLLUP[kind](F.col(f"_tot_{name}")).over(prev_w).alias(f"_prev_{name}")
          for name, (kind, _) in aggs.items()])
    joined = staged.join(F.broadcast(summary), bucket_key_match(staged, summary, keys), "left")
    out = joined.withColumns({
        name: _COMBINE[kind](F.col(f"_prev_{name}"), F.col(f"_loc_{name}"))
        for name, (kind, _) in aggs.items()})
    return _without_added(out, df, [*summary.columns, *local_cols])


def previous_row(df: DataFrame, keys: list[str], order: list[str],
                 carry: list[str], prefix: str = "prev_",
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, backwards: bool = False) -> DataFrame:
    """Add ``prefix + c`` for each carried column: its value on the previous
    row of the same key in ``order`` (null on a key's first row).

    ``backwards`` reads each key from its end, so the row that follows in
    ``order`` counts as the previous one."""
    neighbour, nearest = (F.lead, F.min) if backwards else (F.lag, F.max)
    staged = with_bucket(df, keys, order, rows_per_bucket)
    placed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], F.struct(*carry).alias("row"))
    local_w = Window.partitionBy(*keys, BUCKET_COL).orderBy(*order)
    ends = rows_of_first_keys(staged, keys).groupBy(*keys, BUCKET_COL).agg(nearest(placed)["row"].alias("_end"))
    # Plain columns, as a struct of them would be shuffled and sorted beside the rows.
    local = {f"_local_{c}": neighbour(c).over(local_w) for c in (*carry, BUCKET_COL)}
    staged = staged.withColumns(local)
    summary = ends.select(
        *[F.col(k).alias("_r_" + k) for k in keys],
        F.col(BUCKET_COL).alias("_r_" + BUCKET_COL),
        neighbour("_end").over(Window.partitionBy(*keys).orderBy(BUCKET_COL)).alias("_prev_bucket"))
    joined = staged.join(F.broadcast(summary), bucket_key_match(staged, summary, keys), "left")
    in_bucket = F.col(f"_local_{BUCKET_COL}").isNotNull()
    out = joined.withColumns({prefix + c: F.when(in_bucket, F.col(f"_local_{c}")).otherwise(F.col("_prev_bucket")[c])
                              for c in carry})
    return _without_added(out, df, [*summary.columns, *local])


def running_count(df: DataFrame, keys: list[str], order: list[str], name: str,
                  inclusive: bool = True, when: Column | None = None,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running number of rows (or of rows where ``when`` holds) per key."""
    flag = F.lit(1) if when is None else F.when(when, F.lit(1))
    return running_aggregate(df, keys, order, {name: ("count", flag)},
                             inclusive=inclusive, rows_per_bucket=rows_per_bucket)
