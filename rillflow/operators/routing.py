"""Routing rows to named outputs: routes, side outputs and validation.

A route is a column, not a separate stream: writers split on it
(``partitionBy`` folders, or one filtered write per output inside
``foreachBatch``), so the input is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_by(df: DataFrame, rules: list[tuple[str, Column]], default: str,
             name: str = "route") -> DataFrame:
    """Give each row the first matching route name, else ``default``."""
    expr = None
    for route, cond in rules:
        expr = F.when(cond, F.lit(route)) if expr is None else expr.when(cond, F.lit(route))
    return df.withColumn(name, expr.otherwise(F.lit(default)) if expr is not None
                         else F.lit(default))


def route_names(df: DataFrame, rules: list[tuple[str, Column]], name: str = "route") -> DataFrame:
    """One row per matching route (a row may go to several outputs or none)."""
    names = F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in rules]))
    return df.withColumn(name, F.explode(names))


def key_by(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition rows by key columns, for a chain of keyed steps that
    should reuse one shuffle (grouping and windows on the same keys then
    need no further exchange)."""
    if partitions:
        return df.repartition(partitions, *keys)
    return df.repartition(*keys)


def sample_flag(cols: list[str], fraction: float, salt: int = 0) -> Column:
    """Deterministic pseudo-random flag from the given columns.

    The same values always give the same flag, so a replayed row lands in
    the same output; about ``fraction`` of distinct values are flagged.
    """
    buckets = 10_000
    h = F.pmod(F.xxhash64(F.lit(salt), *[F.col(c) for c in cols]), F.lit(buckets))
    return h < F.lit(int(round(fraction * buckets)))


def validate(df: DataFrame, bad: Column, status_col: str = "status",
             ok_text: str = "ok", bad_text: str = "bad") -> DataFrame:
    """Quarantine mode: flag rows instead of failing the job."""
    return df.withColumn(status_col, F.when(F.coalesce(bad, F.lit(False)), F.lit(bad_text))
                         .otherwise(F.lit(ok_text)))


def fail_on_bad(df: DataFrame, bad: Column, message: str) -> DataFrame:
    """Fail mode: the job raises when a bad row is evaluated.

    The check is a filter condition, so column pruning cannot drop it.
    """
    check = F.when(F.coalesce(bad, F.lit(False)), F.raise_error(F.lit(message)).cast("boolean"))
    return df.where(check.otherwise(F.lit(True)))


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union of any number of inputs by column name; a self-union doubles rows."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
