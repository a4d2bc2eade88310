"""Keyed running aggregates: one output per input row, in a stated order.

Sums, counts and extremes go through ``sequence.running_aggregate`` and so
split hot keys across tasks.  The order-dependent halve-and-add fold is
summarised exactly per range partition and the summaries are folded per
key, which splits hot keys too.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.operators.sequence import (BUCKET_COL, DEFAULT_ROWS_PER_BUCKET, bucket_key_match,
                                         running_aggregate, with_bucket)
from rillflow.workers import ship_by_value


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: Column,
                name: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Cumulative 64-bit sum per key (nulls add nothing; 0 before any value)."""
    return running_aggregate(df, keys, order, {name: ("sum", value.cast("bigint"))},
                             rows_per_bucket=rows_per_bucket)


def running_min_max(df: DataFrame, keys: list[str], order: list[str], value: str,
                    min_name: str = "min_value", max_name: str = "max_value",
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    return running_aggregate(df, keys, order,
                             {min_name: ("min", F.col(value)), max_name: ("max", F.col(value))},
                             rows_per_bucket=rows_per_bucket)


def running_arg_max(df: DataFrame, keys: list[str], order_col: str, value: str,
                    carry: list[str], name: str = "best", largest: bool = True,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The whole row holding the running extreme of ``value``; earliest wins ties.

    Adds a struct column ``name`` with ``order_col``, ``value`` and ``carry``
    fields of the chosen row.  For the minimum, pass ``largest=False``.
    """
    rank_value = F.col(value) if largest else -F.col(value)
    packed = F.struct(rank_value.alias("_rank"), (-F.col(order_col)).alias("_tie"),
                      F.col(order_col).alias(order_col), F.col(value).alias(value),
                      *[F.col(c).alias(c) for c in carry])
    return running_aggregate(df, keys, [order_col], {name: ("max", packed)},
                             rows_per_bucket=rows_per_bucket)


def running_fold_text(df: DataFrame, keys: list[str], order: list[str], value: str,
                      seed: str, sep: str, name: str,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """``seed`` followed by ``sep`` + each value so far, in order.

    The output grows with the key's history, so its total size is quadratic
    in the key's length; this is inherent to the result.  The work is still
    spread like the other running scans: values are concatenated within
    ``(key, bucket)`` partitions and prefixed with the text of the key's
    earlier buckets, taken from a per-bucket summary.
    """
    text = F.col(value).cast("string")
    staged = with_bucket(df, keys, order, rows_per_bucket)
    local_w = (Window.partitionBy(*keys, BUCKET_COL).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = staged.withColumn("_local", F.concat_ws(sep, F.collect_list(text).over(local_w)))
    packed = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order],
                                                  text.alias("_text"))))
    summary = staged.groupBy(*keys, BUCKET_COL).agg(
        F.array_join(F.transform(packed, lambda s: s["_text"]), sep).alias("_bucket_text"))
    earlier = (Window.partitionBy(*keys).orderBy(BUCKET_COL)
               .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(
        *[F.col(k).alias("_r_" + k) for k in keys], F.col(BUCKET_COL).alias("_r_" + BUCKET_COL),
        F.array_join(F.collect_list("_bucket_text").over(earlier), sep).alias("_prefix"))
    joined = staged.join(summary, bucket_key_match(staged, summary, keys), "left")
    prefix = F.when(F.col("_prefix") != "", F.col("_prefix"))
    out = joined.withColumn(name, F.concat_ws(sep, F.lit(seed), prefix, F.col("_local")))
    return out.drop(*summary.columns, "_local", BUCKET_COL)


def _weighted_sum(xs: list[int]) -> int:
    """S = x1 + 2*x2 + 4*x3 + ... (exact), by halves so big-int work is O(n log n)."""
    if len(xs) <= 64:
        total = 0
        for i, x in enumerate(xs):
            total += x << i
        return total
    mid = len(xs) // 2
    return _weighted_sum(xs[:mid]) + (_weighted_sum(xs[mid:]) << mid)


_OFFSET = 1 << 63
_WIDE = 1 << 64


def fold_summary(xs: list[int]) -> tuple[int, str, str, bool, str]:
    """Summarise ``acc -> floor((...floor((acc + x1) / 2)... + xk) / 2)`` for any
    64-bit ``acc`` in O(1) numbers.

    Nested floor halvings compose: the result is floor((acc + S) / 2**k) with
    S the weighted sum above.  With a = acc + 2**63 in [0, 2**64) and
    U = S - 2**63 = q * 2**k + r, the result is q plus a carry that can only
    happen when bits 64..k-1 of r are all ones, and then depends on r's low
    64 bits.  Short chunks (k <= 64) keep U exactly.
    Returns (k, q, r_low, all_ones, exact_u) with big numbers as text.
    """
    k = len(xs)
    u = _weighted_sum(xs) - _OFFSET
    if k <= 64:
        return k, "", "", False, str(u)
    q, r = u >> k, u & ((1 << k) - 1)
    all_ones = (r >> 64) == (1 << (k - 64)) - 1
    return k, str(q), str(r & (_WIDE - 1)), all_ones, ""


def apply_fold(acc: int, k: int, q: str, r_low: str, all_ones: bool, exact_u: str) -> int:
    """Apply a summary from ``fold_summary`` to an incoming accumulator."""
    if k == 0:
        return acc
    a = acc + _OFFSET
    if exact_u != "":
        return (a + int(exact_u)) >> k
    carry = 1 if all_ones and a + int(r_low) >= _WIDE else 0
    return int(q) + carry


CHUNK_SCHEMA = ("key long, first_order long, first_id long, "
                "k long, q string, r_low string, all_ones boolean, exact_u string, "
                "tk long, tq string, tr_low string, tall_ones boolean, texact_u string, "
                "names string, n long")


def halve_and_add(df: DataFrame, key: str, order: str, id_col: str, text_col: str,
                  out_schema: str = "age int, reduced_id bigint, names string, n bigint",
                  partitions: int | None = None) -> DataFrame:
    """Order-dependent reduce per key: id = floor((acc + id) / 2), names appended.

    The first row of a key seeds the accumulator; a null name is appended
    as the text 'null'.  The fold is not associative, but nested floor
    halvings compose into one exact affine-and-shift step, so:

    1. rows are range-partitioned on (key, order), so a hot key spans many
       tasks, and each task summarises every run of one key in O(1) numbers
       (``fold_summary``), once for the whole run and once without its first
       row (used when that row seeds the key);
    2. the per-key summaries, one per task the key touched, are folded in
       order with exact integer arithmetic.

    Only the names text, which is the whole key by definition, grows with it.
    """
    key_name, key_type = out_schema.split(",")[0].split()

    def summarise(batches):
        rows = []
        current, first_order, first_id, ids, names = None, None, None, [], []

        def flush():
            full = fold_summary(ids)
            tail = fold_summary(ids[1:]) if len(ids) > 1 else (0, "", "", False, "")
            rows.append((current, first_order, first_id, *full, *tail, "".join(names),
                         len(ids)))

        for pdf in batches:
            for k, o, i, t in zip(pdf[key].tolist(), pdf[order].tolist(),
                                  pdf["_id"].tolist(), pdf["_text"].tolist()):
                if k != current or current is None:
                    if current is not None:
                        flush()
                    current, first_order, first_id, ids, names = k, o, int(i), [], []
                ids.append(int(i))
                names.append("null" if t is None or t != t else t)
        if current is not None:
            flush()
        if rows:
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in CHUNK_SCHEMA.split(", ")])

    def combine(pdf):
        pdf = pdf.sort_values("first_order")
        acc = None
        for r in pdf.itertuples(index=False):
            if acc is None:
                acc = apply_fold(int(r.first_id), int(r.tk), r.tq, r.tr_low, bool(r.tall_ones),
                                 r.texact_u)
            else:
                acc = apply_fold(acc, int(r.k), r.q, r.r_low, bool(r.all_ones), r.exact_u)
        return pd.DataFrame([(pdf["key"].iloc[0], acc, "".join(pdf["names"].tolist()),
                              int(pdf["n"].sum()))],
                            columns=[key_name, "reduced_id", "names", "n"])

    staged = df.select(F.col(key).cast("long").alias(key), F.col(order).cast("long").alias(order),
                       F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    ranged = (staged.repartitionByRange(partitions, key, order) if partitions
              else staged.repartitionByRange(key, order))
    summaries = ranged.sortWithinPartitions(key, order).mapInPandas(summarise, CHUNK_SCHEMA)
    result = summaries.groupBy("key").applyInPandas(
        combine, f"{key_name} long, reduced_id long, names string, n long")
    return result.select(F.col(key_name).cast(key_type).alias(key_name),
                         F.col("reduced_id").cast("bigint"), "names", F.col("n").cast("bigint"))


ship_by_value(__name__)
