"""Folds by document id, and bounded samples of labelled texts to fit models on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_fold(doc_id: str | Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.pmod(F.crc32(column.cast("string").cast("binary")), F.lit(folds))


def thin(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` of the rows at most, chosen by a hash of ``key``; all if there are fewer."""
    share = 0.95 * limit / max(1, rows.count())
    if share >= 0.95:
        return rows
    chosen = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))
    return rows.where(chosen).limit(limit)


def thin_groups(rows: DataFrame, group: str, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows of each group at most, chosen by a hash of ``key``; all of smaller groups."""
    shares = rows.groupBy(group).agg((F.lit(0.95 * limit) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = (F.col("share") >= 0.95) | (place < F.col("share"))
    return rows.join(F.broadcast(shares), group).where(chosen).select(*rows.columns)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> pd.DataFrame:
    """(text, label) of at most ``limit`` labelled documents, in the order of their ids.

    Rows without a label or text are left out.  If an id has several labels,
    their largest counts.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label"))
    picked = F.broadcast(thin(known, "doc_id", limit))
    found = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(picked, "doc_id")
    return found.toPandas().sort_values(["doc_id", "text"], ignore_index=True)[["text", "label"]]
