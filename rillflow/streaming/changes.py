"""Streaming forms of the change-capture jobs.

* ``enrich_query``: after images joined to the desk dimension (a static
  DataFrame in a stream-static join), emitted as JSON text without null
  fields, resumable from its checkpoint.  An initial start reads the
  snapshot records first (they come first in the topic); ``latest`` start
  keeps only records arriving after a given instant.
* ``mirror_writer``: a ``foreachBatch`` merge that maintains the current
  state of a captured table in versioned Parquet snapshots; replaying a
  micro-batch rewrites the same version, so it changes nothing.
* ``CachedDimension``: a dimension loaded before the first micro-batch and
  replaced whole when older than its refresh interval.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.calendar import ts_literal
from rillflow.functions.records import decode_envelopes, image_id
from rillflow.operators.enrich import desk_dimension, enrich
from rillflow.plans.changes import AS_OF, PNL_TABLE, after_images
from rillflow.session import cut_lineage
from rillflow.sinks.writers import write_batch


def start_filter(stream: DataFrame, mode: str = "initial", start=None) -> DataFrame:
    """'initial' keeps snapshot and changes; 'latest' keeps changes arriving from ``start``."""
    if mode == "initial":
        return stream
    env = decode_envelopes(stream)
    keep = env.where((F.col("arrived_at") >= ts_literal(start)) & (F.col("op_code") != "r"))
    return keep.select(*stream.columns)


def recorded_start(spark: SparkSession, path: str, start: dt.datetime) -> dt.datetime:
    """The instant at which a 'latest' reader first started, kept at ``path``.

    The first call records ``start``.  Later ones return the recorded instant, so
    a restarted reader leaves out nothing that arrived while it was down.
    """
    spark.createDataFrame([(start.isoformat(),)], "start string").coalesce(1).write.mode("ignore").parquet(path)
    return dt.datetime.fromisoformat(spark.read.schema("start string").parquet(path).first()["start"])


def enriched_json(stream: DataFrame, history: DataFrame, as_of=AS_OF) -> DataFrame:
    """Enriched after images as JSON text; null fields are omitted."""
    dim = desk_dimension(history, as_of).drop("lastweek_rows")
    rows = enrich(after_images(stream), dim, "dp_id")
    return rows.select("position", F.to_json(F.struct(
        "id", "dp_id", "datatime", "fpl_amount", "yw", "lastweek_fpl_amount", "lastweek_yw",
        "lastmonth_fpl_amount", "lastmonth_yw")).alias("value"))


def enrich_query(stream: DataFrame, history: DataFrame, out_path: str, checkpoint: str,
                 as_of=AS_OF, trigger: dict | None = None):
    out = enriched_json(stream, history, as_of)
    return (out.writeStream.format("json").option("path", out_path)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


# --------------------------------------------------------------------------
# Upsert mirror
# --------------------------------------------------------------------------

def latest_per_id(batch: DataFrame, table: str = PNL_TABLE) -> DataFrame:
    """Per id in one micro-batch: the record latest in source-log order."""
    env = decode_envelopes(batch).where(F.col("table_name") == table)
    keyed = env.withColumn("id", F.coalesce(image_id(F.col("after")), image_id(F.col("before"))))
    return (keyed.groupBy("id")
            .agg(F.max_by(F.struct("op_code", "after", "source_file", "source_pos"),
                          F.struct("source_file", "source_pos")).alias("last"))
            .select("id", F.col("last.op_code").alias("op"),
                    F.col("last.after")["dp_id"].alias("dp_id"),
                    F.col("last.after")["datatime"].alias("datatime"),
                    F.col("last.after")["fpl_amount"].alias("fpl_amount"),
                    F.col("last.source_file").alias("source_file"),
                    F.col("last.source_pos").alias("source_pos")))


MIRROR_COLUMNS = ["id", "dp_id", "datatime", "fpl_amount", "source_file", "source_pos"]


def merge_changes(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Apply one batch of latest-per-id changes to the current rows.

    A change only wins over the current row when it is later in the source
    log, so applying the same batch twice gives the same table.  Deleted
    ids stay as tombstones (op 'd') so an older record replayed later
    cannot bring them back; readers skip tombstones.
    """
    upserts = changes.select(*MIRROR_COLUMNS, "op")
    if current is None:
        return upserts
    both = current.select(*MIRROR_COLUMNS, "op").unionByName(upserts)
    winner = (both.groupBy("id")
              .agg(F.max_by(F.struct(*[c for c in MIRROR_COLUMNS if c != "id"], "op"),
                            F.struct("source_file", "source_pos")).alias("w")))
    return winner.select("id", *[F.col(f"w.{c}").alias(c) for c in MIRROR_COLUMNS if c != "id"],
                         F.col("w.op").alias("op"))


def mirror_writer(target: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` merge into ``target``: version ``batch_id`` is written
    from version ``batch_id - 1`` plus the batch's changes, so a replayed
    batch rewrites the same version with the same rows.  A missing version
    raises, as going on without it would lose the table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = os.path.join(target, f"v{batch_id:012d}")
        previous = os.path.join(target, f"v{batch_id - 1:012d}")
        current = spark.read.parquet(previous) if batch_id > 0 else None
        merged = merge_changes(current, latest_per_id(batch))
        merged.write.mode("overwrite").parquet(version)
    return write


def latest_mirror(spark, target: str) -> DataFrame:
    """Read the newest complete version of the mirror."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                      if s.getPath().getName().startswith("v")
                      and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
    latest = spark.read.parquet(os.path.join(target, versions[-1]))
    return latest.where(F.col("op") != "d").select("id", "dp_id", "datatime", "fpl_amount")


# --------------------------------------------------------------------------
# Periodically reloaded dimension
# --------------------------------------------------------------------------

class CachedDimension:
    """A dimension loaded before the first micro-batch and replaced whole
    every ``refresh_seconds`` of processing time."""

    def __init__(self, loader: Callable[[], DataFrame], refresh_seconds: float = 300.0,
                 clock: Callable[[], float] = time.monotonic):
        self.loader = loader
        self.refresh_seconds = refresh_seconds
        self.clock = clock
        self.loaded_at = None
        self.frame = None
        self.loads = 0

    def get(self) -> DataFrame:
        now = self.clock()
        if self.frame is None or now - self.loaded_at >= self.refresh_seconds:
            self.frame = cut_lineage(self.loader())
            self.loaded_at = now
            self.loads += 1
        return self.frame


def cached_enrichment_writer(dimension: CachedDimension, out_path: str, key: str = "dp_id"):
    """``foreachBatch`` function enriching each batch from the cached dimension."""
    dimension.get()

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = after_images(batch).select("position", key)
        enriched = enrich(rows, dimension.get(), key)
        write_batch(enriched, out_path, batch_id)
    return write
