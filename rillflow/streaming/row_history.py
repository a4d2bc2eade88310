"""A table of all versions of captured rows that each micro-batch extends.

Rows are dealt over ``parts`` by their id, and a micro-batch rewrites only the
parts that its records touch.  Each part has two slots: the new state goes
into the one that doesn't hold the current state, which therefore stays whole
until the write is complete.  A replayed batch starts from the state before it,
so it changes nothing, and the table never takes more than twice its size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.plans.changes import PNL_TABLE, number_records, row_records, versions_only
from rillflow.session import cut_lineage

RECORD_COLUMNS = ["id", "source_file", "source_pos", "op_code", "valid_from", "dp_id", "datatime", "fpl_amount"]
TABLE_SCHEMA = ("id long, source_file string, source_pos long, op_code string, valid_from timestamp, dp_id string, "
                "datatime string, fpl_amount string, version_no long, valid_to timestamp, batch_id long, part int, slot int")


def _newest(rows: DataFrame) -> DataFrame:
    """(part, slot, batch_id) of each part's current state, one row for each part."""
    return rows.groupBy("part").agg(F.max_by("slot", "batch_id").alias("slot"), F.max("batch_id").alias("batch_id"))


def history_writer(path: str, parts: int = 256, table: str = PNL_TABLE) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that merges change records into the history at ``path``.

    ``parts`` must stay the same for a table; choose it so that one part fits a few tasks.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
        records = cut_lineage(row_records(batch, table).withColumn("part", part))
        touched = [row["part"] for row in records.select("part").distinct().collect()]
        if not touched:
            return
        spark.createDataFrame([], TABLE_SCHEMA).write.mode("append").partitionBy("part", "slot").parquet(path)
        earlier = spark.read.schema(TABLE_SCHEMA).parquet(path).where(F.col("part").isin(touched) & (F.col("batch_id") < batch_id))
        newest = cut_lineage(_newest(earlier))
        kept = earlier.join(newest, ["part", "slot", "batch_id"], "left_semi")
        merged = number_records(kept.select(*RECORD_COLUMNS).unionByName(records.select(*RECORD_COLUMNS)))
        slots = newest.select("part", (1 - F.col("slot")).alias("slot"))
        (merged.withColumns({"part": part, "batch_id": F.lit(batch_id).cast("long")}).join(slots, "part", "left")
         .fillna(0, ["slot"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part", "slot").parquet(path))
    return write


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version of every row, as the last complete micro-batch left them."""
    rows = spark.read.schema(TABLE_SCHEMA).parquet(path)
    return versions_only(rows.join(_newest(rows), ["part", "slot", "batch_id"], "left_semi"))
