"""Jobs over the keyed counter source, which was stopped once and restarted.

After the restart the last ticks before the stop are delivered again with
the same key and value.  A logical tick is therefore a distinct
``(key, value)``; every job here counts a replay once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators.routing import sample_flag, validate
from rillflow.operators.sequence import DEFAULT_ROWS_PER_BUCKET, running_count
from rillflow.session import job_folder
from rillflow.sources.tables import read_table

SIDE_FRACTION = 0.2


def ticks(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "counter_ticks")


def logical_ticks(df: DataFrame) -> DataFrame:
    return df.select("key", "value").dropDuplicates(["key", "value"])


def is_bad(value_col: str = "value"):
    """A tick is bad when its value is a multiple of 10."""
    return F.col(value_col) % 10 == 0


# --------------------------------------------------------------------------
# key_sequence
# --------------------------------------------------------------------------

def key_sequence(df: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Zero-based position of each logical tick among its key's values."""
    numbered = running_count(logical_ticks(df), ["key"], ["value"], "seq",
                             inclusive=False, rows_per_bucket=rows_per_bucket)
    return numbered.select("key", "value", F.col("seq").cast("bigint").alias("seq"))


def key_sequence_job(spark: SparkSession, tables: str) -> DataFrame:
    """Zero-based sequence number of each logical tick within its key."""
    return key_sequence(ticks(spark, tables))


KEY_SEQUENCE_SQL = """
WITH t AS (SELECT DISTINCT key, value FROM counter_ticks)
SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY value) - 1 AS seq FROM t
"""


# --------------------------------------------------------------------------
# side_output_split / validate_quarantine
# --------------------------------------------------------------------------

def side_output_split(df: DataFrame, fraction: float = SIDE_FRACTION) -> DataFrame:
    """Every tick in the main output; ``in_side`` marks the copy to the side
    output, a function of (key, value) so replays choose the same ticks."""
    return df.select("tick_id", "key", "value",
                     sample_flag(["key", "value"], fraction).alias("in_side"))


def side_output_split_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every tick, flagged when it is also copied to the side output (about 1 in 5)."""
    return side_output_split(ticks(spark, tables))


def validate_quarantine(df: DataFrame) -> DataFrame:
    return validate(df.select("tick_id", "key", "value"), is_bad())


def validate_quarantine_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every tick with status 'ok' or 'bad' (multiples of 10) instead of failing."""
    return validate_quarantine(ticks(spark, tables))


VALIDATE_QUARANTINE_SQL = """
SELECT tick_id, key, value, CASE WHEN value % 10 = 0 THEN 'bad' ELSE 'ok' END AS status
FROM counter_ticks
"""


# --------------------------------------------------------------------------
# resumable_sum / carry_over_totals
# --------------------------------------------------------------------------

def keyed_totals(df: DataFrame) -> DataFrame:
    """Per key: logical ticks, their total and the total without bad ticks."""
    logical = logical_ticks(df)
    return logical.groupBy("key").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.sum("value").cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(~is_bad(), F.col("value"))), F.lit(0)).cast("bigint")
        .alias("total_valid"))


def resumable_sum_job(spark: SparkSession, tables: str) -> DataFrame:
    """Final totals; equal to the stream's after a stop and restart
    (``rillflow.streaming.counters`` runs it as two resumed runs)."""
    return keyed_totals(ticks(spark, tables))


RESUMABLE_SUM_SQL = """
WITH t AS (SELECT DISTINCT key, value FROM counter_ticks)
SELECT key, count(*) AS ticks, CAST(sum(value) AS BIGINT) AS total,
       CAST(coalesce(sum(value) FILTER (WHERE value % 10 <> 0), 0) AS BIGINT) AS total_valid
FROM t GROUP BY key
"""


def save_totals(old_run: DataFrame, folder: str) -> str:
    """Persist the old job's per-key totals at the stop, and the ticks that went into them."""
    logical_ticks(old_run).write.mode("errorifexists").parquet(f"{folder}/ticks")
    counted = old_run.sparkSession.read.parquet(f"{folder}/ticks")
    counted.groupBy("key").agg(F.sum("value").cast("bigint").alias("total"), F.count(F.lit(1)).alias("ticks")).write.mode(
        "errorifexists").parquet(f"{folder}/totals")
    return folder


def carry_over(spark: SparkSession, saved: str, new_run: DataFrame) -> DataFrame:
    """The upgraded job: seeded from saved totals, counting only ticks that the
    old job hadn't counted, with a sequence number per tick and no side output."""
    seeds, counted = (spark.read.parquet(f"{saved}/{table}") for table in ("totals", "ticks"))
    fresh = (logical_ticks(new_run).join(counted, ["key", "value"], "left_anti")
             .groupBy("key").agg(F.sum("value").cast("bigint").alias("new_total"),
                                 F.count(F.lit(1)).alias("new_ticks")))
    both = seeds.join(fresh, "key", "full").na.fill(0)
    return both.select("key", F.col("total").alias("seeded_total"), (F.col("total") + F.col("new_total")).alias("final_total"),
                       (F.col("ticks") + F.col("new_ticks") - 1).alias("last_seq"))


def carry_over_totals_job(spark: SparkSession, tables: str) -> DataFrame:
    """Upgrade drill over the counter source: run 1 is the old job, run 2 the new one."""
    raw = ticks(spark, tables)
    saved = job_folder(spark, "carry-over", uuid.uuid4().hex)
    save_totals(raw.where(F.col("run_no") == 1), saved)
    return carry_over(spark, saved, raw.where(F.col("run_no") == 2))


CARRY_OVER_TOTALS_SQL = """
WITH old AS (
    SELECT key, sum(value) AS total, count(*) AS ticks
    FROM (SELECT DISTINCT key, value FROM counter_ticks WHERE run_no = 1) GROUP BY key
),
alls AS (
    SELECT key, sum(value) AS total, count(*) AS ticks
    FROM (SELECT DISTINCT key, value FROM counter_ticks) GROUP BY key
)
SELECT a.key, CAST(coalesce(o.total, 0) AS BIGINT) AS seeded_total,
       CAST(a.total AS BIGINT) AS final_total, CAST(a.ticks - 1 AS BIGINT) AS last_seq
FROM alls a LEFT JOIN old o ON a.key = o.key
"""
