"""Reports on things getting worse: falls in a desk's P&L and outages of polled URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.functions.records import parse_history
from rillflow.operators.sequence import running_aggregate
from rillflow.plans.changes import history
from rillflow.plans.sql_fragments import PARSED_HISTORY
from rillflow.session import cut_lineage
from rillflow.sources.tables import read_table


def desk_drawdowns(hist: DataFrame) -> DataFrame:
    """Each desk's largest fall from one booking to a later one, with both bookings.

    Only the highest amount before a booking can give its largest fall, so one
    running maximum per desk is enough.  Of equal falls the one that ends first
    counts, then the one that starts first.
    """
    valid = parse_history(hist).where("ts is not null and amount is not null").select(
        "dp_id", "id", "ts", "amount", F.unix_micros("ts").alias("at"))
    # Of equal amounts the earliest booking has the largest negated time and id.
    booking = F.struct("amount", (-F.col("at")).alias("back"), (-F.col("id")).alias("back_id"))
    falls = running_aggregate(valid, ["dp_id"], ["at", "id"], {"high": ("max", booking)}, inclusive=False)
    falls = falls.withColumn("fall", F.col("high.amount") - F.col("amount")).where("fall > 0")
    worst = falls.groupBy("dp_id").agg(F.max(F.struct(
        "fall", (-F.col("at")).alias("back"), (-F.col("id")).alias("back_id"), "high", "amount")).alias("w"))
    return worst.select(
        "dp_id", "w.fall", (-F.col("w.high.back_id")).alias("high_id"), F.timestamp_micros(-F.col("w.high.back")).alias("high_at"),
        F.col("w.high.amount").alias("high_amount"), (-F.col("w.back_id")).alias("low_id"),
        F.timestamp_micros(-F.col("w.back")).alias("low_at"), F.col("w.amount").alias("low_amount"))


def desk_drawdowns_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each desk's largest fall in P&L from an earlier booking to a later one."""
    return desk_drawdowns(history(spark, tables))


DESK_DRAWDOWNS_SQL = f"""
WITH {PARSED_HISTORY},
v AS (SELECT dp_id, id, ts, amount FROM history WHERE ts IS NOT NULL AND amount IS NOT NULL),
h AS (
    SELECT *, max(amount) OVER (PARTITION BY dp_id ORDER BY ts, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
    FROM v
),
w AS (
    SELECT *, row_number() OVER (PARTITION BY dp_id ORDER BY high - amount DESC, ts, id) AS rk FROM h WHERE high > amount
),
s AS (
    SELECT w.dp_id, w.high - w.amount AS fall, v.id AS high_id, v.ts AS high_at, w.high AS high_amount,
           w.id AS low_id, w.ts AS low_at, w.amount AS low_amount,
           row_number() OVER (PARTITION BY w.dp_id ORDER BY v.ts, v.id) AS rk
    FROM w JOIN v ON v.dp_id = w.dp_id AND v.amount = w.high AND (v.ts, v.id) < (w.ts, w.id) WHERE w.rk = 1
)
SELECT dp_id, fall, high_id, high_at, high_amount, low_id, low_at, low_amount FROM s WHERE rk = 1
"""


def url_outages(urls: DataFrame, polls: DataFrame) -> DataFrame:
    """Each longest run of neighbouring poll rounds in which a URL gave no good answer.

    An outage is what lies between two good answers, so only those are read:
    requests without a reply need no rows of their own.
    """
    rounds = cut_lineage(polls.select("round_no").distinct().withColumn(
        "place", F.row_number().over(Window.orderBy("round_no"))))
    after_last = rounds.count() + 1
    good = (F.col("status") > 0) & (F.col("status") < 400) & F.coalesce("complete", F.lit(True))
    answered = polls.where(good).join(rounds, "round_no").select("url_id", "place").distinct()
    edges = urls.select("url_id", F.explode(F.array(F.lit(0), F.lit(after_last))).alias("place")).distinct()
    following = F.lead("place").over(Window.partitionBy("url_id").orderBy("place"))
    gaps = answered.union(edges).withColumn("following", following).where("following > place + 1").select(
        "url_id", (F.col("place") + 1).alias("from"), (F.col("following") - 1).alias("to"))
    first, last = rounds.toDF("first_round", "from"), rounds.toDF("last_round", "to")
    return urls.join(gaps, "url_id").join(first, "from").join(last, "to").select(
        "url_id", "url", "first_round", "last_round", (F.col("to") - F.col("from") + 1).cast("bigint").alias("failed_rounds"),
        (F.col("to") < after_last - 1).alias("recovered"))


def url_outages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Outages of polled URLs: from which round to which each one failed without a break."""
    return url_outages(read_table(spark, tables, "poll_urls"), read_table(spark, tables, "poll_replies"))


URL_OUTAGES_SQL = """
WITH rounds AS (SELECT round_no, row_number() OVER (ORDER BY round_no) AS place FROM (SELECT DISTINCT round_no FROM poll_replies)),
asked AS (
    SELECT u.url_id, u.url, r.round_no, r.place,
           coalesce(bool_or(p.status > 0 AND p.status < 400 AND coalesce(p.complete, true)), false) AS good
    FROM poll_urls u CROSS JOIN rounds r LEFT JOIN poll_replies p ON p.url_id = u.url_id AND p.round_no = r.round_no
    GROUP BY ALL
),
failed AS (SELECT *, place - row_number() OVER (PARTITION BY url_id ORDER BY place) AS run FROM asked WHERE NOT good)
SELECT url_id, url, min(round_no) AS first_round, max(round_no) AS last_round, count(*) AS failed_rounds,
       max(place) < (SELECT max(place) FROM rounds) AS recovered
FROM failed GROUP BY url_id, url, run
"""
