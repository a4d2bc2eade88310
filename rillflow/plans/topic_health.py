"""Daily health of the message topics: what arrived, what was unusable and how long a topic was silent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.records import decode_actions, decode_envelopes, decode_students, with_document
from rillflow.operators.sequence import DEFAULT_ROWS_PER_BUCKET, previous_row
from rillflow.plans.sql_fragments import DECODED_ACTIONS, DECODED_CHANGES, DECODED_STUDENTS
from rillflow.plans.telemetry import is_metric
from rillflow.session import cut_lineage
from rillflow.sources.tables import read_table

# Each topic's record number and the step that leaves only records that decode.
TOPICS = {
    "action_log": ("msg_id", lambda df: decode_actions(df).where("ok")),
    "change_log": ("position", decode_envelopes),
    "student_msgs": ("msg_id", lambda df: decode_students(df).where("ok")),
    "metric_msgs": ("msg_id", lambda df: with_document(df, F.col("value"), "d").where(is_metric(F.col("d")))),
}


def topic_health(topics: dict[str, DataFrame], rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One row per topic and day of arrival, from the raw tables of ``TOPICS``.

    A record is empty (null), bad (doesn't decode), a copy (an earlier record of
    the topic has the same text) or fresh.  Texts are compared by digest; only
    the first arrival of each is needed, so copies meet in partial aggregates.
    ``longest_gap_s`` is the longest silence before a record of the day.
    """
    def merged(part) -> DataFrame:
        return reduce(DataFrame.union, [part(name, df, *TOPICS[name]) for name, df in topics.items()])

    records = merged(lambda name, df, number, _: df.select(
        F.lit(name).alias("topic"), "arrived_at", F.col(number).alias("number"), F.col("value").isNull().alias("empty")))
    usable = cut_lineage(merged(lambda name, df, _, decode: decode(df).select(
        F.lit(name).alias("topic"), "arrived_at", F.unhex(F.sha2("value", 256)).alias("digest"))))
    first = usable.groupBy("topic", "digest").agg(F.min("arrived_at").alias("arrived_at"))
    spaced = previous_row(records, ["topic"], ["arrived_at", "number"], ["arrived_at"], rows_per_bucket=rows_per_bucket)
    gap = (F.unix_micros("arrived_at") - F.unix_micros("prev_arrived_at")) / 1_000_000

    def daily(df: DataFrame, **counts) -> DataFrame:
        names = ("records", "empty", "usable", "fresh", "longest_gap_s")
        return df.groupBy("topic", F.to_date("arrived_at").alias("day")).agg(
            *[counts.get(n, F.lit(None).cast("double" if n == "longest_gap_s" else "bigint")).alias(n) for n in names])

    days = daily(spaced, records=F.count("*"), empty=F.count_if("empty"), longest_gap_s=F.max(gap)).union(
        daily(usable, usable=F.count("*"))).union(daily(first, fresh=F.count("*"))).groupBy("topic", "day").agg(
            *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("records", "empty", "usable", "fresh")],
            F.max("longest_gap_s").alias("longest_gap_s"))
    return days.select("topic", "day", "records", "empty", (F.col("records") - F.col("empty") - F.col("usable")).alias("bad"),
                       (F.col("usable") - F.col("fresh")).alias("copies"), "fresh", "longest_gap_s")


def print_topic_health(health: DataFrame, label: str, days: int = 30) -> None:
    """Print the latest ``days`` days of the report, each row with the label."""
    latest = health.select(F.lit(label).alias("label"), "*").orderBy(F.desc("day"), "topic")
    latest.show(days * len(TOPICS), truncate=False)


def topic_health_job(spark: SparkSession, tables: str) -> DataFrame:
    """Daily records, empty, undecodable and repeated ones and the longest silence of all topics."""
    return topic_health({name: read_table(spark, tables, name) for name in TOPICS})


TOPIC_HEALTH_SQL = f"""
WITH {DECODED_ACTIONS}, {DECODED_CHANGES}, {DECODED_STUDENTS},
metric_docs AS (SELECT arrived_at, value, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM metric_msgs),
records AS (
    SELECT 'action_log' AS topic, arrived_at, msg_id AS number, value FROM action_log
    UNION ALL SELECT 'change_log', arrived_at, position, value FROM change_log
    UNION ALL SELECT 'student_msgs', arrived_at, msg_id, value FROM student_msgs
    UNION ALL SELECT 'metric_msgs', arrived_at, msg_id, value FROM metric_msgs
),
usable AS (
    SELECT 'action_log' AS topic, arrived_at, value FROM decoded
    UNION ALL SELECT 'change_log', arrived_at, j::VARCHAR FROM changes
    UNION ALL SELECT 'student_msgs', arrived_at, value FROM students
    UNION ALL SELECT 'metric_msgs', arrived_at, value FROM metric_docs
    WHERE json_type(j, '$.name') = 'VARCHAR' AND json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
      AND json_type(j, '$.fields') = 'OBJECT'
),
spaced AS (
    SELECT *, (epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (PARTITION BY topic ORDER BY arrived_at, number)) / 1e6 AS gap
    FROM records
),
days AS (
    SELECT topic, arrived_at::DATE AS day, count(*) AS records, count(*) - count(value) AS empty, max(gap) AS longest_gap_s
    FROM spaced GROUP BY 1, 2
),
good AS (SELECT topic, arrived_at::DATE AS day, count(*) AS usable FROM usable GROUP BY 1, 2),
firsts AS (SELECT topic, min(arrived_at)::DATE AS day FROM usable GROUP BY topic, value),
news AS (SELECT topic, day, count(*) AS fresh FROM firsts GROUP BY 1, 2)
SELECT topic, day, records, empty, records - empty - coalesce(usable, 0) AS bad,
       coalesce(usable, 0) - coalesce(fresh, 0) AS copies, coalesce(fresh, 0) AS fresh, longest_gap_s
FROM days LEFT JOIN good USING (topic, day) LEFT JOIN news USING (topic, day)
"""
