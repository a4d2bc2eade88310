"""Explicit schemas of the raw inputs and a reader for table folders.

Sources never infer a schema: each input is read with the DDL below, so a
drifting producer fails loudly instead of silently changing types.  With
Parquet the explicit schema also lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rillflow.session import ensure_utc

SCHEMAS = {
    "action_log": "msg_id bigint, topic_partition int, topic_offset bigint, "
                  "arrived_at timestamp, value string",
    "change_log": "position bigint, topic string, msg_key string, value string, "
                  "arrived_at timestamp",
    "fpl_history": "id bigint, dp_id string, datatime string, fpl_amount string",
    "student_roster": "id bigint, name string, password string, age int",
    "student_msgs": "msg_id bigint, arrived_at timestamp, value string",
    "metric_msgs": "msg_id bigint, arrived_at timestamp, value string",
    "device_readings": "device_no string, event_time bigint, rec_offset bigint, "
                       "speed double, lat double, lon double, status string, "
                       "payload string",
    "hash_snapshots": "snap_id bigint, hash_key string, polled_at timestamp, "
                      "data map<string,string>",
    "text_lines": "line_id bigint, feed string, arrived_at timestamp, line string",
    "counter_ticks": "tick_id bigint, key string, value bigint, ts bigint, run_no int",
    "api_calls": "call_id bigint, url string, payload string, sent_at timestamp",
    "api_replies": "call_id bigint, attempt int, status int, body string, "
                   "replied_at timestamp",
    "poll_urls": "url_id bigint, url string",
    "poll_replies": "url_id bigint, round_no int, status int, body string, complete boolean, "
                    "replied_at timestamp",
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from a folder of ``<name>.parquet`` files.

    Also pins the session clock to UTC, which every time rule here assumes.
    """
    ensure_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table folder as a file stream with the same explicit schema."""
    ensure_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(base, name))
