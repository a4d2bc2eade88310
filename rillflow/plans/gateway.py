"""Jobs over the notification gateway's requests and its recorded replies.

The live forms call the gateway with bounded concurrency, time-outs and retries.
For backfills and audits the gateway is replaced by its recorded replies:
the final reply of a call is the attempt with the highest number, found by
a partial + final aggregate and joined back to the calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.json_values import is_object, json_text, parse_whole_json
from rillflow.functions.records import with_document
from rillflow.functions.text import one_line
from rillflow.sources.http import call_service
from rillflow.sources.tables import read_table


def calls(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "api_calls")


def replies(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "api_replies")


def final_replies(reps: DataFrame) -> DataFrame:
    """Per call, the reply of the last attempt."""
    return (reps.groupBy("call_id")
            .agg(F.max_by(F.struct("status", "body"), "attempt").alias("r"))
            .select("call_id", F.col("r.status").alias("status"), F.col("r.body").alias("body")))


def recorded(cls: DataFrame, reps: DataFrame) -> DataFrame:
    """Requests with ``status`` and ``body`` of their final recorded reply."""
    return cls.join(final_replies(reps), "call_id", "left")


def answered(cls: DataFrame, **service) -> DataFrame:
    """Requests POSTed to their URLs, with ``status`` and ``body`` of the reply.

    ``service`` goes to ``call_service``: transport, concurrency, time-out, retries.
    """
    return call_service(cls, "url", "payload", keep=["call_id", "url", "payload", "sent_at"], **service)


def fetched_body() -> Column:
    """Response body on one line for status 200, else the empty string."""
    ok = (F.col("status") == 200) & F.col("body").isNotNull()
    return F.when(ok, one_line(F.col("body"))).otherwise(F.lit(""))


def fetch_bodies(replied: DataFrame) -> DataFrame:
    return replied.select("call_id", "url", fetched_body().alias("body"))


def http_fetch_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each request's final response body on one line, empty on error."""
    return fetch_bodies(recorded(calls(spark, tables), replies(spark, tables)))


HTTP_FETCH_SQL = """
WITH f0 AS (
    SELECT call_id, arg_max({'s': status, 'b': body}, attempt) AS r FROM api_replies GROUP BY call_id
),
f AS (SELECT call_id, r.s AS status, r.b AS body FROM f0)
SELECT c.call_id, c.url,
       CASE WHEN f.status = 200 AND f.body IS NOT NULL
            THEN regexp_replace(f.body, '[\\r\\n]', '', 'g') ELSE '' END AS body
FROM api_calls c LEFT JOIN f ON c.call_id = f.call_id
"""


def signed_responses(replied: DataFrame) -> DataFrame:
    """The gateway job's output row per request: request fields, final status,
    an error text instead of a failure, and the body when it is a JSON object."""
    joined = with_document(replied, F.col("payload"), "d")
    good = is_object(F.col("d"))
    status = F.when(good, F.col("status"))
    err = (F.when(~good, F.lit("bad request"))
           .when(F.col("status").isNull(), F.lit("no reply"))
           .when(F.col("status") == 200, F.lit(None).cast("string"))
           .when(F.col("status") == 0, F.lit("timeout"))
           .otherwise(F.concat(F.lit("http "), F.col("status").cast("string"))))
    body_ok = is_object(parse_whole_json(F.col("body")))
    return joined.select(
        "call_id",
        F.when(good, json_text(F.col("d"), "$.code")).alias("interface_sign"),
        F.when(good, json_text(F.col("d"), "$.phoneNum")).alias("phone_num"),
        F.when(good, json_text(F.col("d"), "$.province")).alias("province"),
        F.col("sent_at").alias("response_time"),
        status.alias("status"), err.alias("err_message"),
        F.when(body_ok, F.col("body")).otherwise(F.lit("null")).alias("response_body"))


def http_enrich_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each notification request with its gateway response, status and error text."""
    return signed_responses(recorded(calls(spark, tables), replies(spark, tables)))


HTTP_ENRICH_SQL = """
WITH f0 AS (
    SELECT call_id, arg_max({'s': status, 'b': body}, attempt) AS r FROM api_replies GROUP BY call_id
),
f AS (SELECT call_id, r.s AS status, r.b AS body FROM f0),
c AS (
    SELECT call_id, sent_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS j
    FROM api_calls
),
g AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS good FROM c)
SELECT g.call_id,
       CASE WHEN good THEN json_extract_string(j, '$.code') END AS interface_sign,
       CASE WHEN good THEN json_extract_string(j, '$.phoneNum') END AS phone_num,
       CASE WHEN good THEN json_extract_string(j, '$.province') END AS province,
       timezone('UTC', sent_at) AS response_time,
       CASE WHEN good THEN f.status END AS status,
       CASE WHEN NOT good THEN 'bad request' WHEN f.status IS NULL THEN 'no reply'
            WHEN f.status = 200 THEN NULL WHEN f.status = 0 THEN 'timeout'
            ELSE 'http ' || CAST(f.status AS VARCHAR) END AS err_message,
       CASE WHEN json_valid(f.body) AND json_type(f.body::JSON) = 'OBJECT' THEN f.body
            ELSE 'null' END AS response_body
FROM g LEFT JOIN f ON g.call_id = f.call_id
"""


def polled_records(urls: DataFrame, polls: DataFrame) -> DataFrame:
    """The record that each GET of a poll round emits: the body on one line.

    Failed requests, and bodies cut off while being read, give an empty record.
    """
    whole = polls.withColumn("body", F.when(F.col("complete"), F.col("body")))
    return whole.join(urls, "url_id").select("url_id", "round_no", "url", "status", fetched_body().alias("body"))


def http_poll_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stream records of a job that polls a list of URLs, from its recorded replies."""
    return polled_records(read_table(spark, tables, "poll_urls"), read_table(spark, tables, "poll_replies"))


HTTP_POLL_SQL = """
SELECT r.url_id, r.round_no, u.url, r.status,
       CASE WHEN r.status = 200 AND r.complete AND r.body IS NOT NULL
            THEN regexp_replace(r.body, '[\\r\\n]', '', 'g') ELSE '' END AS body
FROM poll_replies r JOIN poll_urls u ON u.url_id = r.url_id
"""
