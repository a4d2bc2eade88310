"""Jobs over the metric topic: flattened fields and per-minute statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.records import computed_once, with_document
from rillflow.functions.json_values import (epoch_in_range, is_object, json_number, json_raw_text, json_type,
                                            quote_numbers)
from rillflow.operators.windows import window_of
from rillflow.sources.tables import read_table


def metric_messages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "metric_msgs")


def is_metric(d: Column) -> Column:
    """Whether a parsed record has a text ``name``, an integer ``timestamp`` and an object ``fields``."""
    return (json_type(d, "$.name") == "STRING") & (json_type(d, "$.timestamp") == "BIGINT") & is_object(d, "$.fields")


def metric_fields(raw: DataFrame) -> DataFrame:
    """One row per measured field of each decodable metric record, with its tags.

    A record decodes when it is a JSON object with text ``name``, integer
    ``timestamp`` (epoch ms) and an object ``fields``.  ``raw`` has numbers as
    the message spells them.
    """
    spelled = F.try_variant_get(F.try_parse_json(quote_numbers(F.col("value"))), "$.fields", "map<string,variant>")
    staged = computed_once(with_document(raw.select("msg_id", "value"), F.col("value"), "d"), {"spelled": spelled})
    d = F.col("d")
    fields = F.try_variant_get(d, "$.fields", "map<string,variant>")
    exploded = (staged.where(is_metric(d))
                .select("msg_id", "spelled",
                        F.try_variant_get(d, "$.name", "string").alias("name"),
                        F.timestamp_millis(epoch_in_range(F.try_variant_get(d, "$.timestamp", "bigint")))
                        .alias("event_time"),
                        F.try_variant_get(d, "$.tags.cluster", "string").alias("cluster"),
                        F.try_variant_get(d, "$.tags.host_ip", "string").alias("host_ip"),
                        F.explode(fields).alias("field", "v")))
    nested = F.schema_of_variant("v").rlike("^(OBJECT|ARRAY)")
    return exploded.select("msg_id", "name", "event_time", "cluster", "host_ip", "field",
                           F.when(nested, json_raw_text(F.col("v")))
                           .otherwise(json_raw_text(F.element_at("spelled", F.col("field")))).alias("raw"),
                           json_number(F.col("v")).alias("num"))


def metric_fields_job(spark: SparkSession, tables: str) -> DataFrame:
    """One row per measured field of each metric record, with its tags."""
    return metric_fields(metric_messages(spark, tables))


METRIC_FIELDS_SQL = """
WITH docs AS (
    SELECT msg_id, value, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM metric_msgs
),
ok AS (
    SELECT * FROM docs
    WHERE json_type(j, '$.name') = 'VARCHAR' AND json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
      AND json_type(j, '$.fields') = 'OBJECT'
),
f AS (
    SELECT ok.msg_id, ok.value, json_extract_string(j, '$.name') AS name,
           epoch_ms(CAST(json_extract_string(j, '$.timestamp') AS BIGINT)) AS event_time,
           json_extract_string(j, '$.tags.cluster') AS cluster,
           json_extract_string(j, '$.tags.host_ip') AS host_ip,
           e.key AS field, e.type AS t, e.value AS v
    FROM ok, json_each(j -> '$.fields') AS e
)
SELECT msg_id, name, event_time, cluster, host_ip, field,
       CASE WHEN t = 'NULL' THEN NULL WHEN t = 'VARCHAR' THEN v ->> '$'
            WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(nullif(regexp_extract(
                regexp_extract(value, '"fields"\\s*:\\s*(\\{[^{}]*\\})', 1),
                '"' || field || '"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1), ''), CAST(v AS VARCHAR))
            ELSE CAST(v AS VARCHAR) END AS raw,
       CASE WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(CAST(v AS VARCHAR) AS DOUBLE)
            WHEN t = 'VARCHAR' AND regexp_full_match(v ->> '$', '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN CAST(v ->> '$' AS DOUBLE) END AS num
FROM f
"""


def minute_stats(fields: DataFrame, size: str = "1 minute") -> DataFrame:
    """Per host, metric, field and minute: count, mean and max of numeric values."""
    usable = fields.where(F.col("host_ip").isNotNull() & F.col("num").isNotNull())
    return (usable.groupBy("host_ip", "name", "field", window_of("event_time", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("num").alias("mean_value"),
                 F.max("num").alias("max_value"))
            .select("host_ip", "name", "field", F.col("w.start").alias("window_start"),
                    "n", "mean_value", "max_value"))


def metric_minute_stats_job(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean and maximum per host, metric, field and minute."""
    return minute_stats(metric_fields(metric_messages(spark, tables)))


METRIC_MINUTE_STATS_SQL = f"""
WITH m AS ({METRIC_FIELDS_SQL})
SELECT host_ip, name, field,
       epoch_ms(CAST(floor(epoch_ms(event_time) / 60000.0) AS BIGINT) * 60000) AS window_start,
       count(*) AS n, avg(num) AS mean_value, max(num) AS max_value
FROM m WHERE host_ip IS NOT NULL AND num IS NOT NULL
GROUP BY ALL
"""
