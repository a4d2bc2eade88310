"""Reading message topics as streams or batches.

With the Kafka connector on the classpath, ``topic_stream`` reads a topic
directly.  The same jobs also run over a folder of landed topic files
(one column per record field, as the tables in this repository), which is
how backfills and tests feed them.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.session import ensure_utc


def starting_offsets_json(topic: str, starts: dict[int, int | str]) -> str:
    """Kafka ``startingOffsets`` JSON: -2 is earliest, -1 is latest."""
    codes = {"earliest": -2, "latest": -1}
    return json.dumps({topic: {str(p): codes.get(o, o) for p, o in starts.items()}})


def topic_stream(spark: SparkSession, servers: str, topic: str,
                 starting: str | dict = "earliest", max_offsets: int | None = None) -> DataFrame:
    """Values of a topic as text, keys ignored.

    A stored position that no longer exists (deleted by retention) falls
    back to the earliest offset instead of failing (``failOnDataLoss``).
    """
    ensure_utc(spark)
    start = starting if isinstance(starting, str) else starting_offsets_json(topic, starting)
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", start)
              .option("failOnDataLoss", "false"))
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    return reader.load().select(
        F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("arrived_at"), F.col("value").cast("string").alias("value"))
