"""Publish the counts of running streams as a table.

Streams pass their counts on as observed metrics (``input_metrics_observed``);
the listener here writes one row for each micro-batch that had input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from rillflow.sinks.writers import write_batch

RATE_SCHEMA = ("query_id string, triggered_at timestamp, seconds double, records long, bytes long, parsed long, dirty long, "
               "batch_id long")


class RateTable(StreamingQueryListener):
    """Listener that adds each micro-batch's counts to the table at ``path``.

    Register it with ``spark.streams.addListener``.  A micro-batch reported again
    after a restart replaces its own row.  Streams without the metric ``name``
    are left out.
    """

    def __init__(self, spark: SparkSession, path: str, name: str = "input_metrics"):
        self.spark, self.path, self.name = spark, path, name

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        counts = progress.observedMetrics.get(self.name)
        if counts is None or not counts["records"]:
            return
        at = dt.datetime.fromisoformat(progress.timestamp.replace("Z", "+00:00"))
        row = (str(progress.id), at, progress.batchDuration / 1000, *(counts[c] for c in ("records", "bytes", "parsed", "dirty")))
        schema = RATE_SCHEMA.removesuffix(", batch_id long")
        write_batch(self.spark.createDataFrame([row], schema).coalesce(1), self.path, progress.batchId, by=["query_id"])


def stream_rates(spark: SparkSession, path: str) -> DataFrame:
    """One row for each micro-batch: its counts, and the records that it handled a second."""
    return spark.read.schema(RATE_SCHEMA).parquet(path).withColumn("records_per_sec", F.col("records") / F.col("seconds"))
