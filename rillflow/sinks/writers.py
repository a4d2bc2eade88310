"""Batch and micro-batch writers: SQL tables, files, topics and the console.

Streaming sinks here are ``foreachBatch`` functions.  Each write carries the
micro-batch id, and SQL appends note in a ledger how far each batch got, so a
replay after a failure adds only the rows that are missing.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# --------------------------------------------------------------------------
# SQL databases over JDBC
# --------------------------------------------------------------------------

LEDGER_SCHEMA = "batch_id bigint, state int"
BEGUN, DONE = 0, 1


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 1000, isolation: str | None = None) -> None:
    """Append rows in batched INSERTs; failures raise (nothing is swallowed)."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).mode("append"))
    if isolation:
        writer = writer.option("isolationLevel", isolation)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def jdbc_read(spark, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Scan a table in parallel ranges of a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions or 8))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def batch_state(spark, url: str, ledger: str, batch_id: int, properties: dict | None = None) -> int | None:
    """What the ledger says of a micro-batch: ``BEGUN``, ``DONE`` or None if it is new.

    The ledger is created if missing; one that can't be read raises.
    """
    jdbc_append(spark.createDataFrame([], LEDGER_SCHEMA), url, ledger, properties)
    noted = jdbc_read(spark, url, ledger, properties).where(F.col("batch_id") == batch_id)
    return noted.agg(F.max("state")).first()[0]


def jdbc_batch_writer(url: str, table: str, properties: dict | None = None,
                      batch_size: int = 1000, ledger: str | None = None,
                      key: list[str] | None = None,
                      prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each micro-batch once.

    With ``ledger`` (a table name) every micro-batch is noted before and after
    its rows.  A replayed batch that is done is skipped.  One that broke off may
    have left some of its rows, so those whose ``key`` columns the table already
    holds are left out.
    """
    if ledger and not key:
        raise ValueError("a ledger needs the key columns that identify a row")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = prepare(batch) if prepare else batch
        if not ledger:
            jdbc_append(rows, url, table, properties, batch_size)
            return
        state = batch_state(spark, url, ledger, batch_id, properties)
        if state == DONE:
            return

        def note(reached: int) -> None:
            jdbc_append(spark.createDataFrame([(batch_id, reached)], LEDGER_SCHEMA), url, ledger, properties)

        if state is None:
            note(BEGUN)
        else:
            jdbc_append(rows.limit(0), url, table, properties)
            rows = rows.join(jdbc_read(spark, url, table, properties).select(*key), key, "left_anti").select(*rows.columns)
        jdbc_append(rows, url, table, properties, batch_size)
        note(DONE)
    return write


def jdbc_merge(changes: DataFrame, url: str, table: str, key: list[str], properties: dict | None = None) -> None:
    """Replace the rows of a SQL table that share a key with ``changes``; other rows stay.

    ``changes`` has the table's columns and ``deleted``; rows marked so are only
    removed.  Spark's tasks load them into a table of their own, from which the
    database merges them in one transaction, so readers never see half of them
    and merging them again changes nothing.
    """
    spark, staging = changes.sparkSession, f"changes_{uuid.uuid4().hex[:16]}"
    jvm = spark.sparkContext._jvm
    quote = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier
    columns = ", ".join(quote(c) for c in changes.columns if c != "deleted")
    same = " AND ".join(f"s.{quote(c)} = {table}.{quote(c)}" for c in key)
    settings = jvm.java.util.Properties()
    for name, value in (properties or {}).items():
        settings.setProperty(name, value)
    jdbc_append(changes.withColumn("deleted", F.col("deleted").cast("int")), url, staging, properties)
    connection = jvm.java.sql.DriverManager.getConnection(url, settings)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        statement.executeUpdate(f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {same})")
        statement.executeUpdate(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging} WHERE {quote('deleted')} = 0")
        connection.commit()
        statement.executeUpdate(f"DROP TABLE {staging}")
        connection.commit()
    finally:
        connection.rollback()
        connection.close()


# --------------------------------------------------------------------------
# Files and warehouse tables
# --------------------------------------------------------------------------

def write_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                      mode: str = "append", fmt: str = "parquet") -> None:
    """Write one folder per value of the partition columns (e.g. routes, dates)."""
    df.write.mode(mode).partitionBy(*partition_cols).format(fmt).save(path)


def write_batch(rows: DataFrame, path: str, batch_id: int, fmt: str = "parquet", by: list[str] | None = None) -> None:
    """Write one micro-batch as its own partition, or one below each value of the columns ``by``.

    What an earlier try left there is replaced.
    """
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*(by or []), "batch_id").format(fmt).save(path))


def warehouse_insert(df: DataFrame, table: str) -> None:
    """Insert into an existing warehouse table by position, or create it."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        df.write.insertInto(table)
    else:
        df.write.saveAsTable(table)


def split_writer(main_path: str, side_path: str, flag_col: str, fmt: str = "parquet"):
    """``foreachBatch`` function writing every row to main and flagged rows to side.

    The batch is read once and persisted for the two writes.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.drop(flag_col), main_path, batch_id, fmt)
            write_batch(batch.where(F.col(flag_col)).drop(flag_col), side_path, batch_id, fmt)
        finally:
            batch.unpersist()
    return write


def quarantine_writer(ok_path: str, bad_path: str, status_col: str = "status",
                      bad_value: str = "bad", metrics: dict | None = None):
    """``foreachBatch`` function: good rows to ``ok_path``, bad rows to the
    quarantine ``bad_path``; the number of bad rows per batch is added to
    ``metrics['dirty']`` (a dict the caller publishes)."""
    counters = metrics if metrics is not None else {}

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            bad = batch.where(F.col(status_col) == bad_value)
            write_batch(batch.where(F.col(status_col) != bad_value), ok_path, batch_id)
            write_batch(bad, bad_path, batch_id)
            counters["dirty"] = counters.get("dirty", 0) + bad.count()
        finally:
            batch.unpersist()
    return write


# --------------------------------------------------------------------------
# Message topics and the console
# --------------------------------------------------------------------------

def to_topic_records(df: DataFrame, value_col: str, key_col: str | None = None) -> DataFrame:
    """Shape rows as topic records: string ``key`` (a record id) and ``value``."""
    cols = [F.col(value_col).cast("string").alias("value")]
    if key_col:
        cols.insert(0, F.col(key_col).cast("string").alias("key"))
    return df.select(*cols)


def topic_stream_writer(df: DataFrame, servers: str, topic: str, checkpoint: str,
                        value_col: str, key_col: str | None = None):
    """Start a streaming write to a message topic (at-least-once delivery).

    Consumers de-duplicate on the record key, which is a deterministic id.
    Needs the Kafka connector on the classpath.
    """
    return (to_topic_records(df, value_col, key_col).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def console_writer(df: DataFrame, label: str | None = None):
    """Print rows with an optional label column."""
    out = df.withColumn("label", F.lit(label)) if label else df
    return out.writeStream.format("console").option("truncate", "false")
