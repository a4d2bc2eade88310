"""Jobs that leave something behind: rates of streams, corrected SQL tables, abandoned carts, start positions."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from rillflow.plans import actions
from rillflow.sinks.writers import jdbc_append, jdbc_read
from rillflow.sources.tables import SCHEMAS, read_table
from rillflow.streaming.actions import correct_topn_table, input_metrics_observed
from rillflow.streaming.changes import recorded_start
from rillflow.streaming.rates import RateTable, stream_rates
from streams import land_in_files
from support import data_dir

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def rows(df, columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_rates_of_a_stream_add_up_to_the_batch_counts(spark, scratch_dir):
    raw = read_table(spark, data_dir("sf0.001"), "action_log")
    src, path = land_in_files(raw, "msg_id", 3, os.path.join(scratch_dir, "src")), os.path.join(scratch_dir, "rates")
    listener = RateTable(spark, path)
    spark.streams.addListener(listener)
    try:
        stream = spark.readStream.schema(SCHEMAS["action_log"]).option("maxFilesPerTrigger", 1).parquet(src)
        (input_metrics_observed(stream).writeStream.format("noop").option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
         .trigger(availableNow=True).start().awaitTermination())
        deadline = time.monotonic() + 60
        while time.monotonic() < deadline and not (os.path.exists(path) and stream_rates(spark, path).count() == 3):
            time.sleep(0.5)
    finally:
        spark.streams.removeListener(listener)
    sums = [F.sum(c) for c in ("records", "bytes", "parsed", "dirty")]
    rates = stream_rates(spark, path)
    assert rates.count() == 3 and rates.where("records_per_sec > 0").count() == 3
    assert rates.agg(*sums).first() == actions.input_metrics(raw).agg(*sums).first()


def test_corrections_bring_the_sql_table_to_the_full_recount(spark):
    """One stored row is made up: an item that the recount no longer ranks."""
    raw = read_table(spark, data_dir("sf0.001"), "action_log")
    url, columns = "jdbc:derby:memory:corrected;create=true", ["create_date", "item_id", "buy_count"]
    old, new = actions.topn_sink_rows(actions.hot_items(raw)), actions.full_recount(raw)
    old = old.union(old.limit(1).select(F.lit(-1).cast("long"), "buy_count", "create_date"))
    corrections = actions.topn_corrections(old, new)
    assert {r.action for r in corrections.select("action").distinct().collect()} == {"insert", "update", "delete"}
    jdbc_append(old, url, "ranking", DERBY)
    for _ in range(2):
        correct_topn_table(corrections, url, "ranking", DERBY)
        assert rows(jdbc_read(spark, url, "ranking", DERBY), columns) == rows(new, columns)


def test_abandoned_carts_are_written_to_their_own_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "abandoned")
    report = actions.report_carts(actions.cart_outcomes(read_table(spark, data_dir("sf0.001"), "action_log")), path)
    lost = {r.cart_date: r.n for r in spark.read.parquet(path).groupBy("cart_date").agg(F.count("*").alias("n")).collect()}
    expected = report.groupBy("cart_date").agg(F.sum(F.col("carts") - F.col("converted")).alias("n")).where("n > 0").collect()
    assert lost and lost == {r.cart_date: r.n for r in expected}


def test_a_restarted_reader_keeps_its_first_start(spark, scratch_dir):
    path, first = os.path.join(scratch_dir, "start"), dt.datetime(2024, 3, 18, 0, 0, 0, 5)
    assert recorded_start(spark, path, first) == first
    assert recorded_start(spark, path, first + dt.timedelta(days=1)) == first
