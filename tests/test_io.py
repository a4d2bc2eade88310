"""Sources and sinks exercised offline: JDBC (embedded Derby), files,
warehouse tables, polling sources with static data and a fake HTTP transport."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from rillflow.operators.routing import fail_on_bad
from rillflow.plans import counters, hashes
from rillflow.sinks.writers import ( split_writer, warehouse_insert,
                                    )
from rillflow.sources.http import Response, call_service
from rillflow.sources.polling import register_polling_sources
from rillflow.sources.tables import SCHEMAS, read_table
from support import data_dir

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_side_output_two_destinations(spark, scratch_dir):
    ticks = counters.side_output_split(read_table(spark, data_dir("sf0.001"), "counter_ticks"))
    main, side = os.path.join(scratch_dir, "main"), os.path.join(scratch_dir, "side")
    split_writer(main, side, "in_side")(ticks, 7)
    assert spark.read.parquet(main).count() == ticks.count()
    assert spark.read.parquet(side).count() == ticks.where("in_side").count()


def test_fail_mode_stops_on_bad_tick(spark):
    ticks = read_table(spark, data_dir("sf0.001"), "counter_ticks")
    checked = fail_on_bad(ticks, counters.is_bad(), "bad tick")
    with pytest.raises(Exception):
        checked.write.format("noop").mode("overwrite").save()
    assert fail_on_bad(ticks.where("value % 10 <> 0"), counters.is_bad(), "x").count() > 0


def test_warehouse_insert_appends_by_position(spark):
    from rillflow.plans import text_feeds
    lines = read_table(spark, data_dir("sf0.001"), "text_lines")
    rows = text_feeds.warehouse_lines(lines)
    spark.sql("DROP TABLE IF EXISTS warehouse_pairs")
    warehouse_insert(rows, "warehouse_pairs")
    warehouse_insert(rows, "warehouse_pairs")
    assert spark.table("warehouse_pairs").count() == 2 * rows.count()
    spark.sql("DROP TABLE warehouse_pairs")


def test_hash_poll_source_batch_and_stream(spark, scratch_dir):
    register_polling_sources(spark)
    # Hash contents are made up for the test.
    data = {"hash:a": {"x": "9", "y": "10"}, "hash:b": {"z": "n/a"}}
    opts = {"keys": "hash:a,hash:b", "static_data": json.dumps(data), "items_per_partition": "1"}
    polled = spark.read.format("hash_poll").options(**opts).load()
    assert polled.count() == 2
    snap = polled.withColumn("snap_id", F.monotonically_increasing_id())
    fields = hashes.hash_fields(snap)
    assert sorted((r.field, r.int_value) for r in fields.collect()) == [
        ("x", 9), ("y", 10), ("z", None)]
    stream = spark.readStream.format("hash_poll").options(**opts).load()
    out = os.path.join(scratch_dir, "polls")
    for _ in range(2):
        q = (stream.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
             .trigger(availableNow=True).start())
        q.awaitTermination(120)
        q.stop()
    rounds = spark.read.parquet(out).groupBy("round").count().collect()
    assert len(rounds) == 2 and all(r["count"] == 2 for r in rounds)


def test_call_service_bounded_retries_and_errors(spark):
    class FakeGateway:
        """Stands in for the HTTP service: replies are made up for the test."""

        def __call__(self, method, url, headers, body, timeout):
            if "fail" in url:
                return Response(500, "<html>error</html>")
            if "slow" in url:
                return Response(0, None)
            return Response(200, '{"code":"0000",\n"msg":"ok"}')

    reqs = spark.createDataFrame([(1, "https://ok.invalid/a", "{}"),
                                  (2, "https://fail.invalid/b", "{}"),
                                  (3, "https://slow.invalid/c", None)],
                                 "call_id long, url string, payload string")
    out = call_service(reqs, "url", "payload", transport_factory=FakeGateway, retries=2,
                       concurrency=2, keep=["call_id"])
    got = {r.call_id: r for r in out.collect()}
    assert got[1].status == 200 and got[1].error is None and got[1].attempts == 1
    assert got[2].status == 500 and got[2].error == "http 500" and got[2].attempts == 3
    assert got[3].status == 0 and got[3].error == "timeout" and got[3].attempts == 3


def test_quarantine_writer_counts_dirty_rows(spark, scratch_dir):
    from rillflow.sinks.writers import quarantine_writer
    ticks = counters.validate_quarantine(read_table(spark, data_dir("sf0.001"), "counter_ticks"))
    metrics = {}
    ok, bad = os.path.join(scratch_dir, "ok"), os.path.join(scratch_dir, "bad")
    quarantine_writer(ok, bad, metrics=metrics)(ticks, 3)
    n_bad = ticks.where("status = 'bad'").count()
    assert metrics["dirty"] == n_bad == spark.read.parquet(bad).count()
    assert spark.read.parquet(ok).count() == ticks.count() - n_bad


def test_input_metrics_observed_leaves_rows_unchanged(spark):
    from pyspark.sql import Observation
    from rillflow.plans import actions
    from rillflow.streaming.actions import input_metrics_observed
    raw = read_table(spark, data_dir("sf0.001"), "action_log")
    obs = Observation("input")
    passed = input_metrics_observed(raw, obs)
    assert passed.columns == raw.columns
    assert passed.count() == raw.count()
    m = obs.get
    assert m["records"] == raw.count() and m["parsed"] + m["dirty"] == m["records"]
    totals = actions.input_metrics(raw).agg(F.sum("parsed"), F.sum("bytes")).first()
    assert m["parsed"] == totals[0] and m["bytes"] == totals[1]


def test_live_gateway_gives_the_rows_of_its_recorded_replies(spark):
    from rillflow.plans import gateway
    from rillflow.sources.http import urllib_transport
    # Requests and replies are made up for the test.
    at = dt.datetime(2024, 3, 4)
    good, body = '{"code":"7","phoneNum":"1","province":null}', '{"code":"0000",\n"msg":"ok"}'
    calls = spark.createDataFrame([(i, f"https://gateway.invalid/{i}", p, at) for i, p in
                                   enumerate([good, good, good, '{"code":', good])], SCHEMAS["api_calls"])
    answers = {0: [(200, body)], 1: [(500, "<html>"), (200, "ok")], 2: [(0, None)] * 3, 3: [(200, body)]}
    replies = spark.createDataFrame([(i, n + 1, *answer, at) for i, tries in answers.items()
                                     for n, answer in enumerate(tries)], SCHEMAS["api_replies"])

    class Replay:
        """Answers each URL with its recorded replies, one after the other."""

        def __init__(self):
            self.tried = {}

        def __call__(self, method, url, headers, text, timeout):
            call = int(url.rsplit("/", 1)[1])
            self.tried[call] = self.tried.get(call, 0) + 1
            return Response(*answers[call][self.tried[call] - 1]) if call in answers else Response(None, None, "refused")

    live, recorded = gateway.answered(calls, transport_factory=Replay), gateway.recorded(calls, replies)
    for shape in (gateway.signed_responses, gateway.fetch_bodies):
        assert sorted(shape(live).collect()) == sorted(shape(recorded).collect())
    rows = {r.call_id: (r.interface_sign, r.status, r.err_message, r.response_body)
            for r in gateway.signed_responses(recorded).collect()}
    assert rows == {0: ("7", 200, None, body), 1: ("7", 200, None, "null"), 2: ("7", 0, "timeout", "null"),
                    3: (None, None, "bad request", body), 4: ("7", None, "no reply", "null")}
    unknown = urllib_transport("GET", "http://nowhere.invalid/", {}, None, 5)
    assert unknown.status is None and unknown.error
