"""Sessions, windows and window joins on streams equal those on tables, and let go of their state.

Each stream ends with made-up rows long after the others, which close everything before them.
"""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from rillflow.plans import devices, pairs, text_feeds
from rillflow.sources.tables import SCHEMAS, read_table
from rillflow.streaming import text as stream_text
from rillflow.streaming.keyed import ttl_dedup_stream
from streams import land_in_files
from support import data_dir

END = dt.datetime(2024, 6, 1)


def run(spark, folder, table, rows, order, build, name):
    """Rows a stream emits over four files in ``order``, and what its state holds at the end."""
    source = land_in_files(rows, order, 4, os.path.join(folder, name))
    stream = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1).parquet(source)
    query = (build(stream).writeStream.outputMode("append").format("memory").queryName(name)
             .option("checkpointLocation", os.path.join(folder, f"{name}_state")).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.table(name).collect(), sum(s["numRowsTotal"] for s in query.lastProgress["stateOperators"])


def action_rows(spark):
    """Actions with gaps of exactly the session limit, and closing rows on both sides."""
    def action(n, user, behavior, at):
        value = {"behavior": behavior, "categoryId": 1, "itemId": n, "timestamp": int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), "userId": user}
        return 10 ** 9 + n, 0, n, at, json.dumps(value)

    start = dt.datetime(2024, 5, 1)
    added = [action(n, -5, "cart" if n % 2 else "buy", start + dt.timedelta(seconds=s)) for n, s in enumerate([0, 2, 4, 6.001, 20])]
    added += [action(10 + n, -9 - n, behavior, END + dt.timedelta(days=n // 2)) for n, behavior in enumerate(["cart", "buy"] * 2)]
    return read_table(spark, data_dir("sf0.001"), "action_log").union(spark.createDataFrame(added, SCHEMAS["action_log"]))


def test_shared_sessions(spark, scratch_dir):
    raw = action_rows(spark)
    found, left = run(spark, scratch_dir, "action_log", raw.withColumn("n", F.unix_timestamp("arrived_at")), "n", pairs.cart_buy_sessions, "sessions")
    expected = [r for r in pairs.cart_buy_sessions(raw).collect() if r.session_start < END + dt.timedelta(days=1)]
    assert sorted(found) == sorted(expected) and len(found) > 20
    assert sorted((r.carts, r.buys) for r in found if r.user_id == -5) == [([], [4]), ([1], [0, 2]), ([3], [])]
    assert left == 2


def test_window_join(spark, scratch_dir):
    raw = action_rows(spark)
    found, left = run(spark, scratch_dir, "action_log", raw.withColumn("n", F.unix_timestamp("arrived_at")), "n",
                      lambda stream: pairs.cart_buy_pairs(stream, watermark="13 hours"), "pairs")
    assert sorted(found) == sorted(pairs.cart_buy_pairs(raw).collect()) and found
    assert left <= 4


def test_word_sessions_and_windows(spark, scratch_dir):
    last = spark.createDataFrame([(10 ** 9, "words", END, "end")], SCHEMAS["text_lines"])
    lines = read_table(spark, data_dir("sf0.001"), "text_lines").union(last)
    for name, build, batch in (("word_sessions", stream_text.session_counts, text_feeds.session_counts),
                               ("word_windows", text_feeds.arrival_window_counts, text_feeds.arrival_window_counts)):
        found, left = run(spark, scratch_dir, "text_lines", lines.withColumn("n", F.unix_timestamp("arrived_at")), "n", build, name)
        assert sorted(found) == sorted(r for r in batch(lines).collect() if r.word != "end")
        assert left == 1


def test_silent_devices_leave_no_state(spark, scratch_dir):
    ms = int(END.timestamp() * 1000)
    last = spark.createDataFrame([("end", ms, 1, None, None, None, None, None)], SCHEMAS["device_readings"])
    readings = read_table(spark, data_dir("sf0.001"), "device_readings").union(last)
    found, left = run(spark, scratch_dir, "device_readings", readings, "event_time", ttl_dedup_stream, "ttl_state")
    assert sorted(map(tuple, found)) == sorted(map(tuple, devices.ttl_dedup(readings).collect()))
    assert left == 1
