"""Streaming forms equal their batch forms, including across a stop and restart."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from rillflow.plans import actions, changes, counters, text_feeds
from rillflow.sources.tables import SCHEMAS, read_table
from rillflow.streaming import actions as stream_actions
from rillflow.streaming import changes as stream_changes
from rillflow.streaming import counters as stream_counters
from rillflow.streaming import text as stream_text
from streams import land_in_files
from support import data_dir


def _stream(spark, folder, table, per_trigger=1):
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", per_trigger)
            .parquet(folder))


def _run(query):
    query.awaitTermination()
    return query


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_resumable_totals_survive_restart(spark, scratch_dir):
    raw = read_table(spark, data_dir("sf0.001"), "counter_ticks")
    src = os.path.join(scratch_dir, "src")
    land_in_files(raw.where("run_no = 1"), "tick_id", 3, src)
    ckpt = os.path.join(scratch_dir, "ckpt")

    out = os.path.join(scratch_dir, "out")

    def keep(batch, batch_id):
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out)

    def run():
        totals = stream_counters.tick_totals(_stream(spark, src, "counter_ticks"))
        q = (totals.writeStream.outputMode("update").foreachBatch(keep)
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        _run(q)

    run()
    # The stop: run 2 (with replays of the last ticks) lands after the first run ended.
    land_in_files(raw.where("run_no = 2"), "tick_id", 3, src, start_index=10)
    run()
    latest = (spark.read.parquet(out).groupBy("key")
              .agg(F.max_by(F.struct("ticks", "total", "total_valid"), "batch_id").alias("t"))
              .select("key", "t.*"))
    expected = counters.keyed_totals(raw)
    cols = ["key", "ticks", "total", "total_valid"]
    assert _rows(latest, cols) == _rows(expected, cols)


def test_key_sequence_stream_equals_batch(spark, scratch_dir):
    raw = read_table(spark, data_dir("sf0.001"), "counter_ticks")
    src = land_in_files(raw, "tick_id", 4, os.path.join(scratch_dir, "src"))
    seq = stream_counters.key_sequence(_stream(spark, src, "counter_ticks"))
    _run(seq.writeStream.outputMode("append").format("memory").queryName("key_seq")
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
         .trigger(availableNow=True).start())
    cols = ["key", "value", "seq"]
    assert _rows(spark.table("key_seq"), cols) == _rows(counters.key_sequence(raw), cols)


def test_upgraded_job_goes_on_from_the_state_of_the_old_one(spark, scratch_dir):
    """Made-up ticks: run 1 misses value 3 of a key, which comes with the replays of run 2."""
    gap = [("gap", v, 1) for v in (1, 2, 4)] + [("gap", v, 2) for v in (2, 3, 4, 5)] + [("new", 7, 2), ("old", 9, 1)]
    extra = spark.createDataFrame([(10 ** 7 + i, k, v, 0, run) for i, (k, v, run) in enumerate(gap)], SCHEMAS["counter_ticks"])
    raw = read_table(spark, data_dir("sf0.001"), "counter_ticks").union(extra)

    def run(name, count, rows, files):
        src = land_in_files(rows, "tick_id", files, os.path.join(scratch_dir, name, "src"))
        checkpoint = os.path.join(scratch_dir, name, "ckpt")
        _run(count(_stream(spark, src, "counter_ticks")).writeStream.outputMode("update").format("memory").queryName(name)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        return checkpoint

    old = run("old_job", stream_counters.tick_totals, raw.where("run_no = 1"), 2)
    saved = stream_counters.saved_state(spark, old)
    run("new_job", lambda stream: stream_counters.carry_over(stream, saved), raw.where("run_no = 2"), 2)
    latest = (spark.table("new_job").groupBy("key")
              .agg(F.max_by(F.struct("seeded_total", "final_total", "last_seq"), "last_seq").alias("t")).select("key", "t.*"))
    batch = counters.carry_over(spark, counters.save_totals(raw.where("run_no = 1"), os.path.join(scratch_dir, "old")),
                                raw.where("run_no = 2"))
    cols = ["key", "seeded_total", "final_total", "last_seq"]
    by_key = {row[0]: row for row in _rows(batch, cols)}
    assert by_key["gap"] == ("gap", 7, 15, 4) and by_key["new"] == ("new", 0, 7, 0) and by_key.pop("old") == ("old", 9, 9, 0)
    fresh_keys = {r.key for r in raw.where("run_no = 2").select("key").distinct().collect()}
    assert _rows(latest, cols) == sorted(row for key, row in by_key.items() if key in fresh_keys)


def test_hot_items_stream_closes_windows(spark, scratch_dir):
    def act(msg_id, item, behavior, ts_s):
        return (msg_id, 0, msg_id, dt.datetime(2024, 1, 1),
                json.dumps({"behavior": behavior, "categoryId": 1, "itemId": item,
                            "timestamp": ts_s * 1000, "userId": 1}))
    rows = [act(1, 1, "buy", 601), act(2, 1, "buy", 602), act(3, 2, "buy", 603),
            act(4, 3, "buy", 604), act(5, 4, "buy", 605), act(6, 4, "buy", 606),
            act(7, 4, "buy", 607), act(8, 5, "pv", 5000)]
    df = spark.createDataFrame(rows, SCHEMAS["action_log"])
    src = land_in_files(df, "msg_id", 2, os.path.join(scratch_dir, "src"))
    out_path = os.path.join(scratch_dir, "out")

    def sink(ranked, batch_id):
        ranked.write.mode("append").parquet(out_path)
    _run(stream_actions.hot_items_query(_stream(spark, src, "action_log"),
                                        os.path.join(scratch_dir, "ckpt"), sink))
    got = spark.read.parquet(out_path)
    assert got.select("window_end").distinct().count() == 5
    assert _rows(got.where("rank = 1"), ["item_id", "buy_count"]) == [(4, 3)] * 5
    assert _rows(got.where("rank = 3"), ["item_id"]) == [(2,)] * 5


def test_mirror_writer_equals_batch_state(spark, scratch_dir):
    raw = read_table(spark, data_dir("sf0.001"), "change_log")
    src = land_in_files(raw, "position", 3, os.path.join(scratch_dir, "src"))
    target = os.path.join(scratch_dir, "mirror")
    writer = stream_changes.mirror_writer(target)
    q = (_stream(spark, src, "change_log").writeStream.foreachBatch(writer)
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
         .trigger(availableNow=True).start())
    _run(q)
    cols = ["id", "dp_id", "datatime", "fpl_amount"]
    mirrored = stream_changes.latest_mirror(spark, target)
    assert _rows(mirrored, cols) == _rows(changes.current_state(raw), cols)
    # Replaying the last micro-batch leaves the table unchanged.
    last = sorted(os.listdir(target))[-1]
    batch_id = int(last[1:])
    last_batch = spark.read.schema(SCHEMAS["change_log"]).parquet(
        os.path.join(src, sorted(f for f in os.listdir(src) if f.endswith(".parquet"))[-1]))
    writer(last_batch, batch_id)
    assert _rows(stream_changes.latest_mirror(spark, target), cols) == _rows(
        changes.current_state(raw), cols)


def test_enrich_stream_writes_json_without_nulls(spark, scratch_dir):
    folder = data_dir("sf0.001")
    raw = read_table(spark, folder, "change_log")
    hist = read_table(spark, folder, "fpl_history")
    src = land_in_files(raw, "position", 2, os.path.join(scratch_dir, "src"))
    out = os.path.join(scratch_dir, "out")
    _run(stream_changes.enrich_query(_stream(spark, src, "change_log"), hist, out,
                                     os.path.join(scratch_dir, "ckpt")))
    written = spark.read.json(out)
    expected = changes.enrich_changes(raw, hist)
    assert written.count() == expected.count()
    sample = json.loads(spark.read.text(out).first().value)
    assert all(v is not None for v in sample.values())


def test_word_count_stream_equals_batch(spark, scratch_dir):
    folder = data_dir("sf0.001")
    lines = text_feeds.feed(read_table(spark, folder, "text_lines"), "prose")
    text_dir = os.path.join(scratch_dir, "text")
    os.makedirs(text_dir)
    rows = [r.line for r in lines.orderBy("line_id").collect()]
    for i in range(2):
        with open(os.path.join(text_dir, f"part-{i}.txt"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(x.replace("\n", " ").replace("\r", " ") for x in rows[i::2]))
    _run(stream_text.word_count_query(spark, text_dir, os.path.join(scratch_dir, "ckpt"), "wc"))
    got = {r.word: r.occurrences for r in spark.table("wc").collect()}
    expected = {r.word: r.occurrences for r in text_feeds.word_count(lines).collect()}
    assert got == expected


def test_ingest_stream_lands_partitioned_table(spark, scratch_dir):
    raw = read_table(spark, data_dir("sf0.001"), "action_log")
    src = land_in_files(raw, "msg_id", 3, os.path.join(scratch_dir, "src"))
    table = os.path.join(scratch_dir, "table")
    quarantine = os.path.join(scratch_dir, "quarantine")
    _run(stream_actions.ingest_query(_stream(spark, src, "action_log"), table, quarantine,
                                     os.path.join(scratch_dir, "ckpt")))
    landed = spark.read.parquet(table)
    assert "event_date" in landed.columns
    expected = actions.ingest_actions(raw)
    assert landed.count() == expected.count()
    assert landed.select("msg_id").distinct().count() == landed.count()
    bad = spark.read.parquet(quarantine)
    assert bad.count() == actions.quarantined_actions(raw).count()


def test_ttl_dedup_stream_equals_batch(spark, scratch_dir):
    from rillflow.plans import devices
    from rillflow.streaming import keyed
    raw = read_table(spark, data_dir("sf0.001"), "device_readings")
    # Readings arrive in no order; land them in event-time order so batches follow time.
    src = land_in_files(raw, "event_time", 3, os.path.join(scratch_dir, "src"))
    out = keyed.ttl_dedup_stream(_stream(spark, src, "device_readings"))
    _run(out.writeStream.outputMode("append").format("memory").queryName("ttl")
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
         .trigger(availableNow=True).start())
    cols = ["device_no", "event_time", "rec_offset"]
    assert _rows(spark.table("ttl"), cols) == _rows(devices.ttl_dedup(raw), cols)


def test_count_window_stream_equals_batch(spark, scratch_dir):
    from rillflow.streaming import keyed
    lines = read_table(spark, data_dir("sf0.001"), "text_lines")
    src = land_in_files(lines, "line_id", 3, os.path.join(scratch_dir, "src"))
    words = text_feeds.words_of(_stream(spark, src, "text_lines"))
    out = keyed.count_window_stream(words)
    _run(out.writeStream.outputMode("append").format("memory").queryName("cw")
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
         .trigger(availableNow=True).start())
    cols = ["word", "group_no", "total", "last_line_id"]
    assert _rows(spark.table("cw"), cols) == _rows(text_feeds.count_window_sum(lines), cols)


def test_hot_items_stream_one_record_per_batch_equals_replay(spark, scratch_dir):
    """With one record per micro-batch the stream's watermark is exactly the
    per-record watermark the batch replay computes, so both agree."""
    import random
    rng = random.Random(3)
    rows = []
    t = 1_700_000_000
    for i in range(1, 21):
        t += rng.choice([1, 5, 30, 90])
        ts = t - (rng.choice([0, 0, 0, 200, 700]))  # some records arrive late
        behavior = rng.choice(["buy", "buy", "pv", "cart", "rebuy"])
        rows.append((i, 0, i, dt.datetime(2024, 1, 1), json.dumps(
            {"behavior": behavior, "categoryId": 1, "itemId": rng.randint(1, 4),
             "timestamp": ts * 1000, "userId": 1})))
    rows.append((99, 0, 99, dt.datetime(2024, 1, 1), json.dumps(
        {"behavior": "pv", "categoryId": 1, "itemId": 1, "timestamp": (t + 10**5) * 1000,
         "userId": 1})))
    df = spark.createDataFrame(rows, SCHEMAS["action_log"])
    src = os.path.join(scratch_dir, "src")
    for i, row in enumerate(rows):
        land_in_files(spark.createDataFrame([row], SCHEMAS["action_log"]), "msg_id", 1, src,
                      start_index=i)
    out_path = os.path.join(scratch_dir, "out")

    def sink(ranked, batch_id):
        ranked.write.mode("append").parquet(out_path)
    _run(stream_actions.hot_items_query(_stream(spark, src, "action_log"),
                                        os.path.join(scratch_dir, "ckpt"), sink))
    cols = ["window_end", "item_id", "buy_count", "rank"]
    assert _rows(spark.read.parquet(out_path), cols) == _rows(actions.hot_items(df), cols)


def test_latest_start_mode_equals_batch(spark, scratch_dir):
    raw = read_table(spark, data_dir("sf0.001"), "change_log")
    src = land_in_files(raw, "position", 2, os.path.join(scratch_dir, "src"))
    start = changes.LATEST_START
    kept = stream_changes.start_filter(_stream(spark, src, "change_log"), "latest", start)
    _run(kept.writeStream.format("memory").queryName("latest_changes")
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
         .trigger(availableNow=True).start())
    got = {r.position for r in spark.table("latest_changes").collect()}
    expected = {r.position for r in changes.latest_start(raw).collect()}
    assert got == expected


def test_cached_enrichment_writer_equals_batch(spark, scratch_dir):
    from rillflow.operators.enrich import last_week_max
    folder = data_dir("sf0.001")
    raw = read_table(spark, folder, "change_log")
    hist = read_table(spark, folder, "fpl_history")
    src = land_in_files(raw, "position", 2, os.path.join(scratch_dir, "src"))
    dim = stream_changes.CachedDimension(lambda: last_week_max(hist, changes.AS_OF), 300)
    out = os.path.join(scratch_dir, "out")
    writer = stream_changes.cached_enrichment_writer(dim, out)
    _run(_stream(spark, src, "change_log").writeStream.foreachBatch(writer)
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
         .trigger(availableNow=True).start())
    cols = ["position", "dp_id", "fpl_amount", "yw"]
    assert _rows(spark.read.parquet(out), cols) == _rows(changes.enrich_cached(raw, hist), cols)
    assert dim.loads == 1
