"""Operator cases on small hand-built rows, including odd ones."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from rillflow.functions.calendar import legacy_year_week, year_week
from rillflow.functions.text import split_keep_inner, tokenize
from rillflow.operators.sequence import BUCKET_COL, previous_row, running_aggregate, with_bucket
from rillflow.plans import actions, counters, devices, hashes, text_feeds
from rillflow.plans.changes import enrich_changes
from rillflow.sources.tables import SCHEMAS, read_table
from support import data_dir


def _action(msg_id, item, behavior, ts_s, user=1):
    return (msg_id, 0, msg_id, dt.datetime(2024, 1, 1),
            json.dumps({"behavior": behavior, "categoryId": 1, "itemId": item,
                        "timestamp": ts_s * 1000, "userId": user}))


ACTION_DDL = "msg_id bigint, topic_partition int, topic_offset bigint, arrived_at timestamp, value string"


def test_hot_items_ranks_and_ties(spark):
    rows = [_action(1, 1, "buy", 601), _action(2, 1, "buy", 602), _action(3, 2, "buy", 603),
            _action(4, 3, "buy", 604), _action(5, 4, "buy", 605), _action(6, 4, "buy", 606),
            _action(7, 4, "rebuy", 607), _action(8, 9, "BUY", 607), _action(9, 5, "pv", 2000)]
    df = spark.createDataFrame(rows, ACTION_DDL)
    out = actions.hot_items(df).orderBy("window_end", "rank").collect()
    by_end = {}
    for r in out:
        by_end.setdefault(int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()), []).append(
            (r.item_id, r.buy_count))
    assert sorted(by_end) == [720, 840, 960, 1080, 1200]
    for end, items in by_end.items():
        assert items == [(4, 3), (1, 2), (2, 1)], end


def test_hot_items_drops_late_purchases(spark):
    # An event far ahead moves the watermark; a later purchase for a closed window is dropped.
    rows = [_action(1, 1, "buy", 601), _action(2, 2, "pv", 5000), _action(3, 3, "buy", 602)]
    df = spark.createDataFrame(rows, ACTION_DDL)
    items = {r.item_id for r in actions.hot_items(df).collect()}
    assert items == {1}


def test_decode_actions_odd_values(spark):
    values = ['{"itemId":"7","userId":1,"timestamp":1000,"behavior":"buy"}',
              '{"itemId":" 7","userId":1,"timestamp":1000}', '{"itemId":7.5,"userId":1,"timestamp":1}',
              '{"itemId":7,"userId":1', "", None, "[1,2]", '{"itemId":-3,"userId":1,"timestamp":5}',
              '{"itemId":"-3","userId":1,"timestamp":5}']
    rows = [(i, 0, i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)]
    out = {r.msg_id: r for r in actions.decode_action_rows(spark.createDataFrame(rows, ACTION_DDL)).collect()}
    assert out[0].ok and out[0].item_id == 7
    assert [out[i].ok for i in range(1, 7)] == [False] * 6
    assert out[7].ok and out[7].item_id == -3
    assert not out[8].ok


def test_running_aggregate_bucketed_equals_single(spark):
    rows = [(k, i, (i * 7919) % 13) for k in ("hot", "cold") for i in range(1, 400)
            if k == "hot" or i % 9 == 0]
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint")
    aggs = {"s": ("sum", F.col("v")), "mx": ("max", F.col("v")), "c": ("count", F.lit(1))}
    single = running_aggregate(df, ["k"], ["o"], aggs).orderBy("k", "o").collect()
    split = running_aggregate(df, ["k"], ["o"], aggs, rows_per_bucket=17).orderBy("k", "o").collect()
    assert single == split
    excl = running_aggregate(df, ["k"], ["o"], {"m": ("max", F.col("v"))}, inclusive=False,
                             rows_per_bucket=23).orderBy("k", "o").collect()
    assert excl[0].m is None


def test_previous_row_bucketed_equals_single(spark):
    rows = [("d", t, t) for t in range(0, 3000, 7)] + [("e", 5, 1)]
    df = spark.createDataFrame(rows, "k string, t bigint, x bigint")
    a = previous_row(df, ["k"], ["t"], ["x"]).orderBy("k", "t").collect()
    b = previous_row(df, ["k"], ["t"], ["x"], rows_per_bucket=11).orderBy("k", "t").collect()
    assert a == b
    assert a[1].prev_x == 0


def test_ttl_dedup_refreshes_on_every_reading(spark):
    times = [100, 102, 104, 106, 108, 110, 113, 117]
    rows = [("a", t * 1000, i, 1.0, 0.0, 0.0, "ok", None) for i, t in enumerate(times)]
    rows.append(rows[0])  # an identical copy is a separate reading
    df = spark.createDataFrame(rows, "device_no string, event_time bigint, rec_offset bigint, "
                                     "speed double, lat double, lon double, status string, payload string")
    kept = sorted(r.event_time // 1000 for r in devices.ttl_dedup(df, rows_per_bucket=3).collect())
    assert kept == [100, 113, 117]


def test_latest_frames_fixture(spark):
    rows = [("a", 101000, 9), ("a", 103000, 2), ("a", 103000, 3), ("b", 106000, 4)]
    df = spark.createDataFrame([(d, t, o, None, 0.0, 0.0, None, None) for d, t, o in rows],
                               "device_no string, event_time bigint, rec_offset bigint, speed double, "
                               "lat double, lon double, status string, payload string")
    out = sorted((r.stat_time, r.device_no, r.rec_offset) for r in devices.latest_frames(df).collect())
    assert out == [("19700101000145000", "a", 3), ("19700101000150000", "a", 3),
                   ("19700101000150000", "b", 4), ("19700101000155000", "b", 4)]


def test_calendar_fixtures(spark):
    days = ["2022-01-01", "2022-01-02", "2022-07-17", "2024-01-01", "2024-12-31", "2024-03-16",
            "2024-03-17"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(
        "d", year_week(F.to_date("d")).alias("yw"), legacy_year_week(F.to_date("d")).alias("lg"))
    got = {r.d: (r.yw, r.lg) for r in df.collect()}
    assert got["2022-01-01"] == (202152, "20201")
    assert got["2022-01-02"] == (202201, "20202")
    assert got["2022-07-17"] == (202229, "202030")
    assert got["2024-01-01"] == (202353, "20221")
    assert got["2024-12-31"] == (202452, "20221")
    assert got["2024-03-16"][0] == 202410 and got["2024-03-17"] == (202411, "202212")


def test_text_splitting(spark):
    df = spark.createDataFrame([("Héllo, a_b İx",), ("a,",), (",b",), (",,",), ("",), ("a,b,c",)],
                               "s string")
    rows = df.select("s", tokenize(F.col("s")).alias("t"),
                     split_keep_inner(F.col("s"), ",").alias("p")).collect()
    got = {r.s: (r.t, r.p) for r in rows}
    assert got["Héllo, a_b İx"][0] == ["h", "llo", "a_b", "i", "x"]
    assert got["a,"][1] == ["a"] and got[",b"][1] == ["", "b"]
    assert got[",,"][1] == [] and got[""][1] == [] and got["a,b,c"][1] == ["a", "b", "c"]


def _lines(spark, feed, lines_with_secs):
    rows = [(i + 1, feed, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s), line)
            for i, (s, line) in enumerate(lines_with_secs)]
    return spark.createDataFrame(rows, "line_id bigint, feed string, arrived_at timestamp, line string")


def test_session_sum_gap_rule(spark):
    df = _lines(spark, "words", [(100, "w"), (110, "w"), (121, "w")])
    out = sorted((r.session_start.second + r.session_start.minute * 60, r.total)
                 for r in text_feeds.session_counts(df, rows_per_bucket=1).collect())
    assert out == [(100, 2), (121, 1)]


def test_count_window_sum_groups(spark):
    df = _lines(spark, "words", [(i, "x") for i in range(12)] + [(20, "  y")])
    out = sorted((r.word, r.group_no, r.total, r.last_line_id)
                 for r in text_feeds.count_window_sum(df, rows_per_bucket=4).collect())
    assert out == [("x", 1, 5, 5), ("x", 2, 5, 10)]


def test_key_sequence_counts_replays_once(spark):
    rows = [(i, "k", v, i, 1) for i, v in enumerate(range(1, 8))]
    rows += [(100 + v, "k", v, 1000 + v, 2) for v in (6, 7, 8, 9)]
    df = spark.createDataFrame(rows, "tick_id bigint, key string, value bigint, ts bigint, run_no int")
    seqs = [r.seq for r in counters.key_sequence(df, rows_per_bucket=3).orderBy("value").collect()]
    assert seqs == list(range(9))
    totals = counters.keyed_totals(df).first()
    assert (totals.ticks, totals.total, totals.total_valid) == (9, 45, 45)


def test_side_output_share_and_replay_stability(spark):
    df = spark.range(20000).select(F.col("id").alias("tick_id"), F.lit("k").alias("key"),
                                   F.col("id").alias("value"))
    flagged = counters.side_output_split(df)
    share = flagged.where("in_side").count() / 20000
    assert 0.18 <= share <= 0.22
    again = counters.side_output_split(df.withColumn("tick_id", F.col("tick_id") + 1_000_000))
    a = {r.value for r in flagged.where("in_side").collect()}
    b = {r.value for r in again.where("in_side").collect()}
    assert a == b


def test_hash_values_numeric_comparison(spark):
    df = spark.createDataFrame([(1, "h", dt.datetime(2024, 1, 1), {"a": "9", "b": "10", "c": " 12",
                                                                  "d": "99999999999", "e": None})],
                               "snap_id bigint, hash_key string, polled_at timestamp, data map<string,string>")
    best = hashes.hash_window_max(df).first()
    assert (best.field, best.value) == ("b", 10)
    vals = {r.field: r.int_value for r in hashes.hash_fields(df).collect()}
    assert vals == {"a": 9, "b": 10, "c": None, "d": None, "e": None}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approx_hot_items_error_bound(spark, scale):
    from support import data_dir
    raw = actions.actions(spark, data_dir(scale))
    approx = {(r.window_end, r.rank): (r.item_id, r.approx_count)
              for r in actions.approx_hot_items(raw).collect()}
    exact = actions.sliding_item_counts(raw)
    counts = {}
    for r in exact.collect():
        counts.setdefault(r.window_end, {})[r.item_id] = r.buy_count
    for (end, rank), (item, est) in approx.items():
        c = counts[end]
        total = sum(c.values())
        third = sorted(c.values(), reverse=True)[:3][-1]
        assert abs(est - c[item]) <= 0.01 * total
        assert c[item] >= third - 0.02 * total
    for end, c in counts.items():
        listed = sum(1 for (e, _r) in approx if e == end)
        assert listed == min(3, len(c))


def test_enrichment_fixture(spark):
    hist = spark.createDataFrame([
        (1, "A", "2022-05-31 23:59:59", "999"), (2, "A", "2022-06-01 00:00:00", "500"),
        (3, "A", "2022-06-20 12:00:00", "500"), (4, "A", "2022-07-11 00:00:00", "100"),
        (5, "A", "2022-07-17 23:59:59", "90"), (6, "A", "2022-07-18 00:00:00", "800"),
        (7, "B", "2022-06-15 08:00:00", "-20"), (8, "B", "0000-00-00 00:00:00", "5"),
        (9, "B", "2022-06-16 08:00:00", " N/A ")],
        "id bigint, dp_id string, datatime string, fpl_amount string")

    def env(pos, dp):
        after = {"id": pos, "dp_id": dp, "datatime": "2022-07-19 10:00:00", "fpl_amount": "1.00"}
        return (pos, "s.db.fpl_overview", "{}", json.dumps({"before": None, "after": after,
                                                           "op": "c", "ts_ms": 0}),
                dt.datetime(2022, 7, 19))
    changes = spark.createDataFrame([env(1, "A"), env(2, "B"), env(3, "C")],
                                    "position bigint, topic string, msg_key string, value string, "
                                    "arrived_at timestamp")
    out = {r.dp_id: r for r in enrich_changes(changes, hist, dt.date(2022, 7, 20)).collect()}
    a, b, c = out["A"], out["B"], out["C"]
    assert (float(a.lastweek_fpl_amount), a.lastweek_yw) == (100.0, 202229)
    assert (float(a.lastmonth_fpl_amount), a.lastmonth_yw) == (500.0, 202222)
    assert (b.lastweek_fpl_amount, b.lastweek_yw) == (None, None)
    assert (float(b.lastmonth_fpl_amount), b.lastmonth_yw) == (-20.0, 202224)
    assert c.lastweek_yw is None and c.lastmonth_yw is None


def test_sessions_bucketed_equal_single_on_table(spark):
    from support import data_dir
    lines = text_feeds.lines(spark, data_dir("sf0.001"))
    cols = ["word", "session_start", "session_end", "total"]
    single = text_feeds.session_counts(lines).select(cols).collect()
    split = text_feeds.session_counts(lines, rows_per_bucket=7).select(cols).collect()
    assert sorted(single) == sorted(split)


def test_session_cogroup_bucketed_equal_single(spark):
    from pyspark.sql import Row
    from rillflow.operators.joins import session_cogroup
    # Made-up cart and purchase rows for two users, arrival times in seconds.
    carts = [(1, 100, 1, 11), (1, 101, 2, 12), (1, 120, 5, 15), (2, 100, 7, 17)]
    buys = [(1, 102, 3, 13), (1, 104, 4, 14), (2, 103, 8, 18), (2, 105, 9, 19)]
    ddl = "user_id long, t long, msg_id long, item_id long"

    def frame(rows):
        return (spark.createDataFrame(rows, ddl)
                .withColumn("arrived_at", F.timestamp_seconds("t")).drop("t"))
    out = session_cogroup(frame(carts), frame(buys), "user_id", "arrived_at", "msg_id",
                          "item_id", 2, "carts", "buys")
    got = sorted((r.user_id, r.carts, r.buys) for r in out.collect())
    assert got == [(1, [11, 12], [13, 14]), (1, [15], []), (2, [], [18, 19]), (2, [17], [])]
    assert isinstance(out.first(), Row)


def test_union_all_is_a_bag_union(spark):
    from rillflow.operators.routing import route_names, union_all
    df = spark.createDataFrame([(1,), (2,)], "id long")
    assert union_all(df, df).count() == 4
    routed = route_names(df, [("even", F.col("id") % 2 == 0), ("odd", F.col("id") % 2 == 1),
                              ("all", F.lit(True))])
    assert sorted((r.id, r.route) for r in routed.collect()) == [
        (1, "all"), (1, "odd"), (2, "all"), (2, "even")]


def test_key_by_reuses_the_shuffle(spark):
    from rillflow.operators.routing import key_by
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    keyed = key_by(df, "k", partitions=4)
    plan = keyed.groupBy("k").agg(F.sum("v"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert keyed.groupBy("k").count().count() == 7


def test_fold_summary_matches_sequential_fold():
    import random
    from rillflow.operators.running import apply_fold, fold_summary
    rng = random.Random(7)
    for _ in range(300):
        n = rng.choice([0, 1, 2, 5, 63, 64, 65, 66, 130, 500])
        big = rng.random() < 0.5
        xs = [rng.randrange(-2**62, 2**62) if big else rng.randrange(0, 50) for _ in range(n)]
        acc = rng.randrange(-2**62, 2**62) if big else rng.randrange(0, 50)
        expected = acc
        for x in xs:
            expected = (expected + x) // 2
        assert apply_fold(acc, *fold_summary(xs)) == expected


def test_read_from_offsets_dict_and_latest(spark):
    from rillflow.plans.actions import read_from_offsets
    rows = [(p, o, dt.datetime(2024, 1, 1), f"v{p}-{o}") for p in (0, 1, 2) for o in range(5)]
    df = spark.createDataFrame(rows, "topic_partition int, topic_offset long, arrived_at timestamp, "
                                     "value string")
    out = read_from_offsets(df, {0: 3, 1: "latest", 2: "earliest"})
    got = sorted((r.topic_partition, r.topic_offset) for r in out.collect())
    assert got == [(0, 3), (0, 4)] + [(2, o) for o in range(5)]


def test_cached_dimension_reloads_on_schedule(spark):
    from rillflow.streaming.changes import CachedDimension
    now = [0.0]
    dim = CachedDimension(lambda: spark.createDataFrame([("A", 1)], "dp_id string, v int"),
                          refresh_seconds=300, clock=lambda: now[0])
    dim.get()
    now[0] = 299
    dim.get()
    assert dim.loads == 1
    now[0] = 300
    dim.get()
    assert dim.loads == 2


def test_offset_tumbling_windows_fixture(spark):
    df = _lines(spark, "words", [(102, "w"), (103, "w"), (107, "w"), (108, "w")])
    out = sorted((int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()) % 3600,
                  r.total) for r in text_feeds.arrival_window_counts(df, "5 seconds", "3 seconds")
                 .collect())
    assert out == [(98, 1), (103, 2), (108, 1)]


def test_window_join_fixture(spark):
    from rillflow.operators.joins import window_join
    left = spark.createDataFrame([(1, 101, 1)], "user_id long, t long, cart_msg_id long") \
        .withColumn("event_time", F.timestamp_seconds("t")).drop("t")
    right = spark.createDataFrame([(1, 104, 2), (1, 105, 3)], "user_id long, t long, buy_msg_id long") \
        .withColumn("event_time", F.timestamp_seconds("t")).drop("t")
    out = window_join(left, right, ["user_id"], "event_time", "5 seconds").collect()
    assert [(r.cart_msg_id, r.buy_msg_id) for r in out] == [(1, 2)]


def test_session_cogroup_fixture(spark):
    from rillflow.operators.joins import session_cogroup
    ddl = "user_id long, t long, msg_id long, item_id long"
    left = spark.createDataFrame([(1, 101, 1, 101)], ddl)
    right = spark.createDataFrame([(1, 103, 2, 103), (1, 110, 3, 110)], ddl)
    left, right = [d.withColumn("arrived_at", F.timestamp_seconds("t")).drop("t")
                   for d in (left, right)]
    out = session_cogroup(left, right, "user_id", "arrived_at", "msg_id", "item_id", 2)
    got = sorted((r.left, r.right) for r in out.collect())
    assert got == [([], [110]), ([101], [103])]


def test_hot_items_many_buckets_on_larger_table(spark):
    """The multi-bucket watermark replay on a table with late and re-delivered rows."""
    from support import data_dir
    from rillflow.sources.tables import read_table
    raw = read_table(spark, data_dir("sf0.01"), "action_log")
    single = sorted(actions.hot_items(raw).collect())
    split = sorted(actions.hot_items(raw, rows_per_bucket=1000).collect())
    assert single == split


def test_buckets_hold_equal_row_counts_despite_outlier_and_hot_key(spark):
    rows = spark.range(60_000).selectExpr("if(id % 3 = 0, id, 0) AS k", "id AS o").union(
        spark.sql("SELECT 0L AS k, 9000000000000L AS o"))
    sizes = [r["count"] for r in with_bucket(rows, ["k"], ["o"]).groupBy(BUCKET_COL).count().collect()]
    assert sum(sizes) == 60_001
    assert max(sizes) <= 2 * sum(sizes) / len(sizes)


def test_device_frames_hold_every_device_once_whatever_their_number_of_parts(spark):
    from rillflow.plans.devices import frames_per_window, latest_frames
    rows = [(f"d{i}", 1_000 * t, 10 * i + t, float(t), None, None, "on", None) for i in range(20) for t in (1, 2)]
    latest = latest_frames(spark.createDataFrame(rows, SCHEMAS["device_readings"]))
    frames = frames_per_window(latest, parts=4).collect()
    assert max(len(f.frame) for f in frames) < 20
    for end in {f.window_end for f in frames}:
        held = sorted((r.device_no, r.event_time, r.speed) for f in frames if f.window_end == end for r in f.frame)
        assert held == sorted((f"d{i}", 2_000, 2.0) for i in range(20))


def test_topn_corrections_turn_the_old_rows_into_the_recount(spark):
    raw = read_table(spark, data_dir("sf0.001"), "action_log")
    old, new = actions.topn_sink_rows(actions.hot_items(raw)), actions.full_recount(raw)
    corrections = actions.topn_corrections(old, new)
    once = actions.apply_corrections(old, corrections)
    assert sorted(once.collect()) == sorted(new.collect())
    assert sorted(actions.apply_corrections(once, corrections).collect()) == sorted(new.collect())


def test_open_row_versions_are_the_current_state(spark):
    from rillflow.plans import changes
    raw = read_table(spark, data_dir("sf0.001"), "change_log")
    current = changes.row_versions(raw).where("valid_to is null").select("id", "dp_id", "datatime", "fpl_amount")
    assert sorted(current.collect(), key=str) == sorted(changes.current_state(raw).collect(), key=str)
