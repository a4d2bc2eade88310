"""Delays and daily reports on small topics.  All records are made up for the tests."""

import datetime as dt
import json

from rillflow.plans.lateness import watermark_delays
from rillflow.plans.topic_health import TOPICS, print_topic_health, topic_health
from rillflow.sources.tables import SCHEMAS

START = dt.datetime(2024, 3, 4)


def action(msg_id, arrived_s, ms, behavior="buy"):
    value = json.dumps({"behavior": behavior, "itemId": 1, "timestamp": ms, "userId": 1})
    return msg_id, 0, msg_id, START + dt.timedelta(seconds=arrived_s), value


def test_delays_keep_exactly_the_wanted_shares(spark):
    times = [(n * 7919) % 50 * 60_000 + n for n in range(200)]
    rows = [action(n, n // 2, ms, "pv" if n % 5 == 0 else "buy") for n, ms in enumerate(times)]
    needed = []
    for n, ms in enumerate(times):
        if n % 5:
            latest = max(times[:n])
            needed += [max(0, latest - (ms // 120_000 + k) * 120_000 + 1) for k in range(1, 6)]
    expected = []
    for share in (500, 900, 1000):
        delay = min(d for d in needed if sum(x <= d for x in needed) * 1000 >= share * len(needed))
        expected.append((share, delay, sum(x <= delay for x in needed), len(needed)))
    table = spark.createDataFrame(rows, SCHEMAS["action_log"])
    assert sorted(map(tuple, watermark_delays(table, (500, 900, 1000), rows_per_bucket=20).collect())) == expected
    assert watermark_delays(table.where("msg_id = 0")).count() == 0


def test_records_are_empty_bad_copies_or_fresh(spark, capsys):
    day = 86_400
    good = action(0, 0, 5)
    rows = [good, action(1, 10, 5), action(2, day, 5), action(3, day + 1, 6),
            (4, 0, 4, START + dt.timedelta(seconds=day + 3.5), None), (5, 0, 5, START + dt.timedelta(seconds=day + 3.5), ""),
            (6, 0, 6, START + dt.timedelta(seconds=3 * day), good[-1] + " x")]
    topics = {name: spark.createDataFrame([], SCHEMAS[name]) for name in TOPICS}
    topics["action_log"] = spark.createDataFrame(rows, SCHEMAS["action_log"])
    health = topic_health(topics)
    first = START.date()
    assert sorted(map(tuple, health.collect())) == [
        ("action_log", first, 2, 0, 0, 1, 1, 10.0),
        ("action_log", first + dt.timedelta(days=1), 4, 1, 1, 1, 1, day - 10.0),
        ("action_log", first + dt.timedelta(days=3), 1, 0, 1, 0, 0, 2 * day - 3.5)]
    print_topic_health(health, "nightly")
    assert capsys.readouterr().out.count("nightly") == 3
