"""Purchases by hourly micro-batch and by shared buyers.  All actions are made up for the tests."""

import datetime as dt
import itertools
import json
import os
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from rillflow.plans.hourly_batches import hot_items_by_batch
from rillflow.plans.recommendations import bought_together
from rillflow.sources.tables import SCHEMAS
from rillflow.streaming.actions import hot_items_query
from streams import land_in_files

START = dt.datetime(2024, 3, 4)


def action(msg_id, hour, item, minute, behavior="buy", user=1):
    """An action that arrived in the given hour and happened ``minute`` minutes after the start."""
    at = int((START.replace(tzinfo=dt.timezone.utc).timestamp() + 60 * minute) * 1000)
    value = json.dumps({"behavior": behavior, "categoryId": 1, "itemId": item, "timestamp": at, "userId": user})
    return msg_id, 0, msg_id, START + dt.timedelta(hours=hour), value


def plain_replay(rows):
    """Runs the hourly batches one by one, as the stream does."""
    batches = [list(b) for _, b in itertools.groupby(sorted(rows, key=lambda r: r[3]), key=lambda r: r[3])] + [[]]
    open_windows, closed, marks, out = defaultdict(Counter), [], [], []
    latest = None
    for number, batch in enumerate(batches):
        for *_, value in batch:
            try:
                found = json.loads(value)
            except ValueError:
                continue
            ms = found["timestamp"]
            if found["behavior"] == "buy":
                for k in range(1, 6):
                    end = (ms // 120000 + k) * 120000
                    if not any(end <= mark for mark in closed):
                        open_windows[end][found["itemId"]] += 1
            latest = ms if latest is None else max(latest, ms)
        if marks and marks[-1] is not None:
            closed.append(marks[-1])
            for end in sorted(e for e in open_windows if e <= marks[-1]):
                best = sorted(open_windows.pop(end).items(), key=lambda x: (-x[1], x[0]))[:3]
                out += [(number, end, rank, item, count) for rank, (item, count) in enumerate(best, 1)]
        marks.append(None if latest is None else latest - 10000)
    return sorted(out)


def results(rows):
    return sorted((r.batch_no, int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), r.rank, r.item_id, r.buy_count)
                  for r in rows)


def test_hourly_batches_equal_a_plain_replay_and_the_stream(spark, scratch_dir):
    rng = np.random.default_rng(11)
    rows = [(0, 0, 0, START, "not json")]
    for n in range(1, 400):
        hour = int(rng.integers(1, 7))
        late = int(rng.choice([0, 0, 0, 30, 90, 200]))
        rows.append(action(n, hour, int(rng.integers(1, 6)), max(0, hour * 60 + int(rng.integers(60)) - late),
                           ["buy", "buy", "pv"][n % 3]))
    rows.append(action(400, 7, 9, 100))  # too late for every window, and the last batch
    rows.append(action(401, 7, 9, 470, "pv"))  # closes the rest in the empty batch
    expected = plain_replay(rows)
    assert {r[0] for r in expected} > {3, 8}
    table = spark.createDataFrame(rows, SCHEMAS["action_log"])
    assert results(hot_items_by_batch(table).collect()) == expected

    source = land_in_files(table.withColumn("hour", F.hour("arrived_at")), "hour", 8, os.path.join(scratch_dir, "in"))
    stream = spark.readStream.schema(SCHEMAS["action_log"]).option("maxFilesPerTrigger", 1).parquet(source)
    out = os.path.join(scratch_dir, "out")

    def sink(ranked, batch_id):
        ranked.withColumn("batch_no", F.lit(batch_id)).write.mode("append").parquet(out)

    hot_items_query(stream, os.path.join(scratch_dir, "state"), sink).awaitTermination()
    assert results(spark.read.parquet(out).collect()) == expected


def test_shared_buyers_are_counted_whole_for_users_with_many_items(spark):
    rng = np.random.default_rng(12)
    bought = {(0, item) for item in range(1, 2001)} | {(int(u), int(i)) for u, i in zip(rng.integers(1, 50, 600), rng.integers(1, 90, 600))}
    rows = [action(n, 0, item, 1, user=user) for n, (user, item) in enumerate(sorted(bought))]
    rows += [rows[5], action(10 ** 6, 0, 5000, 1, "pv")]
    items = defaultdict(set)
    for user, item in bought:
        items[user].add(item)
    both = defaultdict(Counter)
    for owned in items.values():
        for a in owned:
            both[a].update(owned - {a})
    expected = [(a, rank, b, n) for a, found in both.items()
                for rank, (b, n) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:10], 1)]
    found = bought_together(spark.createDataFrame(rows, SCHEMAS["action_log"]), block_items=300)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
