"""Plans that shuffle only what they need, with the same rows.  All records are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from rillflow.operators.sequence import previous_row, running_count
from rillflow.plans import actions, changes
from rillflow.sources.tables import SCHEMAS, read_table
from support import data_dir

NOON = dt.datetime(2024, 3, 4, 12)
DAY = 24 * 3600


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def action(msg_id, behavior, seconds, item=1, **others):
    """An action some seconds after noon."""
    at = round((NOON.replace(tzinfo=dt.timezone.utc).timestamp() + seconds) * 1000)
    value = json.dumps({"userId": 1, "itemId": item, "categoryId": 5, "behavior": behavior, "timestamp": at} | others)
    return msg_id, 0, msg_id, NOON, value


def test_cart_outcomes_read_the_actions_once(spark):
    plan = plan_of(actions.cart_outcomes(read_table(spark, data_dir("sf0.001"), "action_log")))
    assert plan.count("FileScan") == 1


def test_waits_of_carts_over_odd_actions(spark):
    rows = [action(1, "cart", 0), action(2, "cart", 0), action(3, "cart", 0, categoryId=None), action(4, "buy", DAY),
            action(5, "cart", -0.001, item=2), action(6, "rebuy", DAY, item=2),
            action(7, "cart", 5, item=3), action(8, "buy", 5, item=3), action(9, "buy", 4, item=3),
            action(10, "Cart", 0, item=4), action(11, None, 0, item=4), (12, 0, 12, NOON, None), (13, 0, 13, NOON, "{")]
    found = actions.cart_outcomes(spark.createDataFrame(rows, SCHEMAS["action_log"]))
    assert sorted(found.select("item_id", "category_id", "event_time", "wait_ms").collect(), key=str) == sorted([
        (1, 5, NOON, DAY * 1000), (1, None, NOON, DAY * 1000),
        (2, 5, NOON - dt.timedelta(milliseconds=1), None), (3, 5, NOON + dt.timedelta(seconds=5), 0)], key=str)


def test_a_filter_on_ingested_actions_runs_before_their_shuffle(spark):
    raw = read_table(spark, data_dir("sf0.001"), "action_log")
    above, below = plan_of(actions.ingest_actions(raw).where("behavior = 'cart'")).split("Exchange")
    assert "= cart)" not in above and "= cart)" in below


def test_only_byte_identical_actions_are_copies(spark):
    rows = [action(7, "buy", 0), action(3, "buy", 0), action(5, "buy", 0), action(4, "buy", 0, item="1"),
            action(6, "buy", 0, note="x"), action(9, None, 0, categoryId=None), action(8, None, 0, categoryId=None),
            action(1, "buy", 0, item="x"), (2, 0, 2, NOON, None)]
    found = actions.ingest_actions(spark.createDataFrame(rows, SCHEMAS["action_log"]).repartition(4, "msg_id"))
    assert sorted(found.collect()) == [
        *[(i, 1, 1, 5, "buy", NOON, NOON.date()) for i in (3, 4, 6)], (8, 1, 1, None, None, NOON, NOON.date())]


def change(position, op, row_id, pos, second, file="log.1"):
    """A change of a P&L row some seconds after the epoch; its amount is the record's position."""
    image = {"id": row_id, "dp_id": "d", "datatime": None, "fpl_amount": str(position)}
    value = {"before": image if op == "d" else None, "after": None if op == "d" else image,
             "source": {"file": file, "pos": pos}, "op": op, "ts_ms": second * 1000}
    return position, "s.db.fpl_overview", None, NOON, json.dumps(value)


def test_scans_join_only_keys_that_span_buckets(spark):
    rows = [(key, at) for key in (None, "a", "b", "c") for at in (None, *range(9 if key in (None, "b") else 2))]
    df = spark.createDataFrame([*rows, *((f"k{i}", i) for i in range(40))], "k string, at long")
    plain = Window.partitionBy("k").orderBy("at")
    expected = df.select("k", "at", F.lead("at").over(plain).alias("next_at"), F.count(F.lit(1)).over(plain).alias("n"))
    found = running_count(previous_row(df, ["k"], ["at"], ["at"], "next_", rows_per_bucket=4, backwards=True),
                          ["k"], ["at"], "n", rows_per_bucket=3)
    assert sorted(found.select(*expected.columns).collect(), key=str) == sorted(expected.collect(), key=str)
    assert "SortMergeJoin" not in plan_of(found)


def test_row_versions_of_odd_changes(spark):
    rows = [change(1, "c", 1, 10, 1), change(2, "u", 1, 9, 2), change(3, "u", 1, 9, 2), change(4, "d", 1, 11, 3),
            change(5, "c", 1, 2, 4, "log.2"), change(6, "c", None, 1, 5), change(7, "c", None, 2, 6),
            change(8, "c", 2, None, 7), change(9, "u", 2, 1, 8), change(10, "x", 2, 2, 9)]
    raw = spark.createDataFrame(rows, "position long, topic string, msg_key string, arrived_at timestamp, value string")
    found = changes.row_versions(raw.coalesce(1), rows_per_bucket=2)
    second = F.unix_seconds
    assert sorted(found.select("id", "version_no", second("valid_from"), second("valid_to")).collect(), key=str) == sorted([
        (1, 1, 2, 1), (1, 2, 1, 3), (1, 3, 4, None), (None, 1, 5, None), (None, 2, 6, None), (2, 1, 7, None), (2, 2, 8, None)], key=str)
    assert "SortMergeJoin" not in plan_of(found)
