"""Records that no parser expects must be rejected, not fail the job.  All are made up for the tests."""

import datetime

from pyspark.sql import functions as F

from rillflow.functions.records import decode_actions
from rillflow.functions.text import split_keep_inner, trim_control
from rillflow.plans.actions import approx_hot_items
from rillflow.plans.changes import normalize
from rillflow.plans.gateway import signed_responses
from rillflow.plans.telemetry import metric_fields


def action(item, ts, behavior="buy"):
    return f'{{"behavior":"{behavior}","categoryId":1,"itemId":{item},"timestamp":{ts},"userId":1}}'


def test_actions_with_impossible_times_and_trailing_line_breaks_are_rejected(spark):
    values = [action(1, 1709510400000), action(1, 9000000000000000000), action('"7\\n"', 1709510400000)]
    rows = decode_actions(spark.createDataFrame([(v,) for v in values], "value string")).collect()
    assert [(r.ok, r.reject_reason) for r in rows] == [(True, None), (False, "bad timestamp"), (False, "bad itemId")]


def test_a_flat_window_over_many_items_still_has_a_top_three(spark):
    at = datetime.datetime(2024, 3, 4)
    values = [(i, at, action(i, 1709510400000)) for i in range(6000)]
    top = approx_hot_items(spark.createDataFrame(values, "msg_id long, arrived_at timestamp, value string")).collect()
    assert {(r.rank, r.item_id, r.approx_count) for r in top} == {(1, 0, 1), (2, 1, 1), (3, 2, 1)}


def test_numbers_keep_their_spelling_and_trailing_text_is_no_record(spark):
    message = ('{"name":"disk","timestamp":1709510400000,"tags":{},"fields":'
               '{"mount":"/{d} 1, \\"2\\"","used":42.00,"free":1e3,"n":-7,"list":[1,2]}}')
    fields = metric_fields(spark.createDataFrame([(1, message)], "msg_id long, value string")).collect()
    assert {r.field: (r.raw, r.num) for r in fields} == {
        "mount": ('/{d} 1, "2"', None), "used": ("42.00", 42.0), "free": ("1e3", 1000.0), "n": ("-7", -7.0),
        "list": ("[1,2]", None)}
    change = '{"before":null,"after":{"id":1,"fpl_amount":42.00,"dp_id":null},"op":"c","ts_ms":1709510400999}'
    long_text = change.replace("null}", '"' + "x\\n1," * 50_000 + '"}')
    raw = spark.createDataFrame([(1, "s.db.t", change), (2, "s.db.t", change + " x"), (3, "s.db.t", change[:-1]),
                                 (4, "s.db.t", change.replace("42.00", "042")), (5, "s.db.t", long_text)],
                                "position long, topic string, value string")
    first, last = normalize(raw).orderBy("position").collect()
    assert (first.position, first.after, first.before, first.ts, first.ts_ms) == (
        1, {"id": "1", "fpl_amount": "42.00", "dp_id": None}, None, "2024-03-04 00:00:00", 1709510400999)
    assert last.position == 5 and last.after["dp_id"] == "x\n1," * 50_000


def test_only_the_very_end_of_a_text_is_cut(spark):
    texts = spark.createDataFrame([("a,\r",), ("a,,",), ("b \u0085",), ("b \n",)], "t string")
    rows = texts.select(split_keep_inner(F.col("t"), ",").alias("parts"), trim_control(F.col("t")).alias("trimmed")).collect()
    assert [r.parts for r in rows[:2]] == [["a", "\r"], ["a"]]
    assert [r.trimmed for r in rows[2:]] == ["b \u0085", "b"]
