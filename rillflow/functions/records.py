"""Typed records decoded from raw topic and table rows.

Each decoder is a ``DataFrame -> DataFrame`` step that adds typed columns
next to the raw ones.  They never drop rows themselves, so the same step
serves quarantine writers (which want the rejects) and jobs (which filter
on the ``ok`` flag).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.functions.calendar import parse_datetime_text, year_week
from rillflow.functions.json_values import (
    PLAIN_DECIMAL, epoch_in_range, integer_value, is_object, only_value, parse_in_array,
    parse_whole_json, quote_numbers)

PURCHASE_TEXT = "buy"
STUDENT_MEMBERS = "struct<id: variant, age: variant, name: variant, password: variant>"
ACTION_MEMBERS = ("struct<userId: variant, itemId: variant, timestamp: variant, "
                  "categoryId: variant, behavior: variant>")


# --------------------------------------------------------------------------
# User actions
# --------------------------------------------------------------------------

def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns evaluated exactly once per row.

    Filters on derived columns are pushed below projections by inlining the
    expressions, so a parsed-JSON field used in a filter and in the output
    would be parsed again for each use.  Producing the columns from a
    one-element ``inline`` generator turns them into plain attributes that
    later filters read instead of recomputing.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def with_document(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add the text's JSON value as a column, parsed once; null if the text holds anything else."""
    wrapped = computed_once(df, {"_wrapped": parse_in_array(text)})
    return computed_once(wrapped, {name: only_value(F.col("_wrapped"))}).drop("_wrapped")


def decode_actions(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add user_id, item_id, category_id, behavior, event_time, ok, reject_reason.

    A record decodes when its value is a JSON object with integer itemId,
    userId and timestamp (JSON integers or digit text).  The timestamp is
    epoch milliseconds, taken literally, of the years 1 to 9999.  Undecodable rows keep null typed
    columns and carry a reason.  The JSON text is parsed once per row.
    """
    parsed = with_document(df, F.col(value_col), "_doc")
    d = F.col("_doc")
    # One walk over the object picks all members at once.
    members = computed_once(parsed, {"_m": F.try_variant_get(d, "$", ACTION_MEMBERS)})
    m = F.col("_m")
    fields = computed_once(members, {
        "_uid": integer_value(m["userId"]),
        "_iid": integer_value(m["itemId"]),
        "_ts": epoch_in_range(integer_value(m["timestamp"])),
        "_cid": integer_value(m["categoryId"]).try_cast("int"),
        "_beh": F.try_variant_get(m["behavior"], "$", "string"),
    }).drop("_m")
    ok = (F.col("_uid").isNotNull() & F.col("_iid").isNotNull()
          & F.col("_ts").isNotNull())
    reason = (F.when(F.col(value_col).isNull(), "null value")
              .when(d.isNull(), "not json")
              .when(~is_object(d), "not an object")
              .when(F.col("_iid").isNull(), "bad itemId")
              .when(F.col("_uid").isNull(), "bad userId")
              .when(F.col("_ts").isNull(), "bad timestamp"))
    typed = {
        "user_id": F.when(ok, F.col("_uid")),
        "item_id": F.when(ok, F.col("_iid")),
        "category_id": F.when(ok, F.col("_cid")),
        "behavior": F.when(ok, F.col("_beh")),
        "event_time": F.when(ok, F.timestamp_millis(F.col("_ts"))),
        "ok": ok,
        "reject_reason": F.when(~ok, reason),
    }
    return (fields.withColumns(typed)
            .drop("_doc", "_uid", "_iid", "_ts", "_cid", "_beh"))


def is_purchase(behavior: Column) -> Column:
    """Purchases: behavior contains 'buy', case-sensitive; null is not one."""
    return F.coalesce(behavior.contains(PURCHASE_TEXT), F.lit(False))


# --------------------------------------------------------------------------
# Student messages
# --------------------------------------------------------------------------

def decode_students(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add id, name, password, age and ok for student topic messages.

    A message decodes when it is a JSON object whose id and age are
    integers (JSON integers or optionally signed digit text); name and
    password are text and null when missing.
    """
    parsed = with_document(df, F.col(value_col), "_doc")
    d = F.col("_doc")
    members = computed_once(parsed, {"_m": F.try_variant_get(d, "$", STUDENT_MEMBERS)})
    m = F.col("_m")
    df = computed_once(members, {
        "_id": integer_value(m["id"], signed_text=True),
        "_age": integer_value(m["age"], signed_text=True).try_cast("int"),
        "_name": F.try_variant_get(m["name"], "$", "string"),
        "_pw": F.try_variant_get(m["password"], "$", "string"),
    }).drop("_m")
    # A document with an "id" member is necessarily a JSON object.
    ok = F.col("_id").isNotNull() & F.col("_age").isNotNull()
    typed = {
        "id": F.when(ok, F.col("_id")),
        "name": F.when(ok, F.col("_name")),
        "password": F.when(ok, F.col("_pw")),
        "age": F.when(ok, F.col("_age")),
        "ok": ok,
        "reject_reason": F.when(~ok, F.when(F.col(value_col).isNull(), "null value")
                                .when(d.isNull(), "not json")
                                .when(F.col("_id").isNull(), "bad id")
                                .otherwise("bad age")),
    }
    return df.withColumns(typed).drop("_doc", "_id", "_age", "_name", "_pw")


# --------------------------------------------------------------------------
# Change-capture envelopes
# --------------------------------------------------------------------------

ENVELOPE_MEMBERS = "struct<before: variant, after: variant, source: variant, op: variant, ts_ms: variant>"

OPERATIONS = {"r": "INSERT", "c": "INSERT", "u": "UPDATE", "d": "DELETE"}


def decode_envelopes(df: DataFrame, value_col: str = "value",
                     topic_col: str = "topic") -> DataFrame:
    """Parse change envelopes; only whole JSON objects whose op is r, c, u or d are kept.

    Row images become ``map<string,string>`` (numbers in their JSON spelling,
    JSON null as null), so both captured tables share one schema.  A value
    followed by other text is no JSON object.
    """
    doc = parse_whole_json(quote_numbers(F.col(value_col)))
    env = computed_once(df, {"_env": F.try_variant_get(doc, "$", ENVELOPE_MEMBERS)})

    def member(name: str, path: str = "$", kind: str = "string") -> Column:
        return F.try_variant_get(F.col("_env")[name], path, kind)

    fields = computed_once(env, {
        "before": member("before", kind="map<string,string>"),
        "after": member("after", kind="map<string,string>"),
        "source_file": member("source", "$.file"),
        "source_pos": integer_value(member("source", "$.pos", "variant")),
        "op_code": member("op"),
        "ts_ms": integer_value(F.col("_env.ts_ms"), signed_text=True)})
    return (fields.where(F.col("op_code").isin(*OPERATIONS))
            .withColumns({
                "db": F.split_part(F.col(topic_col), F.lit("."), F.lit(2)),
                "table_name": F.split_part(F.col(topic_col), F.lit("."), F.lit(3))})
            .drop("_env"))


def image_id(image: Column) -> Column:
    return F.element_at(image, F.lit("id")).try_cast("bigint")


# --------------------------------------------------------------------------
# Profit-and-loss history
# --------------------------------------------------------------------------

def parse_amount(text: Column) -> Column:
    """decimal(18,2) of plain signed decimal text without surrounding blanks."""
    t = F.trim(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("decimal(18,2)"))


def parse_history(df: DataFrame) -> DataFrame:
    """Add ``ts`` (valid 'yyyy-MM-dd HH:mm:ss' time or null), ``amount`` and ``yw``."""
    return df.withColumns({
        "ts": parse_datetime_text(F.col("datatime")),
        "amount": parse_amount(F.col("fpl_amount")),
    }).withColumn("yw", year_week(F.col("ts")))
