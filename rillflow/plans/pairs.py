"""Two-sided jobs over user actions: cart/purchase pairs per window and per session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.operators.joins import session_cogroup, window_join
from rillflow.plans.actions import actions, decoded
from rillflow.plans.sql_fragments import DECODED_ACTIONS
from rillflow.session import cut_lineage


def sides(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cart and purchase rows; those of a table are decoded once and materialised for both sides."""
    both = (decoded(raw).where(F.col("behavior").isin("cart", "buy"))
            .select("msg_id", "user_id", "item_id", "behavior", "event_time", "arrived_at"))
    both = both if raw.isStreaming else cut_lineage(both)
    carts = both.where(F.col("behavior") == "cart")
    buys = both.where(F.col("behavior") == "buy")
    return carts, buys


def cart_buy_pairs(raw: DataFrame, size: str = "5 seconds", watermark: str = "10 seconds") -> DataFrame:
    """Each user's cart additions paired with purchases in the same event-time window.

    On a stream, rows more than ``watermark`` late are left out and the rest is kept
    until its window has closed.
    """
    carts, buys = sides(raw)
    left = carts.select("user_id", "event_time", F.col("msg_id").alias("cart_msg_id"),
                        F.col("item_id").alias("cart_item_id"))
    right = buys.select("user_id", "event_time", F.col("msg_id").alias("buy_msg_id"),
                        F.col("item_id").alias("buy_item_id"))
    joined = window_join(left, right, ["user_id"], "event_time", size, watermark)
    return joined.select("user_id", "window_start", "cart_msg_id", "buy_msg_id",
                         "cart_item_id", "buy_item_id")


def window_join_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's cart additions paired with purchases in the same 5-second window."""
    return cart_buy_pairs(actions(spark, tables))


WINDOW_JOIN_SQL = f"""
WITH {DECODED_ACTIONS},
c AS (SELECT user_id, msg_id, item_id, CAST(floor(ts_ms / 5000.0) AS BIGINT) AS w
      FROM decoded WHERE behavior = 'cart'),
b AS (SELECT user_id, msg_id, item_id, CAST(floor(ts_ms / 5000.0) AS BIGINT) AS w
      FROM decoded WHERE behavior = 'buy')
SELECT c.user_id, epoch_ms(c.w * 5000) AS window_start, c.msg_id AS cart_msg_id,
       b.msg_id AS buy_msg_id, c.item_id AS cart_item_id, b.item_id AS buy_item_id
FROM c JOIN b ON c.user_id = b.user_id AND c.w = b.w
"""


def cart_buy_sessions(raw: DataFrame, gap_s: int = 2, watermark: str = "0 seconds") -> DataFrame:
    """Each user's carts and purchases grouped into shared arrival-time sessions.

    A stream emits a session once arrival times are ``watermark`` past its end.
    """
    carts, buys = sides(raw)
    return session_cogroup(carts, buys, "user_id", "arrived_at", "msg_id", "item_id",
                           gap_s, left_name="carts", right_name="buys", inputs_materialized=True,
                           watermark=watermark)


def session_cogroup_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's carts and purchases grouped into shared 2-second arrival sessions."""
    return cart_buy_sessions(actions(spark, tables))


SESSION_COGROUP_SQL = f"""
WITH {DECODED_ACTIONS},
x AS (
    SELECT user_id, epoch_us(arrived_at) AS t, msg_id, item_id, behavior
    FROM decoded WHERE behavior IN ('cart', 'buy')
),
g AS (
    SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t, msg_id) <= 2000000
                   THEN 0 ELSE 1 END AS opens
    FROM x
),
s AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY t, msg_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM g
)
SELECT user_id, make_timestamp(min(t)) AS session_start,
       make_timestamp(max(t) + 2000000) AS session_end,
       coalesce(list(item_id ORDER BY t, msg_id) FILTER (WHERE behavior = 'cart'), []) AS carts,
       coalesce(list(item_id ORDER BY t, msg_id) FILTER (WHERE behavior = 'buy'), []) AS buys
FROM s GROUP BY user_id, sid
"""
