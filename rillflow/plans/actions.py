"""Jobs over the user-action topic: decoding, purchase counts and top-N rankings.

The topic carries JSON text.  ``decode_actions`` types it once; everything
else is built from DataFrame operators so Catalyst prunes the raw columns
early and runs counts as partial + final aggregates.  Item 7 alone is
about a tenth of the traffic, which partial aggregation absorbs before any
shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.functions.records import decode_actions, is_purchase
from rillflow.operators.sequence import DEFAULT_ROWS_PER_BUCKET
from rillflow.operators.windows import epoch_ms, not_late, top_n, watermark_before, window_of
from rillflow.plans.sql_fragments import DECODED_ACTIONS
from rillflow.session import cut_lineage, job_folder
from rillflow.sinks.writers import write_partitioned
from rillflow.sources.tables import read_table

HOT_WINDOW = "10 minutes"
HOT_SLIDE = "2 minutes"
HOT_N = 3
HOT_DELAY_MS = 10_000


def actions(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "action_log")


def decoded(raw: DataFrame) -> DataFrame:
    """Only rows that decode, with typed columns and ``ts_ms``."""
    return (decode_actions(raw).where("ok")
            .withColumn("ts_ms", epoch_ms(F.col("event_time"))))


# --------------------------------------------------------------------------
# decode_actions
# --------------------------------------------------------------------------

def decode_action_rows(raw: DataFrame) -> DataFrame:
    return decode_actions(raw).select(
        "msg_id", "arrived_at", "user_id", "item_id", "category_id", "behavior",
        "event_time", "ok")


def decode_actions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every action record typed, with ``ok`` flagging the ones that decode."""
    return decode_action_rows(actions(spark, tables))


def quarantined_actions(raw: DataFrame) -> DataFrame:
    """Undecodable records with their raw value and the reason."""
    return (decode_actions(raw).where(~F.col("ok"))
            .select("msg_id", "topic_partition", "topic_offset", "arrived_at",
                    "value", "reject_reason"))


def action_rejects_job(spark: SparkSession, tables: str) -> DataFrame:
    """The quarantine table of the ingest: undecodable records with a reason."""
    return quarantined_actions(actions(spark, tables))


DECODE_ACTIONS_SQL = f"""
WITH {DECODED_ACTIONS}
SELECT msg_id, timezone('UTC', arrived_at) AS arrived_at,
       CASE WHEN ok THEN user_id END AS user_id, CASE WHEN ok THEN item_id END AS item_id,
       CASE WHEN ok THEN category_id END AS category_id,
       CASE WHEN ok THEN behavior END AS behavior,
       CASE WHEN ok THEN event_time END AS event_time, ok
FROM actions
"""


# --------------------------------------------------------------------------
# buy_actions / action_counts
# --------------------------------------------------------------------------

def buy_actions(raw: DataFrame) -> DataFrame:
    return (decoded(raw).where(is_purchase(F.col("behavior")))
            .select("msg_id", "item_id", "user_id", "behavior", "event_time"))


def buy_actions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded actions whose behavior contains 'buy' (case-sensitive)."""
    return buy_actions(actions(spark, tables))


BUY_ACTIONS_SQL = f"""
WITH {DECODED_ACTIONS}
SELECT msg_id, item_id, user_id, behavior, event_time
FROM decoded WHERE strpos(behavior, 'buy') > 0
"""


def action_counts(raw: DataFrame) -> DataFrame:
    return (decoded(raw).groupBy("item_id", "behavior")
            .agg(F.count(F.lit(1)).alias("action_count")))


def action_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded actions counted per (item, exact behavior text)."""
    return action_counts(actions(spark, tables))


ACTION_COUNTS_SQL = f"""
WITH {DECODED_ACTIONS}
SELECT item_id, behavior, count(*) AS action_count FROM decoded GROUP BY item_id, behavior
"""


# --------------------------------------------------------------------------
# sliding_item_counts / hot_items / topn_sink_rows
# --------------------------------------------------------------------------

def sliding_item_counts(raw: DataFrame, size: str = HOT_WINDOW,
                        slide: str = HOT_SLIDE) -> DataFrame:
    """Backfill: purchases per item in every sliding window (none are late)."""
    buys = decoded(raw).where(is_purchase(F.col("behavior")))
    return (buys.groupBy(window_of("event_time", size, slide).alias("w"), "item_id")
            .agg(F.count(F.lit(1)).alias("buy_count"))
            .select("item_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "buy_count"))


def sliding_item_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill of purchases per item in every 10-minute window sliding by 2 minutes."""
    return sliding_item_counts(actions(spark, tables))


SLIDING_ITEM_COUNTS_SQL = f"""
WITH {DECODED_ACTIONS},
buys AS (SELECT item_id, ts_ms FROM decoded WHERE strpos(behavior, 'buy') > 0),
win AS (SELECT item_id, (CAST(floor(ts_ms / 120000.0) AS BIGINT) + i) * 120000 AS wend
        FROM buys, range(1, 6) AS t(i))
SELECT item_id, epoch_ms(wend - 600000) AS window_start, epoch_ms(wend) AS window_end,
       count(*) AS buy_count
FROM win GROUP BY item_id, wend
"""


def counted_purchases(raw: DataFrame, size: str, slide: str, delay_ms: int,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """(window, item) rows of purchases that a streaming run would count.

    The watermark is replayed in arrival (``msg_id``) order over decoded
    rows of every behavior, so non-purchases advance event time too; a
    purchase counts in a window only while that window is still open.
    """
    dec = decoded(raw).select("msg_id", "item_id", "behavior", "event_time", "ts_ms")
    marked = watermark_before(dec, "msg_id", "ts_ms", delay_ms,
                              rows_per_bucket=rows_per_bucket)
    buys = marked.where(is_purchase(F.col("behavior")))
    return (buys.select("item_id", "watermark_ms",
                        window_of("event_time", size, slide).alias("w"))
            .where(not_late(F.col("w.end"), "watermark_ms")))


def hot_items(raw: DataFrame, size: str = HOT_WINDOW, slide: str = HOT_SLIDE,
              n: int = HOT_N, delay_ms: int = HOT_DELAY_MS,
              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Top ``n`` purchased items per sliding event-time window.

    Ranking: count descending, then item ascending; rank starts at 1.
    """
    counts = (counted_purchases(raw, size, slide, delay_ms, rows_per_bucket)
              .groupBy(F.col("w.end").alias("window_end"), "item_id")
              .agg(F.count(F.lit(1)).alias("buy_count")))
    ranked = top_n(counts, ["window_end"], [F.desc("buy_count"), F.asc("item_id")], n)
    return ranked.select("window_end", "item_id", "buy_count", "rank")


def hot_items_job(spark: SparkSession, tables: str) -> DataFrame:
    """Flagship: three most-bought items per 10-minute window sliding by 2 minutes."""
    return hot_items(actions(spark, tables))


HOT_ITEMS_SQL = f"""
WITH {DECODED_ACTIONS},
marked AS (
    SELECT item_id, behavior, ts_ms,
           max(ts_ms) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - 10000 AS wm
    FROM decoded
),
win AS (
    SELECT item_id, (CAST(floor(ts_ms / 120000.0) AS BIGINT) + i) * 120000 AS wend, wm
    FROM marked, range(1, 6) AS t(i)
    WHERE strpos(behavior, 'buy') > 0
),
counts AS (
    SELECT wend, item_id, count(*) AS buy_count FROM win
    WHERE wm IS NULL OR wend > wm GROUP BY wend, item_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY wend ORDER BY buy_count DESC, item_id) AS rk
    FROM counts
)
SELECT epoch_ms(wend) AS window_end, item_id, buy_count, CAST(rk AS INTEGER) AS rank
FROM ranked WHERE rk <= 3
"""


def topn_sink_rows(ranked: DataFrame) -> DataFrame:
    """Rows the SQL table receives: item, count and window end; rank dropped."""
    return ranked.select("item_id", "buy_count", F.col("window_end").alias("create_date"))


def topn_sink_rows_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rows the top-N job appends to its SQL table: item, count, window end; no rank."""
    return topn_sink_rows(hot_items(actions(spark, tables)))


TOPN_SINK_ROWS_SQL = f"""
SELECT item_id, buy_count, window_end AS create_date FROM ({HOT_ITEMS_SQL})
"""


# --------------------------------------------------------------------------
# topn_corrections
# --------------------------------------------------------------------------

def topn_corrections(old: DataFrame, new: DataFrame) -> DataFrame:
    """What to insert, update or delete so that the sink's ``old`` rows become the ``new`` ones."""
    both = old.select("create_date", "item_id", F.col("buy_count").alias("old_count")).join(
        new.select("create_date", "item_id", F.col("buy_count").alias("new_count")), ["create_date", "item_id"], "full")
    action = (F.when(F.col("old_count").isNull(), "insert").when(F.col("new_count").isNull(), "delete")
              .otherwise("update"))
    return (both.where(~F.col("old_count").eqNullSafe(F.col("new_count")))
            .select("create_date", "item_id", action.alias("action"), "old_count", "new_count"))


def apply_corrections(rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """The sink's rows after the corrections; applying them again changes nothing."""
    fixed = rows.join(corrections.drop("old_count"), ["create_date", "item_id"], "full")
    count = F.when(F.col("action").isNull(), F.col("buy_count")).otherwise(F.col("new_count"))
    return fixed.select("item_id", count.alias("buy_count"), "create_date").where("buy_count is not null")


def full_recount(raw: DataFrame, n: int = HOT_N) -> DataFrame:
    """The sink's rows if no purchase had been late."""
    counts = sliding_item_counts(raw)
    return topn_sink_rows(top_n(counts, ["window_end"], [F.desc("buy_count"), F.asc("item_id")], n))


def topn_corrections_job(spark: SparkSession, tables: str) -> DataFrame:
    """Changes that late purchases call for in the top-N SQL table."""
    raw = actions(spark, tables)
    return topn_corrections(topn_sink_rows(hot_items(raw)), full_recount(raw))


TOPN_CORRECTIONS_SQL = f"""
WITH old AS ({TOPN_SINK_ROWS_SQL}),
counts AS ({SLIDING_ITEM_COUNTS_SQL}),
new AS (SELECT * FROM counts
        QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY buy_count DESC, item_id) <= 3)
SELECT coalesce(o.create_date, n.window_end) AS create_date, coalesce(o.item_id, n.item_id) AS item_id,
       CASE WHEN o.item_id IS NULL THEN 'insert' WHEN n.item_id IS NULL THEN 'delete' ELSE 'update' END AS action,
       o.buy_count AS old_count, n.buy_count AS new_count
FROM old o FULL JOIN new n ON o.create_date = n.window_end AND o.item_id = n.item_id
WHERE o.buy_count IS DISTINCT FROM n.buy_count
"""


# --------------------------------------------------------------------------
# hourly_view_top10
# --------------------------------------------------------------------------

def hourly_view_top(raw: DataFrame, size: str = "1 hour", n: int = 10) -> DataFrame:
    views = decoded(raw).where(F.col("behavior") == "pv")
    counts = (views.groupBy(window_of("event_time", size).alias("w"), "item_id")
              .agg(F.count(F.lit(1)).alias("view_count"))
              .select(F.col("w.start").alias("window_start"), "item_id", "view_count"))
    ranked = top_n(counts, ["window_start"], [F.desc("view_count"), F.asc("item_id")], n)
    return ranked.select("window_start", "rank", "item_id", "view_count")


def hourly_view_top10_job(spark: SparkSession, tables: str) -> DataFrame:
    """Top ten items by page views per one-hour tumbling window."""
    return hourly_view_top(actions(spark, tables))


HOURLY_VIEW_TOP10_SQL = f"""
WITH {DECODED_ACTIONS},
counts AS (
    SELECT CAST(floor(ts_ms / 3600000.0) AS BIGINT) * 3600000 AS wstart, item_id,
           count(*) AS view_count
    FROM decoded WHERE behavior = 'pv' GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY wstart ORDER BY view_count DESC, item_id) AS rk
    FROM counts
)
SELECT epoch_ms(wstart) AS window_start, CAST(rk AS INTEGER) AS rank, item_id, view_count
FROM ranked WHERE rk <= 10
"""


# --------------------------------------------------------------------------
# late_purchase_counts
# --------------------------------------------------------------------------

def late_purchase_counts(raw: DataFrame, size: str = HOT_WINDOW,
                         delay_ms: int = HOT_DELAY_MS,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per tumbling window: purchases a streaming run keeps and drops as late."""
    dec = decoded(raw).select("msg_id", "behavior", "event_time", "ts_ms")
    marked = watermark_before(dec, "msg_id", "ts_ms", delay_ms,
                              rows_per_bucket=rows_per_bucket)
    buys = (marked.where(is_purchase(F.col("behavior")))
            .withColumn("w", window_of("event_time", size))
            .withColumn("kept", not_late(F.col("w.end"), "watermark_ms")))
    return (buys.groupBy("w")
            .agg(F.count_if(F.col("kept")).alias("kept"),
                 F.count_if(~F.col("kept")).alias("dropped"))
            .select(F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "kept", "dropped"))


def late_purchase_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per 10-minute window: purchases a stream keeps and drops under a 10 s watermark."""
    return late_purchase_counts(actions(spark, tables))


LATE_PURCHASE_COUNTS_SQL = f"""
WITH {DECODED_ACTIONS},
marked AS (
    SELECT behavior, ts_ms,
           max(ts_ms) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - 10000 AS wm
    FROM decoded
),
buys AS (
    SELECT CAST(floor(ts_ms / 600000.0) AS BIGINT) * 600000 AS wstart, wm
    FROM marked WHERE strpos(behavior, 'buy') > 0
)
SELECT epoch_ms(wstart) AS window_start, epoch_ms(wstart + 600000) AS window_end,
       count(*) FILTER (WHERE wm IS NULL OR wstart + 600000 > wm) AS kept,
       count(*) FILTER (WHERE NOT (wm IS NULL OR wstart + 600000 > wm)) AS dropped
FROM buys GROUP BY wstart
"""


# --------------------------------------------------------------------------
# approx_hot_items
# --------------------------------------------------------------------------

def approx_hot_items(raw: DataFrame, size: str = HOT_WINDOW, slide: str = HOT_SLIDE,
                     n: int = HOT_N) -> DataFrame:
    """Top ``n`` items per sliding window with bounded memory, for any catalogue.

    Counts are added up before the shuffle and spill to disk, and only ``n``
    items per window and task go on to the ranking.  A counting sketch would
    need a cap on the items it tracks and lose flat windows, so the counts are
    exact, which any allowed error admits.
    """
    buys = decoded(raw).where(is_purchase(F.col("behavior")))
    counts = (buys.groupBy(window_of("event_time", size, slide).alias("w"), "item_id")
              .agg(F.count(F.lit(1)).alias("approx_count"))
              .select(F.col("w.end").alias("window_end"), "item_id", "approx_count"))
    ranked = top_n(counts, ["window_end"], [F.desc("approx_count"), F.asc("item_id")], n)
    return ranked.select("window_end", "rank", "item_id", "approx_count")


def approx_hot_items_job(spark: SparkSession, tables: str) -> DataFrame:
    """Top three items per sliding window with counts that may spill."""
    return approx_hot_items(actions(spark, tables))


# --------------------------------------------------------------------------
# topic_read_from_offsets
# --------------------------------------------------------------------------

def read_from_offsets(raw: DataFrame, starts) -> DataFrame:
    """Record values from per-partition starting offsets, nothing decoded.

    ``starts`` is either a dict ``{partition: offset | 'earliest' | 'latest'}``
    (partitions not listed start at the earliest offset) or a Column giving
    each row's partition start.  A start below a partition's first retained
    offset falls back to the earliest one, which keeps every retained row.
    """
    part = F.col("topic_partition")
    if isinstance(starts, dict):
        start = F.lit(0).cast("bigint")
        latest = F.lit(False)
        for p, off in starts.items():
            if off == "latest":
                latest = latest | (part == p)
            elif off != "earliest":
                start = F.when(part == p, F.lit(int(off))).otherwise(start)
        keep = ~latest & (F.col("topic_offset") >= start)
    else:
        keep = F.col("topic_offset") >= starts
    return raw.where(keep).select("topic_partition", "topic_offset", "value")


def even_partitions_from(offset: int):
    """Start rule: even partitions at ``offset``, odd ones at the earliest."""
    return F.when(F.col("topic_partition") % 2 == 0, F.lit(offset)).otherwise(F.lit(0))


def topic_read_from_offsets_job(spark: SparkSession, tables: str) -> DataFrame:
    """Topic values from per-partition start offsets (even partitions from 1000)."""
    return read_from_offsets(actions(spark, tables), even_partitions_from(1000))


TOPIC_READ_FROM_OFFSETS_SQL = """
SELECT topic_partition, topic_offset, value FROM action_log
WHERE topic_offset >= CASE WHEN topic_partition % 2 = 0 THEN 1000 ELSE 0 END
"""


# --------------------------------------------------------------------------
# ingest_actions / input_metrics / output_metrics
# --------------------------------------------------------------------------

def first_copies(df: DataFrame, order_col: str = "msg_id") -> DataFrame:
    """Keep, among rows that are equal in all other columns, the one with the smallest ``order_col``.

    The other columns are the grouping keys: a caller's filter on them runs
    before the shuffle, and each row is shuffled without a second copy of itself.
    """
    return df.groupBy(*[c for c in df.columns if c != order_col]).agg(F.min(order_col).alias(order_col))


def ingest_actions(raw: DataFrame) -> DataFrame:
    """Decoded actions with re-delivered copies, whose value text is byte-identical, dropped.

    Copies are equal in all decoded columns.  The digest tells apart texts that
    decode alike; 128 bits of it are enough however many there are.
    """
    dec = (decode_actions(raw).where("ok")
           .select(F.substring(F.unhex(F.sha2("value", 256)), 1, 16).alias("digest"),
                   "msg_id", "user_id", "item_id", "category_id", "behavior", "event_time"))
    return first_copies(dec).select("msg_id", "user_id", "item_id", "category_id", "behavior",
                                    "event_time", F.to_date("event_time").alias("event_date"))


def ingest_actions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clean action table: decoded, re-delivered copies dropped, with event_date."""
    return ingest_actions(actions(spark, tables))


INGEST_ACTIONS_SQL = f"""
WITH {DECODED_ACTIONS},
firsts AS (SELECT value, min(msg_id) AS first_id FROM decoded GROUP BY value)
SELECT d.msg_id, d.user_id, d.item_id, d.category_id, d.behavior, d.event_time,
       CAST(d.event_time AS DATE) AS event_date
FROM decoded d JOIN firsts f ON d.value = f.value AND d.msg_id = f.first_id
"""


DAY_MS = 86_400_000


def cart_outcomes(raw: DataFrame) -> DataFrame:
    """Every cart addition with ``wait_ms``, the time to the user's next purchase of the item.

    Only purchases up to a day later count; ``wait_ms`` is null without one.
    Copies count once.  Purchases are laid out by day, also under the day
    before, so that no busy user's history has to fit in one task.
    """
    at, bought = F.unix_millis("event_time"), is_purchase(F.col("behavior"))
    day = F.floor(at / DAY_MS)
    laid_out = (ingest_actions(raw).where((F.col("behavior") == "cart") | bought)
                .select("user_id", "item_id", F.explode(F.when(bought, F.array(day, day - 1)).otherwise(F.array(day))).alias("day"),
                        at.alias("at"), F.when(bought, at).alias("bought"), "category_id"))
    next_day = Window.partitionBy("user_id", "item_id", "day").orderBy("at").rangeBetween(0, DAY_MS)
    return (laid_out.withColumn("first", F.min("bought").over(next_day)).where("bought is null")
            .select("user_id", "item_id", "category_id", F.timestamp_millis("at").alias("event_time"),
                    (F.col("first") - F.col("at")).alias("wait_ms")))


def abandoned_carts(outcomes: DataFrame) -> DataFrame:
    """Cart additions that no purchase followed within a day."""
    return outcomes.where("wait_ms is null").drop("wait_ms")


def cart_conversion(outcomes: DataFrame) -> DataFrame:
    return (outcomes.groupBy(F.to_date("event_time").alias("cart_date"), "category_id")
            .agg(F.count("*").alias("carts"), F.count("wait_ms").alias("converted"),
                 (F.avg("wait_ms") / 1000).alias("avg_seconds")))


def report_carts(outcomes: DataFrame, abandoned_path: str) -> DataFrame:
    """The conversion report; the abandoned additions go to a new table, one folder for each day."""
    outcomes = cut_lineage(outcomes)
    lost = abandoned_carts(outcomes).withColumn("cart_date", F.to_date("event_time"))
    write_partitioned(lost, abandoned_path, ["cart_date"], mode="errorifexists")
    return cart_conversion(outcomes)


def cart_conversion_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and category: cart additions, those bought within a day, and how fast.

    The additions that nobody bought are written below ``abandoned-carts`` in the shared job folder.
    """
    return report_carts(cart_outcomes(actions(spark, tables)), job_folder(spark, "abandoned-carts", uuid.uuid4().hex))


CART_CONVERSION_SQL = f"""
WITH ingested AS ({INGEST_ACTIONS_SQL}),
outcomes AS (
    SELECT c.msg_id, c.event_time, c.category_id, min(b.event_time) AS bought
    FROM ingested c LEFT JOIN ingested b
      ON b.user_id = c.user_id AND b.item_id = c.item_id AND strpos(b.behavior, 'buy') > 0
     AND b.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOUR
    WHERE c.behavior = 'cart' GROUP BY ALL
)
SELECT CAST(event_time AS DATE) AS cart_date, category_id, count(*) AS carts, count(bought) AS converted,
       avg(epoch_ms(bought) - epoch_ms(event_time)) / 1000 AS avg_seconds
FROM outcomes GROUP BY ALL
"""


def input_metrics(raw: DataFrame, size: str = "20 seconds", seconds: int = 20) -> DataFrame:
    dec = decode_actions(raw)
    return (dec.groupBy(window_of("arrived_at", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"),
                 F.count_if(F.col("ok")).alias("parsed"),
                 F.count_if(~F.col("ok")).alias("dirty"))
            .select(F.col("w.start").alias("window_start"), "records", "bytes", "parsed",
                    "dirty", (F.col("records") / F.lit(float(seconds))).alias("records_per_sec")))


def input_metrics_job(spark: SparkSession, tables: str) -> DataFrame:
    """Records, bytes, parsed and dirty counts per 20-second arrival window."""
    return input_metrics(actions(spark, tables))


INPUT_METRICS_SQL = f"""
WITH {DECODED_ACTIONS}
SELECT epoch_ms(CAST(floor(epoch_ms(arrived_at) / 20000.0) AS BIGINT) * 20000) AS window_start,
       count(*) AS records, CAST(coalesce(sum(octet_length(encode(value))), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE ok) AS parsed, count(*) FILTER (WHERE NOT ok) AS dirty,
       count(*) / 20.0 AS records_per_sec
FROM actions GROUP BY 1
"""


def output_metrics(raw: DataFrame, size: str = "20 seconds", seconds: int = 20) -> DataFrame:
    """Written rows, dropped copies and dirty rows per arrival window.

    Every decoded row is either the first of its value (written) or a copy,
    so copies = decoded - written per window.  Written rows are counted from
    one aggregate per value (the window of its earliest row), which avoids
    joining the rows back to their values.
    """
    dec = decode_actions(raw).select("msg_id", "arrived_at", "value", "ok")
    window = window_of("arrived_at", size)["start"]
    per_window = (dec.groupBy(window.alias("window_start"))
                  .agg(F.count_if(F.col("ok")).alias("_decoded"),
                       F.count_if(~F.col("ok")).alias("dirty")))
    firsts = (dec.where("ok").groupBy("value")
              .agg(F.min_by("arrived_at", "msg_id").alias("arrived_at")))
    written = (firsts.groupBy(window.alias("window_start"))
               .agg(F.count(F.lit(1)).alias("written")))
    joined = per_window.join(written, "window_start", "left").fillna(0, ["written"])
    return joined.select(
        "window_start", F.col("written").cast("bigint").alias("written"),
        (F.col("_decoded") - F.col("written")).cast("bigint").alias("copies"),
        F.col("dirty").cast("bigint").alias("dirty"),
        (F.col("written") / F.lit(float(seconds))).alias("written_per_sec"))


def output_metrics_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rows written, copies dropped and dirty rows per 20-second arrival window."""
    return output_metrics(actions(spark, tables))


OUTPUT_METRICS_SQL = f"""
WITH {DECODED_ACTIONS},
firsts AS (SELECT value, min(msg_id) AS first_id FROM decoded GROUP BY value),
flagged AS (
    SELECT a.arrived_at, a.ok, a.ok AND a.msg_id = f.first_id AS written,
           a.ok AND a.msg_id <> f.first_id AS copy
    FROM actions a LEFT JOIN firsts f ON a.value = f.value
)
SELECT epoch_ms(CAST(floor(epoch_ms(arrived_at) / 20000.0) AS BIGINT) * 20000) AS window_start,
       count(*) FILTER (WHERE written) AS written, count(*) FILTER (WHERE copy) AS copies,
       count(*) FILTER (WHERE NOT ok) AS dirty,
       count(*) FILTER (WHERE written) / 20.0 AS written_per_sec
FROM flagged GROUP BY 1
"""
