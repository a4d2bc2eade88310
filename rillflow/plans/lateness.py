"""How long a windowed job has to wait for late purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.records import is_purchase
from rillflow.operators.sequence import DEFAULT_ROWS_PER_BUCKET, running_aggregate
from rillflow.operators.windows import epoch_ms, window_of
from rillflow.plans.actions import HOT_SLIDE, HOT_WINDOW, actions, decoded
from rillflow.plans.sql_fragments import DECODED_ACTIONS
from rillflow.session import cut_lineage

WANTED_SHARES = (900, 990, 999, 1000)


def watermark_delays(raw: DataFrame, shares: tuple[int, ...] = WANTED_SHARES, size: str = HOT_WINDOW,
                     slide: str = HOT_SLIDE, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The shortest delay (ms) that keeps each wanted share, in thousandths, of all purchases in their windows.

    A purchase counts once for each window that holds its time.  It needs the
    watermark to stay behind the end of that window until it arrives, so each
    case has one least delay; the shares are read off the running count of those.
    Without purchases there are no rows.
    """
    rows = decoded(raw).select("arrived_at", "msg_id", "ts_ms", F.when(is_purchase(F.col("behavior")), F.col("event_time")).alias("bought_at"))
    seen = running_aggregate(rows, [], ["arrived_at", "msg_id"], {"latest": ("max", F.col("ts_ms"))},
                             inclusive=False, rows_per_bucket=rows_per_bucket)
    windows = seen.where("bought_at is not null").select("latest", window_of("bought_at", size, slide).alias("w"))
    needed = F.greatest(F.coalesce(F.col("latest") - epoch_ms(F.col("w.end")) + 1, F.lit(0)), F.lit(0))
    counts = cut_lineage(windows.groupBy(needed.alias("delay_ms")).agg(F.count("*").alias("kept_by")))
    cases = F.lit(counts.agg(F.sum("kept_by")).first()[0]).cast("bigint")
    so_far = running_aggregate(counts, [], ["delay_ms"], {"kept": ("sum", F.col("kept_by"))}, rows_per_bucket=rows_per_bucket)
    enough = so_far.withColumn("share", F.explode(F.array(*map(F.lit, shares)))).where(F.col("kept") * 1000 >= F.col("share") * cases)
    return enough.groupBy("share").agg(F.min("delay_ms").alias("delay_ms"), F.min("kept").alias("kept")).withColumn("cases", cases)


def watermark_delays_job(spark: SparkSession, tables: str) -> DataFrame:
    """The shortest watermark delays that keep 90 %, 99 %, 99.9 % and all of the purchases."""
    return watermark_delays(actions(spark, tables))


WATERMARK_DELAYS_SQL = f"""
WITH {DECODED_ACTIONS},
seen AS (
    SELECT behavior, ts_ms, max(ts_ms) OVER (ORDER BY arrived_at NULLS FIRST, msg_id NULLS FIRST
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM decoded
),
needed AS (
    SELECT greatest(0, coalesce(latest - (CAST(floor(ts_ms / 120000.0) AS BIGINT) + i) * 120000 + 1, 0)) AS delay_ms
    FROM seen, range(1, 6) AS t(i) WHERE strpos(behavior, 'buy') > 0
),
so_far AS (
    SELECT delay_ms, sum(count(*)) OVER (ORDER BY delay_ms) AS kept, sum(count(*)) OVER () AS cases FROM needed GROUP BY delay_ms
)
SELECT share, min(delay_ms) AS delay_ms, min(kept) AS kept, max(cases) AS cases
FROM so_far, (VALUES (900), (990), (999), (1000)) AS s(share) WHERE kept * 1000 >= share * cases GROUP BY share
"""
