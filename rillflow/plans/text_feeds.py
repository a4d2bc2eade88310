"""Jobs over text feeds: word counts, time windows, sessions and warehouse loads.

Feeds share one table; each job reads the lines of its own feed.  Words
of the 'words' feed are split on single spaces with JVM ``String.split``
rules (trailing empties dropped, inner and leading ones kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.json_values import LAST_MS, UNSIGNED_DIGITS
from rillflow.functions.text import split_keep_inner, tokenize
from rillflow.operators.sequence import DEFAULT_ROWS_PER_BUCKET, running_count
from rillflow.operators.sessions import sessionize
from rillflow.operators.windows import watermark_before, window_of
from rillflow.plans.sql_fragments import words_sql
from rillflow.sources.tables import read_table


def lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "text_lines")


def feed(df: DataFrame, name: str) -> DataFrame:
    return df.where((F.col("feed") == name) & F.col("line").isNotNull())


def words_of(df: DataFrame) -> DataFrame:
    """One row per word of the 'words' feed with its line id, position and arrival."""
    return (feed(df, "words")
            .select("line_id", "arrived_at",
                    F.posexplode(split_keep_inner(F.col("line"), " ")).alias("pos", "word")))


# --------------------------------------------------------------------------
# word_count
# --------------------------------------------------------------------------

def word_count(df: DataFrame, feed_name: str = "prose") -> DataFrame:
    """Occurrences of each lower-cased ASCII word token."""
    return (feed(df, feed_name).select(F.explode(tokenize(F.col("line"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


def word_count_job(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each lower-cased word token of the prose feed."""
    return word_count(lines(spark, tables))


WORD_COUNT_SQL = """
WITH t AS (
    SELECT unnest(regexp_split_to_array(lower(replace(line, chr(304), 'i' || chr(775))),
                                        '[^a-z0-9_]+')) AS word
    FROM text_lines WHERE feed = 'prose' AND line IS NOT NULL
)
SELECT word, count(*) AS occurrences FROM t WHERE word <> '' GROUP BY word
"""


# --------------------------------------------------------------------------
# tumbling_word_count
# --------------------------------------------------------------------------

def tumbling_word_count(df: DataFrame, size_s: int = 10, delay_s: int = 10,
                        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Words per event-time tumbling window of 'epochSeconds,word' lines,
    dropping lines behind the watermark replayed in line order."""
    parts = split_keep_inner(F.col("line"), ",")
    used = (feed(df, "timed").withColumn("_p", parts)
            .where((F.size("_p") >= 2) & F.col("_p")[0].rlike(UNSIGNED_DIGITS))
            .select("line_id", F.col("_p")[0].try_cast("bigint").alias("sec"),
                    F.col("_p")[1].alias("word"))
            .where(F.col("sec") <= LAST_MS // 1000))
    marked = watermark_before(used, "line_id", "sec", delay_s, rows_per_bucket=rows_per_bucket)
    start = F.floor(F.col("sec") / size_s) * size_s
    counted = marked.withColumn("_start", start).where(
        F.col("watermark_ms").isNull() | (F.col("_start") + size_s > F.col("watermark_ms")))
    return (counted.groupBy("word", "_start").agg(F.count(F.lit(1)).alias("count"))
            .select("word", F.timestamp_seconds("_start").alias("window_start"),
                    F.timestamp_seconds(F.col("_start") + size_s).alias("window_end"), "count"))


def tumbling_word_count_job(spark: SparkSession, tables: str) -> DataFrame:
    """Words per 10-second event-time window under a 10-second watermark."""
    return tumbling_word_count(lines(spark, tables))


TUMBLING_WORD_COUNT_SQL = """
WITH p AS (
    SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS parts
    FROM text_lines WHERE feed = 'timed' AND line IS NOT NULL
),
used AS (
    SELECT line_id, TRY_CAST(parts[1] AS BIGINT) AS sec, parts[2] AS word FROM p
    WHERE len(parts) >= 2 AND regexp_full_match(parts[1], '[0-9]+')
),
m AS (
    SELECT *, CAST(floor(sec / 10.0) AS BIGINT) * 10 AS ws,
           max(sec) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10 AS wm
    FROM used WHERE sec IS NOT NULL
)
SELECT word, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       count(*) AS count
FROM m WHERE wm IS NULL OR ws + 10 > wm GROUP BY word, ws
"""


# --------------------------------------------------------------------------
# warehouse_line_load
# --------------------------------------------------------------------------

def warehouse_lines(df: DataFrame) -> DataFrame:
    """First two comma-separated fields of lines with at least two fields."""
    parts = split_keep_inner(F.col("line"), ",")
    return (feed(df, "pairs").withColumn("_p", parts).where(F.size("_p") >= 2)
            .select("line_id", F.col("_p")[0].alias("col1"), F.col("_p")[1].alias("col2")))


def warehouse_line_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """First two comma-separated fields of lines with at least two fields."""
    return warehouse_lines(lines(spark, tables))


WAREHOUSE_LINE_LOAD_SQL = """
WITH p AS (
    SELECT line_id, regexp_replace(line, ',+$', '') AS s
    FROM text_lines WHERE feed = 'pairs' AND line IS NOT NULL
),
q AS (SELECT line_id, CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END AS parts FROM p)
SELECT line_id, parts[1] AS col1, parts[2] AS col2 FROM q WHERE len(parts) >= 2
"""


# --------------------------------------------------------------------------
# ingest_tumbling_sum / offset_tumbling_sum
# --------------------------------------------------------------------------

def arrival_window_counts(df: DataFrame, size: str = "5 seconds",
                          offset: str | None = None, watermark: str = "0 seconds") -> DataFrame:
    """Words per tumbling window of the recorded arrival time.

    A stream emits a window once arrival times are ``watermark`` past its end.
    """
    w = window_of("arrived_at", size, size if offset else None, offset)
    return (words_of(df).withWatermark("arrived_at", watermark).groupBy("word", w.alias("w")).agg(F.count(F.lit(1)).alias("total"))
            .select("word", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "total"))


def ingest_tumbling_sum_job(spark: SparkSession, tables: str) -> DataFrame:
    """Words per 5-second window of recorded arrival time."""
    return arrival_window_counts(lines(spark, tables))


def offset_tumbling_sum_job(spark: SparkSession, tables: str) -> DataFrame:
    """Words per 5-second arrival-time window shifted by 3 seconds."""
    return arrival_window_counts(lines(spark, tables), "5 seconds", "3 seconds")


WORDS_CTE = f"""
w AS (
    SELECT line_id, arrived_at, unnest({words_sql('line')}) AS word
    FROM text_lines WHERE feed = 'words' AND line IS NOT NULL
)"""

INGEST_TUMBLING_SUM_SQL = f"""
WITH {WORDS_CTE},
b AS (SELECT word, CAST(floor(epoch_us(arrived_at) / 5000000.0) AS BIGINT) * 5000 AS ws FROM w)
SELECT word, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end, count(*) AS total
FROM b GROUP BY word, ws
"""

OFFSET_TUMBLING_SUM_SQL = f"""
WITH {WORDS_CTE},
b AS (SELECT word, CAST(floor((epoch_us(arrived_at) - 3000000) / 5000000.0) AS BIGINT) * 5000 + 3000 AS ws
      FROM w)
SELECT word, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end, count(*) AS total
FROM b GROUP BY word, ws
"""


# --------------------------------------------------------------------------
# count_window_sum
# --------------------------------------------------------------------------

def count_window_sum(df: DataFrame, n: int = 5,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per word, a row after every ``n`` occurrences; incomplete groups never emit.

    Each occurrence's position in its word's sequence comes from a
    bucketed running count, so the group containing the n-th occurrence is
    known without gathering the word's occurrences in one place.
    """
    occ = running_count(words_of(df), ["word"], ["line_id", "pos"], "idx",
                        rows_per_bucket=rows_per_bucket)
    return (occ.where(F.col("idx") % n == 0)
            .select("word", (F.col("idx") / n).cast("bigint").alias("group_no"),
                    F.lit(n).cast("bigint").alias("total"),
                    F.col("line_id").alias("last_line_id")))


def count_window_sum_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per word, one row after every five occurrences."""
    return count_window_sum(lines(spark, tables))


COUNT_WINDOW_SUM_SQL = f"""
WITH p AS (
    SELECT line_id, {words_sql('line')} AS ws FROM text_lines WHERE feed = 'words' AND line IS NOT NULL
),
o AS (
    SELECT line_id, unnest(ws) AS word, unnest(range(1, len(ws) + 1)) AS pos FROM p
),
r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS idx FROM o)
SELECT word, CAST(idx // 5 AS BIGINT) AS group_no, CAST(5 AS BIGINT) AS total,
       line_id AS last_line_id
FROM r WHERE idx % 5 = 0
"""


# --------------------------------------------------------------------------
# session_sum
# --------------------------------------------------------------------------

def session_counts(df: DataFrame, gap_s: int = 10,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Words per arrival-time session; a gap over ``gap_s`` starts a new session."""
    occ = words_of(df).withColumn("t_us", F.unix_micros("arrived_at"))
    sess = sessionize(occ, ["word"], "t_us", gap_s * 1_000_000, ["line_id", "pos"],
                      rows_per_bucket=rows_per_bucket)
    return (sess.groupBy("word", "session_start")
            .agg(F.max("t_us").alias("_last"), F.count(F.lit(1)).alias("total"))
            .select("word", F.timestamp_micros("session_start").alias("session_start"),
                    F.timestamp_micros(F.col("_last") + gap_s * 1_000_000).alias("session_end"),
                    "total"))


def session_sum_job(spark: SparkSession, tables: str) -> DataFrame:
    """Words per arrival-time session with a 10-second gap."""
    return session_counts(lines(spark, tables))


SESSION_SUM_SQL = f"""
WITH {WORDS_CTE},
g AS (
    SELECT word, epoch_us(arrived_at) AS t,
           CASE WHEN lag(epoch_us(arrived_at)) OVER (PARTITION BY word ORDER BY arrived_at, line_id)
                     IS NULL
                  OR epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (
                         PARTITION BY word ORDER BY arrived_at, line_id) > 10000000
                THEN 1 ELSE 0 END AS opens,
           line_id
    FROM w
),
s AS (
    SELECT *, sum(opens) OVER (PARTITION BY word ORDER BY t, line_id, opens DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM g
)
SELECT word, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 10000000) AS session_end,
       count(*) AS total
FROM s GROUP BY word, sid
"""


# --------------------------------------------------------------------------
# stamp_ingest
# --------------------------------------------------------------------------

def stamp_ingest(df: DataFrame, time_col: str = "arrived_at") -> DataFrame:
    """Wrap each line with its recorded ingest time (the clock is never read)."""
    return df.select("line_id", "feed", "line", F.col(time_col).alias("ingest_time"))


def stamp_ingest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every text line with its recorded ingest time."""
    return stamp_ingest(lines(spark, tables))


STAMP_INGEST_SQL = """
SELECT line_id, feed, line, timezone('UTC', arrived_at) AS ingest_time FROM text_lines
"""
