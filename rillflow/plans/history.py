"""Jobs over the profit-and-loss history table: scans, week labels and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.calendar import (history_scan_range, legacy_year_week,
                                         parse_datetime_text)
from rillflow.functions.records import parse_history
from rillflow.operators.enrich import history_between, last_week_max, peak_rows
from rillflow.plans.changes import AS_OF, DESK_DIMENSION_CTE, history
from rillflow.plans.sql_fragments import PARSED_HISTORY, legacy_week_sql


def history_scan(hist: DataFrame, as_of=AS_OF) -> DataFrame:
    """Rows from two months before ``as_of`` up to this week's Monday, inclusive."""
    start, end = history_scan_range(as_of)
    rows = history_between(hist, start, end, end_inclusive=True)
    return rows.select("id", "dp_id", F.col("ts").alias("datatime"),
                       F.col("amount").alias("fpl_amount"), "yw")


def history_scan_job(spark: SparkSession, tables: str) -> DataFrame:
    """P&L history from two months before as_of up to this week's Monday."""
    return history_scan(history(spark, tables))


HISTORY_SCAN_SQL = f"""
WITH {PARSED_HISTORY}
SELECT id, dp_id, ts AS datatime, amount AS fpl_amount, yw FROM history
WHERE ts >= TIMESTAMP '2024-01-20 00:00:00' AND ts <= TIMESTAMP '2024-03-18 00:00:00'
"""


def year_weeks(hist: DataFrame) -> DataFrame:
    """Sunday-start year-week of every row with a valid time."""
    return parse_history(hist).where(F.col("ts").isNotNull()).select("id", "yw")


def year_week_job(spark: SparkSession, tables: str) -> DataFrame:
    """Sunday-start year-week of each P&L history row with a valid time."""
    return year_weeks(history(spark, tables))


YEAR_WEEK_SQL = f"""
WITH {PARSED_HISTORY}
SELECT id, yw FROM history
"""


def legacy_year_weeks(hist: DataFrame) -> DataFrame:
    """The change stream's legacy week label for every history row."""
    return hist.select("id", legacy_year_week(parse_datetime_text(F.col("datatime")))
                       .alias("yw_legacy"))


def legacy_year_week_job(spark: SparkSession, tables: str) -> DataFrame:
    """The change stream's legacy week label of each P&L history row."""
    return legacy_year_weeks(history(spark, tables))


LEGACY_YEAR_WEEK_SQL = f"""
SELECT id, {legacy_week_sql("CASE WHEN regexp_full_match(datatime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(datatime, '%Y-%m-%d %H:%M:%S') END")} AS yw_legacy
FROM fpl_history
"""


def last_week_max_job(spark: SparkSession, tables: str) -> DataFrame:
    """The lookup dimension: per desk, last week's max amount and max week."""
    return last_week_max(history(spark, tables), AS_OF)


LAST_WEEK_MAX_SQL = f"""
WITH {DESK_DIMENSION_CTE}
SELECT dp_id, lastweek_fpl_amount AS fpl_amount, lastweek_yw AS yw FROM lastweek
"""


def peak_row_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per desk, the period's row with the largest amount (fixed tie-break)."""
    return peak_rows(history(spark, tables), AS_OF)


PEAK_ROW_SQL = f"""
WITH {DESK_DIMENSION_CTE},
best AS (
    SELECT dp_id, id, ts, amount, yw,
           row_number() OVER (PARTITION BY dp_id ORDER BY amount DESC, ts, id) AS rk
    FROM period WHERE amount IS NOT NULL
)
SELECT dp_id, id, ts AS datatime, amount AS fpl_amount, yw FROM best WHERE rk = 1
"""
