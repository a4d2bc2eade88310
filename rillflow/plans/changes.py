"""Change-capture jobs: envelope normalisation, after images, mirrors and enrichment.

The change topic carries one JSON envelope per row change of two captured
tables.  Re-delivered copies are separate records (appends are not
upserts); only ``cdc_upsert_mirror`` collapses history to current state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.calendar import legacy_year_week, parse_datetime_text, ts_literal
from rillflow.functions.json_values import epoch_in_range
from rillflow.functions.records import OPERATIONS, decode_envelopes, image_id
from rillflow.operators.enrich import desk_dimension, enrich, last_week_max
from rillflow.operators.sequence import BUCKET_COL, DEFAULT_ROWS_PER_BUCKET, previous_row, running_count, with_bucket
from rillflow.plans.sql_fragments import DECODED_CHANGES, PARSED_HISTORY, legacy_week_sql
from rillflow.session import cut_lineage
from rillflow.sources.tables import read_table

AS_OF = dt.date(2024, 3, 20)
PNL_TABLE = "fpl_overview"
LATEST_START = dt.datetime(2024, 3, 18)


def changes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "change_log")


def history(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "fpl_history")


# --------------------------------------------------------------------------
# cdc_normalize
# --------------------------------------------------------------------------

def normalize(raw: DataFrame) -> DataFrame:
    """Envelope per used record: db, table, images, second-precision time, op."""
    env = decode_envelopes(raw)
    op = F.create_map(*[x for k, v in OPERATIONS.items() for x in (F.lit(k), F.lit(v))])
    return env.select(
        "position", "db", "table_name", "before", "after",
        F.date_format(F.timestamp_millis(epoch_in_range(F.col("ts_ms"))), "yyyy-MM-dd HH:mm:ss").alias("ts"),
        "ts_ms", op[F.col("op_code")].alias("op"))


def cdc_normalize_job(spark: SparkSession, tables: str) -> DataFrame:
    """Change records as envelopes: db, table, images, second-precision time, operation."""
    return normalize(changes(spark, tables))


def _image_map_sql(path: str) -> str:
    value = ("CASE WHEN type = 'NULL' THEN NULL WHEN type = 'VARCHAR' THEN value ->> '$' "
             "ELSE CAST(value AS VARCHAR) END")
    return (f"(CASE WHEN json_type(j, '{path}') = 'OBJECT' THEN coalesce("
            f"(SELECT map_from_entries(list(struct_pack(k := key, v := {value}))) "
            f"FROM json_each(j -> '{path}') WHERE key IS NOT NULL), MAP {{}}::MAP(VARCHAR, VARCHAR)) END)")


CDC_NORMALIZE_SQL = f"""
WITH {DECODED_CHANGES}
SELECT position, db, table_name, {_image_map_sql('$.before')} AS before,
       {_image_map_sql('$.after')} AS after,
       strftime(epoch_ms(TRY_CAST(json_extract_string(j, '$.ts_ms') AS BIGINT)), '%Y-%m-%d %H:%M:%S') AS ts,
       CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(j, '$.ts_ms') AS BIGINT) END AS ts_ms,
       CASE op WHEN 'r' THEN 'INSERT' WHEN 'c' THEN 'INSERT' WHEN 'u' THEN 'UPDATE'
               ELSE 'DELETE' END AS op
FROM changes
"""


# --------------------------------------------------------------------------
# cdc_after_images
# --------------------------------------------------------------------------

def after_images(raw: DataFrame, table: str = PNL_TABLE) -> DataFrame:
    """Inserts and updates of one table as rows of their after image.

    Each update is a new row (no upsert); deletes are dropped without
    retracting earlier rows.  ``yw`` is the legacy week label.
    """
    env = decode_envelopes(raw).where(
        (F.col("table_name") == table) & F.col("op_code").isin("r", "c", "u"))
    after = F.col("after")
    datatime = after["datatime"]
    return env.select(
        "position", image_id(after).alias("id"), after["dp_id"].alias("dp_id"),
        datatime.alias("datatime"), after["fpl_amount"].alias("fpl_amount"),
        legacy_year_week(parse_datetime_text(datatime)).alias("yw"))


def cdc_after_images_job(spark: SparkSession, tables: str) -> DataFrame:
    """P&L inserts and updates as rows of their after image with the legacy week label."""
    return after_images(changes(spark, tables))


AFTER_IMAGES_CTE = f"""
{DECODED_CHANGES},
after_rows AS (
    SELECT position, TRY_CAST(json_extract_string(j, '$.after.id') AS BIGINT) AS id,
           json_extract_string(j, '$.after.dp_id') AS dp_id,
           json_extract_string(j, '$.after.datatime') AS datatime,
           json_extract_string(j, '$.after.fpl_amount') AS fpl_amount
    FROM changes WHERE table_name = 'fpl_overview' AND op IN ('r', 'c', 'u')
),
after_images AS (
    SELECT position, id, dp_id, datatime, fpl_amount,
           {legacy_week_sql("CASE WHEN regexp_full_match(datatime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_STRPTIME(datatime, '%Y-%m-%d %H:%M:%S') END")} AS yw
    FROM after_rows
)"""

CDC_AFTER_IMAGES_SQL = f"""
WITH {AFTER_IMAGES_CTE}
SELECT * FROM after_images
"""


# --------------------------------------------------------------------------
# cdc_latest_start
# --------------------------------------------------------------------------

def latest_start(raw: DataFrame, start: dt.datetime = LATEST_START) -> DataFrame:
    """Startup in 'latest' mode: changes arriving from ``start`` on, no snapshot."""
    env = decode_envelopes(raw.where(F.col("arrived_at") >= ts_literal(start)))
    return (env.where(F.col("op_code") != "r")
            .select("position", "table_name", F.col("op_code").alias("op"),
                    F.coalesce(image_id(F.col("after")), image_id(F.col("before"))).alias("id")))


def cdc_latest_start_job(spark: SparkSession, tables: str) -> DataFrame:
    """Startup in 'latest' mode: changes arriving from the start instant, no snapshot."""
    return latest_start(changes(spark, tables))


CDC_LATEST_START_SQL = f"""
WITH {DECODED_CHANGES}
SELECT position, table_name, op,
       TRY_CAST(coalesce(json_extract_string(j, '$.after.id'),
                         json_extract_string(j, '$.before.id')) AS BIGINT) AS id
FROM changes
WHERE arrived_at >= TIMESTAMPTZ '2024-03-18 00:00:00+00' AND op <> 'r'
"""


# --------------------------------------------------------------------------
# cdc_upsert_mirror
# --------------------------------------------------------------------------

def current_state(raw: DataFrame, table: str = PNL_TABLE) -> DataFrame:
    """Current rows of a captured table: per id, the latest record in the
    source log's (file, pos) order decides; a delete removes the id."""
    env = decode_envelopes(raw).where(F.col("table_name") == table)
    keyed = env.withColumn("id", F.coalesce(image_id(F.col("after")), image_id(F.col("before"))))
    latest = (keyed.groupBy("id")
              .agg(F.max_by(F.struct("op_code", "after"),
                            F.struct("source_file", "source_pos")).alias("last")))
    after = F.col("last.after")
    return (latest.where(F.col("last.op_code") != "d")
            .select("id", after["dp_id"].alias("dp_id"), after["datatime"].alias("datatime"),
                    after["fpl_amount"].alias("fpl_amount")))


def cdc_upsert_mirror_job(spark: SparkSession, tables: str) -> DataFrame:
    """Current state of the captured P&L table after applying changes in log order."""
    return current_state(changes(spark, tables))


CDC_UPSERT_MIRROR_SQL = f"""
WITH {DECODED_CHANGES},
keyed AS (
    SELECT TRY_CAST(coalesce(json_extract_string(j, '$.after.id'),
                             json_extract_string(j, '$.before.id')) AS BIGINT) AS id,
           op, json_extract_string(j, '$.source.file') AS f,
           TRY_CAST(json_extract_string(j, '$.source.pos') AS BIGINT) AS p, j
    FROM changes WHERE table_name = 'fpl_overview'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY f DESC, p DESC) AS rk FROM keyed
)
SELECT id, json_extract_string(j, '$.after.dp_id') AS dp_id,
       json_extract_string(j, '$.after.datatime') AS datatime,
       json_extract_string(j, '$.after.fpl_amount') AS fpl_amount
FROM ranked WHERE rk = 1 AND op <> 'd'
"""


# --------------------------------------------------------------------------
# cdc_row_versions
# --------------------------------------------------------------------------

LOG_ORDER = ["source_file", "source_pos"]


def row_records(raw: DataFrame, table: str = PNL_TABLE) -> DataFrame:
    """Records of a captured table with their row's id, place in the source log, operation and columns."""
    env = decode_envelopes(raw).where(F.col("table_name") == table)
    after = F.col("after")
    return env.select(F.coalesce(image_id(after), image_id(F.col("before"))).alias("id"), *LOG_ORDER, "op_code",
                      F.timestamp_millis(epoch_in_range(F.col("ts_ms"))).alias("valid_from"),
                      *[after[c].alias(c) for c in ("dp_id", "datatime", "fpl_amount")])


def number_records(records: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Adds to each record the number of its version and the time from which the row's next record holds.

    Records of an id follow each other in the source log's (file, pos) order.
    Re-delivered copies count once.  Records without an id or a place in the log
    have no end.
    """
    records = with_bucket(records.dropDuplicates(["id", *LOG_ORDER]), ["id"], LOG_ORDER, rows_per_bucket)
    numbered = running_count(records, ["id"], LOG_ORDER, "version_no", when=F.col("op_code") != "d")
    # Written in between, as two scans in one task would hold the rows of a frequent id twice.
    followed = previous_row(cut_lineage(numbered), ["id"], LOG_ORDER, ["valid_from"], "next_", backwards=True)
    placed = F.col("id").isNotNull() & F.col("source_file").isNotNull() & F.col("source_pos").isNotNull()
    return followed.withColumn("valid_to", F.when(placed, F.col("next_valid_from"))).drop("next_valid_from", BUCKET_COL)


def versions_only(records: DataFrame) -> DataFrame:
    """The versions among numbered records: a delete only ends one."""
    return records.where("op_code <> 'd'").select(
        "id", "version_no", "dp_id", "datatime", "fpl_amount", "valid_from", "valid_to")


def row_versions(raw: DataFrame, table: str = PNL_TABLE, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every version of every row, with the time from which and until which it was current."""
    return versions_only(number_records(row_records(raw, table), rows_per_bucket))


def cdc_row_versions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Full history of the captured P&L table, one row per version of a row."""
    return row_versions(changes(spark, tables))


CDC_ROW_VERSIONS_SQL = f"""
WITH {DECODED_CHANGES},
records AS (
    SELECT DISTINCT TRY_CAST(coalesce(json_extract_string(j, '$.after.id'),
                                      json_extract_string(j, '$.before.id')) AS BIGINT) AS id,
           json_extract_string(j, '$.source.file') AS f, TRY_CAST(json_extract_string(j, '$.source.pos') AS BIGINT) AS p,
           op, epoch_ms(TRY_CAST(json_extract_string(j, '$.ts_ms') AS BIGINT)) AS valid_from,
           json_extract_string(j, '$.after.dp_id') AS dp_id, json_extract_string(j, '$.after.datatime') AS datatime,
           json_extract_string(j, '$.after.fpl_amount') AS fpl_amount
    FROM changes WHERE table_name = 'fpl_overview'
),
followed AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY f, p) AS valid_to,
           count(*) FILTER (WHERE op <> 'd') OVER (PARTITION BY id ORDER BY f, p) AS version_no
    FROM records
)
SELECT id, version_no, dp_id, datatime, fpl_amount, valid_from, valid_to FROM followed WHERE op <> 'd'
"""


# --------------------------------------------------------------------------
# Enrichment: cdc_enrich_fpl, enrich_last_week, enrich_period_peak,
# enrich_cached, lookup_inner
# --------------------------------------------------------------------------

def enrich_changes(raw: DataFrame, hist: DataFrame, as_of=AS_OF) -> DataFrame:
    """After images with each desk's last-week maxima and period peak."""
    dim = desk_dimension(hist, as_of).drop("lastweek_rows")
    return enrich(after_images(raw), dim, "dp_id").select(
        "position", "id", "dp_id", "datatime", "fpl_amount", "yw",
        "lastweek_fpl_amount", "lastweek_yw", "lastmonth_fpl_amount", "lastmonth_yw")


def cdc_enrich_fpl_job(spark: SparkSession, tables: str) -> DataFrame:
    """Whole enrichment job in batch form (see ``rillflow.streaming.changes``)."""
    return enrich_changes(changes(spark, tables), history(spark, tables))


DESK_DIMENSION_CTE = f"""
{PARSED_HISTORY},
period AS (
    SELECT * FROM history
    WHERE ts >= TIMESTAMP '2024-02-01 00:00:00' AND ts < TIMESTAMP '2024-03-18 00:00:00'
),
peak AS (
    SELECT dp_id, amount, yw,
           row_number() OVER (PARTITION BY dp_id ORDER BY amount DESC, ts, id) AS rk
    FROM period WHERE amount IS NOT NULL
),
lastweek AS (
    SELECT dp_id, max(amount) AS lastweek_fpl_amount, max(yw) AS lastweek_yw
    FROM period WHERE ts >= TIMESTAMP '2024-03-11 00:00:00' GROUP BY dp_id
),
dims AS (
    SELECT d.dp_id, w.lastweek_fpl_amount, w.lastweek_yw,
           p.amount AS lastmonth_fpl_amount, p.yw AS lastmonth_yw
    FROM (SELECT DISTINCT dp_id FROM period) d
    LEFT JOIN lastweek w ON d.dp_id = w.dp_id
    LEFT JOIN peak p ON d.dp_id = p.dp_id AND p.rk = 1
)"""

CDC_ENRICH_FPL_SQL = f"""
WITH {AFTER_IMAGES_CTE}, {DESK_DIMENSION_CTE}
SELECT a.position, a.id, a.dp_id, a.datatime, a.fpl_amount, a.yw,
       d.lastweek_fpl_amount, d.lastweek_yw, d.lastmonth_fpl_amount, d.lastmonth_yw
FROM after_images a LEFT JOIN dims d ON a.dp_id = d.dp_id
"""


def _stream_rows(raw: DataFrame) -> DataFrame:
    return after_images(raw).select("position", "dp_id")


def enrich_last_week(raw: DataFrame, hist: DataFrame, as_of=AS_OF) -> DataFrame:
    dim = last_week_max(hist, as_of).withColumnsRenamed(
        {"fpl_amount": "lastweek_fpl_amount", "yw": "lastweek_yw"})
    return enrich(_stream_rows(raw), dim, "dp_id").select(
        "position", "dp_id", "lastweek_fpl_amount", "lastweek_yw")


def enrich_last_week_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each P&L change with its desk's last-week maximum amount and week."""
    return enrich_last_week(changes(spark, tables), history(spark, tables))


ENRICH_LAST_WEEK_SQL = f"""
WITH {AFTER_IMAGES_CTE}, {DESK_DIMENSION_CTE}
SELECT a.position, a.dp_id, w.lastweek_fpl_amount, w.lastweek_yw
FROM after_images a LEFT JOIN lastweek w ON a.dp_id = w.dp_id
"""


def enrich_period_peak(raw: DataFrame, hist: DataFrame, as_of=AS_OF) -> DataFrame:
    dim = desk_dimension(hist, as_of).select("dp_id", "lastmonth_fpl_amount", "lastmonth_yw")
    return enrich(_stream_rows(raw), dim, "dp_id").select(
        "position", "dp_id", "lastmonth_fpl_amount", "lastmonth_yw")


def enrich_period_peak_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each P&L change with its desk's peak amount since the first of last month."""
    return enrich_period_peak(changes(spark, tables), history(spark, tables))


ENRICH_PERIOD_PEAK_SQL = f"""
WITH {AFTER_IMAGES_CTE}, {DESK_DIMENSION_CTE}
SELECT a.position, a.dp_id, p.amount AS lastmonth_fpl_amount, p.yw AS lastmonth_yw
FROM after_images a LEFT JOIN peak p ON a.dp_id = p.dp_id AND p.rk = 1
"""


def enrich_cached(raw: DataFrame, hist: DataFrame, as_of=AS_OF) -> DataFrame:
    """Enrich from a preloaded copy of the last-week dimension.

    The dimension is computed and materialised before the stream rows are
    read; Spark broadcasts it if its measured size allows.  The streaming
    form reloads it on a timer (``rillflow.streaming.changes``).
    """
    cached = cut_lineage(last_week_max(hist, as_of))
    return enrich(_stream_rows(raw), cached, "dp_id").select(
        "position", "dp_id", "fpl_amount", "yw")


def enrich_cached_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each P&L change enriched from a preloaded copy of the dimension."""
    return enrich_cached(changes(spark, tables), history(spark, tables))


ENRICH_CACHED_SQL = f"""
WITH {AFTER_IMAGES_CTE}, {DESK_DIMENSION_CTE}
SELECT a.position, a.dp_id, w.lastweek_fpl_amount AS fpl_amount, w.lastweek_yw AS yw
FROM after_images a LEFT JOIN lastweek w ON a.dp_id = w.dp_id
"""


def lookup_inner(raw: DataFrame, hist: DataFrame, as_of=AS_OF) -> DataFrame:
    """Only the dimension's values for stream rows that find a desk; misses vanish."""
    dim = last_week_max(hist, as_of)
    return enrich(_stream_rows(raw), dim, "dp_id", "inner").select("fpl_amount", "yw")


def lookup_inner_job(spark: SparkSession, tables: str) -> DataFrame:
    """Dimension values only, for P&L changes whose desk has last-week history."""
    return lookup_inner(changes(spark, tables), history(spark, tables))


LOOKUP_INNER_SQL = f"""
WITH {AFTER_IMAGES_CTE}, {DESK_DIMENSION_CTE}
SELECT w.lastweek_fpl_amount AS fpl_amount, w.lastweek_yw AS yw
FROM after_images a JOIN lastweek w ON a.dp_id = w.dp_id
"""
