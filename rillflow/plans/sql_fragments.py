"""DuckDB SQL fragments shared by the reference queries of the jobs.

The reference queries state each job's result in plain SQL over the raw
tables, so tests can compare the Spark plans with an independent engine.
"""

from __future__ import annotations


def json_int(doc: str, path: str, signed: bool = False) -> str:
    """Integer field: JSON integer, or digit text (optionally signed)."""
    pattern = "[+-]?[0-9]+" if signed else "[0-9]+"
    kind = f"json_type({doc}, '{path}')"
    text = f"json_extract_string({doc}, '{path}')"
    return (f"(CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS BIGINT) "
            f"WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, '{pattern}') "
            f"THEN TRY_CAST({text} AS BIGINT) END)")


# Decoded user actions: every action_log row with typed columns and ok flag.
DECODED_ACTIONS = f"""
action_docs AS (
    SELECT msg_id, topic_partition, topic_offset, arrived_at, value,
           CASE WHEN json_valid(value) THEN value::JSON END AS j
    FROM action_log
),
action_fields AS (
    SELECT *, {json_int('j', '$.userId')} AS uid, {json_int('j', '$.itemId')} AS iid,
           {json_int('j', '$.timestamp')} AS tms,
           {json_int('j', '$.categoryId')} AS cid
    FROM action_docs
),
actions AS (
    SELECT msg_id, topic_partition, topic_offset, arrived_at, value,
           uid IS NOT NULL AND iid IS NOT NULL AND tms IS NOT NULL AS ok,
           uid AS user_id, iid AS item_id, TRY_CAST(cid AS INTEGER) AS category_id,
           json_extract_string(j, '$.behavior') AS behavior, tms AS ts_ms,
           epoch_ms(tms) AS event_time
    FROM action_fields
),
decoded AS (SELECT * FROM actions WHERE ok)"""

# Decoded student messages.
DECODED_STUDENTS = f"""
student_docs AS (
    SELECT msg_id, arrived_at, value,
           CASE WHEN json_valid(value) THEN value::JSON END AS j
    FROM student_msgs
),
student_fields AS (
    SELECT *, {json_int('j', '$.id', True)} AS sid,
           TRY_CAST({json_int('j', '$.age', True)} AS INTEGER) AS sage
    FROM student_docs
),
students AS (
    SELECT msg_id, arrived_at, value, sid AS id,
           json_extract_string(j, '$.name') AS name,
           json_extract_string(j, '$.password') AS password, sage AS age
    FROM student_fields
    WHERE sid IS NOT NULL AND sage IS NOT NULL AND json_type(j) = 'OBJECT'
)"""

# Change envelopes with op in r, c, u, d.
DECODED_CHANGES = """
change_docs AS (
    SELECT position, topic, arrived_at,
           CASE WHEN json_valid(value) THEN value::JSON END AS j
    FROM change_log
),
changes AS (
    SELECT position, topic, arrived_at, j,
           split_part(topic, '.', 2) AS db, split_part(topic, '.', 3) AS table_name,
           json_extract_string(j, '$.op') AS op
    FROM change_docs
    WHERE json_type(j) = 'OBJECT' AND json_extract_string(j, '$.op') IN ('r', 'c', 'u', 'd')
)"""

# Parsed profit-and-loss history with valid time, amount and Sunday-start week.
PARSED_HISTORY = """
history_typed AS (
    SELECT id, dp_id, datatime, fpl_amount,
           CASE WHEN regexp_full_match(datatime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_STRPTIME(datatime, '%Y-%m-%d %H:%M:%S') END AS ts,
           CASE WHEN regexp_full_match(trim(fpl_amount), '[+-]?[0-9]+(\\.[0-9]+)?')
                THEN TRY_CAST(trim(fpl_amount) AS DECIMAL(18,2)) END AS amount
    FROM fpl_history
),
history AS (
    SELECT *, CAST(year(ts::DATE - CAST(dayofweek(ts) AS INTEGER)) * 100
               + (dayofyear(ts::DATE - CAST(dayofweek(ts) AS INTEGER)) - 1) // 7 + 1 AS INTEGER) AS yw
    FROM history_typed WHERE ts IS NOT NULL
)"""


def legacy_week_sql(ts: str) -> str:
    """(year - 2) || unpadded Sunday-start week with week 1 holding 1 January."""
    saturday = f"({ts}::DATE + CAST(6 - dayofweek({ts}) AS INTEGER))"
    return (f"CAST(year({ts}) - 2 AS VARCHAR) || "
            f"CAST((dayofyear({saturday}) - 1) // 7 + 1 AS VARCHAR)")


def words_sql(line: str) -> str:
    """Words of a line split on single spaces, trailing empty strings dropped."""
    stripped = f"regexp_replace({line}, ' +$', '')"
    return f"(CASE WHEN {stripped} = '' THEN []::VARCHAR[] ELSE string_split({stripped}, ' ') END)"
