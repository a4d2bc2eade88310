"""Jobs over key-value hash polls: field explosion, the windowed maximum and changes between polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.json_values import SIGNED_DIGITS
from rillflow.operators.sequence import DEFAULT_ROWS_PER_BUCKET, previous_row
from rillflow.operators.windows import window_of
from rillflow.sources.tables import read_table


def snapshots(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "hash_snapshots")


def int32_text(text: Column) -> Column:
    """32-bit integer of optionally signed ASCII digits without blanks, else null."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int"))


def hash_fields(df: DataFrame) -> DataFrame:
    """One row per hash entry with the value read as a 32-bit integer."""
    return (df.select("snap_id", "hash_key", "polled_at",
                      F.explode("data").alias("field", "raw_value"))
            .withColumn("int_value", int32_text(F.col("raw_value"))))


def hash_fields_job(spark: SparkSession, tables: str) -> DataFrame:
    """One row per hash field with the value read as a 32-bit integer."""
    return hash_fields(snapshots(spark, tables))


HASH_FIELDS_SQL = """
WITH e AS (
    SELECT snap_id, hash_key, polled_at, unnest(map_keys(data)) AS field,
           unnest(map_values(data)) AS raw_value
    FROM hash_snapshots
)
SELECT snap_id, hash_key, timezone('UTC', polled_at) AS polled_at, field, raw_value,
       CASE WHEN regexp_full_match(raw_value, '[+-]?[0-9]+') THEN TRY_CAST(raw_value AS INTEGER) END
           AS int_value
FROM e
"""


def hash_window_max(df: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Per polling-time window, across all hashes, the field with the largest value.

    Ties go to the earliest poll, then the smallest snapshot id, then the
    smallest field name.  ``min_by`` is a partial aggregate, so the
    un-keyed window does not funnel its rows through one task.
    """
    entries = hash_fields(df).where(F.col("int_value").isNotNull())
    best = F.min_by(F.struct("snap_id", "hash_key", "field", "int_value"),
                    F.struct((-F.col("int_value").cast("bigint")).alias("neg"), "polled_at",
                             "snap_id", "field"))
    return (entries.groupBy(window_of("polled_at", size).alias("w")).agg(best.alias("b"))
            .select(F.col("w.start").alias("window_start"), "b.snap_id", "b.hash_key",
                    "b.field", F.col("b.int_value").alias("value")))


def hash_window_max_job(spark: SparkSession, tables: str) -> DataFrame:
    """The hash field with the largest integer value in each 5-second polling window."""
    return hash_window_max(snapshots(spark, tables))


HASH_WINDOW_MAX_SQL = f"""
WITH f AS ({HASH_FIELDS_SQL}),
r AS (
    SELECT *, epoch_ms(CAST(floor(epoch_ms(polled_at) / 5000.0) AS BIGINT) * 5000) AS ws,
           row_number() OVER (PARTITION BY CAST(floor(epoch_ms(polled_at) / 5000.0) AS BIGINT)
                              ORDER BY int_value DESC, polled_at, snap_id, field) AS rk
    FROM f WHERE int_value IS NOT NULL
)
SELECT ws AS window_start, snap_id, hash_key, field, int_value AS value FROM r WHERE rk = 1
"""


def hash_poll_changes(df: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Fields added, changed or removed between each poll of a hash and the one before.

    A hash's first poll is compared with an empty hash.  Values are compared as
    exact text, a null value being equal only to another null.
    """
    polls = df.select("snap_id", "hash_key", "polled_at", F.array_sort(F.map_entries("data")).alias("entries"))
    paired = previous_row(polls, ["hash_key"], ["polled_at", "snap_id"], ["entries"], rows_per_bucket=rows_per_bucket)
    new = F.map_from_entries("entries")
    old = F.coalesce(F.map_from_entries("prev_entries"), F.create_map().cast("map<string,string>"))
    fields = paired.select("snap_id", "hash_key", "polled_at", old.alias("old"), new.alias("new"),
                           F.explode(F.array_union(F.map_keys(old), F.map_keys(new))).alias("field"))
    before, after = (F.map_contains_key(c, F.col("field")) for c in ("old", "new"))
    change = F.when(~before, "added").when(~after, "removed").when(
        ~F.col("old_value").eqNullSafe(F.col("new_value")), "changed")
    return (fields.withColumns({"old_value": F.try_element_at("old", F.col("field")),
                                "new_value": F.try_element_at("new", F.col("field"))})
            .withColumn("change", change).where("change is not null")
            .select("snap_id", "hash_key", "polled_at", "field", "change", "old_value", "new_value"))


def hash_poll_changes_job(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated full polls of hashes as a stream of field changes."""
    return hash_poll_changes(snapshots(spark, tables))


HASH_POLL_CHANGES_SQL = """
WITH polls AS (
    SELECT snap_id, hash_key, polled_at,
           lag(snap_id) OVER (PARTITION BY hash_key ORDER BY polled_at, snap_id) AS before_id
    FROM hash_snapshots
),
fields AS (SELECT snap_id, unnest(map_keys(data)) AS field, unnest(map_values(data)) AS value FROM hash_snapshots),
new AS (SELECT p.snap_id, f.field, f.value FROM polls p JOIN fields f ON f.snap_id = p.snap_id),
old AS (SELECT p.snap_id, f.field, f.value FROM polls p JOIN fields f ON f.snap_id = p.before_id),
both_sides AS (
    SELECT coalesce(n.snap_id, o.snap_id) AS snap_id, coalesce(n.field, o.field) AS field,
           CASE WHEN o.field IS NULL THEN 'added' WHEN n.field IS NULL THEN 'removed' ELSE 'changed' END AS change,
           o.value AS old_value, n.value AS new_value
    FROM new n FULL JOIN old o ON n.snap_id = o.snap_id AND n.field = o.field
)
SELECT b.snap_id, p.hash_key, timezone('UTC', p.polled_at) AS polled_at, b.field, b.change, b.old_value, b.new_value
FROM both_sides b JOIN polls p ON p.snap_id = b.snap_id
WHERE b.change <> 'changed' OR b.old_value IS DISTINCT FROM b.new_value
"""
