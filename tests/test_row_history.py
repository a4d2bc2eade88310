"""The history table, extended batch by batch, equals the history built at once."""

import os

from rillflow.plans.changes import row_versions
from rillflow.sources.tables import SCHEMAS, read_table
from rillflow.streaming.row_history import history_writer, read_history
from support import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def parts_of(path, batch_id, spark):
    return {r["part"] for r in spark.read.parquet(path).where(f"batch_id = {batch_id}").select("part").distinct().collect()}


def test_batches_in_any_order_and_replays_build_the_same_history(spark, scratch_dir):
    raw = read_table(spark, data_dir("sf0.001"), "change_log")
    low, high = raw.approxQuantile("position", [0.4, 0.99], 0.0)
    batches = [raw.where(raw.position > high), raw.where(raw.position <= low),
               raw.where((raw.position > low) & (raw.position <= high))]
    path = os.path.join(scratch_dir, "history")
    write = history_writer(path, parts=8)
    for number, batch in enumerate(batches):
        write(batch, number)
    expected = rows(row_versions(raw))
    assert expected and rows(read_history(spark, path)) == expected
    write(batches[2], 2)
    assert rows(read_history(spark, path)) == expected
    write(batches[0], 3)
    assert rows(read_history(spark, path)) == expected


def test_a_batch_rewrites_only_the_parts_it_touches(spark, scratch_dir):
    raw = read_table(spark, data_dir("sf0.001"), "change_log")
    path = os.path.join(scratch_dir, "history")
    write = history_writer(path, parts=64)
    write(raw, 0)
    first = raw.where("value like '%fpl_overview%'").orderBy("position").limit(1)
    write(first, 1)
    assert len(parts_of(path, 1, spark)) == 1 < len(parts_of(path, 0, spark))
    assert rows(read_history(spark, path)) == rows(row_versions(raw))
    write(spark.createDataFrame([], SCHEMAS["change_log"]), 2)
    assert rows(read_history(spark, path)) == rows(row_versions(raw))
