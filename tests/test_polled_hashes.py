"""Streamed changes of polled hashes equal the batch form, across a stop and restart."""

import datetime as dt
import os

from rillflow.plans.hashes import hash_poll_changes
from rillflow.sources.tables import SCHEMAS, read_table
from rillflow.streaming.hashes import poll_changes_stream
from streams import land_in_files
from support import data_dir

COLUMNS = ["snap_id", "hash_key", "polled_at", "field", "change", "old_value", "new_value"]


def follow(spark, folder, scratch_dir):
    stream = spark.readStream.schema(SCHEMAS["hash_snapshots"]).option("maxFilesPerTrigger", 1).parquet(folder)
    (poll_changes_stream(stream).writeStream.format("parquet").option("path", os.path.join(scratch_dir, "out"))
     .option("checkpointLocation", os.path.join(scratch_dir, "ckpt")).trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(os.path.join(scratch_dir, "out"))


def rows(df):
    return sorted((tuple(r[c] for c in COLUMNS) for r in df.collect()), key=repr)


def test_changes_go_on_from_the_last_poll_before_a_restart(spark, scratch_dir):
    polls = read_table(spark, data_dir("sf0.001"), "hash_snapshots")
    middle = polls.approxQuantile("snap_id", [0.5], 0.0)[0]
    src = land_in_files(polls.where(polls.snap_id <= middle), "snap_id", 2, os.path.join(scratch_dir, "src"))
    before = follow(spark, src, scratch_dir).count()
    land_in_files(polls.where(polls.snap_id > middle), "snap_id", 2, src, start_index=10)
    after = follow(spark, src, scratch_dir)
    assert 0 < before < after.count()
    assert rows(after) == rows(hash_poll_changes(polls))


def test_null_values_empty_polls_and_redelivered_polls(spark, scratch_dir):
    """Made-up polls: the last file brings an earlier poll once more."""
    day = dt.datetime(2024, 1, 1)
    data = [{"a": "1", "b": None}, {"a": " 1", "b": None}, {}, {"b": "x"}]
    polls = spark.createDataFrame([(i, "k", day + dt.timedelta(seconds=i), d) for i, d in enumerate(data)],
                                  "snap_id long, hash_key string, polled_at timestamp, data map<string,string>")
    src = land_in_files(polls, "snap_id", 4, os.path.join(scratch_dir, "src"))
    land_in_files(polls.where("snap_id = 1"), "snap_id", 1, src, start_index=10)
    found = rows(follow(spark, src, scratch_dir))
    assert [(r[0], *r[3:]) for r in found] == [
        (0, "a", "added", None, "1"), (0, "b", "added", None, None), (1, "a", "changed", "1", " 1"),
        (2, "a", "removed", " 1", None), (2, "b", "removed", None, None), (3, "b", "added", None, "x")]
    assert found == rows(hash_poll_changes(polls))
