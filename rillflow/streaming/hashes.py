"""Changes between the polls of key-value hashes, as a stream.

The last poll of every hash lives in the query's state, one entry for each
field, so a restarted query compares its first poll with the last one before
the stop, and a poll that changes little writes little.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from rillflow.workers import ship_by_value

CHANGE_SCHEMA = "snap_id long, hash_key string, polled_us long, field string, change string, old_value string, new_value string"


class PollComparer(StatefulProcessor):
    """Compares each poll of a hash with the one before."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._fields = handle.getMapState("fields", "field string", "value string")
        self._last = handle.getValueState("last_poll", "polled_us long, snap_id long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        saved = {field: value for (field,), (value,) in self._fields.iterator()} if self._fields.exists() else {}
        last = tuple(self._last.get()) if self._last.exists() else None
        polls = pd.concat(list(rows)).sort_values(["polled_us", "snap_id"])
        old, changes = saved, []
        for polled_us, snap_id, fields, texts in zip(
                polls["polled_us"].tolist(), polls["snap_id"].tolist(), polls["fields"], polls["texts"]):
            if last is not None and (polled_us, snap_id) <= last:
                continue
            last, new = (polled_us, snap_id), dict(zip(fields, texts))
            for field in old.keys() | new.keys():
                kind = "added" if field not in old else "removed" if field not in new else "changed"
                before, after = old.get(field), new.get(field)
                if kind != "changed" or before != after:
                    changes.append((snap_id, key[0], polled_us, field, kind, before, after))
            old = new
        for field in saved.keys() - old.keys():
            self._fields.removeKey((field,))
        for field, value in old.items():
            if field not in saved or saved[field] != value:
                self._fields.updateValue((field,), (value,))
        if last is not None:
            self._last.update(last)
        if changes:
            yield pd.DataFrame(changes, columns=["snap_id", "hash_key", "polled_us", "field", "change", "old_value", "new_value"])

    def close(self) -> None:
        pass


def poll_changes_stream(polls: DataFrame) -> DataFrame:
    """Fields added, changed or removed since each hash's previous poll (append mode).

    ``polls`` has snap_id, hash_key, polled_at and the map ``data``; the rounds of
    the ``hash_poll`` source serve as snap_id.  A null map counts as an empty
    hash.  Polls of a micro-batch are put in order of time, then snap_id.  One
    that comes after a later poll was compared, as on re-delivery, is left out;
    so are polls without a time.
    """
    data = F.coalesce("data", F.create_map().cast("map<string,string>"))
    rows = polls.where("polled_at is not null").select(
        "snap_id", "hash_key", F.unix_micros("polled_at").alias("polled_us"),
        F.map_keys(data).alias("fields"), F.map_values(data).alias("texts"))
    found = rows.groupBy("hash_key").transformWithStateInPandas(PollComparer(), CHANGE_SCHEMA, "append", "none")
    return found.withColumn("polled_us", F.timestamp_micros("polled_us")).withColumnRenamed("polled_us", "polled_at")


ship_by_value(__name__)
