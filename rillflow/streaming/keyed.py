"""Per-key stream state for rules that depend on the previous record:
time-to-live de-duplication and count windows.

Rows of a key reach the state function in micro-batches; within a batch
they are sorted by the stated order, and the state carries what the next
batch needs (the last reading time, or the open group's counts).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rillflow.workers import ship_by_value

TTL_SCHEMA = "device_no string, event_time long, rec_offset long"
TTL_STATE = "last_time long"
COUNT_SCHEMA = "word string, group_no long, total long, last_line_id long"
COUNT_STATE = "seen long, pending long"


def ttl_dedup_stream(stream: DataFrame, ttl_ms: int = 3000, watermark: str = "1 minute") -> DataFrame:
    """Emit a reading unless the device's previous reading is under ``ttl_ms``
    earlier; every reading renews the memory (append mode).

    State is one timestamp per device.  It is dropped once the watermark, ``watermark``
    behind the latest reading of all, has passed it by ``ttl_ms``: later readings
    would be emitted anyway.  Readings behind the watermark are left out.
    """
    def step(key, pdf_iter, state: GroupState):
        if state.hasTimedOut:
            state.remove()
            return
        last = state.get[0] if state.exists else None
        pdf = pd.concat(list(pdf_iter)).sort_values(["event_time", "rec_offset"])
        keep = []
        for t, off in zip(pdf["event_time"].tolist(), pdf["rec_offset"].tolist()):
            if last is None or t - last >= ttl_ms:
                keep.append((key[0], t, off))
            last = t
        if last + ttl_ms > state.getCurrentWatermarkMs():
            state.update((last,))
            state.setTimeoutTimestamp(last + ttl_ms)
        elif state.exists:
            state.remove()
        if keep:
            yield pd.DataFrame(keep, columns=["device_no", "event_time", "rec_offset"])

    timed = stream.select("device_no", "event_time", "rec_offset", F.timestamp_millis("event_time").alias("read_at"))
    return (timed.withWatermark("read_at", watermark).groupBy("device_no")
            .applyInPandasWithState(step, TTL_SCHEMA, TTL_STATE, "append",
                                    GroupStateTimeout.EventTimeTimeout))


def count_window_stream(words: DataFrame, n: int = 5) -> DataFrame:
    """Per word, one row after every ``n`` occurrences; an incomplete group
    stays pending in state and is never emitted (append mode).

    ``words`` has one row per occurrence: word, line_id, pos.
    """
    def step(key, pdf_iter, state: GroupState):
        seen, pending = state.get if state.exists else (0, 0)
        pdf = pd.concat(list(pdf_iter)).sort_values(["line_id", "pos"])
        rows = []
        for line_id in pdf["line_id"].tolist():
            seen += 1
            pending += 1
            if pending == n:
                rows.append((key[0], seen // n, n, line_id))
                pending = 0
        state.update((seen, pending))
        if rows:
            yield pd.DataFrame(rows, columns=["word", "group_no", "total", "last_line_id"])

    return (words.select("word", "line_id", "pos").groupBy("word")
            .applyInPandasWithState(step, COUNT_SCHEMA, COUNT_STATE, "append",
                                    GroupStateTimeout.NoTimeout))


ship_by_value(__name__)
