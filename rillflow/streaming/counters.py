"""Stateful streams over keyed counters: totals, sequence numbers, upgrades.

A tick is known by its key and value: delivered again after a restart it counts
once, and one that comes late still counts.  Values mostly follow each other, so
a key's state holds the ranges of values counted so far, not every value.  State
lives in the checkpoint's state store; a stopped query goes on from there, and a
new version of the job can start from the state of the old one.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from rillflow.workers import ship_by_value

TOTALS_SCHEMA = "key string, ticks long, total long, total_valid long"
SEQ_SCHEMA = "key string, value long, seq long"
CARRY_SCHEMA = "key string, seeded_total long, final_total long, last_seq long"
STATE_NAME = "counted"
STATE_SCHEMA = "ticks long, total long, total_valid long, seeded_total long, firsts array<long>, lasts array<long>"


def count_new(values: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values outside the ranges ``firsts .. lasts``, ascending, and the ranges that include them."""
    values = np.unique(values)
    if len(firsts):
        at = np.searchsorted(firsts, values, "right") - 1
        values = values[(at < 0) | (values > lasts[at])]
    firsts, lasts = np.append(firsts, values), np.append(lasts, values)
    order = np.argsort(firsts, kind="stable")
    firsts, lasts = firsts[order], lasts[order]
    apart = firsts[1:] > lasts[:-1] + 1
    return values, firsts[np.append(True, apart)[:len(firsts)]], lasts[np.append(apart, True)[:len(lasts)]]


class TickCounter(StatefulProcessor):
    """Counts each key's ticks once; subclasses say what to report."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._counted = handle.getValueState(STATE_NAME, STATE_SCHEMA)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        saved = initialState.iloc[0]
        self._counted.update((int(saved["ticks"]), int(saved["total"]), int(saved["total_valid"]), int(saved["total"]),
                              [int(v) for v in saved["firsts"]], [int(v) for v in saved["lasts"]]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        ticks, total, valid, seeded, firsts, lasts = self._counted.get() if self._counted.exists() else (0, 0, 0, 0, [], [])
        values = np.concatenate([part["value"].to_numpy(np.int64) for part in rows])
        new, firsts, lasts = count_new(values, np.array(firsts, np.int64), np.array(lasts, np.int64))
        before, ticks = ticks, ticks + len(new)
        total, valid = total + int(new.sum()), valid + int(new[new % 10 != 0].sum())
        self._counted.update((ticks, total, valid, seeded, firsts.tolist(), lasts.tolist()))
        yield self.report(key[0], new, before, (ticks, total, valid, seeded))

    @abstractmethod
    def report(self, key: str, new: np.ndarray, before: int, state: tuple) -> pd.DataFrame:
        """Output rows for new values, ``before`` ticks having been counted earlier."""

    def close(self) -> None:
        pass


class TickTotals(TickCounter):
    def report(self, key, new, before, state):
        return pd.DataFrame([(key, *state[:3])], columns=["key", "ticks", "total", "total_valid"])


class TickSequence(TickCounter):
    def report(self, key, new, before, state):
        return pd.DataFrame({"key": key, "value": new, "seq": np.arange(before, before + len(new))})


class CarriedTotals(TickCounter):
    def report(self, key, new, before, state):
        ticks, total, _, seeded = state
        return pd.DataFrame([(key, seeded, total, ticks - 1)], columns=["key", "seeded_total", "final_total", "last_seq"])


def _count(stream: DataFrame, counter: TickCounter, schema: str, mode: str, saved: DataFrame | None = None) -> DataFrame:
    return stream.select("key", "value").groupBy("key").transformWithStateInPandas(
        counter, schema, mode, "none", initialState=None if saved is None else saved.groupBy("key"))


def tick_totals(stream: DataFrame) -> DataFrame:
    """Per key: logical ticks, total and total without bad ticks (update mode)."""
    return _count(stream, TickTotals(), TOTALS_SCHEMA, "update")


def key_sequence(stream: DataFrame) -> DataFrame:
    """A number for each logical tick of a key from zero, in order of value within a micro-batch (append mode)."""
    return _count(stream, TickSequence(), SEQ_SCHEMA, "append")


def saved_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(key, ticks, total, total_valid, firsts, lasts) that a stopped counter left in its checkpoint."""
    state = spark.read.format("statestore").option("stateVarName", STATE_NAME).load(checkpoint)
    return state.select("key.key", "value.*").drop("seeded_total")


def carry_over(stream: DataFrame, saved: DataFrame) -> DataFrame:
    """The upgraded job: starts from the old job's ``saved_state`` and goes on counting (update mode).

    Ticks that the old job counted are skipped by their value, so replays change
    nothing and ticks that it had missed still count.  The old side output is
    gone; ``last_seq`` numbers the ticks.  A key is reported once it has new
    rows; until then its saved total stands.
    """
    return _count(stream, CarriedTotals(), CARRY_SCHEMA, "update", saved)


ship_by_value(__name__)
