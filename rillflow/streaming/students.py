"""Streaming loads of the student topic into SQL and column-store tables,
and the running total per name published to an output topic."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rillflow.functions.records import decode_students
from rillflow.sinks.writers import jdbc_batch_writer, write_batch
from rillflow.workers import ship_by_value

RUNNING_SCHEMA = "msg_id long, name string, age_total long, out_value string"
RUNNING_STATE = "total long"


def typed_and_rejected(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    dec = decode_students(batch)
    good = dec.where("ok").select("msg_id", "id", "name", "password", "age")
    bad = dec.where(~F.col("ok")).select("msg_id", "arrived_at", "value", "reject_reason")
    return good, bad


def sql_load_writer(url: str, table: str, quarantine_table: str, properties: dict | None = None,
                    batch_size: int = 1000, ledger: str | None = None):
    """``foreachBatch`` function: typed rows appended to ``table`` in batches,
    rejected messages to ``quarantine_table``; the job never fails on a bad row.

    Each table has a ledger of its own, that of the rejects named after ``ledger``.
    """
    rows_writer = jdbc_batch_writer(url, table, properties, batch_size, ledger, ["msg_id"],
                                    prepare=lambda b: typed_and_rejected(b)[0])
    rejects_writer = jdbc_batch_writer(url, quarantine_table, properties, batch_size,
                                       f"{ledger}_REJECTED" if ledger else None, ["msg_id"],
                                       prepare=lambda b: typed_and_rejected(b)[1])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows_writer(batch, batch_id)
            rejects_writer(batch, batch_id)
        finally:
            batch.unpersist()
    return write


def columnar_load_writer(table_path: str, quarantine_path: str):
    """``foreachBatch`` function appending (id, name, password, age) by position
    to a column-store table; write failures raise, and a replay replaces its own rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = typed_and_rejected(batch)
        write_batch(good, table_path, batch_id)
        write_batch(bad, quarantine_path, batch_id)
    return write


def _running(key, pdf_iter, state: GroupState):
    total = state.get[0] if state.exists else 0
    pdf = pd.concat(list(pdf_iter)).sort_values("msg_id")
    totals = total + pdf["age"].astype("int64").cumsum()
    state.update((int(totals.iloc[-1]),))
    name = key[0]
    yield pd.DataFrame({"msg_id": pdf["msg_id"].values, "name": name,
                        "age_total": totals.values,
                        "out_value": [f"({name},{t})" for t in totals.tolist()]})


def running_name_totals(stream: DataFrame) -> DataFrame:
    """One output per message: the running age total of its exact name,
    rendered '(name,total)'; the key in state is the name (append mode)."""
    dec = decode_students(stream).where(F.col("ok") & F.col("name").isNotNull())
    return (dec.select("msg_id", "name", "age").groupBy("name")
            .applyInPandasWithState(_running, RUNNING_SCHEMA, RUNNING_STATE, "append",
                                    GroupStateTimeout.NoTimeout))


ship_by_value(__name__)
