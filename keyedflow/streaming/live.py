"""Live count-or-time emission on the wall clock.

Per key, Spark's state store keeps the pending buffer, the count and the
deadline, in entries that several keys share.  Records of a micro-batch arrive at the batch's processing time;
the N-th record emits the buffer and empties it; otherwise a
processing-time timeout is armed for the deadline, and Spark runs a batch
for it even when the key (or the whole stream) receives no more rows, so
the timeout emission is not held back by idle input.
"""

from __future__ import annotations

import time
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState

from ..functions import key_or_empty
from ..plans.common import output_folder
from ..sources.tables import read_table_stream
from .keyed_state import state_entry
from .runner import wait_caught_up

LIVE_OUTPUT = "key string, emitted_at_ms long, cause string, seqs array<long>, size int"
LIVE_STATE = "key array<string>, buffer array<array<long>>, count array<int>, deadline array<long>"


def live_batches_fn(n: int, timeout_ms: int, purge_on_timeout: bool = False):
    """The state function for ``applyInPandasWithState``, for keys that share a state entry."""

    def fn(_, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        pending, out = {}, []
        if state.exists:
            pending = {k: (list(b), c, None if d < 0 else d) for k, b, c, d in zip(*state.get)}

        def fire_if_due(key: str) -> None:
            buffer, _, deadline = pending[key]
            if deadline is not None and deadline <= now:
                out.append((key, deadline, "timeout", list(buffer)))
                pending[key] = ([] if purge_on_timeout else buffer, 0, None)

        for key in pending:
            fire_if_due(key)
        if not state.hasTimedOut:
            batch = pd.concat(list(pdfs), ignore_index=True)
            batch = batch.sort_values(["arrival", "seq"], kind="mergesort")
            for key, seq in zip(batch["key"].tolist(), batch["seq"].tolist()):
                if key in pending:
                    fire_if_due(key)
                buffer, count, deadline = pending.get(key, ([], 0, None))
                buffer.append(seq)
                pending[key] = (buffer, count + 1, now + timeout_ms if deadline is None else deadline)
                if count + 1 >= n:
                    out.append((key, now, "count", buffer))
                    pending[key] = ([], 0, None)
        kept = [(k, b, c, -1 if d is None else d) for k, (b, c, d) in pending.items() if b or d is not None]
        if kept:
            state.update(tuple(map(list, zip(*kept))))
            deadlines = [d for *_, d in kept if d >= 0]
            if deadlines:
                state.setTimeoutDuration(max(1, min(deadlines) - now))
        elif state.exists:
            state.remove()
        yield pd.DataFrame([(k, at, cause, seqs, len(seqs)) for k, at, cause, seqs in out],
                           columns=["key", "emitted_at_ms", "cause", "seqs", "size"])

    return fn


def live_count_or_time(records: DataFrame, n: int = 3, timeout_ms: int = 2000,
                       purge_on_timeout: bool = False) -> DataFrame:
    """Emissions ``key, emitted_at, cause, seqs, size`` of a record stream."""
    rows = records.select(key_or_empty("key").alias("key"), "seq", "arrival").withColumn("entry", state_entry("key"))
    out = rows.groupBy("entry").applyInPandasWithState(
        live_batches_fn(n, timeout_ms, purge_on_timeout), LIVE_OUTPUT, LIVE_STATE,
        "append", "ProcessingTimeTimeout")
    return out.select("key", F.timestamp_millis("emitted_at_ms").alias("emitted_at"),
                      "cause", "seqs", "size")


def streaming_count_or_time_live(spark: SparkSession, tables_dir: str, n: int = 3,
                                 timeout_ms: int = 2000, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None,
                                 idle_wait_s: float | None = None) -> DataFrame:
    """Run live count-or-time over the action stream until the input is
    consumed and every pending deadline has fired, then stop.

    The clock is the wall clock of each micro-batch, so emission times and
    the grouping of records into emissions depend on when batches run.
    """
    root = output_folder(spark, out_dir, "stream-count-or-time-live")
    actions = read_table_stream(spark, tables_dir, "action_records", max_files_per_trigger)
    emissions = live_count_or_time(actions, n, timeout_ms)
    query = (emissions.writeStream.outputMode("append").format("parquet")
             .option("path", f"{root}/sink").option("checkpointLocation", f"{root}/checkpoint")
             .trigger(processingTime="200 milliseconds").start())
    try:
        wait_caught_up(query)
        # Idle period: no input arrives, yet pending deadlines fire.
        time.sleep(idle_wait_s if idle_wait_s is not None else timeout_ms / 1000 + 2)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(emissions.schema).parquet(f"{root}/sink")
