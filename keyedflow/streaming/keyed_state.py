"""Keyed state on streams: a caller's own step over each key's records in
order, with running counts, change detection, inactivity alerts and the latest
exposure before each action as ready-made steps.

State is kept in Spark's state store across micro-batches and restarts.
Records of a key can arrive out of order across micro-batches.  The state
therefore buffers records until the watermark on the ordering time
passes them, and folds them in (time, seq) order only then -- so every
on-time record is folded exactly where a table fold would put it.  An
event-time timeout wakes the state when the watermark passes its earliest
buffered record or a key's own timer, also when the key receives no more
rows.  Keys share a fixed number of state entries, because Spark calls Python
once for each entry, which takes longer than the few records of most keys.  The
ready-made steps take the records of many keys at once, as columns.  An
entry's buffered records are one compressed Arrow table, because the state store
takes an array apart into its elements, which costs more than the steps do.  The
end-of-input marker of a bounded replay moves the watermark past everything,
flushing all keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming.state import GroupState

from ..functions import key_or_empty, to_millis
from ..operators.records import union_all
from ..plans.common import output_folder
from ..sources.tables import read_table_stream
from .runner import InputEnd, ensure_folder, marker_stream, run_to_end, MARKER_SCHEMA

#: Buffered records, with the fields of :class:`Record`.
BUFFER = pa.schema([("ms", pa.int64()), ("side", pa.int32()), ("seq", pa.int64()),
                    ("value", pa.binary()), ("key", pa.string())])
#: Records folded, and so rows emitted, at once; bounds what a busy key takes in memory.
RECORDS_AT_ONCE = 1 << 15

#: State entries that the keys of a stream share.
STATE_ENTRIES = 1024


def state_entry(key: str) -> Column:
    """The number of the state entry that holds a key."""
    return F.pmod(F.xxhash64(key), F.lit(STATE_ENTRIES))


class Record(NamedTuple):
    """A record as a step sees it; ``side`` is the number of its input."""
    ms: int
    side: int
    seq: int
    value: bytes | None
    key: str | None


class Runs(NamedTuple):
    """The records of some keys as columns, one key's after another's, each in order."""
    ms: np.ndarray
    side: np.ndarray
    seq: np.ndarray
    value: np.ndarray
    key: np.ndarray
    #: For each key, its name, where its records begin and what it remembers from before them.
    names: np.ndarray
    first: np.ndarray
    memory: list[tuple | None]
    #: For each key, when its next record comes, or else the watermark.
    until: np.ndarray

    def of_key(self) -> np.ndarray:
        """The number of each record's key."""
        return np.repeat(np.arange(len(self.first)), np.diff(self.first, append=len(self.ms)))

    def known(self) -> np.ndarray:
        """Whether each key remembers anything."""
        return np.array([m is not None for m in self.memory], bool)


class KeyedStep(NamedTuple):
    """What to do with each record of a key, in order.

    ``on_record(record, memory)`` returns what to remember and a list of rows to
    emit.  Memory is a tuple of the columns ``memory`` names, or None where there
    is none, as before a key's first record.  With a timer, ``wake_ms(memory)``
    says when it is due, and ``on_wake(key, memory)``, which returns the same as
    ``on_record``, is called once a later record or the watermark passes that
    time.  It should move the timer or clear the memory: one left due is called
    again before each later record.  Without ``payload`` the records come without
    their value, which then takes no room in the state.

    ``on_runs(runs)`` does the same for many records, timers up to ``until``
    included, and returns what each key remembers and a frame of the rows to emit.
    It is used where a step has it, because a call for each record takes longer."""
    output: str
    memory: str
    on_record: Callable[[Record, tuple | None], tuple[tuple | None, list[tuple]]]
    wake_ms: Callable[[tuple], int] | None = None
    on_wake: Callable[[str, tuple], tuple[tuple | None, list[tuple]]] | None = None
    payload: bool = True
    on_runs: Callable[[Runs], tuple[list[tuple | None], pd.DataFrame]] | None = None


def following(ms: np.ndarray, first: np.ndarray, until: np.ndarray) -> np.ndarray:
    """When each record's key has its next record, or ``until``."""
    after = np.append(ms[1:], 0)
    after[np.append(first[1:], len(ms)) - 1] = until
    return after


def latest_where(marked: np.ndarray) -> np.ndarray:
    """For each row, the last marked row up to it, or -1."""
    return np.maximum.accumulate(np.where(marked, np.arange(len(marked)), -1))


def _count(record: Record, memory: tuple | None):
    count = (memory[0] if memory else 0) + 1
    return (count,), [(record.seq, record.key, record.ms, count)]


def _count_runs(runs: Runs):
    before = np.array([m[0] if m else 0 for m in runs.memory])
    counts = np.arange(1, len(runs.ms) + 1) + (before - runs.first)[runs.of_key()]
    ends = np.append(runs.first[1:], len(runs.ms)) - 1
    return [(n,) for n in counts[ends].tolist()], pd.DataFrame(
        {"seq": runs.seq, "key": runs.key, "arrival_ms": runs.ms, "running_count": counts})


RUNNING_COUNT = KeyedStep("seq long, key string, arrival_ms long, running_count long",
                          "count long", _count, payload=False, on_runs=_count_runs)


def _changed(record: Record, memory: tuple | None):
    same = memory is not None and memory[0] == record.value
    return (record.value,), [] if same else [(record.seq, record.key, record.value, record.ms)]


EMIT_ON_CHANGE = KeyedStep("seq long, key string, value binary, arrival_ms long",
                           "last_value binary", _changed)


def _latest(record: Record, memory: tuple | None):
    if record.side == 0:
        return (record.seq, record.ms), []
    return memory, [(record.seq, record.key, *(memory or (None, None)))]


def _latest_runs(runs: Runs):
    of_key, row = runs.of_key(), latest_where(runs.side == 0)
    inside = row >= runs.first[of_key]
    known = runs.known()
    seqs, times = (np.where(inside, column[row], np.array([m[i] if m else 0 for m in runs.memory])[of_key])
                   for i, column in enumerate((runs.seq, runs.ms)))
    found = inside | known[of_key]
    ends = np.append(runs.first[1:], len(runs.ms)) - 1
    memory = [m if f else None for f, *m in zip(*(c[ends].tolist() for c in (found, seqs, times)))]
    asks = runs.side != 0
    return memory, pd.DataFrame({
        "action_seq": runs.seq[asks], "key": runs.key[asks],
        "exposure_seq": pd.arrays.IntegerArray(seqs[asks], ~found[asks]),
        "exposure_ms": pd.arrays.IntegerArray(times[asks], ~found[asks])})


#: Remembers the first input's latest record and answers the second's with it.
LATEST_BEFORE = KeyedStep("action_seq long, key string, exposure_seq long, exposure_ms long",
                          "last_seq long, last_ms long", _latest, payload=False, on_runs=_latest_runs)


def inactivity(timeout_ms: int) -> KeyedStep:
    """An alert once a key is silent for more than ``timeout_ms``."""
    def on_runs(runs: Runs):
        due = runs.ms + timeout_ms
        silent = due < following(runs.ms, runs.first, runs.until)
        ends = np.append(runs.first[1:], len(runs.ms)) - 1
        memory = [None if s else m for s, *m in zip(*(c[ends].tolist() for c in (silent, runs.seq, due)))]
        earlier = [(name, *m) for name, m, ms in zip(runs.names, runs.memory, runs.ms[runs.first].tolist())
                   if m and m[1] < ms]
        names, seqs, times = zip(*earlier) if earlier else ((), (), ())
        return memory, pd.DataFrame({
            "key": np.append(np.array(names, object), runs.names[runs.of_key()[silent]]),
            "last_seq": np.append(np.array(seqs, np.int64), runs.seq[silent]),
            "alert_at_ms": np.append(np.array(times, np.int64), due[silent])})

    return KeyedStep("key string, last_seq long, alert_at_ms long", "last_seq long, alert_at_ms long",
                     lambda record, memory: ((record.seq, record.ms + timeout_ms), []),
                     lambda memory: memory[1],
                     lambda key, memory: (None, [(key, *memory)]), payload=False, on_runs=on_runs)


def count_or_time(n: int, timeout_ms: int, window_ms: int, purge_on_timeout: bool = False) -> KeyedStep:
    """Count-or-time emission in tumbling windows of the ordering time, by the
    rules of :mod:`keyedflow.operators.batching`.

    A key's windows follow each other, so it remembers one: its start, the
    pending records, their count since the last emission and the deadline."""
    never = (1 << 63) - 1

    def on_record(record: Record, memory: tuple | None):
        start = record.ms - record.ms % window_ms
        _, seqs, count, deadline = memory or (start, [], 0, never)
        seqs = [*seqs, record.seq]
        if count + 1 >= n:
            return None, [(record.key or "", start, record.ms, "count", seqs, len(seqs))]
        return (start, seqs, count + 1, min(deadline, record.ms + timeout_ms)), []

    def wake_ms(memory: tuple) -> int:
        # A deadline comes before the records of its own millisecond.
        return min(memory[3] - 1, memory[0] + window_ms - 1)

    def on_wake(key: str, memory: tuple):
        start, seqs, _, deadline = memory
        close = start + window_ms - 1
        if deadline > close:
            return None, [(key, start, close, "window_end", seqs, len(seqs))]
        return (None if purge_on_timeout else (start, seqs, 0, never),
                [(key, start, deadline, "timeout", seqs, len(seqs))])

    return KeyedStep("key string, window_start_ms long, emitted_at_ms long, cause string, "
                     "seqs array<long>, size int",
                     "window_start_ms long, seqs array<long>, count int, deadline_ms long",
                     on_record, wake_ms, on_wake, payload=False)


def count_or_time_sessions(n: int, timeout_ms: int, gap_ms: int) -> KeyedStep:
    """Count-or-time emission in sessions of the ordering time, which end after
    ``gap_ms`` without a record.

    A record that joins a session adds to its count and sets the deadline anew."""
    never = (1 << 63) - 1

    def on_record(record: Record, memory: tuple | None):
        start, _, seqs, count, _ = memory or (record.ms, record.ms, [], 0, never)
        seqs = [*seqs, record.seq]
        if count + 1 >= n:
            return ((start, record.ms, [], 0, never),
                    [(record.key or "", start, record.ms, "count", seqs, len(seqs))])
        return (start, record.ms, seqs, count + 1, record.ms + timeout_ms), []

    def wake_ms(memory: tuple) -> int:
        # A deadline comes before the records of its own millisecond.
        return min(memory[4] - 1, memory[1] + gap_ms - 1)

    def on_wake(key: str, memory: tuple):
        start, last, seqs, _, deadline = memory
        close = last + gap_ms - 1
        if deadline > close:
            return None, [(key, start, close, "window_end", seqs, len(seqs))] if seqs else []
        return (start, last, seqs, 0, never), [(key, start, deadline, "timeout", seqs, len(seqs))]

    def on_runs(runs: Runs):
        # What a key remembers becomes a row at its last record's time, before its records.
        known = runs.known()
        at, held = runs.first[known], [m for m in runs.memory if m]
        ms = np.insert(runs.ms, at, [m[1] for m in held])
        sizes = np.insert(np.ones(len(runs.ms), np.int64), at, [len(m[2]) for m in held])
        seqs = np.insert(runs.seq, np.repeat(at, [len(m[2]) for m in held]), [s for m in held for s in m[2]])
        first = runs.first + np.cumsum(known) - known
        remembered = np.zeros(len(ms), bool)
        remembered[first[known]] = True
        after, pause = following(ms, first, runs.until), np.diff(ms, prepend=0)

        opens = pause >= gap_ms
        opens[first] = True
        start = ms.copy()
        start[remembered] = [m[0] for m in held]
        start = start[latest_where(opens)]
        # Counts begin with a session and after each timeout, and go on from what is remembered.
        counted = np.zeros(len(ms), np.int64)
        counted[remembered] = [m[3] - 1 for m in held]
        begin = latest_where(opens | (pause >= timeout_ms))
        count = (np.arange(len(ms)) - begin + counted[begin]) % n + 1
        full = (count == n) & ~remembered
        timed_out = (count < n) & (timeout_ms < gap_ms) & (ms + timeout_ms <= after)
        ended = ms + gap_ms <= after
        stop = np.cumsum(sizes)
        pending = (stop - sizes)[latest_where(opens | np.append(False, full[:-1]))]

        causes = (("count", full, 0), ("timeout", timed_out, timeout_ms),
                  ("window_end", ended & ~full & (stop > pending), gap_ms - 1))
        names = runs.names[np.repeat(np.arange(len(first)), np.diff(first, append=len(ms)))]
        rows = np.concatenate([np.flatnonzero(those) for _, those, _ in causes])
        often = [np.count_nonzero(those) for _, those, _ in causes]
        emitted = pd.DataFrame({
            "key": names[rows], "session_start_ms": start[rows],
            "emitted_at_ms": ms[rows] + np.repeat([delay for *_, delay in causes], often),
            "cause": np.repeat(np.array([cause for cause, *_ in causes], object), often),
            "seqs": pd.Series([seqs[a:b] for a, b in zip(pending[rows].tolist(), stop[rows].tolist())], dtype=object),
            "size": (stop - pending)[rows]})

        memory: list[tuple | None] = [None] * len(first)
        ends = np.append(first[1:], len(ms)) - 1
        for key in np.flatnonzero(~ended[ends]).tolist():
            i = ends[key]
            left = [] if full[i] else seqs[pending[i]:stop[i]].tolist()
            waits = count[i] < n and not timed_out[i]
            memory[key] = (int(start[i]), int(ms[i]), left, int(count[i]) if waits else 0,
                           int(ms[i]) + timeout_ms if waits else never)
        return memory, emitted

    return KeyedStep("key string, session_start_ms long, emitted_at_ms long, cause string, seqs array<long>, size int",
                     "session_start_ms long, last_ms long, seqs array<long>, count int, deadline_ms long",
                     on_record, wake_ms, on_wake, payload=False, on_runs=on_runs)


def _state_schema(step: KeyedStep) -> str:
    """The buffer, then the keys that have a memory and, in the same order, its columns."""
    memory = T.StructType.fromDDL(step.memory)
    return ", ".join(["buffer binary", "memory_key array<string>",
                      *(f"memory_{f.name} array<{f.dataType.simpleString()}>" for f in memory)])


def pack(records: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, records.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(records)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def in_order(records: pa.Table, memories: dict[str, tuple], watermark: int) -> Iterator[Runs]:
    """The records by key and (time, input, seq), some at a time.  ``memories`` is
    read only when a part is asked for."""
    keys = pc.fill_null(records.column("key"), "").combine_chunks().dictionary_encode()
    codes = keys.indices.to_numpy()
    order = np.lexsort([*(records.column(c).to_numpy() for c in ("seq", "side", "ms")), codes])
    for at in range(0, len(order), RECORDS_AT_ONCE):
        code = codes[order[at:at + RECORDS_AT_ONCE + 1]]
        part = records.take(order[at:at + RECORDS_AT_ONCE + 1])
        ms, side, seq, value, key = (part.column(c).to_numpy()[:RECORDS_AT_ONCE] for c in BUFFER.names)
        first = np.flatnonzero(np.diff(code[:RECORDS_AT_ONCE], prepend=-1))
        until = np.full(len(first), watermark)
        if len(code) > RECORDS_AT_ONCE and code[-1] == code[-2]:
            until[-1] = part.column("ms")[-1].as_py()
        names = keys.dictionary.take(pa.array(code[first])).to_numpy(zero_copy_only=False)
        yield Runs(ms, side, seq, value, key, names, first, list(map(memories.get, names)), until)


def _fold_fn(step: KeyedStep):
    out_cols = T.StructType.fromDDL(step.output).names
    width = len(T.StructType.fromDDL(step.memory))

    def fn(_, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        buffers, memories, out = [BUFFER.empty_table()], {}, []
        if state.exists:
            buffer, keys, *columns = state.get
            memories = dict(zip(keys, zip(*columns)))
            if buffer is not None:
                buffers.append(unpack(buffer))
        if not state.hasTimedOut:
            buffers.extend(pa.Table.from_pandas(pdf.loc[~pdf["_end"], BUFFER.names], BUFFER, preserve_index=False)
                           for pdf in pdfs)

        def remember(key: str, memory: tuple | None) -> None:
            if memory is None:
                memories.pop(key, None)
            else:
                memories[key] = memory

        def due(memory: tuple | None) -> int | None:
            return step.wake_ms(memory) if step.wake_ms and memory is not None else None

        def wake_until(key: str, memory: tuple | None, ms: int) -> tuple | None:
            at, before = due(memory), None
            while at is not None and at != before and at < ms:
                memory, rows = step.on_wake(key, memory)
                out.extend(rows)
                at, before = due(memory), at
            return memory

        watermark = state.getCurrentWatermarkMs()
        buffer = pa.concat_tables(buffers).combine_chunks()
        buffers.clear()
        passed = pc.less(buffer.column("ms"), watermark)
        ready, buffer = buffer.filter(passed), buffer.filter(pc.invert(passed))
        for runs in in_order(ready, memories, watermark):
            if step.on_runs:
                found, rows = step.on_runs(runs)
                for key, memory in zip(runs.names, found):
                    remember(key, memory)
                yield rows
                continue
            for record in map(Record, *(c.tolist() for c in runs[:5])):
                key = record.key or ""
                memory, rows = step.on_record(record, wake_until(key, memories.get(key), record.ms))
                out.extend(rows)
                remember(key, memory)
            yield pd.DataFrame(out, columns=out_cols)
            out.clear()
        if step.wake_ms:
            for key, memory in list(memories.items()):
                remember(key, wake_until(key, memory, watermark))
        if buffer.num_rows or memories:
            state.update((pack(buffer) if buffer.num_rows else None, list(memories),
                          *(list(c) for c in zip(*memories.values())), *([] for _ in range(width) if not memories)))
            wake = [at for at in (pc.min(buffer.column("ms")).as_py(), *map(due, memories.values()))
                    if at is not None and at >= watermark]
            if wake:
                state.setTimeoutTimestamp(max(min(wake), watermark + 1))
        elif state.exists:
            state.remove()
        yield pd.DataFrame(out, columns=out_cols)

    return fn


def ordered_keyed_fold(inputs: list[DataFrame], step: KeyedStep, time_col: str, delay_ms: int,
                       control: DataFrame | None = None) -> DataFrame:
    """Take each key's records through ``step`` in (time, input, seq) order on a
    stream, and return the rows that it emits.

    Null keys count as the empty key; rows without a time are ignored.  Each input
    has its own watermark and the slowest counts, so no input can make
    another's rows late.  ``control`` is an optional marker stream (see
    :func:`keyedflow.streaming.runner.marker_stream`) that ends all inputs.
    """
    def prepared(side: int, records: DataFrame) -> DataFrame:
        rows = records.where(F.col(time_col).isNotNull()).select(
            key_or_empty("key").alias("key"), F.col("key").alias("raw_key"),
            F.lit(side).alias("side"), "seq",
            (F.col("value") if step.payload else F.lit(None).cast("binary")).alias("value"), F.col(time_col).alias("t"),
            F.lit(False).alias("_end"))
        if control is not None:
            rows = rows.unionByName(control.select(
                "key", F.lit(None).cast("string").alias("raw_key"), F.lit(side).alias("side"),
                F.lit(0).cast("long").alias("seq"),
                F.lit(None).cast("binary").alias("value"), F.col("time").alias("t"), "_end"))
        # Spark drops rows at the watermark itself; a row just delay_ms behind is on time.
        return rows.withWatermark("t", f"{int(delay_ms) + 1} milliseconds")

    rows = union_all(*(prepared(i, r) for i, r in enumerate(inputs))).withColumn("ms", to_millis("t"))
    rows = rows.withColumn("entry", state_entry("key"))
    rows = rows.drop("key").withColumnRenamed("raw_key", "key")
    return rows.groupBy("entry").applyInPandasWithState(
        _fold_fn(step), step.output, _state_schema(step), "append", "EventTimeTimeout")


def _run_fold(spark: SparkSession, tables_dir: str, tables: list[str], prepare, name: str,
              step: KeyedStep, time_col: str, delay_ms: int, out_dir: str | None,
              max_files_per_trigger: int | None, finish: bool) -> DataFrame:
    root = output_folder(spark, out_dir, f"stream-{name}")
    ensure_folder(spark, f"{root}/control", MARKER_SCHEMA)
    end = InputEnd(spark, root, tables_dir, *tables)
    inputs = [prepare(read_table_stream(spark, tables_dir, t, max_files_per_trigger)) for t in tables]
    folded = ordered_keyed_fold(inputs, step, time_col, delay_ms,
                                marker_stream(spark, f"{root}/control"))

    def start():
        return (folded.writeStream.outputMode("append").format("parquet")
                .option("path", f"{root}/sink").option("checkpointLocation", f"{root}/checkpoint"))

    run_to_end(spark, root, start, end, finish, not max_files_per_trigger)
    return spark.read.schema(folded.schema).parquet(f"{root}/sink")


def _run_action_fold(spark: SparkSession, tables_dir: str, *options) -> DataFrame:
    return _run_fold(spark, tables_dir, ["action_records"], lambda rows: rows, *options)


def streaming_running_count(spark: SparkSession, tables_dir: str, delay_ms: int = 3_600_000,
                            out_dir: str | None = None, max_files_per_trigger: int | None = None,
                            finish: bool = True) -> DataFrame:
    """Running record count per key in arrival order, on the action stream."""
    out = _run_action_fold(spark, tables_dir, "running-count", RUNNING_COUNT, "arrival", delay_ms, out_dir,
                           max_files_per_trigger, finish)
    return out.select("seq", "key", F.timestamp_millis("arrival_ms").alias("arrival"), "running_count")


def streaming_emit_on_change(spark: SparkSession, tables_dir: str, delay_ms: int = 3_600_000,
                             out_dir: str | None = None, max_files_per_trigger: int | None = None,
                             finish: bool = True) -> DataFrame:
    """Action records whose payload differs from the key's previous one."""
    out = _run_action_fold(spark, tables_dir, "emit-on-change", EMIT_ON_CHANGE, "arrival", delay_ms, out_dir,
                           max_files_per_trigger, finish)
    return out.select("seq", "key", "value", F.timestamp_millis("arrival_ms").alias("arrival"))


def streaming_inactivity_alerts(spark: SparkSession, tables_dir: str, timeout_ms: int = 1_800_000,
                                delay_ms: int = 600_000, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None, finish: bool = True) -> DataFrame:
    """Inactivity alerts per key from event-time timers on the action stream."""
    out = _run_action_fold(spark, tables_dir, "inactivity", inactivity(timeout_ms), "ts", delay_ms, out_dir,
                           max_files_per_trigger, finish)
    return out.select("key", "last_seq", F.timestamp_millis("alert_at_ms").alias("alert_at"))


def streaming_latest_exposure_before_action(spark: SparkSession, tables_dir: str,
                                            delay_ms: int = 600_000, out_dir: str | None = None,
                                            max_files_per_trigger: int | None = None,
                                            finish: bool = True) -> DataFrame:
    """Keyed two-input state on streams: each action with the same key's
    latest exposure at or before its event time.

    Both streams are merged with a side flag and folded per key in
    (time, side, seq) order -- exposures before actions at equal times --
    keeping only the latest exposure in state.  Null or empty keys and rows
    without an event time are ignored.
    """
    out = _run_fold(spark, tables_dir, ["exposure_records", "action_records"],
                    lambda rows: rows.where(F.col("key").isNotNull() & (F.col("key") != "")),
                    "latest-before", LATEST_BEFORE, "ts", delay_ms, out_dir, max_files_per_trigger, finish)
    return out.select("action_seq", "key", "exposure_seq",
                      F.timestamp_millis("exposure_ms").alias("exposure_ts"))


def streaming_count_or_time_windows(spark: SparkSession, tables_dir: str, n: int = 3,
                                    timeout_ms: int = 21_600_000, window_ms: int = 86_400_000,
                                    purge: bool = False, delay_ms: int = 43_200_000,
                                    out_dir: str | None = None, max_files_per_trigger: int | None = None,
                                    finish: bool = True) -> DataFrame:
    """Count-or-time emissions per key in arrival-time windows on the action
    stream; with ``purge`` a timeout also empties the buffer.  Buffer, count and
    deadline outlast restarts."""
    out = _run_action_fold(spark, tables_dir, "count-or-time-windows",
                           count_or_time(n, timeout_ms, window_ms, purge), "arrival", delay_ms, out_dir,
                           max_files_per_trigger, finish)
    return out.select("key", F.timestamp_millis("window_start_ms").alias("window_start"),
                      F.timestamp_millis("emitted_at_ms").alias("emitted_at"), "cause", "seqs", "size")


def streaming_count_or_time_sessions(spark: SparkSession, tables_dir: str, n: int = 3, timeout_ms: int = 600_000,
                                     gap_ms: int = 1_800_000, delay_ms: int = 43_200_000, out_dir: str | None = None,
                                     max_files_per_trigger: int | None = None, finish: bool = True) -> DataFrame:
    """Count-or-time emissions per key in arrival-time sessions on the action stream.
    Buffer, count and deadline of open sessions outlast restarts."""
    out = _run_action_fold(spark, tables_dir, "count-or-time-sessions", count_or_time_sessions(n, timeout_ms, gap_ms),
                           "arrival", delay_ms, out_dir, max_files_per_trigger, finish)
    return out.select("key", F.timestamp_millis("session_start_ms").alias("session_start"),
                      F.timestamp_millis("emitted_at_ms").alias("emitted_at"), "cause", "seqs", "size")
