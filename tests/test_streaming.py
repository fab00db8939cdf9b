"""Stream jobs: results after reading to the end equal the batch results
within what a watermark may drop, across stops and restarts."""

import os
import shutil
import tempfile
import time

import duckdb

import pytest
from pyspark.sql import functions as F

from keyedflow.plans import ingest

from .compare import spark_rows


@pytest.fixture(scope="module")
def split_tables(sf001):
    """The sf0.01 record tables re-stored as folders of four files each, in
    stored order, so streams see several micro-batches."""
    root = tempfile.mkdtemp(prefix="keyedflow-split-")
    con = duckdb.connect()
    for name in ("action_records", "exposure_records", "bus_messages", "last_events",
                 "committed_offsets", "job_steps"):
        src = f"{sf001}/{name}.parquet"
        n = con.execute(f"SELECT count(*) FROM '{src}'").fetchall()[0][0]
        os.makedirs(f"{root}/{name}.parquet")
        step = -(-n // 4)
        for i in range(4):
            con.execute(f"COPY (SELECT * FROM '{src}' LIMIT {step} OFFSET {i * step}) "
                        f"TO '{root}/{name}.parquet/part-{i}.parquet' (FORMAT parquet)")
            time.sleep(0.05)
    return root


def test_live_count_or_time_emits_every_record_and_fires_idle_timeouts(spark, sf0001):
    from keyedflow.streaming.live import streaming_count_or_time_live
    got = streaming_count_or_time_live(spark, sf0001, n=3, timeout_ms=1000).collect()
    actions = spark.read.parquet(f"{sf0001}/action_records.parquet")
    # Every record is emitted at least once; count emissions hold exactly 3.
    emitted = {s for r in got for s in r["seqs"]}
    assert emitted == {r["seq"] for r in actions.select("seq").collect()}
    assert all(r["size"] == 3 for r in got if r["cause"] == "count")
    # Keys left with fewer than 3 pending records time out with no further input.
    assert any(r["cause"] == "timeout" for r in got)


def _pauses(record, memory):
    """A caller's step: the pause before each record, and a reminder an hour
    after a record with none since."""
    since = None if memory is None else record.ms - memory[0]
    return (record.ms, False), [("pause", record.seq, since)]


def test_keyed_fold_takes_the_callers_step_and_timer(spark, split_tables):
    from keyedflow.sources.tables import read_table_stream
    from keyedflow.streaming import keyed_state, runner
    hour, root = 3_600_000, tempfile.mkdtemp(prefix="kf-step-")
    step = keyed_state.KeyedStep(
        "kind string, seq long, ms long", "last_ms long, reminded boolean", _pauses,
        lambda memory: memory[0] + hour,
        lambda key, memory: ((memory[0], True), [] if memory[1] else [("reminder", None, memory[0])]))
    runner.ensure_folder(spark, f"{root}/control", runner.MARKER_SCHEMA)
    actions = read_table_stream(spark, split_tables, "action_records", 1)
    folded = keyed_state.ordered_keyed_fold([actions], step, "ts", 30 * 86_400_000,
                                            runner.marker_stream(spark, f"{root}/control"))
    for ended in (False, True):
        if ended:
            runner.end_input(spark, f"{root}/control")
        runner.run_available(folded.writeStream.format("parquet").option("path", f"{root}/sink")
                             .option("checkpointLocation", f"{root}/checkpoint"))
    rows = (spark.read.parquet(f"{split_tables}/action_records.parquet").where("ts IS NOT NULL")
            .selectExpr("coalesce(key, '') AS k", "seq", "unix_millis(ts) AS ms"))
    rows.createOrReplaceTempView("step_rows")
    expected = spark.sql(f"""
        WITH near AS (SELECT seq, ms, lag(ms) OVER w AS before, lead(ms) OVER w AS after
                      FROM step_rows WINDOW w AS (PARTITION BY k ORDER BY ms, seq))
        SELECT 'pause' AS kind, seq, ms - before AS ms FROM near
        UNION ALL SELECT 'reminder', NULL, ms FROM near WHERE after IS NULL OR after - ms > {hour}""")
    assert spark_rows(spark.read.parquet(f"{root}/sink")) == spark_rows(expected)


def _assert_flagship_stream_invariants(got, full):
    """Odd-tag rows exactly once; even-tag rows at most once each, with
    pane sizes counting exactly the rows that appear in the pane."""
    assert spark_rows(got.where("tag = '5'")) == spark_rows(full.where("tag = '5'"))
    cols = ["origin", "key", "value"]
    even, full_even = spark_rows(got.where("tag = '1'"), cols), spark_rows(full.where("tag = '1'"), cols)
    assert not (even - full_even)
    assert sum(even.values()) >= 0.99 * sum(full_even.values())
    panes = got.where("tag = '1'").groupBy("key", "window_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("pane_size").alias("lo"), F.max("pane_size").alias("hi"))
    assert panes.where("n <> lo OR n <> hi").count() == 0


def _copy_files(source: str, target: str, counts: dict[str, range]) -> None:
    for name, files in counts.items():
        os.makedirs(f"{target}/{name}.parquet", exist_ok=True)
        for i in files:
            shutil.copy(f"{source}/{name}.parquet/part-{i}.parquet", f"{target}/{name}.parquet")


def test_a_time_limit_that_is_hit_raises(spark, split_tables):
    from keyedflow.sources.tables import read_table_stream
    from keyedflow.streaming.runner import run_available
    slow = read_table_stream(spark, split_tables, "action_records", 1).writeStream.foreachBatch(
        lambda batch, number: time.sleep(2)).option("checkpointLocation", tempfile.mkdtemp(prefix="kf-limit-"))
    for batches in (None, 4):
        with pytest.raises(TimeoutError):
            run_available(slow, timeout_s=0.5, max_batches=batches)


def test_commits_and_upserts_go_on_from_their_last_run(spark, sf0001):
    out = tempfile.mkdtemp(prefix="kf-again-")
    first = ingest.bus_commit_offsets(spark, sf0001, out_dir=f"{out}/commits").collect()
    again = ingest.bus_commit_offsets(spark, sf0001, out_dir=f"{out}/commits").collect()
    assert {(r.topic, r.partition): r.previous_offset for r in again} == {
        (r.topic, r.partition): r.offset for r in first}
    rows = [spark_rows(ingest.last_event_upsert(spark, sf0001, out_dir=f"{out}/last")) for _ in range(2)]
    assert rows[0] == rows[1]


def _record_file(spark, folder: str, name: str, rows: list[tuple[int, str, int]]) -> None:
    """A made-up record file of (seq, key, seconds)."""
    spark.createDataFrame(rows, "seq long, key string, s long").selectExpr(
        "seq", "key", "CAST(NULL AS BINARY) AS value", "timestamp_seconds(1740000000 + s) AS ts",
        "timestamp_seconds(1740000000 + s) AS arrival").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _session_emissions(rows: list[tuple[int, int]], n: int, timeout: int, gap: int) -> list[tuple]:
    """(start, at, cause, seqs) of one key's (ms, seq) rows, from one pass per session."""
    sessions: list[list] = []
    for ms, seq in sorted(rows):
        if not sessions or ms - sessions[-1][-1][0] >= gap:
            sessions.append([])
        sessions[-1].append((ms, seq))
    out = []
    for session in sessions:
        buffer, count = [], 0
        for (ms, seq), following in zip(session, [m for m, _ in session[1:]] + [None]):
            buffer, count = [*buffer, seq], count + 1
            if count == n:
                out.append((session[0][0], ms, "count", buffer))
                buffer, count = [], 0
            elif ms + timeout <= (ms + gap - 1 if following is None else following):
                out.append((session[0][0], ms + timeout, "timeout", buffer))
                count = 0
        if buffer:
            out.append((session[0][0], session[-1][0] + gap - 1, "window_end", buffer))
    return out


def test_count_or_time_sessions_equal_one_pass_across_a_restart(spark, split_tables):
    from keyedflow.streaming import keyed_state
    tables, out = tempfile.mkdtemp(prefix="kf-tables-"), tempfile.mkdtemp(prefix="kf-sessions-")
    options = {"delay_ms": 30 * 86_400_000, "out_dir": out}  # every row is on time
    _copy_files(split_tables, tables, {"action_records": range(2)})
    keyed_state.streaming_count_or_time_sessions(spark, tables, finish=False, **options)
    _copy_files(split_tables, tables, {"action_records": range(2, 4)})
    got = keyed_state.streaming_count_or_time_sessions(spark, tables, **options).selectExpr(
        "key", "unix_millis(session_start)", "unix_millis(emitted_at)", "cause", "seqs", "size").collect()
    keys: dict[str, list] = {}
    for r in spark.read.parquet(f"{tables}/action_records.parquet").selectExpr(
            "coalesce(key, '') AS key", "unix_millis(arrival) AS ms", "seq").collect():
        keys.setdefault(r["key"], []).append((r["ms"], r["seq"]))
    expected = [(key, *e, len(e[3])) for key, rows in keys.items() for e in _session_emissions(rows, 3, 600_000, 1_800_000)]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert {e[3] for e in expected} == {"count", "timeout", "window_end"}


def test_keys_share_a_bounded_number_of_state_entries(spark):
    from keyedflow.sources.tables import read_table_stream
    from keyedflow.streaming import keyed_state, runner
    tables, root = tempfile.mkdtemp(prefix="kf-many-"), tempfile.mkdtemp(prefix="kf-entries-")
    _record_file(spark, tables, "action_records", [(i, f"k{i % 2000}", i) for i in range(4000)])
    folded = keyed_state.ordered_keyed_fold([read_table_stream(spark, tables, "action_records")],
                                            keyed_state.RUNNING_COUNT, "arrival", 1000)
    query = runner.run_available(folded.writeStream.format("parquet").option("path", f"{root}/sink")
                                 .option("checkpointLocation", f"{root}/checkpoint"))
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= keyed_state.STATE_ENTRIES
    counts = {r["seq"]: r["running_count"] for r in spark.read.parquet(f"{root}/sink").collect()}
    assert len(counts) > 3900 and all(n == 1 + seq // 2000 for seq, n in counts.items())


def test_live_count_or_time_keeps_keys_apart_in_shared_state_entries(spark):
    from keyedflow.sources.tables import read_table_stream
    from keyedflow.streaming import keyed_state, live, runner
    tables, root = tempfile.mkdtemp(prefix="kf-live-"), tempfile.mkdtemp(prefix="kf-live-out-")
    _record_file(spark, tables, "action_records", [(i, f"k{i % 2000}", i) for i in range(8000)])
    emissions = live.live_count_or_time(read_table_stream(spark, tables, "action_records"), 3, 3_600_000)
    query = (emissions.writeStream.format("parquet").option("path", f"{root}/sink")
             .option("checkpointLocation", f"{root}/checkpoint").start())
    try:
        runner.wait_caught_up(query, 120)
    finally:
        query.stop()
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= keyed_state.STATE_ENTRIES
    got = {r["key"]: r["seqs"] for r in spark.read.parquet(f"{root}/sink").collect()}
    assert got == {f"k{i}": [i, i + 2000, i + 4000] for i in range(2000)}


class _Entry:
    """A state entry as a fold sees it, without a stream."""
    exists, hasTimedOut, watermark = False, False, 0

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, columns):
        self.get, self.exists = columns, True

    def setTimeoutTimestamp(self, at):
        self.wakes_at = at


def test_busy_key_is_buffered_compactly_and_emitted_in_pieces():
    import pandas as pd
    from keyedflow.streaming import keyed_state
    n = 3 * keyed_state.RECORDS_AT_ONCE + 1
    seqs = list(range(n, 0, -1))
    rows = pd.DataFrame({"ms": [1000 + s for s in seqs], "side": 0, "seq": seqs, "value": None,
                         "key": "busy", "_end": False})
    fold, entry = keyed_state._fold_fn(keyed_state.RUNNING_COUNT), _Entry()
    assert sum(map(len, fold(None, iter([rows]), entry))) == 0
    assert isinstance(entry.get[0], bytes) and len(entry.get[0]) < 16 * n
    assert entry.wakes_at == 1001
    entry.watermark, entry.hasTimedOut = 10 ** 12, True
    found = list(fold(None, iter([]), entry))
    assert max(map(len, found)) <= keyed_state.RECORDS_AT_ONCE
    counted = [row for f in found for row in f[["seq", "running_count"]].itertuples(index=False, name=None)]
    assert counted == [(i, i) for i in range(1, n + 1)]
    assert entry.get[0] is None and entry.get[1:] == (["busy"], [n])


def _folded(step, batches, monkeypatch, at_once):
    """Rows a fold emits for batches of (watermark, records), and what it remembers after each."""
    import pandas as pd
    from keyedflow.streaming import keyed_state
    monkeypatch.setattr(keyed_state, "RECORDS_AT_ONCE", at_once)
    fold, entry, out, memories = keyed_state._fold_fn(step), _Entry(), [], []
    entry.remove = lambda: setattr(entry, "exists", False)
    for entry.watermark, rows in batches:
        frame = pd.DataFrame(rows, columns=["ms", "side", "seq", "key"]).assign(value=None, _end=False)
        for part in fold(None, iter([frame]), entry):
            for row in part.astype(object).itertuples(index=False, name=None):
                out.append(tuple(v if isinstance(v, str) else list(map(int, v)) if hasattr(v, "__len__")
                                 else None if pd.isna(v) else int(v) for v in row))
        memories.append(dict(zip(entry.get[1], zip(*entry.get[2:]))) if entry.exists else {})
    return sorted(out, key=repr), memories


@pytest.mark.parametrize("name", ["running_count", "latest_before", "inactivity", "sessions"])
def test_steps_take_many_records_as_they_take_each(spark, monkeypatch, name):
    """Many small cases, with ties, null keys, and keys that go on in a later batch or part."""
    import random
    from keyedflow.streaming import keyed_state as k
    dice = random.Random(7)
    for _ in range(60):
        gap = dice.randint(1, 12)
        step = {"running_count": k.RUNNING_COUNT, "latest_before": k.LATEST_BEFORE, "inactivity": k.inactivity(gap),
                "sessions": k.count_or_time_sessions(dice.randint(1, 4), dice.randint(1, 9), gap)}[name]
        seqs = iter(range(1000))
        batches = [(mark, [(dice.randint(mark, mark + 45), dice.randint(0, 1), next(seqs), dice.choice(["a", "b", "", None]))
                           for _ in range(dice.randint(0, 25))]) for mark in (0, 30, 60, 90)] + [(10_000, [])]
        one_by_one = _folded(step._replace(on_runs=None), batches, monkeypatch, 1000)
        assert _folded(step, batches, monkeypatch, dice.choice([1, 2, 7, 1000])) == one_by_one
