"""Time windows: tumbling, sliding, gapped sliding and session windows.

Windows are epoch-aligned and half-open, in whole milliseconds.  Counting
is a plain ``groupBy`` with partial aggregation, so a hot key costs no more
than any other.  Sessions are built from fixed cells one gap wide (see
:func:`session_summaries`), which keeps every step an aggregation or a
window over a key's cells -- never over a key's raw rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions import floor_to, from_millis, key_or_empty, to_millis


def _ms_duration(ms: int) -> str:
    return f"{int(ms)} milliseconds"


def normalize_slide(size_ms: int, slide_ms: int | None) -> int:
    """A missing or non-positive slide means tumbling (slide = size)."""
    return size_ms if slide_ms is None or slide_ms <= 0 else slide_ms


def window_column(time_col: str, size_ms: int, slide_ms: int | None = None) -> Column:
    """Spark's ``window`` struct for a tumbling or sliding window.

    Valid for ``slide <= size``; works on streams, where the watermark on
    ``time_col`` lets Spark expire window state.
    """
    slide = normalize_slide(size_ms, slide_ms)
    if slide > size_ms:
        raise ValueError("window_column needs slide <= size; use gapped_windows")
    if slide == size_ms:
        return F.window(time_col, _ms_duration(size_ms))
    return F.window(time_col, _ms_duration(size_ms), _ms_duration(slide))


def with_tumbling_start(df: DataFrame, time_col: str, size_ms: int,
                        name: str = "window_start") -> DataFrame:
    """Add the start of the tumbling window holding ``time_col``."""
    return df.withColumn(name, from_millis(floor_to(to_millis(time_col), size_ms)))


def assign_windows(df: DataFrame, time_col: str, size_ms: int,
                   slide_ms: int | None = None) -> DataFrame:
    """One row per (record, window containing it) with window_start/end.

    Rows with a null time belong to no window.  A slide larger than the
    size samples time: a row belongs to the window starting at its time
    rounded down to the slide only if it falls within ``size`` of it.
    """
    slide = normalize_slide(size_ms, slide_ms)
    timed = df.where(F.col(time_col).isNotNull())
    if slide > size_ms:
        ms = to_millis(time_col)
        start = floor_to(ms, slide)
        return (timed.where(ms - start < size_ms)
                .withColumn("window_start", from_millis(start))
                .withColumn("window_end", from_millis(start + size_ms)))
    w = window_column(time_col, size_ms, slide)
    return (timed.withColumn("_w", w)
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end")).drop("_w"))


def window_counts(df: DataFrame, time_col: str, size_ms: int,
                  slide_ms: int | None = None, key: str = "key") -> DataFrame:
    """Rows per key and window (tumbling, sliding or gapped sliding).

    Null keys count as the empty key.  Windows without rows are absent.
    A sliding window's copies of a row are made inside the scan's task and
    combined there by the partial aggregation, so only distinct
    (key, window) counts of each task reach the shuffle.
    """
    windowed = assign_windows(df.withColumn("key", key_or_empty(key)), time_col,
                              size_ms, slide_ms)
    return (windowed.groupBy("key", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("key", "window_start", "window_end", "rows"))


def _session_cells(rows: DataFrame, gap_ms: int) -> DataFrame:
    """Cells ``gap_ms`` wide of rows ``key, ms, seq``, numbered by session."""
    cells = (rows.groupBy("key", floor_to("ms", gap_ms).alias("cell"))
             .agg(F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"),
                  F.count(F.lit(1)).alias("rows"),
                  F.max(F.struct("ms", "seq")).alias("last_rec")))
    by_key = Window.partitionBy("key").orderBy("cell")
    prev_cell = F.lag("cell").over(by_key)
    prev_last = F.lag("last_ms").over(by_key)
    starts = (prev_cell.isNull() | (F.col("cell") != prev_cell + gap_ms)
              | (F.col("first_ms") - prev_last > gap_ms)).cast("int")
    return (cells.withColumn("_start", starts)
            .withColumn("session", F.sum("_start").over(
                by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .drop("_start"))


def _timed_rows(df: DataFrame, time_col: str, key: str, seq: str) -> DataFrame:
    return (df.where(F.col(time_col).isNotNull())
            .select(key_or_empty(key).alias("key"), to_millis(time_col).alias("ms"),
                    F.col(seq).alias("seq")))


def session_summaries(df: DataFrame, time_col: str, gap_ms: int, key: str = "key",
                      seq: str = "seq") -> DataFrame:
    """Sessions per key: runs of rows whose consecutive times are at most
    ``gap_ms`` apart (rows exactly one gap apart share a session).

    Returns ``key, first_ms, last_ms, rows, last_seq`` with ``last_seq`` the
    seq of the session's greatest (time, seq).

    Plan: time is cut into cells ``gap_ms`` wide.  Two rows in one cell are
    less than a gap apart, so a cell never splits a session; adjacent cells
    join when the next cell's first row is within a gap of the previous
    cell's last row, and cells with an empty cell between them never join.
    Step one is therefore a partial aggregation to cells, and step two a
    window over each key's cells, whose number is bounded by the time span
    divided by the gap, not by the key's row count.
    """
    if gap_ms <= 0:
        raise ValueError("gap_ms must be positive")
    numbered = _session_cells(_timed_rows(df, time_col, key, seq), gap_ms)
    return (numbered.groupBy("key", "session")
            .agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
                 F.sum("rows").alias("rows"), F.max("last_rec").alias("last_rec"))
            .select("key", "first_ms", "last_ms", "rows",
                    F.col("last_rec.seq").alias("last_seq")))


def assign_sessions(df: DataFrame, time_col: str, gap_ms: int, key: str = "key") -> DataFrame:
    """Each row (with a time) plus ``session_first_ms`` and ``session_last_ms``
    of its key's session; the key is normalised (null as "").

    Rows find their session through their cell -- an equi-join on
    (key, cell) against one row per cell -- never through a range join.
    """
    if gap_ms <= 0:
        raise ValueError("gap_ms must be positive")
    rows = df.where(F.col(time_col).isNotNull()).withColumn("key", key_or_empty(key)).withColumn(
        "_ms", to_millis(time_col))
    numbered = _session_cells(rows.select("key", F.col("_ms").alias("ms"), "seq"), gap_ms)
    bounds = numbered.groupBy("key", "session").agg(
        F.min("first_ms").alias("session_first_ms"), F.max("last_ms").alias("session_last_ms"))
    cell_map = numbered.select("key", "cell", "session").join(bounds, ["key", "session"]).drop("session")
    return (rows.withColumn("cell", floor_to("_ms", gap_ms))
            .join(cell_map, ["key", "cell"]).drop("cell", "_ms"))


def session_counts(df: DataFrame, time_col: str, gap_ms: int, key: str = "key") -> DataFrame:
    """Sessions per key as ``[first time, last time + gap)`` with row counts."""
    s = session_summaries(df, time_col, gap_ms, key)
    return s.select("key", from_millis("first_ms").alias("session_start"),
                    from_millis(F.col("last_ms") + gap_ms).alias("session_end"),
                    F.col("rows").cast("bigint").alias("rows"))


def window_panes(df: DataFrame, time_col: str, size_ms: int, outputs: dict[str, Column],
                 key: str = "key") -> DataFrame:
    """``key``, ``window_start`` and the given aggregate expressions for each
    key's tumbling window.  Rows without a time belong to none."""
    start = from_millis(floor_to(to_millis(time_col), size_ms))
    return (df.where(F.col(time_col).isNotNull())
            .groupBy(key_or_empty(key).alias("key"), start.alias("window_start"))
            .agg(*(c.alias(name) for name, c in outputs.items())))


def process_panes(df: DataFrame, pane: list[str], order: list[str], function, schema: str) -> DataFrame:
    """Hand the rows of each pane (equal values in the columns ``pane``) to the caller's
    function, in ascending order of the columns ``order``.

    The function takes an iterator of Arrow batches and gives one; a pane is never held
    whole.  Panes are sorted where they were shuffled to, with spilling to disk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)

    return (df.repartition(*pane).sortWithinPartitions(*pane, *order)
            .groupBy(*pane).applyInArrow(run, schema))


def pane_summary(df: DataFrame, time_col: str, size_ms: int, key: str = "key") -> DataFrame:
    """Summary of each key's tumbling window pane.

    rows, distinct non-null payloads, and the seq of the pane's first and
    last record by (time, seq).  All algebraic aggregates: no pane is
    collected into memory.
    """
    record = F.struct(to_millis(time_col).alias("ms"), "seq")
    return window_panes(df, time_col, size_ms, {
        "rows": F.count(F.lit(1)), "distinct_values": F.count_distinct("value"),
        "first_seq": F.min(record)["seq"], "last_seq": F.max(record)["seq"]}, key)


def release_panes(df: DataFrame, time_col: str, size_ms: int, key: str = "key",
                  group_key: Column | None = None) -> DataFrame:
    """Emit every record with its tumbling window start and pane size.

    On a table every window is closed, so each record comes out once with
    ``window_start`` and ``pane_size`` (rows sharing its key and window).
    Pane sizes are a partial aggregation joined back on (key, window); the
    join never buffers a pane, and adaptive execution broadcasts the pane
    table when it turns out small or splits a hot pane's partition.
    """
    gk = key_or_empty(key) if group_key is None else group_key
    keyed = (df.withColumn("_gk", gk)
             .withColumn("window_start", from_millis(floor_to(to_millis(time_col), size_ms))))
    panes = (keyed.groupBy("_gk", "window_start")
             .agg(F.count(F.lit(1)).alias("pane_size")))
    return keyed.join(panes, ["_gk", "window_start"], "inner").drop("_gk")
