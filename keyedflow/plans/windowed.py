"""Window jobs over action records: tumbling, sliding, gapped and session
counts in arrival (processing) or event time, pane summaries and release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.windows import (pane_summary, release_panes, session_counts,
                                 window_counts)
from ..sources.tables import read_table
from .sql_parts import floor_ms, ts_of_ms


def _actions(spark, tables_dir):
    return read_table(spark, tables_dir, "action_records")


def tumbling_arrival_counts(spark: SparkSession, tables_dir: str, size_ms: int = 60_000) -> DataFrame:
    """Rows per key in fixed windows of arrival (processing) time."""
    return window_counts(_actions(spark, tables_dir), "arrival", size_ms)


def sliding_arrival_counts(spark: SparkSession, tables_dir: str, size_ms: int = 60_000,
                           slide_ms: int = 10_000) -> DataFrame:
    """Rows per key in overlapping windows of arrival time."""
    return window_counts(_actions(spark, tables_dir), "arrival", size_ms, slide_ms)


def tumbling_event_counts(spark: SparkSession, tables_dir: str, size_ms: int = 3_600_000) -> DataFrame:
    """Rows per key in fixed windows of event time."""
    return window_counts(_actions(spark, tables_dir), "ts", size_ms)


def sliding_event_counts(spark: SparkSession, tables_dir: str, size_ms: int = 86_400_000,
                         slide_ms: int = 21_600_000) -> DataFrame:
    """Rows per key in overlapping windows of event time."""
    return window_counts(_actions(spark, tables_dir), "ts", size_ms, slide_ms)


def gapped_sliding_event_counts(spark: SparkSession, tables_dir: str, size_ms: int = 2000,
                                slide_ms: int = 8000) -> DataFrame:
    """Rows per key in event-time windows whose slide exceeds their size."""
    return window_counts(_actions(spark, tables_dir), "ts", size_ms, slide_ms)


def session_arrival_counts(spark: SparkSession, tables_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Sessions of arrival time per key, split by idle gaps over ``gap_ms``."""
    return session_counts(_actions(spark, tables_dir), "arrival", gap_ms)


def session_event_counts(spark: SparkSession, tables_dir: str, gap_ms: int = 21_600_000) -> DataFrame:
    """Sessions of event time per key, split by idle gaps over ``gap_ms``."""
    return session_counts(_actions(spark, tables_dir), "ts", gap_ms)


def window_pane_summary(spark: SparkSession, tables_dir: str, size_ms: int = 3_600_000) -> DataFrame:
    """Per key and event-time hour: rows, distinct payloads, first/last seq."""
    return pane_summary(_actions(spark, tables_dir), "ts", size_ms)


def window_release(spark: SparkSession, tables_dir: str, size_ms: int = 8000) -> DataFrame:
    """Every action record with its arrival window and pane size."""
    return release_panes(_actions(spark, tables_dir), "arrival", size_ms)


def window_counts_sql(time_col: str, size: int, slide: int | None = None) -> str:
    """DuckDB statement of :func:`window_counts` over action records."""
    slide = size if not slide or slide <= 0 else slide
    if slide > size:
        starts = f"[{floor_ms('ms', slide)}]"
    else:
        k = -(-size // slide)
        starts = f"list_transform(range({k}), lambda i: {floor_ms('ms', slide)} - i * {slide})"
    return f"""
    WITH t AS (SELECT coalesce(key, '') AS key, epoch_ms({time_col}) AS ms
               FROM action_records WHERE {time_col} IS NOT NULL),
    w AS (SELECT key, ms, unnest({starts}) AS s FROM t)
    SELECT key, {ts_of_ms('s')} AS window_start, {ts_of_ms(f's + {size}')} AS window_end,
           count(*) AS rows
    FROM w WHERE ms >= s AND ms < s + {size} GROUP BY key, s
    """


def session_counts_sql(time_col: str, gap: int) -> str:
    return f"""
    WITH t AS (SELECT coalesce(key, '') AS key, epoch_ms({time_col}) AS ms
               FROM action_records WHERE {time_col} IS NOT NULL),
    f AS (SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY key ORDER BY ms) <= {gap}
                         THEN 0 ELSE 1 END AS new FROM t),
    s AS (SELECT *, sum(new) OVER (PARTITION BY key ORDER BY ms, new DESC
                                   ROWS UNBOUNDED PRECEDING) AS sid FROM f)
    SELECT key, {ts_of_ms('min(ms)')} AS session_start, {ts_of_ms(f'max(ms) + {gap}')} AS session_end,
           count(*) AS rows
    FROM s GROUP BY key, sid
    """


TUMBLING_ARRIVAL_COUNTS_SQL = window_counts_sql("arrival", 60_000)
SLIDING_ARRIVAL_COUNTS_SQL = window_counts_sql("arrival", 60_000, 10_000)
TUMBLING_EVENT_COUNTS_SQL = window_counts_sql("ts", 3_600_000)
SLIDING_EVENT_COUNTS_SQL = window_counts_sql("ts", 86_400_000, 21_600_000)
GAPPED_SLIDING_EVENT_COUNTS_SQL = window_counts_sql("ts", 2000, 8000)
SESSION_ARRIVAL_COUNTS_SQL = session_counts_sql("arrival", 1_800_000)
SESSION_EVENT_COUNTS_SQL = session_counts_sql("ts", 21_600_000)

WINDOW_PANE_SUMMARY_SQL = f"""
WITH t AS (SELECT coalesce(key, '') AS key, epoch_ms(ts) AS ms, seq, value,
                  {floor_ms('epoch_ms(ts)', 3_600_000)} AS s
           FROM action_records WHERE ts IS NOT NULL)
SELECT key, {ts_of_ms('s')} AS window_start, count(*) AS rows,
       count(DISTINCT value) AS distinct_values,
       arg_min(seq, (ms, seq)) AS first_seq, arg_max(seq, (ms, seq)) AS last_seq
FROM t GROUP BY key, s
"""

WINDOW_RELEASE_SQL = f"""
WITH t AS (SELECT *, {floor_ms('epoch_ms(arrival)', 8000)} AS s FROM action_records)
SELECT seq, key, value, ts, arrival, {ts_of_ms('s')} AS window_start,
       count(*) OVER (PARTITION BY coalesce(key, ''), s) AS pane_size
FROM t
"""
