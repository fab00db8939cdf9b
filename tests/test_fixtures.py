"""Hand-made boundary cases: window edges, touching sessions, empty
co-group sides, interval bounds and count-or-time re-emission.

Times are epoch milliseconds; the rows are made up for the tests.
"""

import datetime as dt

import pytest
from keyedflow.operators.windows import session_counts, window_counts


def ts(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def ms(t):
    return round((t - dt.datetime(1970, 1, 1)) / dt.timedelta(milliseconds=1))


@pytest.fixture
def window_rows(spark):
    rows = [("a", 0), ("a", 3000), ("a", 7999), ("a", 8000), ("a", 16000), ("a", 24001), ("b", 1000)]
    return spark.createDataFrame([(i, k, ts(t)) for i, (k, t) in enumerate(rows)],
                                 "seq long, key string, ts timestamp")


def counts(df):
    return {(r["key"], ms(r["window_start"])): r["rows"] for r in df.collect()}


def test_tumbling_edges(window_rows):
    got = counts(window_counts(window_rows, "ts", 8000))
    assert got == {("a", 0): 3, ("a", 8000): 1, ("a", 16000): 1, ("a", 24000): 1, ("b", 0): 1}


def test_sliding_overlaps(window_rows):
    got = counts(window_counts(window_rows, "ts", 8000, 4000))
    assert got == {("a", -4000): 2, ("a", 0): 3, ("a", 4000): 2, ("a", 8000): 1, ("a", 12000): 1,
                   ("a", 16000): 1, ("a", 20000): 1, ("a", 24000): 1, ("b", -4000): 1, ("b", 0): 1}


def test_slide_larger_than_size_samples_time(window_rows):
    got = counts(window_counts(window_rows, "ts", 2000, 8000))
    assert got == {("a", 0): 1, ("a", 8000): 1, ("a", 16000): 1, ("a", 24000): 1, ("b", 0): 1}


def test_sessions_merge_rows_exactly_one_gap_apart(window_rows):
    got = {(r["key"], ms(r["session_start"]), ms(r["session_end"])): r["rows"]
           for r in session_counts(window_rows, "ts", 8000).collect()}
    assert got == {("a", 0, 24000): 5, ("a", 24001, 32001): 1, ("b", 1000, 9000): 1}


@pytest.fixture
def two_sides(spark):
    schema = "seq long, key string, value binary, ts timestamp"
    left = spark.createDataFrame([(1, "a", b"L1", ts(1000)), (2, "a", b"L2", ts(7000)),
                                  (3, "b", b"L3", ts(2000))], schema)
    right = spark.createDataFrame([(11, "a", b"R1", ts(3000)), (12, "a", b"R2", ts(9000)),
                                   (13, "a", b"R3", ts(5000)), (14, "c", b"R4", ts(1000))], schema)
    return left, right


def pairs(df, a="left_seq", b="right_seq"):
    return sorted((r[a], r[b]) for r in df.collect())


def test_dates_are_utc_whatever_the_session_zone(spark):
    from keyedflow.functions import utc_date
    df = spark.createDataFrame([(ts(86_400_000 - 1),), (ts(86_400_000),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r[0].isoformat() for r in df.select(utc_date("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["1970-01-01", "1970-01-02"]
