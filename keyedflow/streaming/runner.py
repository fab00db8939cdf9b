"""Running stream queries to the end of their available input.

A job's folder holds its checkpoint, its sinks and a control folder.
Re-running a job on the same folder resumes from the checkpoint, so a stop
(or a lost driver) never loses or repeats input.  For bounded replays the
control folder receives an end-of-input marker: a row with a far-future
time that moves the watermark past every open window, the way a bounded
source ends with a final watermark, so the last windows are emitted.
"""

from __future__ import annotations

import datetime as dt
import math
import time

from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..sources.tables import read_if_written, table_path

#: Time of the end-of-input marker: later than any real event, and inside
#: the range of pandas timestamps so state functions can receive it.
END_OF_INPUT = dt.datetime(2200, 1, 1, 0, 0, 0)

MARKER_SCHEMA = T.StructType([T.StructField("key", T.StringType()),
                              T.StructField("time", T.TimestampType()),
                              T.StructField("_end", T.BooleanType())])


def run_available(writer: DataStreamWriter, timeout_s: float | None = None,
                  max_batches: int | None = None) -> StreamingQuery:
    """Process all input available now, in micro-batches, then stop.

    With ``max_batches`` the query stops after that many micro-batches
    instead (an incremental run); the next run resumes from the checkpoint.
    There is no time limit unless ``timeout_s`` sets one; hitting it raises.
    """
    deadline = math.inf if timeout_s is None else time.monotonic() + timeout_s
    every = {"availableNow": True} if max_batches is None else {"processingTime": "0 seconds"}
    query = writer.trigger(**every).start()
    done = False
    while query.isActive and not done and time.monotonic() < deadline:
        if max_batches is None:
            query.awaitTermination(1 if timeout_s is None else min(1, timeout_s))
            continue
        progress = query.recentProgress
        full = [p for p in progress if p.get("numInputRows", 0) > 0]
        done = len(full) >= max_batches or bool(
            progress and not query.status["isDataAvailable"] and not query.status["isTriggerActive"])
        time.sleep(0.1)
    late = query.isActive and not done
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    if late:
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    return query


def wait_caught_up(query: StreamingQuery, timeout_s: float | None = None, idle_s: float = 5) -> None:
    """Block until the query has consumed its available input.

    Unlike ``processAllAvailable`` this also returns for queries that keep
    scheduling batches of their own (processing-time timeouts): the query
    is caught up once a batch with input has been followed by a batch
    without, and no input is waiting.  If no input ever comes, it is caught up
    after ``idle_s`` without any waiting.
    """
    deadline = math.inf if timeout_s is None else time.monotonic() + timeout_s
    idle_since = None
    while time.monotonic() < deadline:
        if query.exception() is not None:
            raise query.exception()
        progress = query.recentProgress
        seen_input = any(p.get("numInputRows", 0) > 0 for p in progress)
        idle = not query.status["isDataAvailable"] and not query.status["isTriggerActive"]
        if seen_input and progress[-1].get("numInputRows", 0) == 0 and not query.status["isDataAvailable"]:
            return
        idle_since = (idle_since or time.monotonic()) if idle and not seen_input else None
        if idle_since and time.monotonic() - idle_since > idle_s:
            return
        time.sleep(0.2)
    raise TimeoutError(f"stream {query.name or query.id} did not catch up in {timeout_s}s")


class InputEnd:
    """Whether the input of a job folder was declared ended, and with which files.

    An ended input stays ended: the last windows are out and their state is
    gone, so later files could only be dropped or repeated.  A run that finds
    some raises instead.
    """

    def __init__(self, spark: SparkSession, root: str, tables_dir: str, *tables: str):
        self.spark, self.root = spark, root
        self.files = {f for t in tables for f in spark.read.parquet(table_path(tables_dir, t)).inputFiles()}
        seen = read_if_written(spark, f"{root}/ended")
        self.ended = seen is not None
        if self.ended:
            new = self.files - {r["file"] for r in seen.collect()}
            if new:
                raise ValueError(f"the input of {root} was ended, but has {len(new)} new files, such as "
                                 f"{min(new)}; start a new job folder, or run with finish=False until the "
                                 "input is complete")

    def declare(self) -> None:
        if not self.ended:
            self.spark.createDataFrame([(f,) for f in sorted(self.files)], "file string").coalesce(1) \
                .write.parquet(f"{self.root}/ended")
            self.ended = True


def run_to_end(spark: SparkSession, root: str, start, end: InputEnd, finish: bool, at_once: bool = False) -> None:
    """Run on all available input; with ``finish``, then declare the input ended
    and run again, so that the watermark passes the last windows.

    ``at_once`` says that one micro-batch takes all available input.  The marker then
    comes with the last records, which it cannot make late, and one run does both."""
    if not end.ended and not (finish and at_once):
        run_available(start())
    if finish:
        end.declare()
        if spark.read.schema(MARKER_SCHEMA).parquet(f"{root}/control").isEmpty():
            end_input(spark, f"{root}/control")
        run_available(start())


def marker_stream(spark: SparkSession, control_dir: str) -> DataFrame:
    """The control stream: empty until :func:`end_input` writes a marker."""
    return spark.readStream.schema(MARKER_SCHEMA).parquet(control_dir)


def end_input(spark: SparkSession, control_dir: str) -> None:
    """Declare the input ended: append one far-future marker row."""
    (spark.createDataFrame([("", END_OF_INPUT, True)], MARKER_SCHEMA)
     .write.mode("append").parquet(control_dir))


def ensure_folder(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty parquet folder so a file stream can start on it."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
