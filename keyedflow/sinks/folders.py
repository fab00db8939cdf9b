"""Folder sinks for tables and streams.

Writes go through Spark's file commit protocol (tables) or a checkpointed
file sink / ``foreachBatch`` keyed by batch id (streams), so a lost executor
or a restart never leaves a batch half written or written twice.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, functions as F, types as T

from ..functions import record_line, utc_date


def write_payloads(df: DataFrame, path: str, value: str = "value") -> None:
    """Export payload bytes only, dropping keys and times."""
    df.select(F.col(value).alias("value")).write.mode("errorifexists").parquet(path)


def write_by_event_date(df: DataFrame, path: str, time_col: str = "ts",
                        date_col: str = "event_date") -> None:
    """Write records partitioned by the UTC date of ``time_col``; rows without
    a time go to the null partition."""
    (df.withColumn(date_col, utc_date(time_col)).write.mode("errorifexists")
     .partitionBy(date_col).parquet(path))


def write_text_lines(df: DataFrame, path: str, key: str = "key", value: str = "value") -> None:
    """One text line per record: ``(key,[signed bytes])``."""
    df.select(record_line(key, value).alias("value")).write.mode("errorifexists").text(path)


def write_split(df: DataFrame, path: str, route: F.Column, route_col: str = "status") -> None:
    """Write one scan of ``df`` into several tables, one per value of
    ``route`` (folders ``<route_col>=<value>``), in a single job."""
    df.withColumn(route_col, route).write.mode("errorifexists").partitionBy(route_col).parquet(path)


def fan_out_table(df: DataFrame, path: str, sinks: list[str], sink_col: str = "sink") -> None:
    """Give every sink a full copy of one scan of ``df``.

    Each row is emitted once per sink inside the scan's generated code and
    written partitioned by sink, so the input is read once and no cache of
    the whole input is needed.
    """
    tagged = df.select(F.explode(F.array(*[F.lit(s) for s in sinks])).alias(sink_col), "*")
    tagged.write.mode("errorifexists").partitionBy(sink_col).parquet(path)


def fan_out_batch_writer(writers: dict[str, Callable[[DataFrame, int], None]]):
    """A ``foreachBatch`` function giving every writer each micro-batch.

    The micro-batch is persisted once and handed to each writer, so the
    source is read once per batch; writers receive the batch id to stay
    idempotent on replay.
    """
    def write_all(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for writer in writers.values():
                writer(batch, batch_id)
        finally:
            batch.unpersist()
    return write_all


def date_partitioned_schema(schema: T.StructType, date_col: str = "event_date") -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(date_col, T.DateType())])


def write_records(df: DataFrame, fmt: str, path: str | None = None,
                  options: dict[str, str] | None = None, mode: str = "append",
                  checkpoint: str | None = None, partition_by: list[str] | None = None):
    """Deliver every record to any Spark sink, for a table or a stream.

    Tables are written with ``df.write``; streams start a query with the
    given ``checkpoint`` (required) and return it.  For sinks without a
    Spark format, use ``foreachBatch`` (see :func:`fan_out_batch_writer`).
    """
    opts = dict(options or {})
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming sink needs a checkpoint folder")
        writer = df.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        for k, v in opts.items():
            writer = writer.option(k, v)
        return writer.start(path) if path is not None else writer.start()
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in opts.items():
        writer = writer.option(k, v)
    writer.save(path) if path is not None else writer.save()
    return None
