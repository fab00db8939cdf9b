"""Per-record operators: ingest, map, flat-map, process, union, connect.

Each takes and returns a DataFrame, so it composes with
``DataFrame.transform`` and works unchanged on a streaming DataFrame.
Column expressions come first; the Python hooks (``map_in_pandas`` style
callables) are only for logic that has no expression form.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ..functions import json_string_field, key_or_empty, payload_items

def subscribe(bus: DataFrame, topics: str) -> DataFrame:
    """Bus rows whose topic equals one piece of the comma-separated list.

    Pieces are not trimmed, so ``" app_log"`` only matches a topic with a
    leading space; empty pieces match nothing.  The filter is a plain
    ``IN`` and reaches the parquet scan as a pushed filter.
    """
    pieces = [p for p in topics.split(",") if p != ""]
    if not pieces:
        return bus.where(F.lit(False))
    return bus.where(F.col("topic").isin(pieces))


def ingest_bus_records(bus: DataFrame, key: Column | None = None) -> DataFrame:
    """Bus messages as keyed records.

    The message key is not used: records get ``key`` (default the empty
    string, the record factory's default), the payload bytes untouched and
    the message time as event time.  Topic, partition and offset are kept for
    tracing.
    """
    key_expr = F.lit("") if key is None else key
    return bus.select(key_expr.cast("string").alias("key"), F.col("value"),
                      F.col("timestamp").alias("ts"), "topic", "partition", "offset")


def decoded_bus_key() -> Column:
    """The message key decoded as UTF-8, null as ""; null when undecodable."""
    text = F.col("key").cast("string")
    return (F.when(F.col("key").isNull(), F.lit(""))
            .when(F.is_valid_utf8(text), text))


def ingest_bus_keyed(bus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bus messages keyed by their decoded message key.

    Returns ``(records, quarantine)``: messages whose key bytes are not valid
    UTF-8 are left out of the records and returned unchanged in the
    quarantine.
    """
    with_key = bus.withColumn("_decoded", decoded_bus_key())
    records = (with_key.where(F.col("_decoded").isNotNull())
               .select(F.col("_decoded").alias("key"), "value",
                       F.col("timestamp").alias("ts"), "topic", "partition", "offset"))
    quarantine = with_key.where(F.col("_decoded").isNull()).drop("_decoded")
    return records, quarantine


def map_records(df: DataFrame, **columns: Column) -> DataFrame:
    """Exactly one output per input: replace or add the given columns."""
    return df.withColumns(columns)


def rekey_by_field(df: DataFrame, field: str = "doc") -> DataFrame:
    """Re-key records by a top-level string field of their JSON payload.

    One output per input.  The old key is kept as ``old_key``; payloads
    without such a field (or not JSON at all) get the empty key.
    """
    return df.select("seq", F.col("key").alias("old_key"),
                     F.coalesce(json_string_field("value", field), F.lit("")).alias("key"),
                     "value")


def flat_map(df: DataFrame, items: Column, item_name: str = "item",
             position_name: str | None = "position") -> DataFrame:
    """Zero or more outputs per input: one per element of the ``items`` array.

    Elements keep their order; ``position_name`` (0-based) is added when
    given.  An empty or null array drops the record.
    """
    if position_name:
        return df.select("*", F.posexplode(items).alias(position_name, item_name))
    return df.select("*", F.explode(items).alias(item_name))


def split_payload_items(df: DataFrame) -> DataFrame:
    """One record per comma-separated item of each payload."""
    exploded = flat_map(df.withColumn("key", key_or_empty("key")), payload_items("value"))
    return exploded.select("seq", "key", "item", F.col("position").cast("int"), "ts")


def process_records(df: DataFrame, keep: Column | None = None,
                    **columns: Column) -> DataFrame:
    """Unkeyed per-record step: drop rows failing ``keep``, rewrite columns."""
    out = df if keep is None else df.where(keep)
    return out.withColumns(columns) if columns else out


def usable_records(df: DataFrame) -> DataFrame:
    """Records with a non-empty payload and an event time, unchanged."""
    return process_records(df, keep=(F.col("value").isNotNull()
                                     & (F.octet_length("value") > 0)
                                     & F.col("ts").isNotNull()))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Merge any number of inputs, keeping duplicates (UNION ALL by name)."""
    if not dfs:
        raise ValueError("union_all needs at least one input")
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_tagged(column: str, **inputs: DataFrame) -> DataFrame:
    """UNION ALL of named inputs with the name in ``column``."""
    return union_all(*[df.select(F.lit(name).alias(column), *df.columns)
                       for name, df in inputs.items()])


def connect(first: DataFrame, second: DataFrame,
            first_handler: Callable[[DataFrame], DataFrame],
            second_handler: Callable[[DataFrame], DataFrame],
            side_column: str = "side", names: tuple[str, str] = ("first", "second")) -> DataFrame:
    """Unkeyed two-input step: one handler per input, outputs merged.

    No matching between the inputs takes place; each handler is an
    ordinary DataFrame transform.
    """
    a = first_handler(first)
    b = second_handler(second)
    return union_tagged(side_column, **{names[0]: a, names[1]: b})


def map_partitions_with_setup(df: DataFrame, schema,
                              fn: Callable[[pd.DataFrame, object], pd.DataFrame],
                              setup: Callable[[dict], object] | None = None,
                              teardown: Callable[[object], None] | None = None,
                              settings: dict | None = None) -> DataFrame:
    """Run Python record logic per task with setup and teardown.

    ``setup(settings)`` runs once per task before the first batch and its
    result is handed to ``fn`` with every Arrow batch; ``teardown`` runs in a
    ``finally`` block after the last batch, also when the task fails.  The
    job ``settings`` travel in the closure, so every worker sees them.
    """
    settings = dict(settings or {})

    def run(batches: Iterator[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        resource = setup(settings) if setup else settings
        try:
            for batch in batches:
                yield fn(batch, resource)
        finally:
            if teardown:
                teardown(resource)

    return df.mapInPandas(run, schema)
