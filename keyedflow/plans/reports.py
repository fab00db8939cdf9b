"""Reports on how users answer the feed, and the sources that jobs declare.

Stored copies of a record (equal ``seq``) count once in all reports on records.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..functions import floor_to, key_or_empty, to_millis
from ..functions.payloads import json_string_field, json_whole_number_field, payload_items
from ..operators.payload_fields import count_payload_fields
from ..operators.records import union_all
from ..operators.windows import process_panes
from ..sources.bus import SUBSCRIPTION_SETTINGS, read_bus
from ..sources.tables import read_table, table_path
from .job_config import job_problems

log = logging.getLogger(__name__)


def _records(spark: SparkSession, tables_dir: str, name: str, *fields: Column) -> DataFrame:
    """``seq``, ``key``, ``ts`` and ``fields`` of each record, once; payloads are read before the
    exchange that removes copies, so they don't travel."""
    return (read_table(spark, tables_dir, name).select("seq", "key", "ts", *fields)
            .dropDuplicates(["seq"]))


def item_click_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each feed item was shown and clicked per UTC day, by how many users."""
    day = F.to_date("ts").alias("day")
    shown = (_records(spark, tables_dir, "exposure_records", payload_items("value").alias("items"))
             .where("ts IS NOT NULL").select(F.explode("items").alias("item"), day)
             .groupBy("item", "day").agg(F.count(F.lit(1)).alias("shown")))
    clicks = (_records(spark, tables_dir, "action_records", json_string_field("value", "act").alias("act"),
                       json_string_field("value", "doc").alias("item"))
              .where("ts IS NOT NULL AND act = 'click' AND item <> ''")
              .select("item", day, key_or_empty("key").alias("key"))
              .groupBy("item", "day").agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("key").alias("users")))
    return (shown.join(clicks, ["item", "day"], "full").fillna(0, ["shown", "clicks", "users"])
            .withColumn("click_rate", F.try_divide("clicks", "shown")))


def user_profiles(spark: SparkSession, tables_dir: str, recent: int = 10) -> DataFrame:
    """Activity counts, dwell time and the last items of each user."""
    rows = _records(spark, tables_dir, "action_records", json_string_field("value", "act").alias("act"),
                    json_string_field("value", "doc").alias("doc"),
                    json_whole_number_field("value", "dwell_ms").alias("dwell")).where("key <> ''")
    totals = rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("actions"), F.count(F.when(F.col("act") == "click", 1)).alias("clicks"),
        F.coalesce(F.sum("dwell"), F.lit(0)).alias("dwell_ms"),
        F.count_distinct(F.to_date("ts")).alias("active_days"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    docs = rows.where("doc <> ''").groupBy("key", "doc").agg(
        F.max(F.when(F.col("ts").isNotNull(), F.struct("ts", "seq"))).alias("at"))
    latest = Window.partitionBy("key").orderBy(F.desc("at"), "doc")
    last = (docs.where("at IS NOT NULL").withColumn("n", F.row_number().over(latest)).where(F.col("n") <= recent)
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", "doc")))["doc"].alias("recent_docs")))
    return (totals.join(docs.groupBy("key").agg(F.count(F.lit(1)).alias("distinct_docs")), "key", "left")
            .join(last, "key", "left")
            .select("key", "actions", "clicks", "dwell_ms",
                    F.coalesce("distinct_docs", F.lit(0)).alias("distinct_docs"), "active_days",
                    "first_ts", "last_ts",
                    F.coalesce("recent_docs", F.array().cast("array<string>")).alias("recent_docs")))


def session_action_flow(spark: SparkSession, tables_dir: str, gap_ms: int = 1_800_000,
                        cell_ms: int = 86_400_000) -> DataFrame:
    """Which kind of action follows which within a session; null stands for a
    session's start or end.

    Neighbours are found within cells of a key and a stretch of time, then
    between a key's cells, so a busy key is not sorted in one piece."""
    act = F.coalesce(json_string_field("value", "act"), F.lit("")).alias("act")
    rows = (_records(spark, tables_dir, "action_records", act).where("ts IS NOT NULL")
            .select(key_or_empty("key").alias("key"), to_millis("ts").alias("ms"), "seq", "act")
            .withColumn("cell", floor_to("ms", cell_ms)).withColumn("now", F.struct("ms", "seq", "act")))
    inside = rows.select("key", "now", F.lag("now").over(
        Window.partitionBy("key", "cell").orderBy("ms", "seq")).alias("before")).where("before IS NOT NULL")
    cells = rows.groupBy("key", "cell").agg(F.min("now").alias("now"), F.max("now").alias("last"))
    in_order = Window.partitionBy("key").orderBy("cell")
    between = cells.select("key", "now", F.lag("last").over(in_order).alias("before"))
    ends = cells.groupBy("key").agg(F.max("last").alias("before")).select(
        "key", F.lit(None).cast(rows.schema["now"].dataType).alias("now"), "before")
    step = lambda a, b: F.struct(a.alias("from_act"), b.alias("to_act"))
    nothing = F.lit(None).cast("string")
    apart = F.col("now.ms") - F.col("before.ms") > gap_ms
    steps = F.when(apart, F.array(step(F.col("before.act"), nothing), step(nothing, F.col("now.act")))) \
        .otherwise(F.array(step(F.col("before.act"), F.col("now.act"))))
    return (union_all(inside, between, ends).select("key", F.explode(steps).alias("s"))
            .groupBy("s.from_act", "s.to_act")
            .agg(F.count(F.lit(1)).alias("steps"), F.count_distinct("key").alias("users")))


def exposure_response_report(spark: SparkSession, tables_dir: str, within_ms: int = 1_800_000) -> DataFrame:
    """How users answered each exposure: an action belongs to the key's latest
    exposure at or before it, if that is at most ``within_ms`` old.

    Time is cut into stretches of ``within_ms``; an exposure can only be answered
    in its own and the next, so each (key, stretch) is matched on its own."""
    usable = "ts IS NOT NULL AND key <> ''"
    items = F.size(payload_items("value")).cast("long").alias("items")
    exposures = _records(spark, tables_dir, "exposure_records", items).where(usable).select(
        F.col("seq").alias("exposure_seq"), "key", "ts", to_millis("ts").alias("ms"), "items")
    cell = floor_to("ms", within_ms)
    shown = exposures.select("key", "ms", F.lit(0).alias("side"), F.col("exposure_seq").alias("seq"),
                             F.struct("ms", "exposure_seq").alias("shown"), F.lit(False).alias("click"),
                             F.explode(F.array(cell, cell + within_ms)).alias("cell"))
    click = F.coalesce(json_string_field("value", "act") == "click", F.lit(False)).alias("click")
    acted = (_records(spark, tables_dir, "action_records", click).where(usable)
             .withColumn("ms", to_millis("ts"))
             .select("key", "ms", F.lit(1).alias("side"), "seq",
                     F.lit(None).cast(shown.schema["shown"].dataType).alias("shown"), "click", cell.alias("cell")))
    order = Window.partitionBy("key", "cell").orderBy("ms", "side", "seq")
    answers = (union_all(shown, acted).withColumn("to", F.last("shown", ignorenulls=True).over(order))
               .withColumn("after", F.col("ms") - F.col("to.ms"))
               .where((F.col("side") == 1) & (F.col("after") <= within_ms))
               .groupBy(F.col("to.exposure_seq").alias("exposure_seq"))
               .agg(F.count(F.lit(1)).alias("actions"), F.count(F.when(F.col("click"), 1)).alias("clicks"),
                    F.min("after").alias("first_action_ms")))
    return (exposures.drop("ms").join(answers, "exposure_seq", "left").fillna(0, ["actions", "clicks"])
            .select("exposure_seq", "key", "ts", "items", "actions", "clicks", "first_action_ms"))


def configured_source_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of every bus source that sound jobs declare, as records of that source.

    Each source is a consumer of its own, with its topics and its other settings.  Jobs
    with faulty settings are not started; their problems are logged as warnings."""
    steps = read_table(spark, tables_dir, "job_steps")
    refused = set()
    for p in job_problems(steps).orderBy("job_id", "step_id", "problem").collect():
        refused.add(p["job_id"])
        log.warning("job %s is not started: step %s: %s %s", p["job_id"], p["step_id"], p["problem"], p["detail"] or "")
    record = [F.lit("").alias("key"), "value", F.col("timestamp").alias("ts"), "topic", "partition", "offset"]
    found = [read_bus(spark, "", table_path(tables_dir, "bus_messages")).select(
        F.lit("").alias("job_id"), F.lit("").alias("step_id"), *record).limit(0)]
    for source in steps.where(F.lower("source_type") == "kafka").collect():
        settings = {p["name"]: p["value"] for p in source["properties"] or [] if p is not None}
        if source["job_id"] not in refused and settings.get("topics") is not None:
            consumer = {name: value for name, value in settings.items() if name not in SUBSCRIPTION_SETTINGS}
            found.append(read_bus(spark, settings["topics"], table_path(tables_dir, "bus_messages"), consumer).select(
                F.lit(source["job_id"]).alias("job_id"), F.lit(source["step_id"]).alias("step_id"), *record))
    return union_all(*found)


def payload_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields the payloads of each bus topic hold, of which types and since when;
    redelivered copies count once.  Payloads without a JSON object have neither field nor type."""
    messages = read_table(spark, tables_dir, "bus_messages").dropDuplicates(["topic", "partition", "offset"])
    return count_payload_fields(messages, "topic")


def valid_clicks(pause_ms: int):
    """A pane function: how many clicks there are, and how many come ``pause_ms`` or more after the
    latest valid one before them.  The first is valid."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clicks, valid, last = 0, 0, None
        for batch in batches:
            pane = batch.select(["key", "day"]).slice(0, 1)
            clicks += batch.num_rows
            for us in batch.column("us").to_pylist():
                if last is None or us - last >= 1000 * pause_ms:
                    valid, last = valid + 1, us
        if clicks:
            yield pa.RecordBatch.from_arrays(
                [*pane.columns, pa.array([clicks]), pa.array([valid]), pa.array([last])],
                ["key", "day", "clicks", "valid_clicks", "last_us"])

    return count


def valid_click_counts(spark: SparkSession, tables_dir: str, pause_ms: int = 600_000, pane_function=None) -> DataFrame:
    """Clicks per key and UTC day, and those that are valid because they do not follow a valid
    one too soon.  ``pane_function`` may replace :func:`valid_clicks`."""
    clicks = (_records(spark, tables_dir, "action_records", json_string_field("value", "act").alias("act"))
              .where("ts IS NOT NULL AND act = 'click'")
              .select(key_or_empty("key").alias("key"), F.to_date("ts").alias("day"), F.unix_micros("ts").alias("us")))
    return (process_panes(clicks, ["key", "day"], ["us"], pane_function or valid_clicks(pause_ms),
                          "key string, day date, clicks long, valid_clicks long, last_us long")
            .select("key", "day", "clicks", "valid_clicks", F.timestamp_micros("last_us").alias("last_valid_at")))
