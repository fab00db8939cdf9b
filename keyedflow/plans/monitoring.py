"""Monitoring jobs: key skew, lateness, activity, delivery audits and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import floor_to, from_millis, key_or_empty, to_millis, utc_date
from ..operators.records import union_tagged
from ..operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from ..sources.bus import latest_commits, log_end_offsets
from ..sources.tables import read_table
from .sql_parts import floor_ms, ts_of_ms

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def _actions(spark, tables_dir):
    return read_table(spark, tables_dir, "action_records")


def approx_distinct_keys_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys acting in each event-time hour (HLL sketch)."""
    timed = _actions(spark, tables_dir).where(F.col("ts").isNotNull()).select(
        key_or_empty("key").alias("key"),
        from_millis(floor_to(to_millis("ts"), HOUR_MS)).alias("window_start"))
    return approx_distinct(timed, ["window_start"], "key").withColumnRenamed(
        "distinct_count", "distinct_keys")


APPROX_DISTINCT_KEYS_PER_HOUR_SQL = f"""
SELECT {ts_of_ms(floor_ms('epoch_ms(ts)', HOUR_MS))} AS window_start,
       count(DISTINCT coalesce(key, ''))::DOUBLE AS distinct_keys
FROM action_records WHERE ts IS NOT NULL GROUP BY 1
"""


def approx_hot_keys_per_day(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Heavy-hitter keys of each event-time day with their estimated share."""
    timed = _actions(spark, tables_dir).where(F.col("ts").isNotNull()).select(
        key_or_empty("key").alias("key"), floor_to(to_millis("ts"), DAY_MS).alias("day_ms"))
    hh = heavy_hitters(timed, "day_ms", "key", min_share=min_share)
    return hh.select(from_millis("group").alias("window_start"), F.col("item").alias("key"), "share")


def approx_lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p50/p90/p99 of arrival delay per stream and event-time day."""
    both = union_tagged("origin", action=_actions(spark, tables_dir),
                        exposure=read_table(spark, tables_dir, "exposure_records"))
    timed = both.where(F.col("ts").isNotNull()).select(
        "origin", from_millis(floor_to(to_millis("ts"), DAY_MS)).alias("window_start"),
        (to_millis("arrival") - to_millis("ts")).alias("delay_ms"))
    q = approx_quantiles(timed, ["origin", "window_start"], "delay_ms", [0.5, 0.9, 0.99])
    return q.select("origin", "window_start",
                    F.col("_q")[0].cast("double").alias("p50_ms"),
                    F.col("_q")[1].cast("double").alias("p90_ms"),
                    F.col("_q")[2].cast("double").alias("p99_ms"))


def hot_key_share_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key with the most records in each event-time hour, exactly.

    Two aggregations: rows per (hour, key), then per hour the top key
    (ties to the smallest key) and the total.
    """
    timed = _actions(spark, tables_dir).where(F.col("ts").isNotNull()).select(
        key_or_empty("key").alias("key"),
        from_millis(floor_to(to_millis("ts"), HOUR_MS)).alias("window_start"))
    per_key = timed.groupBy("window_start", "key").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("neg"), F.col("key").alias("key")))
    return (per_key.groupBy("window_start")
            .agg(top.alias("_top"), F.sum("n").alias("total_rows"))
            .select("window_start", F.col("_top.key").alias("top_key"),
                    (-F.col("_top.neg")).alias("top_rows"), "total_rows",
                    ((-F.col("_top.neg")) / F.col("total_rows")).alias("share")))


HOT_KEY_SHARE_PER_HOUR_SQL = f"""
WITH c AS (SELECT {floor_ms('epoch_ms(ts)', HOUR_MS)} AS h, coalesce(key, '') AS key, count(*) AS n
           FROM action_records WHERE ts IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY n DESC, key) AS rn,
             sum(n) OVER (PARTITION BY h) AS total FROM c)
SELECT {ts_of_ms('h')} AS window_start, key AS top_key, n AS top_rows, total::BIGINT AS total_rows,
       n / total AS share
FROM r WHERE rn = 1
"""


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group's last commit trails the end of each partition."""
    bus = read_table(spark, tables_dir, "bus_messages")
    commits = read_table(spark, tables_dir, "committed_offsets")
    ends = log_end_offsets(bus)
    group_topics = commits.select("group_id", "topic").distinct()
    return (group_topics.join(ends, "topic")
            .join(latest_commits(commits, None), ["group_id", "topic", "partition"], "left")
            .select("group_id", "topic", "partition", "log_end", "committed",
                    (F.col("log_end") - F.coalesce("committed", "log_start")).alias("lag")))


CONSUMER_LAG_SQL = """
WITH ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end, min("offset") AS s
              FROM bus_messages GROUP BY ALL),
pos AS (SELECT group_id, topic, "partition", "offset" AS committed FROM (
          SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                       ORDER BY committed_at DESC, "offset" DESC) AS rn
          FROM committed_offsets) WHERE rn = 1),
gt AS (SELECT DISTINCT group_id, topic FROM committed_offsets)
SELECT gt.group_id, e.topic, e."partition", e.log_end, p.committed,
       e.log_end - coalesce(p.committed, e.s) AS lag
FROM gt JOIN ends e ON e.topic = gt.topic
LEFT JOIN pos p ON p.group_id = gt.group_id AND p.topic = e.topic AND p."partition" = e."partition"
"""


def daily_active_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct active keys per stream and UTC day."""
    both = union_tagged("origin", action=_actions(spark, tables_dir).select("key", "ts"),
                        exposure=read_table(spark, tables_dir, "exposure_records").select("key", "ts"))
    active = both.where(F.col("ts").isNotNull() & F.col("key").isNotNull() & (F.col("key") != ""))
    return (active.groupBy("origin", utc_date("ts").alias("day"))
            .agg(F.count_distinct("key").alias("active_keys")))


DAILY_ACTIVE_KEYS_SQL = """
SELECT origin, DATE '1970-01-01' + CAST(epoch_ms(ts) // 86400000 AS INTEGER) AS day,
       count(DISTINCT key) AS active_keys FROM (
  SELECT 'action' AS origin, key, ts FROM action_records
  UNION ALL SELECT 'exposure', key, ts FROM exposure_records)
WHERE ts IS NOT NULL AND key IS NOT NULL AND key <> '' GROUP BY 1, 2
"""


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bus partition: rows, distinct messages, copies and offset gaps."""
    bus = read_table(spark, tables_dir, "bus_messages")
    per_offset = bus.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("n"))
    return (per_offset.groupBy("topic", "partition")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("messages"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
            .select("topic", "partition", "rows", "messages",
                    (F.col("rows") - F.col("messages")).alias("copies"),
                    "first_offset", "last_offset",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("gaps")))


DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS messages,
       count(*) - count(DISTINCT "offset") AS copies, min("offset") AS first_offset,
       max("offset") AS last_offset, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS gaps
FROM bus_messages GROUP BY ALL
"""


def topic_volume_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages, payload bytes and keys per topic and minute."""
    bus = (read_table(spark, tables_dir, "bus_messages")
           .select("topic", "partition", "offset", "timestamp", "key", F.octet_length("value").alias("size"))
           .dropDuplicates(["topic", "partition", "offset"]))
    keyed = F.col("key").isNotNull() & (F.octet_length("key") > 0)
    return (bus.groupBy("topic", from_millis(floor_to(to_millis("timestamp"), 60_000)).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
                 F.count(F.when(keyed, F.lit(1))).alias("keyed_messages"),
                 F.count_distinct(F.when(keyed, F.col("key"))).alias("distinct_keys")))


TOPIC_VOLUME_PER_MINUTE_SQL = f"""
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM bus_messages)
SELECT topic, {ts_of_ms(floor_ms('epoch_ms("timestamp")', 60_000))} AS window_start,
       count(*) AS messages, coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes,
       count(*) FILTER (WHERE key IS NOT NULL AND octet_length(key) > 0) AS keyed_messages,
       count(DISTINCT key) FILTER (WHERE key IS NOT NULL AND octet_length(key) > 0) AS distinct_keys
FROM m GROUP BY 1, 2
"""
