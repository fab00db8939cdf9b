"""Bus ingest jobs: subscribe, ingest as records, de-duplicate, resume from
committed offsets, commit new offsets, and upsert the last-event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.records import ingest_bus_keyed, ingest_bus_records, subscribe
from ..sources.bus import latest_commits, log_end_offsets, read_bus, resume_from_commits
from ..sources.files import read_records
from ..session import materialize
from ..sources.tables import read_if_written, read_table, table_path
from .common import output_folder, write_and_read_back

BUS_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
MESSAGE_ID = ["topic", "partition", "offset"]


def topic_subscribe(spark: SparkSession, tables_dir: str, topics: str = "feed_action, app_log",
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Raw messages of the subscribed topics, unchanged (replayed from the
    stored bus rows; ``properties`` are the consumer settings used live)."""
    return read_bus(spark, topics, path=table_path(tables_dir, "bus_messages"),
                    properties=properties)


TOPIC_SUBSCRIBE_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM bus_messages WHERE topic IN ('feed_action', ' app_log')
"""


def file_record_source(spark: SparkSession, tables_dir: str, streaming: bool = False) -> DataFrame:
    """Action records read from their files with the declared schema."""
    return read_records(spark, table_path(tables_dir, "action_records"), streaming=streaming)


FILE_RECORD_SOURCE_SQL = "SELECT seq, key, value, ts, arrival FROM action_records"


def bus_ingest_records(spark: SparkSession, tables_dir: str,
                       topics: str = "feed_action,feed_exposure",
                       out_dir: str | None = None) -> DataFrame:
    """Subscribed messages as records with the empty key, written as a table."""
    bus = subscribe(read_table(spark, tables_dir, "bus_messages"), topics)
    records = ingest_bus_records(bus)
    return write_and_read_back(records, output_folder(spark, out_dir, "bus-ingest-records"))


BUS_INGEST_RECORDS_SQL = """
SELECT '' AS key, value, "timestamp" AS ts, topic, "partition", "offset"
FROM bus_messages WHERE topic IN ('feed_action', 'feed_exposure')
"""


def bus_ingest_keyed(spark: SparkSession, tables_dir: str,
                     topics: str = "feed_action,feed_exposure",
                     out_dir: str | None = None) -> DataFrame:
    """Subscribed messages keyed by their decoded key; undecodable keys go to
    a quarantine table.  Returns the record table read back."""
    bus = subscribe(read_table(spark, tables_dir, "bus_messages"), topics)
    records, quarantine = ingest_bus_keyed(bus)
    root = output_folder(spark, out_dir, "bus-ingest-keyed")
    write_and_read_back(quarantine, f"{root}/quarantine")
    return write_and_read_back(records, f"{root}/records")


BUS_INGEST_KEYED_SQL = """
SELECT CASE WHEN key IS NULL THEN '' ELSE try(decode(key)) END AS key,
       value, "timestamp" AS ts, topic, "partition", "offset"
FROM bus_messages
WHERE topic IN ('feed_action', 'feed_exposure')
  AND (key IS NULL OR try(decode(key)) IS NOT NULL)
"""


def dedup_append(messages: DataFrame, path: str) -> DataFrame:
    """Append messages not yet in the table at ``path``, once each.

    Copies within the input collapse to one row per (topic, partition,
    offset); identities already in the table are skipped, so rerunning
    with the same or overlapping input writes nothing new.
    """
    spark = messages.sparkSession
    distinct = messages.dropDuplicates(MESSAGE_ID)
    existing = read_if_written(spark, path, messages.schema)
    fresh = distinct if existing is None else distinct.join(
        existing.select(*MESSAGE_ID), MESSAGE_ID, "left_anti")
    fresh.write.mode("append").parquet(path)
    return spark.read.schema(messages.schema).parquet(path)


def bus_dedup_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct bus messages, written once each to a message table."""
    bus = read_table(spark, tables_dir, "bus_messages").select(
        *MESSAGE_ID, "key", "value", "timestamp")
    return dedup_append(bus, output_folder(spark, out_dir, "bus-dedup-ingest"))


BUS_DEDUP_INGEST_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM bus_messages
"""


def bus_resume_after_stop(spark: SparkSession, tables_dir: str, group: str = "profile_writer",
                          topics: str = "feed_action") -> DataFrame:
    """Messages a restarted consumer group reads: from each partition's last
    committed offset on, or from the start where it never committed."""
    bus = subscribe(read_table(spark, tables_dir, "bus_messages"), topics)
    commits = read_table(spark, tables_dir, "committed_offsets")
    resumed = resume_from_commits(bus, commits, group)
    return resumed.select("topic", "partition", "offset", "key", "value", "timestamp")


def _latest_commit_sql(group: str) -> str:
    return f"""
    SELECT topic, "partition", "offset" AS committed FROM (
      SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                                   ORDER BY committed_at DESC, "offset" DESC) AS rn
      FROM committed_offsets WHERE group_id = '{group}') WHERE rn = 1"""


BUS_RESUME_AFTER_STOP_SQL = f"""
WITH pos AS ({_latest_commit_sql('profile_writer')})
SELECT b.topic, b."partition", b."offset", b.key, b.value, b."timestamp"
FROM bus_messages b LEFT JOIN pos p ON b.topic = p.topic AND b."partition" = p."partition"
WHERE b.topic IN ('feed_action') AND (p.committed IS NULL OR b."offset" >= p.committed)
"""


def new_commits(bus: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Per partition with messages: the offset after the largest one, and
    the group's previous position (null if it never committed)."""
    ends = log_end_offsets(bus).select("topic", "partition", F.col("log_end").alias("offset"))
    previous = latest_commits(commits, group).withColumnRenamed("committed", "previous_offset")
    return (ends.join(previous, ["topic", "partition"], "left")
            .select(F.lit(group).alias("group_id"), "topic", "partition", "offset",
                    "previous_offset"))


def bus_commit_offsets(spark: SparkSession, tables_dir: str, group: str = "profile_writer",
                       topics: str = "feed_action,feed_exposure", commit_time=None,
                       out_dir: str | None = None) -> DataFrame:
    """Commit the group's new positions after consuming all subscribed
    messages, and return them.  They are appended, stamped ``commit_time``
    (default now), to the job's own commit history, which starts as a copy of
    the stored one; a later run on the same folder goes on from there."""
    bus = subscribe(read_table(spark, tables_dir, "bus_messages"), topics)
    history = f"{output_folder(spark, out_dir, 'bus-commit-offsets')}/committed_offsets"
    stored = read_table(spark, tables_dir, "committed_offsets")
    if read_if_written(spark, history) is None:
        stored.write.parquet(history)
    commits = spark.read.schema(stored.schema).parquet(history)
    fresh = materialize(new_commits(bus, commits, group), "new-commits")
    when = F.current_timestamp() if commit_time is None else F.lit(commit_time).cast("timestamp")
    fresh.select("group_id", "topic", "partition", "offset", when.alias("committed_at")) \
        .write.mode("append").parquet(history)
    return fresh


BUS_COMMIT_OFFSETS_SQL = f"""
WITH ends AS (
  SELECT topic, "partition", max("offset") + 1 AS "offset" FROM bus_messages
  WHERE topic IN ('feed_action', 'feed_exposure') GROUP BY ALL
), pos AS ({_latest_commit_sql('profile_writer')})
SELECT 'profile_writer' AS group_id, e.topic, e."partition", e."offset", p.committed AS previous_offset
FROM ends e LEFT JOIN pos p USING (topic, "partition")
"""


def upsert_last_events(current: DataFrame, records: DataFrame, run_time) -> DataFrame:
    """Merge records into a per-key last-event table.

    Records with a null or empty key or no event time are ignored.  Each
    key's candidate is its record with the greatest (ts, seq); it replaces
    the current row only when strictly newer in ts, stamped ``run_time``.
    Rows without newer records stay as they are, so a rerun changes
    nothing.  Both sides are one row per key before the full outer join.
    """
    best = F.max(F.struct("ts", "seq", "value"))
    candidates = (records.where(F.col("key").isNotNull() & (F.col("key") != "")
                                & F.col("ts").isNotNull())
                  .groupBy("key").agg(best.alias("_c")))
    cur = current.select("key", F.struct("seq", "value", "ts", "updated_at").alias("_o"))
    merged = cur.join(candidates, "key", "full_outer")
    replace = F.col("_c").isNotNull() & (F.col("_o").isNull() | (F.col("_o.ts") < F.col("_c.ts")))
    stamp = run_time if not isinstance(run_time, str) else F.lit(run_time).cast("timestamp")
    return merged.select(
        "key",
        F.when(replace, F.col("_c.seq")).otherwise(F.col("_o.seq")).alias("seq"),
        F.when(replace, F.col("_c.value")).otherwise(F.col("_o.value")).alias("value"),
        F.when(replace, F.col("_c.ts")).otherwise(F.col("_o.ts")).alias("ts"),
        F.when(replace, stamp).otherwise(F.col("_o.updated_at")).alias("updated_at"))


def last_event_upsert(spark: SparkSession, tables_dir: str, run_time: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Upsert action records into the last-event table.

    ``run_time`` stamps replaced rows; by default it is the arrival time of
    the newest action record, the moment a replay of the table ends.  The
    upserted table is written as a new version and returned; a later run on the
    same folder starts from the last version.
    """
    root = output_folder(spark, out_dir, "last-event-upsert")
    current = read_table(spark, tables_dir, "last_events")
    written = read_if_written(spark, root)
    version = 0 if written is None else int(written.agg(F.max("version")).first()[0]) + 1
    if version:
        current = spark.read.schema(current.schema).parquet(f"{root}/version={version - 1}")
    records = read_table(spark, tables_dir, "action_records")
    stamp = F.lit(run_time).cast("timestamp") if run_time else (
        F.lit(records.agg(F.max("arrival")).first()[0]))
    merged = upsert_last_events(current, records, stamp)
    return write_and_read_back(merged, f"{root}/version={version}")


LAST_EVENT_UPSERT_SQL = """
WITH cand AS (
  SELECT key, seq, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, seq DESC) AS rn
    FROM action_records WHERE key IS NOT NULL AND key <> '' AND ts IS NOT NULL) WHERE rn = 1
), t AS (SELECT max(arrival) AS run_time FROM action_records)
SELECT coalesce(o.key, c.key) AS key,
       CASE WHEN c.key IS NOT NULL AND (o.key IS NULL OR o.ts < c.ts) THEN c.seq ELSE o.seq END AS seq,
       CASE WHEN c.key IS NOT NULL AND (o.key IS NULL OR o.ts < c.ts) THEN c.value ELSE o.value END AS value,
       CASE WHEN c.key IS NOT NULL AND (o.key IS NULL OR o.ts < c.ts) THEN c.ts ELSE o.ts END AS ts,
       CASE WHEN c.key IS NOT NULL AND (o.key IS NULL OR o.ts < c.ts) THEN t.run_time ELSE o.updated_at END
         AS updated_at
FROM last_events o FULL OUTER JOIN cand c ON o.key = c.key CROSS JOIN t
"""
