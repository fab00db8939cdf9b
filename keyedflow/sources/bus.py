"""The message-bus reader.

A bus source is a comma-separated topic list plus consumer settings.  Live,
it maps onto Spark's Kafka source; for replay, captured bus rows stored as
parquet (the Kafka source's own row shape) are read with the same schema
and the same topic semantics.  Read positions belong to Spark's checkpoint;
other consumer settings, the group id among them, are passed through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.records import subscribe
from .schemas import BUS_SCHEMA

#: Settings that describe the subscription itself, not the consumer.
SUBSCRIPTION_SETTINGS = ("topics", "id")

#: Consumer settings that Spark's Kafka source sets itself and rejects.
MANAGED_SETTINGS = ("auto.offset.reset", "enable.auto.commit", "interceptor.classes",
                    "key.deserializer", "value.deserializer")


def kafka_options(topics: str, properties: dict[str, str] | None = None) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")``.

    Topics become ``subscribe`` (pieces kept as written, empty pieces
    dropped); consumer settings are passed through with the ``kafka.`` prefix,
    except the topic list, the source's own id and those that Spark manages.
    """
    pieces = [p for p in topics.split(",") if p != ""]
    opts = {"subscribe": ",".join(pieces)}
    for name, value in (properties or {}).items():
        if name not in SUBSCRIPTION_SETTINGS + MANAGED_SETTINGS:
            opts[f"kafka.{name}"] = str(value)
    return opts


def read_bus(spark: SparkSession, topics: str, path: str | None = None,
             properties: dict[str, str] | None = None, streaming: bool = False) -> DataFrame:
    """Messages of the subscribed topics, seven bus columns unchanged.

    With ``path``, captured bus rows are replayed from parquet (as a table
    or as a file stream); without, the live Kafka source is used.
    """
    if path is None:
        reader = spark.readStream.format("kafka")
        for k, v in kafka_options(topics, properties).items():
            reader = reader.option(k, v)
        # The source may trim topic names; the subscription matches them exactly.
        return subscribe(reader.load().select(*BUS_SCHEMA.fieldNames()), topics)
    reader = (spark.readStream if streaming else spark.read).schema(BUS_SCHEMA)
    return subscribe(reader.parquet(path), topics)


def latest_commits(commits: DataFrame, group: str | None) -> DataFrame:
    """Each group's current position per (topic, partition).

    The commit with the latest ``committed_at`` wins, even when it moved the
    offset backwards (a rewind); among commits at the same time the largest
    offset wins.  One row per partition the group ever committed; with a
    ``group`` only that group's rows, without ``group_id``.
    """
    latest = F.max(F.struct("committed_at", "offset"))
    if group is not None:
        return (commits.where(F.col("group_id") == group)
                .groupBy("topic", "partition").agg(latest.alias("_c"))
                .select("topic", "partition", F.col("_c.offset").alias("committed")))
    return (commits.groupBy("group_id", "topic", "partition").agg(latest.alias("_c"))
            .select("group_id", "topic", "partition", F.col("_c.offset").alias("committed")))


def resume_from_commits(bus: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Bus rows at or after the group's committed offset of their partition.

    Partitions without a commit start from their earliest message.
    """
    positions = latest_commits(commits, group)
    return (bus.join(positions, ["topic", "partition"], "left")
            .where(F.col("committed").isNull() | (F.col("offset") >= F.col("committed")))
            .drop("committed"))


def log_end_offsets(bus: DataFrame) -> DataFrame:
    """Per (topic, partition): next offset after the largest stored one, and
    the smallest stored offset."""
    return bus.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("log_end"), F.min("offset").alias("log_start"))
