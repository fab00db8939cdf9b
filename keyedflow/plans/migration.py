"""Moving the bus to a new cluster, where every partition counts its messages from 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..operators.records import union_all
from ..session import materialize
from ..sources.bus import latest_commits
from ..sources.schemas import BUS_SCHEMA
from ..sources.tables import read_table
from .common import output_folder, write_and_read_back

PLACE = ["topic", "partition", "offset"]


def messages_before(messages: DataFrame, places: DataFrame, cell: int = 1_000_000) -> DataFrame:
    """For the offsets of ``messages`` and of ``places``: how many messages of the partition have
    a smaller offset (``before``), and how many an equal or greater one (``left``).

    Both inputs have the columns topic, partition and offset; repeated rows count once.
    Offsets are counted within cells of ``cell`` numbers, then over a partition's cells, so no
    task sorts a whole partition."""
    marks = (union_all(messages.select(*PLACE, F.lit(1).alias("n")), places.select(*PLACE, F.lit(0).alias("n")))
             .groupBy(*PLACE).agg(F.max("n").alias("n"))
             .withColumn("cell", F.col("offset") - F.pmod("offset", F.lit(cell))))
    sizes = marks.groupBy("topic", "partition", "cell").agg(F.sum("n").alias("size"))
    partition = Window.partitionBy("topic", "partition")
    cells = sizes.select("topic", "partition", "cell", F.sum("size").over(partition).alias("total"),
                         (F.sum("size").over(partition.orderBy("cell")) - F.col("size")).alias("earlier"))
    inside = F.sum("n").over(Window.partitionBy("topic", "partition", "cell").orderBy("offset")) - F.col("n")
    return (marks.withColumn("inside", inside).join(cells, ["topic", "partition", "cell"])
            .withColumn("before", F.col("earlier") + F.col("inside"))
            .select(*PLACE, "before", (F.col("total") - F.col("before")).alias("left")))


def bus_migration(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy every bus message once, with offsets that leave no gaps, and translate the position
    of each consumer group.

    The copy is written to ``messages`` in the output folder, the positions to ``positions``.
    A group that goes on from its ``new_offset`` reads what it would have read before the move."""
    root = output_folder(spark, out_dir, "bus-migration")
    messages = read_table(spark, tables_dir, "bus_messages")
    positions = latest_commits(read_table(spark, tables_dir, "committed_offsets"), None) \
        .withColumnRenamed("committed", "offset")
    numbers = materialize(messages_before(messages, positions), "bus-offsets")
    (messages.dropDuplicates(PLACE).join(numbers, PLACE).drop("offset").withColumnRenamed("before", "offset")
     .select(*BUS_SCHEMA.fieldNames()).write.parquet(f"{root}/messages"))
    moved = positions.join(numbers, PLACE).select(
        "group_id", *PLACE, F.col("before").alias("new_offset"), F.col("left").alias("unread"))
    return write_and_read_back(moved, f"{root}/positions")


BUS_MIGRATION_SQL = """
WITH messages AS (SELECT DISTINCT topic, "partition", "offset" AS at FROM bus_messages),
positions AS (
  SELECT group_id, topic, "partition", "offset" FROM committed_offsets
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC, "offset" DESC) = 1)
SELECT p.*, count(*) FILTER (m.at < p."offset") AS new_offset, count(*) FILTER (m.at >= p."offset") AS unread
FROM positions p LEFT JOIN messages m USING (topic, "partition") GROUP BY ALL
"""
