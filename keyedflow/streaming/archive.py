"""Archiving bus messages and replaying them, both as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.common import output_folder
from ..sources import archive
from ..sources.schemas import BUS_SCHEMA
from ..sources.tables import read_table_stream
from .runner import run_available


def archive_bus(spark: SparkSession, tables_dir: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Add the bus messages that are not there yet to the archive in ``root``."""
    archive.register(spark)
    run_available(read_table_stream(spark, tables_dir, "bus_messages", max_files_per_trigger).writeStream
                  .format("bus_archive").option("path", f"{root}/archive")
                  .option("checkpointLocation", f"{root}/checkpoint-write"))


def replay_archive(spark: SparkSession, root: str) -> DataFrame:
    """Deliver the messages archived since the last replay; returns all delivered ones."""
    archive.register(spark)
    run_available(spark.readStream.format("bus_archive").option("path", f"{root}/archive").load().writeStream
                  .format("parquet").option("path", f"{root}/replayed")
                  .option("checkpointLocation", f"{root}/checkpoint-read"))
    return spark.read.schema(BUS_SCHEMA).parquet(f"{root}/replayed")


def bus_archive_replay(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive all bus messages, then replay the archive; both go on where they
    stopped when run again on the same ``out_dir``."""
    root = output_folder(spark, out_dir, "bus-archive")
    archive_bus(spark, tables_dir, root, max_files_per_trigger)
    return replay_archive(spark, root)
