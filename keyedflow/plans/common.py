"""Helpers shared by the job functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_folder


def output_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir`` when given, else a fresh folder under the checkpoint folder."""
    return out_dir.rstrip("/") if out_dir else work_folder(spark, name)


def write_and_read_back(df: DataFrame, path: str, partition_by: list[str] | None = None,
                        mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as parquet to ``path`` and return the folder read back.

    The write goes through Spark's commit protocol, so a lost executor
    re-runs its tasks without leaving partial files behind.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path)
