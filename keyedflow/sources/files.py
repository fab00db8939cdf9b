"""Record files: read a folder of records with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import RECORD_SCHEMA


def read_records(spark: SparkSession, path: str, streaming: bool = False,
                 max_files_per_trigger: int | None = None, schema=RECORD_SCHEMA) -> DataFrame:
    """Records from parquet files under ``path``, as a table or a stream.

    The schema is declared, never inferred, so both reads agree and a file
    with other types fails instead of silently changing the job.
    """
    if not streaming:
        return spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_source(spark: SparkSession, fmt: str, path: str | None = None, schema=None,
                options: dict[str, str] | None = None, streaming: bool = False) -> DataFrame:
    """Start a record stream (or table) from any Spark data source.

    ``fmt`` is a built-in format (``parquet``, ``json``, ``csv``, ``kafka``,
    ``rate`` ...) or a registered Python ``DataSource``; project the result
    to records with :func:`keyedflow.operators.records.map_records`.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path) if path is not None else reader.load()
