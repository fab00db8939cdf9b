"""Export and sink jobs over the action records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from ..functions import payload_status
from ..sinks.folders import (date_partitioned_schema, fan_out_table, write_by_event_date,
                             write_payloads, write_split, write_text_lines)
from ..sources.schemas import RECORD_SCHEMA
from ..sources.tables import read_table
from .common import output_folder


def with_column(schema: T.StructType, name: str) -> T.StructType:
    """A copy of ``schema`` with a trailing string column."""
    return T.StructType(list(schema.fields) + [T.StructField(name, T.StringType())])


def payload_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the payloads of all action records; return them read back."""
    path = output_folder(spark, out_dir, "payload-export")
    write_payloads(read_table(spark, tables_dir, "action_records"), path)
    return spark.read.schema("value binary").parquet(path)


PAYLOAD_EXPORT_SQL = "SELECT value FROM action_records"


def record_sink_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write action records partitioned by event date and read them back."""
    path = output_folder(spark, out_dir, "record-sink")
    write_by_event_date(read_table(spark, tables_dir, "action_records"), path)
    return spark.read.schema(date_partitioned_schema(RECORD_SCHEMA)).parquet(path)


RECORD_SINK_WRITE_SQL = """
SELECT seq, key, value, ts, arrival,
       DATE '1970-01-01' + CAST(epoch_ms(ts) // 86400000 AS INTEGER) AS event_date
FROM action_records
"""


def text_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Render action records as ``(key,[signed bytes])`` text lines."""
    path = output_folder(spark, out_dir, "text-export")
    write_text_lines(read_table(spark, tables_dir, "action_records"), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


TEXT_EXPORT_SQL = """
SELECT '(' || coalesce(key, '') || ',' ||
       CASE WHEN value IS NULL THEN 'null'
            ELSE '[' || array_to_string(list_transform(range(octet_length(value)),
                   lambda i: CAST(((('0x' || substring(hex(value), 2 * i + 1, 2))::INTEGER + 128) % 256) - 128
                                  AS VARCHAR)), ', ') || ']' END || ')' AS line
FROM action_records
"""


def payload_validation_quarantine(spark: SparkSession, tables_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Split action records by payload status in one pass.

    Folder ``status=ok`` is the clean table; every other status folder is
    the quarantine.  Returns ``seq, key, status`` for all records.
    """
    path = output_folder(spark, out_dir, "payload-validation")
    write_split(read_table(spark, tables_dir, "action_records"), path,
                payload_status("value"))
    written = spark.read.schema(with_column(RECORD_SCHEMA, "status")).parquet(path)
    return written.select("seq", "key", "status")


PAYLOAD_VALIDATION_QUARANTINE_SQL = """
SELECT seq, key,
  CASE WHEN value IS NULL THEN 'null'
       WHEN octet_length(value) = 0 THEN 'empty'
       WHEN try(decode(value)) IS NULL THEN 'not_utf8'
       WHEN NOT coalesce(json_valid(decode(value)), false)
            OR json_type(decode(value)::JSON) <> 'OBJECT' THEN 'not_json'
       ELSE 'ok' END AS status
FROM action_records
"""


def fan_out_two_sinks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read action records once and write a full copy to sinks "a" and "b"."""
    path = output_folder(spark, out_dir, "fan-out")
    fan_out_table(read_table(spark, tables_dir, "action_records"), path, ["a", "b"])
    written = spark.read.schema(with_column(RECORD_SCHEMA, "sink")).parquet(path)
    return written.select("sink", "seq", "key", "value", "ts", "arrival")


FAN_OUT_TWO_SINKS_SQL = """
SELECT s.sink, seq, key, value, ts, arrival FROM action_records, (VALUES ('a'), ('b')) s(sink)
"""
