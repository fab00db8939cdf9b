"""Declared schemas of the record tables.

Sources read with these schemas instead of inferring one, so a stream and a
table read of the same files agree, and a changed file cannot silently
change a job's types.
"""

from pyspark.sql import types as T

#: The bus reader's own row shape (one row per delivered message).
BUS_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

#: A keyed record: id, user key, opaque payload, event time, arrival time.
RECORD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("arrival", T.TimestampType()),
])

#: History of offsets committed by bus consumer groups.
COMMIT_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

#: The per-user last-event table that upserts merge into.
LAST_EVENT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

#: One declared step of a stream job, as parsed from its config file.
JOB_STEP_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("step_id", T.StringType()),
    T.StructField("child_ids", T.ArrayType(T.StringType())),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("parallelism", T.IntegerType()),
    T.StructField("keyed", T.BooleanType()),
    T.StructField("window_type", T.StringType()),
    T.StructField("window_size_ms", T.LongType()),
    T.StructField("window_slide_ms", T.LongType()),
    T.StructField("side_out_tag", T.StringType()),
    T.StructField("connect_type", T.StringType()),
    T.StructField("source_type", T.StringType()),
    T.StructField("properties", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
])

TABLE_SCHEMAS = {
    "bus_messages": BUS_SCHEMA,
    "action_records": RECORD_SCHEMA,
    "exposure_records": RECORD_SCHEMA,
    "committed_offsets": COMMIT_SCHEMA,
    "last_events": LAST_EVENT_SCHEMA,
    "job_steps": JOB_STEP_SCHEMA,
}
