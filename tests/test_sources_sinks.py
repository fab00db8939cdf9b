"""Source and sink helpers: option mapping, generic read/write round trips,
side outputs with several tags."""

import tempfile

from pyspark.sql import functions as F
from keyedflow.sinks.folders import write_records
from keyedflow.sources.bus import kafka_options
from keyedflow.sources.files import read_records, read_source

from .compare import spark_rows


def test_kafka_options_pass_consumer_settings_but_not_subscription():
    # Topic pieces are kept as written; a leading space is part of the name.
    opts = kafka_options("feed_action, app_log,,x", {
        "topics": "ignored", "id": "source-1", "group.id": "g", "enable.auto.commit": "true",
        "auto.offset.reset": "latest", "bootstrap.servers": "host:9092", "max.poll.records": 500})
    assert opts == {"subscribe": "feed_action, app_log,x", "kafka.group.id": "g",
                    "kafka.bootstrap.servers": "host:9092", "kafka.max.poll.records": "500"}


def test_generic_sink_and_source_round_trip_table_and_stream(spark, sf0001):
    records = read_records(spark, f"{sf0001}/action_records.parquet")
    out = tempfile.mkdtemp(prefix="kf-sink-") + "/json"
    write_records(records.withColumn("value", F.base64("value")), "json", out, mode="overwrite")
    back = read_source(spark, "json", out, schema="seq long, key string, value string, "
                       "ts timestamp, arrival timestamp")
    assert spark_rows(back.withColumn("value", F.unbase64("value"))) == spark_rows(records)
    stream_out = tempfile.mkdtemp(prefix="kf-sink-")
    stream = read_source(spark, "json", out, schema=back.schema, streaming=True)
    q = write_records(stream, "parquet", stream_out + "/data", checkpoint=stream_out + "/ck")
    q.processAllAvailable()
    q.stop()
    assert spark_rows(spark.read.parquet(stream_out + "/data")) == spark_rows(back)
