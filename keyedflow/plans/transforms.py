"""Per-record jobs: re-keying, splitting, filtering, routing, placement,
union and the two-input connect step."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..functions.payloads import json_string_field
from ..operators.records import (connect, map_partitions_with_setup, rekey_by_field,
                                 split_payload_items, union_tagged, usable_records)
from ..operators.routing import (hash_parity_split, partition_by_key, rebalance,
                                 select_side_output, tag_by_topic)
from ..sources.tables import read_table
from .job_config import require_sound_job
from .sql_parts import parity

def _actions(spark, tables_dir):
    return read_table(spark, tables_dir, "action_records")


def rekey_by_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action records re-keyed by the item (``doc``) they act on."""
    return rekey_by_field(_actions(spark, tables_dir), "doc")


REKEY_BY_DOC_SQL = """
SELECT seq, key AS old_key,
  coalesce(CASE WHEN value IS NOT NULL AND try(decode(value)) IS NOT NULL
                 AND coalesce(json_valid(decode(value)), false)
                 AND json_type(decode(value)::JSON) = 'OBJECT'
                 AND json_type(decode(value)::JSON, '$.doc') = 'VARCHAR'
            THEN json_extract_string(decode(value)::JSON, '$.doc') END, '') AS key,
  value
FROM action_records
"""


def split_exposure_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per item shown in each exposure."""
    return split_payload_items(read_table(spark, tables_dir, "exposure_records"))


SPLIT_EXPOSURE_ITEMS_SQL = """
WITH pieces AS (
  SELECT seq, coalesce(key, '') AS key, ts,
         list_filter(list_transform(string_split(decode(value), ','), lambda p: trim(p, ' ')),
                     lambda p: p <> '') AS items
  FROM exposure_records
  WHERE value IS NOT NULL AND octet_length(value) > 0 AND try(decode(value)) IS NOT NULL
)
SELECT seq, key, items[i] AS item, (i - 1)::INTEGER AS position, ts
FROM pieces, range(1, len(items) + 1) r(i)
"""


def drop_empty_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action records with a payload and an event time, unchanged."""
    return usable_records(_actions(spark, tables_dir))


DROP_EMPTY_PAYLOADS_SQL = """
SELECT seq, key, value, ts, arrival FROM action_records
WHERE value IS NOT NULL AND octet_length(value) > 0 AND ts IS NOT NULL
"""

#: Topic routes of the feed: action topics (first try and retry) and exposures.
FEED_TOPIC_ROUTES = {"feed_action": "action", "feed_action_retry": "action",
                     "feed_exposure": "exposure"}


def tag_by_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus messages tagged by topic; other topics stay on the main output."""
    return tag_by_topic(read_table(spark, tables_dir, "bus_messages"), FEED_TOPIC_ROUTES)


TAG_BY_TOPIC_SQL = """
SELECT *, CASE WHEN topic IN ('feed_action', 'feed_action_retry') THEN 'action'
               WHEN topic = 'feed_exposure' THEN 'exposure' END AS tag
FROM bus_messages
"""


def select_side_output_job(spark: SparkSession, tables_dir: str, tag: str = "5") -> DataFrame:
    """The action records the parity router sent to ``tag``."""
    return select_side_output(hash_parity_split(_actions(spark, tables_dir)), tag)


SELECT_SIDE_OUTPUT_SQL = f"""
SELECT seq, key, value, ts, arrival FROM action_records
WHERE {parity("coalesce(key, '')")} = 1
"""


def hash_parity_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action records tagged "1" (even key hash) or "5" (odd)."""
    return hash_parity_split(_actions(spark, tables_dir))


HASH_PARITY_SPLIT_SQL = f"""
SELECT seq, key, value, ts, arrival,
       CASE WHEN {parity("coalesce(key, '')")} = 0 THEN '1' ELSE '5' END AS tag
FROM action_records
"""


def partition_by_key_job(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    """Action records hash-partitioned by key into ``n`` partitions."""
    return partition_by_key(_actions(spark, tables_dir), n)


def rebalance_records(spark: SparkSession, tables_dir: str, n: int = 64) -> DataFrame:
    """Action records spread evenly over ``n`` partitions."""
    return rebalance(_actions(spark, tables_dir), n)


IDENTITY_RECORDS_SQL = "SELECT seq, key, value, ts, arrival FROM action_records"


def union_all_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action and exposure records merged, duplicates kept."""
    return union_tagged("origin", action=_actions(spark, tables_dir),
                        exposure=read_table(spark, tables_dir, "exposure_records"))


UNION_ALL_STREAMS_SQL = """
SELECT 'action' AS origin, * FROM action_records
UNION ALL SELECT 'exposure', * FROM exposure_records
"""


def connect_two_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unkeyed connect: actions keep non-empty payloads, exposures pass."""
    keep_payloads = lambda df: df.where(F.col("value").isNotNull() & (F.octet_length("value") > 0))
    return connect(_actions(spark, tables_dir), read_table(spark, tables_dir, "exposure_records"),
                   keep_payloads, lambda df: df, names=("action", "exposure"))


CONNECT_TWO_STREAMS_SQL = """
SELECT 'action' AS side, * FROM action_records WHERE value IS NOT NULL AND octet_length(value) > 0
UNION ALL SELECT 'exposure', * FROM exposure_records
"""

PARAMETERIZED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("act", T.StringType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("subscribed", T.BooleanType()),
])


def job_settings(spark: SparkSession, tables_dir: str, job_id: str) -> dict[str, str]:
    """The free settings of a configured job's steps, as one name -> value map.

    Job configurations are a handful of rows per job, so they are read to
    the driver and shipped to every task with the task closure.
    """
    rows = (read_table(spark, tables_dir, "job_steps").where(F.col("job_id") == job_id)
            .select(F.explode_outer("properties").alias("p"))
            .where(F.col("p").isNotNull()).select("p.name", "p.value").collect())
    return {r["name"]: r["value"] for r in rows}


def _open_action_reader(settings: dict) -> dict:
    """Per-task setup: resolve the settings the record logic needs."""
    topics = [t for t in settings.get("topics", "").split(",") if t]
    return {"group": settings.get("group.id"), "topics": set(topics)}


def _close_action_reader(resource: dict) -> None:
    resource.clear()


def _read_actions(batch: pd.DataFrame, resource: dict) -> pd.DataFrame:
    """Record logic: the job's group and subscription beside each action kind."""
    return pd.DataFrame({
        "seq": batch["seq"], "key": batch["key"], "act": batch["act"],
        "group_id": resource["group"], "subscribed": "feed_action" in resource["topics"],
    })


def parameterized_transform(spark: SparkSession, tables_dir: str,
                            job_id: str = "route_demo") -> DataFrame:
    """Run Python record logic over all action records with per-task setup
    and teardown, and with the settings of job ``job_id`` on every worker:
    each record's action kind, the job's consumer group, and whether the
    job subscribes to the action topic.  A job with faulty settings is refused."""
    require_sound_job(spark, tables_dir, job_id)
    settings = job_settings(spark, tables_dir, job_id)
    actions = _actions(spark, tables_dir).select(
        "seq", "key", json_string_field("value", "act").alias("act"))
    return map_partitions_with_setup(actions, PARAMETERIZED_SCHEMA, _read_actions,
                                     setup=_open_action_reader, teardown=_close_action_reader,
                                     settings=settings)
