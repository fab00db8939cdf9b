"""The stream jobs of the product, as batch replays over the record tables.

* ``route_window_merge`` -- merge generated records and bus messages, split
  them by key-hash parity, hold even-key records until their arrival
  window closes, pass odd ones, deliver every record once.
* ``branch_and_merge`` -- copy records to an identity flat-map and a
  parity router, merge the flat-map output with the router's (empty) main
  output; a consumer of the never-emitted tag "12" gets nothing.
* ``multi_path_delivery`` -- two sources through stacked diamonds to two
  sinks; every step forwards every record, so each sink receives one copy
  per path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import floor_to, from_millis, key_or_empty, to_millis
from ..operators.records import union_all
from ..operators.routing import EVEN_TAG, ODD_TAG, hash_parity_split, select_side_output
from ..sources.tables import read_table
from .common import output_folder, write_and_read_back
from .sql_parts import floor_ms, parity, ts_of_ms
from .job_config import require_sound_job

FLAGSHIP_COLUMNS = ["origin", "key", "value", "tag", "window_start", "pane_size"]


def flagship_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sources as records ``origin, key, value, arrival``.

    Generated records keep their key (null as ""); bus messages get the
    empty key, the record factory's default, and their message time as
    arrival time.
    """
    generated = read_table(spark, tables_dir, "action_records").select(
        F.lit("generator").alias("origin"), key_or_empty("key").alias("key"),
        "value", "arrival")
    bus = read_table(spark, tables_dir, "bus_messages").select(
        F.lit("bus").alias("origin"), F.lit("").alias("key"), "value",
        F.col("timestamp").alias("arrival"))
    return union_all(generated, bus)


def route_window_merge_records(records: DataFrame, window_ms: int = 8000) -> DataFrame:
    """Route by key parity; release tag "1" records per closed window.

    Only the even side is shuffled (by key and window, to join its pane
    sizes); the odd side passes through without an exchange.
    """
    routed = hash_parity_split(records)
    even = select_side_output(routed, EVEN_TAG, drop_tag=False).withColumn(
        "_ws", floor_to(to_millis("arrival"), window_ms))
    panes = even.groupBy("key", "_ws").agg(F.count(F.lit(1)).alias("pane_size"))
    released = (even.join(panes, ["key", "_ws"], "inner")
                .select("origin", "key", "value", "tag",
                        from_millis("_ws").alias("window_start"), "pane_size"))
    passed = select_side_output(routed, ODD_TAG, drop_tag=False).select(
        "origin", "key", "value", "tag",
        F.lit(None).cast("timestamp").alias("window_start"),
        F.lit(None).cast("bigint").alias("pane_size"))
    return released.unionByName(passed)


def route_window_merge(spark: SparkSession, tables_dir: str, window_ms: int = 8000,
                       out_dir: str | None = None) -> DataFrame:
    """Run the flagship job and return its sink folder read back."""
    out = route_window_merge_records(flagship_inputs(spark, tables_dir), window_ms)
    return write_and_read_back(out, output_folder(spark, out_dir, "route-window-merge"))


ROUTE_WINDOW_MERGE_SQL = f"""
WITH recs AS (
  SELECT 'generator' AS origin, coalesce(key, '') AS key, value, epoch_ms(arrival) AS ms
  FROM action_records
  UNION ALL
  SELECT 'bus', '', value, epoch_ms("timestamp") FROM bus_messages
), routed AS (
  SELECT *, CASE WHEN {parity('key')} = 0 THEN '1' ELSE '5' END AS tag,
         {floor_ms('ms', 8000)} AS ws
  FROM recs
)
SELECT origin, key, value, tag,
       CASE WHEN tag = '1' THEN {ts_of_ms('ws')} END AS window_start,
       CASE WHEN tag = '1' THEN count(*) OVER (PARTITION BY key, tag, CASE WHEN tag = '1' THEN ws END) END
         AS pane_size
FROM routed
"""


def branch_and_merge_records(records: DataFrame, router_tag: str = "12") -> tuple[DataFrame, DataFrame]:
    """The config job's data flow: ``(sink, tag_consumer)``.

    Branch one is an identity flat-map.  Branch two is the parity router,
    whose main output is empty; the sink merges branch one with that main
    output.  The second consumer reads ``router_tag`` of the router.
    """
    flat_mapped = records
    routed = hash_parity_split(records)
    router_main = select_side_output(routed, None)
    sink = union_all(flat_mapped, router_main.select(*records.columns))
    tag_consumer = select_side_output(routed, router_tag).select(*records.columns)
    return sink, tag_consumer


def step_setting(spark: SparkSession, tables_dir: str, job_id: str, step_id: str,
                 column: str):
    """One setting of a configured step (a single small lookup)."""
    rows = (read_table(spark, tables_dir, "job_steps")
            .where((F.col("job_id") == job_id) & (F.col("step_id") == step_id))
            .select(column).limit(1).collect())
    return rows[0][0] if rows else None


def branch_and_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the config job over action records; return the sink read back.

    The tag read by the router's consumer comes from the job's step
    settings (step ``5`` of ``branch_demo``), defaulting to "12".  The
    consumer's output is written too, and is empty.  A job with faulty
    settings is refused.
    """
    require_sound_job(spark, tables_dir, "branch_demo")
    tag = step_setting(spark, tables_dir, "branch_demo", "5", "side_out_tag") or "12"
    records = read_table(spark, tables_dir, "action_records")
    sink, consumer = branch_and_merge_records(records, tag)
    root = output_folder(spark, out_dir, "branch-and-merge")
    write_and_read_back(consumer, f"{root}/tag_consumer")
    return write_and_read_back(sink, f"{root}/sink")


BRANCH_AND_MERGE_SQL = "SELECT seq, key, value, ts, arrival FROM action_records"


#: Stacked diamonds: the steps that read each step's output.
DIAMONDS = {"A": ("3",), "B": ("2", "4"), "2": ("3",), "4": ("3",), "3": ("5", "6", "7", "Y"),
            "5": ("X",), "6": ("X",), "7": ("8",), "8": ("X",)}


def delivered_sinks(step: str, readers: dict[str, tuple[str, ...]]) -> list[str]:
    """The sink at the end of each path from ``step``: one copy arrives for each."""
    if step not in readers:
        return [step]
    return [sink for reader in readers[step] for sink in delivered_sinks(reader, readers)]


def multi_path_delivery_records(sources: dict[str, DataFrame],
                                readers: dict[str, tuple[str, ...]] = DIAMONDS) -> DataFrame:
    """What all sinks receive when each step forwards every record, with the
    column ``sink`` added.  Copies are made from one scan of each source."""
    return union_all(*(
        rows.withColumn("sink", F.explode(F.array(*map(F.lit, delivered_sinks(name, readers)))))
        for name, rows in sources.items()))


def multi_path_delivery(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the diamond graph once, writing both sinks, and count copies.

    The report counts, per sink, origin and seq, how many copies arrived.
    """
    sources = {name: read_table(spark, tables_dir, table).select(F.lit(name).alias("origin"), "seq")
               for name, table in (("A", "action_records"), ("B", "exposure_records"))}
    root = output_folder(spark, out_dir, "multi-path-delivery")
    written = write_and_read_back(multi_path_delivery_records(sources), f"{root}/sinks",
                                  partition_by=["sink"])
    return (written.groupBy("sink", "origin", "seq")
            .agg(F.count(F.lit(1)).alias("copies"))
            .select("sink", "origin", "seq", "copies"))


MULTI_PATH_DELIVERY_SQL = """
WITH src AS (
  SELECT 'A' AS origin, seq, 3 AS to_x, 1 AS to_y FROM action_records
  UNION ALL
  SELECT 'B', seq, 6, 2 FROM exposure_records
)
SELECT 'X' AS sink, origin, seq, sum(to_x)::BIGINT AS copies FROM src GROUP BY origin, seq
UNION ALL
SELECT 'Y', origin, seq, sum(to_y)::BIGINT FROM src GROUP BY origin, seq
"""
