"""Seeded, distributed generation of keyed records.

Keys and payloads are independent 10-character strings over ``0-9A-Z``.
Each character is picked by a hash of (seed, row id, field, position), so
any slice of the id range can be generated on any executor and the result
does not depend on partitioning or retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .tables import read_table

#: The alphabet of generated keys and payloads: digits, then capital letters.
ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WIDTH = 10


def _token(row_id: Column, seed: int, field: int) -> Column:
    chars = [F.substring(F.lit(ALPHABET),
                         (F.pmod(F.xxhash64(F.lit(seed), row_id, F.lit(field), F.lit(i)),
                                 F.lit(len(ALPHABET))) + 1).cast("int"), 1)
             for i in range(WIDTH)]
    return F.concat(*chars)


def synthetic_records(spark: SparkSession, n: int, seed: int = 0,
                      partitions: int | None = None) -> DataFrame:
    """``n`` records ``seq, key, value`` with random 10-character key and
    payload (payload as UTF-8 bytes)."""
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    return ids.select(F.col("id").alias("seq"), _token(F.col("id"), seed, 0).alias("key"),
                      _token(F.col("id"), seed, 1).cast("binary").alias("value"))


def records_for_load_test(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """As many generated records (key and value) as ``action_records`` has rows."""
    n = read_table(spark, tables_dir, "action_records").count()
    return synthetic_records(spark, n, seed).select("key", "value")
