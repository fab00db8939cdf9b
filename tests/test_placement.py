"""Placement operators: results are unchanged, only where rows live."""

from pyspark.sql import functions as F
from keyedflow.plans import transforms

from .compare import assert_same
from .conftest import duck


def test_partition_by_key_keeps_rows_and_groups_keys(spark, odd_dir):
    df = transforms.partition_by_key_job(spark, odd_dir, n=16)
    assert_same(df.drop("partition_id"), duck(odd_dir), transforms.IDENTITY_RECORDS_SQL)
    ids = df.groupBy(F.coalesce("key", F.lit(""))).agg(F.countDistinct("partition_id").alias("n"))
    assert ids.where("n > 1").count() == 0
    assert df.where("partition_id < 0 OR partition_id >= 16").count() == 0
