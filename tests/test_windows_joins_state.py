import pytest

from keyedflow.plans import windowed

from .compare import assert_same
from .conftest import duck


@pytest.mark.parametrize("size,slide", [(7000, 3000), (3_600_000, 600_000), (5000, 5000)])
def test_sliding_counts_for_any_size_and_slide(spark, odd_dir, size, slide):
    from keyedflow.operators.windows import window_counts
    df = window_counts(spark.read.parquet(f"{odd_dir}/action_records.parquet"), "ts", size, slide)
    assert_same(df, duck(odd_dir), windowed.window_counts_sql("ts", size, slide))
