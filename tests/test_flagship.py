from keyedflow.plans import flagship

from .compare import assert_same
from .conftest import duck


def test_route_window_merge_matches_sql(spark, sf001):
    df = flagship.route_window_merge(spark, sf001)
    assert_same(df, duck(sf001), flagship.ROUTE_WINDOW_MERGE_SQL)


def test_branch_and_merge_matches_sql(spark, sf001):
    df = flagship.branch_and_merge(spark, sf001)
    assert_same(df, duck(sf001), flagship.BRANCH_AND_MERGE_SQL)


def test_multi_path_delivery_matches_sql(spark, sf001):
    df = flagship.multi_path_delivery(spark, sf001)
    assert_same(df, duck(sf001), flagship.MULTI_PATH_DELIVERY_SQL)
