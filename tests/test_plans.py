"""Plan shapes that keep jobs cheap at scale: filters reach the parquet
scan, scans read only the columns a job uses, counts aggregate partially
before the shuffle."""

import contextlib
import io

from keyedflow.plans import flagship, ingest, windowed


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_topic_subscription_is_pushed_into_the_scan(spark, sf001):
    text = plan(ingest.topic_subscribe(spark, sf001, topics="feed_action,app_log"))
    assert "PushedFilters: [In(topic, [app_log,feed_action])]" in text


def test_flagship_reads_only_the_columns_it_uses(spark, sf001):
    text = plan(flagship.route_window_merge_records(flagship.flagship_inputs(spark, sf001)))
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in text
    assert "ReadSchema: struct<key:string,value:binary,arrival:timestamp>" in text


def test_window_counts_aggregate_before_the_shuffle(spark, sf001):
    text = plan(windowed.sliding_event_counts(spark, sf001))
    assert text.count("HashAggregate") >= 2
    assert "partial_count" in text
    assert "ReadSchema: struct<key:string,ts:timestamp>" in text
