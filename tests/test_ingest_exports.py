import pytest

from keyedflow.plans import exports, ingest

from .compare import assert_same
from .conftest import duck

CASES = [
    (ingest.topic_subscribe, ingest.TOPIC_SUBSCRIBE_SQL),
    (ingest.file_record_source, ingest.FILE_RECORD_SOURCE_SQL),
    (ingest.bus_ingest_records, ingest.BUS_INGEST_RECORDS_SQL),
    (ingest.bus_ingest_keyed, ingest.BUS_INGEST_KEYED_SQL),
    (ingest.bus_dedup_ingest, ingest.BUS_DEDUP_INGEST_SQL),
    (ingest.bus_resume_after_stop, ingest.BUS_RESUME_AFTER_STOP_SQL),
    (ingest.bus_commit_offsets, ingest.BUS_COMMIT_OFFSETS_SQL),
    (ingest.last_event_upsert, ingest.LAST_EVENT_UPSERT_SQL),
    (exports.payload_export, exports.PAYLOAD_EXPORT_SQL),
    (exports.record_sink_write, exports.RECORD_SINK_WRITE_SQL),
    (exports.text_export, exports.TEXT_EXPORT_SQL),
    (exports.payload_validation_quarantine, exports.PAYLOAD_VALIDATION_QUARANTINE_SQL),
    (exports.fan_out_two_sinks, exports.FAN_OUT_TWO_SINKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_dedup_ingest_rerun_writes_nothing_new(spark, odd_dir):
    import tempfile
    out = tempfile.mkdtemp(prefix="kf-dedup-") + "/messages"
    first = ingest.bus_dedup_ingest(spark, odd_dir, out_dir=out).count()
    again = ingest.bus_dedup_ingest(spark, odd_dir, out_dir=out)
    assert again.count() == first
    assert again.groupBy("topic", "partition", "offset").count().where("count > 1").count() == 0


def test_commit_offsets_append_to_history(spark, sf001):
    import tempfile
    out = tempfile.mkdtemp(prefix="kf-commit-")
    new = ingest.bus_commit_offsets(spark, sf001, commit_time="2025-03-11 00:00:00", out_dir=out)
    history = spark.read.parquet(f"{out}/committed_offsets")
    old = spark.read.parquet(f"{sf001}/committed_offsets.parquet")
    assert history.count() == old.count() + new.count()
    assert history.where("committed_at = timestamp'2025-03-11 00:00:00'").count() == new.count()
