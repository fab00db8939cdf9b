"""Command line: run one job over a table folder.

    python -m keyedflow route_window_merge /data/feed --out /data/out/rwm
    python -m keyedflow session_event_counts /data/feed --param gap_ms=3600000 --out /data/out/s

Jobs that write their own sink take ``--out`` as that sink's folder; for
the others the result is written there as parquet.  Without ``--out`` the
result's row count is printed.
"""

from __future__ import annotations

import argparse
import inspect
import json

from .plans import (audience, exports, flagship, ingest, job_config, joined, migration, monitoring,
                    reports, stateful, transforms, windowed)
from .session import build_session
from .sources import generator
from .streaming import archive, jobs as streaming, keyed_state, live

JOBS = {
    f.__name__: f for f in [
        ingest.topic_subscribe, ingest.file_record_source, ingest.bus_ingest_records,
        ingest.bus_ingest_keyed, ingest.bus_dedup_ingest, ingest.bus_resume_after_stop,
        ingest.bus_commit_offsets, ingest.last_event_upsert,
        exports.payload_export, exports.record_sink_write, exports.text_export,
        exports.payload_validation_quarantine, exports.fan_out_two_sinks,
        flagship.route_window_merge, flagship.branch_and_merge, flagship.multi_path_delivery,
        transforms.rekey_by_doc, transforms.split_exposure_items, transforms.drop_empty_payloads,
        transforms.tag_by_topic_job, transforms.select_side_output_job,
        transforms.hash_parity_split_job, transforms.partition_by_key_job,
        transforms.rebalance_records, transforms.union_all_streams,
        transforms.connect_two_streams, transforms.parameterized_transform,
        windowed.tumbling_arrival_counts, windowed.sliding_arrival_counts,
        windowed.tumbling_event_counts, windowed.sliding_event_counts,
        windowed.gapped_sliding_event_counts, windowed.session_arrival_counts,
        windowed.session_event_counts, windowed.window_pane_summary, windowed.window_release,
        joined.window_join_actions_exposures, joined.window_cogroup_counts_job,
        joined.exposures_without_action, joined.interval_join_exposure_action,
        joined.exposure_action_payloads,
        joined.interval_join_exact_offset, joined.latest_exposure_before_action,
        stateful.running_count_per_key, stateful.emit_on_change_job,
        stateful.inactivity_alerts_job, stateful.late_row_quarantine,
        stateful.count_or_time_batches_job, stateful.count_or_time_batches_purge,
        stateful.count_or_time_event_window, stateful.count_or_time_session_batches,
        stateful.count_or_time_skewed_window,
        monitoring.approx_distinct_keys_per_hour, monitoring.approx_hot_keys_per_day,
        monitoring.approx_lateness_quantiles, monitoring.hot_key_share_per_hour,
        monitoring.consumer_lag, monitoring.daily_active_keys,
        monitoring.duplicate_delivery_report, monitoring.topic_volume_per_minute,
        reports.item_click_rates, reports.user_profiles, reports.session_action_flow,
        reports.exposure_response_report, reports.payload_field_report, reports.valid_click_counts,
        audience.trending_items, audience.user_retention, audience.user_segments, migration.bus_migration,
        archive.bus_archive_replay, generator.records_for_load_test, streaming.streaming_feed_response,
        streaming.streaming_route_window_merge_restart, keyed_state.streaming_count_or_time_sessions,
        reports.configured_source_ingest,
        job_config.job_config_validation, job_config.job_delivery_counts,
        streaming.streaming_route_window_merge, streaming.streaming_bus_ingest_restart,
        streaming.streaming_event_counts_watermark, streaming.streaming_session_counts_watermark,
        streaming.streaming_window_join, streaming.streaming_interval_join,
        streaming.streaming_last_event_upsert, live.streaming_count_or_time_live,
        keyed_state.streaming_running_count, keyed_state.streaming_emit_on_change,
        keyed_state.streaming_inactivity_alerts,
        keyed_state.streaming_latest_exposure_before_action,
        keyed_state.streaming_count_or_time_windows,
    ]
}


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keyedflow", description="Run one keyedflow job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter (JSON value or text); repeatable")
    args = parser.parse_args(argv)
    fn = JOBS[args.job]
    params = dict(p.split("=", 1) for p in args.param)
    kwargs = {k: _value(v) for k, v in params.items()}
    writes_own_sink = "out_dir" in inspect.signature(fn).parameters
    if writes_own_sink and args.out:
        kwargs["out_dir"] = args.out
    spark = build_session(args.master, f"keyedflow-{args.job}")
    result = fn(spark, args.tables_dir, **kwargs)
    if args.out and not writes_own_sink:
        result.write.mode("errorifexists").parquet(args.out)
        print(args.out)
    else:
        print(result.count())
    return 0
