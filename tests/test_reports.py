"""Reports on records against plain versions of their rules."""

import json
from collections import defaultdict

import pyarrow as pa
import pytest

from keyedflow.plans import reports


def _payload(value):
    try:
        found = json.loads(bytes(value).decode())
    except (TypeError, ValueError):
        return {}
    return found if isinstance(found, dict) else {}


def _rows(spark, folder, name):
    rows = {r.seq: r for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()}
    return sorted(rows.values(), key=lambda r: r.seq)


def _items(value):
    try:
        return [p for p in (x.strip(" ") for x in bytes(value).decode().split(",")) if p]
    except (TypeError, ValueError):
        return []


def _text(row, field):
    found = _payload(row.value).get(field)
    return found if isinstance(found, str) else None


@pytest.fixture(params=["sf0001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _ms(late, early):
    return round((late - early).total_seconds() * 1000)


def test_item_click_rates(spark, folder):
    want = defaultdict(lambda: [0, 0, set()])
    for r in _rows(spark, folder, "exposure_records"):
        for item in _items(r.value) if r.ts else ():
            want[item, r.ts.date()][0] += 1
    for r in _rows(spark, folder, "action_records"):
        if r.ts and _text(r, "act") == "click" and _text(r, "doc"):
            want[_text(r, "doc"), r.ts.date()][1] += 1
            want[_text(r, "doc"), r.ts.date()][2].add(r.key or "")
    got = {(r.item, r.day): (r.shown, r.clicks, r.users, r.click_rate)
           for r in reports.item_click_rates(spark, folder).collect()}
    assert got == {k: (s, c, len(u), c / s if s else None) for k, (s, c, u) in want.items()}


def test_user_profiles(spark, folder):
    by_key = defaultdict(list)
    for r in _rows(spark, folder, "action_records"):
        if r.key:
            by_key[r.key].append(r)
    want = {}
    for key, rows in by_key.items():
        times = [r.ts for r in rows if r.ts]
        dwell = [d for r in rows if type(d := _payload(r.value).get("dwell_ms")) is int]
        last = {_text(r, "doc"): (r.ts, r.seq) for r in sorted(
            (r for r in rows if r.ts), key=lambda r: (r.ts, r.seq)) if _text(r, "doc")}
        want[key] = (len(rows), sum(_text(r, "act") == "click" for r in rows), sum(dwell),
                     len({_text(r, "doc") for r in rows if _text(r, "doc")}), len({t.date() for t in times}),
                     min(times, default=None), max(times, default=None),
                     sorted(last, key=last.get, reverse=True)[:10])
    assert {r.key: tuple(r)[1:] for r in reports.user_profiles(spark, folder).collect()} == want


def test_session_action_flow(spark, folder):
    by_key, want = defaultdict(list), defaultdict(list)
    for r in _rows(spark, folder, "action_records"):
        if r.ts:
            by_key[r.key or ""].append((r.ts, r.seq, _text(r, "act") or ""))
    for key, rows in by_key.items():
        rows.sort()
        for before, now in zip([None, *rows], [*rows, None]):
            if before and now and _ms(now[0], before[0]) <= 1_800_000:
                want[before[2], now[2]].append(key)
                continue
            if before:
                want[before[2], None].append(key)
            if now:
                want[None, now[2]].append(key)
    got = {(r.from_act, r.to_act): (r.steps, r.users) for r in reports.session_action_flow(spark, folder).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in want.items()}


def test_exposure_response_report(spark, folder):
    shown, want = defaultdict(list), {}
    for r in _rows(spark, folder, "exposure_records"):
        if r.ts and r.key:
            shown[r.key].append((r.ts, r.seq))
            want[r.seq] = [len(_items(r.value)), 0, 0, None]
    for r in _rows(spark, folder, "action_records"):
        before = max((s for s in shown[r.key] if r.ts and s[0] <= r.ts), default=None)
        if before and _ms(r.ts, before[0]) <= 1_800_000:
            row = want[before[1]]
            after = _ms(r.ts, before[0])
            row[1:] = [row[1] + 1, row[2] + (_text(r, "act") == "click"),
                       after if row[3] is None else min(row[3], after)]
    got = {r.exposure_seq: [r["items"], r.actions, r.clicks, r.first_action_ms]
           for r in reports.exposure_response_report(spark, folder).collect()}
    assert got == want


def test_configured_sources_of_sound_jobs(spark, folder):
    from keyedflow.plans.job_config import job_config_validation
    faulty = {r.job_id for r in job_config_validation(spark, folder).collect()}
    bus = [r.topic for r in spark.read.parquet(f"{folder}/bus_messages.parquet").select("topic").collect()]
    want = {}
    for s in spark.read.parquet(f"{folder}/job_steps.parquet").collect():
        if (s.source_type or "").lower() == "kafka" and s.job_id not in faulty:
            topics = [p["value"] for p in s.properties or [] if p["name"] == "topics"][-1:]
            pieces = (topics[0] or "").split(",") if topics else []
            if count := sum(t in pieces for t in bus):
                want[s.job_id, s.step_id] = count
    got = reports.configured_source_ingest(spark, folder).groupBy("job_id", "step_id").count().collect()
    assert {(r.job_id, r.step_id): r["count"] for r in got} == want


def test_faulty_jobs_are_reported_and_settings_reach_the_consumers(spark, sf0001, caplog, monkeypatch):
    seen = []
    read = reports.read_bus
    monkeypatch.setattr(reports, "read_bus", lambda spark, topics, path, settings=None:
                        seen.append((topics, settings)) or read(spark, topics, path, settings))
    reports.configured_source_ingest(spark, sf0001)
    assert "broken_demo is not started" in caplog.text
    assert any(settings for _, settings in seen[1:])
    assert all("topics" not in settings and "id" not in settings for _, settings in seen[1:])


def test_valid_clicks_and_a_callers_pane_function(spark, folder):
    panes = {}
    rows = spark.read.parquet(f"{folder}/action_records.parquet").dropDuplicates(["seq"]).where("ts IS NOT NULL") \
        .selectExpr("coalesce(key, '') AS key", "to_date(ts) AS day", "ts", "value").collect()
    for r in rows:
        try:
            payload = json.loads((r["value"] or b"").decode())
        except ValueError:
            continue
        if isinstance(payload, dict) and payload.get("act") == "click":
            panes.setdefault((r["key"], r["day"]), []).append(r["ts"])
    want = set()
    for pane, times in panes.items():
        valid = []
        for ts in sorted(times):
            if not valid or (ts - valid[-1]).total_seconds() >= 600:
                valid.append(ts)
        want.add((*pane, len(times), len(valid), valid[-1]))
    assert {tuple(r) for r in reports.valid_click_counts(spark, folder).collect()} == want != set()

    def first_only(batches):
        first = next(batches)
        yield first.slice(0, 1).append_column("clicks", pa.array([1])).append_column("valid_clicks", pa.array([0])) \
            .append_column("last_us", first.column("us").slice(0, 1)).select(["key", "day", "clicks", "valid_clicks", "last_us"])

    found = reports.valid_click_counts(spark, folder, pane_function=first_only).collect()
    assert {(r["key"], r["day"], r["last_valid_at"]) for r in found} == {(*p, min(t)) for p, t in panes.items()}


def test_load_test_records_depend_on_seed_and_count_alone(spark, folder):
    from keyedflow.sources.generator import records_for_load_test
    a, b = (records_for_load_test(spark, folder, seed).collect() for seed in (1, 2))
    assert len(a) == len(b) == spark.read.parquet(f"{folder}/action_records.parquet").count()
    assert a == records_for_load_test(spark, folder).collect() and not set(a) & set(b)
