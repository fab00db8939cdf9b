"""Plain-Python versions of jobs that have no SQL statement.

Each follows the stated rules literally over rows read with DuckDB, so it
shares no code with the Spark implementation.
"""

from __future__ import annotations

from collections import defaultdict

KNOWN_TYPES = {"tumbling", "sliding", "session", "tumblingevent", "slidingevent", "sessionevent"}


def job_problems(steps):
    by_job = defaultdict(list)
    for s in steps:
        by_job[s["job_id"]].append(s)
    out = set()
    for job, rows in by_job.items():
        ids = [r["step_id"] for r in rows]
        declared = set(ids)
        for sid in declared:
            if ids.count(sid) > 1:
                out.add((job, sid, "duplicate_step_id", None))
        adj = defaultdict(set)
        for r in rows:
            for c in r["child_ids"]:
                adj[r["step_id"]].add(c)
                if c not in declared:
                    out.add((job, r["step_id"], "unknown_child", c))
        for sid in declared:
            seen, stack = set(), list(adj[sid])
            while stack:
                x = stack.pop()
                if x == sid:
                    out.add((job, sid, "cycle", None))
                    break
                if x not in seen:
                    seen.add(x)
                    stack.extend(adj[x])
        for r in rows:
            if r["parallelism"] < 1:
                out.add((job, r["step_id"], "bad_parallelism", None))
            if r["kind"] == "window" and (r["window_size_ms"] is None or r["window_size_ms"] <= 0):
                out.add((job, r["step_id"], "missing_window_size", None))
            t = r["window_type"]
            if t is not None and t.lower() not in KNOWN_TYPES:
                out.add((job, r["step_id"], "unknown_window_type", t))
    return out


def delivery_counts(steps):
    problems = job_problems(steps)
    bad = {p[0] for p in problems if p[2] in ("duplicate_step_id", "unknown_child", "cycle")}
    by_job = defaultdict(list)
    for s in steps:
        if s["job_id"] not in bad:
            by_job[s["job_id"]].append(s)
    out = {}
    for job, rows in by_job.items():
        adj = {r["step_id"]: sorted(set(r["child_ids"])) for r in rows}
        children = {c for cs in adj.values() for c in cs}
        sources = [s for s in adj if s not in children]
        sinks = {s for s, cs in adj.items() if not cs}
        memo = {}

        def paths(node):
            if node not in memo:
                counts = defaultdict(int)
                if node in sinks:
                    counts[node] += 1
                for c in adj[node]:
                    for k, v in paths(c).items():
                        counts[k] += v
                memo[node] = dict(counts)
            return memo[node]

        for s in sources:
            for sink, n in paths(s).items():
                out[(job, s, sink)] = n
    return out


def count_or_time(rows, n, t, w, purge, event_windows):
    """rows: (key, seq, ts_ms, arrival_ms).  Returns a sorted emission list."""
    groups = defaultdict(list)
    for key, seq, ts, arr in rows:
        key = "" if key is None else key
        if event_windows:
            if ts is None:
                continue
            ws = ts - ts % w
        else:
            ws = arr - arr % w
        groups[(key, ws)].append((arr, seq))
    out = []
    for (key, ws), recs in groups.items():
        recs.sort()
        buf, count, deadline = [], 0, None
        for arr, seq in recs:
            if deadline is not None and deadline <= arr:
                out.append((key, ws, deadline, "timeout", tuple(buf)))
                if purge:
                    buf = []
                count, deadline = 0, None
            if deadline is None:
                deadline = arr + t
            buf.append(seq)
            count += 1
            if count == n:
                out.append((key, ws, arr, "count", tuple(buf)))
                buf, count, deadline = [], 0, None
        if event_windows:
            if deadline is not None:
                out.append((key, ws, deadline, "timeout", tuple(buf)))
        else:
            end = ws + w - 1
            if deadline is not None and deadline <= end:
                out.append((key, ws, deadline, "timeout", tuple(buf)))
                if purge:
                    buf = []
            if buf:
                out.append((key, ws, end, "window_end", tuple(buf)))
    return sorted(out, key=repr)


def count_or_time_sessions(rows, n, t, gap):
    """Sessions of arrival per key (gap > ``gap`` splits); count adds up,
    each later record re-arms the deadline, session end emits the rest."""
    by_key = defaultdict(list)
    for key, seq, _ts, arr in rows:
        by_key["" if key is None else key].append((arr, seq))
    out = []
    for key, recs in by_key.items():
        recs.sort()
        sessions, cur = [], [recs[0]]
        for r in recs[1:]:
            if r[0] - cur[-1][0] > gap:
                sessions.append(cur)
                cur = [r]
            else:
                cur.append(r)
        sessions.append(cur)
        for sess in sessions:
            start, end = sess[0][0], sess[-1][0] + gap - 1
            buf, count, deadline, last = [], 0, None, None
            for arr, seq in sess:
                if deadline is not None and deadline <= arr:
                    out.append((key, start, deadline, "timeout", tuple(buf)))
                    count, deadline = 0, None
                if deadline is None or (last is not None and arr > last):
                    deadline = arr + t
                last = arr
                buf.append(seq)
                count += 1
                if count == n:
                    out.append((key, start, arr, "count", tuple(buf)))
                    buf, count, deadline = [], 0, None
            if deadline is not None and deadline <= end:
                out.append((key, start, deadline, "timeout", tuple(buf)))
            if buf:
                out.append((key, start, end, "window_end", tuple(buf)))
    return sorted(out, key=repr)
