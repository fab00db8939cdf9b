import pytest

from keyedflow.plans import monitoring

from .compare import assert_same
from .conftest import duck

EXACT = [
    (monitoring.hot_key_share_per_hour, monitoring.HOT_KEY_SHARE_PER_HOUR_SQL),
    (monitoring.consumer_lag, monitoring.CONSUMER_LAG_SQL),
    (monitoring.daily_active_keys, monitoring.DAILY_ACTIVE_KEYS_SQL),
    (monitoring.duplicate_delivery_report, monitoring.DUPLICATE_DELIVERY_REPORT_SQL),
    (monitoring.topic_volume_per_minute, monitoring.TOPIC_VOLUME_PER_MINUTE_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_exact_monitoring_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_distinct_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r["window_start"]: r["distinct_keys"]
           for r in monitoring.approx_distinct_keys_per_hour(spark, d).collect()}
    exact = duck(d).execute(monitoring.APPROX_DISTINCT_KEYS_PER_HOUR_SQL).fetchall()
    assert len(got) == len(exact)
    for ws, n in exact:
        est = got[ws.replace(tzinfo=None)]
        assert abs(est - n) <= 0.05 * n, (ws, est, n)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_hot_keys_have_bounded_error(spark, request, which):
    d = request.getfixturevalue(which)
    con = duck(d)
    rows = con.execute("""
        WITH t AS (SELECT (epoch_ms(ts) // 86400000) * 86400000 AS d, coalesce(key, '') AS key
                   FROM action_records WHERE ts IS NOT NULL)
        SELECT d, key, count(*) * 1.0 / (SELECT count(*) FROM t t2 WHERE t2.d = t.d) AS share
        FROM t GROUP BY d, key""").fetchall()
    exact = {(d_, k): s for d_, k, s in rows}
    got = {(int(r["window_start"].timestamp() * 1000), r["key"]): r["share"]
           for r in monitoring.approx_hot_keys_per_day(spark, d).collect()}
    for (day, key), share in exact.items():
        if share >= 0.01:
            assert (day, key) in got, (day, key, share)
        if share < 0.005:
            assert (day, key) not in got
    for k, s in got.items():
        assert abs(s - exact[k]) <= 0.1 * exact[k]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_lateness_quantiles_within_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    con = duck(d)
    delays = {}
    for origin, table in (("action", "action_records"), ("exposure", "exposure_records")):
        for day, delay in con.execute(f"""SELECT (epoch_ms(ts) // 86400000) * 86400000,
                epoch_ms(arrival) - epoch_ms(ts) FROM {table} WHERE ts IS NOT NULL""").fetchall():
            delays.setdefault((origin, day), []).append(delay)
    got = monitoring.approx_lateness_quantiles(spark, d).collect()
    assert len(got) == len(delays)
    for r in got:
        vals = sorted(delays[(r["origin"], int(r["window_start"].timestamp() * 1000))])
        n = len(vals)
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            v = r[col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (col, v)
            assert min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1
