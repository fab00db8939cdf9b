import pytest

from keyedflow.plans import job_config

from . import brute
from .conftest import duck


def _steps(d):
    cur = duck(d).execute("SELECT * FROM job_steps")
    names = [c[0] for c in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_config_validation_matches_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    got = {tuple(r) for r in job_config.job_config_validation(spark, d).collect()}
    assert got == brute.job_problems(_steps(d))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_delivery_counts_match_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    got = {(r["job_id"], r["source_id"], r["sink_id"]): r["copies"]
           for r in job_config.job_delivery_counts(spark, d).collect()}
    assert got == brute.delivery_counts(_steps(d))


def test_broken_job_is_refused(spark, sf001):
    with pytest.raises(ValueError, match="broken_demo"):
        job_config.require_sound_job(spark, sf001, "broken_demo")
    job_config.require_sound_job(spark, sf001, "route_demo")


def _action_rows(d):
    return duck(d).execute("""SELECT key, seq, epoch_ms(ts), epoch_ms(arrival)
                              FROM action_records""").fetchall()


def _emissions(df):
    return sorted(((r["key"], int(r["window_start"].timestamp() * 1000),
                    int(r["emitted_at"].timestamp() * 1000), r["cause"], tuple(r["seqs"]))
                   for r in df.collect()), key=repr)
