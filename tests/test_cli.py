"""The command line runs a job over a table folder."""

import tempfile

from keyedflow import cli


def test_cli_runs_a_job_into_an_output_folder(spark, sf0001, capsys):
    out = tempfile.mkdtemp(prefix="kf-cli-") + "/counts"
    assert cli.main(["tumbling_event_counts", sf0001, "--out", out, "--param", "size_ms=600000"]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["key", "window_start", "window_end", "rows"]
    assert written.count() > 0
    assert out in capsys.readouterr().out


def test_cli_knows_every_job_by_its_function_name():
    assert "route_window_merge" in cli.JOBS
    assert all(callable(f) for f in cli.JOBS.values())
