"""The command line runs jobs by name."""

from __future__ import annotations

import os

from loglens.__main__ import job_names, main
from tests.conftest import tables_dir


def test_lists_jobs(capsys):
    assert main(["jobs"]) == 0
    names = capsys.readouterr().out.split()
    assert "level_counts" in names and "log_records" in names
    assert names == job_names()


def test_runs_a_job(spark, capsys, scratch_dir):
    assert main(["job", "level_counts", tables_dir("sf0.001")]) == 0
    out = capsys.readouterr().out
    assert "DEBUG" in out and "WARN" in out
    target = os.path.join(scratch_dir, "bursts")
    assert main(["job", "error_bursts", tables_dir("sf0.001"), "--output", target]) == 0
    assert spark.read.parquet(target).columns == [
        "source", "first_interval", "last_interval", "n_intervals", "n_errors"]
