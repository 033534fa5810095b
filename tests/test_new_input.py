"""New files, odd folders and malformed lines reach the jobs as promised."""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from loglens.__main__ import main
from loglens.plans import incremental
from loglens.sources import tables
from tests.conftest import normalise, tables_dir


# What a failed task raises: several failing at once are not always translated.
FAILURES = (PySparkException, Py4JJavaError)


def rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_reports_that_a_stop_left_out_are_written(spark, scratch_dir):
    lines = tables.read_log_lines(spark, tables_dir("sf0.001"))
    files = tables.read_log_files(spark, tables_dir("sf0.001"))
    state, out = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "out")
    incremental.incremental_log_report(spark, lines, files, state, out)
    # As if the run had stopped after the last state was committed: a state
    # folder with all versions, but only the first set of reports listed.
    copy = os.path.join(scratch_dir, "copy")
    spark.read.parquet(f"{state}/state/_log").write.parquet(f"{copy}/state/_log")
    spark.read.parquet(f"{state}/published").where("version = 0").write.parquet(f"{copy}/published")
    incremental.incremental_log_report(spark, lines, files, copy, out + "-again")
    assert len(os.listdir(out + "-again")) == len(os.listdir(out)) - 1


def test_command_line_settings_ranking_and_records(spark, scratch_dir, capsys):
    folder = os.path.join(scratch_dir, "logs")
    os.makedirs(folder)
    with open(f"{folder}/a.log", "w") as f:
        f.write("09:00:01.000 [t] ERROR x - ae1ae1\n09:20:01.000 [t] ERROR x - y\n09:20:02.000 [t] ERROR x - y\n")
    out = os.path.join(scratch_dir, "out")
    assert main(["report", folder, out, "--mode", "grid", "--first-start", "09:00:00", "--first-end", "09:10:00",
                 "--interval-minutes", "10", "--range-start", "08:00:00", "--pattern-regex", "(ae1)+"]) == 0
    assert "job1" in capsys.readouterr().out
    assert main(["rank", f"{out}/job2"]) == 0
    ranked = capsys.readouterr().out
    assert ranked.index("09:20:0") < ranked.index("09:10:00")
    for _ in range(2):
        assert main(["records", tables_dir("sf0.001"), f"{scratch_dir}/records"]) == 0
    first, second = capsys.readouterr().out.split()[-2:]
    assert first == second
