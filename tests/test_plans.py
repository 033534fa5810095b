"""Physical plans: what runs in the JVM, what is read, and how often."""

from __future__ import annotations

import re

import pytest

from loglens.operators import incidents, intervals, levels, quality
from loglens.sources import tables
from tests.conftest import tables_dir


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet [^\n]*log_lines", plan))


@pytest.fixture(scope="module")
def lines(spark):
    return tables.read_log_lines(spark, tables_dir("sf0.01"))


def test_job1_stays_in_generated_code(lines):
    plan = final_plan(levels.pattern_counts_in_range(lines))
    assert plan.count("regexp_extract") <= 5
    assert "Python" not in plan and "InPandas" not in plan
    assert scans(plan) == 1


@pytest.mark.parametrize("job", [levels.level_counts, levels.max_token_length_by_level,
                                 levels.pattern_counts_by_level, quality.duplicate_line_report])
def test_only_the_cursor_uses_python(lines, job):
    plan = final_plan(job(lines))
    assert "InPandas" not in plan and "BatchEvalPython" not in plan


def test_job4_reads_only_the_line_column(lines):
    plan = levels.max_token_length_by_level(lines)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan


def test_the_level_regex_runs_once_a_line(lines):
    steps = [s for s in final_plan(levels.level_counts(lines)).splitlines() if "INFO|DEBUG|ERROR|WARN" in s]
    assert len(steps) == 1, steps


def test_entries_do_not_depend_on_chunks(lines):
    whole, cut = (incidents.multiline_log_entries(lines, chunk_span=span) for span in (1 << 26, 500))
    assert whole.exceptAll(cut).isEmpty() and cut.exceptAll(whole).isEmpty()


def test_cursor_and_late_lines_share_one_exchange(lines):
    for df in (intervals.error_counts_by_interval(lines, mode="cursor"),
               quality.out_of_order_lines(lines)):
        plan = final_plan(df)
        assert scans(plan) == 1
        assert "ReusedExchange" in plan


def test_copies_are_dropped_by_a_hash_aggregate(lines):
    plan = final_plan(levels.level_counts(lines))
    assert "SortAggregate" not in plan
