"""Approximate statistics against exact ones, and properties of the jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators import intervals, levels, records
from loglens.sources import tables
from tests.conftest import normalise, tables_dir


@pytest.fixture(scope="module")
def odd_lines(spark):
    return tables.read_log_lines(spark, tables_dir("odd"))


def test_quantiles_within_rank_bound(spark, odd_lines):
    got = {r["level"]: r for r in levels.approx_token_length_quantiles_by_level(odd_lines).collect()}
    recs = records.log_records(odd_lines).where(F.col("pattern_match").isNotNull() &
                                                F.col("level").isNotNull())
    exact = {}
    for r in recs.select("level", "last_token_length").collect():
        exact.setdefault(r["level"], []).append(r["last_token_length"])
    assert set(got) == set(exact)
    for level, values in exact.items():
        values.sort()
        n = len(values)
        assert got[level]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[level][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_matches_within_five_percent(spark, odd_lines):
    got = {r["level"]: r["distinct_matches"]
           for r in levels.approx_distinct_matches_by_level(odd_lines).collect()}
    exact = {r["level"]: r["c"] for r in records.log_records(odd_lines)
             .where(F.col("pattern_match").isNotNull() & F.col("level").isNotNull())
             .groupBy("level").agg(F.count_distinct("pattern_match").alias("c")).collect()}
    assert set(got) == set(exact)
    for level, n in exact.items():
        assert abs(got[level] - n) <= 0.05 * n


def test_results_survive_repartitioning(spark, odd_lines):
    shuffled = odd_lines.repartition(7, "offset").sortWithinPartitions(F.rand(11))
    for job in (levels.level_counts, levels.pattern_counts_in_range,
                levels.max_token_length_by_level,
                lambda d: intervals.error_counts_by_interval(d, mode="grid"),
                lambda d: intervals.error_counts_by_interval(d, mode="cursor")):
        assert normalise(tuple(r) for r in job(odd_lines).collect()) == \
            normalise(tuple(r) for r in job(shuffled).collect())


def test_count_ordering_per_level(spark, odd_lines):
    a1 = {r["level"]: r["n"] for r in levels.pattern_counts_in_range(odd_lines).collect()}
    v2 = {r["level"]: r["n"] for r in levels.pattern_counts_by_level(odd_lines).collect()}
    a3 = {r["level"]: r["n"] for r in levels.level_counts(odd_lines).collect()}
    for level in a3:
        assert a1.get(level, 0) <= v2.get(level, 0) <= a3[level]
    with_level = records.log_records(odd_lines).where(F.col("level").isNotNull()).count()
    assert sum(a3.values()) == with_level


def test_cursor_counts_every_timed_error_line(spark, odd_lines):
    cursor = intervals.error_counts_by_interval(odd_lines, mode="cursor")
    timed = intervals.timed_error_lines(odd_lines).distinct().count()
    assert cursor.agg(F.sum("n")).collect()[0][0] == timed


def test_cursor_equals_grid_on_ordered_dense_input(spark):
    # Made-up error lines, one per minute from 10:00:00, in file order.
    rows = [("f", i, f"{10 + i // 60:02d}:{i % 60:02d}:00.000 [t] ERROR a - x") for i in range(300)]
    lines = spark.createDataFrame(rows, "source string, offset bigint, line string")
    cursor = normalise(tuple(r) for r in intervals.error_counts_by_interval(lines, mode="cursor")
                       .collect())
    grid = normalise(tuple(r) for r in intervals.error_counts_by_interval(lines, mode="grid")
                     .collect())
    assert cursor == grid


def test_plain_literal_regex_uses_substring_test():
    assert C.is_plain_literal("ERROR")
    assert not C.is_plain_literal("ERROR|FATAL")
    assert C.literal_alternatives("(INFO|DEBUG|ERROR|WARN)") == ["INFO", "DEBUG", "ERROR", "WARN"]
    assert C.literal_alternatives("\\b(INFO|WARN)\\b") is None


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from loglens import jobs

    folder = tables_dir("odd")
    checks = (jobs.late_files_by_day, jobs.level_counts_by_hour,
              jobs.error_counts_by_interval_by_source_grid, jobs.daily_error_counts_by_interval)
    before = [normalise(tuple(r) for r in job(spark, folder).collect()) for job in checks]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        after = [normalise(tuple(r) for r in job(spark, folder).collect()) for job in checks]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_longest_token_lines_same_with_and_without_a_word_list(spark, odd_lines):
    from loglens.settings import JobSettings

    words = levels.longest_token_lines_by_level(odd_lines)
    same_regex = JobSettings(level_regex="(?:INFO|DEBUG|ERROR|WARN)")
    joined = levels.longest_token_lines_by_level(odd_lines, same_regex)
    assert normalise(tuple(r) for r in words.collect()) == \
        normalise(tuple(r) for r in joined.collect())
