"""Parameter-set validation, and sweeps equal to one run per set."""

from __future__ import annotations

from loglens.operators import intervals, levels, sweep
from loglens.sources import tables
from tests.conftest import normalise, tables_dir


def test_validation_reasons(spark):
    settings = tables.read_run_settings(spark, tables_dir("sf0.01"))
    got = {r["setting_id"]: (r["valid"], r["reason"])
           for r in sweep.validate_run_settings(settings).collect()}
    assert got[1] == (True, None)
    assert got[4] == (True, None)
    assert got[8] == (False, "bad_time")
    assert got[9] == (False, "bad_step")
    assert got[10] == (False, "bad_regex")
    assert got[11] == (False, "missing_value")
    assert got[14] == (False, "missing_value")
    assert sorted(k for k, v in got.items() if v[0]) == [1, 2, 3, 4, 5, 6, 7, 12, 13]


def _per_set(sets, fn, *cols):
    rows = []
    for sid, cfg in sets:
        rows += [(sid, *[r[c] for c in cols]) for r in fn(cfg).collect()]
    return normalise(rows)


def test_sweeps_equal_one_run_per_set(spark):
    folder = tables_dir("odd")
    lines = tables.read_log_lines(spark, folder)
    sets = sweep.valid_settings(tables.read_run_settings(spark, folder))
    got = normalise(tuple(r) for r in sweep.sweep_pattern_counts(lines, sets).collect())
    assert got == _per_set(sets, lambda c: levels.pattern_counts_in_range(lines, c), "level", "n")
    got = normalise(tuple(r) for r in sweep.sweep_level_counts(lines, sets).collect())
    assert got == _per_set(sets, lambda c: levels.level_counts(lines, c), "level", "n")
    got = normalise(tuple(r) for r in sweep.sweep_max_token_length(lines, sets).collect())
    assert got == _per_set(
        sets, lambda c: levels.max_token_length_by_level(lines, c), "level", "max_length")
    got = normalise(tuple(r) for r in sweep.sweep_error_intervals(lines, sets).collect())
    assert got == _per_set(
        sets, lambda c: intervals.error_counts_by_interval(lines, c, "grid"), "interval_label", "n")


def test_word_bounded_levels_skip_thread_names(spark):
    # Made-up line: the thread name holds WARN, the level field says ERROR.
    lines = spark.createDataFrame(
        [("s", 1, "11:00:01.000 [WARN-pool] ERROR a - x")], "source string, offset bigint, line string")
    from loglens.settings import JobSettings
    strict_words = JobSettings(level_regex="\\b(INFO|DEBUG|ERROR|WARN)\\b")
    got = {r["level"] for r in sweep.sweep_level_counts(lines, [(2, strict_words)]).collect()}
    assert got == {"WARN"}
