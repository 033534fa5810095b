"""File checks, dated lines, causes of errors, durations and configured runs, on
lines that are made up for the tests."""

from __future__ import annotations

import datetime
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.operators import causes, completeness, dated
from loglens.operators.sweep import valid_settings
from loglens.plans import configured, incremental
from loglens.sources import tables
from tests.conftest import tables_dir
from tests.test_plans import final_plan, scans

LINES = "source string, offset bigint, line string"
FILES = "source string, service string, log_date date, size_bytes bigint, landed_at timestamp_ntz"
DAY = datetime.date(2026, 3, 2)


def files_of(spark, rows):
    """Catalog rows from ``(source, service, day number or None, size)``."""
    landed = datetime.datetime(2026, 3, 9)
    return spark.createDataFrame(
        [(s, v, None if d is None else DAY + datetime.timedelta(d), size, landed + datetime.timedelta(i % 3))
         for i, (s, v, d, size) in enumerate(rows)], FILES)


@pytest.mark.parametrize("span", [7, 1000])
def test_missing_bytes_against_marking_each_byte(spark, span):
    rng = random.Random(span)
    rows, sizes = [], {"none": 90, "unknown": None, "empty": 0}
    for f in range(12):
        sizes[f"f{f}"] = rng.choice([None, 0, 150, 400])
        rows += [(f"f{f}", rng.randrange(300), "é" * rng.choice([0, 1, 3, 9, 60])) for _ in range(rng.randrange(1, 25))]
    rows += rows[:20] + [("uncatalogued", 5, "")]
    lines = spark.createDataFrame(rows, LINES).repartition(6)
    files = files_of(spark, [(s, "a", 0, size) for s, size in sizes.items()])
    got = {r.source: tuple(r)[1:] for r in completeness.log_file_completeness(lines, files, span).collect()}

    expected = {}
    for source in {*sizes, *(s for s, *_ in rows)}:
        ends = [(o, o + len(t.encode()) + 1) for s, o, t in rows if s == source]
        size = max([sizes.get(source) or 0, *(b for _, b in ends)])
        covered = np.zeros(size + 1, bool)
        for a, b in ends:
            covered[a:b] = True
        missing = ~covered[:size]
        gaps = int(missing[:1].sum() + (missing[1:] & ~missing[:-1]).sum())
        expected[source] = size, int(missing.sum()), gaps
    assert got == expected


def test_whole_files_give_one_range_per_batch(spark):
    lines = spark.range(5000).selectExpr("'f' AS source", "id * 4 AS offset", "'abc' AS line").coalesce(1)
    assert [tuple(r) for r in completeness.covered_ranges(lines).collect()] == [("f", 0, 20000)]


@pytest.mark.parametrize("span", [11, 1 << 20])
def test_days_of_a_long_file_against_walking_it(spark, tmp_path, span):
    rng = random.Random(span)
    rows, expected = [], {}
    for name, start in (("/logs/2026-03-05/x", datetime.datetime(2026, 3, 5)), ("/logs/2026-02-30/x", None), ("/logs/x", None)):
        moment, moments = datetime.datetime(2026, 1, 1, 9), []
        for offset in range(300):
            if rng.random() < 0.3:
                rows.append((name, offset, rng.choice(["", "  12:00:00 later in the line", "24:00:00 impossible"])))
                moments.append(moments[-1] if moments else None)
            else:
                moment += datetime.timedelta(seconds=rng.choice([60, 9000, 43200, -900, -43199]))
                rows.append((name, offset, f"{moment:%H:%M:%S}.000 made up"))
                moments.append(moment)
        days = (start.date() - moment.date()).days if start else 0
        for offset, m in enumerate(moments):
            expected[name, offset] = m and start and m + datetime.timedelta(days)
    lines = spark.createDataFrame([*rows, *rows[:50]], LINES).repartition(3)
    table = str(tmp_path / "table")
    for _ in range(2):  # loading the lines again adds none
        loaded = dated.load_dated_lines(spark, lines, table, span).collect()
        assert len(loaded) == len(rows)
    assert {(r.source, r.offset): r.event_time for r in loaded} == expected
    assert "event_day=2026-03-05" in os.listdir(table)


def test_preceding_errors_against_all_pairs(spark):
    rng = random.Random(6)
    catalog = [(f"f{i}", rng.choice("aaaab"), rng.choice([0, 0, 1, 5, None]), 0) for i in range(14)]
    rows = [(f"f{rng.randrange(15)}", i, f"{rng.randrange(8, 10):02}:0{rng.randrange(3)}:{rng.randrange(50, 61)} ERROR")
            for i in range(250)]
    got = causes.preceding_errors(spark.createDataFrame([*rows, *rows[:9]], LINES), files_of(spark, catalog)).collect()

    known, events = {s: (v, d) for s, v, d, _ in catalog if d is not None}, []
    for source, offset, line in rows:
        h, m, s = map(int, line[:8].split(":"))
        if source in known and s < 60:
            events.append((known[source][1] * 86400 + h * 3600 + m * 60 + s, source, offset, known[source][0]))
    expected = set()
    for at, source, offset, service in events:
        before = [(-t, *e) for t, *e in events if t < at and e[2] != service]
        t, *previous = min(before) if before else (None, None, None, None)
        expected.add((source, offset, service, *previous, None if t is None else at + t))
    assert set(map(tuple, got)) == expected and len(got) == len(expected)


def test_traces_of_requests(spark):
    one, two = "0123456789ab", "abcdefabcdef"
    rows = [("x", 0, f"10:00:05 ERROR {one} {one} and [{two}]"), ("x", 0, f"10:00:05 ERROR {one} {one} and [{two}]"),
            ("y", 0, f"10:00:01 é{one}é"), ("z", 0, f"99:00:00 {one}"), ("u", 0, one),
            ("x", 9, f"g{one} {one}0 {one.upper()} 10:00:00")]
    files = files_of(spark, [("x", "web", 0, 1), ("y", "api", 0, 1), ("z", "db", 0, 1)])
    got = {r.request_id: tuple(r)[1:] for r in causes.request_traces(spark.createDataFrame(rows, LINES), files).collect()}
    at = datetime.datetime(2026, 3, 2, 10, 0, 5)
    assert got == {one: (4, 1, at.replace(second=1), at, ["api", "web", "db"]), two: (1, 1, at, at, ["web"])}


def test_durations_stay_within_the_stated_error(spark, scratch_dir):
    rng = np.random.default_rng(1)
    values = (rng.pareto(1.0, 30_000) * 20).astype(int)
    rows = [(f"f{i % 9}", i, f"10:00:00 took {v} ms then 5 ms") for i, v in enumerate(values.tolist())]
    rows += [("f1", 1 << 40, "took 1.5 ms, 12 msec, 1234567890 ms"), ("gone", 0, "3 ms"), *rows[:99]]
    lines = spark.createDataFrame(rows, LINES).repartition(4)
    files = files_of(spark, [(f"f{i}", "ab"[i % 2], None if i == 8 else i % 2, 1) for i in range(9)])
    some = files.where("source < 'f5'")
    incremental.service_duration_report(spark, lines, some, scratch_dir)
    report = incremental.service_duration_report(spark, lines, files, scratch_dir).collect()
    again = incremental.service_duration_report(spark, lines, files, scratch_dir).collect()
    assert sorted(map(tuple, report)) == sorted(map(tuple, again))

    groups = {}
    for i, v in enumerate(values.tolist()):
        f = i % 9
        day = "unknown" if f == 8 else str(DAY + datetime.timedelta(f % 2))
        for period in (day, "all"):
            groups.setdefault(("ab"[f % 2], period), []).append(v)
    assert {(r.service, r.period): r.n for r in report} == {k: len(v) for k, v in groups.items()}
    for r in report:
        ordered = np.sort(groups[r.service, r.period])
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            low, high = np.searchsorted(ordered, v) + 1, np.searchsorted(ordered, v, "right")
            assert low <= high and max(low - q * r.n, q * r.n - high, 0) <= 0.01 * r.n + 1


def test_configured_runs_share_one_read(spark, scratch_dir):
    lines = tables.read_log_lines(spark, tables_dir("sf0.001"))
    sets = valid_settings(tables.read_run_settings(spark, tables_dir("sf0.001")))
    assert scans(final_plan(configured._report_values(lines, [([i], cfg) for i, cfg in sets], 1 << 26))) == 1


def test_no_valid_setting_gives_no_rows(spark, scratch_dir):
    lines = tables.read_log_lines(spark, tables_dir("sf0.001"))
    settings = tables.read_run_settings(spark, tables_dir("sf0.001")).withColumn("error_regex", F.lit(None).cast("string"))
    assert configured.configured_log_report(lines, settings, scratch_dir).count() == 0
