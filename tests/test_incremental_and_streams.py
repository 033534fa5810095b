"""Restartable runs: incremental batches and streams give the batch result."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from loglens.operators import intervals, levels, records
from loglens.plans import incremental
from loglens.sources import tables
from loglens.streaming import jobs as streaming
from tests.conftest import normalise, tables_dir


def test_incremental_resumes_after_losing_later_batches(spark, scratch_dir):
    folder = tables_dir("odd")
    lines = tables.read_log_lines(spark, folder)
    files = tables.read_log_files(spark, folder)
    state = os.path.join(scratch_dir, "state")
    full = incremental.merge_daily_level_counts(spark, lines, files, state)
    expected = normalise(tuple(r) for r in full.collect())
    # A second state folder whose log holds only the first two batches, as
    # if the run had stopped there.
    kept = os.path.join(scratch_dir, "state2")
    log = spark.read.parquet(state + "/state/_log").orderBy("version").limit(2)
    log.write.parquet(kept + "/state/_log")
    resumed = incremental.merge_daily_level_counts(spark, lines, files, kept)
    assert normalise(tuple(r) for r in resumed.collect()) == expected


def test_streams_resume_and_match_batch(spark, scratch_dir):
    folder = tables_dir("odd")
    lines = tables.read_log_lines(spark, folder)
    landing = os.path.join(scratch_dir, "landing")
    work = os.path.join(scratch_dir, "work")
    halves = lines.randomSplit([0.5, 0.5], seed=3)
    halves[0].repartition(3).write.parquet(landing + "/part=0")
    streaming.run_from_landing(spark, "level_counts", landing, work)
    # Copies of already counted lines arrive again with the second half.
    halves[1].unionByName(halves[0].limit(50)).repartition(3).write.parquet(landing + "/part=1")
    got = streaming.run_from_landing(spark, "level_counts", landing, work)
    expected = normalise(tuple(r) for r in levels.level_counts(lines).collect())
    assert normalise(tuple(r) for r in got.select("level", "n").collect()) == expected


def test_stream_state_holds_ranges_not_lines(spark, scratch_dir):
    # Made-up lines of 10 bytes; every second one arrives with the second file.
    lines = spark.range(2000).selectExpr("'s' AS source", "id * 10 AS offset", "'INFO  abc' AS line")
    landing, work = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "work")
    for part in (0, 1):
        lines.where(F.col("offset") / 10 % 2 == part).coalesce(1).write.parquet(f"{landing}/part={part}")
        got = streaming.run_from_landing(spark, "level_counts", landing, work)
        state = spark.read.format("statestore").load(f"{work}/checkpoint").select("value.*")
        (ranges,) = [r[0]["starts"] if hasattr(r[0], "starts") else r["starts"] for r in state.collect()]
        assert len(ranges) == (1000 if part == 0 else 1)
    assert [tuple(r) for r in got.collect()] == [("INFO", 2000)]


def test_stream_cursor_handles_late_lines(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    lines = tables.read_log_lines(spark, folder)
    landing = os.path.join(scratch_dir, "landing")
    late, early = lines.randomSplit([0.3, 0.7], seed=5)
    early.repartition(2).write.parquet(landing + "/part=0")
    work = os.path.join(scratch_dir, "work")
    streaming.run_cursor_from_landing(spark, landing, work)
    late.unionByName(early.limit(20)).repartition(2).write.parquet(landing + "/part=1")
    got = streaming.run_cursor_from_landing(spark, landing, work)
    expected = intervals.cursor_interval_assignment(lines)
    cols = ["source", "offset", "second_of_day", "k", "interval_label"]
    assert normalise(tuple(r) for r in got.select(*cols).collect()) == normalise(
        tuple(r) for r in expected.select(*cols).collect())


def test_stream_quarantine_once_per_line(spark, scratch_dir):
    folder = tables_dir("odd")
    lines = tables.read_log_lines(spark, folder)
    landing = os.path.join(scratch_dir, "landing")
    lines.repartition(4).write.parquet(landing + "/part=0")
    lines.limit(500).write.parquet(landing + "/part=1")
    got = streaming.run_from_landing(spark, "malformed_quarantine", landing,
                                     os.path.join(scratch_dir, "work"), files_per_batch=2)
    expected = records.find_malformed_lines(lines)
    assert normalise(tuple(r) for r in got.select("source", "offset", "line", "reason").collect()) \
        == normalise(tuple(r) for r in expected.collect())


def test_error_windows_close_behind_the_watermark(spark, scratch_dir):
    # Made-up error lines of one file dated 2026-03-05 by the catalog.
    source = "/var/log/shards/2026-03-05/h/app.0.log"
    files = spark.createDataFrame(
        [(source, "app", datetime.date(2026, 3, 5))],
        "source string, service string, log_date date")

    def rows(pairs):
        return [(source, off, f"{clock}.000 [t] ERROR a - e") for off, clock in pairs]

    first = rows([(i, f"10:{i:02d}:00") for i in range(21)])
    second = rows([(100 + i, f"10:{30 + i:02d}:00") for i in range(11)]
                  + [(200, "09:58:00"), (201, "10:07:00")]) + [first[12]]
    landing = os.path.join(scratch_dir, "landing")
    schema = "source string, offset bigint, line string"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(landing + "/part=0")
    work = os.path.join(scratch_dir, "work")
    streaming.run_error_windows_from_landing(spark, landing, files, work)
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(landing + "/part=1")
    got = streaming.run_error_windows_from_landing(spark, landing, files, work)
    counts = {r["window_start"].strftime("%H:%M"): r["n"] for r in got.collect()}
    # 09:58 arrives after the watermark (10:05) and is dropped; 10:07 is late
    # but within it; the copy of 10:12 counts once; windows from 10:25 on are
    # still open when the input ends.
    assert {k: v for k, v in counts.items() if k < "10:25"} == {
        "10:00": 5, "10:05": 6, "10:10": 5, "10:15": 5, "10:20": 1}
    assert "09:55" not in counts


def test_stream_cursor_keeps_other_files_of_a_bucket(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    lines = tables.read_log_lines(spark, folder)
    one = lines.select("source").distinct().orderBy("source").first()["source"]
    late = lines.where((F.col("source") == one) & (F.col("offset") % 3 == 0))
    rest = lines.join(late.select("source", "offset"), ["source", "offset"], "left_anti")
    landing = os.path.join(scratch_dir, "landing")
    rest.repartition(2).write.parquet(landing + "/part=0")
    work = os.path.join(scratch_dir, "work")
    streaming.run_cursor_from_landing(spark, landing, work, buckets=2)
    # The second batch holds late lines of a single file only.
    late.coalesce(1).write.parquet(landing + "/part=1")
    got = streaming.run_cursor_from_landing(spark, landing, work, buckets=2)
    expected = intervals.cursor_interval_assignment(lines)
    cols = ["source", "offset", "second_of_day", "k", "interval_label"]
    assert normalise(tuple(r) for r in got.select(*cols).collect()) == normalise(
        tuple(r) for r in expected.select(*cols).collect())
