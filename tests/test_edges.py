"""Row-level quirks of the jobs, pinned on small hand-made lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens.operators import intervals, levels, records
from loglens.operators.cursor import assign_cursor_intervals
from loglens.operators.intervals import label_of
from loglens.settings import DEFAULTS, JobSettings

# Made-up log lines, each pinning one rule: range bounds are excluded and
# milliseconds are cut, the leftmost level wins, an ERROR anywhere makes an
# error line, two matches count once, trailing spaces are cut from the last
# token, and an emoji counts as two UTF-16 units.
EDGE_LINES = [
    (1, "10:00:00.999 [t] INFO  a - bf2bf2bf2bf2bf2"),
    (2, "10:00:01.000 [t] INFO  a - ##bf2Q7kbf2Q7kbf2!"),
    (3, "14:29:59.999 [t] WARN  a - Q7kQ7kQ7kQ7kQ7kQ7k  "),
    (4, "14:30:00.000 [t] ERROR a - bf2bf2bf2bf2bf2 ok"),
    (5, "11:00:00.000 [t] DEBUG a - bf2bf2bf2bf2"),
    (6, "11:00:01.000 [WARN-pool] ERROR a - x"),
    (7, "11:00:02.000 [t] INFO  a - no ERRORS"),
    (8, "11:00:03.000 [t] DEBUG a - bf2bf2bf2bf2bf2\U0001F600"),
    (9, "11:00:04.000 [t] INFO  a - Q7kQ7kQ7kQ7kQ7k bf2bf2bf2bf2bf2bf2bf2"),
]

# Made-up broken lines: empty, a stack-trace continuation, impossible clock
# times, and an unknown level with and without the pattern.
MALFORMED_LINES = [
    (101, ""),
    (102, "\tat a.B.run(B.java:7)"),
    (103, "24:00:00.000 [t] INFO  a - x"),
    (104, "10:61:00.000 [t] INFO  a - x"),
    (105, "11:00:00.000 [t] TRACE a - x"),
    (106, "11:00:00.000 [t] TRACE a - bf2bf2bf2bf2bf2"),
]


def frame(spark, rows, source="edge.log", copies=True):
    """Lines of one source; with ``copies`` every line is delivered twice."""
    data = [(source, o, line) for o, line in rows]
    if copies:
        data = data + data
    return spark.createDataFrame(data, "source string, offset bigint, line string")


def as_dict(df, key="level", value="n"):
    return {r[key]: r[value] for r in df.collect()}


def test_record_fields(spark):
    recs = {r["offset"]: r for r in records.log_records(frame(spark, EDGE_LINES)).collect()}
    assert [recs[o]["second_of_day"] for o in range(1, 10)] == [
        36000, 36001, 52199, 52200, 39600, 39601, 39602, 39603, 39604]
    assert [recs[o]["level"] for o in range(1, 10)] == [
        "INFO", "INFO", "WARN", "ERROR", "DEBUG", "WARN", "INFO", "DEBUG", "INFO"]
    lengths = [None if recs[o]["pattern_match"] is None else len(recs[o]["pattern_match"])
               for o in range(1, 10)]
    assert lengths == [15, 15, 18, 15, None, None, None, 15, 15]
    assert [recs[o]["last_token_length"] for o in range(1, 10)] == [
        15, 18, 18, 2, 12, 1, 6, 17, 21]
    assert recs[9]["pattern_match"] == "Q7kQ7kQ7kQ7kQ7k"


def test_level_jobs(spark):
    lines = frame(spark, EDGE_LINES)
    assert as_dict(levels.pattern_counts_in_range(lines)) == {"DEBUG": 1, "INFO": 2, "WARN": 1}
    assert as_dict(levels.level_counts(lines)) == {"DEBUG": 2, "ERROR": 1, "INFO": 4, "WARN": 2}
    assert as_dict(levels.max_token_length_by_level(lines), value="max_length") == {
        "DEBUG": 17, "ERROR": 2, "INFO": 21, "WARN": 18}
    assert as_dict(levels.pattern_counts_by_level(lines)) == {
        "DEBUG": 1, "ERROR": 1, "INFO": 3, "WARN": 1}
    assert as_dict(levels.max_match_length_by_level(lines), value="max_match_length") == {
        "DEBUG": 15, "ERROR": 15, "INFO": 15, "WARN": 18}
    assert levels.error_count_in_range(lines).collect()[0]["n"] == 2
    total = levels.level_counts_with_total(lines).collect()
    assert {(r["level"], r["n"], r["is_total"]) for r in total} == {
        ("DEBUG", 2, False), ("ERROR", 1, False), ("INFO", 4, False), ("WARN", 2, False),
        (None, 9, True)}


def test_error_lines(spark):
    got = sorted(r["offset"] for r in intervals.error_lines(frame(spark, EDGE_LINES)).collect())
    assert got == [4, 6, 7]


def test_malformed_reasons(spark):
    bad = records.find_malformed_lines(frame(spark, MALFORMED_LINES + EDGE_LINES[:1]))
    assert sorted((r["offset"], r["reason"]) for r in bad.collect()) == [
        (101, "no_time"), (102, "no_time"), (103, "bad_time"), (104, "bad_time"),
        (105, "no_level"), (106, "no_level")]


def test_skip_mode_leaves_out_malformed_lines(spark):
    lines = frame(spark, MALFORMED_LINES + EDGE_LINES)
    assert as_dict(levels.level_counts(lines)) == {
        "DEBUG": 2, "ERROR": 1, "INFO": 6, "WARN": 2}
    assert as_dict(levels.pattern_counts_in_range(lines)) == {"DEBUG": 1, "INFO": 2, "WARN": 1}


def test_strict_mode_names_the_line(spark):
    lines = frame(spark, MALFORMED_LINES + EDGE_LINES, source="bad.log")
    with pytest.raises(Exception, match="line without a level: source=bad.log offset="):
        levels.level_counts(lines, DEFAULTS.strict()).collect()
    with pytest.raises(Exception, match="line without a valid time: source=bad.log offset="):
        intervals.error_counts_by_interval(lines, DEFAULTS.strict(), "grid").collect()
    clean = frame(spark, EDGE_LINES)
    assert as_dict(levels.level_counts(clean, DEFAULTS.strict())) == as_dict(
        levels.level_counts(clean))


def test_strict_time_check_covers_non_error_lines(spark):
    # The only line without a time is not an error line; the strict job still fails.
    lines = frame(spark, EDGE_LINES + [(20, "\tat x.Y.z(Y.java:1)")])
    with pytest.raises(Exception, match="offset=20"):
        intervals.error_counts_by_interval(lines, DEFAULTS.strict(), "grid").collect()


INTERVAL_CASES = {
    "dense": (["10:00:00", "10:05:00", "10:05:01", "10:10:00", "10:10:01"],
              [0, 0, 1, 1, 2], [0, 0, 1, 1, 2]),
    "gap": (["10:01:00", "10:31:00", "10:32:00", "10:33:00"], [0, 1, 2, 3], [0, 6, 6, 6]),
    "early": (["09:00:00", "10:01:00"], [0, 0], [None, 0]),
    "unordered": (["10:06:00", "10:01:00", "10:11:00", "10:02:00"], [1, 1, 2, 2], [1, 0, 2, 0]),
}


def error_frame(spark, times, source="case.log"):
    rows = [(i * 100, f"{t}.000 [t] ERROR a - x") for i, t in enumerate(times)]
    return frame(spark, rows, source)


@pytest.mark.parametrize("case", sorted(INTERVAL_CASES))
def test_interval_cases(spark, case):
    times, cursor_k, grid_k = INTERVAL_CASES[case]
    lines = error_frame(spark, times)
    cursor = {r["offset"]: r["k"] for r in intervals.cursor_interval_assignment(lines).collect()}
    assert [cursor[i * 100] for i in range(len(times))] == cursor_k
    grid = {r["offset"]: r["k"] for r in intervals.grid_interval_assignment(lines).collect()}
    assert [grid.get(i * 100) for i in range(len(times))] == grid_k


def test_cursor_across_many_chunks_and_blocks(spark):
    times = ["10:06:00", "10:01:00", "10:11:00", "10:02:00", "23:58:00", "23:59:30", "00:01:00",
             "10:31:00", "10:32:00", "09:00:00", "10:33:00", "12:00:00", "12:00:01"]
    lines = error_frame(spark, times)
    whole = intervals.cursor_interval_assignment(lines).orderBy("offset").collect()
    tiny = intervals.cursor_interval_assignment(lines, chunk_span=150).orderBy("offset").collect()
    assert [r["k"] for r in whole] == [r["k"] for r in tiny]
    errors = intervals.timed_error_lines(lines)
    blocks = assign_cursor_intervals(errors, chunk_span=150, fanout=2).orderBy("offset").collect()
    assert [r["k"] for r in whole] == [r["k"] for r in blocks]
    ends = [(36300 + 300 * k) % 86400 for k in range(400)]
    k, expected = 0, []
    for t in times:
        h, m, s = (int(x) for x in t.split(":"))
        if h * 3600 + m * 60 + s > ends[k % 288]:
            k += 1
        expected.append(k)
    assert [r["k"] for r in whole] == expected


@pytest.mark.parametrize("k,label", [
    (0, "10:00:00.000 to 10:05:00.000"),
    (1, "10:05:01.000 to 10:10:00.000"),
    (6, "10:30:01.000 to 10:35:00.000"),
    (167, "23:55:01.000 to 00:00:00.000"),
    (168, "00:00:01.000 to 00:05:00.000"),
])
def test_interval_labels(spark, k, label):
    got = spark.range(1).select(label_of(F.lit(k), DEFAULTS).alias("l")).collect()[0]["l"]
    assert got == label


def test_other_settings_shift_the_grid(spark):
    cfg = JobSettings.from_clock(first_start="22:00:00", first_end="22:30:00",
                                 interval_minutes=30)
    lines = error_frame(spark, ["22:10:00", "22:30:01", "23:59:59", "21:00:00"])
    got = sorted((r["interval_label"], r["n"])
                 for r in intervals.error_counts_by_interval(lines, cfg, "grid").collect())
    assert got == [("22:00:00.000 to 22:30:00.000", 1), ("22:30:01.000 to 23:00:00.000", 1),
                   ("23:30:01.000 to 00:00:00.000", 1)]


def test_range_starting_after_its_end_matches_nothing(spark):
    cfg = JobSettings.from_clock(range_start="22:00:00", range_end="02:00:00")
    lines = frame(spark, [(1, "23:00:00.000 [t] INFO  a - bf2bf2bf2bf2bf2"),
                          (2, "01:00:00.000 [t] INFO  a - bf2bf2bf2bf2bf2")])
    assert levels.pattern_counts_in_range(lines, cfg).count() == 0


def test_strict_job_writes_nothing_when_it_fails(spark):
    import glob
    import os

    from loglens import jobs
    from loglens.storage import checkpoint_root

    root = checkpoint_root(spark).removeprefix("file:")

    def report_parts():
        return set(glob.glob(os.path.join(root, "**", "job3", "part-*"), recursive=True))

    before = report_parts()
    with pytest.raises(Exception, match="line without a level"):
        jobs.strict_level_counts(spark, os.environ["TEST_DATA_DIR"] + "/odd")
    assert report_parts() == before
