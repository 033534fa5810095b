"""Error lines and their time intervals (Job 2 and its variants).

An error line is any line matching ``error_regex`` anywhere, whatever its
level. Intervals are numbered ``k = 0, 1, ...``; interval 0 spans
``first_start``-``first_end`` and each later one is ``step_seconds`` long.
Two assignments exist:

* ``grid``: the fixed interval that contains the line's time; lines before
  ``first_start`` are dropped. Independent of row order and input splits.
* ``cursor``: the lagging per-file cursor of ``loglens.operators.cursor``.

Counts are grouped on the integer ``k`` first and labelled afterwards, so the
label text is only formatted once per interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators.cursor import (
    DEFAULT_CHUNK_SPAN,
    assign_cursor_intervals,
    count_cursor_intervals,
    partition_by_chunk,
)
from loglens.operators.records import (
    LINE_KEY,
    RECORDS_SQL,
    interval_label_sql,
    one_row_per_line,
    time_column,
    timed_lines,
)
from loglens.settings import DEFAULTS, JobSettings

GRID = "grid"
CURSOR = "cursor"
MODES = (GRID, CURSOR)


def _grid_k(t, cfg: JobSettings):
    return C.grid_interval(t, cfg.first_start, cfg.first_end, cfg.step_seconds)


def label_of(k, cfg: JobSettings = DEFAULTS):
    return C.interval_label(k, cfg.first_start, cfg.first_end, cfg.step_seconds)


def _error_predicate(cfg: JobSettings, require_pattern: bool):
    cond = C.contains_match("line", cfg.error_regex)
    if require_pattern:
        cond = cond & C.pattern_test("line", cfg.pattern_regex)
    return cond


def error_lines(lines: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    """Every error line with its time of day and level (either may be NULL)."""
    picked = lines.where(C.contains_match("line", cfg.error_regex)).select(
        "source",
        "offset",
        time_column(cfg).alias("second_of_day"),
        C.first_match("line", cfg.level_regex).alias("level"),
        "line",
    )
    return one_row_per_line(picked)


def timed_error_lines(lines: DataFrame, cfg: JobSettings = DEFAULTS,
                      require_pattern: bool = False) -> DataFrame:
    """``(source, offset, second_of_day)`` of error lines that have a valid
    time. Copies of a line are kept; the cursor drops them in its own
    shuffle."""
    picked = timed_lines(lines, cfg, _error_predicate(cfg, require_pattern), LINE_KEY)
    return picked.withColumnRenamed("t", "second_of_day").where(F.col("second_of_day").isNotNull())


def grid_interval_assignment(lines: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    """Each error line at or after ``first_start`` with its grid interval."""
    t = time_column(cfg)
    picked = lines.where(C.contains_match("line", cfg.error_regex)).select(
        "source", "offset", t.alias("second_of_day")
    )
    keyed = picked.withColumn("k", _grid_k("second_of_day", cfg)).where(F.col("k").isNotNull())
    return one_row_per_line(keyed).withColumn("interval_label", label_of("k", cfg))


def cursor_interval_assignment(lines: DataFrame, cfg: JobSettings = DEFAULTS,
                               require_pattern: bool = False,
                               chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Each timed error line with the lagging cursor's interval."""
    errors = timed_error_lines(lines, cfg, require_pattern)
    assigned = assign_cursor_intervals(errors, cfg, chunk_span=chunk_span)
    return assigned.select(
        "source", "offset", "second_of_day", "k", label_of("k", cfg).alias("interval_label")
    )


def grid_keys(lines: DataFrame, cfg: JobSettings, require_pattern: bool = False,
              extra: tuple[str, ...] = ()) -> DataFrame:
    """``(source, offset, *extra, k)``: one row per error line with its grid
    interval; lines before ``first_start`` or without a time are dropped.
    With ``on_malformed='fail'`` any line without a valid time fails the job."""
    picked = timed_lines(lines, cfg, _error_predicate(cfg, require_pattern), [*LINE_KEY, *extra])
    keyed = picked.select(*LINE_KEY, *extra, _grid_k("t", cfg).alias("k"))
    return one_row_per_line(keyed.where(F.col("k").isNotNull()))


def error_counts_by_interval(
    lines: DataFrame,
    cfg: JobSettings = DEFAULTS,
    mode: str = GRID,
    require_pattern: bool = False,
    chunk_span: int = DEFAULT_CHUNK_SPAN,
) -> DataFrame:
    """``(interval_label, n)``: error lines per interval over all sources.

    ``require_pattern`` keeps only error lines that also contain the pattern;
    in cursor mode the cursor then walks only those lines.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if mode == GRID:
        keyed = grid_keys(lines, cfg, require_pattern)
        counts = keyed.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
        return counts.select(label_of("k", cfg).alias("interval_label"), "n")
    errors = partition_by_chunk(timed_error_lines(lines, cfg, require_pattern), chunk_span)
    counts = count_cursor_intervals(errors, [("second_of_day", cfg)])
    # Cursor indices a whole period apart share a label.
    return counts.groupBy(label_of("k", cfg).alias("interval_label")).agg(F.sum("n").alias("n"))


def pattern_error_counts_by_interval(lines: DataFrame, cfg: JobSettings = DEFAULTS,
                                     mode: str = GRID) -> DataFrame:
    """Error lines that also contain the pattern, per interval; in cursor mode
    the cursor walks only those lines."""
    return error_counts_by_interval(lines, cfg, mode, require_pattern=True)


def error_counts_by_interval_by_source(lines: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    """``(source, interval_label, n)`` with grid intervals."""
    keyed = grid_keys(lines, cfg)
    counts = keyed.groupBy("source", "k").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("source", label_of("k", cfg).alias("interval_label"), "n")


def error_share_by_interval(lines: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    """Per grid interval: all timed lines, error lines among them, and the share."""
    keyed = lines.select(
        *LINE_KEY,
        _grid_k(time_column(cfg), cfg).alias("k"),
        C.contains_match("line", cfg.error_regex).alias("is_error"),
    )
    keyed = one_row_per_line(keyed.where(F.col("k").isNotNull()))
    counts = keyed.groupBy("k").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("is_error")).alias("n_error")
    )
    return counts.select(
        label_of("k", cfg).alias("interval_label"),
        "n_lines",
        "n_error",
        F.when(F.col("n_lines") > 0, F.col("n_error") / F.col("n_lines"))
        .otherwise(F.lit(0.0))
        .alias("share"),
    )


def rank_intervals(counts: DataFrame) -> DataFrame:
    """Number interval counts from 1 by ``n`` descending, then label ascending.

    The input holds one row per interval label, a number bounded by the
    intervals in a day, so the single ordered window is small.
    """
    w = Window.orderBy(F.col("n").desc(), F.col("interval_label").asc())
    return counts.select("interval_label", "n", F.row_number().over(w).cast("int").alias("position"))


def intervals_latest_first(counts: DataFrame) -> DataFrame:
    """Number interval counts from 1 by label descending."""
    w = Window.orderBy(F.col("interval_label").desc())
    return counts.select("interval_label", "n", F.row_number().over(w).cast("int").alias("position"))


def cursor_grid_mismatch(lines: DataFrame, cfg: JobSettings = DEFAULTS,
                         chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Per source, error lines at or after ``first_start`` and how many of them
    the cursor puts in another interval than the grid. Earlier lines still
    move the cursor."""
    errors = timed_error_lines(lines, cfg)
    assigned = assign_cursor_intervals(errors, cfg, chunk_span=chunk_span)
    g = _grid_k("second_of_day", cfg)
    counted = assigned.where(g.isNotNull()).groupBy("source").agg(
        F.count(F.lit(1)).alias("n_error_lines"),
        F.count_if(F.col("k") != g).alias("n_mismatched"),
    )
    return counted


# DuckDB SQL stating what the operators above compute (see records.RECORDS_SQL).
# The cursor is a recursive walk over each source's timed error lines.
_CURSOR_CTE = """,
walk_input AS (
  SELECT source, "offset", second_of_day,
    row_number() OVER (PARTITION BY source ORDER BY "offset") AS i
  FROM records WHERE {where}
), walk(source, "offset", second_of_day, i, k) AS (
  SELECT DISTINCT source, CAST(-1 AS BIGINT), -1, CAST(0 AS BIGINT), CAST(0 AS BIGINT) FROM walk_input
  UNION ALL
  SELECT e.source, e."offset", e.second_of_day, e.i,
    w.k + CAST(e.second_of_day > (36300 + 300 * w.k) % 86400 AS BIGINT)
  FROM walk w JOIN walk_input e ON e.source = w.source AND e.i = w.i + 1
), cursor AS (
  SELECT source, "offset", second_of_day, k FROM walk WHERE i > 0
)
"""
_TIMED_ERRORS = "is_error AND second_of_day IS NOT NULL"
_RECURSIVE_RECORDS_SQL = RECORDS_SQL.replace("WITH lines AS", "WITH RECURSIVE lines AS", 1)

ERROR_LINES_SQL = RECORDS_SQL + """
SELECT source, "offset", second_of_day, level, line FROM records WHERE is_error
"""

GRID_INTERVAL_ASSIGNMENT_SQL = RECORDS_SQL + f"""
SELECT source, "offset", second_of_day, k, {interval_label_sql('k')} AS interval_label FROM grid
"""

ERROR_COUNTS_BY_INTERVAL_GRID_SQL = RECORDS_SQL + f"""
SELECT {interval_label_sql('k')} AS interval_label, count(*) AS n FROM grid GROUP BY k
"""

PATTERN_ERROR_COUNTS_BY_INTERVAL_GRID_SQL = RECORDS_SQL + f"""
SELECT {interval_label_sql('k')} AS interval_label, count(*) AS n FROM grid WHERE has_pattern
GROUP BY k
"""

ERROR_COUNTS_BY_INTERVAL_BY_SOURCE_GRID_SQL = RECORDS_SQL + f"""
SELECT source, {interval_label_sql('k')} AS interval_label, count(*) AS n FROM grid
GROUP BY source, k
"""

ERROR_SHARE_BY_INTERVAL_GRID_SQL = RECORDS_SQL + f"""
SELECT {interval_label_sql('k')} AS interval_label, count(*) AS n_lines,
  count(*) FILTER (WHERE is_error) AS n_error,
  (count(*) FILTER (WHERE is_error)) / count(*) AS share
FROM (SELECT *, CAST(greatest(0, ceil((second_of_day - 36300) / 300.0)) AS BIGINT) AS k
      FROM records WHERE second_of_day >= 36000)
GROUP BY k
"""

RANKED_ERROR_INTERVALS_GRID_SQL = RECORDS_SQL + f""",
counts AS (SELECT {interval_label_sql('k')} AS interval_label, count(*) AS n FROM grid GROUP BY k)
SELECT interval_label, n,
  CAST(row_number() OVER (ORDER BY n DESC, interval_label) AS INTEGER) AS position
FROM counts
"""

INTERVALS_LATEST_FIRST_SQL = RECORDS_SQL + f""",
counts AS (SELECT {interval_label_sql('k')} AS interval_label, count(*) AS n FROM grid GROUP BY k)
SELECT interval_label, n,
  CAST(row_number() OVER (ORDER BY interval_label DESC) AS INTEGER) AS position
FROM counts
"""

# Records plus the ``cursor`` CTE (timed error lines with their cursor k).
CURSOR_RECORDS_SQL = (_RECURSIVE_RECORDS_SQL + _CURSOR_CTE.format(where=_TIMED_ERRORS)).rstrip()

CURSOR_INTERVAL_ASSIGNMENT_SQL = _RECURSIVE_RECORDS_SQL + _CURSOR_CTE.format(where=_TIMED_ERRORS) + f"""
SELECT source, "offset", second_of_day, k, {interval_label_sql('k')} AS interval_label FROM cursor
"""

ERROR_COUNTS_BY_INTERVAL_CURSOR_SQL = _RECURSIVE_RECORDS_SQL + _CURSOR_CTE.format(where=_TIMED_ERRORS) + f"""
SELECT {interval_label_sql('k')} AS interval_label, count(*) AS n FROM cursor GROUP BY 1
"""

PATTERN_ERROR_COUNTS_BY_INTERVAL_CURSOR_SQL = _RECURSIVE_RECORDS_SQL + _CURSOR_CTE.format(
    where=_TIMED_ERRORS + " AND has_pattern"
) + f"""
SELECT {interval_label_sql('k')} AS interval_label, count(*) AS n FROM cursor GROUP BY 1
"""

RANKED_ERROR_INTERVALS_CURSOR_SQL = _RECURSIVE_RECORDS_SQL + _CURSOR_CTE.format(where=_TIMED_ERRORS) + f""",
counts AS (SELECT {interval_label_sql('k')} AS interval_label, count(*) AS n FROM cursor GROUP BY 1)
SELECT interval_label, n,
  CAST(row_number() OVER (ORDER BY n DESC, interval_label) AS INTEGER) AS position
FROM counts
"""

CURSOR_GRID_MISMATCH_SQL = _RECURSIVE_RECORDS_SQL + _CURSOR_CTE.format(where=_TIMED_ERRORS) + """
SELECT source, count(*) AS n_error_lines,
  count(*) FILTER (WHERE k <> CAST(greatest(0, ceil((second_of_day - 36300) / 300.0)) AS BIGINT))
    AS n_mismatched
FROM cursor WHERE second_of_day >= 36000 GROUP BY source
"""
