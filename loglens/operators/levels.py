"""Per-level statistics over ``log_lines``.

Each function takes raw ``(source, offset, line)`` rows and returns a small
aggregate. The plan shape is always: one scan, regex filters evaluated in
code-generated Java, a projection to a few narrow columns, one shuffle that
drops copies of a line by ``(source, offset)`` (skipped where the result is a
maximum or a distinct count, which copies cannot change), then a partial and
final hash aggregate. Groups with no lines give no row; lines without a level
are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators.records import (
    LINE_KEY,
    RECORDS_SQL,
    derive,
    in_time_range,
    level_for,
    one_row_per_line,
    require_time,
    time_column,
    timed_lines,
)
from loglens.settings import DEFAULTS, JobSettings


def _time(cfg: JobSettings):
    return require_time(cfg) if cfg.on_malformed == "fail" else time_column(cfg)


def _pattern_lines(lines: DataFrame, cfg: JobSettings) -> DataFrame:
    return lines.where(C.pattern_test("line", cfg.pattern_regex))


def _pattern_lines_in_range(lines: DataFrame, cfg: JobSettings) -> DataFrame:
    """The cheap time test runs before the pattern regex."""
    has_pattern = C.pattern_test("line", cfg.pattern_regex)
    if cfg.on_malformed == "fail":
        return timed_lines(lines, cfg, has_pattern, lines.columns).where(in_time_range("t", cfg))
    return lines.where(in_time_range(time_column(cfg), cfg) & has_pattern)


def _count_by(df: DataFrame, *keys: str) -> DataFrame:
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("level").isNotNull()) if "level" in keys else counted


def pattern_lines_in_range(lines: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    """Lines within the time range that contain the pattern, with the first match."""
    rows = _pattern_lines_in_range(lines, cfg).select(
        "source",
        "offset",
        time_column(cfg).alias("second_of_day"),
        C.first_match("line", cfg.level_regex).alias("level"),
        C.first_match("line", cfg.pattern_regex).alias("pattern_match"),
    )
    return one_row_per_line(rows)


def _in_range_pattern_keys(lines: DataFrame, cfg: JobSettings, *extra: str) -> DataFrame:
    picked = _pattern_lines_in_range(lines, cfg)
    return one_row_per_line(derive(picked, *LINE_KEY, *extra, level=level_for(cfg)))


def pattern_counts_in_range(lines: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    """Per level, lines strictly inside the time range that contain the pattern."""
    return _count_by(_in_range_pattern_keys(lines, cfg), "level")


def pattern_counts_in_range_by_source(lines: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    return _count_by(_in_range_pattern_keys(lines, cfg), "source", "level")


def _level_keys(lines: DataFrame, cfg: JobSettings) -> DataFrame:
    return one_row_per_line(derive(lines, *LINE_KEY, level=level_for(cfg)))


def level_counts(lines: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    """Per level, all lines with that level whatever their time."""
    return _count_by(_level_keys(lines, cfg), "level")


def level_counts_by_source(lines: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    return _count_by(_level_keys(lines, cfg), "source", "level")


def level_counts_with_total(lines: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    """Level counts plus one total row (level NULL, ``is_total`` true)."""
    keyed = _level_keys(lines, cfg).where(F.col("level").isNotNull())
    rolled = keyed.rollup("level").agg(
        F.count(F.lit(1)).alias("n"), F.grouping("level").alias("g")
    )
    return rolled.select("level", "n", (F.col("g") == 1).alias("is_total"))


def level_counts_in_range(lines: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    return _count_by(_level_keys(lines.where(in_time_range(_time(cfg), cfg)), cfg), "level")


def level_counts_by_hour(lines: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    """Per hour of day (0-23) and level, lines with a valid time."""
    hour = F.floor(_time(cfg) / 3600).cast("int")
    keyed = derive(lines, *LINE_KEY, hour=hour, level=level_for(cfg))
    keyed = one_row_per_line(keyed.where(F.col("hour").isNotNull()))
    return _count_by(keyed, "hour", "level")


def pattern_counts_by_level(lines: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    """Per level, lines containing the pattern at any time of day."""
    return _count_by(_level_keys(_pattern_lines(lines, cfg), cfg), "level")


def pattern_match_share_by_level(lines: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    keyed = one_row_per_line(derive(
        lines, *LINE_KEY, level=level_for(cfg), has_pattern=C.pattern_test("line", cfg.pattern_regex)
    ))
    counted = keyed.where(F.col("level").isNotNull()).groupBy("level").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("has_pattern")).alias("n_pattern"),
    )
    return counted.withColumn("share", F.col("n_pattern") / F.col("n_lines"))


def max_token_length_by_level(lines: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    """Per level, the longest last token among lines containing the pattern.

    A maximum is unchanged by copies of a line, so no de-duplication shuffle.
    """
    maxima = derive(
        _pattern_lines(lines, cfg), level=level_for(cfg), len=C.last_token_length("line")
    ).groupBy("level").agg(F.max("len").alias("max_length"))
    return maxima.where(F.col("level").isNotNull())


def max_match_length_by_level(lines: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    """Per level, the longest first match of the pattern, in characters."""
    maxima = derive(
        _pattern_lines(lines, cfg), level=level_for(cfg),
        len=F.char_length(C.first_match("line", cfg.pattern_regex)),
    ).groupBy("level").agg(F.max("len").cast("int").alias("max_match_length"))
    return maxima.where(F.col("level").isNotNull())


def longest_token_lines_by_level(lines: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    """Every pattern line whose last token is the longest of its level.

    Two passes: the per-level maxima (one row per level), then the lines that
    reach them. When the level regex is a plain alternation of words, the
    maxima are provably few: they are collected, the second pass tests the
    cheap token length before any regex, and the maxima are broadcast, so the
    pattern lines never move. Otherwise adaptive execution picks the join
    from the measured size. Only the few winning lines are de-duplicated.
    """
    def pattern_lines(df: DataFrame) -> DataFrame:
        return derive(
            _pattern_lines(df, cfg), *LINE_KEY, "line", level=level_for(cfg),
            last_token_length=C.last_token_length("line"),
        ).where(F.col("level").isNotNull())

    maxima = pattern_lines(lines).groupBy("level").agg(
        F.max("last_token_length").alias("last_token_length")
    )
    if C.literal_alternatives(cfg.level_regex) is None:
        winners = pattern_lines(lines).join(maxima, ["level", "last_token_length"], "left_semi")
    else:
        top = maxima.collect()
        lengths = sorted({r["last_token_length"] for r in top})
        candidates = lines.where(C.last_token_length("line").isin(lengths))
        winners = pattern_lines(candidates).join(
            F.broadcast(maxima.sparkSession.createDataFrame(top, maxima.schema)),
            ["level", "last_token_length"], "left_semi",
        )
    return one_row_per_line(winners).select(
        "level", "source", "offset", "last_token_length", "line"
    )


def error_count_in_range(lines: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    """One row: the number of error lines strictly inside the time range."""
    errors = timed_lines(lines, cfg, C.contains_match("line", cfg.error_regex), LINE_KEY)
    picked = errors.where(in_time_range("t", cfg)).select(*LINE_KEY)
    return one_row_per_line(picked).agg(F.count(F.lit(1)).alias("n"))


def approx_token_length_quantiles_by_level(
    lines: DataFrame, cfg: JobSettings = DEFAULTS, accuracy: int = 10000
) -> DataFrame:
    """Exact count and approximate p50/p90/p99 of last-token length per level,
    among lines containing the pattern. ``accuracy`` bounds the rank error to
    about ``n / accuracy``; the sketch merges map-side, so no group is ever
    gathered in one task."""
    keyed = one_row_per_line(derive(
        _pattern_lines(lines, cfg), *LINE_KEY, level=level_for(cfg), len=C.last_token_length("line")
    )).where(F.col("level").isNotNull())
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    agg = keyed.groupBy("level").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "level",
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_distinct_matches_by_level(
    lines: DataFrame, cfg: JobSettings = DEFAULTS, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct first-match strings per level.

    Copies of a line carry the same match, so they need no de-duplication.
    """
    picked = derive(
        _pattern_lines(lines, cfg), level=level_for(cfg), m=C.first_match("line", cfg.pattern_regex)
    )
    agg = picked.where(F.col("level").isNotNull()).groupBy("level").agg(
        F.approx_count_distinct("m", rsd).alias("distinct_matches")
    )
    return agg


# DuckDB SQL stating what the operators above compute (see records.RECORDS_SQL).

_IN_RANGE = "second_of_day > 36000 AND second_of_day < 52200"

PATTERN_COUNTS_IN_RANGE_SQL = RECORDS_SQL + f"""
SELECT level, count(*) AS n FROM records
WHERE {_IN_RANGE} AND has_pattern AND level IS NOT NULL GROUP BY level
"""

PATTERN_COUNTS_IN_RANGE_BY_SOURCE_SQL = RECORDS_SQL + f"""
SELECT source, level, count(*) AS n FROM records
WHERE {_IN_RANGE} AND has_pattern AND level IS NOT NULL GROUP BY source, level
"""

PATTERN_LINES_IN_RANGE_SQL = RECORDS_SQL + f"""
SELECT source, "offset", second_of_day, level, pattern_match FROM records
WHERE {_IN_RANGE} AND has_pattern
"""

LEVEL_COUNTS_SQL = RECORDS_SQL + """
SELECT level, count(*) AS n FROM records WHERE level IS NOT NULL GROUP BY level
"""

LEVEL_COUNTS_BY_SOURCE_SQL = RECORDS_SQL + """
SELECT source, level, count(*) AS n FROM records WHERE level IS NOT NULL GROUP BY source, level
"""

LEVEL_COUNTS_WITH_TOTAL_SQL = RECORDS_SQL + """
SELECT level, count(*) AS n, false AS is_total FROM records WHERE level IS NOT NULL GROUP BY level
UNION ALL
SELECT NULL, count(*), true FROM records WHERE level IS NOT NULL
"""

LEVEL_COUNTS_IN_RANGE_SQL = RECORDS_SQL + f"""
SELECT level, count(*) AS n FROM records WHERE {_IN_RANGE} AND level IS NOT NULL GROUP BY level
"""

LEVEL_COUNTS_BY_HOUR_SQL = RECORDS_SQL + """
SELECT CAST(second_of_day // 3600 AS INTEGER) AS hour, level, count(*) AS n FROM records
WHERE second_of_day IS NOT NULL AND level IS NOT NULL GROUP BY 1, 2
"""

PATTERN_COUNTS_BY_LEVEL_SQL = RECORDS_SQL + """
SELECT level, count(*) AS n FROM records WHERE has_pattern AND level IS NOT NULL GROUP BY level
"""

PATTERN_MATCH_SHARE_BY_LEVEL_SQL = RECORDS_SQL + """
SELECT level, count(*) AS n_lines, count(*) FILTER (WHERE has_pattern) AS n_pattern,
  (count(*) FILTER (WHERE has_pattern)) / count(*) AS share
FROM records WHERE level IS NOT NULL GROUP BY level
"""

MAX_TOKEN_LENGTH_BY_LEVEL_SQL = RECORDS_SQL + """
SELECT level, max(last_token_length) AS max_length FROM records
WHERE has_pattern AND level IS NOT NULL GROUP BY level
"""

MAX_MATCH_LENGTH_BY_LEVEL_SQL = RECORDS_SQL + """
SELECT level, CAST(max(length(pattern_match)) AS INTEGER) AS max_match_length FROM records
WHERE has_pattern AND level IS NOT NULL GROUP BY level
"""

LONGEST_TOKEN_LINES_BY_LEVEL_SQL = RECORDS_SQL + """
SELECT level, source, "offset", last_token_length, line FROM (
  SELECT *, max(last_token_length) OVER (PARTITION BY level) AS top FROM records
  WHERE has_pattern AND level IS NOT NULL
) WHERE last_token_length = top
"""

ERROR_COUNT_IN_RANGE_SQL = RECORDS_SQL + f"""
SELECT count(*) AS n FROM records WHERE is_error AND {_IN_RANGE}
"""

APPROX_TOKEN_LENGTH_COUNTS_SQL = RECORDS_SQL + """
SELECT level, count(*) AS n FROM records WHERE has_pattern AND level IS NOT NULL GROUP BY level
"""
