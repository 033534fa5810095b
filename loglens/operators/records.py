"""Per-line fields and filters over a ``log_lines`` DataFrame.

Input rows are ``(source, offset, line)``: the log file, the byte offset of
the line in it, and the raw text. A chunk of a file may be delivered twice,
so rows with equal ``source`` and ``offset`` are copies of one line and every
count treats them as one. To keep the de-duplicating shuffle narrow, jobs
derive the few fields they need and filter first, then call
``one_row_per_line`` on the small projection, never on the raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.settings import DEFAULTS, JobSettings

LINE_KEY = ["source", "offset"]


def one_row_per_line(df: DataFrame) -> DataFrame:
    """Keep one row per ``(source, offset)``.

    Every column of ``df`` must be the key or derived from the line, so the
    rows of copies are identical and ``distinct`` keeps exactly one. Unlike
    ``dropDuplicates`` on the key, which carries other columns through
    ``first()`` and falls back to a sort-based aggregate for strings, this
    plans as a hash aggregate with a map-side partial step.
    """
    return df.distinct()


def time_column(cfg: JobSettings = DEFAULTS, line: str = "line") -> Column:
    # regexp_extract gives '' without a match, which the clock parser turns
    # into NULL, so the regex runs once per reference.
    return C.clock_seconds(F.regexp_extract(F.col(line), cfg.time_regex, 0))


def level_column(cfg: JobSettings = DEFAULTS, line: str = "line") -> Column:
    return C.first_match(line, cfg.level_regex)


def in_time_range(second_of_day: Column | str, cfg: JobSettings = DEFAULTS) -> Column:
    """``range_start < t < range_end``; NULL for a NULL time.

    Written as ``|2t - start - end| < end - start`` so the time expression is
    referenced once, and a range starting after its end matches nothing.
    """
    t = F.col(second_of_day) if isinstance(second_of_day, str) else second_of_day
    lo, hi = cfg.range_start, cfg.range_end
    return F.abs(t * 2 - F.lit(lo + hi)) < F.lit(hi - lo)


def derive(lines: DataFrame, *columns: str, **fields: Column) -> DataFrame:
    """``columns`` of the lines and the computed ``fields``.

    Filters on a field stay above the one-element ``inline``. In a plain
    projection they would move below it and run the field's regex twice."""
    row = F.struct(*(value.alias(name) for name, value in fields.items()))
    return lines.select(*columns, F.inline(F.array(row)))


def timed_lines(lines: DataFrame, cfg: JobSettings, wanted: Column, columns: list[str]) -> DataFrame:
    """``columns`` and the time ``t`` of the lines that are ``wanted``. With
    ``on_malformed='fail'`` every line must have a time, wanted or not: both are
    then worked out before filtering, where Parquet cannot skip lines."""
    if cfg.on_malformed != "fail":
        return lines.where(wanted).select(*columns, time_column(cfg).alias("t"))
    return derive(lines, *columns, t=require_time(cfg), wanted=wanted).where("wanted").select(*columns, "t")


def log_records(lines: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    """One row per line with its time of day, level, first pattern match and
    last-token length; any of the first three may be NULL."""
    records = lines.select(
        "source",
        "offset",
        time_column(cfg).alias("second_of_day"),
        level_column(cfg).alias("level"),
        C.pattern_match("line", cfg.pattern_regex).alias("pattern_match"),
        C.last_token_length("line").alias("last_token_length"),
    )
    return one_row_per_line(records)


def malformed_reason(cfg: JobSettings = DEFAULTS) -> Column:
    """First failing check of a line: no time, an impossible time, no level."""
    line = F.col("line")
    return (
        F.when(~line.rlike(cfg.time_regex), F.lit("no_time"))
        .when(time_column(cfg).isNull(), F.lit("bad_time"))
        .when(~line.rlike(cfg.level_regex), F.lit("no_level"))
    )


def find_malformed_lines(lines: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    """Lines lacking a time, with an impossible time, or lacking a level,
    each with the first failing ``reason``."""
    flagged = lines.select("source", "offset", "line", malformed_reason(cfg).alias("reason"))
    return one_row_per_line(flagged.where(F.col("reason").isNotNull()))


def _line_ref() -> Column:
    return F.concat(
        F.lit("source="), F.col("source"), F.lit(" offset="), F.col("offset").cast("string")
    )


def require_level(cfg: JobSettings = DEFAULTS) -> Column:
    """The line's level, or a task failure naming the line when it has none."""
    level = level_column(cfg)
    return F.coalesce(level, F.raise_error(F.concat(F.lit("line without a level: "), _line_ref())))


def require_time(cfg: JobSettings = DEFAULTS) -> Column:
    """The line's time of day, or a task failure naming the line when it has
    no valid time."""
    t = time_column(cfg)
    return F.coalesce(
        t, F.raise_error(F.concat(F.lit("line without a valid time: "), _line_ref()))
    )


def level_for(cfg: JobSettings) -> Column:
    """Level column honouring ``cfg.on_malformed``."""
    return require_level(cfg) if cfg.on_malformed == "fail" else level_column(cfg)


# DuckDB SQL over a ``log_lines`` view that states what the operators above
# compute, used to check them. ``records`` holds one row per distinct line
# with its time of day, level, pattern flags and last-token length (UTF-16
# units: characters plus one per character beyond the basic plane).
RECORDS_SQL = r"""
WITH lines AS (
  SELECT DISTINCT source, "offset", line FROM log_lines
), parsed AS (
  SELECT source, "offset", line,
    regexp_extract(line, '[0-9]{2}:[0-9]{2}:[0-9]{2}', 0) AS clock,
    nullif(regexp_extract(line, '(INFO|DEBUG|ERROR|WARN)', 0), '') AS level,
    regexp_matches(line, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}') AS has_pattern,
    nullif(regexp_extract(line, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}', 0), '') AS pattern_match,
    regexp_matches(line, 'ERROR') AS is_error,
    string_split(rtrim(line, ' '), ' ')[-1] AS last_token
  FROM lines
), records AS (
  SELECT *,
    CASE WHEN regexp_full_match(clock, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN CAST(substr(clock, 1, 2) AS INTEGER) * 3600 + CAST(substr(clock, 4, 2) AS INTEGER) * 60
              + CAST(substr(clock, 7, 2) AS INTEGER) END AS second_of_day,
    CAST(length(last_token) + length(regexp_replace(last_token, '[^\x{10000}-\x{10FFFF}]', '', 'g'))
         AS INTEGER) AS last_token_length
  FROM parsed
), grid AS (
  SELECT *, CAST(greatest(0, ceil((second_of_day - 36300) / 300.0)) AS BIGINT) AS k
  FROM records WHERE is_error AND second_of_day >= 36000
)
"""


def interval_label_sql(k: str) -> str:
    """DuckDB expression for the default-settings label of interval ``k``."""
    end = f"((36300 + 300 * ({k})) % 86400)"
    start = f"(CASE WHEN ({k}) = 0 THEN 36000 ELSE (36300 + 300 * (({k}) - 1) + 1) % 86400 END)"
    return (
        f"printf('%02d:%02d:%02d.000 to %02d:%02d:%02d.000', {start} // 3600, {start} // 60 % 60, "
        f"{start} % 60, {end} // 3600, {end} // 60 % 60, {end} % 60)"
    )


LOG_RECORDS_SQL = RECORDS_SQL + """
SELECT source, "offset", second_of_day, level, pattern_match, last_token_length FROM records
"""

MALFORMED_LINES_SQL = RECORDS_SQL + """
SELECT source, "offset", line,
  CASE WHEN clock = '' THEN 'no_time' WHEN second_of_day IS NULL THEN 'bad_time' ELSE 'no_level' END
    AS reason
FROM records WHERE second_of_day IS NULL OR level IS NULL
"""
