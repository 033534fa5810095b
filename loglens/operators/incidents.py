"""Incident views of error lines: recurring messages and bursts of errors.

* ``error_message_templates`` groups error lines by the shape of their
  message: every token holding a digit (ids, counts, addresses, timings) is
  masked as ``<*>``, so ``timeout after 6053 ms`` and ``timeout after 12 ms``
  share one template.
* ``error_bursts`` finds, per file, runs of consecutive grid intervals that
  each hold at least ``min_errors`` error lines: outages rather than single
  busy intervals.

* ``multiline_log_entries`` joins stack traces to the entries they belong to.

The first two aggregate before any ordering work: templates in a partial-then-final
aggregate, bursts over the per-file, per-interval counts (at most one row per
interval of a day for each file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators.cursor import DEFAULT_CHUNK_SPAN, partition_by_chunk
from loglens.operators.intervals import grid_keys, label_of
from loglens.operators.records import (
    LINE_KEY,
    RECORDS_SQL,
    interval_label_sql,
    level_column,
    one_row_per_line,
    time_column,
)
from loglens.settings import DEFAULTS, JobSettings

VARIABLE_TOKEN = "\\S*[0-9]\\S*"
MESSAGE_SEPARATOR = " - "
NOT_BLANK = "[^ \t\r]"
CONTINUATION = "^([ \t]|Caused by:)"


def message_template(line) -> F.Column:
    """The text after the first ``' - '`` (the whole line if none), trailing
    spaces cut, with every token holding a digit replaced by ``<*>``."""
    line = F.col(line) if isinstance(line, str) else line
    at = F.instr(line, MESSAGE_SEPARATOR)
    message = F.when(at > 0, F.substr(line, at + F.lit(len(MESSAGE_SEPARATOR)))).otherwise(line)
    return F.regexp_replace(F.rtrim(message), VARIABLE_TOKEN, "<*>")


def error_message_templates(lines: DataFrame, cfg: JobSettings = DEFAULTS) -> DataFrame:
    """``(template, n, n_sources)``: error lines and files per message template."""
    errors = lines.where(C.contains_match("line", cfg.error_regex)).select(
        *LINE_KEY, message_template("line").alias("template")
    )
    keyed = one_row_per_line(errors)
    return keyed.groupBy("template").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("source").alias("n_sources")
    )


def error_bursts(lines: DataFrame, cfg: JobSettings = DEFAULTS, min_errors: int = 3) -> DataFrame:
    """Per source, maximal runs of consecutive grid intervals with at least
    ``min_errors`` error lines each: ``(source, first_interval, last_interval,
    n_intervals, n_errors)``."""
    per_k = grid_keys(lines, cfg).groupBy("source", "k").agg(F.count(F.lit(1)).alias("n"))
    busy = per_k.where(F.col("n") >= min_errors)
    run = F.col("k") - F.row_number().over(Window.partitionBy("source").orderBy("k"))
    islands = busy.withColumn("run", run).groupBy("source", "run").agg(
        F.min("k").alias("first_k"), F.max("k").alias("last_k"),
        F.count(F.lit(1)).alias("n_intervals"), F.sum("n").alias("n_errors"),
    )
    return islands.select(
        "source",
        label_of("first_k", cfg).alias("first_interval"),
        label_of("last_k", cfg).alias("last_interval"),
        "n_intervals",
        "n_errors",
    )


def multiline_log_entries(lines: DataFrame, cfg: JobSettings = DEFAULTS,
                          chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """``(source, offset, second_of_day, level, n_lines, entry)``: a line and
    the stack trace or other continuation lines after it as one record.

    Blank lines are left out. A file's first line begins an entry whatever it
    looks like. Files are worked on in chunks of offsets; a chunk that begins
    with continuation lines takes their entry from the chunks before it.
    """
    begins = ~F.col("line").rlike(CONTINUATION)
    chunks = partition_by_chunk(lines.where(F.col("line").rlike(NOT_BLANK)).select(
        *LINE_KEY, "line", F.when(begins, F.col("offset")).alias("start")), chunk_span)
    file = Window.partitionBy("source")
    earlier = file.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunks.groupBy("source", "_chunk").agg(
        F.max("start").alias("last"), F.min("offset").alias("first")
    ).select("source", "_chunk", F.coalesce(F.max("last").over(earlier), F.min("first").over(file)).alias("open"))
    so_far = F.max("start").over(Window.partitionBy("source", "_chunk").orderBy("offset"))
    placed = chunks.withColumn("start", so_far).join(before, ["source", "_chunk"])
    entries = placed.groupBy("source", F.coalesce("start", "open").alias("offset")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("offset").alias("at"), "line"))).alias("parts")
    ).withColumn("head", F.col("parts")[0]["line"])
    return entries.select(
        *LINE_KEY, time_column(cfg, "head").alias("second_of_day"), level_column(cfg, "head").alias("level"),
        F.size("parts").cast("bigint").alias("n_lines"), F.array_join("parts.line", "\n").alias("entry"),
    )


# DuckDB SQL stating what the operators above compute (see records.RECORDS_SQL).
ERROR_MESSAGE_TEMPLATES_SQL = RECORDS_SQL + r"""
SELECT template, count(*) AS n, count(DISTINCT source) AS n_sources FROM (
  SELECT source, "offset",
    regexp_replace(rtrim(CASE WHEN instr(line, ' - ') > 0 THEN substr(line, instr(line, ' - ') + 3)
                              ELSE line END, ' '),
                   '\S*[0-9]\S*', '<*>', 'g') AS template
  FROM records WHERE is_error
) GROUP BY template
"""

ERROR_BURSTS_SQL = RECORDS_SQL + f""",
per_k AS (SELECT source, k, count(*) AS n FROM grid GROUP BY source, k HAVING count(*) >= 3),
islands AS (
  SELECT source, k, n, k - row_number() OVER (PARTITION BY source ORDER BY k) AS run FROM per_k
)
SELECT source, {interval_label_sql('min(k)')} AS first_interval,
  {interval_label_sql('max(k)')} AS last_interval,
  count(*) AS n_intervals, sum(n) AS n_errors
FROM islands GROUP BY source, run
"""

MULTILINE_LOG_ENTRIES_SQL = RECORDS_SQL + r""", marked AS (
  SELECT *, lag("offset") OVER (PARTITION BY source ORDER BY "offset") IS NULL
    OR NOT regexp_matches(line, '^([ \t]|Caused by:)') AS begins
  FROM records WHERE regexp_matches(line, '[^ \t\r]')
), numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY source ORDER BY "offset") AS number FROM marked
)
SELECT source, min("offset") AS "offset", first(second_of_day ORDER BY "offset") AS second_of_day,
  first(level ORDER BY "offset") AS level, count(*) AS n_lines,
  string_agg(line, chr(10) ORDER BY "offset") AS entry
FROM numbered GROUP BY source, number
"""
