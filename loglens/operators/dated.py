"""The day and time of every log line.

Lines carry a time of day but no date. The day a file covers is in its path, and
its last timed line falls on that day. From there the days are counted back: a
timed line is never more than half a day away from the timed line before it, so
a larger step is a midnight that was passed, forwards or, for a late line,
backwards.

A file is counted in chunks side by side. Each chunk adds up the midnights between
its own lines; one small row per chunk then carries the days, and the last time
seen, along the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators.causes import moment_of
from loglens.operators.cursor import DEFAULT_CHUNK_SPAN, partition_by_chunk
from loglens.operators.records import LINE_KEY
from loglens.plans.incremental import merge_new_rows
from loglens.settings import SECONDS_PER_DAY

FIRST_TIME = "^[0-9]{2}:[0-9]{2}:[0-9]{2}"
PATH_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def midnights(at: Column, before: Column) -> Column:
    """Midnights passed from the time ``before`` to ``at``: 1, 0 or -1."""
    step = at - before
    return F.when(step <= -SECONDS_PER_DAY // 2, 1).when(step > SECONDS_PER_DAY // 2, -1).otherwise(0)


def dated_lines(lines: DataFrame, chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """``(source, offset, event_time, line)``: each line once, with its day and time.

    A line that does not begin with a time has that of the timed line before it
    in its file, NULL if there is none. All lines of a file without a date in its
    path have NULL.
    """
    timed = lines.select(*LINE_KEY, "line", C.clock_seconds(F.regexp_extract("line", FIRST_TIME, 0)).alias("_at"))
    in_chunk = Window.partitionBy("source", "_chunk").orderBy("offset")
    earlier = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    placed = (partition_by_chunk(timed, chunk_span)
              .withColumn("_step", midnights(F.col("_at"), F.last("_at", ignorenulls=True).over(earlier)))
              .withColumn("_seen", F.last("_at", ignorenulls=True).over(in_chunk))
              .withColumn("_days", F.sum("_step").over(in_chunk)))

    place = F.when(F.col("_at").isNotNull(), F.col("offset"))
    chunks = placed.groupBy("source", "_chunk").agg(
        F.min_by("_at", place).alias("_first"), F.max_by("_at", place).alias("_last"), F.sum("_step").alias("_inner"))
    by_chunk = Window.partitionBy("source").orderBy("_chunk")
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    chunks = (chunks.withColumn("_carried", F.last("_last", ignorenulls=True).over(before))
              .withColumn("_entry", midnights(F.col("_first"), F.col("_carried")))
              .withColumn("_before", F.coalesce(F.sum(F.col("_inner") + F.col("_entry")).over(before), F.lit(0)))
              .withColumn("_all", F.sum(F.col("_inner") + F.col("_entry")).over(Window.partitionBy("source"))))

    path_day = F.regexp_extract("source", PATH_DATE, 0).try_cast("date")
    passed = F.col("_before") + F.when(F.col("_seen").isNotNull(), F.col("_entry") + F.col("_days")).otherwise(0)
    day = F.date_sub(path_day, (F.col("_all") - passed).cast("int"))
    return placed.join(chunks, ["source", "_chunk"]).select(
        *LINE_KEY, moment_of(day, F.coalesce("_seen", "_carried")).alias("event_time"), "line")


def load_dated_lines(spark: SparkSession, lines: DataFrame, table_path: str,
                     chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Add the dated lines to the table at ``table_path``, which is partitioned by
    their day, and return the whole table. Lines that it holds are not added
    again."""
    rows = dated_lines(lines, chunk_span).withColumn("event_day", F.to_date("event_time"))
    return merge_new_rows(spark, rows, table_path, LINE_KEY, ["event_day"]).select(*LINE_KEY, "event_time", "line")


DATED_LINES_SQL = """
WITH lines AS (
  SELECT DISTINCT source, "offset", line, regexp_extract(line, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AS clock,
    try_cast(regexp_extract(source, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS path_day
  FROM log_lines
), timed AS (
  SELECT *, epoch(CAST(clock AS TIME)) AS seconds,
    seconds - lag(seconds) OVER (PARTITION BY source ORDER BY "offset") AS step
  FROM lines WHERE clock <> ''
), counted AS (
  SELECT source, "offset", seconds, sum(CASE WHEN step <= -43200 THEN 1 WHEN step > 43200 THEN -1 ELSE 0 END)
    OVER (PARTITION BY source ORDER BY "offset") AS days
  FROM timed
), moments AS (
  SELECT source, "offset", seconds, days - last_value(days) OVER (
    PARTITION BY source ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS days
  FROM counted
)
SELECT l.source, l."offset", l.path_day + to_days(CAST(m.days AS INTEGER)) + to_seconds(m.seconds) AS event_time, l.line
FROM lines l ASOF LEFT JOIN moments m ON l.source = m.source AND l."offset" >= m."offset"
"""
