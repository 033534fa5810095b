"""Data-quality reports over log lines: copies, catalog gaps, late lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.cursor import DEFAULT_CHUNK_SPAN, partition_by_chunk
from loglens.operators.records import RECORDS_SQL, time_column
from loglens.settings import DEFAULTS, JobSettings


def duplicate_line_report(lines: DataFrame) -> DataFrame:
    """Per source: rows delivered, distinct offsets, and the surplus rows.

    The distinct count is planned as a partial aggregate on
    ``(source, offset)`` followed by one on ``source``, so a busy file is
    still spread over many tasks.
    """
    per_offset = lines.groupBy("source", "offset").agg(F.count(F.lit(1)).alias("copies"))
    per_source = per_offset.groupBy("source").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_lines")
    )
    return per_source.withColumn("repeated_rows", F.col("rows") - F.col("distinct_lines"))


def unmatched_sources(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Sources with lines but no catalog row (``uncatalogued``, with their
    distinct line count) and catalogued files without lines (``no_lines``)."""
    per_source = lines.select("source", "offset").distinct().groupBy("source").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    catalog = files.select("source").distinct().withColumn("catalogued", F.lit(True))
    joined = per_source.join(catalog, "source", "full_outer")
    return joined.where(F.col("n_lines").isNull() | F.col("catalogued").isNull()).select(
        "source",
        F.when(F.col("catalogued").isNull(), F.lit("uncatalogued"))
        .otherwise(F.lit("no_lines"))
        .alias("kind"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
    )


def out_of_order_lines(lines: DataFrame, cfg: JobSettings = DEFAULTS,
                       chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Timed lines whose time is earlier than the previous timed line's in
    the same file (by offset), with that previous time.

    Each file is cut into offset chunks so no window holds more than one
    chunk: the previous time inside a chunk comes from ``lag``; the first line
    of a chunk takes the last time of the nearest earlier chunk that has a
    timed line, found over the small one-row-per-chunk table.
    """
    timed = lines.select("source", "offset", time_column(cfg).alias("second_of_day")).where(
        F.col("second_of_day").isNotNull()
    )
    chunked = partition_by_chunk(timed, chunk_span).drop("_block")
    in_chunk = Window.partitionBy("source", "_chunk").orderBy("offset")
    with_prev = chunked.withColumn("_prev", F.lag("second_of_day").over(in_chunk))
    last = chunked.groupBy("source", "_chunk").agg(
        F.max_by("second_of_day", "offset").alias("_last")
    )
    by_chunk = Window.partitionBy("source").orderBy("_chunk")
    carry = last.select(
        "source", "_chunk", F.lag("_last").over(by_chunk).alias("_carry")
    )
    joined = with_prev.join(carry, ["source", "_chunk"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return joined.where(F.col("second_of_day") < prev).select(
        "source", "offset", "second_of_day", prev.cast("int").alias("previous_second_of_day")
    )


# DuckDB SQL stating what the operators above compute (see records.RECORDS_SQL).
DUPLICATE_LINE_REPORT_SQL = """
SELECT source, count(*) AS "rows", count(DISTINCT "offset") AS distinct_lines,
  count(*) - count(DISTINCT "offset") AS repeated_rows
FROM log_lines GROUP BY source
"""

UNMATCHED_SOURCES_SQL = """
SELECT source, 'uncatalogued' AS kind, count(DISTINCT "offset") AS n_lines FROM log_lines
WHERE source NOT IN (SELECT source FROM log_files) GROUP BY source
UNION ALL
SELECT source, 'no_lines', 0 FROM log_files WHERE source NOT IN (SELECT source FROM log_lines)
"""

OUT_OF_ORDER_LINES_SQL = RECORDS_SQL + """
SELECT source, "offset", second_of_day, previous_second_of_day FROM (
  SELECT source, "offset", second_of_day,
    lag(second_of_day) OVER (PARTITION BY source ORDER BY "offset") AS previous_second_of_day
  FROM records WHERE second_of_day IS NOT NULL
) WHERE second_of_day < previous_second_of_day
"""
