"""Whether log files arrived whole: bytes that no delivered line covers.

Each line covers a range of its file. Tasks join the touching ranges of the lines
they read, so only a few ranges per file and batch are shuffled where lines are
delivered in order. The ranges are then compared in chunks of the file. How far
earlier chunks reach is carried over one small row per chunk, so no task sees
all ranges of a busy file.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.cursor import DEFAULT_CHUNK_SPAN


def merged_ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges, as ranges in order that do not touch."""
    order = np.argsort(start, kind="stable")
    start, furthest = start[order], np.maximum.accumulate(end[order])
    first = np.flatnonzero(np.concatenate(([True], start[1:] > furthest[:-1])))
    return start[first], furthest[np.append(first[1:], len(start)) - 1]


def covered_ranges(lines: DataFrame) -> DataFrame:
    """``(source, start, end)``: bytes that lines cover, joined within each batch
    that a task reads. Ranges of different batches can overlap."""

    def merge(stream):
        for batch in stream:
            named = batch.column("source").dictionary_encode()
            of = named.indices.to_numpy()
            start, end = batch.column("offset").to_numpy(), batch.column("end").to_numpy()
            order = np.argsort(of, kind="stable")
            cuts = np.flatnonzero(np.diff(of[order])) + 1
            for rows in np.split(order, cuts) if len(order) else ():
                a, b = merged_ranges(start[rows], end[rows])
                source = named.dictionary.take(pa.array(np.full(len(a), of[rows[0]])))
                yield pa.RecordBatch.from_arrays([source, pa.array(a), pa.array(b)], ["source", "start", "end"])

    end = F.col("offset") + F.octet_length("line") + 1  # the newline counts
    return lines.select("source", "offset", end.alias("end")).mapInArrow(merge, "source string, start bigint, end bigint")


def log_file_completeness(lines: DataFrame, files: DataFrame,
                          chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """``(source, file_bytes, missing_bytes, gaps)`` for each file with lines or a
    row in the catalog.

    A file is as long as the catalog says, or as its lines reach if that is
    further. ``gaps`` are the unbroken stretches of it that no line covers.
    Repeated and overlapping lines count once.
    """
    ranges = covered_ranges(lines).withColumn("_chunk", F.floor(F.col("start") / chunk_span))
    before = Window.partitionBy("source", "_chunk").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.withColumn("_reached", F.max("end").over(before))
    chunks = ranges.groupBy("source", "_chunk").agg(F.max("end").alias("_end"))
    earlier = Window.partitionBy("source").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("source", "_chunk", F.max("_end").over(earlier).alias("_carried"))

    gap = F.col("start") - F.greatest("_reached", "_carried", F.lit(0))
    per_file = placed.join(chunks, ["source", "_chunk"]).groupBy("source").agg(
        F.max("end").alias("_end"), F.sum(F.greatest(gap, F.lit(0))).alias("_missing"), F.count_if(gap > 0).alias("_gaps"))
    size = F.coalesce(F.greatest("size_bytes", "_end"), F.lit(0))
    rest = size - F.coalesce("_end", F.lit(0))
    return per_file.join(files.select("source", "size_bytes"), "source", "full_outer").select(
        "source", size.alias("file_bytes"), (F.coalesce("_missing", F.lit(0)) + rest).alias("missing_bytes"),
        (F.coalesce("_gaps", F.lit(0)) + (rest > 0).cast("bigint")).alias("gaps"))


LOG_FILE_COMPLETENESS_SQL = """
WITH ranges AS (
  SELECT DISTINCT source, "offset" AS a, "offset" + strlen(line) + 1 AS b FROM log_lines
), reached AS (
  SELECT source, a, b, coalesce(max(b) OVER (
    PARTITION BY source ORDER BY a ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS upto
  FROM ranges
), per_file AS (
  SELECT source, max(b) AS b, sum(greatest(a - upto, 0)) AS missing, count(*) FILTER (WHERE a > upto) AS gaps
  FROM reached GROUP BY source
), sized AS (
  SELECT source, coalesce(greatest(size_bytes, b), 0) AS file_bytes, coalesce(b, 0) AS b,
    coalesce(missing, 0) AS missing, coalesce(gaps, 0) AS gaps
  FROM per_file FULL JOIN log_files USING (source)
)
SELECT source, file_bytes, CAST(missing + file_bytes - b AS BIGINT) AS missing_bytes,
  gaps + CAST(file_bytes > b AS BIGINT) AS gaps
FROM sized
"""
