"""Saved error-interval reports: parse, quarantine, merge and rank.

A report line reads ``HH:mm:ss.SSS to HH:mm:ss.SSS,<count>``. It is valid when
the text after its last comma is an optional sign and 1 to 18 digits with
nothing else, and the line holds an interval label; the label is the leftmost
one. Java's ``$`` also matches before a final carriage return, so the count
test anchors with ``\\z``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.settings import INTERVAL_LABEL_REGEX

COUNT_REGEX = "^[+-]?[0-9]{1,18}\\z"


def _classified(reports: DataFrame) -> DataFrame:
    text = F.col("text")
    count_text = F.substring_index(text, ",", -1)
    count_ok = text.contains(",") & count_text.rlike(COUNT_REGEX)
    label = F.regexp_substr(text, F.lit(INTERVAL_LABEL_REGEX))
    return reports.select(
        "report",
        "line_no",
        "text",
        label.alias("interval_label"),
        F.when(count_ok, count_text.cast("bigint")).alias("n"),
        F.when(~count_ok, F.lit("bad_count"))
        .when(label.isNull(), F.lit("no_label"))
        .alias("reason"),
    )


def parse_interval_reports(reports: DataFrame) -> DataFrame:
    """``(report, line_no, interval_label, n)`` for every valid line."""
    return _classified(reports).where(F.col("reason").isNull()).select(
        "report", "line_no", "interval_label", "n"
    )


def quarantined_report_lines(reports: DataFrame) -> DataFrame:
    """``(report, line_no, text, reason)`` for every invalid line."""
    return _classified(reports).where(F.col("reason").isNotNull()).select(
        "report", "line_no", "text", "reason"
    )


def merge_interval_reports(reports: DataFrame) -> DataFrame:
    """Per label: how many reports hold it and the sum of their counts,
    including labels repeated within one report."""
    parsed = parse_interval_reports(reports)
    return parsed.groupBy("interval_label").agg(
        F.count_distinct("report").alias("n_reports"), F.sum("n").alias("n")
    )


def rank_saved_interval_reports(reports: DataFrame) -> DataFrame:
    """Each valid line ranked within its report by count descending, then
    label, then line number. A report is one saved file of interval counts,
    so each window holds one file's lines."""
    parsed = parse_interval_reports(reports)
    w = Window.partitionBy("report").orderBy(
        F.col("n").desc(), F.col("interval_label"), F.col("line_no")
    )
    return parsed.select(
        "report", "line_no", F.row_number().over(w).cast("int").alias("position"),
        "interval_label", "n",
    )


def write_ranked_reports(ranked: DataFrame, path: str) -> None:
    """One headerless ``label,n`` file per report, in position order, below
    ``path/report=<report>``."""
    text = F.concat_ws(",", F.col("interval_label"), F.col("n").cast("string"))
    rows = ranked.select(text.alias("value"), "report", "position")
    rows.repartition("report").sortWithinPartitions("report", "position").drop(
        "position"
    ).write.partitionBy("report").text(path)


# DuckDB SQL stating what the operators above compute, over an
# ``interval_reports`` view. ``\z`` is RE2's end of text as well.
_PARSED_REPORTS_SQL = r"""
WITH classified AS (
  SELECT report, line_no, text,
    nullif(regexp_extract(text, '[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3} to [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}', 0), '')
      AS interval_label,
    CASE WHEN contains(text, ',')
         AND regexp_matches(string_split(text, ',')[-1], '^[+-]?[0-9]{1,18}\z')
         THEN CAST(string_split(text, ',')[-1] AS BIGINT) END AS n
  FROM interval_reports
), parsed AS (
  SELECT report, line_no, interval_label, n FROM classified
  WHERE n IS NOT NULL AND interval_label IS NOT NULL
)
"""

PARSE_INTERVAL_REPORTS_SQL = _PARSED_REPORTS_SQL + """
SELECT report, line_no, interval_label, n FROM parsed
"""

MERGE_INTERVAL_REPORTS_SQL = _PARSED_REPORTS_SQL + """
SELECT interval_label, count(DISTINCT report) AS n_reports, sum(n) AS n FROM parsed
GROUP BY interval_label
"""

RANK_SAVED_INTERVAL_REPORTS_SQL = _PARSED_REPORTS_SQL + """
SELECT report, line_no,
  CAST(row_number() OVER (PARTITION BY report ORDER BY n DESC, interval_label, line_no) AS INTEGER)
    AS position,
  interval_label, n
FROM parsed
"""
