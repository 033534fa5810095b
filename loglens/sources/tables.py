"""Readers for the Parquet tables the log jobs work on.

``tables_dir`` is a folder holding one ``<name>.parquet`` per table. Only the
columns a job uses are selected, so Parquet reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_LINES = "log_lines"
LOG_FILES = "log_files"
RUN_SETTINGS = "run_settings"
INTERVAL_REPORTS = "interval_reports"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(source, offset, line)``; copies of a line may appear more than once."""
    return read_table(spark, tables_dir, LOG_LINES).select("source", "offset", "line")


def read_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG_FILES)


def read_run_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RUN_SETTINGS)


def read_interval_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, INTERVAL_REPORTS).select("report", "line_no", "text")
