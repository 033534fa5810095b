"""Runnable log jobs over a folder of Parquet tables.

Every function here takes ``(spark, tables_dir)``, reads the tables it needs
(``log_lines``, ``log_files``, ``run_settings``, ``interval_reports``), runs
the operators with the default parameters and returns the result DataFrame.
Jobs whose output is a report or a quarantine table also write it, below a
fresh folder of the checkpoint root (see ``loglens.storage``), and return
what they wrote, read back: the result is computed once, by the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import (
    catalog,
    causes,
    completeness,
    dated,
    incidents,
    intervals,
    levels,
    quality,
    records,
    saved_reports,
    sweep,
)
from loglens.plans import configured, incremental
from loglens.sources import reports as report_io
from loglens.sources import tables
from loglens.settings import DEFAULTS
from loglens.storage import fresh_dir, materialize


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_log_lines(spark, tables_dir)


def _written_report(spark: SparkSession, df: DataFrame, folder: str, key: str, value: str,
                    order, value_type: str = "bigint") -> DataFrame:
    """Write a small result as report ``folder`` and return it, read back
    from the report file: the result is computed once, by the write."""
    out = f"{fresh_dir(spark, 'report')}/{folder}"
    report_io.write_report(df, out, key, value, order)
    return report_io.read_report(spark, out, key, value, value_type)


# Job 1 to Job 4 and the ranking, with their report folders.

def pattern_counts_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = levels.pattern_counts_in_range(_lines(spark, tables_dir))
    return _written_report(spark, df, "job1", "level", "n", ["level"])


def level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = levels.level_counts(_lines(spark, tables_dir))
    return _written_report(spark, df, "job3", "level", "n", ["level"])


def max_token_length_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = levels.max_token_length_by_level(_lines(spark, tables_dir))
    return _written_report(spark, df, "job4", "level", "max_length", ["level"], "int")


def error_counts_by_interval_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = intervals.error_counts_by_interval(_lines(spark, tables_dir), mode="grid")
    return _written_report(spark, df, "job2", "interval_label", "n", ["interval_label"])


def error_counts_by_interval_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = intervals.error_counts_by_interval(_lines(spark, tables_dir), mode="cursor")
    return _written_report(spark, df, "job2", "interval_label", "n", ["interval_label"])


def _ranked_report(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """Write the job2Part2 report and return its rows with their positions."""
    ranked = intervals.rank_intervals(counts)
    written = _written_report(spark, ranked, "job2Part2", "interval_label", "n", ["position"])
    return intervals.rank_intervals(written)


def ranked_error_intervals_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = intervals.error_counts_by_interval(_lines(spark, tables_dir), mode="grid")
    return _ranked_report(spark, counts)


def ranked_error_intervals_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = intervals.error_counts_by_interval(_lines(spark, tables_dir), mode="cursor")
    return _ranked_report(spark, counts)


def rank_written_interval_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the grid job2 report as text, read it back as the ranking step
    does (two fixed columns, failing on a bad line) and rank it."""
    counts = intervals.error_counts_by_interval(_lines(spark, tables_dir), mode="grid")
    root = fresh_dir(spark, "report")
    report_io.write_report(counts, f"{root}/job2", "interval_label", "n", ["interval_label"])
    read_back = report_io.read_interval_counts(spark, f"{root}/job2")
    ranked = intervals.rank_intervals(read_back)
    report_io.write_report(ranked, f"{root}/job2Part2", "interval_label", "n", ["position"])
    return intervals.rank_intervals(
        report_io.read_report(spark, f"{root}/job2Part2", "interval_label", "n")
    )


def intervals_latest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = intervals.error_counts_by_interval(_lines(spark, tables_dir), mode="grid")
    return intervals.intervals_latest_first(counts)


# Variants of the four jobs.

def pattern_counts_in_range_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.pattern_counts_in_range_by_source(_lines(spark, tables_dir))


def level_counts_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.level_counts_by_source(_lines(spark, tables_dir))


def level_counts_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.level_counts_by_hour(_lines(spark, tables_dir))


def level_counts_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.level_counts_in_range(_lines(spark, tables_dir))


def level_counts_with_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.level_counts_with_total(_lines(spark, tables_dir))


def pattern_counts_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.pattern_counts_by_level(_lines(spark, tables_dir))


def pattern_match_share_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.pattern_match_share_by_level(_lines(spark, tables_dir))


def max_match_length_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.max_match_length_by_level(_lines(spark, tables_dir))


def longest_token_lines_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.longest_token_lines_by_level(_lines(spark, tables_dir))


def error_count_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.error_count_in_range(_lines(spark, tables_dir))


def approx_token_length_quantiles_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.approx_token_length_quantiles_by_level(_lines(spark, tables_dir))


def approx_distinct_matches_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.approx_distinct_matches_by_level(_lines(spark, tables_dir))


def pattern_lines_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels.pattern_lines_in_range(_lines(spark, tables_dir))


def error_counts_by_interval_by_source_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.error_counts_by_interval_by_source(_lines(spark, tables_dir))


def error_share_by_interval_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.error_share_by_interval(_lines(spark, tables_dir))


def pattern_error_counts_by_interval_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.error_counts_by_interval(
        _lines(spark, tables_dir), mode="grid", require_pattern=True
    )


def pattern_error_counts_by_interval_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.error_counts_by_interval(
        _lines(spark, tables_dir), mode="cursor", require_pattern=True
    )


def error_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.error_lines(_lines(spark, tables_dir))


def grid_interval_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.grid_interval_assignment(_lines(spark, tables_dir))


def cursor_interval_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.cursor_interval_assignment(_lines(spark, tables_dir))


def cursor_grid_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.cursor_grid_mismatch(_lines(spark, tables_dir))


def error_message_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.error_message_templates(_lines(spark, tables_dir))


def error_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.error_bursts(_lines(spark, tables_dir))


def multiline_log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.multiline_log_entries(_lines(spark, tables_dir))


# Strict runs: fail on the first line lacking a needed field.

def strict_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job 3 that fails on the first line without a level. The failure
    happens inside the report write, so no report file is committed."""
    df = levels.level_counts(_lines(spark, tables_dir), DEFAULTS.strict())
    return _written_report(spark, df, "job3", "level", "n", ["level"])


def strict_error_counts_by_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid Job 2 that fails on the first line, error or not, without a valid
    time; as above, nothing is written when it fails."""
    df = intervals.error_counts_by_interval(_lines(spark, tables_dir), DEFAULTS.strict(), "grid")
    return _written_report(spark, df, "job2", "interval_label", "n", ["interval_label"])


# Records, quarantine and data quality.

def log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records table, merged into a table folder on ``(source, offset)``
    so loading the same lines again adds no rows."""
    recs = records.log_records(_lines(spark, tables_dir))
    return incremental.merge_new_rows(spark, recs, fresh_dir(spark, "records"), ["source", "offset"])


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    bad = records.find_malformed_lines(_lines(spark, tables_dir))
    return materialize(spark, bad, "quarantine")


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_line_report(_lines(spark, tables_dir))


def unmatched_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmatched_sources(
        _lines(spark, tables_dir), tables.read_log_files(spark, tables_dir)
    )


def out_of_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.out_of_order_lines(_lines(spark, tables_dir))


def dated_log_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dated.load_dated_lines(spark, _lines(spark, tables_dir), fresh_dir(spark, "dated-lines"))


# The file catalog.

def level_counts_by_service_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.level_counts_by_service_day(
        _lines(spark, tables_dir), tables.read_log_files(spark, tables_dir)
    )


def daily_error_counts_by_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.daily_error_counts_by_interval(
        _lines(spark, tables_dir), tables.read_log_files(spark, tables_dir)
    )


def services_failing_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.services_failing_together(
        _lines(spark, tables_dir), tables.read_log_files(spark, tables_dir)
    )


def late_files_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.late_files_by_day(
        _lines(spark, tables_dir), tables.read_log_files(spark, tables_dir)
    )


def log_file_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completeness.log_file_completeness(
        _lines(spark, tables_dir), tables.read_log_files(spark, tables_dir)
    )


def preceding_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return causes.preceding_errors(
        _lines(spark, tables_dir), tables.read_log_files(spark, tables_dir)
    )


def request_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return causes.request_traces(
        _lines(spark, tables_dir), tables.read_log_files(spark, tables_dir)
    )


# Saved interval reports.

def parse_interval_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.read_interval_reports(spark, tables_dir)
    saved_reports.quarantined_report_lines(raw).write.parquet(fresh_dir(spark, "quarantine"))
    return saved_reports.parse_interval_reports(raw)


def merge_interval_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved_reports.merge_interval_reports(tables.read_interval_reports(spark, tables_dir))


def rank_saved_interval_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.read_interval_reports(spark, tables_dir)
    root = fresh_dir(spark, "ranked-reports")
    saved_reports.quarantined_report_lines(raw).write.parquet(f"{root}/quarantine")
    ranked = materialize(spark, saved_reports.rank_saved_interval_reports(raw), "result")
    saved_reports.write_ranked_reports(ranked, f"{root}/ranked")
    return ranked


# Parameter sets.

def validate_run_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    settings = tables.read_run_settings(spark, tables_dir)
    checked = sweep.validate_run_settings(settings)
    invalid = settings.join(checked.where(~F.col("valid")), "setting_id")
    invalid.write.parquet(fresh_dir(spark, "quarantine"))
    return checked


def _sets(spark: SparkSession, tables_dir: str):
    return sweep.valid_settings(tables.read_run_settings(spark, tables_dir))


def settings_sweep_pattern_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sweep.sweep_pattern_counts(_lines(spark, tables_dir), _sets(spark, tables_dir))


def settings_sweep_error_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sweep.sweep_error_intervals(_lines(spark, tables_dir), _sets(spark, tables_dir))


def settings_sweep_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sweep.sweep_level_counts(_lines(spark, tables_dir), _sets(spark, tables_dir))


def settings_sweep_max_token_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sweep.sweep_max_token_length(_lines(spark, tables_dir), _sets(spark, tables_dir))


def configured_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return configured.configured_log_report(
        _lines(spark, tables_dir), tables.read_run_settings(spark, tables_dir), fresh_dir(spark, "configured"))


# Incremental runs as files land.

def merge_daily_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.merge_daily_level_counts(
        spark,
        _lines(spark, tables_dir),
        tables.read_log_files(spark, tables_dir),
        fresh_dir(spark, "daily-level-counts"),
    )


def incremental_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "incremental-report")
    return incremental.incremental_log_report(
        spark,
        _lines(spark, tables_dir),
        tables.read_log_files(spark, tables_dir),
        f"{root}/state",
        f"{root}/reports",
    )


def service_duration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.service_duration_report(
        spark, _lines(spark, tables_dir), tables.read_log_files(spark, tables_dir), fresh_dir(spark, "durations"))
