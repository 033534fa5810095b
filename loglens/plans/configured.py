"""The five-report run for every stored parameter set.

All sets share one read of the lines. Each different regex runs once a line,
and its result is a column that the sets have in common; sets with equal
parameters are computed once. The lines are shuffled by file and chunk, which
drops copies and serves both the counts per level and the cursors: every chunk
summarises the walks of all sets side by side.

A set that fails validation is written to a quarantine table with the reason
and runs nothing. Each other set gets the report folders of ``log_report``
under an output path of its own.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators.cursor import DEFAULT_CHUNK_SPAN, count_cursor_intervals, partition_by_chunk
from loglens.operators.intervals import label_of
from loglens.operators.records import in_time_range
from loglens.operators.sweep import LineFields, valid_settings, validate_run_settings
from loglens.settings import JobSettings
from loglens.sources.reports import read_interval_counts, write_report
from loglens.storage import materialize

SETS_PER_SCAN = 64  # bounds the columns that one scan derives from a line
WRITERS = 8
ROWS = "setting_id bigint, report string, key string, value bigint"


def _report_values(lines: DataFrame, runs: list[tuple[list[int], JobSettings]], chunk_span: int) -> DataFrame:
    """``(setting_id, report, key, value)`` of job1 to job4. A run is a parameter
    set with the ids of the settings that hold it."""
    fields, levels, cursors, walks = LineFields(), [], {}, {}
    for i, (_, cfg) in enumerate(runs):
        time, has_pattern = fields.time(cfg), fields.has(cfg.pattern_regex)
        levels.append(F.struct(
            F.lit(i).alias("run"), fields.level(cfg).alias("level"),
            (in_time_range(time, cfg) & has_pattern).alias("in_range"),
            F.when(has_pattern, fields.token_length()).alias("length"),
        ))
        name = walks.setdefault((cfg.time_regex, cfg.error_regex), (f"_walk{len(walks)}", fields.has(cfg.error_regex), time))[0]
        cursors.setdefault((name, cfg.first_end, cfg.step_seconds), []).append(i)
    chunked = partition_by_chunk(lines.select("source", "offset", *fields.columns()), chunk_span)

    per_level = (chunked.select(F.inline(F.array(*levels))).where("level IS NOT NULL").groupBy("run", "level")
                 .agg(F.count_if("in_range").alias("job1"), F.count("*").alias("job3"), F.max("length").alias("job4")))
    values = per_level.select("run", F.col("level").alias("key"), F.inline(F.array(
        *(F.struct(F.lit(job).alias("report"), F.col(job).cast("bigint").alias("value")) for job in ("job1", "job3", "job4"))
    ))).where("value IS NOT NULL AND NOT (report = 'job1' AND value = 0)")

    # Inlined, so that no filter on them moves below the shuffle, which would
    # then not be shared and the lines be read twice.
    times = F.struct(*(F.when(is_error, time).alias(name) for name, is_error, time in walks.values()))
    timed = chunked.select("source", "_block", "_chunk", "offset", F.inline(F.array(times)))
    counts = count_cursor_intervals(timed, [(name, runs[of[0]][1]) for (name, *_), of in cursors.items()])
    runs_of = F.array(*(F.array(*map(F.lit, of)) for of in cursors.values()))
    counts = counts.select(F.explode(runs_of[F.col("cursor")]).alias("run"), "k", "n")
    # The first interval has its own start in each set.
    label = reduce(lambda c, i: c.when(F.col("run") == i, label_of("k", runs[i][1])), range(len(runs)), F.when(F.lit(False), ""))
    intervals = counts.groupBy("run", label.alias("key")).agg(F.sum("n").alias("value"))
    settings_of = F.array(*(F.array(*(F.lit(s).cast("bigint") for s in ids)) for ids, _ in runs))
    return values.unionByName(intervals.withColumn("report", F.lit("job2"))).select(
        F.explode(settings_of[F.col("run")]).alias("setting_id"), "report", "key", "value")


def _positioned(rows: DataFrame, *order) -> DataFrame:
    position = F.row_number().over(Window.partitionBy("setting_id", "report").orderBy(*order)).cast("int")
    return rows.select("setting_id", "report", position.alias("position"), "key", "value")


def output_path_of(output_root: str, setting_id: int) -> str:
    return f"{output_root.rstrip('/')}/setting-{setting_id}"


def _write_folders(rows: DataFrame, output_root: str, ids: list[int], reports: tuple[str, ...]) -> None:
    """One small file for each setting and report, several written at a time."""

    def write(setting_id: int, report: str) -> None:
        part = rows.where((F.col("setting_id") == setting_id) & (F.col("report") == report))
        write_report(part, f"{output_path_of(output_root, setting_id)}/{report}", "key", "value", ["position"])

    with ThreadPoolExecutor(WRITERS) as pool:
        for done in [pool.submit(write, i, report) for i in ids for report in reports]:
            done.result()


def rank_saved_reports(spark: SparkSession, paths: dict[int, str]) -> DataFrame:
    """Rank the interval reports saved at ``paths``, a path for each setting:
    by count, highest first, ties by label."""
    saved = [read_interval_counts(spark, path).select(
        F.lit(i).cast("bigint").alias("setting_id"), F.lit("job2Part2").alias("report"),
        F.col("interval_label").alias("key"), F.col("n").alias("value")) for i, path in paths.items()]
    rows = reduce(DataFrame.unionByName, saved, spark.createDataFrame([], ROWS))
    return _positioned(rows, F.desc("value"), "key")


def configured_log_report(lines: DataFrame, settings: DataFrame, output_root: str,
                          chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Run the five reports once for each valid row of ``settings``.

    Writes ``setting-<id>/<report>`` folders and the ``quarantine`` table below
    ``output_root``, which must not hold them yet. Returns ``(setting_id, report,
    position, key, value)``, the lines of all report files.
    """
    spark = lines.sparkSession
    invalid = validate_run_settings(settings).where("NOT valid").select("setting_id", "reason")
    settings.join(invalid, "setting_id").write.parquet(f"{output_root.rstrip('/')}/quarantine")

    runs: dict[JobSettings, list[int]] = {}
    for setting_id, cfg in valid_settings(settings):
        runs.setdefault(cfg, []).append(setting_id)
    groups = [(ids, cfg) for cfg, ids in runs.items()]
    values = [_report_values(lines, groups[i:i + SETS_PER_SCAN], chunk_span) for i in range(0, len(groups), SETS_PER_SCAN)]
    rows = materialize(spark, _positioned(reduce(DataFrame.unionByName, values, spark.createDataFrame([], ROWS)), "key"), "report-rows")

    ids = sorted(i for of, _ in groups for i in of)
    _write_folders(rows, output_root, ids, ("job1", "job2", "job3", "job4"))
    ranked = rank_saved_reports(spark, {i: f"{output_path_of(output_root, i)}/job2" for i in ids})
    ranked = materialize(spark, ranked, "ranked-rows")
    _write_folders(ranked, output_root, ids, ("job2Part2",))
    return rows.unionByName(ranked)
