"""Incremental runs: take in log files as they land, restartably.

Each run takes the files that no earlier run has finished. They form batches by
the day they landed (``log_files.landed_at``), oldest first; files missing from
the catalog come last. The new files' lines are read once and aggregated by
batch; the small aggregates are then merged into the state, batch by batch.
Copies of a line share its file, so dropping copies inside a batch is enough. A
file counts as complete when it lands: lines added to a finished file are not
read.

The state is kept as logged versions (see ``loglens.storage.write_version``),
one for each finished batch, each with the list of files it added. The log row
commits both, so a run that stops anywhere goes on with the files that are not
yet in a version. Nothing is overwritten or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.records import LINE_KEY, derive, level_column, one_row_per_line
from loglens.plans.report import report_aggregates, rows_from_aggregates, write_report_folders
from loglens.settings import DEFAULTS, JobSettings
from loglens.storage import join_counted, materialize, read_parquet_or_none, version_log, write_version

UNCATALOGUED_BATCH = 1 << 40


def merge_new_rows(spark: SparkSession, rows: DataFrame, table_path: str,
                   key: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """Append to the Parquet table at ``table_path`` the rows whose ``key`` it
    does not hold yet, and return the whole table. Loading the same rows
    again adds nothing."""
    current = read_parquet_or_none(spark, table_path)
    new = rows if current is None else rows.join(current.select(*key), key, "left_anti")
    new.write.partitionBy(*partition_by or []).mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def landing_batches(files: DataFrame) -> DataFrame:
    """``(source, batch)``: a file's batch is the day it landed, as days since
    1970-01-01, so batches run in landing order."""
    return files.select(
        "source", F.datediff(F.to_date("landed_at"), F.lit("1970-01-01").cast("date")).alias("batch")
    )


def committed(spark: SparkSession, state_dir: str) -> list:
    """The log rows ``(version, path, files)`` of finished batches, in order."""
    log = version_log(spark, f"{state_dir}/state")
    return [] if log is None else log.orderBy("version").collect()


def run_batches(spark: SparkSession, lines: DataFrame, files: DataFrame, state_dir: str,
                aggregate: Callable[[DataFrame], DataFrame],
                merge: Callable[[DataFrame], DataFrame],
                after_batch: Callable[[], None] = lambda: None) -> DataFrame:
    """Merge the lines of all new files into the state and return it.

    ``aggregate`` turns lines with a ``batch`` column into a small table that
    still has it; ``merge`` adds up rows of such tables without the column.
    ``after_batch`` is called when a batch is in the state.
    """
    versions = committed(spark, state_dir)
    sources = lines.select("source").distinct().join(landing_batches(files), "source", "left")
    new = sources.select("source", F.coalesce("batch", F.lit(UNCATALOGUED_BATCH)).alias("batch"))
    if versions:
        new = new.join(spark.read.parquet(*(v["files"] for v in versions)), "source", "left_anti")
    new = materialize(spark, new, "new-files")
    sums = materialize(spark, aggregate(join_counted(lines, new, ["source"])), "batch-aggregates")
    state = spark.read.parquet(versions[-1]["path"]) if versions else None
    number = versions[-1]["version"] + 1 if versions else 0
    for batch in sorted(r["batch"] for r in new.select("batch").distinct().collect()):
        part = sums.where(F.col("batch") == batch).drop("batch")
        added = f"{state_dir}/files/{uuid.uuid4().hex}"
        new.where(F.col("batch") == batch).select("source").write.parquet(added)
        merged = merge(part if state is None else state.unionByName(part))
        state = spark.read.parquet(write_version(spark, merged, f"{state_dir}/state", number, files=added))
        number += 1
        after_batch()
    return merge(sums.drop("batch")) if state is None else state


def merge_daily_level_counts(spark: SparkSession, lines: DataFrame, files: DataFrame,
                             state_dir: str, cfg: JobSettings = DEFAULTS) -> DataFrame:
    """Per catalog day and level, lines counted as files land; each batch's
    counts are upserted into the running table, so a late file corrects its
    earlier day. Lines of uncatalogued files never land."""
    catalogued = files.select("source", "log_date")

    def aggregate(tagged: DataFrame) -> DataFrame:
        keyed = one_row_per_line(tagged.select(*LINE_KEY, "batch", level_column(cfg).alias("level")))
        per_source = keyed.where(F.col("level").isNotNull()).groupBy("source", "batch", "level").agg(
            F.count(F.lit(1)).alias("n")
        )
        return per_source.join(catalogued, "source").groupBy("batch", "log_date", "level").agg(
            F.sum("n").alias("n")
        )

    def merge(counts: DataFrame) -> DataFrame:
        return counts.groupBy("log_date", "level").agg(F.sum("n").alias("n"))

    landed = join_counted(lines, files.select("source"), ["source"], "left_semi")
    return run_batches(spark, landed, files, state_dir, aggregate, merge)


def incremental_log_report(spark: SparkSession, lines: DataFrame, files: DataFrame,
                           state_dir: str, output_path: str,
                           cfg: JobSettings = DEFAULTS) -> DataFrame:
    """The five reports with grid intervals, kept up to date batch by batch.

    The state is the two report aggregates: per level (Job 1 and Job 3 counts,
    Job 4 maximum) and per interval index. Every batch gets its own five report
    folders below ``output_path/batch-<n>-<id>``; the newest set is current. A
    table in ``state_dir`` lists the sets written, so a run that stopped before
    one was complete writes it again. Returns the final report rows
    ``(report, position, key, value)``.
    """

    def merge(sums: DataFrame) -> DataFrame:
        return sums.groupBy("part", "level", "k").agg(
            F.sum("n1").alias("n1"), F.sum("n3").alias("n3"),
            F.max("n4").alias("n4"), F.sum("n").alias("n"),
        )

    def aggregate(tagged: DataFrame) -> DataFrame:
        return report_aggregates(tagged, cfg, "grid", key=(*LINE_KEY, "batch"), by=("batch",))

    def publish() -> None:
        written = read_parquet_or_none(spark, f"{state_dir}/published")
        seen = set() if written is None else {r["version"] for r in written.collect()}
        for version in committed(spark, state_dir):
            if version["version"] not in seen:
                folder = f"{output_path.rstrip('/')}/batch-{version['version']:012d}-{uuid.uuid4().hex}"
                write_report_folders(rows_from_aggregates(spark.read.parquet(version["path"]), cfg), folder)
                spark.createDataFrame([(version["version"], folder)], "version BIGINT, path STRING").write.mode(
                    "append").parquet(f"{state_dir}/published")

    publish()  # what a stopped run left out
    return rows_from_aggregates(run_batches(spark, lines, files, state_dir, aggregate, merge, publish), cfg)


DURATION_REGEX = "(^|[^0-9A-Za-z.])([0-9]{1,9}) ms($|[^0-9A-Za-z])"
SKETCH_SIZE = 1000  # ranks are off by less than half a percent


def service_duration_report(spark: SparkSession, lines: DataFrame, files: DataFrame,
                            state_dir: str) -> DataFrame:
    """How long operations take: ``(service, period, n, p50, p95, p99)``.

    A line states a duration where a whole number is followed by ``ms``; the first
    one counts. Each counts for the day of its file (``unknown`` without one)
    and for ``all``. Lines of files missing from the catalog are left out.

    The state holds a mergeable quantile sketch for each service and period,
    so a batch is added without reading earlier files, and the state stays
    small however many lines it stands for.
    """
    by_file = files.select("source", "service", F.coalesce(F.col("log_date").cast("string"), F.lit("unknown")).alias("day"))

    def aggregate(tagged: DataFrame) -> DataFrame:
        stated = derive(tagged.where(F.col("line").contains(" ms")), *LINE_KEY, "batch",
                        ms=F.regexp_extract("line", DURATION_REGEX, 2).try_cast("bigint"))
        per_file = one_row_per_line(stated.where("ms IS NOT NULL")).groupBy("source", "batch").agg(
            F.count("*").alias("n"), F.kll_sketch_agg_bigint("ms", SKETCH_SIZE).alias("sketch"))
        periods = per_file.join(by_file, "source").withColumn("period", F.explode(F.array("day", F.lit("all"))))
        return periods.groupBy("batch", "service", "period").agg(*sums)

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy("service", "period").agg(*sums)

    sums = F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")
    landed = join_counted(lines, files.select("source"), ["source"], "left_semi")
    state = run_batches(spark, landed, files, state_dir, aggregate, merge)
    return state.select("service", "period", "n", *(
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q / 100)).alias(f"p{q}") for q in (50, 95, 99)))
