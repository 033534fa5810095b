"""The log jobs as Structured Streaming queries over a landing folder.

New Parquet files of ``(source, offset, line)`` rows land in a folder; each
query picks them up, a bounded number of files per micro-batch, and keeps an
output table current. All queries keep their progress in a checkpoint
folder, so a stopped query resumes where it left off without losing or
repeating rows.

Copies of a line may land in different files and any time later. The queries
that count keep the byte ranges of each file that have arrived
(``first_deliveries``). Ranges that touch are joined, so this state grows with
the gaps in the files, not with their lines. (Job 4's maximum needs no
de-duplication at all.) Counts are small (one row per level or interval), so
each batch adds its own to the last version of the output table and writes the
sum as a new logged version (``write_version``); a replayed batch adds an equal
version, and nothing is overwritten.

``run_until_caught_up`` drives a query with ``availableNow``: it processes
everything that has landed and stops.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loglens.functions import columns as C
from loglens.operators.completeness import merged_ranges
from loglens.operators.cursor import DEFAULT_CHUNK_SPAN, assign_cursor_intervals
from loglens.operators.intervals import label_of
from loglens.operators.records import (
    LINE_KEY,
    in_time_range,
    level_column,
    malformed_reason,
    time_column,
)
from loglens.settings import DEFAULTS, JobSettings
from loglens.storage import (
    ensure_checkpoint_dir,
    read_latest,
    read_parquet_or_none,
    version_log,
    write_version,
)

LOG_LINE_SCHEMA = "source STRING, offset BIGINT, line STRING"
CURSOR_BUCKETS = 64
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
IN_MEMORY_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


def use_disk_state(spark: SparkSession) -> None:
    """Keep de-duplication state in Spark's RocksDB state store (on local
    disk, checkpointed incrementally) unless the session chose a provider.
    Copies can arrive any time later, so that state grows with the lines a
    query uses and should not live on the JVM heap."""
    if spark.conf.get(STATE_STORE_KEY, IN_MEMORY_PROVIDER) == IN_MEMORY_PROVIDER:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)


def read_landing(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of log lines from the Parquet files landing in ``landing_dir``."""
    return (
        spark.readStream.schema(LOG_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _new_version(table_root: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch_id: int) -> None:
        write_version(batch.sparkSession, batch, table_root, epoch_id)

    return write


def _complete_to_table(result: DataFrame, checkpoint_dir: str, output_dir: str) -> StreamingQuery:
    return (
        result.writeStream.outputMode("complete")
        .foreachBatch(_new_version(output_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def first_deliveries(lines: DataFrame, wanted: Column, chunk_span: int = DEFAULT_CHUNK_SPAN,
                     **fields: Column) -> DataFrame:
    """``(source, offset, *fields)`` of the ``wanted`` lines of a stream, each once.

    All lines pass through, so that the ranges they cover join up. The state of
    a stretch of ``chunk_span`` bytes of a file is the list of its ranges that
    have arrived: one range once all its lines have. Lines of a file do not
    overlap, so a line that begins in such a range has been delivered before.
    """
    end = F.col("offset") + F.octet_length("line") + 1
    named = lines.select(
        *LINE_KEY, F.floor(F.col("offset") / chunk_span).alias("_chunk"), end.alias("_end"),
        F.coalesce(wanted, F.lit(False)).alias("_wanted"), *(value.alias(name) for name, value in fields.items()))
    output = named.select(*LINE_KEY, *fields).schema
    kept = output.names

    def pick(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(side, np.int64) for side in (state.get if state.exists else ([], [])))
        for rows in batches:
            rows = rows.drop_duplicates("offset")
            offset = rows["offset"].to_numpy(np.int64)
            at = np.searchsorted(starts, offset, "right") - 1
            new = (at < 0) | (offset >= np.append(ends, 0)[at])
            if new.any():
                starts, ends = merged_ranges(
                    np.append(starts, offset[new]), np.append(ends, rows["_end"].to_numpy(np.int64)[new]))
            yield rows.loc[new & rows["_wanted"].to_numpy(bool), kept]
        state.update((starts.tolist(), ends.tolist()))

    return named.groupBy("source", "_chunk").applyInPandasWithState(
        pick, output, "starts array<bigint>, ends array<bigint>", "append", GroupStateTimeout.NoTimeout)


def _added_to_table(rows: DataFrame, key: str, checkpoint_dir: str, output_dir: str) -> StreamingQuery:
    """Keep the number of rows per ``key`` current in ``output_dir``."""

    def add(batch: DataFrame, epoch_id: int) -> None:
        counts = batch.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        # A replayed batch starts from the version before it as well.
        before = read_latest(batch.sparkSession, output_dir, before=epoch_id)
        if before is not None:
            counts = counts.unionByName(before).groupBy(key).agg(F.sum("n").alias("n"))
        write_version(batch.sparkSession, counts, output_dir, epoch_id)

    return (
        rows.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def stream_level_counts(lines: DataFrame, checkpoint_dir: str, output_dir: str,
                        cfg: JobSettings = DEFAULTS) -> StreamingQuery:
    """Job 3: per-level line counts, kept current in ``output_dir``."""
    level = level_column(cfg)
    return _added_to_table(first_deliveries(lines, level.isNotNull(), level=level), "level", checkpoint_dir, output_dir)


def stream_pattern_counts_in_range(lines: DataFrame, checkpoint_dir: str, output_dir: str,
                                   cfg: JobSettings = DEFAULTS) -> StreamingQuery:
    """Job 1: per-level counts of in-range lines containing the pattern."""
    level = level_column(cfg)
    wanted = in_time_range(time_column(cfg), cfg) & C.pattern_test("line", cfg.pattern_regex) & level.isNotNull()
    return _added_to_table(first_deliveries(lines, wanted, level=level), "level", checkpoint_dir, output_dir)


def stream_error_counts_by_interval_grid(lines: DataFrame, checkpoint_dir: str, output_dir: str,
                                         cfg: JobSettings = DEFAULTS) -> StreamingQuery:
    """Job 2 with grid intervals; a late line still counts in its interval."""
    k = C.grid_interval(time_column(cfg), cfg.first_start, cfg.first_end, cfg.step_seconds)
    wanted = C.contains_match("line", cfg.error_regex) & k.isNotNull()
    label = F.when(wanted, label_of(k, cfg))
    return _added_to_table(
        first_deliveries(lines, wanted, interval_label=label), "interval_label", checkpoint_dir, output_dir)


def stream_max_token_length_by_level(lines: DataFrame, checkpoint_dir: str, output_dir: str,
                                     cfg: JobSettings = DEFAULTS) -> StreamingQuery:
    """Job 4: per-level longest last token among pattern lines. A maximum is
    unchanged by copies, so this query keeps no de-duplication state."""
    picked = lines.where(C.pattern_test("line", cfg.pattern_regex)).select(
        level_column(cfg).alias("level"), C.last_token_length("line").alias("len")
    ).where(F.col("level").isNotNull())
    maxima = picked.groupBy("level").agg(F.max("len").alias("max_length"))
    return _complete_to_table(maxima, checkpoint_dir, output_dir)


def stream_malformed_quarantine(lines: DataFrame, checkpoint_dir: str, quarantine_dir: str,
                                cfg: JobSettings = DEFAULTS) -> StreamingQuery:
    """Append lines without a time, with an impossible time or without a
    level to a Parquet quarantine table, each line exactly once (the file
    sink commits each batch once)."""
    reason = malformed_reason(cfg)
    bad = first_deliveries(lines, reason.isNotNull(), line=F.when(reason.isNotNull(), F.col("line")), reason=reason)
    return (
        bad.writeStream.outputMode("append")
        .format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def stream_error_windows(lines: DataFrame, files: DataFrame, checkpoint_dir: str,
                         output_dir: str, cfg: JobSettings = DEFAULTS,
                         window: str = "5 minutes", lateness: str = "15 minutes",
                         ) -> StreamingQuery:
    """Error lines per event-time window, closed behind a watermark.

    A line's event time is its file's day (from the catalog, else the
    ``/YYYY-MM-DD/`` part of its path) plus its time of day. Windows are
    appended once the watermark passes their end; lines later than
    ``lateness`` are dropped. Copies are dropped within the watermark, so the
    state stays bounded.
    """
    path_day = F.to_date(F.regexp_extract("source", "/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1))
    day = F.coalesce(F.col("log_date"), path_day)
    errors = lines.where(C.contains_match("line", cfg.error_regex)).select(
        *LINE_KEY, time_column(cfg).alias("second_of_day")
    ).where(F.col("second_of_day").isNotNull())
    dated = errors.join(files.select("source", "log_date"), "source", "left")
    timed = dated.select(
        *LINE_KEY,
        F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400 + F.col("second_of_day"))
        .alias("event_time"),
    ).where(F.col("event_time").isNotNull())
    unique = timed.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(LINE_KEY)
    counts = unique.groupBy(F.window("event_time", window)).agg(F.count(F.lit(1)).alias("n"))
    rows = counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n"
    )
    return (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def stream_cursor_intervals(lines: DataFrame, checkpoint_dir: str, store_dir: str,
                            output_dir: str, cfg: JobSettings = DEFAULTS,
                            buckets: int = CURSOR_BUCKETS) -> StreamingQuery:
    """Job 2's cursor as a stream: every timed error line with its interval.

    The cursor depends on all earlier lines of a file, so a late line can
    change later lines' intervals. Each batch appends its new timed error
    lines (not already stored) to ``store_dir``, bucketed by a hash of the
    source, and recomputes the cursor with the parallel cursor operator for
    the buckets the batch touched, writing them as a new logged version of
    ``output_dir`` tagged with those buckets; ``read_cursor_table`` takes each
    bucket from its newest version. A replayed batch finds its lines stored
    and writes an equal version, so the output is unchanged.
    """
    spark = lines.sparkSession
    bucket = F.pmod(F.xxhash64("source"), F.lit(buckets)).cast("int")
    errors = lines.where(C.contains_match("line", cfg.error_regex)).select(
        *LINE_KEY, time_column(cfg).alias("second_of_day")
    ).where(F.col("second_of_day").isNotNull()).withColumn("bucket", bucket)

    def process(batch: DataFrame, epoch_id: int) -> None:
        # Rows derive from the line, so copies are equal rows. The batch is
        # checkpointed because it is read several times below.
        batch = batch.distinct().checkpoint(eager=True)
        touched = sorted(r["bucket"] for r in batch.select("bucket").distinct().collect())
        if not touched:
            return
        stored = read_parquet_or_none(spark, store_dir)
        if stored is None:
            new = batch
        else:
            # Only the batch's buckets of the store are read (partition pruning).
            seen = stored.where(F.col("bucket").isin(touched)).select(*LINE_KEY)
            new = batch.join(seen, LINE_KEY, "left_anti")
        new = new.checkpoint(eager=True)
        if not new.isEmpty():
            new.write.mode("append").partitionBy("bucket").parquet(store_dir)
        # Only the batch's sources are walked again; the other sources of the
        # touched buckets keep their rows from the newest version.
        sources = batch.select("source").distinct()
        affected = spark.read.parquet(store_dir).where(F.col("bucket").isin(touched)).join(
            sources, "source", "left_semi"
        )
        assigned = assign_cursor_intervals(affected, cfg)
        out = assigned.select(
            "source", "offset", "second_of_day", "k",
            label_of("k", cfg).alias("interval_label"), "bucket",
        )
        previous = read_cursor_table(spark, output_dir, touched, with_bucket=True)
        kept = previous.join(sources, "source", "left_anti").select(*out.columns)
        write_version(spark, out.unionByName(kept), output_dir, epoch_id, partition_by=["bucket"],
                      buckets=",".join(str(b) for b in touched))

    return (
        errors.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


APPEND_JOBS = ("malformed_quarantine",)
STARTERS = {
    "level_counts": stream_level_counts,
    "pattern_counts_in_range": stream_pattern_counts_in_range,
    "error_counts_by_interval_grid": stream_error_counts_by_interval_grid,
    "max_token_length_by_level": stream_max_token_length_by_level,
    "malformed_quarantine": stream_malformed_quarantine,
}


def run_from_landing(spark: SparkSession, job: str, landing_dir: str, work_dir: str,
                     cfg: JobSettings = DEFAULTS, files_per_batch: int = 1) -> DataFrame:
    """Run one of the ``STARTERS`` over everything landed so far and return
    its output table. Running again with the same ``work_dir`` resumes from
    the checkpoint and only processes files that landed since."""
    use_disk_state(spark)
    lines = read_landing(spark, landing_dir, files_per_batch)
    query = STARTERS[job](lines, f"{work_dir}/checkpoint", f"{work_dir}/table", cfg)
    run_until_caught_up(query)
    if job in APPEND_JOBS:
        # The file sink lists only the files of committed batches.
        return spark.read.parquet(f"{work_dir}/table")
    return read_latest(spark, f"{work_dir}/table")


def run_cursor_from_landing(spark: SparkSession, landing_dir: str, work_dir: str,
                            cfg: JobSettings = DEFAULTS, files_per_batch: int = 1,
                            buckets: int = CURSOR_BUCKETS) -> DataFrame:
    ensure_checkpoint_dir(spark)
    lines = read_landing(spark, landing_dir, files_per_batch)
    query = stream_cursor_intervals(
        lines, f"{work_dir}/checkpoint", f"{work_dir}/store", f"{work_dir}/table", cfg, buckets
    )
    run_until_caught_up(query)
    return read_cursor_table(spark, f"{work_dir}/table")


def read_cursor_table(spark: SparkSession, output_dir: str, buckets: list[int] | None = None,
                      with_bucket: bool = False) -> DataFrame:
    """The cursor table: every bucket (or the given ``buckets``) from the
    newest version holding it."""
    columns = "source STRING, offset BIGINT, second_of_day INT, k BIGINT, interval_label STRING"
    log = version_log(spark, output_dir)
    newest: dict[int, tuple[int, str]] = {}
    for row in [] if log is None else log.collect():
        for b in (int(x) for x in row["buckets"].split(",")):
            if buckets is not None and b not in buckets:
                continue
            if b not in newest or row["version"] > newest[b][0]:
                newest[b] = (row["version"], row["path"])
    parts = [
        spark.read.parquet(f"{path}/bucket={b}").withColumn("bucket", F.lit(b))
        for b, (_, path) in sorted(newest.items())
    ]
    if not parts:
        out = spark.createDataFrame([], columns + ", bucket INT")
    else:
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
    return out if with_bucket else out.drop("bucket")


def run_error_windows_from_landing(spark: SparkSession, landing_dir: str, files: DataFrame,
                                   work_dir: str, cfg: JobSettings = DEFAULTS,
                                   files_per_batch: int = 1) -> DataFrame:
    use_disk_state(spark)
    lines = read_landing(spark, landing_dir, files_per_batch)
    query = stream_error_windows(lines, files, f"{work_dir}/checkpoint", f"{work_dir}/table", cfg)
    run_until_caught_up(query)
    return spark.read.parquet(f"{work_dir}/table")
