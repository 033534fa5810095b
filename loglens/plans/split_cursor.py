"""Job 2 with a cursor that restarts at every input split.

A job that keeps its interval cursor in the state of each task that reads a
split starts the cursor again at 0 at the start of every split. Here the
splits are the ones Spark's text scan chooses
(``spark.sql.files.maxPartitionBytes``): a ``mapInPandas`` walks each scan
partition's error lines in file order and restarts the cursor whenever a new
file split begins. The counts therefore depend on how the input is split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators.cursor import interval_ends, walk
from loglens.operators.intervals import label_of
from loglens.operators.records import time_column
from loglens.settings import DEFAULTS, JobSettings
from loglens.sources.text import scan_log_folder


def error_counts_by_interval_per_split(spark: SparkSession, folder: str,
                                       cfg: JobSettings = DEFAULTS) -> DataFrame:
    """``(interval_label, n)`` with a cursor that restarts at every split."""
    ends = interval_ends(cfg)
    scanned = scan_log_folder(spark, folder)
    errors = scanned.where(C.contains_match("line", cfg.error_regex)).select(
        "source", "split_start", time_column(cfg).alias("second_of_day")
    )

    def walk_splits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A scan partition streams its splits one after another, in file
        # order within each split; the cursor state carries across batches.
        current, k = None, 0
        for pdf in batches:
            pdf = pdf.dropna(subset=["second_of_day"])
            if pdf.empty:
                continue
            split = pdf["source"] + "@" + pdf["split_start"].astype(str)
            segment = split.ne(split.shift()).cumsum()
            out = []
            for _, seg in pdf.groupby(segment, sort=False):
                key = (seg["source"].iat[0], int(seg["split_start"].iat[0]))
                if key != current:
                    current, k = key, 0
                labels = walk(seg["second_of_day"].to_numpy(dtype=np.int64), ends, k)
                k = int(labels[-1])
                out.append(labels)
            yield pd.DataFrame({"k": np.concatenate(out)})

    keyed = errors.mapInPandas(walk_splits, "k bigint")
    per_k = keyed.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    labelled = per_k.select(label_of("k", cfg).alias("interval_label"), "n")
    return labelled.groupBy("interval_label").agg(F.sum("n").alias("n"))
