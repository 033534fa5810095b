"""Removing long passages that occur earlier in the corpus.

Windows of consecutive words are the edges of a De Bruijn graph over texts.
Only passages that share an anchor, the window's five-word piece with the least
hash, can be equal, so windows without a repeated anchor never enter the graph.
Consecutive windows with one anchor do not branch and are compacted into one
path; a shuffle joins the paths of all texts, and their first source
coordinates tell which occurrences to keep. Where paths with one anchor differ,
their single windows are compared.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.text import hash_words, parts, window_hashes
from loglens.sources.tables import read_table
from loglens.storage import free_shuffles, materialize

ANCHOR = 5
TEXTS = 500  # texts whose words and windows a task holds at once
WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
LAST = (1 << 63) - 1


def anchor_runs(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each run of windows that have it in common, and where the
    runs begin, with the number of windows at the end."""
    windows = len(hashes) - size + 1
    if windows < 1:
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    pieces = window_hashes(hashes, ANCHOR)
    at = np.lib.stride_tricks.sliding_window_view(pieces, size - ANCHOR + 1).argmin(axis=1) + np.arange(windows)
    starts = np.concatenate(([0], np.flatnonzero(np.diff(at)) + 1, [windows]))
    return pieces[at[starts[:-1]]].view(np.int64), starts


def order_of(id_col: str, text_col: str) -> list[Column]:
    """What orders texts: the id, null last, and a checksum that tells different
    texts with one id apart."""
    checksum = F.crc32(F.coalesce(F.col(text_col), F.lit("")))
    return [F.coalesce(F.col(id_col), F.lit(LAST)).cast("bigint").alias("doc"),
            F.pmod(checksum, F.lit(65536)).cast("int").alias("tie")]


def repeated_anchors(texts: DataFrame, size: int) -> DataFrame:
    """``(doc, tie, anchors)``: per text, its anchors that occur twice or more."""

    def find(stream):
        for batch in parts(stream, TEXTS):
            anchors = [anchor_runs(hash_words(t.split()), size)[0]
                       for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("tie"), pa.array(anchors, pa.list_(pa.int64()))],
                ["doc", "tie", "anchors"])

    found = materialize(texts.sparkSession, texts.mapInArrow(find, "doc bigint, tie int, anchors array<bigint>"), "anchors")
    single = found.select("doc", "tie", F.explode("anchors").alias("anchor"))
    twice = single.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    return single.join(twice, "anchor").groupBy("doc", "tie").agg(F.collect_set("anchor").alias("anchors"))


def paths(texts: DataFrame, anchors: DataFrame, size: int) -> DataFrame:
    """``(anchor, path, check, doc, tie, start, n, windows)`` for each run of
    windows with a repeated anchor. ``path`` and ``check`` are independent
    hashes of its words, ``windows`` those of its ``n`` windows."""

    def walk(stream):
        for batch in parts(stream, TEXTS):
            columns = [[] for _ in range(8)]
            for text, doc, tie, wanted in zip(
                    batch.column("text").cast(pa.binary()).to_pylist(), batch.column("doc").to_pylist(),
                    batch.column("tie").to_pylist(), batch.column("anchors").to_pylist()):
                words = text.split()
                hashes = hash_words(words)
                runs, starts = anchor_runs(hashes, size)
                windows = window_hashes(hashes, size).view(np.int64)
                for i in np.flatnonzero(np.isin(runs, wanted)):
                    a, b = int(starts[i]), int(starts[i + 1])
                    of_words = xxhash.xxh3_128_digest(b" ".join(words[a:b + size - 1]))
                    row = (int(runs[i]), int.from_bytes(of_words[:8], "big", signed=True),
                           int.from_bytes(of_words[8:], "big", signed=True), doc, tie, a, b - a, windows[a:b])
                    for column, value in zip(columns, row):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [*[pa.int64()] * 4, *[pa.int32()] * 3, pa.list_(pa.int64())])],
                ["anchor", "path", "check", "doc", "tie", "start", "n", "windows"])

    return texts.join(anchors, ["doc", "tie"]).select("text", "doc", "tie", "anchors").mapInArrow(
        walk, "anchor bigint, path bigint, check bigint, doc bigint, tie int, start int, n int, windows array<bigint>")


def later_spans(found: DataFrame) -> DataFrame:
    """``(doc, tie, spans)``: the windows, as ``start`` and number, that begin
    earlier somewhere else as well."""
    path = ["anchor", "path", "check"]
    here = F.struct("doc", "tie", "start")
    firsts = materialize(found.sparkSession, found.groupBy(*path).agg(
        F.min(here).alias("first"), F.any_value("windows").alias("windows"), F.count("*").alias("times")), "paths")

    # All windows of a later occurrence are repeats.
    copies = (found.select("path", "check", "doc", "tie", "start", "n")
              .join(firsts.filter("times > 1").select("path", "check", "first"), ["path", "check"])
              .filter(here != F.col("first")).select("doc", "tie", "start", "n"))
    # A first occurrence can hold windows that other paths had before.
    several = firsts.groupBy("anchor").agg(F.count("*").alias("paths")).filter("paths > 1").select("anchor")
    single = (firsts.join(several, "anchor").select("anchor", "first", F.posexplode("windows").alias("at", "window"))
              .select("anchor", "window", F.struct("first.doc", "first.tie", (F.col("first.start") + F.col("at")).alias("start")).alias("here")))
    earliest = single.groupBy("anchor", "window").agg(F.min("here").alias("first"), F.count("*").alias("n")).filter("n > 1")
    windows = (single.join(earliest, ["anchor", "window"]).filter("here <> first")
               .select("here.*", F.lit(1).alias("n")))
    return copies.union(windows).groupBy("doc", "tie").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def remove_repeats(docs: DataFrame, size: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows and columns of ``docs`` without passages that begin earlier.

    A word goes when a window of ``size`` words covers it whose words also begin
    in a text with a smaller id, or further up in the same text. Windows are
    judged on the texts as given. The words left keep the white space after
    them. ``n_words`` and ``n_removed`` are added, replacing columns of these
    names.

    Null texts stay null and have no words; null ids come after all others.
    Repeated rows are one text and get the same result. Different texts with one
    id are ordered by a checksum. Ids must be whole numbers.
    """
    order = order_of(id_col, text_col)
    texts = docs.select(*order, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spark = docs.sparkSession
    found = materialize(spark, paths(texts, repeated_anchors(texts, size), size), "path-places")
    free_shuffles(spark)
    spans = materialize(spark, later_spans(found), "later-spans")
    free_shuffles(spark)
    rows = docs.drop("n_words", "n_removed")
    placed = (docs.select(F.struct(*rows.columns).alias("row"), *order)
              .join(spans, ["doc", "tie"], "left").select("row.*", F.col("spans").alias("_spans")))
    names, at = rows.columns, rows.columns.index(text_col)

    def cut(stream):
        for batch in parts(stream, TEXTS):
            texts, counts, gone = batch.column(at).cast(pa.binary()).to_pylist(), [], []
            for i, runs in enumerate(batch.column(len(names)).to_pylist()):
                n = len((texts[i] or b"").split())
                counts.append(n)
                gone.append(0)
                if runs:
                    edges = np.zeros(n + 1, int)
                    for run in runs:
                        edges[run["start"]] += 1
                        edges[run["start"] + run["n"] + size - 1] -= 1
                    keep = np.cumsum(edges[:-1]) == 0
                    gone[i] = n - int(keep.sum())
                    texts[i] = b"".join(w for w, kept in zip(WORD.findall(texts[i]), keep) if kept)
            arrays = batch.columns[:-1]
            arrays[at] = pa.array(texts, pa.binary()).cast(batch.column(at).type)
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(counts, pa.int64()), pa.array(gone, pa.int64())],
                                             [*names, "n_words", "n_removed"])

    return placed.mapInArrow(cut, T.StructType([*rows.schema, T.StructField("n_words", T.LongType()),
                                                T.StructField("n_removed", T.LongType())]))


def documents_without_repeats(spark, tables_dir: str) -> DataFrame:
    """What is left of every document, as a digest of its words."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))
