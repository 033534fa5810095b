"""Prepares a training corpus from a table of documents.

Each stage takes the documents its predecessor kept, as Parquet, and returns
documents with the same columns; the last one packs them into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.decontamination import leaked_items
from loglens.llm.jaccard import similar_documents
from loglens.llm.packing import pack_documents
from loglens.llm.quality_gam import fit_quality, score_quality
from loglens.llm.repeats import remove_repeats
from loglens.llm.text import word_bpe_file
from loglens.sources.tables import read_table
from loglens.storage import materialize


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier learned from the labels finds good."""
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).filter("score >= 0.7").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies."""
    least = similar_documents(docs).filter("doc_id <=> component_id").select("doc_id").distinct()
    same = F.col("docs.doc_id").eqNullSafe(F.col("least.doc_id"))
    return docs.alias("docs").join(least.alias("least"), same, "left_semi").dropDuplicates(["doc_id", "text"])


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that earlier ones have; documents of which no
    word is left go."""
    left = remove_repeats(docs).filter("n_removed = 0 OR n_removed < n_words")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item. Texts are told apart by their hash,
    as ids can be null or repeated."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = leaked_items(texts, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.alias("docs").join(leaks.alias("leaks"), F.xxhash64("docs.text") == F.col("leaks.doc_id"), "left_anti")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048. Few words are remembered, as
    executors still hold memory that the other stages took."""
    return pack_documents(docs, word_bpe_file(), known_words=200_000)


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram jaccard join", one_of_each_group),
    ("substring dedup", without_repeats),
    ("benchmark decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``. What a stage keeps is
    written out, so a lost executor repeats part of one stage at most."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
