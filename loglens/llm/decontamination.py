"""Finding benchmark items inside documents.

A document is searched with windows as long as each item. Windows and items get
SimHash fingerprints, and an index over blocks of fingerprint bits finds all
pairs within a given Hamming distance: if at most ``RADIUS`` bits differ, one
of ``RADIUS + 1`` blocks is the same. Pairs found this way are kept when the
counts of their five-word shingles agree well enough.

A window can only agree with an item if it holds enough shingles of items of its
length, in any order. The best one begins with such a shingle or is the document's
last, so only these windows get fingerprints, and those where an item would lie if the
shingle had its place there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.ngram_ratio import joined, with_word_pairs
from loglens.sources.tables import read_table
from loglens.storage import join_counted

RADIUS = 20  # with fewer, some windows just above a similarity of 0.8 are lost
BLOCK_BITS = 64 // (RADIUS + 1)  # the last block has the bits left over

FINGERPRINT = """aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(
    2 * aggregate(shingles, 0L, (n, h) -> n + (shiftrightunsigned(h, b) & 1L)) > size(shingles),
    shiftleft(1L, b), 0L))"""
# First shingles of the windows with enough of the places ``at``.
STARTS = """if(size(at) < need, array(), array_distinct(concat(
    filter(transform(sequence(0, size(at) - need), i -> if(at[i] <= last and at[i + need - 1] < at[i] + size, at[i], -1)), s -> s >= 0),
    if(at[size(at) - need] >= last, array(last), array()))))"""
SHARED = """aggregate(array_distinct(shingles), 0, (n, h) -> n + least(
    size(filter(shingles, x -> x = h)), size(filter(item_shingles, x -> x = h))))"""


def with_shingles(texts: DataFrame) -> DataFrame:
    """Add ``shingles``, hashes of all five-word windows of the lower-case
    ``text`` in order. Fewer than five words give none."""
    lower = with_word_pairs(texts.withColumn("text", F.lower(F.coalesce("text", F.lit("")))))
    fours = joined(F.col("pairs"), F.col("pairs"), 2)
    return lower.withColumn("shingles", F.slice(joined(fours, F.col("hashes"), 4), 1,
                                                F.greatest(F.size("words") - 4, F.lit(0))))


def with_blocks(windows: DataFrame) -> DataFrame:
    """One row per block of the fingerprint."""
    marked = windows.withColumn("fingerprint", F.expr(FINGERPRINT))
    blocks = F.transform(F.sequence(F.lit(0), F.lit(RADIUS)), lambda b: F.struct(
        b.alias("block"), F.call_function("shiftrightunsigned", F.col("fingerprint"), b * BLOCK_BITS)
        .bitwiseAND(F.when(b < RADIUS, (1 << BLOCK_BITS) - 1).otherwise((1 << 64 - RADIUS * BLOCK_BITS) - 1)).alias("value")))
    return marked.select("*", F.inline(blocks))


def leaked_items(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, start, n_words, similarity)`` for each item of
    ``items (item_id, text)`` found in a document: the best window, its first
    word (from 0) and length.

    ``similarity`` is the weighted Jaccard similarity of shingles, weighted by
    how often each occurs. Case is ignored. Items and documents with null texts
    or fewer than five words match nothing; repeated rows are reported once.
    The items are sent to all tasks if few enough, and joined by a shuffle if not.
    """
    wanted = (with_shingles(items.select("item_id", "text").dropDuplicates()).filter(F.size("shingles") > 0)
              .select("item_id", "shingles", F.size("shingles").alias("size")))
    parts = wanted.select("size", F.posexplode("shingles").alias("offset", "shingle")).distinct()
    texts = with_shingles(docs.select("doc_id", "text")).select("doc_id", "shingles", F.xxhash64("shingles").alias("content"))
    found = (join_counted(texts.select("*", F.posexplode("shingles").alias("at", "shingle")), parts, ["shingle"])
             .withColumn("last", F.greatest(F.size("shingles") - F.col("size"), F.lit(0)))
             .groupBy("doc_id", "content", "size", "last")
             .agg(F.sort_array(F.collect_set("at")).alias("at"), F.any_value("shingles").alias("shingles"),
                  F.collect_set(F.greatest(F.least(F.col("at") - F.col("offset"), "last"), F.lit(0))).alias("aligned")))
    both = F.col("size") + F.least(F.col("size"), F.size("shingles"))
    windows = (found.withColumn("need", F.ceil(both * (similarity / (1 + similarity)) - 1e-6).cast("int"))
               .select("doc_id", "size", "shingles", F.explode(F.array_union("aligned", F.expr(STARTS))).alias("start"))
               .select("doc_id", "size", "start", F.expr("slice(shingles, start + 1, size)").alias("shingles")))
    index = with_blocks(wanted).select("item_id", "size", "block", "value", F.col("fingerprint").alias("item_fingerprint"),
                                       F.col("shingles").alias("item_shingles"))
    near = (with_blocks(windows).join(index, ["size", "block", "value"])
            .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
            .dropDuplicates(["doc_id", "start", "size", "item_id"]))
    shared = F.expr(SHARED)
    scored = near.select("doc_id", "item_id", "start", (F.col("size") + 4).alias("n_words"),
                         (shared / (F.size("shingles") + F.size("item_shingles") - shared)).alias("similarity"))
    best = F.max_by(F.struct("start", "n_words", "similarity"), F.struct("similarity", -F.col("start")))
    return (scored.filter(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.*"))


def leaked_benchmark_items(spark, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
