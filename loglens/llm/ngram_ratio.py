"""Keeping documents whose n-grams look like trusted text.

Words and pairs of neighbours are hashed into a fixed number of buckets. Two
multinomials over the buckets, one of trusted documents and one of the whole
corpus, give each bucket a log-likelihood ratio; a document's score is the mean
over its n-grams, so length does not matter. Every document is held against
the same threshold, without sampling.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.sources.tables import read_table
from loglens.storage import join_counted

BUCKETS = 65536  # one for each value of a hash's upper 16 bits
REST = 1 << 30  # "to the end" for slice


def joined(left: Column, right: Column, by: int) -> Column:
    """Hashes of each ``left`` item with the ``right`` item ``by`` places on,
    which is null beyond the end."""
    return F.zip_with(left, F.slice(right, by + 1, REST), lambda a, b: F.xxhash64(a, b))


def with_word_pairs(texts: DataFrame) -> DataFrame:
    """Add ``words``, the ``hashes`` of words, and ``pairs``, those of each word
    with its successor; the last word's successor is empty. One step per column
    keeps Spark from computing a column again wherever it is used."""
    return (texts.withColumn("words", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
            .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumn("pairs", joined(F.col("hashes"), F.col("hashes"), 1)))


def bucket(gram: Column) -> Column:
    return F.shiftrightunsigned(gram, 48)


def covered_words(windows: Column) -> Column:
    """Words covered by the five-word windows whose hash occurs twice or more."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = let(ordered, lambda all_: F.filter(
        all_, lambda x, k: (F.get(all_, k - 1)["h"] == x["h"]) | (F.get(all_, k + 1)["h"] == x["h"])))
    starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
    steps = let(starts, lambda s: F.zip_with(
        s, F.slice(s, 2, REST), lambda a, b: F.coalesce(F.least(b - a, F.lit(5)), F.lit(5))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def ngram_weights(docs: DataFrame, trusted_ids: DataFrame, prior: int = 50) -> list[float]:
    """Per bucket, the log ratio of its probability in trusted documents to
    that in all documents.

    ``trusted_ids`` holds one column, the ids of trusted documents; repeated and
    null ids are ignored. Both are smoothed as if the bucket had been seen
    ``prior`` times more at the corpus rate, so buckets with few counts say
    little. Without trusted documents all weights are 0.
    """
    ids = trusted_ids.toDF("doc_id").dropna().distinct().withColumn("trusted", F.lit(1))
    known = join_counted(docs.select("doc_id", "text"), ids, ["doc_id"], "left")
    grams = with_word_pairs(known).select(F.explode(F.concat("hashes", "pairs")).alias("gram"), "trusted")
    counts = grams.groupBy(bucket(F.col("gram")).alias("bucket")).agg(F.count("*").alias("n"), F.count("trusted").alias("good")).collect()
    total, good = sum(r["n"] for r in counts), sum(r["good"] for r in counts)
    weights = [0.0] * BUCKETS
    for r in counts:
        if good:
            expected = r["n"] * good / total
            weights[r["bucket"]] = math.log((r["good"] + prior) / (expected + prior))
    return weights


def ngram_quality(docs: DataFrame, trusted_ids: DataFrame, threshold: float = -0.1,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, the mean log-likelihood ratio and the verdict for every row:
    ``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, log_ratio, kept)``.

    A document fails the base rules with fewer than 10 words or with over a
    fifth of them in repeated five-word windows. Others are kept when their
    ratio reaches ``threshold``. Null and empty texts have no words and a ratio
    of 0. Repeated rows are judged alike; no rows are dropped.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    weights = F.from_json(F.lit(json.dumps(ngram_weights(rows, trusted_ids))), "array<double>")
    n_words, text = F.size("words"), F.col("text")
    # A text whose three-word windows all differ has no repeated longer one.
    fives = F.slice(joined(joined(F.col("threes"), F.col("hashes"), 3), F.col("hashes"), 4),
                    1, F.greatest(n_words - 4, F.lit(0)))
    read = (with_word_pairs(rows)
            .withColumn("threes", joined(F.col("pairs"), F.col("hashes"), 2))
            .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))))
    ratios = F.aggregate(F.concat("hashes", "pairs"), F.lit(0.0),
                         lambda total, gram: total + F.get(weights, bucket(gram)))
    counts = {
        "n_words": n_words,
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(F.size(F.array_distinct("threes")) == n_words, 0).otherwise(covered_words(fives)),
    }
    measured = read.select("doc_id", *(c.cast("bigint").alias(name) for name, c in counts.items()),
                           (ratios / F.greatest(2 * n_words, F.lit(1))).alias("log_ratio"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold)))


def documents_like_trusted_text(spark, tables_dir: str) -> DataFrame:
    """Judge every document against those that labels mark as good."""
    trusted = read_table(spark, tables_dir, "labels").filter("quality = 1").select("doc_id")
    return ngram_quality(read_table(spark, tables_dir, "documents"), trusted)
