"""Token counts of documents from counts of their pre-tokens.

A tokenizer that cuts at white space and drops it never merges across a gap,
so a text has as many tokens as its white-space separated pre-tokens together.
Each distinct pre-token of the corpus is encoded once. Its number of pieces is
then joined to the frequencies of pre-tokens in each document and summed; no
list of token ids is kept.

The most frequent pre-tokens are joined inside the tasks that read the texts,
so only rare ones are shuffled.
"""

from __future__ import annotations

import functools
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm.text import batches, keyed_texts, word_bpe_file
from loglens.sources.tables import read_table
from loglens.storage import materialize

LOCAL_WORDS = 1_000_000  # a pre-token that is one in this many is joined inside the tasks
LOCAL_BYTES = 64  # longer ones are always shuffled, which bounds what tasks hold
HELD = 500_000  # distinct pre-tokens a task counts before it passes them on


def check_cuts_at_space(tokenizer_file: str) -> None:
    """Raise ValueError for a tokenizer whose tokens depend on white space."""
    encode = functools.partial(Tokenizer.from_file(tokenizer_file).encode, add_special_tokens=False)
    if encode("one two\n\t one").ids != [i for w in ("one", "two", "one") for i in encode(w).ids]:
        raise ValueError(f"{tokenizer_file} does not drop white space between its pre-tokens")


def pretoken_pieces(texts: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(word, n, pieces)`` for each distinct pre-token of ``(doc_id, text)``:
    how often it occurs and how many tokens it makes."""

    def count(stream):
        seen: Counter[bytes] = Counter()

        def rows():
            return pa.RecordBatch.from_arrays(
                [pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for _, group in batches(stream):
            for text in group:
                seen.update(text.split())
                if len(seen) >= HELD:
                    yield rows()
                    seen.clear()
        yield rows()

    def encode(stream):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        for batch in stream:
            pieces = [len(tokenizer.encode(word.decode(), add_special_tokens=False).ids)
                      for word in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces, pa.int64())], ["word", "n", "pieces"])

    distinct = texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return distinct.mapInArrow(encode, "word binary, n bigint, pieces bigint")


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 local_words: int = LOCAL_WORDS) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)``, one row per row of ``docs``.

    Counts equal the tokenizer's own for the whole text, without added
    beginning or end tokens. A null or empty text has 0 bytes and 0 tokens;
    repeated rows and null ids are counted like any other. ``tokenizer_file``
    must be readable on every executor.

    Tasks hold the pieces of every pre-token that makes up at least one in
    ``local_words`` of all, so they never hold more than ``local_words``.
    """
    check_cuts_at_space(tokenizer_file)
    spark = docs.sparkSession
    texts = keyed_texts(docs, id_col, text_col)
    pieces = materialize(spark, pretoken_pieces(texts, tokenizer_file), "pretoken-pieces")
    total = pieces.agg(F.sum("n")).first()[0] or 0
    common = (F.col("n") >= total / local_words) & (F.octet_length("word") <= LOCAL_BYTES)
    frequent = {bytes(r["word"]): r["pieces"] for r in pieces.filter(common).select("word", "pieces").collect()}

    def add_up(stream):
        for ids, group in batches(stream):
            tokens, rare, times = [], [], []
            for text in group:
                often = Counter(text.split())
                others = [word for word in often if word not in frequent]
                rare.append(others)
                times.append([often.pop(word) for word in others])
                tokens.append(sum(n * frequent[word] for word, n in often.items()))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(map(len, group), pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array(rare, pa.list_(pa.binary())), pa.array(times, pa.list_(pa.int64()))],
                ["doc_id", "n_bytes", "tokens", "rare", "times"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    local = texts.mapInArrow(add_up, f"doc_id {id_type}, n_bytes bigint, tokens bigint, "
                                     "rare array<binary>, times array<bigint>")
    local = materialize(spark, local.withColumn("row", F.monotonically_increasing_id()), "frequent-pretokens")
    rest = (local.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("times").alias("times"))))
            .toDF("row", "word", "times").join(pieces.select("word", "pieces"), "word")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("rare_tokens")))
    return local.join(rest, "row", "left").select(
        "doc_id", "n_bytes", (F.col("tokens") + F.coalesce("rare_tokens", F.lit(0))).alias("n_tokens"))


def document_token_counts(spark, tables_dir: str, max_tokens: int = 2048) -> DataFrame:
    """Tokens of every document and whether they exceed ``max_tokens``."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), word_bpe_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)
