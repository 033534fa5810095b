"""Words and word windows of document texts, for functions that run in tasks.

A word is a run of bytes other than space and the controls 0x09-0x0D, which is
what ``bytes.split`` cuts at. Hashes are 64-bit and depend only on the words,
so every executor computes the same value.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIX = np.uint64(0x9E3779B97F4A7C15)
FOLD = np.uint64(29)


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text)`` of a documents table; other columns are left out, so
    their names cannot clash. A null text stays null."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def word_bpe_file() -> str:
    """The default tokenizer, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def parts(stream: Iterator[pa.RecordBatch], rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """The Arrow batches of a stream, cut into parts of at most ``rows`` rows."""
    for whole in stream:
        step = rows or max(1, len(whole))
        for at in range(0, max(1, len(whole)), step):
            yield whole.slice(at, step)


def batches(stream: Iterator[pa.RecordBatch], rows: int | None = None) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Per Arrow batch of ``(doc_id, text)``, or per ``rows`` rows of it: the ids,
    and each text as UTF-8 bytes, null as empty."""
    for batch in parts(stream, rows):
        texts = batch.column(1).cast(pa.binary()).to_pylist()
        yield batch.column(0), [t or b"" for t in texts]


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each ``size`` consecutive words; empty when there are fewer."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out ^= hashes[j:j + n]
        out *= MIX
        out ^= out >> FOLD
    return out
