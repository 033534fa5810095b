"""Small document tables that the tests of this folder build."""

from __future__ import annotations

import os

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORD_BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def documents(spark, rows, partitions: int = 2):
    """Documents from ``(doc_id, text)`` rows."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 DOCUMENTS).repartition(partitions)


ODD_TEXTS = [None, "", " \n\t ", "one", "é" * 9, "the cat", "the cat", "<|endoftext|> stop",
             "a\x1cb c ́d Σ'S we'll 12 ++", "word " * 9000, "x" * 5000]
