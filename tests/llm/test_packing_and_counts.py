"""Token counts and packing against the tokenizer run on whole texts."""

import functools
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loglens.llm import packing
from loglens.llm.packing import TOGETHER, Windows, WordIds, pack_documents, with_checksums
from loglens.llm.token_counts import count_tokens
from tests.llm.helpers import ODD_TEXTS, WORD_BPE, documents


@functools.cache
def tokenizer():
    return Tokenizer.from_file(WORD_BPE)


@functools.cache
def whole(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("local_words", [1, 3, 1000])
def test_counts_equal_whole_text_encoding(spark, local_words):
    docs = documents(spark, enumerate(ODD_TEXTS)).selectExpr("*", "1 AS n_tokens")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, WORD_BPE, local_words=local_words).collect()}
    assert got == {i: (len((t or "").encode()), len(whole(t))) for i, t in enumerate(ODD_TEXTS)}


def test_tokenizer_that_keeps_white_space_is_refused(spark):
    with pytest.raises(ValueError, match="white space"):
        count_tokens(documents(spark, [(1, "a")]), WORD_BPE.replace("word_bpe_49k", "byte_bpe_50k"))


def test_words_get_the_ids_they_have_alone():
    words = "the cat İstanbul ﬁn ét ǅ ªº straße ไทย x1 a.b <|endoftext|> don't ' WORD 中文 qzxj".split()
    for group in (words, ["the", "cat", "qzxj"], ["İ", "the"], ["1"]):
        ids = WordIds(WORD_BPE)
        ids.learn({w.encode() for w in group})
        assert {w: np.frombuffer(ids[w.encode()], "<i4").tolist() for w in group} == {w: whole(w) for w in group}


def test_learning_words_does_not_walk_the_known_ones():
    class Table(WordIds):
        def keys(self):
            raise AssertionError("all known words were read")

    ids = Table(WORD_BPE)
    ids.learn({b"the", b"cat."})
    assert {b"the", b"cat", b"cat."} <= set(ids)


def test_a_task_holds_few_texts_and_words_at_once(monkeypatch):
    held = []

    class Table(WordIds):
        def learn(self, words):
            super().learn(words)
            held.append((len(words), len(self)))

    docs = MagicMock()
    monkeypatch.setattr(packing, "word_ids", lambda file, most: Table(file, most))
    monkeypatch.setattr(packing, "TaskContext", MagicMock(**{"get.return_value.partitionId.return_value": 0}))
    pack_documents(docs, WORD_BPE, known_words=2 * TOGETHER)
    pack = docs.select.return_value.mapInArrow.call_args.args[0]
    n = 4 * TOGETHER + 1
    batch = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array([f"x{i}" for i in range(n)])], ["doc_id", "text"])
    texts = MagicMock(wraps=packing.batches)
    monkeypatch.setattr(packing, "batches", texts)
    rows = [row for part in pack(iter([batch])) for row in part.to_pylist()]
    assert texts.call_args.args[1:] == (TOGETHER,)
    assert [words for words, _ in held] == [TOGETHER] * 4 + [1]
    assert max(known for _, known in held) <= 2 * TOGETHER
    ids = {i: [x for r in sorted(rows, key=lambda r: r["start"]) if r["doc_id"] == i for x in r["ids"]] for i in (0, n - 1)}
    assert ids == {i: [*whole(f"x{i}"), 1] for i in ids}


@pytest.mark.parametrize("capacity", [8, 2048])
def test_packing_is_a_round_trip(spark, capacity):
    texts = [*ODD_TEXTS, *("some words " * n for n in range(1, 40))]
    rows = pack_documents(documents(spark, enumerate(texts)), WORD_BPE, capacity).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [x for p in pieces for x in p.ids] == [*whole(text), 1]
        assert {p.doc_tokens for p in pieces} == {len(whole(text)) + 1}
        assert [p.start for p in pieces] == list(np.cumsum([0, *(len(p.ids) for p in pieces)])[:-1])
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + len(r.ids)
    assert all(n <= capacity and n & (n - 1) == 0 for n in sequences.values())


def test_level_choice_minimises_the_sum_of_squares():
    rng = np.random.default_rng(5)
    windows = Windows(16)
    for size in rng.integers(1, 16, 300):
        counts = windows.counts.copy()
        totals = {}
        for level in range(0, 17 - size):
            if level and not counts[level]:
                continue
            after = counts.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 16
            totals[level] = int((after ** 2).sum())
        assert totals[windows.best_level(size)] == min(totals.values())
        windows.place((0, 0, size, np.zeros(size, np.int32)))


def test_checksums_and_empty_table(spark):
    import zlib

    docs = documents(spark, [(1, "the cat"), (2, None)])
    got = {r.doc_id: (r.length, r.ids_crc32)
           for r in with_checksums(pack_documents(docs, WORD_BPE, 2048)).collect() if r.start == 0}
    assert got[2] == (1, zlib.crc32(b"\1\0\0\0"))
    assert pack_documents(docs.limit(0), WORD_BPE).count() == 0
    assert count_tokens(docs.limit(0), WORD_BPE).count() == 0
