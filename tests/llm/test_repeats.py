"""Removal of repeated passages against looking at every window."""

import random
from unittest.mock import MagicMock

import pyarrow as pa
import pytest

from loglens.llm.repeats import TEXTS, anchor_runs, paths, remove_repeats
from loglens.llm.text import hash_words
from tests.llm.helpers import ODD_TEXTS, documents


def brute(texts, size):
    """Per id, the words left and the number removed."""
    seen, left = set(), {}
    for i, text in sorted(texts):
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - size + 1):
            window = tuple(words[k:k + size])
            if window in seen:
                gone.update(range(k, k + size))
            seen.add(window)
        left[i] = (b" ".join(w for k, w in enumerate(words) if k not in gone), len(gone))
    return left


def made_up_texts():
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(50)]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(4, 70))] for _ in range(12)]
    texts = []
    for _ in range(60):
        words = []
        for _ in range(rng.randint(1, 5)):
            part = rng.choice(passages)
            a = rng.randrange(len(part))
            words += [*part[a:a + rng.randint(3, 60)], *(rng.choice(vocabulary) for _ in range(rng.randint(0, 3)))]
        texts.append("\n ".join(words) + " ")
    return texts


@pytest.mark.parametrize("size", [6, 20])
def test_every_repeated_window_goes(spark, size):
    texts = list(enumerate([*ODD_TEXTS, *made_up_texts(), "x " * 70, "a b " * 40]))
    docs = documents(spark, texts, 5).selectExpr("*", "1 AS n_words", "2 AS doc")
    out = remove_repeats(docs, size)
    assert out.columns == [*docs.drop("n_words").columns, "n_words", "n_removed"]
    got = {r.doc_id: (b" ".join((r.text or "").encode().split()), r.n_removed) for r in out.collect()}
    assert got == brute(texts, size)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(map(str, range(30)))
    docs = documents(spark, [(5, text), (5, text), (None, text + " end"), (6, None)])
    rows = {(r.doc_id, r.text): r.n_removed for r in remove_repeats(docs).collect()}
    assert rows == {(5, text): 0, (None, "end"): 30, (6, None): 0}
    assert remove_repeats(docs.limit(0)).count() == 0


def test_a_task_holds_the_windows_of_few_texts_at_once():
    texts = MagicMock()
    paths(texts, MagicMock(), 20)
    walk = texts.join.return_value.select.return_value.mapInArrow.call_args.args[0]
    n = 2 * TEXTS + 1
    anchor = int(anchor_runs(hash_words([b"x"] * 20), 20)[0][0])
    batch = pa.RecordBatch.from_arrays(
        [pa.array(["x " * 20] * n), pa.array(range(n)), pa.array([0] * n, pa.int32()), pa.array([[anchor]] * n)],
        ["text", "doc", "tie", "anchors"])
    out = list(walk(iter([batch])))
    assert [len(part) for part in out] == [TEXTS, TEXTS, 1]
    assert [doc for part in out for doc in part.column(3).to_pylist()] == list(range(n))
