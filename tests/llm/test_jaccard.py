"""The similarity join against comparing all pairs, and components alone."""

import random
import re

import pytest

from loglens.llm import jaccard
from loglens.llm.components import components
from loglens.llm.jaccard import similar_documents
from loglens.storage import materialize
from tests.llm.helpers import ODD_TEXTS, documents


def brute_components(texts, size, percent):
    sets = {}
    for i, text in texts:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    of = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((of[i], of[j]))
                of = {k: low if v == high else v for k, v in of.items()}
    return {i: (len(sets[i]), of[i]) for i in sets}


def copies_with_edits(seed=4):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(2, 90))]
        for _ in range(rng.randint(1, 14)):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (3, 60)])
def test_all_links_are_found(spark, size, percent):
    texts = list(enumerate([*ODD_TEXTS, *copies_with_edits(), "The CAT", "É é", "é é"]))
    docs = documents(spark, texts).selectExpr("*", "1 AS `set`", "2 AS size")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, size, percent).collect()}
    assert got == brute_components(texts, size, percent)


def test_empty_table_and_repeated_rows(spark):
    docs = documents(spark, [(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (7, "a b c d")])
    assert {r.component_id for r in similar_documents(docs).collect()} == {4}
    assert similar_documents(docs.limit(0)).count() == 0


def test_bitmaps_are_not_written_for_every_prefix_row(spark, monkeypatch):
    written = {}

    def record(spark, df, purpose):
        written[purpose] = df.columns
        return materialize(spark, df, purpose)

    monkeypatch.setattr(jaccard, "materialize", record)
    similar_documents(documents(spark, [(1, "a b c d"), (2, "a b c d e")]), 3, 60)
    assert set(written["open-prefixes"]) == {"shingle", "set", "place", "size", "need", "root"}


def test_only_shingles_of_sets_that_can_be_similar_are_passed_on(spark, monkeypatch):
    written = {}

    def record(spark, df, purpose):
        written[purpose] = materialize(spark, df, purpose)
        return written[purpose]

    rng = random.Random(3)
    # Both texts begin with the same rare words and have no others in common.
    texts = ["rare words here " + " ".join(rng.choice(v) for _ in range(200)) for v in ("abcdefgh", "qrstuvwx")]
    monkeypatch.setattr(jaccard, "materialize", record)
    rows = similar_documents(documents(spark, enumerate(texts)), 3, 90).collect()
    assert {r.component_id for r in rows} == {0, 1}
    assert written["prefixes"].groupBy("shingle").count().filter("count = 1").count() == 0 < written["prefixes"].count()
    assert written["met-prefixes"].count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(5, 3), (3, 5), (9, 9)], "a bigint, b bigint")
    rows = {r.node: r.root for r in components(links).collect()}
    assert rows == {**{i: 100 for i in range(101, 161)}, 5: 3}
