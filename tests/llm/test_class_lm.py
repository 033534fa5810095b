"""The class language model against plain sums over small texts."""

import math
from collections import Counter

import numpy as np
import pytest

from loglens.llm import class_lm
from loglens.storage import materialize
from tests.llm.helpers import ODD_TEXTS, documents

TEXTS = [*ODD_TEXTS, *(" ".join(("der die das", "the an it")[i % 2].split()[(i * k) % 3] + f" w{(i + k) % 40}"
                                for k in range(30)) for i in range(80))]


def brute(text):
    return [*(w for w in (text or "").encode().lower().split()), b""]


@pytest.mark.parametrize("local_words", [10, 131_072])
def test_base_score_and_counts(spark, monkeypatch, local_words):
    monkeypatch.setattr(class_lm, "LOCAL_WORDS", local_words)
    docs = documents(spark, [*enumerate(TEXTS), (3, "one")]).selectExpr("*", "1 AS row", "2 AS word")
    rows = class_lm.score_texts(docs, docs.filter("doc_id % 5 != 1 AND doc_id <> 3")).collect()
    seen = Counter(w for i, t in enumerate(TEXTS) if i % 5 != 1 and i != 3 for w in brute(t))
    total = sum(seen.values())
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        words = brute(TEXTS[r.doc_id])
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in seen for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score <= 0
    held = [r for r in rows if r.doc_id % 5 == 1 and r.doc_id >= len(ODD_TEXTS)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_score_equals_a_plain_walk_with_the_same_classes(spark, monkeypatch):
    kept = {}

    def keep(spark, table, purpose):
        kept[purpose] = materialize(spark, table, purpose)
        return kept[purpose]

    monkeypatch.setattr(class_lm, "materialize", keep)
    docs = documents(spark, [*enumerate(TEXTS)])
    rows = class_lm.score_texts(docs, docs).collect()
    found = {r.word: r for r in kept["vocabulary"].collect()}
    words = {w: found[k] for t in TEXTS for w, k in zip(brute(t), class_lm.token_keys([(t or "").encode()])[0].tolist())}
    seen = Counter(w for t in TEXTS for w in brute(t))
    assert {w: r.n for w, r in words.items()} == seen
    of = {w: r["class"] for w, r in words.items()}
    steps = Counter((of[a], of[b]) for t in TEXTS for a, b in zip([b"", *brute(t)], brute(t)))
    total, size, left, distinct = sum(seen.values()), Counter(), Counter(), Counter(of.values())
    for (a, b), n in steps.items():
        size[b] += n
        left[a] += n
    assert len(size) > 3 and all(of[w] for w in seen if w)  # the end has class 0 to itself

    def log(a, b, n):
        share = (size[b] + 1) / (total + class_lm.CLASSES)
        return math.log10((steps[a, b] + 10 * share) / (left[a] + 10)) + math.log10((n + 0.5) / (size[b] + 0.5 * (distinct[b] + 1)))

    for r in rows:
        text = brute(TEXTS[r.doc_id])
        assert r.score == pytest.approx(sum(log(of[a], of[b], seen[b]) for a, b in zip([b"", *text], text)))


def test_tokens_are_those_of_split():
    long = b"x" * class_lm.LONG
    texts = [b"", b" \t ", b"A b\x0bB\x0cab", long + b" " + long + b"y", "\u00c9 \u00e9 \u0130".encode(), b"abcdefgh abcdefghi abcdefgh\0 a\0 a"]
    keys, stops = class_lm.token_keys(texts)
    plain = [w for t in texts for w in [*t.lower().split(), b""]]
    assert stops.tolist() == np.cumsum([len(t.split()) + 1 for t in texts]).tolist()
    assert len(keys) == len(plain) and len(set(zip(keys.tolist(), plain))) == len(set(keys.tolist())) == len(set(plain))


def test_probabilities_of_a_next_word_sum_to_one(spark):
    train = documents(spark, [(1, "a b a c"), (2, "b a")])
    # Each word after "a", the end, and one word never seen for every class.
    tried = documents(spark, [(i, f"a {w}") for i, w in enumerate(["a", "b", "c"])] + [(9, "a")])
    rows = {r.doc_id: 10 ** r.score for r in class_lm.score_texts(tried, train).collect()}
    assert 0 < sum(rows.values()) < 1


def test_exchange_separates_two_languages():
    rng = np.random.default_rng(3)
    pairs = np.zeros((class_lm.UNITS, class_lm.UNITS), np.int64)
    one, two = np.arange(0, 40), np.arange(40, 80)
    pairs[np.ix_(one, one)] = rng.poisson(50, (40, 40))
    pairs[np.ix_(two, two)] = rng.poisson(50, (40, 40))
    pairs[class_lm.END, :80] = pairs[:80, class_lm.END] = 5
    of = class_lm.exchange_classes(pairs, classes=3)
    assert len(set(of[one])) == len(set(of[two])) == 1 and of[0] != of[40]


def test_less_frequent_words_with_one_ending_choose_their_classes(spark):
    # Made-up texts in two languages, whose words all end alike. Those from
    # number 350 on are too rare to be clustered one by one.
    rng = np.random.default_rng(5)
    share = np.repeat([4.0, 1.0], [350, 450])
    picks = rng.choice(800, (6000, 10), p=share / share.sum())
    train = documents(spark, [(i, " ".join(f"{'ab'[i % 2]}{w}xyz" for w in row)) for i, row in enumerate(picks)])
    tried = documents(spark, [(2 * w + k, f"a1xyz a2xyz {'ab'[k]}{w}xyz a3xyz") for w in range(350, 800) for k in (0, 1)])
    rows = {r.doc_id: r.score - r.base_score for r in class_lm.score_texts(tried, train).collect()}
    seen = [Counter(picks[k::2].ravel().tolist()) for k in (0, 1)]
    own = [w for w in range(350, 800) if min(seen[0][w], seen[1][w]) >= class_lm.LEAST]
    assert len(own) > 300 and all(rows[2 * w] > rows[2 * w + 1] + 1 for w in own)


def test_nothing_to_learn_or_score(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    rows = {r.doc_id: r for r in class_lm.score_texts(docs, docs.limit(0)).collect()}
    assert rows[1].train_tokens == rows[1].n_known == 0 and rows[2].base_score == 0
    assert class_lm.score_texts(docs.limit(0), docs).count() == 0
