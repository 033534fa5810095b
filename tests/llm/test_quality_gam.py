"""The additive quality model: held-out accuracy, odd rows, pair effects."""

import random

import numpy as np

from loglens.llm.quality_gam import fit_additive_model, fit_quality, score_quality
from tests.llm.helpers import ODD_TEXTS, documents


def made_up(i):
    """Plain sentences, or for every third id shouting or lists."""
    rng = random.Random(i)
    words = [rng.choice("river mill stone garden winter letter of the and".split()) for _ in range(rng.randint(5, 60))]
    return (" ".join(words) + ".", "!! ".join(words).upper(), " | ".join(w.title() for w in words))[(i % 3 == 0) * (1 + i % 2)]


def test_held_out_accuracy_and_odd_texts(spark):
    docs = documents(spark, [*((i, made_up(i)) for i in range(600)), *((1000 + i, t) for i, t in enumerate(ODD_TEXTS))])
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(400)] + [(None, 1), (5, None), (7, 1)],
                                   "doc_id bigint, quality int")
    scored = score_quality(docs.selectExpr("*", "'old' AS score"), fit_quality(docs, labels))
    assert scored.columns == [*docs.columns, "score"]
    rows = {r.doc_id: r.score for r in scored.collect()}
    assert len(rows) == 600 + len(ODD_TEXTS) and all(0 <= s <= 1 for s in rows.values())
    right = [(rows[i] >= 0.5) == (i % 3 != 0) for i in range(400, 600)]
    assert sum(right) / len(right) > 0.97


def test_no_labels_and_no_documents(spark):
    docs = documents(spark, [(1, "a")])
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    model = fit_quality(docs, none)
    assert [r.score for r in score_quality(docs, model).collect()] == [0.5]
    assert score_quality(docs.limit(0), model).count() == 0


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(1)
    features = rng.random((4000, 3))
    labels = ((features[:, 0] > 0.5) != (features[:, 1] > 0.5)).astype(int)
    model = fit_additive_model(features[:3000], labels[:3000])
    assert (0, 1) in model.pairs
    assert ((model.scores(features[3000:]) >= 0.5) == labels[3000:]).mean() > 0.9
