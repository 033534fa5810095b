"""A text quality classifier that adds up lookup tables.

The model is a generalised additive one: a table per feature and tables for a
few pairs of features, indexed by bins. Shallow trees are boosted one feature
at a time, in turn, so that related features share what they explain; pairs are
then fitted to what is left. A score is the sum of the entries of a text's bins.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.sources.tables import read_table

UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
DIGITS, SYMBOLS, STOPS = b"0123456789", b"#*$%&|<>=_~^@+\\/{}[]", b".,;:?\"'()-"
CLASSES = (UPPER, LOWER, DIGITS, SYMBOLS, STOPS, b"!", b"\n", bytes(range(128, 256)))


def text_features(text: str | bytes | None) -> list[float]:
    """Shares and averages that describe how a text is written: characters by
    class, word lengths, repeated words and lines. All are 0 for an empty text."""
    data = text.encode() if isinstance(text, str) else text or b""
    words, lines = data.split(), data.split(b"\n")
    n, size = len(words), max(1, len(data))
    often = Counter(words)
    return [
        *((len(data) - len(data.translate(None, kind))) / size for kind in CLASSES),
        math.log1p(n),
        sum(map(len, words)) / max(1, n),
        len(often) / max(1, n),
        max(often.values(), default=0) / max(1, n),
        sum(map(operator.eq, words, words[1:])) / max(1, n),
        1 - len(set(lines)) / len(lines),
        sum(map(bytes.istitle, words)) / max(1, n),
        n / len(lines) if n else 0.0,
    ]


@dataclass
class AdditiveModel:
    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)  # per feature, the upper ends of its bins
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)  # over coarser bins

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x) for e, x in zip(self.edges, features.T)], axis=1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability of good quality, by row of ``features``."""
        total = np.full(len(features), self.base)
        if self.edges and len(features):
            bins = self.bins(features)
            total += sum(table[bins[:, f]] for f, table in enumerate(self.tables))
            total += sum(table[bins[:, a] // COARSE, bins[:, b] // COARSE] for (a, b), table in self.pairs.items())
        return 1 / (1 + np.exp(-total))


BINS, COARSE = 32, 4


def leaf(gradient, weight):
    return gradient / (weight + 5.0)


def gain(gradient, weight):
    return gradient ** 2 / (weight + 5.0)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, splits: int = 2) -> np.ndarray:
    """A step function over ordered bins with at most ``splits`` steps, each
    put where it gains most."""
    cuts = [0, len(gradient)]
    for _ in range(splits):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            g, w = np.cumsum(gradient[a:b]), np.cumsum(weight[a:b])
            if b - a > 1:
                won = gain(g[:-1], w[:-1]) + gain(g[-1] - g[:-1], w[-1] - w[:-1]) - gain(g[-1], w[-1])
                best = max(best, (won.max(), a + 1 + int(won.argmax())), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted({*cuts, best[1]})
    return np.concatenate([np.full(b - a, leaf(gradient[a:b].sum(), weight[a:b].sum()))
                           for a, b in zip(cuts, cuts[1:])])


def pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree over a grid of bins that splits rows once and then each
    part by columns; and what it gains."""
    best = (0.0, np.zeros_like(gradient))
    for cut in range(1, len(gradient)):
        halves = [(gradient[:cut].sum(0), weight[:cut].sum(0)), (gradient[cut:].sum(0), weight[cut:].sum(0))]
        steps = [shallow_tree(g, w, 1) for g, w in halves]
        won = sum(float((s * g).sum()) for s, (g, _) in zip(steps, halves))
        if won > best[0]:
            best = (won, np.concatenate([np.tile(steps[0], (cut, 1)), np.tile(steps[1], (len(gradient) - cut, 1))]))
    return best


def fit_additive_model(features: np.ndarray, labels: np.ndarray, cycles: int = 60, pairs: int = 5,
                       rate: float = 0.2) -> AdditiveModel:
    """Fit to 0/1 ``labels``. Without rows every score is 0.5."""
    if not len(labels):
        return AdditiveModel()
    odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)
    model = AdditiveModel(math.log(odds))
    model.edges = [np.unique(np.quantile(x, np.arange(1, BINS) / BINS)) for x in features.T]
    model.tables = [np.zeros(BINS) for _ in model.edges]
    bins = model.bins(features)
    total = np.full(len(labels), model.base)

    def slopes(index, shape):
        p = 1 / (1 + np.exp(-total))
        size = int(np.prod(shape))
        return (np.bincount(index, labels - p, size).reshape(shape),
                np.bincount(index, p * (1 - p), size).reshape(shape))

    for _ in range(cycles):
        for f, table in enumerate(model.tables):
            step = rate * shallow_tree(*slopes(bins[:, f], (BINS,)))
            table += step
            total += step[bins[:, f]]

    side = BINS // COARSE
    cells = {(a, b): bins[:, a] // COARSE * side + bins[:, b] // COARSE
             for a, b in combinations(range(len(model.tables)), 2)}
    gains = {pair: pair_tree(*slopes(cell, (side, side)))[0] for pair, cell in cells.items()}
    model.pairs = {pair: np.zeros((side, side)) for pair in sorted(gains, key=gains.get)[-pairs:]}
    for _ in range(cycles // 2):
        for pair, table in model.pairs.items():
            step = rate * pair_tree(*slopes(cells[pair], (side, side)))[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> AdditiveModel:
    """Fit to the texts of ``docs (doc_id, text)`` with ``labels (doc_id,
    quality)``.

    At most ``max_rows`` labelled ids are used, those with the smallest hashes,
    so that the driver can hold their features. Null labels and ids are
    ignored; of several labels for one id the lowest counts.
    """
    chosen = (labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def measure(stream):
        for batch in stream:
            rows = np.array([text_features(t) for t in batch.column("text").to_pylist()], float)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(rows), pa.list_(pa.float64())), batch.column("quality").cast(pa.int32())],
                ["features", "quality"])

    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    rows = known.mapInArrow(measure, "features array<double>, quality int").collect()
    rows.sort()
    return fit_additive_model(np.array([r["features"] for r in rows]), np.array([r["quality"] for r in rows]))


def score_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text") -> DataFrame:
    """The rows and columns of ``docs`` with ``score``, from 0 to 1, higher for
    better texts; a column of that name is replaced. Only the text is read, and
    null and empty texts get the score of a text without words."""
    rows = docs.drop("score")

    def score(stream):
        for batch in stream:
            texts = batch.column(text_col).cast(pa.binary()).to_pylist()
            scores = model.scores(np.array([text_features(t) for t in texts], float))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return rows.mapInArrow(score, T.StructType([*rows.schema, T.StructField("score", T.DoubleType())]))


def remainder(doc_id: str, of: int):
    """A fixed, even split of documents: CRC-32 of the id as text, modulo ``of``."""
    return F.crc32(F.col(doc_id).cast("string")) % of


def document_quality(spark, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """The quality score of every document. A quarter of the documents is held
    out: their labels are not learned."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").filter(remainder("doc_id", 4) != 2)
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", (F.coalesce(remainder("doc_id", 4), F.lit(0)) == 2).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
