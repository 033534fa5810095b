"""Whitening of embeddings with exact covariances.

Entries are counted in steps of 1/64, as whole numbers. A task writes each
dimension of its rows as bit planes, packed into machine words: bit ``a`` of
dimension ``i`` in all rows is one row of words. The number of ones that two planes
share, times the weights of their bits, adds up to the exact sum of products of
two dimensions. These sums are whole numbers however the rows are spread, so
the covariances do not depend on the order of additions. They are centred as
whole numbers and only then become the matrix whose eigenvectors whiten.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.sources.tables import read_table

STEPS = 64
SHIFT = 1_000_000
FURTHEST = 1 << 42  # entries in steps beyond this count as this
NEGLIGIBLE = 1e-12  # variance, as a share of the largest, that counts as none


class Whitening(NamedTuple):
    """What whitens vectors: their number and sums, and per component the axis,
    its variance and its share of the total variance."""

    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def steps(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have finite entries only, and these as whole numbers. All
    vectors of the column have one length."""
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(column), -1)
    finite = np.isfinite(entries).all(axis=1)  # a null entry has become NaN
    return finite, np.clip(np.floor(STEPS * entries[finite]), -FURTHEST, FURTHEST).astype(np.int64) + SHIFT


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact sums of products of all columns, of which the lower triangle is
    left 0. A column of ones comes first, so row 0 holds the number of rows and
    the sums of the columns."""
    low = np.concatenate(([0], x.min(axis=0)))
    shifted = np.column_stack((np.ones(len(x), np.int64), x)) - low
    bits = int(shifted.max()).bit_length()
    exact = np.int64 if 2 * bits + len(x).bit_length() < 63 else object
    weights = np.array([1 << a for a in range(bits)], exact)

    planes = np.zeros((len(low), bits, -(-len(x) // 64) * 8), np.uint8)
    for a in range(bits):
        packed = np.packbits((shifted >> a & 1).astype(np.uint8), axis=0)
        planes[:, a, :len(packed)] = packed.T
    planes = planes.view(np.uint64)

    products = np.zeros((len(low), len(low)), object)
    for i in range(len(low)):
        for a in range(bits):
            shared = np.bitwise_count(planes[i:] & planes[i, a]).sum(axis=2, dtype=np.int64)
            products[i, i:] += (shared.astype(exact) @ weights * weights[a]).astype(object)
    low, sums = low.astype(object), products[0].copy()
    return products + np.triu(np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low))


def summed(parts: DataFrame) -> dict[tuple[int, int], object]:
    """The sum over all tasks of each entry of a matrix of dimensions."""
    return {(r["i"], r["j"]): r["value"] for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()}


def usual_length(vectors: DataFrame, vector_col: str) -> int:
    sizes = vectors.groupBy(F.size(vector_col).alias("size")).count().filter("size > 0")
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return usual["size"] if usual else 0


def usable(vectors: DataFrame, id_col: str, vector_col: str, size: int) -> DataFrame:
    return vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(F.size("vector") == size)


def fit_whitening(vectors: DataFrame, components: int = 32, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> Whitening:
    """The whitening that all vectors of the table give, with at most
    ``components`` components, largest variance first.

    Vectors that are null, hold a null or non-finite entry or have another
    length than most are left out. Repeated rows count each time. Components
    without variance are left out, so equal vectors, one vector or none give no
    components. The driver gets one sum for each pair of dimensions.
    """
    size = usual_length(vectors, vector_col)

    def scatter(stream):
        total = 0
        for batch in stream:
            x = steps(batch.column("vector"))[1]
            if len(x):
                total = total + cross_products(x)
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j], pa.decimal128(38))], ["i", "j", "value"])

    sums = summed(usable(vectors, id_col, vector_col, size).mapInArrow(scatter, "i int, j int, value decimal(38,0)"))
    n = int(sums.get((0, 0), 0))
    if not n:
        return Whitening(0, [], np.zeros((size, 0)), np.zeros(0), np.zeros(0))
    means = [int(sums[0, i]) for i in range(1, size + 1)]
    covariance = np.zeros((size, size))
    for (i, j), value in sums.items():
        if i:
            centred = n * int(value) - means[i - 1] * means[j - 1]
            covariance[i - 1, j - 1] = covariance[j - 1, i - 1] = centred / n ** 2
    variances, axes = np.linalg.eigh(covariance)
    best = [k for k in np.argsort(-variances)[:components] if variances[k] > NEGLIGIBLE * variances[-1]]
    return Whitening(n, means, axes[:, best], variances[best], variances[best] / max(np.trace(covariance), 1e-300))


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, deviation, whitened)`` for each vector that ``fit_whitening`` would
    use. ``deviation`` is the exact sum of squares of ``n * x - sum`` over all
    dimensions, ``whitened`` has one number a component."""
    n, size = model.count, len(model.sums)
    centres = np.array([s // n for s in model.sums], np.int64)
    rest = np.array([s % n for s in model.sums], object)
    scaled = model.axes / np.sqrt(model.variances)

    def project(stream):
        for batch in stream:
            finite, x = steps(batch.column("vector"))
            off = x - centres
            most = int(np.abs(off).max(initial=0))
            exact = np.int64 if most * max(most, n) * max(size, 1) < 1 << 62 else object
            whole = off.astype(exact)
            squares, mixed = (whole * whole).sum(axis=1).astype(object), (whole @ rest.astype(exact)).astype(object)
            deviation = n * n * squares - 2 * n * mixed + int((rest * rest).sum())
            numbers = ((off - (rest / n).astype(float)) @ scaled).ravel()
            width = scaled.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").filter(pa.array(finite)), pa.array(deviation, pa.decimal128(38)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * width, pa.int32()), pa.array(numbers))],
                ["id", "deviation", "whitened"])

    rows = usable(vectors, id_col, vector_col, size) if n else vectors.sparkSession.createDataFrame([], "id bigint, vector array<float>")
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(project, f"id {id_type}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of whitened vectors is from the identity: the largest
    absolute difference of an entry. 0 without vectors or components."""

    def products(stream):
        total = 0.0
        for batch in stream:
            column = batch.column("whitened")
            if len(column):
                x = column.flatten().to_numpy().reshape(len(column), -1)
                x = np.column_stack((np.ones(len(x)), x))
                total = total + x.T @ x
        if isinstance(total, np.ndarray):
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())],
                                             ["i", "j", "value"])

    sums = summed(whitened.select("whitened").mapInArrow(products, "i int, j int, value double"))
    n = sums.get((0, 0), 0)
    return max((abs(v / n - sums[0, i] * sums[0, j] / n ** 2 - (i == j)) for (i, j), v in sums.items() if i and j), default=0.0)


def whitened_embeddings(spark, tables_dir: str) -> DataFrame:
    """Every usable embedding, one row a component."""
    vectors = read_table(spark, tables_dir, "embeddings")
    model = fit_whitening(vectors)
    rows = whiten(vectors, model)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.select(
        F.col("id").alias("vec_id"), F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        F.posexplode("whitened").alias("at", "whitened"),
    ).select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"), "deviation",
             "whitened", F.get(explained, "at").alias("explained"), F.lit(identity_error(rows)).alias("identity_error"))
