"""Whiten embeddings: decorrelated components of unit variance, from exact sums.

Each entry ``c`` counts as the whole number floor(64 c) + 1000000.  Tasks add up
products of these numbers exactly, so the covariance does not depend on how rows
are spread.  Its eigenvalues are the roots of its exact characteristic polynomial;
tasks compute the polynomial modulo one prime each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.characteristic import PLACES, combined, null_vectors, polynomial_modulo, positive_roots, primes, primes_needed
from queuelens.llm.staging import table

SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 32
# Entries beyond this count as this; SHIFT is left out of all sums, which it would not change.
_LARGEST = float(2**62)
_ROWS_AT_ONCE = 4096
_LIMB = 60
_PRIMES_AT_ONCE = 8

_RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double"


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: row count, sums by dimension, unit ``axes`` and their variances."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``whole``, floor(64 c) of each entry, of the complete and finite vectors."""
    c = F.col("embedding")
    finite = F.forall(c, lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    scaled = F.transform(c, lambda v: F.floor(F.greatest(F.least(v.cast("double") * SCALE, F.lit(_LARGEST)), F.lit(-_LARGEST))))
    return vectors.where(c.isNotNull() & finite).select(F.col("vec_id").cast("long"), scaled.cast("array<long>").alias("whole"))


def _matrices(batches: Iterator[pa.RecordBatch], width: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of rows and their vectors as a matrix; shorter vectors end in zeros."""
    for batch in batches:
        for row in range(0, batch.num_rows, _ROWS_AT_ONCE):
            part = batch.slice(row, _ROWS_AT_ONCE)
            lengths = part.column("whole").value_lengths().to_numpy()
            out = np.zeros((len(lengths), max(width, int(lengths.max()))), np.int64)
            out[np.arange(out.shape[1]) < lengths[:, None]] = part.column("whole").flatten().to_numpy()
            yield part, out


def _add_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the products of each two dimensions; dimension 0 is 1 in every row."""
    total = np.zeros((1, 1), object)
    for _, whole in _matrices(batches):
        rows = np.hstack([np.ones((len(whole), 1), np.int64), whole])
        small = np.abs(rows).max(axis=1) <= 2**20  # their sums are exact in double precision
        part = (rows[small].T.astype(float) @ rows[small].astype(float)).astype(np.int64).astype(object)
        large = rows[~small].astype(object)
        if len(large):
            part = part + large.T @ large
        if len(part) > len(total):
            total, part = part, total
        total[:len(part), :len(part)] += part
    if total[0, 0]:
        limbs = [
            (i, j, place, (value >> (_LIMB * place)) if place == 2 else (value >> (_LIMB * place)) & (2**_LIMB - 1))
            for i, row in enumerate(total.tolist())
            for j, value in enumerate(row[:i + 1])
            for place in range(3)
        ]
        columns = zip(*((i, j, place, limb) for i, j, place, limb in limbs if limb), strict=True)
        yield pa.RecordBatch.from_pydict({k: pa.array(c, pa.int64()) for k, c in zip(("i", "j", "place", "total"), columns, strict=True)})


def _product_sums(whole: DataFrame) -> np.ndarray:
    """The exact matrix of ``_add_products`` over all rows; its size is that of a vector, squared."""
    parts = whole.mapInArrow(_add_products, "i long, j long, place long, total long")
    rows = parts.groupBy("i", "j", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    size = max((r["i"] for r in rows), default=0) + 1
    sums = np.zeros((size, size), object)
    for r in rows:
        sums[r["i"], r["j"]] += int(r["total"]) << (_LIMB * r["place"])
    return sums + np.tril(sums, -1).T


def _modulo_primes(matrix: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, _PRIMES_AT_ONCE):
                part = batch.column(0).slice(row, _PRIMES_AT_ONCE)
                rest = polynomial_modulo(matrix, part.to_numpy()).tolist()
                yield pa.RecordBatch.from_arrays([part, pa.array(rest, pa.list_(pa.int64()))], names=["prime", "rest"])

    return run


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """det(x - ``matrix``) of a symmetric whole-number matrix without negative eigenvalues, constant first."""
    moduli = primes(primes_needed(matrix))
    dealt = spark.createDataFrame([(p,) for p in moduli], "prime long").repartition(-(-len(moduli) // _PRIMES_AT_ONCE))
    rows = dealt.mapInArrow(_modulo_primes(matrix), "prime long, rest array<long>").collect()
    return combined((r["prime"], r["rest"]) for r in rows)


def fit_whitening(whole: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Up to ``components`` axes of largest variance over all rows of ``whole``; axes without variance are left out."""
    sums = _product_sums(whole)
    n, first = int(sums[0, 0]), sums[0, 1:]
    scatter = n * sums[1:, 1:] - np.outer(first, first)  # n * n times the covariance
    trace = int(np.trace(scatter)) if len(scatter) else 0
    if not trace:
        return Whitening(n, first, np.zeros((0, len(first))), np.zeros(0), np.zeros(0))
    roots = positive_roots(characteristic_polynomial(whole.sparkSession, scatter), components)
    variances = np.array([root / (n * n << PLACES) for root in roots])
    return Whitening(n, first, null_vectors(scatter, roots), variances, np.array([root / (trace << PLACES) for root in roots]))


def _centred(whole: np.ndarray, fitted: Whitening) -> tuple[np.ndarray, list[int | None]]:
    """``n`` times each vector less the sums, and the sum of its squares (None beyond 64 bits)."""
    most = max([1, *map(abs, fitted.sums.tolist())]) + fitted.n * int(np.abs(whole).max(initial=0))
    if most**2 * max(1, whole.shape[1]) < 2**63:
        away = fitted.n * whole - fitted.sums.astype(np.int64)
        return away, (away * away).sum(axis=1).tolist()
    away = fitted.n * whole.astype(object) - fitted.sums
    return away, [d if d < 2**63 else None for d in (away * away).sum(axis=1).tolist()]


def _whiten(fitted) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f: Whitening = fitted.value
        k = len(f.variances)
        for part, whole in _matrices(batches, len(f.sums)):
            away, deviation = _centred(whole, f)
            white = (away / f.n).astype(float) @ f.axes.T / np.sqrt(f.variances)
            columns = {
                "vec_id": part.column("vec_id").take(pa.array(np.repeat(np.arange(len(white)), k))),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(white))),
                "n": pa.array(np.full(white.size, f.n)),
                "deviation": pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(len(white)), k))),
                "whitened": pa.array(white.ravel()),
                "explained": pa.array(np.tile(f.explained, len(white))),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _add_whitened(fitted) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of the products of each two whitened components; component 0 is 1 in every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f: Whitening = fitted.value
        total = np.zeros((len(f.variances) + 1,) * 2)
        for _, whole in _matrices(batches, len(f.sums)):
            white = (_centred(whole, f)[0] / f.n).astype(float) @ f.axes.T / np.sqrt(f.variances)
            rows = np.hstack([np.ones((len(white), 1)), white])
            total += rows.T @ rows
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_pydict({"i": pa.array(i.ravel()), "j": pa.array(j.ravel()), "total": pa.array(total.ravel())})

    return run


def whitening_error(whole: DataFrame, fitted) -> float:
    """Largest absolute entry of the whitened rows' covariance minus the identity; 0 without components."""
    parts = whole.mapInArrow(_add_whitened(fitted), "i long, j long, total double")
    size = len(fitted.value.variances) + 1
    sums = np.zeros((size, size))
    for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        sums[r["i"], r["j"]] = r["total"]
    means = sums[0, 1:] / fitted.value.n
    return float(np.abs(sums[1:, 1:] / fitted.value.n - np.outer(means, means) - np.eye(size - 1)).max(initial=0))


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The rows of ``vectors`` (``vec_id``, ``embedding``) in up to ``components`` whitened components.

    One result row per vector and component, numbered from 1 by falling variance:
    ``n`` vectors, ``deviation`` (n squared times the vector's squared distance from
    the mean; NULL beyond 64 bits), ``whitened``, the share ``explained`` of all variance,
    and ``identity_error``, how far the result is from uncorrelated unit variance.

    Vectors that are NULL or hold NULL or non-finite entries are left out.  Shorter
    ones end in zeros; entries beyond 2**56 count as that.  Repeated rows count
    each.  Components without variance have no rows, so equal vectors, a single one
    or an empty table give none.
    """
    whole = whole_vectors(vectors)
    fitted = fit_whitening(whole, components)
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)
    rows = whole.mapInArrow(_whiten(shared), _RESULT)
    if not len(fitted.variances):
        return rows.where(F.lit(False)).withColumn("identity_error", F.lit(0.0))
    return rows.withColumn("identity_error", F.lit(whitening_error(whole, shared)))


def whitening_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector of ``embeddings`` in its 32 whitened components."""
    return whitened(table(spark, folder, "embeddings"))
