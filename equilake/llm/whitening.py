"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are first turned into whole numbers (``floor(64 * c) + 1000000``), so that sums
and products over any number of rows and tasks are exact and don't depend on their order.
Tasks centre the vectors before they multiply them, and only sums of the size of the
covariance matrix reach the Spark driver.

The matrix is decomposed in mixed precision. Single-precision eigenvectors are the start;
each refinement step corrects all of them at once by matrix products in extended precision
and roughly squares the error. Eigenvectors whose eigenvalues are too close for that step
are found by a small problem of their own, inside the space that they span.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with the tasks, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCALE, SHIFT = 64, 1_000_000
MAX_COMPONENTS = 32
# Whole numbers beyond this are taken as it. No usual embedding comes near.
LIMIT = 2**45
STEPS = 12


def whole_numbers(batch: pa.RecordBatch, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``batch`` with a usable vector of ``dims`` entries, and those vectors."""
    column = batch.column("embedding")
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), dims), False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(rows)).flatten().cast(pa.float64())
    vectors = pc.fill_null(values, float("nan")).to_numpy(zero_copy_only=False).reshape(len(rows), dims)
    usable = np.isfinite(vectors).all(axis=1)
    scaled = np.floor(SCALE * vectors[usable]).clip(-LIMIT, LIMIT)
    return rows[usable], scaled.astype(np.int64) + SHIFT


def exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left.T @ right`` of whole numbers without rounding."""
    largest = max((int(np.abs(m).max()) for m in (left, right) if m.size), default=0)
    if largest * largest * len(left) < 2**53:  # exact in doubles, which multiply fastest
        return (left.astype(float).T @ right.astype(float)).astype(np.int64).astype(object)
    return left.astype(object).T @ right.astype(object)


def _partial_sums(vectors: DataFrame, dims: int | None, centre: np.ndarray | None) -> DataFrame:
    """``dims``, ``cell`` and ``total`` of every task: the number of vectors (cell -1), then
    sums per dimension, or, around ``centre``, the products of every two dimensions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            lengths = pc.unique(pc.list_value_length(batch.column("embedding")).drop_null()).to_pylist()
            for size in lengths if dims is None else [dims]:
                _, x = whole_numbers(batch, size)
                if centre is None:
                    found = x.sum(axis=0).astype(object)
                else:
                    found = exact_product(x - centre, x - centre).ravel()
                n, sums = totals.get(size, (0, 0))
                totals[size] = n + len(x), sums + found
        for size, (n, sums) in totals.items():
            yield pa.RecordBatch.from_pydict({
                "dims": [size] * (len(sums) + 1), "cell": range(-1, len(sums)),
                "total": pa.array([Decimal(int(v)) for v in (n, *sums)], pa.decimal128(38, 0))},
                pa.schema([("dims", pa.int32()), ("cell", pa.int32()), ("total", pa.decimal128(38, 0))]))

    rows = vectors.select("embedding").mapInArrow(run, "dims int, cell int, total decimal(38,0)")
    return rows.groupBy("dims", "cell").agg(F.sum("total").alias("total"))


def _fit_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of usable vectors and their exact sums, for the commonest length."""
    sums = _partial_sums(vectors, None, None).persist()
    best = sums.filter("cell = -1 and total > 0").orderBy(F.desc("total"), F.desc("dims")).first()
    cells = [] if best is None else sums.filter(F.col("dims") == best["dims"]).orderBy("cell").collect()
    sums.unpersist()
    totals = [int(r["total"]) for r in cells]
    return (totals[0], np.array(totals[1:], object)) if totals else (0, np.zeros(0, object))


def _covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance matrix in extended precision, rounded once from exact sums."""
    dims = len(sums)
    centre = np.array([(2 * int(s) + n) // (2 * n) for s in sums], np.int64)
    rows = _partial_sums(vectors, dims, centre).filter("cell >= 0").orderBy("cell").collect()
    products = np.array([int(r["total"]) for r in rows], object).reshape(dims, dims)
    left = sums - n * centre.astype(object)  # what the rounded centre leaves of each sum
    return _extended(n * products - np.outer(left, left)) / np.longdouble(n) / np.longdouble(n)


def _extended(numbers: np.ndarray) -> np.ndarray:
    """Whole numbers of any size in extended precision."""
    high = numbers // 2**48
    top = np.array([float(int(v) >> 48) for v in high.ravel()], np.longdouble) * np.longdouble(2.0**48)
    middle = np.array([int(v) & (2**48 - 1) for v in high.ravel()], np.longdouble)
    low = np.array([int(v) & (2**48 - 1) for v in numbers.ravel()], np.longdouble)
    return ((top + middle) * np.longdouble(2.0**48) + low).reshape(numbers.shape)


def _close_runs(values: np.ndarray, tolerance: float) -> list[np.ndarray]:
    """Places of eigenvalues that follow each other within ``tolerance``, two or more each."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > tolerance) + 1
    return [run for run in np.split(order, cuts) if len(run) > 1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    Iterative refinement after Ogita and Aishima: with ``r = 1 - x'x`` and ``s = x'ax``, the
    correction of vector j along i is ``(s_ij + v_j r_ij) / (v_j - v_i)``. It is written here
    as half of ``r_ij``, which restores right angles, plus a rotation; where eigenvalues lie
    within the step's error bound, the rotation is left out. Such clusters are then turned
    within their own space by a small eigenproblem, shifted by their mean so that their
    small differences keep full precision.
    """
    dims = len(matrix)
    scale = np.abs(matrix).max(initial=0) or np.longdouble(1)
    a = np.asarray(matrix, np.longdouble) / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one, precision = np.eye(dims, dtype=np.longdouble), np.finfo(np.longdouble).eps
    for _ in range(STEPS):
        r = one - x.T @ x
        s = x.T @ a @ x
        r, s = (r + r.T) / 2, (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        error = np.sqrt(((s - np.diag(values)) ** 2).sum()) + np.sqrt((r ** 2).sum())
        if error < 8 * dims * precision:
            break
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > 2 * error
        turned = (s + (values[None, :] + values[:, None]) / 2 * r) / np.where(apart, gap, 1)
        x = x + x @ (r / 2 + np.where(apart, turned, 0))
        for run in _close_runs(values, 2 * error):
            inside = x[:, run]
            mean = values[run].mean()
            small = inside.T @ (a @ inside - mean * inside)
            width = np.abs(small).max()
            if width > 4 * dims * precision:  # else equal as far as can be told
                turn = np.linalg.eigh(((small + small.T) / (2 * width)).astype(float))[1]
                x[:, run] = inside @ turn.astype(np.longdouble)
    x = x @ (3 * one - x.T @ x) / 2  # right angles to the last digit
    x = x / np.sqrt((x ** 2).sum(axis=0))
    values = np.einsum("ij,ij->j", x, a @ x) * scale
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def _projected(x: np.ndarray, n: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Centred vectors along ``axes``. The centre is taken off in two parts, so nothing of
    the small differences is lost beside the large common shift."""
    whole = np.array([int(s) // n for s in sums], np.int64)
    rest = np.array([(int(s) % n) / n for s in sums])
    return ((x - whole) - rest) @ axes


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The exact sum of ``(n * x - sums) ** 2`` of each vector; None where it needs over 63 bits."""
    reach = n * int(np.abs(x).max(initial=0)) + max((abs(int(s)) for s in sums), default=0)
    if reach < 2**62:
        away = n * x - sums.astype(np.int64)
        if int(np.abs(away).max(initial=0)) ** 2 * len(sums) < 2**63:
            return (away * away).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums) ** 2).sum(axis=1)
    return [int(v) if v < 2**63 else None for v in exact]


def _identity_error(vectors: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> float | None:
    """Largest distance of the whitened rows' measured covariance from the identity."""
    dims, size = len(sums), axes.shape[1]
    if not size:
        return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            w = _projected(whole_numbers(batch, dims)[1], n, sums, axes)
            total += np.vstack([w.T @ w, w.sum(axis=0)])
        yield pa.RecordBatch.from_pydict({"cell": pa.array(range(total.size), pa.int32()), "total": total.ravel()})

    rows = (vectors.select("embedding").mapInArrow(run, "cell int, total double")
            .groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").collect())
    total = np.array([r["total"] for r in rows]).reshape(size + 1, size) / n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = MAX_COMPONENTS) -> DataFrame:
    """Whitened components of every usable row of ``vectors`` (``vec_id``, ``embedding``).

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (vectors that the
    fit used, which are all usable ones), ``deviation`` (exact squared distance of ``n`` times
    the vector from the sum of all), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the whitened covariance is from the identity).

    * Rows without a vector, or with a null or non-finite entry, are left out, and so are
      vectors of another length than most. Without usable rows the result is empty.
    * Repeated rows count and are returned as often as they occur; a null ``vec_id`` stays.
    * A component without variance (fewer different vectors than dimensions) has null
      ``whitened`` values and doesn't count for ``identity_error``.
    * ``deviation`` is null where it doesn't fit into 63 bits.

    The table is read four times. Memory in tasks and on the Spark driver grows with the
    square of the vectors' length and not with their number.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    n, sums = _fit_sums(vectors)
    if not n or not len(sums):
        return vectors.sparkSession.createDataFrame([], schema)
    dims = len(sums)
    values, x = eigenvectors(_covariance(vectors, n, sums))
    trace = max(values.sum(), np.longdouble(0))
    size = min(components, dims)
    with_variance = int((values[:size] > trace * dims * 1e-17).sum())
    axes = (x[:, :with_variance] / np.sqrt(values[:with_variance])).astype(float)
    explained = [float(v / trace) if trace else 0.0 for v in values[:size]]
    error = _identity_error(vectors, n, sums, axes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = whole_numbers(batch, dims)
            flat = pa.array(_projected(x, n, sums, axes).ravel())
            ends = pa.array(np.arange(len(rows) + 1) * with_variance, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)), pa.array(_deviations(x, n, sums), pa.int64()),
                 pa.ListArray.from_arrays(ends, flat)], ["vec_id", "deviation", "values"])

    whitened = vectors.select("vec_id", "embedding").mapInArrow(
        run, f"vec_id {kind}, deviation bigint, values array<double>")
    shares = F.array(*[F.lit(v) for v in explained])
    return (whitened.select("*", F.posexplode(shares).alias("at", "explained"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation",
                    F.get("values", F.col("at")).alias("whitened"), "explained",
                    F.lit(error).cast("double").alias("identity_error")))
