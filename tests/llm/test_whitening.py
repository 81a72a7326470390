"""Whitening against a decomposition of the same matrix in doubles, and its refinement on hard spectra."""

import numpy as np
import pytest

from equilake.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, n int, component string"


def turned(values, seed):
    """A symmetric matrix in extended precision with these eigenvalues, and its eigenvectors."""
    size = len(values)
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(4):
        q = q @ (3 * np.eye(size) - q.T @ q) / 2
    return q @ np.diag(np.asarray(values, np.longdouble)) @ q.T, q


@pytest.mark.parametrize("values", [
    [9, 5, 3, 2, 1], [7, *(1 + np.arange(20) * 1e-9), 0, 0, 0], np.ones(6), np.zeros(4), 10.0**-np.arange(18), [2.0]])
def test_eigenvectors_of_hard_spectra(values):
    matrix, _ = turned(values, len(values))
    found, x = whitening.eigenvectors(matrix)
    assert np.abs(found - np.sort(np.asarray(values, np.longdouble))[::-1]).max() < 1e-16 * max(1, max(values))
    assert np.abs(matrix @ x - x * found).max() < 1e-16 * max(1, max(values))
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 1e-15


def test_close_eigenvalues_get_their_own_vectors():
    matrix, q = turned([3, 1 + 2e-6, 1 + 1e-6, 1, 0.5], 3)
    assert np.abs(np.abs(whitening.eigenvectors(matrix)[1].T @ q) - np.eye(5)).max() < 1e-10


def test_whitened_vectors_match_a_plain_decomposition(spark):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    good[7] = good[6]  # a repeated vector counts twice
    rows = [(i if i != 3 else None, v.tolist(), 0, "") for i, v in enumerate(good)]
    odd = [None, [], [1.0] * 5, [1.0, None, 1, 1, 1, 1], [float("nan")] * 6, [float("inf"), 0, 0, 0, 0, 0]]
    rows += [(1000 + i, v if v is None else [None if c is None else float(c) for c in v], 0, "") for i, v in enumerate(odd)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), components=4).collect()
    x = np.floor(64 * good.astype(float)) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    plain = (x - x.mean(axis=0)) @ vectors / np.sqrt(values)
    exact = [sum((400 * int(c) - int(s)) ** 2 for c, s in zip(v, x.sum(axis=0))) for v in x]
    assert len(found) == 400 * 4 and {r["n"] for r in found} == {400}
    assert {r["vec_id"] for r in found} == {r[0] for r in rows[:400]}
    ours = np.zeros((400, 4))
    for r in found:
        assert r["identity_error"] < 1e-12
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum())
        row = 3 if r["vec_id"] is None else r["vec_id"]
        assert r["deviation"] == exact[row]
        ours[row, r["component"] - 1] = r["whitened"]
    signs = np.sign((ours * plain[:, :4]).sum(axis=0))
    assert np.abs(ours * signs - plain[:, :4]).max() < 1e-8


def test_huge_entries_and_missing_variance(spark):
    rows = [(1, [3e38, 0.0], 0, ""), (2, [0.0, 0.0], 0, ""), (3, [1.0, 0.0], 0, "")]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all((r["whitened"] is None) == (r["component"] == 2) for r in found) and len(found) == 6
    assert {r["deviation"] for r in found} == {None}
    single = whitening.whiten(spark.createDataFrame(rows[1:2], SCHEMA)).collect()
    assert [(r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in single] == [(0, None, 0.0, None)] * 2


def test_no_usable_vectors(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None, 0, "")], SCHEMA)).count() == 0
