"""Whitening against numpy's eigenvectors, and on vectors whose components are known."""

from __future__ import annotations

import numpy as np
import pytest

from eventlens.llm import jobs
from eventlens.llm.embedding_whitening import largest_roots, polynomial_modulo, whiten_embeddings


def whitened(rows, count: int) -> np.ndarray:
    ordered = sorted(rows, key=lambda x: (x.vec_id, x.component))
    return np.array([x.whitened for x in ordered]).reshape(-1, count)


def test_equals_double_precision_eigenvectors(spark, odd_dir):
    table = jobs.read_table(spark, odd_dir, "embeddings").where("embedding is not null").orderBy("vec_id").collect()
    x = np.floor(np.array([r.embedding for r in table], np.float64) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    projected = (x - fit.mean(axis=0)) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    found = jobs.whitened_embeddings(spark, odd_dir).collect()
    own = whitened(found, 4)
    assert np.allclose(own * np.sign((own * projected).sum(axis=0)), projected, atol=1e-8)
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert {(r.vec_id, r.deviation, r.n) for r in found} == {(r.vec_id, int(d), len(fit)) for r, d in zip(table, deviation, strict=True)}
    assert {r.component: r.explained for r in found} == pytest.approx({i + 1: values[-1 - i] / values.sum() for i in range(4)})
    assert max(r.identity_error for r in found) < 1e-9


def test_equal_eigenvalues_copies_and_unusable_rows(spark):
    corners = [[1.0, 0.0, 0.0], [-1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, -1.0, 0.0]]
    bad = [None, [], [1.0, None, 0.0], [float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0], [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate([*corners, *corners[:1] * 9, *bad])]
    found = whiten_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string")).collect()
    assert {(x.vec_id, x.component) for x in found} == {(i, c) for i in range(13) for c in (1, 2)}  # the third direction is flat
    own = whitened(found, 2)[:4]
    assert np.allclose(own.T @ own / 4, np.eye(2)) and {x.n for x in found} == {4} and {x.explained for x in found} == {0.5}


def test_vectors_that_do_not_differ(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten_embeddings(same).count() == whiten_embeddings(same.limit(0)).count() == 0


def test_polynomial_and_roots_of_known_matrices():
    matrix = np.array([[2, 1, 0, 0], [1, 2, 0, 0], [0, 0, 3, 0], [0, 0, 0, 0]])  # eigenvalues 3, 3, 1 and 0
    assert polynomial_modulo(matrix, 10007).tolist() == [1, 10007 - 7, 15, 10007 - 9, 0]
    assert [round(x / 2**96, 9) for x in largest_roots([1, -7, 15, -9, 0], 4)] == [3, 3, 1]
