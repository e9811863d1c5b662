"""Whitened embeddings equal a plain eigendecomposition and have a covariance of one."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest

from estrela.llm.whitening import COMPONENTS, jacobi_columns, pivoted_cholesky, whiten

SCHEMA = "vec_id bigint, embedding array<float>, x string, component string"


def _expected(vectors):
    x = np.floor(256 * np.asarray(vectors, dtype=np.float32).astype(np.float64)).astype(np.int64)
    fit = np.unique(x, axis=0)
    variances, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    order = np.argsort(-variances)[:COMPONENTS]
    return x, fit, (x - fit.mean(axis=0)) @ axes[:, order] / np.sqrt(variances[order]), variances[order] / variances.sum()


def test_components_equal_an_eigendecomposition(spark):
    vectors = np.random.RandomState(3).normal(size=(300, 9)) * np.linspace(1, 3, 9)
    vectors[200:] = vectors[:100]  # copies count once
    found = whiten(spark.createDataFrame([(i, v.tolist(), "a", "b") for i, v in enumerate(vectors)], SCHEMA)).toPandas()
    x, fit, whitened, explained = _expected(vectors)
    values = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert values.shape == (300, COMPONENTS) and np.abs(np.abs(values) - np.abs(whitened)).max() < 1e-9
    assert found[found.vec_id == 0].sort_values("component").explained.to_numpy() == pytest.approx(explained)
    deviations = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert (found[found.component == 1].set_index("vec_id").deviation.sort_index().to_numpy() == deviations).all()
    assert (found.n == 200).all() and found.identity_error.nunique() == 1 and found.identity_error.max() < 1e-9


def test_factor_of_dependent_directions():
    values = np.random.RandomState(4).normal(size=(80, 3)) @ np.random.RandomState(5).normal(size=(3, 8))
    covariance = np.cov(values.T, bias=True)
    factor = pivoted_cholesky(covariance)
    assert factor.shape == (8, 3) and np.abs(factor @ factor.T - covariance).max() < 1e-12
    products = jacobi_columns(factor).T @ jacobi_columns(factor)
    assert np.abs(products - np.diag(np.linalg.eigvalsh(covariance)[:-4:-1])).max() < 1e-12


def test_odd_vectors(spark):
    rows = [(0, None), (1, []), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [1.0, 2.0]), (6, [1.0, 2.0]),
            (7, [3.0, 4.0]), (8, [1.0, 1.0, 1.0]), (5, [1.0, 2.0]), (None, [0.0, 0.0])]
    found = whiten(spark.createDataFrame([(i, v, None, None) for i, v in rows], SCHEMA)).toPandas()
    # The three distinct pairs span two directions; the single vector of three components spans none.
    assert sorted(found.vec_id.fillna(-1)) == [-1, -1, 5, 5, 5, 5, 6, 6, 7, 7]
    assert (found.n == 3).all() and found.explained.unique().sum() == pytest.approx(1)
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0


def test_blocks_in_a_process_that_imports_nothing_else():
    batch = pa.RecordBatch.from_pydict({"x": [[1, 2], [3], [4, 5]]})
    sent = pa.BufferOutputStream()
    with pa.ipc.new_stream(sent, batch.schema) as stream:
        stream.write_batch(batch)
    code = """
import sys
import pyarrow as pa
from estrela.llm.whitening import _blocks
batch = pa.ipc.open_stream(sys.stdin.buffer.read()).read_next_batch()
assert [(dims, rows.tolist(), x.tolist()) for dims, rows, x in _blocks(batch)] == [(1, [1], [[3]]), (2, [0, 2], [[1, 2], [4, 5]])]
"""
    subprocess.run([sys.executable, "-c", code], input=sent.getvalue().to_pybytes(), check=True, timeout=120)
