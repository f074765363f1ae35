"""Whitening against exact integers and a full eigendecomposition."""

import math

import numpy as np
import pytest

from roadlens.llm.whitening import leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, id string, vector int"


def correlated(n: int, dims: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return (rng.standard_normal((n, dims)) @ rng.standard_normal((dims, dims)) * 0.05 + 0.1).astype(np.float32)


def test_whitened_values_match_a_full_decomposition(spark):
    vectors = correlated(400, 12, 1)
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    rows.append((3, vectors[3].tolist(), None, None))
    odd = [None, [], [0.1] * 5, [None] + [0.1] * 11, [float("nan")] + [0.1] * 11, [float("-inf")] + [0.1] * 11]
    table = spark.createDataFrame(rows + [(1000 + i, v, None, None) for i, v in enumerate(odd)], SCHEMA)
    got = whiten(table).toPandas()

    x = [[math.floor(1024 * float(c)) + 100_000 for c in v] for _, v, *_ in rows]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    centred = np.array(x) - np.array(sums) / n
    spread = centred.T @ centred / n
    values = np.linalg.eigvalsh(spread)[::-1]
    assert len(got) == 8 * n and set(got["n"]) == {n} and got["id"].max() < 1000
    deviations = {i: sum((n * c - s) ** 2 for c, s in zip(v, sums)) for (i, *_), v in zip(rows, x)}
    assert all(int(d) == deviations[i] for i, d in zip(got["id"], got["deviation"]))
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9
    for k, part in got.groupby("component"):
        assert np.allclose(part["explained"], values[k - 1] / np.trace(spread), rtol=1e-10)
    wide = got.drop_duplicates(["id", "component"]).pivot(index="id", columns="component", values="whitened")
    _, vectors = np.linalg.eigh(spread)
    want = centred[:400] @ vectors[:, ::-1][:, :8] / np.sqrt(values[:8])
    assert np.allclose(np.abs(wide.to_numpy()), np.abs(want), atol=1e-8)


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 0], [2, 1, 0, 0, 0], [1, 1 - 1e-9, 1e-3, 1e-6, 0], [7]])
def test_eigenpairs_of_tied_close_and_missing_values(values):
    q, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))
    matrix = q @ np.diag(values).astype(float) @ q.T
    found, vectors = leading_eigenpairs((matrix + matrix.T) / 2, 4)
    want = [v for v in values if v > 0][:4]
    assert np.allclose(found, want, rtol=1e-7)
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-10)


def test_a_large_spectrum_is_numbered_right():
    x = np.random.default_rng(4).standard_normal((500, 200))
    matrix = np.cov(x.T, bias=True)
    found, _ = leading_eigenpairs(matrix, 20)
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:20], rtol=1e-11)


def test_tables_without_spread_give_no_rows(spark):
    for rows in ([], [(1, None, None, None)], [(i, [0.5, 0.25], None, None) for i in range(5)]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_deviations_beyond_64_bits_stay_exact(spark):
    rows = [(1, [2.0**25, 0.0], None, None), (2, [-(2.0**25), 0.0], None, None), (None, [0.0, 0.5], None, None)]
    got = {r.id: int(r.deviation) for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (3 * 2**35) ** 2 + 512**2, 2: (3 * 2**35) ** 2 + 512**2, None: 1024**2}
