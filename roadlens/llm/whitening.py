"""Whitening of embeddings: centred on their mean and scaled to unit variance along the
leading principal components.

Spark adds up the exact sums and the covariance of all vectors, whose size depends on the
number of dimensions alone. Its leading eigenvalues are found by slicing the spectrum: an
LDL' factorisation of the covariance less a shift has as many negative pivots as there are
eigenvalues below the shift, so halving an interval closes in on the k-th one. Rayleigh
quotient iteration then converges cubically to its eigenvector, and a last pair of counts
certifies that it is the k-th.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.frames import read_table

COMPONENTS = 8
# Entries are taken as whole numbers, so that sums over any number of rows are exact.
SCALE, OFFSET = 1024, 100_000
# Entries beyond this count as this, so that their sums stay within 64 bits.
LARGEST = 2**40
# Entries worked on at a time.
ENTRIES = 1 << 20
# Relative width within which two eigenvalues count as one of higher multiplicity.
TIE = 1e-12

WHITENED_SCHEMA = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a, n = matrix.copy(), len(matrix)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size == 0:
            continue
        v *= np.sqrt(2 / size)
        a[k + 1 :] -= np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def eigenvalues_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of LDL' of the shifted matrix."""
    least = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(beside).max(initial=0) + np.finfo(float).tiny)
    above, pivot = 0, 1.0
    for d, b in zip((diagonal - shift).tolist(), [0.0, *(beside * beside).tolist()]):
        pivot = d - b / pivot
        if abs(pivot) < least:
            pivot = -least
        above += pivot > 0
    return above


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a covariance matrix, falling, and unit eigenvectors as columns.

    Directions without variance are left out, so there can be fewer than ``k``.
    """
    n, scale = len(matrix), float(np.trace(matrix))
    if not scale > 0:
        return np.zeros(0), np.zeros((n, 0))
    matrix = matrix / scale
    diagonal, beside = _tridiagonal(matrix)
    values, vectors = [], np.zeros((n, 0))
    start = np.random.default_rng(0).standard_normal((n, k))
    for number in range(1, min(k, n) + 1):
        low, high = 0.0, 1.0 + n * TIE
        if eigenvalues_above(diagonal, beside, n * TIE) < number:
            break
        while True:
            # Close in until the number-th eigenvalue is alone in its interval, or tied.
            middle = (low + high) / 2
            if eigenvalues_above(diagonal, beside, middle) >= number:
                low = middle
            else:
                high = middle
            alone = eigenvalues_above(diagonal, beside, low) == number and eigenvalues_above(diagonal, beside, high) == number - 1
            if not alone and high - low > TIE:
                continue
            value, vector = _rayleigh(matrix, (low + high) / 2, start[:, number - 1], vectors)
            if low - TIE <= value <= high + TIE or high - low <= TIE:
                break
        slack = n * TIE
        if not eigenvalues_above(diagonal, beside, value + slack) < number <= eigenvalues_above(diagonal, beside, value - slack):
            raise ArithmeticError(f"eigenvalue {number} could not be certified")
        values.append(value * scale)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _rayleigh(matrix: np.ndarray, shift: float, start: np.ndarray, known: np.ndarray) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration reaches from ``shift``, orthogonal to ``known``."""
    vector, unit, value = start, np.eye(len(matrix)), shift
    for step in range(50):
        try:
            vector = np.linalg.solve(matrix - value * unit, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + np.finfo(float).eps) * unit, vector)
        for _ in range(2):
            vector = vector - known @ (known.T @ vector)
            vector = vector / np.linalg.norm(vector)
        # The first solutions stay at the given shift, to lean towards the wanted vector.
        quotient = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - quotient * vector) < len(matrix) * np.finfo(float).eps:
            break
        if step >= 2:
            value = quotient
    return quotient, vector


def _whole_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids, and equally long vectors as rows of whole numbers, some at a time."""
    for batch in batches:
        rows = max(1, ENTRIES // len(batch["vector"][0])) if len(batch) else 1
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            entries = np.clip(np.floor(SCALE * part["vector"].flatten().to_numpy()), -LARGEST, LARGEST)
            yield part["id"], entries.astype(np.int64).reshape(len(part), -1) + OFFSET


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows without null or non-finite entries."""
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(F.coalesce(c, F.lit(0.0))))
    return table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(usable & (F.size("vector") > 0))


def _added_up(parts: DataFrame) -> np.ndarray:
    """The sum of all ``values`` arrays of each ``row``, as a matrix."""
    cells = parts.select("row", F.posexplode("values").alias("at", "value")).groupBy("row", "at").agg(F.sum("value").alias("value"))
    cells = cells.toPandas().sort_values(["row", "at"])
    return cells["value"].to_numpy().reshape(cells["row"].nunique(), -1)


def _sum_batches(batches):
    for _, whole in _whole_vectors(batches):
        sums = whole.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([sums.tolist()])], ["row", "values"])


def covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of all ``vectors``, with divisor ``n``; each is centred before multiplying."""

    def products(batches):
        total = np.zeros((len(sums), len(sums)))
        for _, whole in _whole_vectors(batches):
            centred = whole - sums / n
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist())], ["row", "values"])

    return _added_up(vectors.mapInArrow(products, "row long, values array<double>")) / n


def _squared_length(whole: np.ndarray) -> list[int]:
    """The exact sum of squares of every row."""
    if float(np.abs(whole).max(initial=0)) ** 2 * whole.shape[1] >= 2**62:
        whole = whole.astype(object)
    return [int(x) for x in (whole * whole).sum(1)]


def whiten(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every usable vector along each leading component: ``id``, ``component``, ``n``,
    ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    ``deviation`` is the exact squared distance of n times the vector from the sum of all n
    vectors. Vectors that are null, empty or hold null or non-finite entries get no rows and
    count nowhere; nor do those of another length than most (of equal shares, the longest).
    Repeated rows count each time. Components without variance are left out, so equal
    vectors give no rows, like an empty table. Other columns are ignored.
    """
    vectors = usable_vectors(table, id_col, vector_col)
    lengths = vectors.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if usual is None:
        return table.sparkSession.createDataFrame([], WHITENED_SCHEMA)
    n, vectors = usual["n"], vectors.where(F.size("vector") == usual["length"])
    sums = _added_up(vectors.mapInArrow(_sum_batches, "row long, values array<long>"))[0]
    spread = covariance(vectors, n, sums)
    values, directions = leading_eigenpairs(spread, components)
    scaled = directions / np.sqrt(values)
    explained = values / max(float(np.trace(spread)), np.finfo(float).tiny)
    error = float(np.abs(scaled.T @ spread @ scaled - np.eye(len(values))).max(initial=0))

    def project(batches):
        k = len(values)
        for ids, whole in _whole_vectors(batches):
            rows = len(ids)
            columns = [
                ids.take(pa.array(np.repeat(np.arange(rows), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, n)),
                pa.array([d for d in _squared_length(n * whole - sums) for _ in range(k)], pa.decimal128(38, 0)),
                pa.array(((whole - sums / n) @ scaled).ravel()),
                pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, WHITENED_SCHEMA)


def whitened_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``embeddings`` along their eight leading components; a deviation beyond a long is null."""
    whitened = whiten(read_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")
    return whitened.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
