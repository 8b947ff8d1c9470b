"""Whitening of embeddings by an incremental eigendecomposition."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import saved
from revlens.llm.vectors import finite, matrix

#: Vectors that are reduced together, and spectra that one task combines.
_ROWS, _FAN_IN = 4096, 16
#: What is smaller than this share of the largest value counts as zero.
_TINY = 1e-14
#: Entries beyond this cannot be summed exactly.
LARGEST = 2.0 ** 36


def _roots(values: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve 1 + sum(squares / (values - root)) = 0 for rising, different values.

    Each root lies between its value and the next one.  It is returned as the
    place of the nearer of the two and the offset from it, so that no digits
    are lost.
    """
    own = np.arange(len(values))
    gaps = np.append(np.diff(values), squares.sum())

    def left_of_root(pole: np.ndarray, offset: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return 1 + (squares / (values - values[pole][:, None] - offset[:, None])).sum(axis=1) < 0

    upper = left_of_root(own, gaps / 2)
    pole = own + (upper & (own < len(values) - 1))
    low = np.where(pole > own, -gaps / 2, np.where(upper, gaps / 2, 0))
    high = np.where(pole > own, 0, np.where(upper, gaps, gaps / 2))
    for _ in range(64):
        offset = (low + high) / 2
        left = left_of_root(pole, offset)
        low, high = np.where(left, offset, low), np.where(left, high, offset)
    return pole, (low + high) / 2


def add_rank_one(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors (columns) of a symmetric matrix after adding ``row`` times itself.

    Directions that the row hardly touches stay as they are, and so do all but
    one of those with equal values (deflation).  The others' new values solve
    the secular equation.
    """
    parts = vectors.T @ row
    largest = max(values[-1], parts @ parts)
    if largest == 0:
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    live: list[int] = []
    for i in np.flatnonzero(np.abs(parts) * np.linalg.norm(parts) > _TINY * largest):
        if live and values[i] - values[live[-1]] <= _TINY * largest:  # turn the two so that the row misses the first
            j = live.pop()
            length = np.hypot(parts[i], parts[j])
            c, s = parts[i] / length, parts[j] / length
            vectors[:, [j, i]] = vectors[:, [j, i]] @ np.array([[c, s], [-s, c]])
            parts[i] = length
        live.append(i)
    if live:
        old = values[live]
        pole, offset = _roots(old, parts[live] ** 2)
        apart = old[:, None] - old[pole] - offset  # each old value less each root
        between = old[:, None] - old + np.eye(len(old))
        # the row that has exactly these roots gives orthogonal vectors
        exact = np.exp((np.log(np.abs(apart)).sum(axis=1) - np.log(np.abs(between)).sum(axis=1)) / 2)
        turn = (np.sign(parts[live]) * exact)[:, None] / apart
        vectors[:, live] = vectors[:, live] @ (turn / np.linalg.norm(turn, axis=0))
        values[live] = old[pole] + offset
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class _Fit:
    """How many vectors there are, and their entries' exact sums on the grid."""

    n: int
    sums: list[int]
    grid: int

    def near(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Grid entries less the whole part of their means, and what the means have beyond it, in n-ths."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n for s in self.sums], np.int64)
        return np.floor(self.grid * matrix(column, len(self.sums))).astype(np.int64) - whole, rest

    def centred(self, column: pa.Array) -> np.ndarray:
        near, rest = self.near(column)
        return near - rest / self.n

    def deviations(self, column: pa.Array) -> list[int | None]:
        """Squared distance from the mean, times n squared, exactly; None where it exceeds a long."""
        near, rest = self.near(column)
        if len(self.sums) * (self.n * (float(np.abs(near).max(initial=0)) + 1)) ** 2 < 2.0 ** 63:
            return ((self.n * near - rest) ** 2).sum(axis=1).tolist()
        exact = ((self.n * near.astype(object) - rest.astype(object)) ** 2).sum(axis=1)
        return [x if x < 1 << 63 else None for x in exact]


def _summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> list:
    """Add up what ``part`` returns for every batch, place by place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = part(batch) if total is None else total + part(batch)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int64()), pa.array(total.ravel())], ["place", "value"])

    number = "decimal(38,0)" if kind == "long" else "double"
    sums = rows.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum(F.col("value").cast(number)).alias("value"))
    return [row.value for row in sums.orderBy("place").collect()]  # as many as a matrix of the dimensions has entries


def _basis(rows: DataFrame, fit: _Fit) -> np.ndarray:
    """Eigenvectors of the vectors' scatter, found vector by vector and combined partition by partition."""
    d = len(fit.sums)

    def spectrum(part: int, values: np.ndarray, vectors: np.ndarray) -> dict:
        return {"part": pa.array([part], pa.int64()), "values": pa.array([values.tolist()]), "vectors": pa.array([vectors.ravel().tolist()])}

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, vectors = np.zeros(d), np.eye(d)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                centred = fit.centred(batch.column(1)[start:start + _ROWS])
                # many rows are first turned into as few as there are dimensions, with the same scatter
                for row in centred if len(centred) <= d else np.linalg.qr(centred, "r"):
                    values, vectors = add_rank_one(values, vectors, row)
        yield pa.RecordBatch.from_pydict(spectrum(TaskContext.get().partitionId(), values, vectors))

    def combine(spectra: pa.Table) -> pa.Table:
        values, vectors = np.zeros(d), np.eye(d)
        for own, axes in zip(spectra["values"].to_pylist(), spectra["vectors"].to_pylist()):
            for row in (np.array(axes).reshape(d, d) * np.sqrt(np.maximum(own, 0))).T:
                values, vectors = add_rank_one(values, vectors, row)
        return pa.table(spectrum(spectra["part"][0].as_py() // _FAN_IN, values, vectors))

    schema = "part long, values array<double>, vectors array<double>"
    spectra = saved(rows.mapInArrow(decompose, schema), "spectra")
    last = spectra.agg(F.max("part")).first()[0]
    while True:
        spectra = spectra.groupBy(F.floor(F.col("part") / _FAN_IN)).applyInArrow(combine, schema)
        last //= _FAN_IN
        if not last:
            return np.array(spectra.select("vectors").first()[0]).reshape(d, d)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32, grid: int = 64) -> DataFrame:
    """Project vectors on their principal components, each scaled to variance one.

    Entries are rounded down to multiples of 1 / ``grid``, so that their sums
    are exact in any order.  Every partition decomposes its own vectors'
    scatter, adding one centred vector at a time; the partitions' spectra are
    combined in the same way, and the scatter of all vectors in the resulting
    axes then gives the components to double precision (Rayleigh-Ritz).

    Returns one row per vector and component, from 1 by falling variance: the
    id column, ``component``, ``n`` (vectors used), ``deviation`` (squared
    distance from the mean in grid steps, times n squared; null beyond a
    long), ``whitened`` (null where a component has no variance),
    ``explained`` (its share of the variance) and ``identity_error`` (how far
    the covariance of ``whitened`` is from the identity at most).  Vectors
    that are null, of an unusual length or hold null, non-finite or enormous
    entries are left out; zero vectors and repeated rows count.  Other columns
    are ignored.
    """
    id_type = dict(vectors.dtypes)[id_col]
    schema = f"`{id_col}` {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = saved(vectors.where(finite(vector_col, LARGEST)).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vectors")
    common = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if not common or not common["d"]:
        return vectors.sparkSession.createDataFrame([], schema)
    d, n = common["d"], common["count"]
    rows = rows.where(F.size("vector") == d)
    sums = _summed(rows, lambda batch: np.floor(grid * matrix(batch.column(1), d)).astype(np.int64).sum(axis=0), "long")
    fit = _Fit(n, [int(s) for s in sums], grid)

    def covariance(axes: np.ndarray) -> np.ndarray:
        def part(batch: pa.RecordBatch) -> np.ndarray:
            projected = fit.centred(batch.column(1)) @ axes
            return projected.T @ projected
        return np.array(_summed(rows, part, "double")).reshape(axes.shape[1], -1) / n

    basis = np.linalg.qr(_basis(rows, fit))[0]
    variances, turn = np.linalg.eigh(covariance(basis))
    variances, axes = variances[::-1], (basis @ turn)[:, ::-1]
    total = variances.sum()
    k = min(components, d)
    some = int((variances[:k] > 1e-12 * total).sum())
    scaled = axes[:, :some] / np.sqrt(variances[:some])
    error = float(np.abs(covariance(scaled) - np.eye(some)).max()) if some else 0.0
    explained = variances[:k] / total if total > 0 else np.zeros(k)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                m = part.num_rows
                each = np.repeat(np.arange(m), k)
                whitened = np.full((m, k), np.nan)
                whitened[:, :some] = fit.centred(part.column(1)) @ scaled
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype="i4"), m)), pa.array(np.full(m * k, n)),
                    pa.array(fit.deviations(part.column(1)), pa.int64()).take(pa.array(each)), pa.array(whitened.ravel(), from_pandas=True),
                    pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error))],
                    [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
