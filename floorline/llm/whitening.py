"""Whiten embeddings with an eigendecomposition that grows with its data.

Each task keeps a spectrum, the eigenvalues and eigenvectors of the scatter of
the vectors seen so far, and adds centred vectors to it one rank at a time. The
spectra of all tasks are combined in the same way, a few at a time. A last pass
over the vectors measures their scatter along the axes found and turns the axes
within it (Rayleigh and Ritz), which removes the rounding of all the updates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorline.llm.batches import map_blocks, read_table
from floorline.session import materialize

COMPONENTS = 16
STEPS, ORIGIN = 64, 1_000_000  # an entry's steps per unit, and where zero lies
FAN_IN = 16
EPSILON = np.finfo(float).eps


def rank_one_update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum of ``vectors @ diag(values) @ vectors.T + outer(added, added)``, values ascending."""
    z = vectors.T @ added
    weight = z @ z
    if not weight:
        return values, vectors
    small = 8 * EPSILON * max(values[-1], weight)
    vectors = vectors.copy()
    # Deflation: among equal values one axis takes the whole update, and axes that it doesn't touch stay.
    last = -1
    for i in np.flatnonzero(z * z > small * EPSILON):
        if last >= 0 and values[i] - values[last] <= small:
            r = np.hypot(z[last], z[i])
            c, s = z[i] / r, z[last] / r
            vectors[:, [last, i]] = vectors[:, [last, i]] @ np.array([[c, s], [-s, c]])
            z[last], z[i] = 0.0, r
        last = i
    moved = np.flatnonzero(z * z > small * EPSILON)
    d, z = values[moved], z[moved]
    squares = z * z

    # The secular equation 1 + sum(z^2 / (d - x)) = 0 has one root above each value. Roots are kept as
    # distances from the nearer end of their interval, which stay exact when both almost touch.
    width = np.append(np.diff(d), squares.sum())
    middle = 1 + (squares / (d - (d + width / 2)[:, None])).sum(1)
    near = np.arange(len(d)) + ((middle < 0) & (np.arange(len(d)) < len(d) - 1))
    gaps = d - d[near][:, None]
    upper = near > np.arange(len(d))
    low, high = np.where(upper, -width / 2, 0.0), np.where(upper, 0.0, np.where(middle < 0, width, width / 2))
    for _ in range(60):
        root = (low + high) / 2
        with np.errstate(divide="ignore"):
            above = 1 + (squares / (gaps - root[:, None])).sum(1) > 0
        low, high = np.where(above, low, root), np.where(above, root, high)
    root = (low + high) / 2
    apart = gaps - root[:, None]  # d_j - x_i
    apart[apart == 0] = -EPSILON * small
    # The update that has exactly these roots gives orthogonal vectors.
    ratio = -apart.copy()
    own = np.eye(len(d), dtype=bool)
    between = d[:, None] - d
    between[own] = 1.0
    fitted = np.sqrt(np.abs(np.prod(np.where(own, ratio, ratio / between), axis=0)))
    turn = np.copysign(fitted, z) / apart
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    vectors[:, moved] = vectors[:, moved] @ turn.T
    values = values.copy()
    values[moved] = d[near] + root
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Eigenvalues and eigenvectors of a growing sum of outer products."""

    def __init__(self, size: int):
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, rows: np.ndarray) -> None:
        """Add the outer product of each row; many rows are first reduced to as many as there are columns."""
        for row in np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)

    def rows(self) -> np.ndarray:
        """Rows with the same sum of outer products."""
        return np.sqrt(np.maximum(self.values, 0))[:, None] * self.vectors.T


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _spectra(df: DataFrame, size: int, rows_of: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """One spectrum for each task's vectors, as ``rows``."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        spectrum, any_rows = Spectrum(size), False
        for batch in batches:
            if batch.num_rows:
                spectrum.add(rows_of(batch))
                any_rows = True
        if any_rows:
            yield {"rows": [spectrum.rows().reshape(-1)]}

    return map_blocks(df, convert, "rows array<double>")


def _total(df: DataFrame, summed: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """Sum an array over all batches, entry by entry: exact for ``long``."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = summed(batch) + (0 if total is None else total)
        if total is not None:
            yield {"part": [total.reshape(-1)]}

    parts = map_blocks(df, convert, f"part array<{kind}>").select(F.posexplode("part"))
    return np.array([row["sum"] for row in parts.groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()])


def stepped(df: DataFrame) -> DataFrame:
    """``vec_id`` and its vector in whole steps; vectors that are null or hold null or non-finite entries are left out."""
    broken = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return df.where(F.col("embedding").isNotNull()).where(~broken).select("vec_id", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN).alias("x"))


def whiten(df: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Coordinates of every vector of ``vec_id, embedding`` along the strongest axes, each with variance one.

    The axes belong to the covariance of the different vectors, each counted
    once. One row per vector and ``component``, the strongest first, with ``n``
    different vectors, the vector's squared distance ``deviation`` from their
    mean (times n squared, an exact whole number; it fails beyond 64 bits), the
    ``whitened`` coordinate, the component's share ``explained`` of all
    variance, and ``identity_error``, how far the covariance of the whitened
    vectors is from the identity.

    Axes without variance have no rows, so equal vectors alone, or no vectors,
    give an empty result. Repeated rows and ids stay as they are. All vectors
    need the same length; where they differ, only those of the most frequent
    length count (of several, the longest). Other columns are ignored.
    """
    names = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = stepped(df)
    lengths = vectors.groupBy(F.size("x").alias("size")).count().where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return df.sparkSession.createDataFrame([], names)
    size = lengths["size"]
    vectors = vectors.where(F.size("x") == size)
    fitted = materialize(vectors.select("x").distinct(), "whitening")

    x_of = lambda batch: _matrix(batch.column("x"), size)
    sums = _total(fitted, lambda batch: np.append(x_of(batch).sum(0), batch.num_rows), "long")
    sums, n = sums[:-1], int(sums[-1])
    middle = sums // n  # whole numbers near the mean keep the differences exact
    rest = (sums - n * middle) / n
    centred = lambda batch: (x_of(batch) - middle) - rest

    spectra = materialize(_spectra(fitted, size, centred), "whitening")
    while (count := spectra.count()) > 1:
        spectra = materialize(_spectra(spectra.repartition(-(-count // FAN_IN)), size,
                                       lambda batch: _matrix(batch.column("rows"), size)), "whitening")
    rows = np.array(spectra.first()["rows"]).reshape(size, size)
    axes = rows / np.maximum(np.linalg.norm(rows, axis=1), np.finfo(float).tiny)[:, None]
    axes = np.linalg.qr(axes[::-1].T)[0]  # strongest first; axes without variance are filled in

    def along_axes(batch):
        y = centred(batch) @ axes
        return y.T @ y

    values, turn = np.linalg.eigh(_total(fitted, along_axes, "double").reshape(size, size) / n)
    trace = values.sum()
    order = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > 1e-12 * max(trace, 0)]
    if not order:
        return df.sparkSession.createDataFrame([], names)
    explained, scale = values[order] / trace, (axes @ turn)[:, order] / np.sqrt(values[order])

    def moments(batch):
        w = np.column_stack([centred(batch) @ scale, np.ones(batch.num_rows)])
        return w.T @ w

    moment = _total(fitted, moments, "double").reshape(len(order) + 1, -1) / n
    error = float(np.abs(moment[:-1, :-1] - np.outer(moment[-1, :-1], moment[-1, :-1]) - np.eye(len(order))).max())

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        k = len(order)
        for batch in batches:
            m = batch.num_rows
            away = n * (x_of(batch) - middle) - (sums - n * middle)
            if np.square(away.astype(float)).sum(1).max(initial=0) > 2.0 ** 62:
                away = away.astype(object)
            yield {"vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(m), k))),
                   "component": np.tile(np.arange(1, k + 1), m), "n": np.full(m * k, n),
                   "deviation": np.repeat((away * away).sum(1), k), "whitened": (centred(batch) @ scale).reshape(-1),
                   "explained": np.tile(explained, m), "identity_error": np.full(m * k, error)}

    return map_blocks(vectors, convert, names)


def whitened_embeddings(spark, data_dir: str) -> DataFrame:
    """Every embedding along the sixteen strongest axes."""
    return whiten(read_table(spark, data_dir, "embeddings"))
