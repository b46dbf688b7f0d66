"""Whitening of embeddings by shifted CholeskyQR.

The covariance's eigenvectors come from a triangular factor R of the centred rows, not from
the covariance itself, so small variances keep their precision. Each pass sums the Gram matrix
of the rows as they stand so far and takes its Cholesky factor; dividing the rows by it makes
their columns more nearly orthogonal. The first factors get a small shift, without which an
ill-conditioned matrix has none. The product of all factors is R, and its singular values and
right singular vectors give the variances and the components.

Rows are never rewritten: a pass reads the vectors and solves for the product of the factors
so far. Each task sends one Gram matrix, and Spark adds them up row by row, so the Spark
driver only gets matrices of dimensions x dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm import shared
from ledgermatch.llm.vectors import usable

BLOCK_ROWS = 4096
MAX_PASSES = 8
_EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """What `fit` found: `components` has one unit column for each variance, largest first."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less their mean. For whole numbers only the last division rounds."""
        return (rows * self.count - self.sums) / self.count

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components / np.sqrt(self.variances)


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Arrow batches in slices of a bounded number of rows, each with its vectors as a matrix."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            yield part, part["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _added_up(rows: DataFrame, dims: int, height: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of `measure`, which gives a matrix of the given height for each block."""
    def each_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, matrix in matrices(batches):
            found = measure(matrix)
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(height), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["line", "numbers"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, numbers in zip(batch["line"].to_pylist(), batch["numbers"]):
                lines[line] = lines.get(line, 0) + numbers.values.to_numpy()
        if lines:
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.int32()), pa.array(lines.values(), pa.list_(pa.float64()))], ["line", "numbers"])

    kind = "line int, numbers array<double>"
    tasks = min(height, shared.partitions(rows.sparkSession))
    sums = rows.select("embedding").mapInArrow(each_task, kind).repartition(tasks, "line").mapInArrow(add, kind)
    return np.array([r["numbers"] for r in sorted(sums.collect())]).reshape(height, -1)


def vectors_of(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The usable vectors of the commonest dimension, and that dimension (0 if there are none)."""
    rows = usable(vectors, keep_zero=True)
    sizes = rows.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = sizes["dims"] if sizes else 0
    return rows.where(F.size("embedding") == dims), dims


def fit(vectors: DataFrame, components: int = 8) -> Whitening:
    """The largest variances of (vec_id, embedding) and their directions.

    Vectors that are null, empty or without an id or hold a null, infinite or NaN entry take no part, nor do
    those of another length than most. Repeated rows count each time. Directions in which the
    vectors don't vary are left out, so there may be fewer components than asked for, and none
    for an empty table or one distinct vector.
    """
    rows, dims = vectors_of(vectors)
    if not dims:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = _added_up(rows, dims, 1, lambda m: np.append(m.sum(0), len(m))[None])[0]
    model = Whitening(int(sums[-1]), sums[:-1], np.zeros((dims, 0)), np.zeros(0), 0.0)

    factor = np.eye(dims)
    scale, trace = 1.0, 0.0
    for number in range(MAX_PASSES):
        def gram(matrix: np.ndarray, factor=factor, scale=scale) -> np.ndarray:
            solved = np.linalg.solve(factor.T, model.centred(matrix).T / scale)
            return solved @ solved.T

        found = _added_up(rows, dims, dims, gram)
        if number == 0:
            trace = float(np.trace(found))
            if trace == 0:
                return model
            # Bring the rows to a norm of about one, so that shifts and tolerances need no unit.
            found, scale = found / trace, float(np.sqrt(trace))
        values, basis = np.linalg.eigh(found)
        # Done once all columns are orthonormal, but for directions without any variance.
        if number == MAX_PASSES - 1 or np.minimum(np.abs(values - 1), np.abs(values)).max() < 1e-12:
            break
        try:
            lower = np.linalg.cholesky(found)
        except np.linalg.LinAlgError:
            shift = 11 * (dims + 1) * dims * _EPS * np.linalg.norm(found, 2)
            lower = np.linalg.cholesky(found + shift * np.eye(dims))
        factor = lower.T @ factor
    _, lengths, directions = np.linalg.svd((basis * np.sqrt(np.maximum(values, 0))).T @ factor)
    keep = np.flatnonzero(lengths > lengths[0] * dims * 64 * _EPS)[:components]
    return Whitening(model.count, model.sums, directions[keep].T, (lengths[keep] * scale) ** 2 / model.count, trace / model.count)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest entry."""
    rows, _ = vectors_of(vectors)
    width = len(model.variances)
    if not width:
        return 0.0

    def moments(matrix: np.ndarray) -> np.ndarray:
        white = model.whitened(matrix)
        return np.vstack([white.T @ white, white.sum(0)])

    found = _added_up(rows, width, width + 1, moments) / model.count
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(width)).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, embedding and `whitened`, the place on each component in standard deviations."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in matrices(batches):
            white = pa.array(list(model.whitened(matrix)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part["vec_id"], part["embedding"], white], ["vec_id", "embedding", "whitened"])

    rows = usable(vectors, keep_zero=True).where(F.size("embedding") == len(model.sums))
    return rows.select("vec_id", "embedding").mapInArrow(run, "vec_id long, embedding array<double>, whitened array<double>")
