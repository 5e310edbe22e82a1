"""Whitening of embeddings along their leading principal components.

The components are eigenvectors of the vectors' covariance, found by a block
Jacobi-Davidson method. The covariance is never formed: the method only asks for
its products with a few vectors at a time, which tasks compute over packed
blocks of centred vectors. Each round takes the best approximations out of a
growing subspace (Rayleigh-Ritz), fixes those whose residual has reached double
precision, and widens the subspace by solving a projected correction equation
for each of the others with a few steps of MINRES. What the driver holds grows
with the number of dimensions, never with the number of vectors.

Vectors are arrays of whole numbers, so that sums and deviations are exact; scale
real numbers before. Repeated vectors may be passed: how often each counts is up
to the caller. NULL vectors, vectors with a NULL entry and vectors with fewer
entries than the longest count as missing: they are not fitted, and their results
are NULL. Without any vector, or with equal ones only, there are no components.
Entries times the number of vectors must stay below 2 ** 63.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.stored import Scratch

#: Bytes of packed vectors in one row, about.
BLOCK_BYTES = 1 << 20
#: Steps of MINRES for each correction.
INNER_STEPS = 6
#: Approximations that are improved besides the wanted ones, so that close ones don't change places late.
GUARDS = 4
RESULT = "struct<deviation:decimal(38,0),whitened:array<double>>"


@dataclass
class Whitening:
    """Principal components of ``n`` vectors with the given sums; one component in each column."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    #: Largest absolute entry of the whitened vectors' covariance minus the identity.
    identity_error: float

    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.variances / self.total_variance

    def apply(self, vector: Column) -> Column:
        """The squared distance from the mean, times n squared, and the whitened coordinates of each vector."""
        n, sums, scaled = self.n, self.sums, self.components / np.sqrt(self.variances)

        @F.arrow_udf(RESULT)
        def whiten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                rows, usable = matrix(batch, len(sums))
                offsets = n * rows - sums
                within = len(sums) * float(np.abs(offsets).max(initial=0)) ** 2 < 2**62
                exact = offsets if within else offsets.astype(object)
                deviations = pa.array((exact * exact).sum(axis=1).tolist(), pa.decimal128(38, 0))
                found = (offsets / n) @ scaled if n else np.zeros((len(rows), 0))
                starts = pa.array(np.arange(len(rows) + 1) * found.shape[1], pa.int32())
                fields = [deviations, pa.ListArray.from_arrays(starts, pa.array(found.ravel()))]
                values = pa.StructArray.from_arrays(fields, names=["deviation", "whitened"])
                places = np.cumsum(usable) - 1
                yield values.take(pa.array(places, mask=~usable))

        return whiten(vector)


def matrix(batch: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of a batch as rows, and which of the batch are usable."""
    lengths = np.asarray(batch.value_lengths().fill_null(-1))
    values = batch.flatten()
    owners = np.repeat(np.arange(len(batch)), np.maximum(lengths, 0))
    usable = lengths == size
    usable[owners[np.asarray(values.is_null())]] = False
    kept = np.asarray(values.fill_null(0)).astype(np.int64)[usable[owners]]
    return kept.reshape(int(usable.sum()), size), usable


def fit(vectors: DataFrame, vector: str, n_components: int) -> Whitening:
    """The leading components of all ``vectors``, at most as many as they have directions."""
    size = max(0, vectors.select(F.max(F.size(vector))).first()[0] or 0)
    nothing = Whitening(0, np.zeros(size, np.int64), np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)
    if size == 0:
        return nothing
    files = Scratch(vectors.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, BLOCK_BYTES // (8 * max(1, size)))
        for batch in batches:
            rows, _ = matrix(batch.column(0), size)
            for start in range(0, len(rows), step):
                yield pa.RecordBatch.from_arrays([pa.array([rows[start : start + step].tobytes()], pa.binary())], names=["block"])

    blocks = files.stored(vectors.select(vector).mapInArrow(pack, "block binary"), "vectors")
    unpacked: Callable[[bytes], np.ndarray] = lambda block: np.frombuffer(block, np.int64).reshape(-1, size)
    counted = _total(blocks, lambda block: np.append(unpacked(block).sum(axis=0), len(unpacked(block))), np.zeros(size + 1, np.int64))
    n, sums = int(counted[-1]), counted[:-1]
    if n == 0:
        files.remove()
        return nothing
    centred = lambda block: (n * unpacked(block) - sums) / n

    def product(directions: np.ndarray) -> np.ndarray:
        """The covariance times ``directions``."""
        def part(block: bytes) -> np.ndarray:
            rows = centred(block)
            return rows.T @ (rows @ directions)

        return _total(blocks, part, np.zeros(directions.shape)) / n

    total = float(_total(blocks, lambda block: np.square(centred(block)).sum(keepdims=True).ravel(), np.zeros(1))[0]) / n
    variances, components = leading_eigenpairs(product, size, min(n_components, size))
    real = variances > size * np.finfo(float).eps * total
    variances, components = variances[real], components[:, real]

    def covariance(block: bytes) -> np.ndarray:
        rows = centred(block) @ (components / np.sqrt(variances))
        return np.vstack((rows.T @ rows, rows.sum(axis=0)))

    k = len(variances)
    found = _total(blocks, covariance, np.zeros((k + 1, k))) / n
    files.remove()
    error = np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max(initial=0.0)
    return Whitening(n, sums, components, variances, total, float(error))


def _total(blocks: DataFrame, work: Callable[[bytes], np.ndarray], zero: np.ndarray) -> np.ndarray:
    """The sum of ``work`` over all blocks: within tasks first, then over groups of tasks, then here."""
    def add(values: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = zero.copy()
        for value in values:
            total += value
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    each = lambda batches: (value.as_py() for batch in batches for value in batch.column(0))
    read = lambda part: np.frombuffer(part, zero.dtype).reshape(zero.shape)
    parts = blocks.mapInArrow(lambda batches: add(map(work, each(batches))), "part binary")
    groups = math.isqrt(blocks.rdd.getNumPartitions()) + 1
    merged = parts.repartition(groups).mapInArrow(lambda batches: add(map(read, each(batches))), "part binary")
    return sum((read(row.part) for row in merged.collect()), zero)


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues, falling, and unit eigenvectors of a symmetric matrix known by its products."""
    width = min(size, count + GUARDS)
    most = max(4 * width, 40)
    space, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, width)))
    image = product(space)
    locked, locked_image = np.zeros((size, 0)), np.zeros((size, 0))
    scale = 0.0
    while True:
        values, turn = np.linalg.eigh(_symmetric(space.T @ image))
        turn = turn[:, ::-1]
        space, image, values = space @ turn, image @ turn, values[::-1]
        scale = max(scale, values.max(initial=0.0))
        wanted = min(width - locked.shape[1], space.shape[1])
        residuals = image[:, :wanted] - space[:, :wanted] * values[:wanted]
        residuals -= locked @ (locked.T @ residuals)
        exact = np.linalg.norm(residuals, axis=0) <= size * np.finfo(float).eps * scale
        whole = locked.shape[1] + space.shape[1] == size  # then only rounding is left of the residuals
        done = wanted if whole or exact.all() else int(np.argmin(exact))
        locked, locked_image = np.hstack((locked, space[:, :done])), np.hstack((locked_image, image[:, :done]))
        if locked.shape[1] >= count:
            break
        space, image, values, residuals = space[:, done:], image[:, done:], values[done:], residuals[:, done:]
        open_ones = residuals.shape[1]
        if space.shape[1] + open_ones > most:  # start again from the best half
            space, image = space[:, : most // 2], image[:, : most // 2]
        steps = minres(product, np.hstack((locked, space[:, :open_ones])), values[:open_ones], -residuals)
        steps = _new_directions(steps, np.hstack((locked, space)))
        if not steps.shape[1]:
            steps = _new_directions(np.random.default_rng(space.shape[1]).standard_normal((size, open_ones)), np.hstack((locked, space)))
        space, image = np.hstack((space, steps)), np.hstack((image, product(steps)))
    values, turn = np.linalg.eigh(_symmetric(locked.T @ locked_image))
    vectors, _ = np.linalg.qr(locked @ turn[:, ::-1])
    return np.maximum(values[::-1][:count], 0.0), vectors[:, :count]


def _symmetric(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2


def _new_directions(steps: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``steps`` outside the span of ``known``."""
    steps = steps / np.maximum(np.linalg.norm(steps, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        steps = steps - known @ (known.T @ steps)
        left, weights, _ = np.linalg.svd(steps, full_matrices=False)
        steps = left[:, weights > 1e-10]
    return steps[:, : known.shape[0] - known.shape[1]]


def minres(product: Callable[[np.ndarray], np.ndarray], known: np.ndarray, shifts: np.ndarray, goals: np.ndarray) -> np.ndarray:
    """Approximate corrections t with P (A - shift) P t = goal, where P removes the span of ``known``.

    One equation for each column; all take their steps together, so each step costs one
    product. Lanczos vectors and rotations follow the usual short recurrences.
    """
    outside = lambda x: x - known @ (known.T @ x)
    safe = lambda x: np.where(x == 0, 1.0, x)
    v = outside(goals)
    beta = np.linalg.norm(v, axis=0)
    v, v_before = v / safe(beta), np.zeros_like(v)
    rest, solution = beta.copy(), np.zeros_like(v)
    w, w_before = np.zeros_like(v), np.zeros_like(v)
    cos, cos_before, sin, sin_before = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    beta = np.zeros_like(beta)
    for _ in range(INNER_STEPS):
        following = outside(product(v) - v * shifts)
        alpha = (v * following).sum(axis=0)
        following = following - alpha * v - beta * v_before
        beta_next = np.linalg.norm(following, axis=0)
        second, third = sin * alpha + cos * cos_before * beta, sin_before * beta
        first = cos * alpha - sin * cos_before * beta
        length = np.hypot(first, beta_next)
        cos_before, sin_before = cos, sin
        cos, sin = first / safe(length), beta_next / safe(length)
        direction = np.where(length == 0, 0.0, (v - second * w - third * w_before) / safe(length))
        solution = solution + rest * cos * direction
        rest = -rest * sin
        w, w_before = direction, w
        v, v_before, beta = following / safe(beta_next), v, beta_next
    return solution
