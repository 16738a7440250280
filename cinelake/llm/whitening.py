"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are never multiplied into a covariance matrix. Distributed
products Xv and X'u turn X step by step into a small upper bidiagonal matrix B
with XV = UB; the singular vectors of B give the principal components and its
singular values their deviations. Both bases are kept orthogonal to all earlier
vectors at every step. A left vector is as long as the table, so it is never
stored: each is X times a short vector, and only those short vectors are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.session import reliable_checkpoint

LEAST_STEPS = 64
_TASK_BYTES = 64 << 20
_ROUNDING = np.finfo(float).eps


@dataclass
class Whitening:
    """What ``fit_whitening`` learns from ``rows`` distinct vectors; column ``i`` of ``components`` has variance ``variances[i]``."""

    rows: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def _pack(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Many short vectors as one binary row, so that each pass over them is a plain matrix product."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([pa.array([_matrix(batch.column("vector"), width).tobytes()], pa.binary())], ["block"])

    return run


def _column_sums(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Exact sum of each component over a block, and the block's rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("block"):
                x = np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width)
                safe = len(x) * float(np.abs(x.astype(float)).max()) < 2**62
                totals = x.sum(axis=0) if safe else x.astype(object).sum(axis=0)
                yield pa.record_batch([pa.array(np.arange(width)), pa.array([str(t) for t in totals]), pa.array(np.full(width, len(x)))], ["place", "total", "n"])

    return run


def _summed(blocks: DataFrame, mean: np.ndarray, figures: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``figures(centred rows)`` over all blocks; only as many numbers as one result has reach the caller."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column("block"):
                part = figures(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, len(mean)) - mean)
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    found = blocks.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(found)])


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``vector`` without its parts along the columns of ``basis``; the second pass removes what rounding left."""
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def bidiagonalise(
    products: Callable[[np.ndarray], tuple[float, np.ndarray]], width: int, count: int, least_steps: int = LEAST_STEPS
) -> tuple[np.ndarray, np.ndarray]:
    """Leading ``count`` right singular vectors (as columns) and singular values of a matrix X with ``width`` columns.

    ``products(z)`` gives the squared length of Xz and X'(Xz): one pass over the
    rows for both products of a step. Steps end once the leading singular triplets
    have converged to rounding error, but not before ``least_steps`` or the whole
    width, so in up to that many dimensions equal singular values are all found.
    """
    random = np.random.default_rng(7)
    right, left, images = (np.zeros((width, 0)) for _ in range(3))
    alphas, betas = [], []
    v, beta, largest = random.standard_normal(width), 0.0, 0.0
    v /= np.linalg.norm(v)
    while True:
        right = np.column_stack((right, v))
        # The new left vector is X times this, less what lies along earlier ones.
        short = v - beta * left[:, -1] if beta else v
        length, image = products(short)
        along = left.T @ image
        short, image = short - left @ along, image - images @ along
        alpha = np.sqrt(max(length - along @ along, 0.0))
        largest = max(largest, alpha, beta)
        if alpha <= width * _ROUNDING * largest:
            alpha, short, image = 0.0, np.zeros(width), np.zeros(width)
        else:
            short, image = short / alpha, image / alpha
        left, images = np.column_stack((left, short)), np.column_stack((images, image))
        alphas.append(alpha)
        rest = _orthogonal(image, right)
        beta = float(np.linalg.norm(rest))
        small = np.diag(alphas) + np.diag(betas, 1)
        u, sizes, vt = np.linalg.svd(small)
        steps = len(alphas)
        done = beta * np.abs(u[-1, :count]) <= 4 * _ROUNDING * sizes[0]
        if steps == width or (steps >= max(count, least_steps) and done.all()):
            return right @ vt[:count].T, sizes[:count]
        if beta <= width * _ROUNDING * largest:
            # Nothing new can be reached from here: go on from a fresh direction.
            beta, rest = 0.0, _orthogonal(random.standard_normal(width), right)
        v = _orthogonal(rest / np.linalg.norm(rest), right)
        v /= np.linalg.norm(v)
        betas.append(beta)


def fit_whitening(vectors: DataFrame, count: int = 4) -> Whitening | None:
    """Principal components of the distinct vectors of ``vectors`` (``vector array<long>``, all of one length, no nulls).

    Components without variance are left out, so there may be fewer than
    ``count``. Without rows there is nothing to fit: ``None``.
    """
    first = vectors.first()
    if first is None:
        return None
    width = len(first["vector"])
    blocks = reliable_checkpoint(vectors.select("vector").distinct().mapInArrow(_pack(width), "block binary"))
    parts = blocks.mapInArrow(_column_sums(width), "place long, total string, n long")
    found = sorted(parts.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n")).collect())
    rows, sums = found[0][2], [int(total) for _, total, _ in found]
    # Every step reads all blocks: few large tasks, not one for each part of the shuffle before.
    blocks = blocks.coalesce(max(1, -(-rows * width * 8 // _TASK_BYTES)))
    mean = np.array([total / rows for total in sums])

    def products(z: np.ndarray) -> tuple[float, np.ndarray]:
        def both(x: np.ndarray) -> np.ndarray:
            y = x @ z
            return np.concatenate(([y @ y], x.T @ y))

        found = _summed(blocks, mean, both)
        return float(found[0]), found[1:]

    components, sizes = bidiagonalise(products, width, min(count, width))
    real = sizes > width * _ROUNDING * max(1.0, sizes[0])
    components, variances = components[:, real], sizes[real] ** 2 / rows
    scaled = components / np.sqrt(variances)

    def moments(x: np.ndarray) -> np.ndarray:
        white = x @ scaled
        return np.concatenate(([(x * x).sum()], white.sum(axis=0), (white.T @ white).ravel()))

    found, kept = _summed(blocks, mean, moments), len(variances)
    offset = found[1 : kept + 1] / rows
    covariance = found[kept + 1 :].reshape(kept, kept) / rows - np.outer(offset, offset)
    error = float(np.abs(covariance - np.eye(kept)).max(initial=0.0))
    return Whitening(rows, sums, components, variances, found[0] / rows, error)


def _deviations(x: np.ndarray, rows: int, sums: list[int]) -> list[int]:
    """Sum of ``(rows * x - sums) ** 2`` of each row, exact at any size."""
    most = rows * int(np.abs(x.astype(float)).max(initial=0)) + max(map(abs, sums), default=0)
    kind = np.int64 if most * most * max(1, len(sums)) < 2**62 else object
    scaled = x.astype(kind) * rows - np.array(sums, dtype=kind)
    return (scaled * scaled).sum(axis=1).tolist()


def _apply(fit: Whitening) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean = np.array([total / fit.rows for total in fit.sums])
        scaled, kept = fit.components / np.sqrt(fit.variances), len(fit.variances)
        for batch in batches:
            x = _matrix(batch.column("vector"), len(mean))
            white = (x - mean) @ scaled
            deviations = pa.array([str(d) for d in _deviations(x, fit.rows, fit.sums)], pa.string())
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * kept), pa.array(white.ravel()))
            yield pa.record_batch([batch.column("vec_id"), deviations, flat], ["vec_id", "deviation", "whitened"])

    return run


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, vector``: each embedding times ``scale``, rounded down to whole numbers.

    Rows whose embedding is null, empty, of another length than most (of equally
    common lengths the smallest counts), or holds a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.select("vec_id", "embedding").where((F.size("embedding") > 0) & finite)
    common = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return usable.where(F.size("embedding") == (common["size"] if common else 0)).select("vec_id", whole.alias("vector"))


def whiten_embeddings(embeddings: DataFrame, count: int = 4) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for ``embeddings`` (``vec_id, embedding``).

    One row for each usable row (see ``whole_vectors``) and component, numbered
    from 1 by falling variance. The components are those of the ``n`` distinct
    vectors, so copies carry no weight of their own; copies still get their rows.
    ``deviation`` is the exact squared distance from the mean, times ``n`` squared.
    ``whitened`` has mean 0 and variance 1 over the distinct vectors,
    ``explained`` is the component's share of all variance, and ``identity_error``
    is how far the covariance of the result is from the identity. Tables without
    usable rows or without any variance give no rows.
    """
    known = whole_vectors(embeddings, 256)
    fit = fit_whitening(known, count)
    key = known.schema["vec_id"].dataType.simpleString()
    if fit is None or not len(fit.variances):
        kind = f"vec_id {key}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return embeddings.sparkSession.createDataFrame([], kind)
    shares = F.array(*(F.lit(float(v / fit.total_variance)) for v in fit.variances))
    white = known.mapInArrow(_apply(fit), f"vec_id {key}, deviation string, whitened array<double>")
    white = white.select("vec_id", F.col("deviation").cast("decimal(38,0)"), F.posexplode("whitened").alias("place", "whitened"))
    return white.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )
