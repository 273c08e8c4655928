"""Whitening of vectors: centre them, turn them to their principal components and scale these to variance 1.

The components come from Chebyshev-filtered subspace iteration. A small block of directions is multiplied by the
covariance again and again; each multiplication is one pass over the centred vectors, so the covariance
itself is never built. A Chebyshev polynomial of those products damps the unwanted part of the spectrum. An
orthogonal basis of the result (QR) is then rotated to the best approximations within it (Rayleigh-Ritz). The
iteration ends when the residuals certify the wanted components.

Vectors are integers; sums over them are exact, and only centred values are multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valora.llm.storage import stored

# Highest degree of the filter polynomial (passes over the vectors in one round), and passes to find the spectrum's lower end.
DEGREE, LOW_END_PASSES = 30, 10
# A component is certified when its residual is this small against the largest variance.
TOLERANCE = 1e-13
# After so many rounds the block is widened in each further one: at full width the first rotation is exact.
PATIENCE = 4
# Variances below this share of the largest are taken for rounding: no component can be scaled by them.
LEAST_SHARE = 1e-12
LARGEST = float(2 ** 63 - 1024)
# Entries are cells below this number, so that sums over many rows stay exact.
LARGEST_CELL = 2.0 ** 44


@dataclass
class Whitening:
    """Centre (``sums / n``), unit ``components`` as columns, and their ``variances``, falling."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def scale(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)


def _centred(x: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """``x - sums / n`` without rounding large numbers: whole parts are subtracted as integers."""
    return (x - sums // n) - (sums % n) / n


def _matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dim)


def _total(vectors: DataFrame, dim: int, share: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``share(matrix)`` over all batches of vectors, flat. Tasks send one partial sum each, added up by place."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = share(_matrix(batch["x"], dim)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["at", "part"])

    rows = vectors.select("x").mapInArrow(add, f"at int, part {kind}").groupBy("at").agg(F.sum("part").alias("part")).collect()
    return np.array([r.part for r in sorted(rows)])


def _lower_end(times_covariance: Callable[[np.ndarray], np.ndarray], start: np.ndarray) -> float:
    """A value close below the smallest variance, by Lanczos steps from one direction."""
    basis, images = start[:, None] / np.linalg.norm(start), []
    for _ in range(min(LOW_END_PASSES, len(start))):
        images.append(times_covariance(basis[:, -1:]))
        new = images[-1] - basis @ (basis.T @ images[-1])
        new -= basis @ (basis.T @ new)
        size = np.linalg.norm(new)
        if size <= 1e-12 * np.linalg.norm(images[-1]):
            break
        basis = np.hstack([basis, new / size])
    basis, images = basis[:, :len(images)], np.hstack(images)
    variances, turn = np.linalg.eigh(basis.T @ images)
    return max(0.0, variances[0] - np.linalg.norm((images - variances[0] * basis) @ turn[:, 0]))


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn the first ``components`` components of the column ``x`` of equally long integer arrays.

    There are fewer if the vectors are shorter or vary in fewer directions. None without vectors.
    """
    head = vectors.select(F.size("x").alias("dim")).head()
    if head is None:
        return None
    dim = head.dim
    *sums, n = (int(s) for s in _total(vectors, dim, lambda x: np.append(x.sum(axis=0), len(x)), "long"))
    sums = np.array(sums, dtype=np.int64)

    def times_covariance(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            x = _centred(x, sums, n)
            return x.T @ (x @ block)
        return _total(vectors, dim, product, "double").reshape(block.shape) / n

    total_variance = float(_total(vectors, dim, lambda x: np.square(_centred(x, sums, n)).sum(keepdims=True), "double")[0]) / n
    wanted = min(components, dim)
    width = min(dim, wanted + max(8, wanted // 2))
    random = np.random.default_rng(7)
    block = np.linalg.qr(random.standard_normal((dim, width)))[0]
    low_end = _lower_end(times_covariance, random.standard_normal(dim)) if width < dim else 0.0
    worst = np.inf
    for rounds in count(1):
        image = times_covariance(block)
        small = block.T @ image
        variances, turn = np.linalg.eigh((small + small.T) / 2)
        variances, turn = variances[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residuals = np.linalg.norm(image - block * variances, axis=0)[:wanted]
        before, worst = worst, residuals.max()
        # Rounding sets a floor to the residuals: near it, another round no longer helps.
        if worst <= TOLERANCE * variances[0] or (worst <= 1e-10 * variances[0] and worst > before / 10):
            break
        # Damp the variances from the lower end to the block's smallest; the recurrence is scaled by the largest.
        low, high = min(low_end, 0.99 * variances[-1]), max(variances[-1], LEAST_SHARE * variances[0])
        middle, half = (high + low) / 2, (high - low) / 2
        gain = np.arccosh(max(1.0, (variances[wanted - 1] - middle) / half))
        degree = int(np.clip(np.log(4 * worst / (TOLERANCE * variances[0])) / max(gain, 1e-9), 2, DEGREE))
        step = first = half / (variances[0] - middle)
        older, block = block, (image - middle * block) * (step / half)
        for _ in range(degree - 1):
            next_step = 1 / (2 / first - step)
            older, block = block, (times_covariance(block) - middle * block) * (2 * next_step / half) - step * next_step * older
            step = next_step
        wider = min(dim - block.shape[1], width // 2) if rounds >= PATIENCE else 0
        block = np.linalg.qr(np.hstack([block, random.standard_normal((dim, wider))]))[0]
    kept = min(wanted, int((variances > LEAST_SHARE * max(variances[0], 0)).sum()))
    return Whitening(n, sums, block[:, :kept], variances[:kept], total_variance)


def identity_error(rows: DataFrame, n: int, components: int) -> float:
    """Largest absolute entry of the covariance of the column ``whitened`` minus the identity, over all ``n`` rows."""
    def moments(white: np.ndarray) -> np.ndarray:
        return np.vstack([white.T @ white, white.sum(axis=0)])
    total = _total(rows.select(F.col("whitened").alias("x")), components, moments, "double").reshape(-1, components) / n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(components)).max())


def _whiten_step(model: Whitening):
    scale, n, sums = model.scale(), model.n, model.sums
    k = scale.shape[1]

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], len(sums))
            centred = _centred(x, sums, n)
            squares = np.square(n * x - sums).sum(axis=1)
            too_large = np.square(n * centred).sum(axis=1) >= LARGEST
            white = centred @ scale
            offsets = pa.array(np.arange(len(white) + 1, dtype=np.int32) * k)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(squares, mask=too_large), pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))],
                names=["row", "deviation", "whitened"])
    return whiten


def on_grid(docs: DataFrame, vector: str, cells: int, offset: int = 0) -> DataFrame:
    """Rows with a usable vector, as ``row`` (all columns) and ``x``: each entry ``c`` as ``floor(cells * c) + offset``.

    Vectors that are null, empty, or hold a null, a non-finite entry or one of 2 ** 44 cells or more are
    left out; so are those of another length than most.
    """
    entries = F.col(f"`{vector}`")
    usable = ~F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) * cells >= LARGEST_CELL))
    rows = docs.where(entries.isNotNull() & (F.size(entries) > 0) & F.coalesce(usable, F.lit(False)))
    grid = rows.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       F.transform(entries, lambda c: F.floor(c.cast("double") * cells).cast("long") + offset).alias("x"))
    grid = stored(grid, "grid")
    usual = grid.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").head()
    return grid.where(F.size("x") == usual["size"]) if usual else grid


def whitened(docs: DataFrame, vector: str, components: int, cells: int = 64, offset: int = 0) -> tuple[DataFrame, Whitening | None]:
    """Whiten a column of vectors, on a grid of ``1 / cells``.

    Returns the rows that ``on_grid`` keeps as ``row`` (a struct of their columns, whatever those are called), with
    ``deviation`` (exact squared distance from the centre, times n squared; null if it exceeds 64 bits) and
    ``whitened`` (one number per component), and the model. Repeated rows all count and all
    stay. Vectors that are all equal have no components, and ``whitened`` is empty. Without usable vectors
    there are no rows and no model.
    """
    grid = on_grid(docs, vector, cells, offset)
    model = fit(grid, components)
    if model is None:
        return grid.select("row", F.lit(0).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened")), None
    schema = T.StructType([grid.schema["row"]]).add("deviation", T.LongType()).add("whitened", T.ArrayType(T.DoubleType()))
    return grid.mapInArrow(_whiten_step(model), schema), model
