"""Whitening of vectors by their leading principal components.

The components are eigenvectors of the covariance matrix, which is never
formed: a pass over the vectors multiplies it with a few directions at once.
Chebyshev-filtered subspace iteration needs a few dozen passes. A polynomial,
built up by its recurrence with one pass for each degree, damps the part of
the spectrum that isn't wanted; QR and a Rayleigh-Ritz step then turn the
directions towards the eigenvectors, until their residuals certify them. Only
matrices with a row for each dimension ever reach the driver.

Entries are whole numbers on a grid, so that counts, means and deviations are
exact whatever order tasks finish in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.scratch import Scratch

#: Grid steps in one unit of an entry, and the step that stands for zero.
STEPS = 1024
ZERO = 100_000
#: An entry beyond it has no place on the grid and counts as not finite.
LARGEST = 2.0**40
#: Entries of one stored block, at most.
_BLOCK = 1 << 20
#: Residual, as a share of the largest eigenvalue, at which components are certified.
_CERTIFIED = 1e-13
#: Directions that the iteration turns at once, for each component wanted.
_DIRECTIONS = 3
#: A filter may favour the largest eigenvalue by this power of ten; beyond it, rounding would hide the others.
_GAIN = 12
_LANCZOS_STEPS = 8


@dataclass(frozen=True)
class Whitening:
    """Mean and leading components of ``count`` vectors.

    ``components`` has one column for each component, by falling eigenvalue in
    ``variances``. ``total`` is the variance of all dimensions together, and
    ``identity_error`` the largest absolute entry of the whitened vectors'
    covariance minus the identity.
    """

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def grid_entries(vectors: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors with ``dims`` entries, and their entries as whole numbers."""
    sizes = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    places = np.flatnonzero(sizes == dims)
    values = vectors.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(np.float64)
    usable = (np.abs(values) < LARGEST).all(axis=1)  # not true of NaN, which stands for null here
    return places[usable], np.floor(STEPS * values[usable]).astype(np.int64) + ZERO


def _vectors(table: DataFrame, column: str) -> DataFrame:
    return table.select(F.col(column).cast("array<double>").alias("vector"))


def _blocks(vectors: DataFrame) -> DataFrame:
    """Usable vectors as matrices: their width, rows, sums by dimension and entries in binary form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            for dims in sorted(set(pc.list_value_length(column).drop_null().to_pylist()) - {0}):
                _, entries = grid_entries(column, dims)
                rows = max(1, _BLOCK // dims)
                for block in (entries[at : at + rows] for at in range(0, len(entries), rows)):
                    small = np.abs(block).max() < 2**31
                    data = block.astype(np.int32 if small else np.int64).tobytes()
                    yield pa.RecordBatch.from_pydict(
                        {"dims": [dims], "n": [len(block)], "sums": [block.sum(axis=0)], "entries": [data]}
                    )

    return vectors.mapInArrow(run, "dims bigint, n bigint, sums array<bigint>, entries binary")


def _times_covariance(blocks: DataFrame, dims: int, count: int, sums: list[int]) -> Callable[[np.ndarray], np.ndarray]:
    """A function that multiplies the covariance matrix with some directions by a pass over the vectors.

    The last column of what it returns holds the variance of each dimension.
    """
    whole = np.array([s // count for s in sums])
    rest = np.array([s % count / count for s in sums])

    def multiply(directions: np.ndarray) -> np.ndarray:
        names = [f"c{i}" for i in range(directions.shape[1] + 1)]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((dims, len(names)))
            for batch in batches:
                for n, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                    entries = np.frombuffer(data.as_buffer(), dtype=f"i{data.as_buffer().size // (n * dims)}").reshape(n, dims)
                    centred = (entries - whole) - rest
                    total[:, :-1] += centred.T @ (centred @ directions)
                    total[:, -1] += np.einsum("ij,ij->j", centred, centred)
            yield pa.RecordBatch.from_arrays([pa.array(range(dims)), *map(pa.array, total.T.copy())], ["dim", *names])

        parts = blocks.select("n", "entries").mapInArrow(run, ", ".join(["dim bigint", *(f"{name} double" for name in names)]))
        found = parts.groupBy("dim").agg(*[F.sum(name).alias(name) for name in names]).collect()
        return np.array([row[1:] for row in sorted(found)]) / count

    return multiply


def _lower_bound(times: Callable[[np.ndarray], np.ndarray], dims: int, rng: np.random.Generator) -> float:
    """A value near or below the smallest eigenvalue, from a few Lanczos steps."""
    basis = [(start := rng.standard_normal(dims)) / np.linalg.norm(start)]
    diagonal, beside = [], []
    for _ in range(min(dims, _LANCZOS_STEPS)):
        image = times(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ image)
        for _ in range(2):
            image = image - np.array(basis).T @ (np.array(basis) @ image)
        beside.append(np.linalg.norm(image))
        if beside[-1] <= 1e-12 * max(diagonal):
            break
        basis.append(image / beside[-1])
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, values[0] - abs(beside[-1] * vectors[-1, 0]))


def leading_components(
    times: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray, float]:
    """Components as columns, their eigenvalues by falling size, and the sum of all eigenvalues.

    ``times`` multiplies the matrix with given directions, see
    :func:`_times_covariance`. Where a round hardly lowers the residuals, as
    with many equal eigenvalues, twice as many directions go on; with as many
    as dimensions, one Rayleigh-Ritz step is exact.
    """
    rng = np.random.default_rng(seed)
    width = min(dims, _DIRECTIONS * wanted)
    low = _lower_bound(times, dims, rng) if width < dims else 0.0
    turned = np.linalg.qr(rng.standard_normal((dims, width)))[0]
    before = np.inf
    while True:
        image = times(turned)
        total, image = image[:, -1].sum(), image[:, :-1]
        product = turned.T @ image
        values, ritz = np.linalg.eigh((product + product.T) / 2)
        values, ritz = values[::-1], ritz[:, ::-1]
        turned, image = turned @ ritz, image @ ritz
        residual = np.linalg.norm(image - turned * values, axis=0)[:wanted].max() / max(values[0], np.finfo(float).tiny)
        if residual <= _CERTIFIED or turned.shape[1] == dims or values[0] <= 0:
            return turned[:, :wanted], values[:wanted], total
        if residual > before / 4:
            more = rng.standard_normal((dims, min(dims, 2 * turned.shape[1]) - turned.shape[1]))
            turned, before = np.linalg.qr(np.hstack([turned, more]))[0], np.inf
            continue
        before = residual
        centre = (values[-1] + low) / 2
        radius = max(values[-1] - low, 1e-6 * values[0]) / 2
        reach = (values[0] - centre) / radius
        degree = int(np.clip(_GAIN / np.log10(reach + np.sqrt(max(reach**2 - 1, 0)) + 1e-3), 1, 8))
        last, now = turned, (image - centre * turned) / radius
        for _ in range(degree - 1):
            last, now = now, 2 * (times(now)[:, :-1] - centre * now) / radius - last
        turned = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]


def fit_whitening(table: DataFrame, column: str = "embedding", components: int = 8) -> Whitening | None:
    """Fit a whitening to all usable vectors of a column; None if there are none.

    Vectors count if they are not null, hold neither null nor non-finite
    entries, and have the length that most such vectors have (the greater one
    of equally frequent lengths). Components without variance are left out, so
    there may be fewer than asked.
    """
    scratch = Scratch(table.sparkSession, "whitening")
    blocks = scratch.keep(_blocks(_vectors(table, column)), "blocks")
    widths = blocks.groupBy("dims").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("dims")).first()
    if widths is None:
        return None
    dims, count = widths
    blocks = blocks.filter(F.col("dims") == dims)
    by_dim = blocks.select(F.posexplode("sums").alias("dim", "part")).groupBy("dim")
    sums = [int(row.total) for row in by_dim.agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).orderBy("dim").collect()]
    times = _times_covariance(blocks, dims, count, sums)
    found, variances, total = leading_components(times, dims, min(components, dims))
    kept = variances > 1e-12 * max(total, np.finfo(float).tiny)
    found, variances, error = found[:, kept], variances[kept], 0.0
    if len(variances):
        scaled = found / np.sqrt(variances)
        error = float(np.abs(scaled.T @ times(scaled)[:, :-1] - np.eye(len(variances))).max())
    scratch.drop("blocks")
    return Whitening(count, sums, found, variances, float(total), error)


def whiten(table: DataFrame, id_column: str = "vec_id", column: str = "embedding", components: int = 8) -> DataFrame:
    """A row for every usable vector and component: its whitened coordinate and the fit's figures.

    ``deviation`` is the vector's squared distance from the mean, times the
    squared number of vectors, in grid steps; null where it exceeds a long.
    ``explained`` is the component's share of all variance. Vectors that don't
    count (see :func:`fit_whitening`) and components without variance have no
    row, so equal vectors alone, like an empty table, give an empty result.
    Repeated rows and null ids are kept; other columns are not read.
    """
    fit = fit_whitening(table, column, components)
    rows = table.select(F.col(id_column).alias("vec_id"), F.col(column).cast("array<double>").alias("vector"))
    types = {
        "vec_id": rows.schema["vec_id"].dataType.simpleString(), "component": "int", "n": "bigint", "deviation": "bigint",
        "whitened": "double", "explained": "double", "identity_error": "double",
    }
    schema = ", ".join(f"{name} {kind}" for name, kind in types.items())
    if fit is None:
        return table.sparkSession.createDataFrame([], schema)
    dims, width = fit.components.shape
    whole = np.array([s // fit.count for s in fit.sums])
    left = np.array([s % fit.count for s in fit.sums])
    scaled = fit.components / np.sqrt(fit.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, entries = grid_entries(batch.column(1), dims)
            offsets = entries - whole
            size = ((offsets * float(fit.count) - left) ** 2).sum(axis=1)
            deviation = ((offsets * fit.count - left) ** 2).sum(axis=1)  # exact modulo 2 ** 64
            whitened = (offsets - left / fit.count) @ scaled
            each = len(places)
            columns = [
                batch.column(0).take(pa.array(np.repeat(places, width))),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), each)),
                pa.array(np.full(each * width, fit.count)),
                pa.array(np.repeat(deviation, width), mask=np.repeat(size > 9.2e18, width)),
                pa.array(whitened.ravel()),
                pa.array(np.tile(fit.variances / fit.total, each)),
                pa.array(np.full(each * width, fit.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, list(types))

    return rows.mapInArrow(run, schema)
