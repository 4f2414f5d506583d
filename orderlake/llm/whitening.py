"""Embedding whitening: leading components by the Jacobi-Davidson method, scaled to unit variance.

The covariance matrix is never built.  A search for its leading eigenvectors only needs its
products with a few vectors, and each product is one distributed pass over the centred rows:

1. Rayleigh-Ritz gives the best approximations within the current subspace, and their residuals.
2. For every approximation that is not yet exact a correction equation is solved by a few steps
   of MINRES, projected so that no direction is found twice.  All equations advance together,
   so a step costs one pass whatever their number.
3. The corrections enlarge the subspace.  Approximations whose residual has reached double
   precision are locked: they get no more corrections.  The search ends when all wanted ones are.

The driver only holds vectors of one row's length.  Rows are stored as packed blocks of
integers in the shared folder, so a pass reads little more than the numbers themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.scratch import Scratch

BLOCK_NUMBERS = 1 << 19
PRECISION = 64 * np.finfo(float).eps
SPARE = 4
INNER_STEPS = 4
MOST_BASIS = 96


def _per_column(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(axis=0))


def _over(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Quotients, 0 where the divisor is 0."""
    return np.divide(x, y, out=np.zeros(np.broadcast_shapes(np.shape(x), np.shape(y))), where=y != 0)


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int, enough: float = 1e-3) -> np.ndarray:
    """Solve a symmetric system per column of ``right`` by at most ``steps`` steps of MINRES, all in step."""
    size = _per_column(right)
    before, now, reach, left = np.zeros_like(right), _over(right, size), np.zeros_like(size), size.copy()
    cos_0 = cos_1 = np.ones_like(size)
    sin_0 = sin_1 = np.zeros_like(size)
    way_0 = way_1 = solution = np.zeros_like(right)
    for _ in range(steps):
        image = product(now)
        along = (now * image).sum(axis=0)
        image = image - along * now - reach * before
        further = _per_column(image)
        pivot = cos_1 * along - cos_0 * sin_1 * reach
        length = np.hypot(pivot, further)
        way = _over(now - sin_0 * reach * way_0 - (sin_1 * along + cos_0 * cos_1 * reach) * way_1, length)
        cos_0, cos_1, sin_0, sin_1 = cos_1, _over(pivot, length), sin_1, _over(further, length)
        solution = solution + cos_1 * left * way
        left = -sin_1 * left
        way_0, way_1, before, now, reach = way_1, way, now, _over(image, further), further
        if (np.abs(left) <= enough * size).all():
            break
    return solution


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric, positive semi-definite matrix, falling, and their unit eigenvectors."""
    random = np.random.default_rng(11)
    tracked = min(size, wanted + SPARE)
    basis = np.linalg.qr(random.normal(size=(size, tracked)))[0]
    image = product(basis)
    while True:
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = image[:, :tracked] - basis[:, :tracked] * values[:tracked]
        unlocked = _per_column(residual) > PRECISION * values[0]
        if not unlocked[:wanted].any() or basis.shape[1] == size:
            return values[:wanted], basis[:, :wanted]
        if basis.shape[1] + tracked > MOST_BASIS:
            basis, image = basis[:, : MOST_BASIS // 2], image[:, : MOST_BASIS // 2]
        near, shift = basis[:, :tracked], values[:tracked][unlocked]

        def projected(x: np.ndarray, near: np.ndarray = near, shift: np.ndarray = shift) -> np.ndarray:
            x = x - near @ (near.T @ x)
            x = product(x) - shift * x
            return x - near @ (near.T @ x)

        correction = minres(projected, -residual[:, unlocked], INNER_STEPS)
        fresh = np.concatenate([_over(correction, _per_column(correction)), random.normal(size=(size, 1))], axis=1)
        for _ in range(2):
            fresh = np.linalg.qr(fresh - basis @ (basis.T @ fresh))[0]
        fresh = fresh[:, : size - basis.shape[1]]
        basis, image = np.concatenate([basis, fresh], axis=1), np.concatenate([image, product(fresh)], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of whole numbers as packed blocks, with each block's number of rows and sum per dimension."""
    for batch in filter(len, batches):
        rows = _matrix(batch.column("x"))
        height = max(1, BLOCK_NUMBERS // rows.shape[1])
        blocks = [rows[i : i + height] for i in range(0, len(rows), height)]
        packed = [pa.array([len(b) for b in blocks]), pa.array([b.sum(axis=0).tolist() for b in blocks]), pa.array([b.tobytes() for b in blocks], pa.binary())]
        yield pa.RecordBatch.from_arrays(packed, ["n", "total", "numbers"])


def _summed(blocks: DataFrame, mean: np.ndarray, part: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum over all blocks of a matrix of ``width`` columns that ``part`` makes from the centred rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for numbers in batch.column("numbers"):
                made = part(np.frombuffer(numbers.as_buffer(), np.int64).reshape(-1, len(mean)) - mean)
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T.copy())], ["row", *names])

    names = [f"c{k}" for k in range(width)]
    parts = blocks.select("numbers").mapInArrow(run, "row long, " + ", ".join(f"{name} double" for name in names))
    found = parts.groupBy("row").agg(*[F.sum(name).alias(name) for name in names]).collect()
    return np.array([row[1:] for row in sorted(found)])


def _placed(n: int, sums: list[int], values: np.ndarray, vectors: np.ndarray):
    """Each row's place on every component, and its exact squared distance from the mean, scaled by n squared."""
    mean, scaled, components = np.array(sums) / n, vectors / np.sqrt(values), len(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = _matrix(batch.column("x"))
            furthest = n * int(np.abs(rows.astype(float)).max()) + max(map(abs, sums))
            exact = rows if len(sums) * furthest**2 < 2**62 else rows.astype(object)
            squares = ((exact * n - np.array(sums, exact.dtype)) ** 2).sum(axis=1).tolist()
            deviation = pa.array([Decimal(d) if d < 10**38 else None for d in squares], pa.decimal128(38, 0))
            owner = pa.array(np.repeat(np.arange(len(rows)), components))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(owner),
                    pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), len(rows))),
                    deviation.take(owner),
                    pa.array(((rows - mean) @ scaled).ravel()),
                ],
                ["vec_id", "component", "deviation", "whitened"],
            )

    return run, "vec_id long, component int, deviation decimal(38,0), whitened double"


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """Place each of ``vectors`` (``vec_id``, ``embedding``) on the leading components, scaled to unit variance.

    Entries are rounded down to multiples of 1 / ``steps``, so equal vectors are equal exactly.
    The components are fitted on each distinct vector once.  Returned per row and component:
    ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (squared distance from the mean times n squared, in steps; null beyond 38
    digits), ``whitened``, ``explained`` (the component's share of the whole variance) and
    ``identity_error`` (largest deviation of the whitened covariance from the identity).

    Vectors that are null, empty, of another length than most, or hold null or non-finite
    entries take no part.  Repeated rows and ids are all placed.  Components without variance
    are left out; if there are none with any, or no vectors, the result is empty.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "whitening")
    usable = F.expr("size(embedding) > 0 and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))")
    whole = F.expr(f"transform(embedding, c -> floor({steps} * cast(c as double)))")
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("x"))
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    nothing = spark.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    if lengths is None:
        return nothing
    rows, size = rows.where(F.size("x") == lengths["size"]), lengths["size"]
    blocks = scratch.save(rows.select("x").distinct().mapInArrow(_pack, "n long, total array<long>, numbers binary"), "blocks")
    totals = blocks.select("n", F.posexplode("total").alias("at", "total")).groupBy("at").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    totals = sorted(totals.collect())
    n, sums = totals[0]["n"], [int(row["total"]) for row in totals]
    mean = np.array(sums) / n

    def covariance(x: np.ndarray) -> np.ndarray:
        return _summed(blocks, mean, lambda rows: rows.T @ (rows @ x), x.shape[1]) / n

    values, found = leading_eigenpairs(covariance, size, min(components, size))
    spread = values > size * PRECISION * values[0]
    if not spread.any():
        return nothing
    values, found = values[spread], found[:, spread]
    scaled = found / np.sqrt(values)

    def checked(rows: np.ndarray) -> np.ndarray:
        placed = rows @ scaled
        return np.concatenate([placed.T @ placed, np.full((1, len(values)), (rows * rows).sum())])

    sums_of_squares = _summed(blocks, mean, checked, len(values)) / n
    error, variance = np.abs(sums_of_squares[:-1] - np.eye(len(values))).max(), sums_of_squares[-1, 0]
    explained = F.element_at(F.array(*[F.lit(float(v / variance)) for v in values]), F.col("component"))
    placed = rows.mapInArrow(*_placed(n, sums, values, found))
    return placed.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(float(error)).alias("identity_error"))


def run_whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading components of all distinct embeddings."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet")).withColumn("deviation", F.col("deviation").cast("long"))
