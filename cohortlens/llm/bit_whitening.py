"""Whitening embeddings with covariances that are exact to the last bit.

Components become integers. Every task cuts the integers of a block of rows
into bit planes, packs each plane's bits across the rows into 64-bit words, and
counts the ones that two planes share. Weighted by the planes' places, these
counts add up to exact sums of products, so the covariance is centred without
any rounding and only its eigenvectors are computed in floating point.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import corpus, written

#: A component c becomes the integer floor(SCALE * c) + ORIGIN.
SCALE = 64
ORIGIN = 1_000_000
#: Integers this far from the origin stay at this distance.
FARTHEST = 1 << 44
COMPONENTS = 32
#: Rows packed together; bounds a task's memory.
BLOCK = 8_192
#: An eigenvalue below this share of the largest is rounding error, not variance.
NO_VARIANCE = 1e-12
TOTALS = "i int, j int, total decimal(38,0)"
OVERLAPS = "i int, j int, total double"


class Whitening(NamedTuple):
    """What a fit list of ``n`` integer vectors with ``sums`` by dimension is whitened by."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray


def integers(column: pa.Array) -> np.ndarray:
    """One row per vector: its components as integers counted from the origin."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(SCALE * flat), -FARTHEST, FARTHEST).astype(np.int64).reshape(len(column), -1)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(at, BLOCK) for b in batches for at in range(0, b.num_rows, BLOCK))


def scatter(rows: np.ndarray) -> np.ndarray:
    """The exact sum over ``rows`` of the product of every two columns, as Python integers.

    Each column is shifted to start at zero, so that it needs few planes, and
    the shift is put back by the binomial formula.
    """
    low = rows.min(axis=0)
    shifted = (rows - low).astype(np.uint64)
    widths = [max(1, int(top).bit_length()) for top in shifted.max(axis=0)]
    places = np.concatenate([np.arange(w) for w in widths])
    owner = np.repeat(np.arange(len(widths)), widths)
    bits = ((shifted.T[owner] >> places.astype(np.uint64)[:, None]) & np.uint64(1)).astype(np.uint8)
    packed = np.zeros((len(bits), -(-len(rows) // 64) * 8), np.uint8)
    packed[:, : -(-len(rows) // 8)] = np.packbits(bits, axis=1)
    words = packed.view(np.uint64)
    shared = np.zeros((len(bits), len(bits)), np.int64)
    for plane in range(len(words)):
        shared[plane, plane:] = shared[plane:, plane] = np.bitwise_count(words[plane:] & words[plane]).sum(axis=1)
    fits = 2 * max(widths) + len(rows).bit_length() < 63
    weights = np.array([1 << int(p) for p in places], np.int64 if fits else object)
    starts = np.cumsum([0, *widths[:-1]])
    products = np.add.reduceat(np.add.reduceat(shared * weights * weights[:, None], starts, axis=0), starts, axis=1).astype(object)
    low, sums = low.astype(object), shifted.astype(np.int64).sum(axis=0).astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + len(rows) * np.outer(low, low)


def pairs(total: np.ndarray, convert: Callable, kind: pa.DataType) -> pa.RecordBatch:
    i, j = np.triu_indices(len(total))
    return pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([convert(x) for x in total[i, j]], kind)], ["i", "j", "total"])


def scatters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's sums of products; a last column of ones gives the plain sums and the row count."""
    total = 0
    for block in blocks(batches):
        rows = integers(block.column("vector"))
        total = total + scatter(np.column_stack([rows, np.ones(len(rows), np.int64)]))
    if not isinstance(total, int):
        yield pairs(total, Decimal, pa.decimal128(38, 0))


def symmetric(sums: DataFrame, kind: type) -> np.ndarray | None:
    """The matrix that the tasks' upper halves add up to; its size is that of one vector squared."""
    cells = sums.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    if not cells:
        return None
    size = max(c.j for c in cells) + 1
    matrix = np.zeros((size, size), kind)
    for c in cells:
        matrix[c.i, c.j] = matrix[c.j, c.i] = int(c.total) if kind is object else c.total
    return matrix


def complete_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and the vector in double precision, of the rows that can be whitened."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(vectors["vec_id"], vectors["embedding"].cast("array<double>").alias("vector")).where(finite & (F.size("vector") > 0))
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size("vector") == (widths.width if widths else 0))


def fitted(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of ``rows`` (see ``complete_vectors``); None if there are none."""
    total = symmetric(rows.select("vector").mapInArrow(scatters, TOTALS), object)
    if total is None:
        return None
    n, sums = total[-1, -1], total[-1, :-1]
    centred = n * total[:-1, :-1] - np.outer(sums, sums)
    covariance = (centred / (n * n)).astype(np.float64)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    trace = sum(centred.diagonal()) / (n * n)
    return Whitening(n, list(sums), values, vectors, values / trace if trace else np.zeros(len(values)))


def whitener(model: Whitening) -> Callable:
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = model.n, np.array(model.sums, object)
        mean = (sums / n).astype(np.float64)
        varies = model.values > NO_VARIANCE * max(model.values[0], 0)
        scale = np.where(varies, 1 / np.sqrt(np.where(varies, model.values, 1)), np.nan)
        middle = sums // n
        rest = [int(r) for r in sums - n * middle]
        for block in blocks(batches):
            rows = integers(block.column("vector"))
            z = ((rows - mean) @ model.vectors) * scale
            # n * x - S = n * (x - middle) - rest: squares of small integers, added exactly.
            near = rows - middle.astype(np.int64)
            if 2 * int(np.abs(near).max()).bit_length() + near.shape[1].bit_length() > 62 or n.bit_length() + int(np.abs(near).max()).bit_length() > 54:
                near = near.astype(object)
            squares, mixed = (near * near).sum(axis=1).astype(object), (near * np.array(rest, near.dtype)).sum(axis=1).astype(object)
            deviation = n * n * squares - 2 * n * mixed + sum(r * r for r in rest)
            cells = pa.array(z.ravel(), mask=np.isnan(z.ravel()))
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * z.shape[1])
            yield pa.RecordBatch.from_arrays(
                [block.column("vec_id"), pa.ListArray.from_arrays(offsets, cells), pa.array([Decimal(d) for d in deviation], pa.decimal128(38, 0))],
                ["vec_id", "whitened", "deviation"],
            )

    return whiten


def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's sums of products of whitened components, and of each with one."""
    total = 0.0
    for block in blocks(batches):
        z = block.column("whitened").flatten().to_numpy(zero_copy_only=False).reshape(block.num_rows, -1)
        z = np.column_stack([np.nan_to_num(z), np.ones(len(z))])
        total = total + z.T @ z
    if not isinstance(total, float):
        yield pairs(total, float, pa.float64())


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened rows lies from the identity, at its worst entry."""
    total = symmetric(whitened.select("whitened").mapInArrow(overlaps, OVERLAPS), np.float64)
    mean = total[-1, :-1] / model.n
    target = np.diag((model.values > NO_VARIANCE * max(model.values[0], 0)).astype(np.float64))
    return float(np.abs(total[:-1, :-1] / model.n - np.outer(mean, mean) - target).max())


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """Project every vector on the leading components, each scaled to variance one.

    vectors has vec_id and embedding; other columns are ignored. Vectors that
    are null or empty or hold a null or non-finite component are left out, and
    so are those of another length than most (the longer, on a tie). Repeated
    rows and null ids count and are returned like all others. Returns vec_id,
    whitened (array, one value per component; null for a component along which
    nothing varies) and deviation (sum over dimensions of (n * x - S) squared,
    exact), with the fitted whitening; for a table without usable vectors an
    empty result and None. Eigenvectors may have either sign, the same for all
    rows; equal eigenvalues leave their order open.
    """
    rows = complete_vectors(vectors)
    model = fitted(rows, components)
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, whitened array<double>, deviation decimal(38,0)"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema), None
    return written(rows.mapInArrow(whitener(model), schema), "whitened"), model


def embedding_whitening(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's coordinates on the 32 leading components, with how well they are whitened.

    One row per vector and component, numbered from 1 by falling variance.
    ``deviation`` is null where it exceeds a long; ``deviation_exact`` never is.
    """
    rows, model = whitened_vectors(corpus(spark, root, "embeddings"))
    n, error, explained = (0, 0.0, []) if model is None else (model.n, identity_error(rows, model), model.explained.tolist())
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS BIGINT)").alias("deviation"),
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
        F.col("deviation").alias("deviation_exact"),
    )
