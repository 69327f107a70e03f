"""Whiten embeddings with exact integer statistics, counted on bit planes.

Vector components are put on an integer grid. Each dimension, shifted so that it has no negative
value, is cut into bit planes, and each plane is packed across rows into 64-bit words. The sum of
products of two dimensions is then a weighted sum of population counts: the rows where bit a of
one and bit b of the other are set count 2**(a + b) each. No product is ever rounded, so the sums
do not depend on how rows are spread over tasks. They are centred as integers, and only the
finished covariance becomes floating point for its eigenvectors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from particula.llm.storage import discard, written

STEPS_PER_UNIT = 64

#: Rows whose bit planes are counted at once.
BLOCK_ROWS = 1 << 15
#: Integers of any size travel as longs that hold this many bits each.
LIMB_BITS = 32

_LARGEST = 1 << 62


def grid_rows(vectors: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each usable row's number, and its components as steps from zero.

    A row is usable if it is neither null nor holds null or non-finite components. Steps that no
    long can hold become the largest one that fits.
    """
    vectors = vectors.cast(pa.large_list(pa.float64()))
    flat = vectors.flatten()
    values = flat.fill_null(np.nan).to_numpy(zero_copy_only=False)
    lengths = np.where(vectors.is_valid().to_numpy(zero_copy_only=False), vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), 0)
    ends = np.cumsum(lengths)
    broken = np.append(0, np.cumsum(~np.isfinite(values)))
    usable = np.flatnonzero((broken[ends] == broken[ends - lengths]) & (lengths > 0))
    steps = np.clip(np.floor(STEPS_PER_UNIT * np.where(np.isfinite(values), values, 0)), -float(_LARGEST), float(_LARGEST)).astype(np.int64)
    return usable, [steps[ends[k] - lengths[k] : ends[k]] for k in usable]


def _code(steps: np.ndarray) -> bytes:
    """The shortest plain spelling of a row, the same for equal rows only."""
    for kind in (np.int8, np.int16, np.int32, np.int64):
        narrow = steps.astype(kind)
        if np.array_equal(narrow, steps):
            return bytes([narrow.itemsize]) + narrow.tobytes()
    raise AssertionError("every row fits 64 bits")


def _decode(codes: pa.Array) -> np.ndarray:
    """Rows of equal length as one matrix."""
    codes = codes.cast(pa.large_binary())
    starts = np.frombuffer(codes.buffers()[1], np.int64)[codes.offset : codes.offset + len(codes) + 1]
    data = np.frombuffer(codes.buffers()[2], np.uint8)
    widths = data[starts[:-1]]
    rows = np.empty((len(codes), (starts[1] - starts[0] - 1) // widths[0]), np.int64)
    for width in np.unique(widths):
        which = np.flatnonzero(widths == width)
        spelt = data[starts[which][:, None] + np.arange(1, 1 + rows.shape[1] * width)]
        rows[which] = spelt.view(f"<i{width}")
    return rows


def _codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, rows = grid_rows(batch.column(0))
        yield pa.record_batch([pa.array([len(r) for r in rows], pa.int32()), pa.array([_code(r) for r in rows], pa.binary())], ["dims", "code"])


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Exact sums over rows of the products of every two columns, as Python integers.

    The last column and row of the result belong to a column of ones: sums, and the row count.
    """
    n, dims = rows.shape
    least = rows.min(axis=0)
    shifted = (rows - least).view(np.uint64)
    widths = [max(int(top).bit_length(), 1) for top in shifted.max(axis=0)]
    planes = np.zeros((sum(widths), -(-n // 64) * 8), np.uint8)
    for k, (column, bit) in enumerate((c, b) for c in range(dims) for b in range(widths[c])):
        planes[k, : -(-n // 8)] = np.packbits((shifted[:, column] >> np.uint64(bit) & np.uint64(1)).astype(np.uint8))
    planes = planes.view(np.uint64)
    starts = np.cumsum([0, *widths])
    kind = np.int64 if 2 * max(widths) + n.bit_length() < 62 else object
    weights = np.array([1 << b for w in widths for b in range(w)], dtype=kind)
    sums = np.add.reduceat(np.bitwise_count(planes).sum(axis=1, dtype=np.int64).astype(kind) * weights, starts[:-1])
    products = np.zeros((dims, dims), dtype=kind)
    for i in range(dims):
        rest = planes[starts[i] :]
        for plane in range(starts[i], starts[i + 1]):
            both = np.bitwise_count(rest & planes[plane]).sum(axis=1, dtype=np.int64).astype(kind)
            products[i, i:] += weights[plane] * np.add.reduceat(both * weights[starts[i] :], starts[i:-1] - starts[i])
    products, sums, least = np.triu(products).astype(object), sums.astype(object), least.astype(object)
    products += np.triu(products, 1).T
    out = np.empty((dims + 1, dims + 1), dtype=object)
    out[:dims, :dims] = products + np.outer(least, sums) + np.outer(sums, least) + n * np.outer(least, least)
    out[dims, :dims] = out[:dims, dims] = sums + n * least
    out[dims, dims] = n
    return out


def _task_products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's cross products, each integer cut into limbs that Spark can sum."""
    total, held, waiting = 0, [], 0
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK_ROWS):
            held.append(_decode(batch.column(0).slice(begin, BLOCK_ROWS)))
            waiting += len(held[-1])
            if waiting >= BLOCK_ROWS:
                total, held, waiting = total + cross_products(np.concatenate(held)), [], 0
    if held:
        total = total + cross_products(np.concatenate(held))
    found: list[tuple[int, int, int, int]] = []
    for i in range(len(total) if isinstance(total, np.ndarray) else 0):
        for j in range(i, len(total)):
            value, limb = int(total[i, j]), 0
            while value not in (0, -1):
                found.append((i, j, limb, value & ((1 << LIMB_BITS) - 1)))
                value, limb = value >> LIMB_BITS, limb + 1
            if value:
                found.append((i, j, limb, value))
    i, j, limb, part = zip(*found, strict=True) if found else ((), (), (), ())
    yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(limb, pa.int32()), pa.array(part, pa.int64())], ["i", "j", "limb", "part"])


@dataclass(frozen=True)
class Whitening:
    """Exact statistics of the distinct grid vectors, and the axes that whiten them.

    `sums` are steps from zero. `axes` has one column per component, scaled so that a centred
    vector times it has variance one. `identity_error` is the largest entry of the whitened
    vectors' measured covariance minus the identity.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * row - sums, exactly; as Python integers where a long cannot hold them."""
    most = max(int(np.abs(rows).max(initial=0)) * n, max(map(abs, map(int, sums)), default=0))
    if most < _LARGEST:
        return rows * np.int64(n) - sums.astype(np.int64)
    return rows.astype(object) * n - sums


def fit_whitening(vectors: DataFrame, *, components: int = 16) -> Whitening | None:
    """Fit on every distinct grid vector of the column `embedding`, each counted once.

    Null vectors and those that hold null or non-finite components take no part. If lengths
    differ, only vectors of the most frequent length do (the greater one, if two are). Components
    come by falling variance; those without variance are left out. Returns None if no vector is
    left. The driver sees numbers per pair of dimensions only.
    """
    spark = vectors.sparkSession
    codes = vectors.select("embedding").mapInArrow(_codes, "dims int, code binary")
    every = written(codes.distinct(), "distinct-vectors")
    lengths = every.groupBy("dims").count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        discard(every)
        return None
    dims, n = lengths["dims"], lengths["count"]
    fit = every.where(F.col("dims") == dims).select("code")
    parts = fit.mapInArrow(_task_products, "i int, j int, limb int, part long").groupBy("i", "j", "limb").agg(F.sum("part").alias("part")).toArrow()
    exact: dict[tuple[int, int], int] = defaultdict(int)
    for i, j, limb, part in zip(*(parts[c].to_pylist() for c in ("i", "j", "limb", "part")), strict=True):
        exact[i, j] += part << LIMB_BITS * limb
    sums = np.array([exact[k, dims] for k in range(dims)], dtype=object)
    covariance = np.zeros((dims, dims))
    for i in range(dims):
        for j in range(i, dims):
            covariance[i, j] = covariance[j, i] = (n * exact[i, j] - sums[i] * sums[j]) / (n * n)
    values, axes = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > 1e-12 * dims * abs(values).max()]
    axes = axes[:, order] / np.sqrt(values[order])
    model = Whitening(n, sums, axes, values[order] / np.trace(covariance), 0.0)
    shared = spark.sparkContext.broadcast(model)

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(order), len(order)))
        for batch in batches:
            if batch.num_rows:
                white = whitened_rows(_decode(batch.column(0)), shared.value)
                total += white.T @ white
        i, j = np.indices(total.shape)
        yield pa.record_batch([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())], ["i", "j", "part"])

    measured = fit.mapInArrow(spread, "i int, j int, part double").groupBy("i", "j").agg((F.sum("part") / n).alias("covariance"))
    off = F.abs(F.col("covariance") - F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0))
    error = measured.agg(F.max(off)).first()[0]
    discard(every)
    return Whitening(n, sums, axes, model.explained, error or 0.0)


def whitened_rows(rows: np.ndarray, model: Whitening) -> np.ndarray:
    """Centred rows projected on the scaled axes."""
    return (centred(rows, model.n, model.sums) / model.n).astype(float) @ model.axes


def whitened(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """Whiten every usable vector of `vectors`, one row per `vec_id` and component.

    `vectors` has `vec_id` and `embedding`; other columns are ignored, and repeated rows stay.
    Vectors that the fit would leave out give no rows, and neither does any without a model.
    `deviation` is the exact squared length of n * x - S, where S is the sum of all n fitted
    vectors; it is null where a long cannot hold it.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            usable, rows = grid_rows(batch.column(1))
            fits = [k for k, row in enumerate(rows) if fitted is not None and len(row) == len(fitted.sums)]
            if not fits:
                continue
            steps = np.stack([rows[k] for k in fits])
            apart = centred(steps, fitted.n, fitted.sums)
            if apart.dtype != object and steps.shape[1] * float(np.abs(apart).max(initial=0)) ** 2 > _LARGEST:
                apart = apart.astype(object)
            squares = [s if s < 1 << 63 else None for s in (apart * apart).sum(axis=1).tolist()]
            white = whitened_rows(steps, fitted)
            count, width = white.shape
            each = np.repeat(np.arange(count), width)
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(usable[fits])).take(pa.array(each)), pa.array(np.tile(np.arange(1, width + 1), count), pa.int32()),
                    pa.array(np.full(len(each), fitted.n)), pa.array(squares, pa.int64()).take(pa.array(each)), pa.array(white.ravel()),
                    pa.array(np.tile(fitted.explained, count)), pa.array(np.full(len(each), fitted.identity_error)),
                ],
                names,
            )

    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(project, schema)
