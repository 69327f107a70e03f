"""Approximate nearest neighbours by inner product with a hash-prefix forest.

Each tree gives a vector a long string of sign bits and keeps the strings sorted, so all vectors
that share a prefix lie side by side. A query descends to its longest match in every tree. Then
all trees ascend together, one bit at a time, until enough entries for the block's size share the
prefix. Those candidates are scored exactly. Sign bits tell angles, so before hashing each vector
gets one more component that makes all of a block equally long: then the largest inner product has
the smallest angle. Vectors are dealt to blocks of bounded size, each with its own
forest, and the best of all blocks are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096
TREES = 32
#: The ascent ends at so many entries over all trees: at least this number, and this many for each vector of the block.
ENTRIES = 8_000
ENTRIES_PER_VECTOR = 1.5
STRING_BITS = 32


def hash_strings(vectors: np.ndarray, trees: int) -> np.ndarray:
    """One string of sign bits per tree and vector, from fixed random planes."""
    planes = np.random.default_rng(7).standard_normal((vectors.shape[1], trees * STRING_BITS)).astype(np.float32)
    signs = (vectors.astype(np.float32) @ planes > 0).reshape(len(vectors), trees, STRING_BITS)
    return np.packbits(signs, axis=2).view(">u4")[:, :, 0].astype(np.int64).T


def equally_long(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more component, which brings each to the length of the longest."""
    squares = (vectors / np.abs(vectors).max()) ** 2
    missing = squares.sum(axis=1).max() - squares.sum(axis=1)
    return np.column_stack([vectors / np.abs(vectors).max(), np.sqrt(np.maximum(missing, 0))])


def near_one(rows: np.ndarray) -> np.ndarray:
    """The rows times a power of two that brings their largest component near one, so 32-bit products cannot overflow."""
    return np.ldexp(rows, -np.frexp(np.abs(rows).max())[1])


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, entries: int = ENTRIES, trees: int = TREES):
    """The best `k` candidates of one block for each query: query ids, vector ids, scores."""
    strings = hash_strings(equally_long(vectors), trees)
    entries = max(entries, ENTRIES_PER_VECTOR * len(vectors))
    order = np.argsort(strings, axis=1)
    strings = np.take_along_axis(strings, order, axis=1)
    scaled = np.array([near_one(q) for q in queries])
    wanted = hash_strings(np.column_stack([scaled, np.zeros(len(queries))]), trees)
    low = np.zeros((len(queries), trees), np.int64)
    high = np.full((len(queries), trees), len(vectors))
    open_ = np.ones(len(queries), bool)
    for free in range(STRING_BITS + 1):
        prefix = wanted[:, open_] >> free << free
        spans = [(np.searchsorted(s, p), np.searchsorted(s, p + (1 << free))) for s, p in zip(strings, prefix, strict=True)]
        low[open_], high[open_] = np.array(spans).transpose(1, 2, 0)
        open_[open_] = (high[open_] - low[open_]).sum(axis=1) < entries
        if not open_.any():
            break
    found = []
    rough = near_one(vectors).astype(np.float32)
    for q in range(len(queries)):
        near = np.zeros(len(vectors), bool)
        for tree in range(trees):
            near[order[tree, low[q, tree] : high[q, tree]]] = True
        near &= ids != query_ids[q]
        at = np.flatnonzero(near)
        if len(at) > k:
            scores = rough[at] @ scaled[q].astype(np.float32)
            slack = 1e-4 * np.linalg.norm(scaled[q]) * np.abs(rough[at]).max() * vectors.shape[1]
            at = at[scores >= np.partition(scores, -k)[-k] - slack]
        scores = (vectors[at] * queries[q]).sum(axis=1)
        best = np.lexsort((ids[at], -scores))[:k]
        found.append((np.full(len(best), query_ids[q]), ids[at[best]], scores[best]))
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def usable(embedding: str) -> F.Column:
    """Whether a vector is not null, has only finite components, and is not zero."""
    finite = F.forall(embedding, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, *, k: int = 20) -> DataFrame:
    """Find the `k` vectors with the largest inner product for each query.

    Both tables have `vec_id` (not null) and `embedding`; other columns are ignored. Vectors that
    are null, zero, or hold null or non-finite components take no part. A query is compared with
    vectors of its own length, except the row with its own vec_id. Returns `query_id`, `rank`
    (from 1), `vec_id` and `score`; equal scores go to the smaller vec_id. A query without
    candidates gives no row, as does an empty table.
    """
    columns = "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("width")
    vectors, queries = (x.select("vec_id", "embedding").where(usable("embedding")).select(*columns) for x in (vectors, queries))
    blocks, query_blocks = -(-vectors.count() // BLOCK_VECTORS), -(-queries.count() // BLOCK_QUERIES)

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(max(parts, 1))).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(max(copies, 1) - 1))))

    keys = "width", "block", "query_block"

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(block) or not len(asked):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        matrix = lambda t: t["embedding"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
        return pa.table(search_block(matrix(block), block["vec_id"].to_numpy(), matrix(asked), asked["vec_id"].to_numpy(), k), names)

    best = (
        dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy(*keys)
        .cogroup(dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
