"""Pack tokenised documents into fixed-length training sequences by minimum bin slack.

Full windows are cut from each document first. What remains of a document is shorter than a
window, so all remainders together are described by one count per length. A bitset of reachable
sums then finds, for each window, the set of lengths that fills it most nearly. That set is used
as often as the counts allow. The plan depends on the window size and not on the number of
documents, which find their places in it by their rank among remainders of their length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from particula.llm.pretokens import PretokenCoder, coder
from particula.llm.storage import written
from particula.llm.wordhash import row_slices, text_buffer

PIECES = "doc_id long, start long, length int, doc_tokens long, ids binary, task int, nth long"


def fullest_set(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of available lengths whose sum comes closest to `capacity` from below."""
    reached, steps = 1, []
    within = (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, times = min(counts[length], capacity // length), 1
        while left > 0 and not reached >> capacity:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= (reached << (length * times)) & within
            left -= times
            times *= 2
    total, chosen = reached.bit_length() - 1, Counter()
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += times
            total -= length * times
    return dict(chosen)


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Fill windows until no piece is left.

    Returns (length, first rank, first sequence, pieces per sequence, offset of the first): the
    pieces of a length, in rank order, take these places in consecutive sequences.
    """
    left = {length: n for length, n in counts.items() if n}
    used: Counter[int] = Counter()
    plan, sequence = [], 0
    while left:
        longest = max(left)
        rest = {k: n - (k == longest) for k, n in left.items()}
        chosen = Counter(fullest_set(rest, capacity - longest))
        chosen[longest] += 1
        times = min(left[k] // n for k, n in chosen.items())
        offset = 0
        for length in sorted(chosen, reverse=True):
            plan.append((length, used[length], sequence, chosen[length], offset))
            offset += length * chosen[length]
            used[length] += chosen[length] * times
            left[length] -= chosen[length] * times
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def token_pieces(
    docs: DataFrame, *, tokenizer_file: str, window: int = 1024, end_id: int = 0, coder: Callable[[str], PretokenCoder] = coder
) -> DataFrame:
    """Tokenise documents, end each with `end_id`, and cut them into pieces of at most `window`.

    `docs` has `doc_id` and `text`; other columns are ignored. A null text is empty and gives one
    piece that holds only the end. Returns one row per piece: `doc_id`, `start` (ids of the
    document before it), `length`, `doc_tokens` (with the end), `ids` (little-endian unsigned
    32-bit), and the piece's rank `nth` among those of its length in one `task`. The table is
    written once, so ranks never change. `tokenizer_file` must be readable on every executor;
    `coder` makes this kind of file's coder.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = coder(tokenizer_file).encode
        task, met = TaskContext.get().partitionId(), np.zeros(window + 1, np.int64)
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for i, j in row_slices(offsets):
                ids, at = encode(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                at = at + np.arange(len(at))
                tokens = np.diff(at)
                parts = -(-tokens // window)
                row = np.repeat(np.arange(j - i), parts)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * window
                length = np.minimum(tokens[row] - start, window)
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                nth = np.empty(len(row), np.int64)
                nth[order] = np.arange(len(row)) - np.searchsorted(ranked, ranked) + met[ranked]
                met += np.bincount(length, minlength=window + 1)
                bounds = np.append(at[:-1][row] + start, at[-1]).astype(np.int32) * 4
                yield pa.record_batch(
                    [
                        batch.column(0).slice(i, j - i).take(pa.array(row)), pa.array(start), pa.array(length.astype(np.int32)),
                        pa.array(tokens[row]), pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(ids)]),
                        pa.array(np.full(len(row), task, np.int32)), pa.array(nth),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "ids", "task", "nth"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return written(texts.mapInArrow(cut, PIECES), "pieces")


def pack_pieces(
    pieces: DataFrame, *, window: int = 1024, planner: Callable[[dict[int, int], int], list[tuple[int, int, int, int, int]]] = packing_plan
) -> DataFrame:
    """Give every piece its `sequence_id` and `offset`, by the plan that `planner` makes.

    `pieces` has the columns `length`, `task` and `nth` of `token_pieces`, and any others, which
    stay. Pieces of a sequence lie next to each other from offset 0. The driver sees one count per
    length, and the plan has a few rows per length.
    """
    spark = pieces.sparkSession
    per_task = pieces.groupBy("length", "task").agg((F.max("nth") + 1).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(planner(counts, window)), np.int64).reshape(-1, 5).T
    shared = spark.sparkContext.broadcast((plan[0] << 44 | plan[1], *plan))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, _, first, sequence, each, offset = shared.value
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        at = np.searchsorted(keys, length << 44 | rank, "right") - 1
        turn = rank - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + turn // each[at], "offset": offset[at] + turn % each[at] * length})

    placed = pieces.join(ranks, ["length", "task"]).withColumn("place", place("length", F.col("nth") + F.col("before")))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def tokenizer_path(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
