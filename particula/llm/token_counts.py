"""Token counts that follow edits without encoding whole documents again.

A document keeps the leaves of a segment tree: runs of pre-tokens with their characters and
tokens. An edit finds its leaves through the tree's sums. Only those leaves are encoded again,
with a few characters before them and the leaf after them as context, and the sums above them are
updated. If the old and the new split do not meet again at a leaf's end, the next leaf is
included.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from particula.llm.pretokens import coder
from particula.llm.wordhash import row_slices, text_buffer

LEAF_PRETOKENS = 32
#: Characters after a pre-token that can decide where it ends.
LOOKAHEAD = 4
LEAVES = "array<struct<chars: int, tokens: int>>"


class SegmentTree:
    """Sums of characters and tokens over a document's leaves."""

    def __init__(self, leaves: list[tuple[int, int]]) -> None:
        self.size = 1 << max(0, len(leaves) - 1).bit_length()
        pad = [(0, 0)] * (self.size - len(leaves))
        self.nodes = [(0, 0)] * self.size + leaves + pad
        for k in range(self.size - 1, 0, -1):
            self._add(k)

    def _add(self, k: int) -> None:
        (a, b), (c, d) = self.nodes[2 * k], self.nodes[2 * k + 1]
        self.nodes[k] = (a + c, b + d)

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before that leaf."""
        k, before = 1, 0
        while k < self.size:
            k *= 2
            if place - before >= self.nodes[k][0] and self.nodes[k + 1][0]:
                before += self.nodes[k][0]
                k += 1
        return k - self.size, before

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        k = leaf + self.size
        self.nodes[k] = (chars, tokens)
        while k > 1:
            k //= 2
            self._add(k)

    def leaves(self) -> list[tuple[int, int]]:
        return [x for x in self.nodes[self.size :] if x[0]]


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def apply_edit(text: str, tree: SegmentTree, start: int, removed: int, inserted: str, counts) -> tuple[str, int]:
    """Edit a text and its tree; returns the new text and the characters encoded."""
    start = min(max(start, 0), len(text))
    removed = min(max(removed, 0), len(text) - start)
    new = text[:start] + inserted + text[start + removed :]
    grown = len(new) - len(text)
    first, begin = tree.find(max(0, start - LOOKAHEAD))
    last, before = tree.find(start + removed)
    end = before + tree.nodes[tree.size + last][0]
    while True:
        following, ahead = last, end
        while ahead < len(text) and ahead - end < LOOKAHEAD:
            following, at = tree.find(ahead)
            ahead = at + tree.nodes[tree.size + following][0]
        region = new[begin : ahead + grown]
        data = _bytes(region)
        starts, tokens, _ = counts(data, np.array([0, len(data)]))
        border = len(region[: end + grown - begin].encode())
        if end == len(text) or border in starts[np.searchsorted(starts, border) :][:1]:
            break
        last, end = following, ahead
    for leaf in range(first + 1, last + 1):
        tree.put(leaf, 0, 0)
    tree.put(first, end + grown - begin, int(tokens[: np.searchsorted(starts, border)].sum()))
    return new, len(region)


def token_leaves(text: str | Column, tokenizer_file: str) -> Column:
    """The leaves of each text's segment tree; their `tokens` add up to its token count.

    A null or empty text has no leaves.
    """

    @F.arrow_udf(LEAVES)
    def leaves(texts: pa.Array) -> pa.Array:
        counts, chars, tokens, sizes = coder(tokenizer_file).counts, [], [], []
        data, offsets = text_buffer(texts)
        for i, j in row_slices(offsets):
            part = data[offsets[i] : offsets[j]]
            starts, each, rows = counts(part, offsets[i : j + 1] - offsets[i])
            many = np.diff(rows)
            sizes.append(-(-many // LEAF_PRETOKENS))
            if len(starts):
                leaf = np.flatnonzero((np.arange(len(starts)) - np.repeat(rows[:-1], many)) % LEAF_PRETOKENS == 0)
                tokens.append(np.add.reduceat(each, leaf))
                chars.append(np.add.reduceat((part & 0xC0) != 0x80, starts[leaf], dtype=np.int64))
        join = lambda x: pa.array(np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int32))
        ends = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([join(chars), join(tokens)], ["chars", "tokens"]))

    return leaves(text)


def token_total(leaves: str | Column) -> Column:
    """The token count that leaves hold."""
    return F.aggregate(leaves, F.lit(0).cast("long"), lambda total, leaf: total + leaf["tokens"])


def recounted(text: str | Column, leaves: str | Column, edits: str | Column, tokenizer_file: str) -> Column:
    """Apply edits to texts and bring their leaves up to date.

    `edits` is an array of (start, removed, inserted), applied in order; each counts code points
    in the text as the edits before it left it. Places outside the text are moved to its ends. A
    null text counts as empty, and null edits change nothing. Returns a struct of the new
    `leaves` and `encoded`, the characters that were encoded again.
    """

    @F.arrow_udf(f"struct<leaves: {LEAVES}, encoded: long>")
    def recount(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        counts, found, encoded = coder(tokenizer_file).counts, [], []
        for text, old, edit in zip(texts, trees, changes, strict=True):
            leaves, total = [(x["chars"], x["tokens"]) for x in old.as_py() or ()], 0
            if edit.is_valid and len(edit):
                now, tree = text.as_py() or "", SegmentTree(leaves or [(0, 0)])
                for e in edit.as_py():
                    now, read = apply_edit(now, tree, e["start"], e["removed"], e["inserted"], counts)
                    total += read
                leaves = tree.leaves()
            found.append([{"chars": a, "tokens": b} for a, b in leaves])
            encoded.append(total)
        kind = pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(found, kind), pa.array(encoded, pa.int64())], ["leaves", "encoded"])

    return recount(text, leaves, edits)
