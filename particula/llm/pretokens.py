"""Byte-level BPE over Arrow text columns, one vocabulary lookup per distinct pre-token.

Byte-level BPE never merges across pre-tokens (words with the space before them, numbers, runs of
signs, white space). A column's pre-tokens are therefore found by array operations, and each
distinct one is encoded once.
"""

from __future__ import annotations

import json
from array import array
from functools import cache

import numpy as np
import pyarrow as pa

LETTER, NUMBER, SPACE, SIGN = range(4)
CACHED = 80_000
#: The control string of byte-level BPE files. Standing in a text, it has one id of its own.
CONTROL = "<|endoftext|>"


@cache
def character_classes() -> np.ndarray:
    """The class of every code point, by Unicode property."""
    import regex

    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    classes = np.full(0x110000, SIGN, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            first = ord(found[0][0])
            classes[first : ord(found[0][-1]) + 1] = kind
    return classes


def pretoken_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which pre-tokens start, and each row's offsets among them.

    Follows the byte-level BPE split: `'s 't 're 've 'm 'll 'd`, then letters, numbers or other
    signs with at most one space before them, then white space. The last white space before
    another character stands alone unless it is the space that joins it.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    if len(points) == len(data):
        at = None
        rows = offsets
    else:
        at = np.flatnonzero((data & 0xC0) != 0x80)
        rows = np.searchsorted(at, offsets)
    kinds = character_classes()[points]
    n = len(points)
    row_start = np.zeros(n + 1, bool)
    row_start[rows] = True
    start = row_start[:n].copy()
    start[1:] |= kinds[1:] != kinds[:-1]
    after = np.flatnonzero(start[1:] & ~row_start[1:n] & (kinds[:-1] == SPACE)) + 1
    start[after - 1] = True
    start[after[points[after - 1] == 0x20]] = False
    quote = np.flatnonzero(start & (points == ord("'")))
    for ends in ("s", "t", "m", "d", "re", "ve", "ll") if len(quote) else ():
        hit = quote[quote + len(ends) < n]
        for k, letter in enumerate(ends, 1):
            hit = hit[(points[hit + k] == ord(letter)) & ~row_start[hit + k]]
        start[hit + 1] = False
        rest = hit + len(ends) + 1
        rest = rest[rest < n]
        start[rest[kinds[rest] == LETTER]] = True
    starts = np.flatnonzero(start)
    return (starts if at is None else at[starts]), np.searchsorted(starts, rows)


def byte_ranks(tokenizer_file: str) -> dict[bytes, int]:
    """The ids of a byte-level BPE tokenizer file, its control strings included, keyed by the bytes they stand for.

    Such files spell printable Latin-1 bytes as themselves and the others, in order, as the
    characters from U+0100 on.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        file = json.load(f)
    vocabulary = file["model"]["vocab"] | {added["content"]: added["id"] for added in file["added_tokens"]}
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    spelt = {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(other)}
    return {bytes(spelt[c] for c in token): i for token, i in vocabulary.items() if all(c in spelt for c in token)}


class PretokenCoder:
    """Token ids of pre-tokens, remembering those met before, up to a fixed number."""

    def __init__(self, tokenizer_file: str) -> None:
        import tiktoken

        ranks = byte_ranks(tokenizer_file)
        self.control = ranks.pop(CONTROL.encode(), None)
        self.known: dict[str, bytes] = {}
        encode = tiktoken.Encoding("pretokens", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.merged = lambda texts: ([self.control] if text == CONTROL else encode(text) for text in texts)

    def ids(self, pretokens: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each pre-token."""
        found = list(map(self.known.get, pretokens))
        new = [k for k, code in enumerate(found) if code is None]
        if len(self.known) + len(new) > CACHED:
            # Those met again in this call are the frequent ones.
            self.known = {text: code for text, code in zip(pretokens, found, strict=True) if code is not None}
        known, texts = self.known, [pretokens[k] for k in new]
        for k, text, merged in zip(new, texts, self.merged(texts), strict=True):
            found[k] = known[text] = array("I", merged).tobytes()
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray, *, control: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of some rows of UTF-8 text, and each row's offsets among them.

        Without `control`, a control string in a text is ordinary text.
        """
        begins = self._control_strings(data, offsets) if control and self.control is not None else []
        if len(begins):
            # Text on either side of a control string is split as if it stood alone.
            ends = begins + len(CONTROL)
            starts, _ = pretoken_starts(data, np.sort(np.concatenate([offsets, begins, ends])))
            starts = starts[(np.searchsorted(begins, starts) == np.searchsorted(ends, starts, "right"))]
            flat, counts, code, rows = self._coded(data, offsets, starts, np.searchsorted(starts, offsets))
        else:
            flat, counts, code, rows = self._coded(data, offsets)
        return self._spread(flat, counts, code, rows)

    @staticmethod
    def _spread(flat, counts, code, rows):
        lengths = counts[code]
        ends = np.cumsum(lengths)
        firsts = np.cumsum(counts) - counts
        total = int(ends[-1]) if len(ends) else 0
        ids = flat[np.repeat(firsts[code] - (ends - lengths), lengths) + np.arange(total)]
        return ids, np.append(0, ends)[rows]

    @staticmethod
    def _control_strings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where control strings begin that lie within one row."""
        text, found = data.tobytes(), []
        at = text.find(CONTROL.encode())
        while at >= 0:
            found.append(at)
            at = text.find(CONTROL.encode(), at + len(CONTROL))
        begins = np.array(found, np.int64)
        return begins[np.searchsorted(offsets, begins, "right") == np.searchsorted(offsets, begins + len(CONTROL) - 1, "right")]

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pre-token starts in bytes, tokens in each, and each row's offsets among them."""
        starts, rows = pretoken_starts(data, offsets)
        _, counts, code, _ = self._coded(data, offsets, starts, rows)
        return starts, counts[code], rows

    def _coded(self, data, offsets, starts=None, rows=None):
        if starts is None:
            starts, rows = pretoken_starts(data, offsets)
        bounds = np.append(starts, len(data)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
        ids = self.ids(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        return np.frombuffer(b"".join(ids), "<u4"), counts, words.indices.to_numpy(), rows


@cache
def coder(tokenizer_file: str) -> PretokenCoder:
    """This process's coder for a tokenizer file."""
    return PretokenCoder(tokenizer_file)
