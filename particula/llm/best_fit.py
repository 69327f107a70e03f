"""Pack pieces into the fewest sequences by dominance reduction, then best fit.

For the longest pieces it can often be proved which partners belong beside them: if every other
set that fits with a piece could be exchanged for one certain set without needing another
sequence, that set dominates and is fixed for good. What dominance cannot settle is packed by best
fit, longest first: each piece goes where the least room is left after it.

All pieces of one length are alike, so both steps work on the number of pieces by length. They
take as long for a billion documents as for a thousand.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def dominating_partners(counts: np.ndarray, room: int) -> tuple[int, ...] | None:
    """The partners that a piece which leaves `room` provably belongs with, or None if none are.

    `counts[k]` is the number of other pieces of length k. A set of partners dominates if each
    alternative can be split into parts that fit in the places of different partners. Sets of up
    to two partners are examined, and only where no third could fit.
    """
    lengths = np.flatnonzero(counts[: room + 1])
    if not len(lengths):
        return ()
    longest = int(lengths[-1])
    least = np.repeat(lengths[:3], np.minimum(counts[lengths[:3]], 3))[:3]
    if longest == room or len(least) < 2 or least[0] + least[1] > room:
        return (longest,)
    if len(least) == 3 and least.sum() <= room:
        return None
    # For each shorter partner, the longest one that fits beside both.
    shorter = lengths[lengths <= room - lengths[0]]
    at = np.searchsorted(lengths, room - shorter, "right") - 1
    at -= (lengths[at] == shorter) & (counts[shorter] < 2)
    fits = at >= 0
    shorter, longer = shorter[fits], lengths[at[fits]]
    sums = shorter + longer
    if sums.max() <= longest:
        return (longest,)
    beside = longer[shorter == longest]
    if len(beside) and sums[np.minimum(shorter, longer) > beside[0]].max(initial=0) <= longest:
        return (longest, int(beside[0]))
    return None


def fixed_sets(counts: dict[int, int], capacity: int) -> tuple[list[tuple[dict[int, int], int]], dict[int, int]]:
    """Sets of lengths that dominance settles, each with how often it is used, and what is left."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    fixed, changed = [], True
    while changed:
        changed = False
        for length in np.flatnonzero(left)[::-1].tolist():
            while left[length]:
                left[length] -= 1
                partners = dominating_partners(left, capacity - length)
                left[length] += 1
                if partners is None:
                    break
                chosen = Counter((length, *partners))
                times = min(int(left[k]) // n for k, n in chosen.items())
                for k, n in chosen.items():
                    left[k] -= n * times
                fixed.append((dict(chosen), times))
                changed = True
    return fixed, {int(k): int(left[k]) for k in np.flatnonzero(left)}


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, as (length, first rank, first sequence, pieces per sequence, offset).

    The pieces of a length, in rank order, take these places in consecutive sequences.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    used: Counter[int] = Counter()
    sequence = 0

    def put(length: int, first: int, sequences: int, each: int, offset: int) -> None:
        plan.append((length, used[length], first, each, offset))
        used[length] += each * sequences

    fixed, left = fixed_sets(counts, capacity)
    for chosen, times in fixed:
        offset = 0
        for length, each in chosen.items():
            put(length, sequence, times, each, offset)
            offset += length * each
        sequence += times

    # Open sequences by the room left in them, as runs of consecutive numbers, and a bit for each room in use.
    rooms: dict[int, list[tuple[int, int]]] = {}
    open_ = 0
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            if fitting := open_ >> length:
                room = length + (fitting & -fitting).bit_length() - 1
                first, run = rooms[room].pop()
                if not rooms[room]:
                    open_ ^= 1 << room
            else:
                room, first, run = capacity, sequence, -(-n // (capacity // length))
                sequence += run
            each = min(room // length, n)
            full = min(run, n // each)
            put(length, first, full, each, capacity - room)
            n -= each * full
            for rest, start, size in ((room - each * length, first, full), (room, first + full, run - full)):
                if rest and size:
                    rooms.setdefault(rest, []).append((start, size))
                    open_ |= 1 << rest
    return plan
