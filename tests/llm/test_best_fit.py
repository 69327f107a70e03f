"""Dominance reduction and best fit against optimal packings, and ids against the tokenizer library."""

import itertools
import os
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from particula.llm.best_fit import best_fit_plan, fixed_sets
from particula.llm.packing import pack_pieces, token_pieces
from particula.llm.wordhash import text_buffer
from particula.llm.wordpieces import word_coder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def reference_ids(texts):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(FILE).encode_batch(texts, add_special_tokens=False)]


def fewest_bins(items, capacity):
    """The optimum: the least number of full bins, then the least filled last one, over all subsets."""

    @cache
    def best(taken):
        if not taken:
            return 1, 0
        options = []
        for k, size in enumerate(items):
            if taken >> k & 1:
                bins, filled = best(taken ^ 1 << k)
                options.append((bins, filled + size) if filled + size <= capacity else (bins + 1, size))
        return min(options)

    return best((1 << len(items)) - 1)[0] if items else 0


def test_fixed_sets_cost_no_sequence():
    rng = random.Random(4)
    settled = 0
    for _ in range(600):
        capacity = rng.randint(8, 30)
        items = [rng.randint(rng.choice((1, capacity // 4)), capacity) for _ in range(rng.randint(0, 9))]
        fixed, left = fixed_sets({k: items.count(k) for k in items}, capacity)
        rest = [k for k, n in left.items() for _ in range(n)]
        used = [k for chosen, times in fixed for k, n in chosen.items() for _ in range(n * times)]
        assert sorted(used + rest) == sorted(items)
        assert all(sum(k * n for k, n in chosen.items()) <= capacity for chosen, _ in fixed)
        assert sum(times for _, times in fixed) + fewest_bins(tuple(rest), capacity) == fewest_bins(tuple(items), capacity)
        settled += len(used)
    assert settled > 1000


def sequences_of(plan, counts, capacity):
    """Place every piece by the plan; each length's ranks must be used once, and nothing may overlap."""
    places = {}
    for length, n in counts.items():
        rows = sorted(row[1:] for row in plan if row[0] == length)
        for rank in range(n):
            first, sequence, each, offset = max(row for row in rows if row[0] <= rank)
            turn = rank - first
            places.setdefault(sequence + turn // each, []).append((offset + turn % each * length, length))
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= capacity
    assert sorted(places) == list(range(len(places)))
    return len(places)


@pytest.mark.parametrize("least, most", [(1, 40), (20, 60), (1, 100), (34, 50)])
def test_plan_equals_plain_best_fit_after_the_reduction(least, most):
    rng = random.Random(least + most)
    for _ in range(40):
        items = [rng.randint(least, most) for _ in range(rng.randint(0, 300))]
        counts = {k: items.count(k) for k in items}
        fixed, left = fixed_sets(counts, 100)
        rooms = []
        for length in sorted((k for k, n in left.items() for _ in range(n)), reverse=True):
            fitting = [r for r in rooms if r >= length]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else 100) - length)
        assert sequences_of(best_fit_plan(counts, 100), counts, 100) == len(rooms) + sum(times for _, times in fixed)


def test_ids_equal_the_tokenizer_library():
    rng = random.Random(5)
    alphabet = [*"'stremvld aZé1²  \n\t　 \x1c\x85.!-漢😀İΣ́", "<|endoftext|>", "<|startoftext|>", "don't", "'LL"]
    texts = ["", " ", "x" * 3000] + ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(20_000)]
    ids, rows = word_coder(FILE).encode(*text_buffer(pa.array(texts)))
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(rows)] == reference_ids(texts)


def test_only_longer_documents_are_cut(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "a", "b " * 700] + [" ".join(rng.choices(["of", "the", "Été", "1989"], k=rng.randint(1, 150))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, piece int").repartition(5)
    pieces = token_pieces(docs, tokenizer_file=FILE, window=256, end_id=1, coder=word_coder)
    rows = pack_pieces(pieces, window=256, planner=best_fit_plan).collect()
    whole, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start % 256 == 0 and r.start == len(whole.setdefault(r.doc_id, []))
        whole[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert [whole[i] for i in range(len(texts))] == [ids + [1] for ids in reference_ids([t or "" for t in texts])]
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert len(sequences) <= 1 + sum(map(len, whole.values())) / 256 * 1.02
    assert pack_pieces(token_pieces(docs.limit(0), tokenizer_file=FILE, coder=word_coder), planner=best_fit_plan).count() == 0
