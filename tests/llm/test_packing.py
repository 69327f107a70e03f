"""Packing and the array-based BPE against the tokenizer library and brute force."""

import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from particula.llm.packing import fullest_set, pack_pieces, token_pieces
from particula.llm.pretokens import coder
from particula.llm.wordhash import text_buffer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def reference_ids(texts, control=True):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = not control
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("control", [True, False])
def test_ids_equal_the_tokenizer_library(control):
    rng = random.Random(1)
    alphabet = [*"'stremvld aZé1²  \n\t　 \x1c\x85.!-漢😀", "<|endoftext|>", "don't", "'LL"]
    texts = ["", " ", "x" * 3000] + ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(20_000)]
    texts += ["<|endoftext|>", "<|endof", "text|>", " <|endoftext|><|endoftext|>  x"]
    ids, rows = coder(FILE).encode(*text_buffer(pa.array(texts)), control=control)
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(rows)] == reference_ids(texts, control)


def test_fullest_set_is_the_best_subset():
    rng = random.Random(2)
    for _ in range(200):
        pool = [rng.randint(1, 30) for _ in range(rng.randint(0, 9))]
        capacity = rng.randint(0, 60)
        best = max(sum(c) for n in range(len(pool) + 1) for c in itertools.combinations(pool, n) if sum(c) <= capacity)
        chosen = fullest_set({k: pool.count(k) for k in pool}, capacity)
        assert sum(k * n for k, n in chosen.items()) == best and all(n <= pool.count(k) for k, n in chosen.items())


def test_pieces_cover_each_document_once_and_fill_sequences(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "a", "b" * 9000] + [" ".join(rng.choices(["of", "the", "Été", "1989", "<|endoftext|>"], k=rng.randint(1, 400))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(5)
    rows = pack_pieces(token_pieces(docs, tokenizer_file=FILE, window=128), window=128).collect()
    whole, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == len(whole.setdefault(r.doc_id, []))
        whole[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert [whole[i] for i in range(len(texts))] == [ids + [0] for ids in reference_ids([t or "" for t in texts])]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert len(sequences) <= 1 + sum(map(len, whole.values())) / 128 * 1.01
    empty = pack_pieces(token_pieces(docs.limit(0), tokenizer_file=FILE))
    assert empty.count() == 0 and zlib.crc32(b"") == 0 and empty.select(F.crc32("ids")).count() == 0
