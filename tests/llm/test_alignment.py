"""Token alignment against a plain version that encodes whole texts and compares all ends."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from particula.llm.alignment import align_tokenizers, piece_coder
from particula.llm.wordhash import text_buffer

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

SIGNS = [*"'stremvld aZé1²  \n\t　 \x00\x85.!-漢😀", " the", " of", "    ", "<|endoftext|>", "<s>", "<0x0A>", "don't", "ing"]


def plain_tokens(text):
    """Ids and bytes of every token, both ways, or None if either side changes the text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    if "model" not in plain_tokens.__dict__:
        plain_tokens.model = SentencePieceProcessor(model_file=PIECES)
        plain_tokens.tokenizer = Tokenizer.from_file(BYTES)
        plain_tokens.tokenizer.encode_special_tokens = True
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        plain_tokens.letters = {}
        for c in map(chr, range(0x800)):
            for sign, byte in zip(level.pre_tokenize_str(c)[0][0], c.encode(), strict=True):
                plain_tokens.letters[sign] = byte
        plain_tokens.letters |= {level.pre_tokenize_str(c)[0][0][0]: c.encode()[0] for c in map(chr, range(0x800, 0x110000, 0x800)) if not 0xD800 <= ord(c) < 0xE000}
    model = plain_tokens.model
    found = plain_tokens.tokenizer.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(plain_tokens.letters[c] for c in token)) for i, token in zip(found.ids, found.tokens, strict=True)]
    b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()) for i in model.encode(text)]
    same = all(b"".join(x for _, x in side) == (" " + text).encode() for side in (a, b))
    return (a, b) if text and same else None


def plain_groups(a, b):
    ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b)]
    groups, last = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[i for (i, _), end in zip(side, at, strict=True) if last < end <= cut] for side, at in zip((a, b), ends, strict=True)])
        last = cut
    return groups


def test_pieces_equal_the_model():
    from sentencepiece import SentencePieceProcessor

    rng = random.Random(7)
    texts = ["".join(rng.choice(SIGNS) for _ in range(rng.randint(1, 15))) for _ in range(20_000)]
    ids, rows = piece_coder(PIECES).encode(*text_buffer(pa.array([" " + t for t in texts])))
    expected = SentencePieceProcessor(model_file=PIECES).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(rows, rows[1:])] == expected


def test_documents_equal_the_plain_version(spark):
    rng = random.Random(8)
    texts = [None, "", " ", "a▁b", "▁", "same text", "same text", "x" * 5000, "ab" * 3000 + " the end"]
    texts += ["".join(rng.choice(SIGNS) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    rows = [(k, t, "x", 5) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, pair string, row int").repartition(6)
    plain = [plain_groups(*found) if (found := plain_tokens(t or "")) else None for t in [*texts, texts[5]]]
    links = [Counter((x, y) for a, b in groups or () for x in a for y in b) for groups in plain]
    shared = Counter(pair for of in links for pair in of)
    best = {}
    for (x, _), n in shared.items():
        best[x] = max(best.get(x, 0), n)
    expected = []
    for k, (groups, of) in enumerate(zip(plain, links, strict=True)):
        spelt = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups or ())
        expected.append((
            k if k < len(texts) else 5, sum(len(a) for a, _ in groups or ()), sum(len(b) for _, b in groups or ()), len(groups or ()), of.total(),
            sum(n for pair, n in of.items() if shared[pair] == best[pair[0]]), sum(n * shared[pair] for pair, n in of.items()),
            hashlib.sha256(spelt.encode()).hexdigest() if groups else "",
        ))
    found = align_tokenizers(docs, byte_file=BYTES, piece_file=PIECES)
    assert "BroadcastHashJoin [pair" not in found._jdf.queryExecution().toString()
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert expected[3][1] == expected[4][1] == 0 < expected[7][1]
    assert align_tokenizers(docs.limit(0), byte_file=BYTES, piece_file=PIECES).count() == 0
