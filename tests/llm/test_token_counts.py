"""Edited token counts against encoding the whole edited text."""

import os
import random

import numpy as np

from particula.llm.pretokens import coder
from particula.llm.token_counts import SegmentTree, apply_edit, recounted, token_leaves, token_total

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SIGNS = [*"'strevla Z1² \n\t.!é漢😀", "  ", "don't", " the", " of", "'ll"]


def whole(text):
    data = np.frombuffer(text.encode(), np.uint8)
    return int(coder(FILE).counts(data, np.array([0, len(data)]))[1].sum())


def test_random_edits():
    rng = random.Random(5)
    for _ in range(400):
        text = "".join(rng.choices(SIGNS, k=rng.randint(0, 60)))
        tree, cut = SegmentTree([(0, 0)]), 0
        now, _ = apply_edit("", tree, 0, 0, text, coder(FILE).counts)
        for _ in range(6):
            start = rng.randint(0, len(now) + 2)
            now, cut = apply_edit(now, tree, start, rng.choice([0, 1, 3, 20]), "".join(rng.choices(SIGNS, k=rng.randint(0, 5))), coder(FILE).counts)
            assert tree.nodes[1] == (len(now), whole(now))


def test_columns(spark):
    rng = random.Random(6)
    texts = [None, "", " ", "x" * 4000] + ["".join(rng.choices(SIGNS, k=rng.randint(1, 2000))) for _ in range(150)]
    rows, expected = [], {}
    for i, text in enumerate(texts):
        now, edits = text or "", []
        for _ in range(rng.randint(0, 4)):
            edit = (rng.randint(0, len(now)), rng.randint(0, 9), "".join(rng.choices(SIGNS, k=3)))
            now = now[: edit[0]] + edit[2] + now[edit[0] + edit[1] :]
            edits.append(edit)
        rows.append((i, text, edits if edits or i % 2 else None))
        expected[i] = (whole(text or ""), whole(now), len(now))
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: int, removed: int, inserted: string>>")
    counted = docs.withColumn("leaves", token_leaves("text", FILE)).withColumn("new", recounted("text", "leaves", "edits", FILE))
    found = counted.select("doc_id", token_total("leaves").alias("a"), token_total("new.leaves").alias("b"), "new.encoded").collect()
    assert {r.doc_id: (r.a, r.b) for r in found} == {i: x[:2] for i, x in expected.items()}
    assert sum(r.encoded for r in found) < sum(x[2] for x in expected.values())
    assert counted.limit(0).count() == 0
