"""Exact deduplication against a dictionary of lower-cased texts."""

import hashlib

import pytest

from particula.llm.exact_duplicates import exact_duplicates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.mark.parametrize("bits", [64, 3])
def test_groups_equal_texts(spark, bits):
    line = "Of the main.\nAnd a plan. The ocean! Go on and. "
    texts = [None, "", "a", "A", "É", "é", line, line.upper(), line * 40, line * 40, line * 39 + line.lower(), line * 41, "a ", "x" * 200_000] * 2
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id int").repartition(4)
    groups = {}
    for i, t, _ in rows:
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    expected = {
        (i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    }
    assert {tuple(r) for r in exact_duplicates(docs, identifier_bits=bits).collect()} == expected
    assert exact_duplicates(docs.limit(0)).count() == 0
