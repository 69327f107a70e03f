"""The n-gram Jaccard join against a brute-force comparison of all pairs."""

import random
import re

from particula.llm.near_duplicates import in_several_components, jaccard_components, pairs_apart

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, words, percent):
    sets = {}
    for doc, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc] = {tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    group = {doc: doc for doc in sets}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                group[y] = x
    return {(doc, len(sets[doc]), find(doc)) for doc in docs}


def made_up_texts(seed):
    """Texts made up for the test: families of near copies, exact copies, short and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "the", "THE", "of"]
    texts = [None, "", "  \t\n", "one", "ONE", "two words", "Two words", "two  words ", "É é", "é é", "x" * 5000]
    for _ in range(6):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(5, 120))]
        for _ in range(rng.randint(2, 25)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n"]).join(copy))
    texts += [" ".join(["again"] * n) for n in range(1, 8)]
    texts += [" ".join(rng.choice(vocabulary) for _ in range(60)) for _ in range(40)]
    rng.shuffle(texts)
    return [(3 * i + 1, text) for i, text in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    for seed, words, percent in ((1, 3, 90), (3, 1, 60)):
        rows = made_up_texts(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        found = {tuple(r) for r in jaccard_components(docs, words=words, percent=percent).collect()}
        assert found == brute_force(rows, words, percent)


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_components(empty).collect() == []
    docs = spark.createDataFrame([(2, "a b", 1, 1), (1, "A b", 1, None)], "doc_id long, text string, component_id int, doc int")
    assert {tuple(r) for r in jaccard_components(docs).collect()} == {(1, 1, 1), (2, 1, 1)}


def test_shingles_within_one_component_are_not_joined_again(spark):
    placed = spark.createDataFrame([(7, d, 1) for d in range(1, 50)] + [(8, 1, 1), (8, 60, 60)], "gram long, doc long, component long")
    assert {tuple(r) for r in in_several_components(placed).collect()} == {(8, 1, 1), (8, 60, 60)}


def test_members_of_a_family_that_are_too_far_apart_do_not_become_pairs(spark):
    rng = random.Random(5)
    marks = [[sum(1 << b for b in rng.sample(range(60), 3)) for _ in range(8)] for _ in range(60)]
    rows = [(7, d, d, 145, 0, m) for d, m in enumerate([*marks, marks[0]])]
    met = spark.createDataFrame(rows, "gram long, doc long, component long, size long, place long, marks array<long>")
    assert [tuple(r) for r in pairs_apart(met, 90).collect()] == [(0, 60)]
