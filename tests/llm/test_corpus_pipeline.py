"""Stages of the corpus pipeline on tables without labels and with repeated rows. Texts are made up."""

import corpus_pipeline
from corpus_pipeline import known_language, without_exact_copies, without_near_copies


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame([(1, "the house", None), (2, " 12 !", None), (3, None, None), (4, "漢字", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in known_language(spark, docs, "").collect()} == {1, 4}


def test_repeated_rows_are_copies_and_other_texts_stay(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, "same"), (1, "same"), (2, "copied"), (2, "only here"), (3, "copied"), (4, long), (4, long + " end"), (4, "another one"), (5, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    once = without_exact_copies(spark, docs, "")
    assert sorted(r.text for r in once.collect()) == sorted({text for _, text in rows})
    for table in (docs, once):
        left = sorted(r.text for r in without_near_copies(spark, table, "").collect())
        assert [t for t in left if t not in (long, long + " end")] == ["alone", "another one", "copied", "only here", "same"]
        assert len(left) == 6


def test_later_stages_keep_every_document_and_foreign_columns(spark):
    texts = [f"{k} apples and {k * 7} pears lay under tree number {k} " * (k % 5 + 1) for k in range(60)]
    schema = "doc_id long, text string, lang string, source string, row_id string, row_id_ int"
    docs = spark.createDataFrame([(k, t, "en", "ab"[k % 2], f"r{k}", k) for k, t in enumerate([*texts, texts[0]])], schema)
    kept = corpus_pipeline.without_exact_copies(spark, docs, None)
    assert sorted((r.doc_id, r.row_id, r.row_id_) for r in kept.collect()) == [(k, f"r{k}", k) for k in range(1, 61)]
    mix = corpus_pipeline.mixed(spark, kept, None).collect()
    words = {r.doc_id: len(r.text.split()) for r in kept.collect()}
    assert {r.doc_id for r in mix} == words.keys()
    taken = sum(words[r.doc_id] for r in mix)
    assert 1.2 * sum(words.values()) < taken < 1.8 * sum(words.values())
    pieces = corpus_pipeline.packed(spark, kept, None).collect()
    assert {r.doc_id for r in pieces} == words.keys()
    assert all(sum(p.length for p in pieces if p.doc_id == d.doc_id) == d.doc_tokens for d in pieces)
