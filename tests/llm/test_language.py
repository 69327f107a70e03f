"""Language identification: accuracy on documents kept out of training, and odd texts."""

import os

from pyspark.sql import functions as F

from particula.llm.language import fit_language_model, predicted_language


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_language_model(docs.where(~held_out))
    found = docs.where(held_out).select("lang", predicted_language("text", model, spark).alias("p")).select("lang", "p.*").toPandas()
    found.columns = ["lang", "predicted", "score"]
    known = found[found.predicted != "und"]
    assert len(known) > 200 and (known.lang == known.predicted).mean() > 0.97
    assert found.score.between(0, 1).all()


def test_odd_texts(spark):
    rows = [(i, t, lang, "x") for i, (t, lang) in enumerate([("the house", "en"), ("das Haus ist", "de"), ("the end", "en"), (None, "en"), ("ein Ende", "de"), ("?", None)] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = fit_language_model(docs)
    odd = spark.createDataFrame([(t,) for t in (None, "", " 12 !", "the", "a", "Haus " * 50_000, "漢字")], "text string")
    found = [r.p.lang for r in odd.select(predicted_language("text", model, spark).alias("p")).collect()]
    assert found[:4] == ["und"] * 3 + ["en"] and found[5] == "de" and found[4] != "und" and found[6] != "und"
    nothing = fit_language_model(docs.limit(0))
    assert {r.p.lang for r in odd.select(predicted_language("text", nothing, spark).alias("p")).collect()} == {"und"}
